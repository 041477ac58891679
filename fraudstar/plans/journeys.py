"""What happens to cards up to their first fraud: how long they stay free of it, and where they were used just before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.text import text_key, with_group_label
from fraudstar.operators.latest import VERSION_ORDER, latest_by_key
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_raw

DAY = 86_400
WEEK = 7 * DAY

LONGEST_PATH = 4
LEAST_CARDS = 2
LEAST_PERCENT = 5


def current_lines(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The latest delivery of each transaction, with its time in seconds."""
    columns = ["trans_num", "cc_num", "unix_time", "is_fraud", *columns]
    return latest_by_key(read_raw(spark, root), "trans_num", VERSION_ORDER, columns)


def fraud_free_survival(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curves of the days until a card's first fraud, by the cardholder's gender.

    A card without fraud counts as at risk up to its last transaction, so that cards not hit yet don't distort the curve.
    """
    lines = with_group_label(current_lines(spark, root, ["gender"]), "gender", "shown")
    cards = lines.where("cc_num IS NOT NULL AND unix_time IS NOT NULL").groupBy("cc_num", "shown").agg(
        F.min("unix_time").alias("first"), F.max("unix_time").alias("last"), F.min(F.when(F.col("is_fraud") == 1, F.col("unix_time"))).alias("hit")
    )
    cards = cards.groupBy("cc_num").agg(
        F.collate(F.min(text_key("shown")), "UTF8_BINARY").alias("gender"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("hit").alias("hit")
    )
    days = F.floor((F.coalesce("hit", "last") - F.col("first")) / DAY).cast("int").alias("day")
    # From here on there is one row per gender and day.
    ends = cards.groupBy("gender", days).agg(F.count(F.lit(1)).alias("cards"), F.count("hit").alias("hits"))
    remaining = Window.partitionBy("gender").orderBy(F.desc("day"))
    so_far = Window.partitionBy("gender").orderBy("day")
    curve = ends.withColumn("at_risk", F.sum("cards").over(remaining)).where("hits > 0")
    return curve.select("gender", "day", "at_risk", "hits", F.product(1 - F.col("hits") / F.col("at_risk")).over(so_far).alias("survival"))


def category_paths_before_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Merchant categories that many cards pass through, in this order, in the week before their first fraud.

    Paths grow by one category at a time.  Only paths that enough cards share are continued, as no longer path can be more common
    than its start.  For each card and path, the place where the path is first complete is enough to continue it.
    """
    path = work_dir(spark, "category-paths")
    lines = with_group_label(current_lines(spark, root, ["category"]), "category", "step").where("cc_num IS NOT NULL AND unix_time IS NOT NULL")
    first_fraud = lines.where("is_fraud = 1").groupBy("cc_num").agg(F.min("unix_time").alias("hit"))
    before = F.col("hit") - F.col("unix_time")
    weeks = lines.where("is_fraud = 0 AND step IS NOT NULL").join(first_fraud, "cc_num").where((before > 0) & (before <= 2 * WEEK))
    weeks.select("cc_num", (before <= WEEK).alias("last_week"), "step", F.struct("unix_time", "trans_num").alias("place")).write.parquet(f"{path}/weeks")
    weeks = spark.read.parquet(f"{path}/weeks")
    hit_cards = first_fraud.count()

    reached = weeks.groupBy("cc_num", "last_week", F.array("step").alias("steps")).agg(F.min("place").alias("end"))
    found = []
    for length in range(1, LONGEST_PATH + 1):
        if length > 1:
            onward = reached.join(weeks, ["cc_num", "last_week"]).where("place > end")
            reached = onward.groupBy("cc_num", "last_week", F.array_append("steps", F.col("step")).alias("steps")).agg(F.min("place").alias("end"))
        reached.write.parquet(f"{path}/reached-{length}")
        reached = spark.read.parquet(f"{path}/reached-{length}")
        shared = reached.groupBy("steps").agg(F.count_if("last_week").alias("cards"), F.count_if(~F.col("last_week")).alias("cards_week_before"))
        shared = shared.where((F.col("cards") >= LEAST_CARDS) & (100 * F.col("cards") >= LEAST_PERCENT * hit_cards))
        reached = reached.join(shared.select("steps"), "steps", "left_semi")
        found.append(shared)
    paths = found[1]
    for longer in found[2:]:
        paths = paths.unionByName(longer)
    return paths.select(F.array_join("steps", " > ").alias("path"), "cards", "cards_week_before")
