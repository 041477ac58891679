"""Cardholders as they were: each transaction with the place and job that its cardholder had at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time
from fraudstar.functions.text import text_key
from fraudstar.operators.latest import VERSION_ORDER, latest_by_key
from fraudstar.plans.warehouse import CARDHOLDER_KEY
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import open_star, read_raw

ATTRIBUTES = ["city", "state", "zip", "job"]


def last_known(events: DataFrame, key: str, time: str, order: list[str], attributes: list[str]) -> DataFrame:
    """``events`` with each of ``attributes`` replaced by its last non-NULL value so far for ``key``.

    Events follow each other by ``time``, then ``order``.  They are handled day by day, so that a busy key is spread over many
    tasks: each day starts from a row that carries over what was known before, one row per key and day.
    """
    events = events.withColumn("day", F.to_date(time))
    moment = [time, *order]
    ends = events.groupBy(key, "day").agg(*(
        F.max(F.when(F.col(a).isNotNull(), F.struct(*moment, F.col(a).alias("value"))))["value"].alias(a) for a in attributes
    ))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "day", *(F.last(a, ignorenulls=True).over(before).alias(a) for a in attributes))
    within = Window.partitionBy(key, "day").orderBy(*(F.asc_nulls_first(c) for c in moment)).rowsBetween(Window.unboundedPreceding, 0)
    rows = events.unionByName(carried, allowMissingColumns=True)
    rows = rows.withColumns({a: F.last(a, ignorenulls=True).over(within) for a in attributes})
    return rows.where(F.col(time).isNotNull()).drop("day")


def numbered_cardholders(spark: SparkSession, names: DataFrame) -> DataFrame:
    """Each spelling of a full cardholder key in ``names`` with a number, ``holder``, that all spellings that compare as equal share.

    The rows of a history carry this number instead of three texts.
    """
    same = [text_key(c).alias(f"same_{c}") for c in CARDHOLDER_KEY]
    groups = names.dropna().distinct().groupBy(*same).agg(F.collect_list(F.struct(*CARDHOLDER_KEY)).alias("spellings"))
    path = work_dir(spark, "cardholders")
    groups.withColumn("holder", F.monotonically_increasing_id()).select("holder", F.inline("spellings")).write.parquet(path)
    return spark.read.parquet(path)


def fact_cardholder_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded transaction with its cardholder's city, state, zip and job at that time.

    Each attribute is the last one delivered with a transaction of that cardholder up to then; a line without it doesn't hide
    an earlier value.  It is NULL if there is none, or if the fact has no known time or cardholder.
    """
    star = open_star(spark, root)
    raw = read_raw(spark, root).withColumn("time", parse_trans_time("trans_datetime"))
    customers = star.customer.select("customer_id", *CARDHOLDER_KEY)
    holders = numbered_cardholders(spark, raw.select(*CARDHOLDER_KEY).unionByName(customers.select(*CARDHOLDER_KEY)))
    columns = [*VERSION_ORDER, "trans_num", "time", "holder", *ATTRIBUTES]
    lines = latest_by_key(raw.join(holders, CARDHOLDER_KEY, "left").select(*columns), "trans_num", VERSION_ORDER, columns)
    lines = lines.dropna(subset=["time", "holder"])

    facts = star.fact.select("transaction_id", "customer_id", "date_id")
    facts = facts.join(star.date.select("date_id", F.col("full_date").alias("time")), "date_id", "left")
    facts = facts.join(customers.join(holders, CARDHOLDER_KEY).select("customer_id", "holder"), "customer_id", "left")
    facts = facts.select("transaction_id", "holder", "time", F.lit(True).alias("is_fact"))
    datable = F.col("time").isNotNull() & F.col("holder").isNotNull()
    events = lines.select("holder", "time", F.lit(False).alias("is_fact"), "trans_num", *ATTRIBUTES)
    events = events.unionByName(facts.where(datable), allowMissingColumns=True)
    known = last_known(events, "holder", "time", ["is_fact", "trans_num"], ATTRIBUTES).where("is_fact")
    return known.unionByName(facts.where(~datable), allowMissingColumns=True).select("transaction_id", *ATTRIBUTES)
