"""Bringing a loaded star schema up to date without rebuilding it.

A load compares staged lines with the fact by transaction number.  Lines not loaded yet become facts, after the
dimension rows that they lack; lines loaded with another amount or fraud flag, such as a late label, correct their facts.
Existing rows keep their ids, and new ids go on from the greatest.

The fact is kept by month.  New facts are added to their months as further parts, and only months that
hold a corrected fact are written anew.  All parts become current together, at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudstar.functions.text import text_key
from fraudstar.operators.keys import hashed_ids
from fraudstar.operators.latest import VERSION_ORDER, latest_by_key
from fraudstar.plans.warehouse import CARDHOLDER_KEY, MERCHANT_KEY, customer_dimension, date_dimension, fact_lines, merchant_dimension
from fraudstar.sources.parted import PartedTables
from fraudstar.sources.schemas import STAR_SCHEMAS
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_raw, read_table

MONTHLY_FACT = T.StructType([*STAR_SCHEMAS["fact_transactions"].fields, T.StructField("year_month", T.IntegerType())])
CHANGES = T.StructType([
    T.StructField("trans_num", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("known_customer_id", T.LongType()),
    T.StructField("known_merchant_id", T.LongType()),
    T.StructField("known_date_id", T.LongType()),
])
SCHEMAS = STAR_SCHEMAS | {"fact_transactions": MONTHLY_FACT, "changes": CHANGES}

LINE_COLUMNS = [
    "trans_num", "trans_datetime", "amt", "is_fraud", *CARDHOLDER_KEY, "gender", "dob", "job", "city", "state", "lat", "lng", "city_pop",
    *MERCHANT_KEY, "merch_lat", "merch_lng",
]
"""What facts and dimension rows are made of."""

NO_MONTH = 0
"""The month of facts without a known date."""


def star_at(spark: SparkSession, path: str) -> PartedTables:
    """The star schema at ``path`` that loads keep up to date; ``read`` gives its tables."""
    return PartedTables(spark, path, SCHEMAS)


def typed(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields))


def adopt_star(star: PartedTables, tables: dict[str, DataFrame]) -> None:
    """Take over a star schema loaded before, as the first version of ``star``."""
    load = star.new_folder()
    months = tables["dim_date"].select("date_id", (F.year("full_date") * 100 + F.month("full_date")).alias("year_month"))
    fact = tables["fact_transactions"].join(months, "date_id", "left").fillna(NO_MONTH, ["year_month"])
    parts = [p for name in ("dim_customer", "dim_merchant", "dim_date") for p in star.write(load, name, typed(tables[name], name))]
    star.publish([*parts, *star.write(load, "fact_transactions", typed(fact, "fact_transactions"), "year_month")])


def greatest_id(present: DataFrame, id_column: str) -> int:
    return present.agg(F.max(id_column)).first()[0] or 0


def numbered_after(rows: DataFrame, keys: list[str], id_column: str, greatest: int) -> DataFrame:
    """``rows`` with ids that go on from ``greatest``."""
    return hashed_ids(rows.drop(id_column), keys, id_column).withColumn(id_column, F.col(id_column) + greatest)


def matched_ids(lines: DataFrame, keys: dict[str, str], dimension: DataFrame, id_column: str) -> DataFrame:
    """The least matching id for each distinct key of ``lines``; ``keys`` maps its columns to those of ``dimension``.

    Texts compare as in the warehouse.
    """
    def comparable(rows: DataFrame, column: str):
        return text_key(rows[column]) if rows.schema[column].dataType == T.StringType() else rows[column]

    asked = lines.select(*keys).distinct()
    match = [comparable(asked, mine) == comparable(dimension, theirs) for mine, theirs in keys.items()]
    return asked.join(dimension, match).groupBy(*(asked[c] for c in keys)).agg(F.min(dimension[id_column]).alias(id_column))


def load_lines(star: PartedTables, lines: DataFrame) -> DataFrame:
    """Bring ``star`` up to date with staged ``lines`` and return what changed, one row per transaction number.

    The latest version of each transaction counts.  A new line that lacks a cardholder, a merchant or a valid time is left
    out, as in a full build.  ``known_...`` are the dimension ids that a new fact uses and that existed before; they are
    null for added rows and for corrections.  The same lines again change nothing.
    """
    spark, load = star.spark, star.new_folder()
    scratch = f"{star.path}/{load}/scratch"

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    fact = star.read("fact_transactions")
    latest = latest_by_key(lines, "trans_num", VERSION_ORDER, LINE_COLUMNS).withColumn(
        "now", F.struct(F.col("amt").cast("decimal(10,2)").alias("amount"), F.col("is_fraud").cast("int").alias("is_fraud"))
    )
    loaded = fact.groupBy("trans_num").agg(
        F.collect_set(F.struct("amount", "is_fraud")).alias("stored"), F.collect_set("year_month").alias("months")
    )
    differs = F.exists("stored", lambda stored: ~stored.eqNullSafe(F.col("now")))
    news = kept(latest.join(loaded, "trans_num", "left").where(F.col("stored").isNull() | differs).drop("stored"), "news")
    corrected = news.where("months IS NOT NULL").select("trans_num", "now", "months")
    new = fact_lines(news.where("months IS NULL")).withColumnRenamed("__t", "full_date")
    if new.isEmpty() and corrected.isEmpty():
        return spark.createDataFrame([], CHANGES)

    parts, greatest = [], {}
    facts = new.select("trans_num", "now.*", "full_date", *CARDHOLDER_KEY, *MERCHANT_KEY)
    dimensions: list[tuple[str, str, dict[str, str], Callable[[DataFrame], DataFrame]]] = [
        ("dim_customer", "customer_id", {c: c for c in CARDHOLDER_KEY}, customer_dimension),
        ("dim_merchant", "merchant_id", dict(zip(MERCHANT_KEY, ["merchant_name", "category"])), merchant_dimension),
        ("dim_date", "date_id", {"full_date": "full_date"}, date_dimension),
    ]
    for name, id_column, keys, build in dimensions:
        present = star.read(name)
        greatest[id_column] = greatest_id(present, id_column)
        known = kept(matched_ids(new, keys, present, id_column), f"known_{name}")
        missing = new.join(known, list(keys), "left_anti")
        added = numbered_after(build(missing), list(keys.values()), id_column, greatest[id_column])
        parts += star.write(load, name, typed(added, name))
        added = spark.read.schema(SCHEMAS[name]).parquet(f"{star.path}/{parts[-1].folder}")
        # Written, so that Spark knows how few cardholders and merchants there are and leaves the facts in place.
        ids = kept(known.unionByName(matched_ids(missing, keys, added, id_column)), f"ids_{name}")
        if name == "dim_date":
            facts = facts.withColumn("year_month", F.year("full_date") * 100 + F.month("full_date"))
            facts = numbered_after(facts, ["trans_num"], "transaction_id", greatest_id(fact, "transaction_id"))
        facts = facts.join(ids, list(keys)).drop(*keys)
    inserted = star.write(load, "fact_transactions", typed(facts, "fact_transactions"), "year_month")
    parts += inserted

    months = {r.month for r in corrected.select(F.explode("months").alias("month")).distinct().collect()}
    replaced = [p for p in star.state()[1] if p.table_name == "fact_transactions" and p.month in months]
    if months:
        fixed = star.read("fact_transactions", months).join(corrected.select("trans_num", "now"), "trans_num", "left")
        fixed = fixed.withColumns({c: F.when(F.col("now").isNotNull(), F.col(f"now.{c}")).otherwise(F.col(c)) for c in ("amount", "is_fraud")})
        parts += star.write(f"{load}/corrected", "fact_transactions", typed(fixed, "fact_transactions"), "year_month")
    facts = star.read_parts("fact_transactions", inserted)
    changes = facts.withColumn("action", F.lit("inserted")).withColumns({
        f"known_{i}": F.when(F.col(i) <= before, F.col(i)) for i, before in greatest.items()
    }).unionByName(corrected.select("trans_num", "now.*", F.lit("updated").alias("action")), allowMissingColumns=True)
    changed = star.write(load, "changes", typed(changes, "changes"))
    star.publish([*parts, *changed], replaced)
    return spark.read.schema(CHANGES).parquet(f"{star.path}/{changed[0].folder}")


def star_incremental_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Brings the star schema at ``output`` up to date with the delivered lines and returns what changed.

    Where there is no star yet, the one loaded under ``root`` is taken over first.
    """
    star = star_at(spark, output or work_dir(spark, "star-loads"))
    if not star.state()[0]:
        adopt_star(star, {name: read_table(spark, root, name) for name in STAR_SCHEMAS})
    return load_lines(star, read_raw(spark, root))
