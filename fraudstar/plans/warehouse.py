"""Building the star schema from staged lines.

``dim_customer``: one row per cardholder (first name, last name, street), attributes taken as
independent minima.  ``dim_merchant``: one row per (merchant, category) at the mean
coordinates.  ``dim_date``: one row per distinct valid transaction second.  ``fact_transactions``:
one row per staged line that has a cardholder, a merchant and a valid time, with the three
natural keys swapped for dimension ids.  Keys compare under the warehouse collation, so
spellings that differ only by case, accents or trailing spaces are one cardholder or merchant.

Plans:

- The customer build first takes the distinct attribute combinations (a hash aggregate that
  collapses a million lines per unit of scale to a few thousand), so the collation-aware
  aggregate only sorts those.
- The date id is the time's digits ``yyyyMMddHHmmss``: unique, positive, and computable from a
  line directly, so the fact never joins the date dimension (which grows with the data).
- The fact joins the merchant map, which is bounded by the fixed merchant dimension, by
  broadcast, and the customer map on exact spellings.  Dimension ids are numbered in hash
  buckets so no task receives a skewed share; fact ids come from file names and line numbers.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import calendar_columns, parse_trans_time, parse_ymd
from fraudstar.functions.text import text_key
from fraudstar.operators.keys import hashed_ids, ordered_keys
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_raw

CARDHOLDER_KEY = ["first_name", "last_name", "street"]
MERCHANT_KEY = ["merchant", "category"]
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "gender", "date_of_birth", "job",
    "street", "city", "state", "lat", "lng", "city_pop",
]
MERCHANT_COLUMNS = ["merchant_id", "merchant_name", "category", "merch_lat", "merch_lng"]
DATE_COLUMNS = ["date_id", "full_date", "year", "month", "day", "hour", "weekday", "is_weekend"]
FACT_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "date_id", "amount", "trans_num", "is_fraud"]


def coordinate(c: str | Column) -> Column:
    """A coordinate rounded half up to 6 places."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(9,6)")


def least_text(c: str) -> Column:
    """The least value under the warehouse collation, shown as its smallest spelling."""
    tagged = F.when(F.col(c).isNotNull(), F.struct(text_key(c).alias("k"), F.col(c).alias("v")))
    return F.min(tagged)["v"]


def date_key(ts: str | Column) -> Column:
    """The date id of a transaction second: its digits yyyyMMddHHmmss."""
    t = F.col(ts) if isinstance(ts, str) else ts
    parts = [(F.year(t), 10**10), (F.month(t), 10**8), (F.dayofmonth(t), 10**6),
             (F.hour(t), 10**4), (F.minute(t), 10**2), (F.second(t), 1)]
    total = None
    for part, scale in parts:
        term = part.cast("bigint") * F.lit(scale)
        total = term if total is None else total + term
    return total


def customer_dimension(lines: DataFrame) -> DataFrame:
    """One row per cardholder key group (NULL parts are values of their own)."""
    attrs = ["gender", "dob", "job", "city", "state", "lat", "lng", "city_pop"]
    combos = lines.select(*CARDHOLDER_KEY, *attrs).distinct()
    keys = [text_key(c).alias(f"__k{i}") for i, c in enumerate(CARDHOLDER_KEY)]
    agg = combos.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in CARDHOLDER_KEY],
        *[least_text(c).alias(c) for c in ["gender", "job", "city", "state"]],
        F.min("dob").alias("dob"),
        F.min("lat").alias("lat"),
        F.min("lng").alias("lng"),
        F.min("city_pop").alias("city_pop"),
    )
    dim = agg.select(
        *CARDHOLDER_KEY, "gender", parse_ymd("dob").alias("date_of_birth"), "job", "city", "state",
        coordinate("lat").alias("lat"), coordinate("lng").alias("lng"), F.col("city_pop").cast("int").alias("city_pop"),
    )
    return hashed_ids(dim, CARDHOLDER_KEY, "customer_id").select(*CUSTOMER_COLUMNS)


def merchant_dimension(lines: DataFrame) -> DataFrame:
    """One row per (merchant, category) group at the mean of its transaction coordinates."""
    spelled = lines.groupBy(*MERCHANT_KEY).agg(
        F.sum("merch_lat").alias("lat_sum"), F.count("merch_lat").alias("lat_n"),
        F.sum("merch_lng").alias("lng_sum"), F.count("merch_lng").alias("lng_n"),
    )
    merged = spelled.groupBy(text_key("merchant").alias("__k0"), text_key("category").alias("__k1")).agg(
        F.min("merchant").alias("merchant_name"), F.min("category").alias("category"),
        (F.sum("lat_sum") / F.sum("lat_n")).alias("merch_lat"),
        (F.sum("lng_sum") / F.sum("lng_n")).alias("merch_lng"),
    )
    dim = merged.select("merchant_name", "category", coordinate("merch_lat").alias("merch_lat"),
                        coordinate("merch_lng").alias("merch_lng"))
    return hashed_ids(dim, ["merchant_name", "category"], "merchant_id").select(*MERCHANT_COLUMNS)


def date_dimension(lines: DataFrame) -> DataFrame:
    """One row per distinct valid transaction second, with calendar attributes."""
    times = lines.select(parse_trans_time("trans_datetime").alias("full_date")).where(
        F.col("full_date").isNotNull()
    ).distinct()
    return times.select(date_key("full_date").alias("date_id"), "full_date", *calendar_columns("full_date"))


def fact_lines(lines: DataFrame) -> DataFrame:
    """Lines that can be loaded: cardholder and merchant keys present and a valid time."""
    present = F.lit(True)
    for c in [*CARDHOLDER_KEY, *MERCHANT_KEY]:
        present = present & F.col(c).isNotNull()
    return lines.where(present).withColumn("__t", parse_trans_time("trans_datetime")).where(F.col("__t").isNotNull())


def _id_map(spellings: DataFrame, dim: DataFrame, pairs: list[tuple[str, str]], id_col: str) -> DataFrame:
    """Exact spelling tuple -> dimension id, matching keys under the collation."""
    cond = None
    for line_col, dim_col in pairs:
        c = text_key(spellings[line_col]) == text_key(dim[dim_col])
        cond = c if cond is None else cond & c
    return spellings.join(dim.select(id_col, *[d for _, d in pairs]), cond).select(
        *[spellings[c] for c, _ in pairs], dim[id_col]
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``transaction_id`` that depends on what was delivered, not on how it is read.

    Files are taken by name; each has one range of ids per copy of its lines, in line order.  Only the
    copies of one line are numbered together, and the ranges come from one row per file.
    """
    copies = Window.partitionBy("src_file", "row_idx").orderBy(*[c for c in lines.columns if c not in ("src_file", "row_idx")])
    numbered = lines.withColumn("__copy", F.row_number().over(copies) - 1)
    per_line = lines.groupBy("src_file", "row_idx").agg(F.count(F.lit(1)).alias("copies"))
    files = per_line.groupBy("src_file").agg((F.max("row_idx") + 1).alias("__span"), F.max("copies").alias("copies"))
    before = Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    ranges = files.select(
        F.col("src_file").alias("__file"), "__span",
        F.coalesce(F.sum(F.col("__span") * F.col("copies")).over(before), F.lit(0)).alias("__first"),
    )
    number = F.col("__first") + F.col("__copy") * F.col("__span") + F.col("row_idx") + 1
    return numbered.join(ranges, F.col("src_file") == F.col("__file")).withColumn("transaction_id", number.cast("bigint")).drop(
        "__copy", "__file", "__span", "__first"
    )


def fact_table(lines: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Facts for ``lines`` against the given customer and merchant dimensions.

    Loading the same deliveries again gives the same ids (see ``numbered_lines``).
    """
    needed = [*CARDHOLDER_KEY, *MERCHANT_KEY, "trans_datetime", "amt", "trans_num", "is_fraud"]
    loadable = fact_lines(numbered_lines(lines.select("src_file", "row_idx", *needed)))
    spellings = fact_lines(lines.select(*needed))
    cust_map = _id_map(
        spellings.select(*CARDHOLDER_KEY).distinct(), customers,
        [(c, c) for c in CARDHOLDER_KEY], "customer_id",
    )
    merch_map = _id_map(
        spellings.select(*MERCHANT_KEY).distinct(), merchants,
        [("merchant", "merchant_name"), ("category", "category")], "merchant_id",
    )
    joined = loadable.join(cust_map, CARDHOLDER_KEY).join(merch_map, MERCHANT_KEY)
    return joined.select(
        "transaction_id", "customer_id", "merchant_id", date_key("__t").alias("date_id"),
        F.col("amt").cast("decimal(10,2)").alias("amount"), "trans_num",
        F.col("is_fraud").cast("int").alias("is_fraud"),
    )


@dataclass(frozen=True)
class StarBuild:
    customers: DataFrame
    merchants: DataFrame
    dates: DataFrame


def build_dimensions(lines: DataFrame) -> StarBuild:
    return StarBuild(customer_dimension(lines), merchant_dimension(lines), date_dimension(lines))


def with_month(fact: DataFrame) -> DataFrame:
    """The fact with ``year_month`` (yyyyMM of the transaction), the column it is partitioned by.

    Rows are brought together by month, large months split, so that a task writes few files of a good size.
    """
    return fact.withColumn("year_month", (F.col("date_id") / F.lit(10**8)).cast("int")).hint("rebalance", F.col("year_month"))


# --- jobs ---------------------------------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def dim_customer_build(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds the customer dimension from the delivered lines and writes it to ``output``."""
    dim = customer_dimension(read_raw(spark, root))
    return _written(spark, dim, output or work_dir(spark, "dim_customer"))


def dim_merchant_build(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    dim = merchant_dimension(read_raw(spark, root))
    return _written(spark, dim, output or work_dir(spark, "dim_merchant"))


def dim_date_build(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    dim = date_dimension(read_raw(spark, root))
    return _written(spark, dim, output or work_dir(spark, "dim_date"))


def fact_transactions_build(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Builds and writes the three dimensions, then the fact against the written dimensions,
    partitioned by transaction month.  Returns the fact.  What was left out, and why, is written beside
    it as ``fact_left_out``."""
    out = output or work_dir(spark, "star")
    raw = read_raw(spark, root)
    customers = _written(spark, customer_dimension(raw), f"{out}/dim_customer")
    merchants = _written(spark, merchant_dimension(raw), f"{out}/dim_merchant")
    _written(spark, date_dimension(raw), f"{out}/dim_date")
    fact = _written(spark, with_month(fact_table(raw, customers, merchants)), f"{out}/fact_transactions", ["year_month"])
    _written(spark, fact_left_out(raw), f"{out}/fact_left_out")
    return fact.select(*FACT_COLUMNS)


def fact_left_out(lines: DataFrame) -> DataFrame:
    """What the fact load does with ``lines``: how many are loaded or left out, and for which reasons.

    One row per outcome, counted in one pass; a line that lacks several things counts under each.
    """
    required = ["first_name", "last_name", "street", "merchant", "category"]
    outcomes = {f"null_{c}": F.col(c).isNull() for c in [*required, "trans_datetime"]}
    outcomes["bad_trans_datetime"] = F.col("trans_datetime").isNotNull() & parse_trans_time("trans_datetime").isNull()
    left_out = functools.reduce(operator.or_, outcomes.values())
    outcomes = {"staged": F.lit(True), "loaded": ~left_out, "left_out": left_out} | outcomes
    counts = lines.agg(*(
        F.struct(
            F.lit(name).alias("outcome"),
            F.count_if(met).alias("lines"),
            F.count_if(met & (F.col("is_fraud") == 1)).alias("fraud_lines"),
            F.coalesce(F.sum(F.when(met, F.col("amt"))), F.lit(0)).cast("decimal(20,2)").alias("amount"),
        ).alias(name)
        for name, met in outcomes.items()
    ))
    return counts.select(F.inline(F.array(*outcomes)))


def fact_left_out_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts for every delivered line in the fact load."""
    return fact_left_out(read_raw(spark, root))


def surrogate_key_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Keys 1, 2, 3 ... for the distinct transaction numbers in code-point order, numbered over
    a distributed sort so that no single task sees all of them."""
    numbers = read_raw(spark, root).select("trans_num").where(F.col("trans_num").isNotNull()).distinct()
    return ordered_keys(numbers, "trans_num", "key_id")
