"""Data-quality views of the delivered feed, before anything is loaded into the star schema.

All jobs read ``card_txn_raw`` (one row per delivered CSV line with its file name and arrival
time) under ``root``.  Repeated deliveries and re-sent transactions are reported rather than
silently merged; the latest-version job is the one place where versions are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time
from fraudstar.functions.geo import haversine_km
from fraudstar.functions.measures import rate_pct
from fraudstar.functions.text import text_key, with_group_label, with_group_labels
from fraudstar.operators.upsert import merge_into_current, read_current
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_raw

CARDHOLDER_KEY = ["first_name", "last_name", "street"]


def _is_fraud() -> Column:
    return (F.col("is_fraud") == 1).cast("int")


def value_text(c: str, kind: str) -> Column:
    """A column's values as text that is equal for equal values: -0.0 reads as 0.0."""
    col = F.col(c)
    if kind in ("double", "float"):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def staging_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of the feed.

    One scan: each row is unpivoted to (column, value) pairs, which are counted per distinct
    value with map-side combining, then per column.  Values compare exactly: strings by their
    bytes, numbers by value (doubles are normalised so that -0.0 equals 0.0).
    """
    raw = read_raw(spark, root)
    types = dict(raw.dtypes)

    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(c, types[c]).alias("value")) for c in raw.columns])).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    return per_column.select(
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
    )


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Files in which some line (src_file, row_idx) occurs more than once."""
    lines = read_raw(spark, root).groupBy("src_file", "row_idx").agg(F.count(F.lit(1)).alias("copies"))
    per_file = lines.groupBy("src_file").agg(
        F.sum("copies").alias("total_lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_file.select(
        "src_file",
        F.col("total_lines").cast("bigint").alias("total_lines"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("total_lines") - F.col("distinct_lines")).cast("bigint").alias("repeated_lines"),
    ).where(F.col("repeated_lines") > 0).orderBy("src_file")


def resent_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction numbers delivered in two or more files, with arrival span and label change."""
    raw = read_raw(spark, root).where(F.col("trans_num").isNotNull())
    per_file = raw.groupBy("trans_num", "src_file").agg(
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
        F.min("is_fraud").alias("lo"),
        F.max("is_fraud").alias("hi"),
    )
    per_txn = per_file.groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("first").alias("first_arrived_at"),
        F.max("last").alias("last_arrived_at"),
        (F.max("hi") != F.min("lo")).alias("label_changed"),
    )
    return per_txn.where(F.col("files") >= 2).select(
        "trans_num", F.col("files").cast("bigint").alias("files"), "first_arrived_at", "last_arrived_at",
        F.coalesce("label_changed", F.lit(False)).alias("label_changed"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines and fraudulent lines per number of calendar days from transaction to delivery."""
    raw = read_raw(spark, root)
    txn_date = F.to_date(parse_trans_time("trans_datetime"))
    lateness = F.datediff(F.to_date("arrived_at"), txn_date).alias("lateness_days")
    agg = raw.groupBy(lateness).agg(F.count(F.lit(1)).alias("lines"), F.sum(_is_fraud()).alias("fraud_lines"))
    return agg.select(
        F.col("lateness_days").cast("int").alias("lateness_days"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("fraud_lines").cast("bigint").alias("fraud_lines"),
    ).orderBy(F.asc_nulls_first("lateness_days"))


def staging_latest_by_trans_num(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The current version of every transaction: its latest delivered line, merged into ``target``."""
    return merge_latest(spark, read_raw(spark, root), target or work_dir(spark, "current-versions"))


def merge_latest(spark: SparkSession, updates: DataFrame, target: str) -> DataFrame:
    """Upsert delivered lines into the current-version table at ``target`` by trans_num.

    New transaction numbers are inserted and later versions replace earlier ones; merging the same
    lines again changes nothing.  Returns the table after the merge.
    """
    merge_into_current(spark, updates, target)
    return read_current(spark, target)


def customer_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cardholders whose gender, birth date, job, place, coordinates or city size differ
    between their lines; one row per cardholder and attribute with two or more values."""
    raw = read_raw(spark, root).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("street").isNotNull()
    )
    attrs = ["gender", "dob", "job", "city", "state", "zip", "lat", "lng", "city_pop"]
    types = dict(raw.dtypes)
    stacked = raw.select(
        *CARDHOLDER_KEY,
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), value_text(a, types[a]).alias("value")) for a in attrs
        ])).alias("s"),
    ).select(*CARDHOLDER_KEY, "s.attribute", "s.value").where(F.col("value").isNotNull())
    spelled = stacked.groupBy(*CARDHOLDER_KEY, "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    labelled = with_group_labels(spelled, CARDHOLDER_KEY, [f"{c}_label" for c in CARDHOLDER_KEY])
    values = labelled.groupBy(
        *[f"{c}_label" for c in CARDHOLDER_KEY], "attribute", text_key("value").alias("value_key")
    ).agg(F.count(F.lit(1)).alias("spellings"))
    counted = values.groupBy(*[f"{c}_label" for c in CARDHOLDER_KEY], "attribute").agg(
        F.count(F.lit(1)).alias("value_count")
    )
    return counted.where(F.col("value_count") >= 2).select(
        *[F.col(f"{c}_label").alias(c) for c in CARDHOLDER_KEY],
        "attribute",
        F.col("value_count").cast("bigint").alias("value_count"),
    )


VARIANT_COLUMNS = ["merchant", "category", "first_name", "last_name", "street", "city", "state", "gender", "job"]


def collation_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Text values that differ only by case, accents or trailing spaces, per column."""
    raw = read_raw(spark, root)
    stacked = raw.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in VARIANT_COLUMNS
        ])).alias("s")
    ).select("s.column_name", "s.spelling").where(F.col("spelling").isNotNull())
    spellings = stacked.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("lines"))
    group = Window.partitionBy("column_name", text_key("spelling"))
    out = spellings.select(
        "column_name",
        "spelling",
        F.min("spelling").over(group).alias("group_spelling"),
        F.count(F.lit(1)).over(group).alias("variants"),
        F.col("lines").cast("bigint").alias("lines"),
    )
    return out.where(F.col("variants") >= 2).drop("variants").orderBy("column_name", "group_spelling", "spelling")


def merchant_multi_category(spark: SparkSession, root: str) -> DataFrame:
    """Merchant names that trade under two or more categories."""
    raw = read_raw(spark, root).where(F.col("merchant").isNotNull() & F.col("category").isNotNull())
    pairs = raw.groupBy("merchant", "category").agg(F.count(F.lit(1)).alias("lines"))
    labelled = with_group_label(pairs, "category", "category_label")
    per_merchant = labelled.groupBy(text_key("merchant").alias("merchant_key")).agg(
        F.min("merchant").alias("merchant"),
        F.count_distinct("category_label").alias("category_count"),
        F.sum("lines").alias("lines"),
    )
    return per_merchant.where(F.col("category_count") >= 2).select(
        "merchant",
        F.col("category_count").cast("bigint").alias("category_count"),
        F.col("lines").cast("bigint").alias("lines"),
    ).orderBy("merchant")


def cardholder_address_history(spark: SparkSession, root: str) -> DataFrame:
    """Each cardholder's distinct (city, state, zip) with first and last transaction time."""
    raw = read_raw(spark, root)
    lines = raw.select(
        *CARDHOLDER_KEY, "city", "state", "zip", parse_trans_time("trans_datetime").alias("t")
    ).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("street").isNotNull()
        & F.col("t").isNotNull()
    )
    places = ["city", "state", "zip"]
    spelled = lines.groupBy(*CARDHOLDER_KEY, *places).agg(
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"), F.count(F.lit(1)).alias("lines")
    )
    holders = with_group_labels(spelled, CARDHOLDER_KEY, [f"{c}_label" for c in CARDHOLDER_KEY])
    keyed = holders.groupBy(
        *[f"{c}_label" for c in CARDHOLDER_KEY], *[text_key(p).alias(f"{p}_key") for p in places]
    ).agg(
        *[F.min(p).alias(p) for p in places],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("lines").alias("lines"),
    )
    return keyed.select(
        *[F.col(f"{c}_label").alias(c) for c in CARDHOLDER_KEY],
        *places,
        "first_seen",
        "last_seen",
        F.col("lines").cast("bigint").alias("lines"),
    )


# Width of the distance bands, in km.
DISTANCE_BAND_KM = 10


def customer_merchant_distance_bands(spark: SparkSession, root: str, band_km: int = DISTANCE_BAND_KM) -> DataFrame:
    """Fraud rate by great-circle distance between cardholder home and transaction location."""
    raw = read_raw(spark, root).where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("merch_lat").isNotNull() & F.col("merch_lng").isNotNull()
    )
    km = haversine_km(F.col("lat"), F.col("lng"), F.col("merch_lat"), F.col("merch_lng"))
    band = (F.floor(km / band_km) * band_km).cast("int").alias("band_km")
    agg = raw.groupBy(band).agg(F.count(F.lit(1)).alias("lines"), F.sum(_is_fraud()).alias("fraud_lines"))
    return agg.select(
        "band_km",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("fraud_lines").cast("bigint").alias("fraud_lines"),
        rate_pct("fraud_lines", "lines").alias("fraud_rate_pct"),
    ).orderBy("band_km")
