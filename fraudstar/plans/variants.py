"""The older, DISTINCT-based star build, kept as explicit variants.

It takes one customer row per distinct combination of all eleven cardholder attributes and
one merchant row per distinct (merchant, category, coordinates), then joins lines on the
natural keys alone.  Those keys are not unique in these variants, so a line is repeated once per
matching variant.  ``fact_distinct_fanout`` measures that repetition per line instead of
materialising the multiplied fact: the copies are the product of two per-key counts, so the
cost stays one row per line however large the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_ymd
from fraudstar.functions.text import text_key
from fraudstar.operators.keys import hashed_ids
from fraudstar.plans.warehouse import (
    CARDHOLDER_KEY,
    CUSTOMER_COLUMNS,
    MERCHANT_COLUMNS,
    MERCHANT_KEY,
    coordinate,
    fact_lines,
)
from fraudstar.sources.tables import read_raw

CUSTOMER_ATTRIBUTES = [
    "first_name", "last_name", "gender", "dob", "job", "street", "city", "state", "lat", "lng", "city_pop",
]
CUSTOMER_TEXTS = ["first_name", "last_name", "gender", "dob", "job", "street", "city", "state"]


def _distinct_groups(lines: DataFrame, texts: list[str], exact: list[str]) -> DataFrame:
    """Distinct rows of ``texts`` (collated, NULL = NULL) and ``exact`` (by value), each text
    shown as the smallest spelling of its group."""
    spelled = lines.select(*texts, *exact).distinct()
    keys = [text_key(c).alias(f"__k{i}") for i, c in enumerate(texts)]
    merged = spelled.groupBy(*keys, *exact).agg(*[F.min(c).alias(c) for c in texts])
    return merged.drop(*[f"__k{i}" for i in range(len(texts))])


def customer_variants(lines: DataFrame) -> DataFrame:
    groups = _distinct_groups(lines, CUSTOMER_TEXTS, ["lat", "lng", "city_pop"])
    dim = groups.select(
        "first_name", "last_name", "gender", parse_ymd("dob").alias("date_of_birth"), "dob", "job", "street",
        "city", "state", coordinate("lat").alias("lat"), coordinate("lng").alias("lng"),
        F.col("city_pop").cast("int").alias("city_pop"), F.col("lat").alias("__lat"), F.col("lng").alias("__lng"),
    )
    ids = hashed_ids(dim, [*CUSTOMER_TEXTS, "__lat", "__lng", "city_pop"], "customer_id")
    return ids.select(*CUSTOMER_COLUMNS)


def merchant_variants(lines: DataFrame) -> DataFrame:
    groups = _distinct_groups(lines, MERCHANT_KEY, ["merch_lat", "merch_lng"])
    dim = groups.select(
        F.col("merchant").alias("merchant_name"), "category",
        coordinate("merch_lat").alias("merch_lat"), coordinate("merch_lng").alias("merch_lng"),
        F.col("merch_lat").alias("__lat"), F.col("merch_lng").alias("__lng"),
    )
    ids = hashed_ids(dim, ["merchant_name", "category", "__lat", "__lng"], "merchant_id")
    return ids.select(*MERCHANT_COLUMNS)


def dim_customer_distinct_build(spark: SparkSession, root: str) -> DataFrame:
    """One customer row per distinct combination of all eleven cardholder attributes."""
    return customer_variants(read_raw(spark, root))


def dim_merchant_distinct_build(spark: SparkSession, root: str) -> DataFrame:
    """One merchant row per distinct merchant, category and exact delivered coordinates."""
    return merchant_variants(read_raw(spark, root))


def fact_distinct_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per loadable line: how many fact rows the DISTINCT-based build makes of it."""
    raw = read_raw(spark, root)
    customers = customer_variants(raw).groupBy(
        *[text_key(c).alias(f"c{i}") for i, c in enumerate(CARDHOLDER_KEY)]
    ).agg(F.count(F.lit(1)).alias("customer_matches"))
    merchants = merchant_variants(raw).groupBy(
        text_key("merchant_name").alias("m0"), text_key("category").alias("m1")
    ).agg(F.count(F.lit(1)).alias("merchant_matches"))
    lines = fact_lines(raw)
    holder_spellings = lines.select(*CARDHOLDER_KEY).distinct()
    holder_counts = holder_spellings.join(
        customers, [text_key(holder_spellings[c]) == customers[f"c{i}"] for i, c in enumerate(CARDHOLDER_KEY)]
    ).select(*[holder_spellings[c] for c in CARDHOLDER_KEY], "customer_matches")
    merchant_spellings = lines.select(*MERCHANT_KEY).distinct()
    merchant_counts = merchant_spellings.join(
        merchants,
        [text_key(merchant_spellings["merchant"]) == merchants["m0"],
         text_key(merchant_spellings["category"]) == merchants["m1"]],
    ).select(*[merchant_spellings[c] for c in MERCHANT_KEY], "merchant_matches")
    joined = lines.join(holder_counts, CARDHOLDER_KEY).join(merchant_counts, MERCHANT_KEY)
    return joined.select(
        "src_file", "row_idx", "trans_num",
        (F.col("customer_matches") * F.col("merchant_matches")).cast("bigint").alias("copies"),
    )
