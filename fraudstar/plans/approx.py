"""Cheap approximate summaries for the whole history.

- Distinct active cards per month: HyperLogLog++ (``approx_count_distinct``), a mergeable sketch
  of fixed size per group, at 1% relative standard deviation, so the 5% bound is five standard
  deviations even for months with millions of cards.
- Amount quantiles per category: Greenwald-Khanna (``percentile_approx``) with a rank error of
  1/10000 of the group, far inside the one percent the dashboard needs.
- Heavy-hitter merchants: lines per merchant spelling are counted with map-side combining and
  merged under the collation.  Merchants are a fixed, small set, so these counts are exact at the
  cost of a sketch; only the rows above the threshold are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time
from fraudstar.functions.text import group_texts
from fraudstar.plans.anomalies import merchant_categories
from fraudstar.sources.tables import open_star, read_raw

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def approx_distinct_cards_by_month(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct cards per transaction month."""
    t = parse_trans_time("trans_datetime")
    lines = read_raw(spark, root).select(t.alias("t"), "cc_num").where(F.col("t").isNotNull())
    agg = lines.groupBy(F.year("t").alias("year"), F.month("t").alias("month")).agg(
        F.approx_count_distinct("cc_num", rsd).cast("double").alias("approx_cards")
    )
    return agg.orderBy("year", "month")


def approx_amount_quantiles_by_category(spark: SparkSession, root: str,
                                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per category."""
    star = open_star(spark, root)
    facts = star.fact.where(F.col("merchant_id").isNotNull()).join(F.broadcast(merchant_categories(star)), "merchant_id")
    agg = facts.groupBy("category").agg(
        F.count("amount").alias("amount_count"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).where(F.col("amount_count") > 0)
    return agg.select(
        "category",
        F.col("amount_count").cast("bigint").alias("amount_count"),
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    ).orderBy(F.asc_nulls_first("category"))


def approx_top_merchants_by_volume(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Merchant groups holding at least ``share`` of all lines, with their line counts."""
    raw = read_raw(spark, root)
    per_group = group_texts(raw, ["merchant"], [], [F.count(F.lit(1)).alias("lines")], [F.sum("lines").alias("lines")])
    total = F.sum("lines").over(Window.partitionBy())
    shares = per_group.select("merchant", "lines", total.alias("n"))
    return shares.where(F.col("lines") >= F.lit(share) * F.col("n")).select(
        "merchant", F.col("lines").cast("double").alias("approx_lines")
    ).orderBy(F.desc("approx_lines"))
