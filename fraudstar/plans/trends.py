"""Reports over monthly series and rankings: moving averages, year-to-date, growth, ranks and
loss concentration.

The windows run over already aggregated rows (one per month, category or merchant), whose
number is bounded by the fixed time span or the fixed merchant dimension, so an unpartitioned
window over them is cheap.  Averages over a window are the exact sum divided by the row count,
rounded once, so Spark's decimal average (which rounds to six places first) never moves a cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.measures import (
    FRAUD_COUNT,
    FRAUD_LOSS,
    REVENUE,
    count,
    money,
    share_pct,
)
from fraudstar.plans.reports import by_merchant
from fraudstar.sources.tables import open_star


def _monthly(spark: SparkSession, root: str, measures) -> DataFrame:
    star = open_star(spark, root)
    return star.per_calendar(measures, ["year", "month"])


def monthly_moving_average(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Trailing means over this month and the ``months - 1`` months with facts before it."""
    monthly = _monthly(spark, root, [REVENUE, FRAUD_COUNT]).select(
        "year", "month", money("revenue").alias("revenue"), count("fraud_count").alias("fraud_count")
    )
    w = Window.orderBy("year", "month").rowsBetween(-(months - 1), 0)
    revenue_n = F.count("revenue").over(w).cast("decimal(20,0)")
    fraud_n = F.count("fraud_count").over(w).cast("decimal(20,0)")
    revenue_ma = F.round(F.try_divide(F.sum("revenue").over(w), revenue_n), 2).cast("decimal(20,2)")
    fraud_ma = F.round(F.try_divide(F.sum("fraud_count").over(w).cast("decimal(20,0)"), fraud_n), 0)
    return monthly.select(
        "year",
        "month",
        "revenue",
        revenue_ma.alias("revenue_ma"),
        "fraud_count",
        fraud_ma.cast("decimal(20,0)").alias("fraud_ma"),
    ).orderBy("year", "month")


def revenue_year_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue within each year and each month's share of its year."""
    monthly = _monthly(spark, root, [REVENUE]).select("year", "month", money("revenue").alias("revenue"))
    running = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    whole_year = Window.partitionBy("year")
    return monthly.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(running).cast("decimal(20,2)").alias("revenue_ytd"),
        share_pct(F.col("revenue"), F.sum("revenue").over(whole_year)).alias("year_share_pct"),
    ).orderBy("year", "month")


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change against the nearest earlier month with facts."""
    monthly = _monthly(spark, root, [REVENUE]).select("year", "month", money("revenue").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    with_prev = monthly.withColumn("prev_revenue", prev)
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(20,2)")
    growth = share_pct(change, F.when(F.col("prev_revenue") != 0, F.col("prev_revenue")), "decimal(20,2)")
    return with_prev.select("year", "month", "revenue", "prev_revenue", growth.alias("growth_pct")).orderBy(
        "year", "month"
    )


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by rounded revenue and by rounded fraud rate; ties share a rank."""
    agg = by_merchant(open_star(spark, root), ["revenue", "txn_count", "fraud_rate_pct"])
    by_revenue = Window.orderBy(F.desc_nulls_last("revenue"))
    by_rate = Window.orderBy(F.desc_nulls_last("fraud_rate_pct"))
    return agg.select(
        "category",
        "revenue",
        "txn_count",
        "fraud_rate_pct",
        F.rank().over(by_revenue).cast("bigint").alias("revenue_rank"),
        F.rank().over(by_rate).cast("bigint").alias("fraud_rank"),
    ).orderBy("revenue_rank", F.asc_nulls_first("category"))


def fraud_loss_pareto_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants by descending fraud loss with cumulative loss and cumulative share."""
    star = open_star(spark, root)
    per_merchant = (
        star.per_key("merchant_id", [FRAUD_LOSS])
        .join(star.merchant.select("merchant_id"), "merchant_id")
        .where(F.col("fraud_loss") > 0)
        .select("merchant_id", money("fraud_loss").alias("fraud_loss"))
    )
    order = Window.orderBy(F.desc("fraud_loss"), "merchant_id")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum("fraud_loss").over(running).cast("decimal(20,2)")
    total = F.sum("fraud_loss").over(Window.partitionBy())
    return per_merchant.select(
        "merchant_id",
        "fraud_loss",
        F.row_number().over(order).cast("bigint").alias("loss_rank"),
        cumulative.alias("cumulative_loss"),
        share_pct(cumulative, total).alias("cumulative_share_pct"),
    ).orderBy("loss_rank")
