"""Amount statistics, outliers and quantiles per merchant category.

Categories are labelled by the smallest spelling of their collation group (see
``with_group_label``), computed over the fixed-size merchant dimension only; facts pick up the
label through a map-side join.  Statistics are aggregated per merchant first and merged per
category from exact decimal sums: the mean is S1 / n and the population variance
(n * S2 - S1^2) / n^2 with an exact numerator, so no cancellation error creeps in however large
the category grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.measures import (
    AMOUNT_COUNT,
    AMOUNT_SQUARES,
    FRAUD_COUNT,
    MAX_AMOUNT,
    MIN_AMOUNT,
    REVENUE,
    TXN_COUNT,
    count,
    mean_money,
    merges,
    partials,
    rate_pct,
)
from fraudstar.functions.text import with_group_label
from fraudstar.sources.tables import Star, open_star

# Outliers lie more than this many population standard deviations above their category mean.
ANOMALY_SIGMAS = 3.0

# Two-sided 95% normal quantile for the Wilson score interval.
WILSON_Z = 1.96


def merchant_categories(star: Star) -> DataFrame:
    """merchant_id -> category label (NULL for a NULL category)."""
    labelled = with_group_label(star.merchant.select("merchant_id", "category"), "category", "category_label")
    return labelled.select("merchant_id", F.col("category_label").alias("category"))


def _per_category(star: Star, measures) -> DataFrame:
    per_merchant = star.per_key("merchant_id", measures)
    return per_merchant.join(merchant_categories(star), "merchant_id").groupBy("category").agg(*merges(measures))


def _moments(star: Star) -> DataFrame:
    """Per category: n, mean and population standard deviation of non-NULL amounts."""
    agg = _per_category(star, [AMOUNT_COUNT, REVENUE, AMOUNT_SQUARES, MIN_AMOUNT, MAX_AMOUNT])
    n = F.col("amount_count").cast("decimal(20,0)")
    s1 = F.col("revenue").cast("decimal(30,2)")
    s2 = F.col("amount_squares").cast("decimal(34,4)")
    spread = (n * s2 - s1 * s1).cast("double")
    nd = F.col("amount_count").cast("double")
    has = F.col("amount_count") > 0
    return agg.select(
        "category",
        count("amount_count").alias("amount_count"),
        F.when(has, s1.cast("double") / nd).alias("mean_amount"),
        F.when(has, F.sqrt(F.greatest(spread, F.lit(0.0))) / nd).alias("stddev_amount"),
        F.col("min_amount").cast("decimal(10,2)").alias("min_amount"),
        F.col("max_amount").cast("decimal(10,2)").alias("max_amount"),
    )


def category_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population standard deviation, minimum and maximum amount per category."""
    return _moments(open_star(spark, root)).orderBy(F.asc_nulls_first("category"))


def _scores(star: Star, sigmas: float) -> DataFrame:
    stats = _moments(star).where(
        F.col("category").isNotNull() & (F.col("stddev_amount") > 0)
    ).select("category", "mean_amount", "stddev_amount")
    facts = star.fact.where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    # Both lookups are bounded by the fixed merchant dimension, so they are broadcast.
    joined = facts.join(F.broadcast(merchant_categories(star)), "merchant_id").join(F.broadcast(stats), "category")
    amount = F.col("amount").cast("double")
    outliers = joined.where(amount > F.col("mean_amount") + F.lit(sigmas) * F.col("stddev_amount"))
    return outliers.select(
        "transaction_id",
        "category",
        "amount",
        F.col("is_fraud").cast("int").alias("is_fraud"),
        "mean_amount",
        "stddev_amount",
        F.round((amount - F.col("mean_amount")) / F.col("stddev_amount"), 2).alias("z_score"),
    )


def amount_anomaly_scores(spark: SparkSession, root: str, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Transactions more than ``sigmas`` population standard deviations above their category
    mean, with their z-scores.  The statistics include the outliers themselves."""
    return _scores(open_star(spark, root), sigmas).orderBy(F.desc("z_score"), "transaction_id")


def amount_anomaly_summary(spark: SparkSession, root: str, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Per category with outliers: how many, how many fraudulent, their rate, mean and top z."""
    scores = _scores(open_star(spark, root), sigmas)
    agg = scores.groupBy("category").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.sum("is_fraud").alias("fraud_count"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.max("z_score").alias("max_z_score"),
    )
    return agg.select(
        "category",
        count("anomaly_count").alias("anomaly_count"),
        count("fraud_count").alias("fraud_count"),
        rate_pct("fraud_count", "anomaly_count").alias("fraud_rate_pct"),
        mean_money("amount_sum", "amount_n").alias("avg_amount"),
        "max_z_score",
    ).orderBy(F.desc("anomaly_count"), "category")


# Quantiles reported, as whole percents.
QUANTILE_PERCENTS = (50, 90, 99)


def amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of amount per category.

    The q-quantile is the smallest amount a with at least q * n amounts <= a.  Amounts are first
    counted per (category, amount), which bounds each category's window by its number of
    distinct amounts rather than its number of rows; a running count then finds the ranks.
    """
    star = open_star(spark, root)
    facts = star.fact.where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    per_merchant_amount = facts.groupBy("merchant_id", "amount").agg(F.count(F.lit(1)).alias("k"))
    per_amount = (
        per_merchant_amount.join(F.broadcast(merchant_categories(star)), "merchant_id")
        .groupBy("category", "amount")
        .agg(F.sum("k").alias("k"))
    )
    running = Window.partitionBy("category").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_amount.select(
        "category",
        "amount",
        F.sum("k").over(running).alias("at_most"),
        F.sum("k").over(Window.partitionBy("category")).alias("n"),
    )
    picks = []
    for pct in QUANTILE_PERCENTS:
        rank = F.floor((F.col("n") * pct + 99) / 100)
        picks.append(F.min(F.when(F.col("at_most") >= rank, F.col("amount"))).alias(f"p{pct}"))
    agg = ranked.groupBy("category").agg(F.first("n").alias("amount_count"), *picks)
    return agg.select(
        "category",
        count("amount_count").alias("amount_count"),
        *[F.col(f"p{p}").cast("decimal(10,2)").alias(f"p{p}") for p in QUANTILE_PERCENTS],
    ).orderBy(F.asc_nulls_first("category"))


def wilson_interval(successes: Column, trials: Column, z: float = WILSON_Z) -> tuple[Column, Column]:
    """Ends of the Wilson score interval of a rate at normal quantile ``z``."""
    n = trials.cast("double")
    p = successes.cast("double") / n
    z2 = z * z
    centre = p + z2 / (2 * n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return (centre - half) / (1 + z2 / n), (centre + half) / (1 + z2 / n)


def fraud_rate_wilson_interval(spark: SparkSession, root: str, z: float = WILSON_Z) -> DataFrame:
    """Fraud rate per category with a Wilson score interval at normal quantile ``z``."""
    agg = _per_category(open_star(spark, root), [TXN_COUNT, FRAUD_COUNT])
    low, high = wilson_interval(F.col("fraud_count"), F.col("txn_count"), z)
    return agg.select(
        "category",
        count("txn_count").alias("txn_count"),
        count("fraud_count").alias("fraud_count"),
        (F.col("fraud_count").cast("double") / F.col("txn_count").cast("double")).alias("fraud_rate"),
        low.alias("wilson_low"),
        high.alias("wilson_high"),
    ).orderBy(F.asc_nulls_first("category"))


def merchant_fraud_rate_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's monthly fraud rate against all its earlier months; a shift is significant
    if the Wilson intervals of the two rates don't touch."""
    star = open_star(spark, root)
    per_second = star.fact.where("merchant_id IS NOT NULL AND date_id IS NOT NULL").groupBy("merchant_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_fraud") == 1).alias("k")
    )
    months = star.date.select("date_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).dropna()
    monthly = per_second.join(months, "date_id").groupBy("merchant_id", "year", "month").agg(
        F.sum("n").alias("txn_count"), F.sum("k").alias("fraud_count")
    )
    earlier = Window.partitionBy("merchant_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    compared = monthly.join(star.merchant.select("merchant_id", "merchant_name"), "merchant_id").select(
        "merchant_id", "merchant_name", "year", "month", "txn_count", "fraud_count",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"prior_{c}") for c in ("txn_count", "fraud_count")),
        (F.col("fraud_count") / F.col("txn_count")).alias("fraud_rate"),
    )
    prior = F.when(F.col("prior_txn_count") > 0, F.col("prior_txn_count"))
    low, high = wilson_interval(F.col("fraud_count"), F.col("txn_count"))
    prior_low, prior_high = wilson_interval(F.col("prior_fraud_count"), prior)
    return compared.select(
        "*", (F.col("fraud_rate") - F.col("prior_fraud_count") / prior).alias("rate_change"),
        ((low > prior_high) | (high < prior_low)).alias("significant"),
    )
