"""Monitoring views for fraud operations: merchant volume spikes, card time-to-first-fraud, and how
monthly figures grow as deliveries arrive.

The first two start from the current version of each transaction with a card and a valid time (see
``risk.current_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time
from fraudstar.functions.text import with_group_label
from fraudstar.operators.latest import VERSION_ORDER
from fraudstar.plans.risk import current_lines, epoch_seconds
from fraudstar.sources.tables import read_raw

# A spike is an hour more than this many standard deviations above the merchant's baseline.
SPIKE_SIGMAS = 3.0
# The baseline is the merchant's hourly counts over the preceding week (hours without lines
# count as zero).
BASELINE_HOURS = 168
# Hours with fewer lines are never reported, however quiet the merchant usually is.
MIN_SPIKE_LINES = 5


def merchant_hourly_spikes(spark: SparkSession, root: str, sigmas: float = SPIKE_SIGMAS,
                           baseline_hours: int = BASELINE_HOURS, min_lines: int = MIN_SPIKE_LINES) -> DataFrame:
    """Hours in which a merchant's line count exceeds its trailing baseline by ``sigmas``.

    Lines are counted per merchant group and hour first, so the window per merchant runs over
    hours (bounded by the time span), not lines, however busy the merchant.  The baseline mean
    and population deviation cover the ``baseline_hours`` hours before the hour, with hours
    without lines counted as zero; an hour needs a full baseline window after the merchant's
    first line to be judged, and at least ``min_lines`` lines to be reported.
    """
    lines = current_lines(spark, root, ["merchant"]).where(F.col("merchant").isNotNull())
    hour = F.floor(epoch_seconds(F.col("txn_time")) / 3600).cast("bigint")
    spelled = lines.groupBy("merchant", hour.alias("h")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_fraud") == 1).alias("fraud_lines")
    )
    hourly = with_group_label(spelled, "merchant", "merchant_label").groupBy("merchant_label", "h").agg(
        F.sum("lines").alias("lines"), F.sum("fraud_lines").alias("fraud_lines")
    )
    w = Window.partitionBy("merchant_label").orderBy("h").rangeBetween(-baseline_hours, -1)
    first = Window.partitionBy("merchant_label")
    n = F.lit(float(baseline_hours))
    s1 = F.coalesce(F.sum("lines").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("lines") * F.col("lines")).over(w), F.lit(0)).cast("double")
    stats = hourly.select(
        "*",
        (s1 / n).alias("baseline_mean"),
        F.sqrt(F.greatest(s2 / n - (s1 / n) * (s1 / n), F.lit(0.0))).alias("baseline_stddev"),
        F.min("h").over(first).alias("first_hour"),
    )
    judged = stats.where((F.col("h") - F.col("first_hour") >= baseline_hours) & (F.col("lines") >= min_lines))
    spikes = judged.where(
        (F.col("baseline_stddev") > 0)
        & (F.col("lines") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_stddev"))
    )
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.col("h").cast("int"), F.lit(0), F.lit(0)
    )
    return spikes.select(
        F.col("merchant_label").alias("merchant"),
        start.alias("hour_start"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("fraud_lines").cast("bigint").alias("fraud_lines"),
        "baseline_mean",
        "baseline_stddev",
        F.round((F.col("lines") - F.col("baseline_mean")) / F.col("baseline_stddev"), 2).alias("z_score"),
    ).orderBy(F.desc("z_score"), "merchant", "hour_start")


def card_first_fraud_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per card with a fraudulent line: its first line, its first fraud, the days between, the
    genuine lines before the first fraud and the category of the first fraud line."""
    lines = current_lines(spark, root, ["category"])
    fraud = F.col("is_fraud") == 1
    per_card = lines.groupBy("cc_num").agg(
        F.min("txn_time").alias("first_seen"),
        F.min(F.when(fraud, F.struct("txn_time", "trans_num", "category"))).alias("ff"),
    ).where(F.col("ff").isNotNull())
    firsts = per_card.select("cc_num", "first_seen", F.col("ff.txn_time").alias("first_fraud_at"),
                             F.col("ff.category").alias("first_fraud_category"))
    before = lines.join(firsts.select("cc_num", "first_fraud_at"), "cc_num").where(
        (F.col("txn_time") < F.col("first_fraud_at")) & (F.col("is_fraud") == 0)
    ).groupBy("cc_num").agg(F.count(F.lit(1)).alias("n"))
    out = firsts.join(before, "cc_num", "left")
    return out.select(
        "cc_num",
        "first_seen",
        "first_fraud_at",
        F.datediff(F.to_date("first_fraud_at"), F.to_date("first_seen")).cast("int").alias("days_to_first_fraud"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("genuine_lines_before"),
        "first_fraud_category",
    ).orderBy("cc_num")


def monthly_fraud_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's transactions, frauds and fraud loss as known at the end of every later month.

    A transaction counts as its latest version so far.  A new version therefore adds its own figures
    from its month of arrival on and takes those of the version before it back; only the sums of these
    changes, one row per pair of months, are added up over time.
    """
    raw = read_raw(spark, root)
    month = lambda t: F.trunc(F.to_date(t), "month")
    last = raw.agg(F.max(month("arrived_at"))).first()[0]
    versions = raw.where(F.col("trans_num").isNotNull()).groupBy("trans_num", month("arrived_at").alias("known")).agg(
        F.max(F.struct(*VERSION_ORDER, "trans_datetime", "is_fraud", "amt")).alias("v")
    )
    replaced = F.lead("known").over(Window.partitionBy("trans_num").orderBy("known"))
    fraud = F.col("v.is_fraud") == 1
    changes = versions.withColumn("replaced", replaced).select(
        month(parse_trans_time("v.trans_datetime")).alias("txn_month"),
        F.when(fraud, 1).otherwise(0).alias("fraud"),
        F.when(fraud, F.coalesce("v.amt", F.lit(0))).otherwise(0).alias("loss"),
        F.inline(F.array(F.struct(F.col("known").alias("known_month"), F.lit(1).alias("sign")),
                         F.struct(F.col("replaced").alias("known_month"), F.lit(-1).alias("sign")))),
    ).where("txn_month IS NOT NULL AND known_month IS NOT NULL")
    sums = changes.groupBy("txn_month", "known_month").agg(
        F.sum("sign").alias("txns"), F.sum(F.col("sign") * F.col("fraud")).alias("frauds"),
        F.sum(F.col("sign") * F.col("loss")).alias("loss"),
    )
    months = sums.groupBy("txn_month").agg(F.min("known_month").alias("first")).select(
        "txn_month", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("known_month")
    )
    so_far = Window.partitionBy("txn_month").orderBy("known_month")
    return months.join(sums, ["txn_month", "known_month"], "left").select(
        "txn_month", "known_month",
        F.sum("txns").over(so_far).alias("txn_count"), F.sum("frauds").over(so_far).alias("fraud_count"),
        F.sum("loss").over(so_far).cast("decimal(20,2)").alias("fraud_loss"),
    ).where("txn_count > 0")
