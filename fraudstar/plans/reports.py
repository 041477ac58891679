"""Revenue and fraud reports over the star schema.

Every report counts fact rows (a transaction loaded twice counts twice) and joins the
dimensions it needs with inner joins, so facts whose key is NULL or has no dimension row are
left out.  Money and percentages are exact and rounded once, half away from zero.  Text
attributes (category, state, gender, job) group under the warehouse collation and show their
smallest spelling.

Each function takes ``(spark, root)``, where ``root`` holds the four star tables, and returns a
lazy DataFrame.  Facts are aggregated by their foreign key before any join (see
``fraudstar.operators.rollup``), so no report shuffles fact rows, only partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.functions.calendar import age_on
from fraudstar.functions.measures import (
    FRAUD_LOSS,
    kpi_columns,
    measures_for,
    merges,
    partials,
)
from fraudstar.functions.text import group_texts
from fraudstar.operators.rollup import summarize, summarize_per_key
from fraudstar.sources.tables import Star, open_star

# Amount bands; the first matching band wins, so 10 and 50 fall in band 2, 100 in band 3 and
# 500 in band 4.  Negative amounts land in band 1, NULL in band 5.  The label is the sort key.
AMOUNT_BAND_LABELS = [
    "1) Unter 10 USD",
    "2) 10 - 50 USD",
    "3) 50 - 100 USD",
    "4) 100 - 500 USD",
    "5) Über 500 USD",
]

# Age bands in completed years on the as-of day; a NULL birth date lands in the last band.
AGE_BAND_LABELS = ["1) Unter 25", "2) 25-34", "3) 35-44", "4) 45-54", "5) 55-64", "6) 65+"]

# Day-type labels for is_weekend = 1 and is_weekend = 0.
WEEKEND_LABEL = "Wochenende"
WEEKDAY_LABEL = "Werktag"


def amount_band(amount: Column) -> Column:
    a = amount
    return (
        F.when(a < 10, AMOUNT_BAND_LABELS[0])
        .when(a.between(10, 50), AMOUNT_BAND_LABELS[1])
        .when(a.between(50, 100), AMOUNT_BAND_LABELS[2])
        .when(a.between(100, 500), AMOUNT_BAND_LABELS[3])
        .otherwise(AMOUNT_BAND_LABELS[4])
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age < 25, AGE_BAND_LABELS[0])
        .when(age.between(25, 34), AGE_BAND_LABELS[1])
        .when(age.between(35, 44), AGE_BAND_LABELS[2])
        .when(age.between(45, 54), AGE_BAND_LABELS[3])
        .when(age.between(55, 64), AGE_BAND_LABELS[4])
        .otherwise(AGE_BAND_LABELS[5])
    )


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The day ages are measured on: ``as_of`` if given, else the day the job runs."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


# --- shapes shared by the reports -------------------------------------------------------------


def _finish(df: DataFrame, groups: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    return df.select(*groups, *kpi_columns(columns))


def by_merchant(star: Star, columns: Sequence[str], texts=("category",), exact=()) -> DataFrame:
    """Report columns per merchant attribute group."""
    dim = star.merchant.select("merchant_id", *texts, *exact)
    measures = measures_for(columns)
    agg = summarize_per_key(
        star.per_key("merchant_id", measures), "merchant_id", dim, measures, texts, exact, bounded_dim=True
    )
    return _finish(agg, [*texts, *exact], columns)


def by_date(star: Star, columns: Sequence[str], exact: Sequence[str]) -> DataFrame:
    """Report columns per calendar group of the matched date row."""
    measures = measures_for(columns)
    return _finish(star.per_calendar(measures, exact), list(exact), columns)


def by_customer(star: Star, columns: Sequence[str], texts=(), exact=(), dim=None) -> DataFrame:
    """Report columns per cardholder attribute group."""
    dim = star.customer if dim is None else dim
    measures = measures_for(columns)
    agg = summarize_per_key(star.per_key("customer_id", measures), "customer_id", dim, measures, texts, exact)
    return _finish(agg, [*texts, *exact], columns)


def _rate_order(df: DataFrame, key: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("fraud_rate_pct"), F.asc_nulls_first(key))


# --- overview ---------------------------------------------------------------------------------

KPI_COLUMNS = ["txn_count", "revenue", "avg_amount", "max_amount", "min_amount", "fraud_count", "fraud_rate_pct"]


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all facts; one row, also for an empty table."""
    fact = open_star(spark, root).fact
    return fact.agg(*partials(measures_for(KPI_COLUMNS))).select(*kpi_columns(KPI_COLUMNS))


def total_fraud_loss(spark: SparkSession, root: str) -> DataFrame:
    """Fraud loss over all facts, the figure the overview leaves out."""
    fact = open_star(spark, root).fact
    return fact.agg(FRAUD_LOSS.partial()).select(*kpi_columns(["fraud_loss"]))


CATEGORY_SUMMARY_COLUMNS = ["txn_count", "revenue", "fraud_count", "fraud_rate_pct", "avg_amount"]


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fraud per merchant category."""
    return by_merchant(open_star(spark, root), CATEGORY_SUMMARY_COLUMNS).orderBy("category")


def _top_merchants(star: Star, columns: Sequence[str], by: str, n: int) -> DataFrame:
    measures = measures_for(columns)
    per_merchant = star.per_key("merchant_id", measures)
    named = per_merchant.join(star.merchant.select("merchant_id", "merchant_name", "category"), "merchant_id")
    out = named.select("merchant_id", "merchant_name", "category", *kpi_columns(columns))
    return out.orderBy(F.desc_nulls_last(by), "merchant_id").limit(n).drop("merchant_id")


def top_merchants_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n merchants (merchant ids) with the highest revenue."""
    return _top_merchants(open_star(spark, root), ["txn_count", "revenue", "fraud_count"], "revenue", n)


def top_merchants_by_fraud_loss(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n merchants (merchant ids) with the highest fraud loss."""
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "fraud_loss"]
    return _top_merchants(open_star(spark, root), columns, "fraud_loss", n)


YEARLY_COLUMNS = ["txn_count", "revenue", "avg_amount", "fraud_count", "fraud_rate_pct"]


def yearly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return by_date(open_star(spark, root), YEARLY_COLUMNS, ["year"]).orderBy("year")


# --- fraud patterns ---------------------------------------------------------------------------

FRAUD_BY_CATEGORY_COLUMNS = ["txn_count", "fraud_count", "fraud_rate_pct", "fraud_loss"]


def fraud_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Fraud per merchant category, riskiest first."""
    return _rate_order(by_merchant(open_star(spark, root), FRAUD_BY_CATEGORY_COLUMNS), "category")


def fraud_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Fraud per hour of day, riskiest first."""
    columns = ["txn_count", "fraud_count", "fraud_rate_pct"]
    return _rate_order(by_date(open_star(spark, root), columns, ["hour"]), "hour")


def fraud_by_amount_band(spark: SparkSession, root: str) -> DataFrame:
    """Fraud per amount band, in band order."""
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "fraud_loss"]
    fact = open_star(spark, root).fact.withColumn("amount_band", amount_band(F.col("amount")))
    agg = summarize(fact, measures_for(columns), (), ["amount_band"])
    return _finish(agg, ["amount_band"], columns).orderBy("amount_band")


def fraud_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Fraud on weekends against weekdays, riskiest first."""
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "avg_amount"]
    agg = by_date(open_star(spark, root), columns, ["is_weekend"])
    label = F.when(F.col("is_weekend") == 1, WEEKEND_LABEL).when(F.col("is_weekend") == 0, WEEKDAY_LABEL)
    return _rate_order(agg.select(label.alias("day_type"), *columns), "day_type")


# --- time -------------------------------------------------------------------------------------

MONTHLY_COLUMNS = ["txn_count", "revenue", "fraud_count", "fraud_rate_pct"]


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return by_date(open_star(spark, root), MONTHLY_COLUMNS, ["year", "month"]).orderBy("year", "month")


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the week, busiest day first."""
    agg = by_date(open_star(spark, root), MONTHLY_COLUMNS, ["weekday"])
    return agg.orderBy(F.desc("txn_count"), "weekday")


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    columns = ["txn_count", "revenue", "avg_amount"]
    return by_date(open_star(spark, root), columns, ["hour"]).orderBy("hour")


def monthly_fraud_trend(spark: SparkSession, root: str) -> DataFrame:
    columns = ["fraud_count", "fraud_loss", "fraud_rate_pct"]
    return by_date(open_star(spark, root), columns, ["year", "month"]).orderBy("year", "month")


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Per (weekday, hour): the two-dimensional activity and fraud heatmap."""
    return by_date(open_star(spark, root), MONTHLY_COLUMNS, ["weekday", "hour"]).orderBy("weekday", "hour")


def daily_fraud_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day: the grain for operational monitoring."""
    columns = ["txn_count", "revenue", "fraud_count", "fraud_rate_pct", "fraud_loss"]
    return by_date(open_star(spark, root), columns, ["txn_date"]).orderBy("txn_date")


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and fraud per merchant category and month.

    Merchants are a fixed, small dimension (it does not grow with the data), so facts pick up
    their category spelling through a broadcast join first; they are then aggregated per (spelling, date id), joined to the date
    dimension and merged per (category group, year, month).
    """
    star = open_star(spark, root)
    columns = ["txn_count", "revenue", "fraud_count", "fraud_loss"]
    measures = measures_for(columns)
    spelled = star.fact.join(F.broadcast(star.merchant.select("merchant_id", "category")), "merchant_id")
    per_day = spelled.where(F.col("date_id").isNotNull()).groupBy("category", "date_id").agg(*partials(measures))
    dated = per_day.join(star.calendar.select("date_id", "year", "month"), "date_id")
    agg = group_texts(dated, ["category"], ["year", "month"], merges(measures), merges(measures))
    return _finish(agg, ["category", "year", "month"], columns).orderBy("category", "year", "month")


# --- customers --------------------------------------------------------------------------------


def top_customers_by_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n customers (customer ids) with the highest revenue; namesakes stay separate."""
    star = open_star(spark, root)
    columns = ["txn_count", "revenue", "fraud_count"]
    per_customer = star.per_key("customer_id", measures_for(columns))
    shown = ["first_name", "last_name", "gender", "job", "city", "state"]
    named = per_customer.join(star.customer.select("customer_id", *shown), "customer_id")
    out = named.select("customer_id", *shown, *kpi_columns(columns))
    return out.orderBy(F.desc_nulls_last("revenue"), "customer_id").limit(n).drop("customer_id")


def customer_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id: transactions, revenue, fraud count and fraud loss."""
    star = open_star(spark, root)
    columns = ["txn_count", "revenue", "fraud_count", "fraud_loss"]
    per_customer = star.per_key("customer_id", measures_for(columns))
    named = per_customer.join(star.customer.select("customer_id", "first_name", "last_name"), "customer_id")
    return named.select("customer_id", "first_name", "last_name", *kpi_columns(columns))


def fraud_by_gender(spark: SparkSession, root: str) -> DataFrame:
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "avg_amount", "fraud_loss"]
    return by_customer(open_star(spark, root), columns, texts=["gender"]).orderBy("gender")


def fraud_by_state(spark: SparkSession, root: str) -> DataFrame:
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "fraud_loss"]
    return by_customer(open_star(spark, root), columns, texts=["state"]).orderBy("state")


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per cardholder state, highest first."""
    agg = by_customer(open_star(spark, root), ["txn_count", "revenue"], texts=["state"])
    return agg.orderBy(F.desc_nulls_last("revenue"), "state")


def fraud_by_age_band(spark: SparkSession, root: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Fraud per cardholder age band, age measured on ``as_of`` (default: today)."""
    star = open_star(spark, root)
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "avg_amount"]
    dim = star.customer.select(
        "customer_id", age_band(age_on(F.col("date_of_birth"), as_of_date(as_of))).alias("age_band")
    )
    return by_customer(star, columns, exact=["age_band"], dim=dim).orderBy("age_band")


def top_jobs_by_fraud_loss(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n occupations with the highest fraud loss."""
    columns = ["txn_count", "fraud_count", "fraud_rate_pct", "fraud_loss"]
    agg = by_customer(open_star(spark, root), columns, texts=["job"])
    return agg.orderBy(F.desc_nulls_last("fraud_loss"), F.asc_nulls_first("job")).limit(n)
