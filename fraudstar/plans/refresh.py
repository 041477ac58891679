"""Full refreshes: staging to star schema, star schema to dashboard tables, and the chain from
delivered files to the dashboard.

Each refresh writes a complete new version of its table set and publishes it with one
manifest row (``fraudstar.sources.storage.TableSet``), so readers never see a mix of old and
new tables, and a rerun after a stop at any point leaves the same tables: the builds are
deterministic and an unpublished version is simply written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.plans import anomalies, findings, reports, trends
from fraudstar.plans.ingest import load_new_files, read_staging
from fraudstar.plans.quality import conformed_rows, split_conforming
from fraudstar.plans.warehouse import (
    FACT_COLUMNS,
    customer_dimension,
    date_dimension,
    fact_table,
    merchant_dimension,
    with_month,
)
from fraudstar.sources.storage import TableSet, work_dir
from fraudstar.sources.tables import read_raw, shared_star

STAR_TABLES = ["dim_customer", "dim_merchant", "dim_date", "fact_transactions"]


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refresh_star(spark: SparkSession, lines: DataFrame, target: str, on_error: str = "quarantine") -> DataFrame:
    """Rebuild the star schema at ``target`` from staged ``lines``; returns row counts.

    Non-conforming lines go to the quarantine table.  Dimensions are written before the fact,
    which is built against the written dimensions and partitioned by transaction month.
    """
    star = TableSet(spark, target)
    v = star.begin()
    accepted, rejected = split_conforming(lines, on_error)
    quarantine = star.write(v, "quarantine", rejected)
    staging = star.write(v, "staging", conformed_rows(lines))
    customers = star.write(v, "dim_customer", customer_dimension(accepted))
    merchants = star.write(v, "dim_merchant", merchant_dimension(accepted))
    dates = star.write(v, "dim_date", date_dimension(accepted))
    fact = star.write(v, "fact_transactions", with_month(fact_table(accepted, customers, merchants)), ["year_month"])
    star.publish(v, ["staging", "quarantine", *STAR_TABLES])
    return _counts(spark, {
        "dim_customer": customers.count(),
        "dim_merchant": merchants.count(),
        "dim_date": dates.count(),
        "fact_transactions": fact.select(*FACT_COLUMNS).count(),
        "staging": staging.count(),
        "quarantine": quarantine.count(),
    })


def star_schema_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full refresh of the star schema from the delivered lines under ``root``."""
    return refresh_star(spark, read_raw(spark, root), target or work_dir(spark, "star"))


def dashboard_reports(as_of: str | dt.date | None = None) -> dict:
    """Every dashboard table by name, as functions of (spark, star root)."""
    return {
        "kpi_overview": reports.kpi_overview,
        "total_fraud_loss": reports.total_fraud_loss,
        "category_summary": reports.category_summary,
        "top_merchants_by_revenue": reports.top_merchants_by_revenue,
        "top_merchants_by_fraud_loss": reports.top_merchants_by_fraud_loss,
        "yearly_kpis": reports.yearly_kpis,
        "fraud_by_category": reports.fraud_by_category,
        "fraud_by_hour": reports.fraud_by_hour,
        "fraud_by_amount_band": reports.fraud_by_amount_band,
        "fraud_by_day_type": reports.fraud_by_day_type,
        "monthly_revenue": reports.monthly_revenue,
        "weekday_revenue": reports.weekday_revenue,
        "hourly_activity": reports.hourly_activity,
        "monthly_fraud_trend": reports.monthly_fraud_trend,
        "weekday_hour_heatmap": reports.weekday_hour_heatmap,
        "daily_fraud_kpis": reports.daily_fraud_kpis,
        "category_monthly_revenue": reports.category_monthly_revenue,
        "top_customers_by_revenue": reports.top_customers_by_revenue,
        "customer_fraud_summary": reports.customer_fraud_summary,
        "fraud_by_gender": reports.fraud_by_gender,
        "fraud_by_age_band": lambda s, r: reports.fraud_by_age_band(s, r, as_of),
        "top_jobs_by_fraud_loss": reports.top_jobs_by_fraud_loss,
        "fraud_by_state": reports.fraud_by_state,
        "revenue_by_state": reports.revenue_by_state,
        "category_ranking": trends.category_ranking,
        "monthly_moving_average": trends.monthly_moving_average,
        "revenue_year_to_date": trends.revenue_year_to_date,
        "monthly_revenue_growth": trends.monthly_revenue_growth,
        "fraud_loss_pareto_merchants": trends.fraud_loss_pareto_merchants,
        "category_amount_stats": anomalies.category_amount_stats,
        "amount_quantiles_by_category": anomalies.amount_quantiles_by_category,
        "amount_anomaly_scores": anomalies.amount_anomaly_scores,
        "amount_anomaly_summary": anomalies.amount_anomaly_summary,
        "fraud_rate_wilson_interval": anomalies.fraud_rate_wilson_interval,
        "merchant_fraud_rate_shift": anomalies.merchant_fraud_rate_shift,
        "key_findings": lambda s, r: findings.key_findings(s, r, as_of),
    }


def publish_dashboard(spark: SparkSession, star_root: str, target: str, as_of=None) -> DataFrame:
    """Write every dashboard table from the star schema at ``star_root`` as a new version of
    the table set at ``target``, published together; returns row counts per table.

    The reports by merchant, by customer and by time share one aggregate of the fact each; only
    those that look at single amounts or at all facts together read the fact themselves."""
    tables = TableSet(spark, target)
    v = tables.begin()
    counts = {}
    with shared_star(spark, star_root):
        for name, report in dashboard_reports(as_of).items():
            counts[name] = tables.write(v, name, report(spark, star_root)).count()
    tables.publish(v, list(counts))
    return _counts(spark, counts)


def dashboard_tables_publish(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publishes the dashboard tables computed from the star schema under ``root``."""
    return publish_dashboard(spark, root, target or work_dir(spark, "dashboard"))


def raw_to_dashboard_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The whole chain: load new delivered files into staging exactly once, rebuild the star
    schema from staging, and publish the dashboard tables.  Returns per-table row counts of
    the star and the dashboard."""
    out = target or work_dir(spark, "refresh")
    load_new_files(spark, read_raw(spark, root), f"{out}/staging", f"{out}/load_record")
    staged = read_staging(spark, f"{out}/staging", f"{out}/load_record").drop("load_batch")
    star_counts = refresh_star(spark, staged, f"{out}/star")
    star_root = TableSet(spark, f"{out}/star").root()
    dash_counts = publish_dashboard(spark, star_root, f"{out}/dashboard")
    return star_counts.withColumn("layer", F.lit("star")).unionByName(
        dash_counts.withColumn("layer", F.lit("dashboard"))
    ).select("layer", "table_name", "row_count")
