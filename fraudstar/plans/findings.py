"""The dashboard's headline findings, one row each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.plans import reports


def _top(df: DataFrame, finding: str, label: str, value: str) -> DataFrame:
    best = df.orderBy(F.desc_nulls_last(value), F.asc_nulls_first(label)).limit(1)
    return best.select(
        F.lit(finding).alias("finding"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast("decimal(20,2)").alias("value"),
    )


def key_findings(spark: SparkSession, root: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Riskiest hour, category, age band and amount band by fraud rate; top state by revenue."""
    parts = [
        _top(reports.fraud_by_hour(spark, root), "riskiest_hour", "hour", "fraud_rate_pct"),
        _top(reports.fraud_by_category(spark, root), "riskiest_category", "category", "fraud_rate_pct"),
        _top(reports.fraud_by_age_band(spark, root, as_of), "riskiest_age_band", "age_band", "fraud_rate_pct"),
        _top(reports.fraud_by_amount_band(spark, root), "riskiest_amount_band", "amount_band", "fraud_rate_pct"),
        _top(reports.revenue_by_state(spark, root), "top_state_by_revenue", "state", "revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
