"""Reviewing a dashboard refresh: what differs between the two newest published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_table


def dashboard_table_diff(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rows added, removed or changed in each dashboard table since the version before.

    Of several attempts at writing a row in one version the last counts.  Writes the differences and,
    beside them, their number per table and kind of change to ``output``; returns the differences.
    """
    out = output or work_dir(spark, "dashboard-diff")
    published = read_table(spark, root, "dashboard_version").where(F.col("published_at").isNotNull())
    newest = [r.version_id for r in published.orderBy(F.desc("published_at"), F.desc("version_id")).limit(2).collect()]
    new, old = [*newest, None, None][:2]
    attempt = F.struct("row_id", "row_values")

    def side(version: int | None):
        return F.max(F.when(F.col("version_id") == F.lit(version).cast("bigint"), attempt))

    rows = read_table(spark, root, "dashboard_row").where(F.col("version_id").isin(newest))
    both = rows.groupBy("table_name", "row_key").agg(side(old).alias("old"), side(new).alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~F.col("old.row_values").eqNullSafe(F.col("new.row_values")), "changed")
    )
    differences = both.select(
        "table_name", "row_key", change.alias("change"),
        F.col("old.row_values").alias("old_values"), F.col("new.row_values").alias("new_values"),
    ).where(F.col("change").isNotNull())
    differences.write.parquet(f"{out}/differences")
    written = spark.read.parquet(f"{out}/differences")
    written.groupBy("table_name", "change").count().write.parquet(f"{out}/counts")
    return written
