"""A table with the current version of each transaction, kept up to date at the cost of what changes.

A merge appends the latest versions among its lines, and readers reduce the table to the latest
version per trans_num.  Lines that come again change nothing, so a merge that stopped at any point is
simply repeated.  ``compact`` publishes the reduced table in place of the grown one; run it now and then
from the job that merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudstar.operators.latest import latest_versions
from fraudstar.sources.storage import TableSet

TABLE = "versions"


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest version per trans_num of all lines merged into the table at ``path``."""
    return latest_versions(TableSet(spark, path).read(TABLE))


def merge_into_current(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Upsert the latest versions in ``updates`` into the current-version table at ``path``."""
    table = TableSet(spark, path)
    if table.version() is None:
        table.commit({TABLE: latest_versions(updates)})
    else:
        table.append(TABLE, latest_versions(updates))


def compact(spark: SparkSession, path: str) -> None:
    """Leave replaced versions behind; readers of the table before it are not disturbed."""
    TableSet(spark, path).commit({TABLE: read_current(spark, path)})
