"""Reading delivered transaction CSV files and appending them to staging.

A delivered file has a header line, an unnamed line-index column and then the 22 staging
fields.  Header names are not trusted: fields bind by position through a fixed schema.  Only
empty fields are missing values; strings keep every byte, including leading and trailing
spaces.  Doubled quotes inside quoted fields are read as one quote.  A malformed number fails
the read instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fraudstar.sources.schemas import CSV_LINE, STAGING_COLUMNS

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "escape": '"',
    "mode": "FAILFAST",
    "multiLine": "true",  # quoted fields may hold line breaks; each file is then read by one task
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The staging rows of the CSV files at ``path``; fails if ``path`` does not exist."""
    lines = spark.read.schema(CSV_LINE).options(**CSV_READ_OPTIONS).csv(path)
    return lines.select(*STAGING_COLUMNS)


def append_staging(df: DataFrame, staging_path: str) -> int:
    """Append ``df`` to the staging table and return the number of rows added.

    The count is observed while writing, so the input is read once.  Appending the same rows
    again adds them again.
    """
    seen = Observation("staging_append")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(staging_path)
    return int(seen.get["rows"])


def ingest_csv(spark: SparkSession, csv_path: str, staging_path: str) -> tuple[int, DataFrame]:
    """Load the CSV files at ``csv_path`` into staging; (rows added, those rows alone)."""
    rows = read_transactions_csv(spark, csv_path)
    added = append_staging(rows, staging_path)
    return added, rows
