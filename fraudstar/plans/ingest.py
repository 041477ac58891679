"""Loading delivered files into staging exactly once.

Staging is partitioned by load batch.  A run takes the files not yet in the load record,
writes their lines as a new batch, and only then appends the files to the record.  Readers see
staging through the record: a file whose run stopped before recording it is never read, and
it is loaded again, under a new batch, by the next run.  So a rerun, or a restart after
a stop at any point, loads every file exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudstar.sources.schemas import RAW
from fraudstar.sources.storage import exists, work_dir
from fraudstar.sources.tables import read_raw

RECORD = T.StructType([
    T.StructField("src_file", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), True),
    T.StructField("rows_loaded", T.LongType(), False),
    T.StructField("load_batch", T.StringType(), False),
])


BATCH = T.StructField("load_batch", T.StringType(), True)


def staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All written staging lines, committed or not; reading by ``schema`` also works while there are none."""
    return spark.read.schema(T.StructType([*schema.fields, BATCH])).parquet(path)


def load_record(spark: SparkSession, record_path: str) -> DataFrame:
    if not exists(spark, record_path):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(record_path)


def read_staging(spark: SparkSession, staging_path: str, record_path: str) -> DataFrame:
    """The committed staging lines: those of files that the load record lists with their batch; none before the first."""
    committed = load_record(spark, record_path).select("load_batch", "src_file")
    if not exists(spark, staging_path):
        return spark.createDataFrame([], T.StructType([*RAW.fields, BATCH]))
    return spark.read.parquet(staging_path).join(committed, ["load_batch", "src_file"], "left_semi")


def load_new_files(spark: SparkSession, deliveries: DataFrame, staging_path: str, record_path: str) -> DataFrame:
    """Append the lines of files not loaded before; returns the load record.

    ``deliveries`` holds delivered lines with ``src_file``, ``row_idx`` and ``arrived_at``.  A
    line delivered twice under the same file name and line number is loaded once.
    """
    batch = uuid.uuid4().hex
    loaded = load_record(spark, record_path).select("src_file")
    new_lines = deliveries.join(loaded, "src_file", "left_anti").dropDuplicates(["src_file", "row_idx"])
    new_lines.withColumn("load_batch", F.lit(batch)).write.mode("append").partitionBy("load_batch").parquet(
        staging_path
    )
    written = staged(spark, staging_path, deliveries.schema).where(F.col("load_batch") == batch)
    record = written.groupBy("src_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("rows_loaded")
    ).withColumn("load_batch", F.lit(batch))
    record.select(*RECORD.fieldNames()).write.mode("append").parquet(record_path)
    return load_record(spark, record_path)


def staging_incremental_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Loads every delivered file into a fresh staging table under ``output`` and returns the
    load record: one row per file with its arrival and the lines loaded."""
    out = output or work_dir(spark, "staging")
    record = load_new_files(spark, read_raw(spark, root), f"{out}/staging", f"{out}/load_record")
    return record.select("src_file", "arrived_at", "rows_loaded")
