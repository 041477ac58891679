"""Continuous jobs over delivered transaction files.

Delivered files land in one folder; Structured Streaming's file source reads each file once,
oldest first, and records its progress in the query's checkpoint, so a restart resumes after
the last committed batch.  A line repeats only within its file, so each batch drops its own repeats
where they would count, and no state grows with the lines read.  A batch that is replayed after a failure writes exactly
what its first attempt wrote, so every job counts each line once across restarts.

- ``ingest_staging``: each batch's lines into a staging folder partitioned by batch.
- ``hourly_fraud_kpis``: each batch's sums per transaction hour, added up when read.  Lines
  arriving more than 48 hours after their hour ends are late: counted apart and set aside.
- ``upsert_latest``: merges each batch into the current-version table by trans_num.
- ``category_totals``: running totals per category, published after each batch.
- ``fraud_alerts``: one alert per transaction number, from its first flagged line.

What a job writes belongs to its checkpoint: a new checkpoint needs new output folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time
from fraudstar.functions.measures import loss, money
from fraudstar.functions.text import group_texts
from fraudstar.operators.latest import VERSION_ORDER
from fraudstar.operators.upsert import compact, merge_into_current, read_current
from fraudstar.sources.schemas import RAW
from fraudstar.sources.storage import TableSet, exists

# Lines later than this after the end of their hour are set aside as late.
LATE_AFTER = "48 hours"

LINE_KEY = ["src_file", "row_idx"]
"""What tells delivered lines apart; a file that was delivered twice repeats them."""

COMPACT_EVERY = 100
"""Batches after which the current-version table is rewritten without its replaced versions."""


def delivered_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The delivered lines under ``landing`` as a stream, files read oldest first.

    By default the file source passes over files a week older than the newest one it has read;
    deliveries can be later than that, so the limit is lifted.
    """
    reader = spark.readStream.schema(RAW).format("parquet").option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(landing)


def _each_batch(lines: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Give ``write`` all lines delivered so far, batch by batch, as delivered."""
    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write ``batch`` as partition ``batch_id`` of ``path``, replacing a partial earlier attempt."""
    (
        batch.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written to ``path``; no rows before the first."""
    schema = f"{schema}, batch_id bigint"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


# --- staging ------------------------------------------------------------------------------------


def ingest_staging(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Ingest all files delivered so far into ``staging``; returns the staging lines."""
    _each_batch(delivered_lines(spark, landing, files_per_batch), checkpoint,
                lambda batch, batch_id: _write_batch(batch.dropDuplicates(LINE_KEY), staging, batch_id))
    return spark.read.parquet(staging).drop("batch_id")


# --- hourly KPIs ----------------------------------------------------------------------------------

HOURLY_SCHEMA = (
    "window_start timestamp_ntz, lines bigint, fraud_lines bigint, revenue decimal(20,2), late_lines bigint"
)


def _hourly_lines(lines: DataFrame) -> DataFrame:
    t = parse_trans_time("trans_datetime")
    timed = lines.withColumn("__t", t).where(F.col("__t").isNotNull())
    # By subtraction, as truncating goes through the session's time zone and its daylight-saving gaps.
    start = F.expr("__t - make_dt_interval(0, 0, minute(__t), second(__t))")
    with_window = timed.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    )
    return with_window.withColumn(
        "late", F.col("arrived_at") > F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER}")
    )


def _late_lines(lines: DataFrame) -> DataFrame:
    """The late ones among ``_hourly_lines``, each once.  They are few, so only few whole lines are compared."""
    return lines.where("late").drop("__t", "late").dropDuplicates(LINE_KEY)


def _hourly_sums(lines: DataFrame) -> DataFrame:
    """Sums per hour of ``_hourly_lines``, each line counted once."""
    timely = ~F.col("late")
    return lines.select(*LINE_KEY, "window_start", "late", "is_fraud", "amt").dropDuplicates(LINE_KEY).groupBy("window_start").agg(
        F.count_if(timely).alias("lines"),
        F.count_if(timely & (F.col("is_fraud") == 1)).alias("fraud_lines"),
        money(F.sum(F.when(timely, F.col("amt")))).alias("revenue"),
        F.count_if("late").alias("late_lines"),
    )


def hourly_fraud_kpis(spark: SparkSession, landing: str, target: str, late_table: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Hourly lines, fraud lines and revenue of timely lines, with late lines counted apart."""

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = _hourly_lines(batch)
        _write_batch(_late_lines(lines), late_table, batch_id)
        _write_batch(_hourly_sums(lines), target, batch_id)

    _each_batch(delivered_lines(spark, landing, files_per_batch), checkpoint, add)
    return _read_batches(spark, target, HOURLY_SCHEMA).groupBy(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end")
    ).agg(
        F.sum("lines").alias("lines"),
        F.sum("fraud_lines").alias("fraud_lines"),
        money(F.sum("revenue")).alias("revenue"),
        F.sum("late_lines").alias("late_lines"),
    )


# --- current versions -------------------------------------------------------------------------------


def upsert_latest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Keep the current version per trans_num at ``target`` as files arrive."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, batch, target)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(spark, target)

    _each_batch(delivered_lines(spark, landing, files_per_batch), checkpoint, merge)
    return read_current(spark, target)


# --- category totals ---------------------------------------------------------------------------------

CATEGORY_MEASURES = ["lines", "revenue", "fraud_lines", "fraud_loss"]


def category_totals(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Running lines, revenue, fraud lines and fraud loss per category group.

    Each batch publishes the totals before it plus its own as the next version of the tables at
    ``target``, one row per category, so a batch that was published before is known by its number.
    """
    table = TableSet(spark, target)
    fraud = F.col("is_fraud") == 1
    sums = [
        F.count(F.lit(1)).alias("lines"), money(F.sum("amt")).alias("revenue"),
        F.count_if(fraud).alias("fraud_lines"), money(F.sum(F.when(fraud, F.col("amt")))).alias("fraud_loss"),
    ]
    merge = [F.sum(c).alias(c) for c in CATEGORY_MEASURES]

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = table.version() or 0
        if before > batch_id:
            return
        totals = batch.dropDuplicates(LINE_KEY).groupBy("category").agg(*sums)
        if before:
            totals = totals.unionByName(table.read("totals", before))
        merged = group_texts(totals, ["category"], [], merge, merge)
        table.commit({"totals": merged.select("category", "lines", money("revenue").alias("revenue"), "fraud_lines",
                                              money("fraud_loss").alias("fraud_loss"))})

    _each_batch(delivered_lines(spark, landing, files_per_batch), checkpoint, publish)
    return table.read("totals").withColumn("fraud_loss", loss("fraud_loss"))


# --- fraud alerts -------------------------------------------------------------------------------------

ALERT_SCHEMA = (
    "trans_num string, cc_num bigint, merchant string, amt decimal(10,2), first_flagged_at timestamp_ntz"
)


def _first_flagged(lines: DataFrame) -> DataFrame:
    """The first line flagged as fraud per transaction number.  Repeated lines don't change it, so none are looked for."""
    flagged = lines.where((F.col("is_fraud") == 1) & F.col("trans_num").isNotNull())
    return flagged.groupBy("trans_num").agg(F.min(F.struct(*VERSION_ORDER, "cc_num", "merchant", "amt")).alias("line"))


def fraud_alerts(spark: SparkSession, landing: str, alerts: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """One alert per transaction number, when a line flagged as fraud first arrives.

    Within a batch the alert is the flagged line with the least arrival, file and line number; files
    are read oldest first, so that is the first flagged delivery overall.  Numbers that an earlier
    batch alerted (a small share of all lines) are left out.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = _first_flagged(batch)
        earlier = _read_batches(spark, alerts, ALERT_SCHEMA).where(F.col("batch_id") < batch_id).select("trans_num")
        new = first.join(earlier, "trans_num", "left_anti").select(
            "trans_num", "line.cc_num", "line.merchant", "line.amt", F.col("line.arrived_at").alias("first_flagged_at")
        )
        _write_batch(new, alerts, batch_id)

    _each_batch(delivered_lines(spark, landing, files_per_batch), checkpoint, emit)
    return _read_batches(spark, alerts, ALERT_SCHEMA).drop("batch_id")
