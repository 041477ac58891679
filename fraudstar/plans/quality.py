"""Conformance, integrity and reconciliation checks of staging and the star schema."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.functions.calendar import calendar_columns, parse_trans_time, parse_ymd
from fraudstar.operators.latest import latest_versions
from fraudstar.sources.schemas import COLUMN_WIDTHS
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_raw, read_table

# --- conformance --------------------------------------------------------------------------------


def conform_checks() -> list[tuple[str, Column]]:
    """Named checks of a staged line against the warehouse types and widths, in report order.

    Each is true when the line fails it.  NULL values pass every check.
    """
    checks = [
        ("bad_trans_datetime", F.col("trans_datetime").isNotNull() & parse_trans_time("trans_datetime").isNull()),
        ("bad_dob", F.col("dob").isNotNull() & parse_ymd("dob").isNull()),
    ]
    for column, width in COLUMN_WIDTHS.items():
        checks.append((f"too_long_{column}", F.coalesce(F.char_length(column) > width, F.lit(False))))
    return checks


def with_conformance(df: DataFrame) -> DataFrame:
    """``df`` with ``reasons`` (names of the failed checks, in order) and ``ok``."""
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in conform_checks()]))
    return df.withColumn("reasons", reasons).withColumn("ok", F.size("reasons") == 0)


def conformed_rows(df: DataFrame) -> DataFrame:
    """Staged lines in warehouse precision: amounts at 2, coordinates at 6 decimal places."""
    out = []
    for c in df.columns:
        if c == "amt":
            out.append(F.col(c).cast("decimal(10,2)").alias(c))
        elif c in ("lat", "lng", "merch_lat", "merch_lng"):
            out.append(F.col(c).cast("decimal(9,6)").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def split_conforming(df: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(accepted lines, rejected lines with reasons).

    With ``on_error='fail'`` the accepted side raises as soon as a failing line is read, so a
    load built on it stops at the first bad line instead of writing anything partial.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    checked = with_conformance(df)
    if on_error == "fail":
        guard = F.when(
            ~F.col("ok"),
            F.raise_error(F.concat(F.lit("non-conforming line: "), F.array_join("reasons", ","))),
        )
        accepted = checked.where(F.col("ok") | guard.isNotNull()).drop("ok", "reasons")
    else:
        accepted = checked.where("ok").drop("ok", "reasons")
    rejected = checked.where(~F.col("ok")).drop("ok")
    return accepted, rejected


def write_conformed(
    spark: SparkSession, df: DataFrame, accepted_path: str, quarantine_path: str, on_error: str = "quarantine"
) -> None:
    """Write conforming lines (warehouse precision) and quarantine the rest with reasons."""
    accepted, rejected = split_conforming(df, on_error)
    conformed_rows(accepted).write.mode("overwrite").parquet(accepted_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)


def staging_conform_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Checks every delivered line; writes conforming lines and the quarantine under ``output``
    (a fresh folder by default) and returns one verdict per line."""
    raw = read_raw(spark, root)
    out = output or work_dir(spark, "conform")
    write_conformed(spark, raw, f"{out}/conformed", f"{out}/quarantine")
    verdicts = with_conformance(raw).select("src_file", "row_idx", "trans_num", "ok", "reasons")
    return verdicts


# --- the fact table -----------------------------------------------------------------------------

FACT_VALUES = ["customer_id", "merchant_id", "date_id", "amount", "is_fraud"]


def fact_duplicate_trans_num(spark: SparkSession, root: str) -> DataFrame:
    """Transactions held by two or more fact rows, and whether the copies agree."""
    fact = read_table(spark, root, "fact_transactions").where(F.col("trans_num").isNotNull())
    values = F.struct(*[F.col(c) for c in FACT_VALUES])
    agg = fact.groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("transaction_id").alias("first_transaction_id"),
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "trans_num",
        F.col("copies").cast("bigint").alias("copies"),
        "first_transaction_id",
        F.col("lo").eqNullSafe(F.col("hi")).alias("same_values"),
    )


def dedup_fact(fact: DataFrame) -> DataFrame:
    """The fact without double loads: per non-NULL trans_num the row with the least
    transaction_id; rows without a trans_num are all kept."""
    cols = fact.columns
    rest = [c for c in cols if c not in ("transaction_id", "trans_num")]
    first = F.min(F.struct("transaction_id", *rest)).alias("__r")
    kept = fact.where(F.col("trans_num").isNotNull()).groupBy("trans_num").agg(first)
    kept = kept.select("trans_num", *[F.col(f"__r.{c}").alias(c) for c in ["transaction_id", *rest]])
    return kept.select(*cols).unionByName(fact.where(F.col("trans_num").isNull()))


def fact_dedup_by_trans_num(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Writes the deduplicated fact to ``output`` (a fresh folder by default) and returns it."""
    out = output or work_dir(spark, "fact_dedup")
    dedup_fact(read_table(spark, root, "fact_transactions")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


RECONCILIATION_STATUSES = ["only_staging", "only_fact", "both_equal", "both_differ"]


def staging_star_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Counts of transaction numbers only staged, only loaded, loaded as staged, or loaded
    with other amount or fraud flag."""
    staged = latest_versions(read_raw(spark, root)).select(
        "trans_num", F.struct(F.col("amt").alias("amount"), F.col("is_fraud").cast("int").alias("is_fraud")).alias("s")
    )
    fact = read_table(spark, root, "fact_transactions").where(F.col("trans_num").isNotNull())
    loaded_values = F.struct(F.col("amount"), F.col("is_fraud").cast("int").alias("is_fraud"))
    loaded = fact.groupBy("trans_num").agg(F.min(loaded_values).alias("lo"), F.max(loaded_values).alias("hi"))
    both = staged.join(loaded, "trans_num", "full_outer")
    status = (
        F.when(F.col("lo").isNull() & F.col("hi").isNull(), "only_staging")
        .when(F.col("s").isNull(), "only_fact")
        .when(F.col("lo").eqNullSafe(F.col("hi")) & F.col("lo").eqNullSafe(F.col("s")), "both_equal")
        .otherwise("both_differ")
    )
    counts = both.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(s,) for s in RECONCILIATION_STATUSES], "status string")
    return names.join(counts, "status", "left").select("status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


# --- the dimensions -----------------------------------------------------------------------------

DATE_CHECK_COLUMNS = ["year", "month", "day", "hour", "weekday", "is_weekend"]


def dim_date_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the date dimension whose stored calendar columns disagree with full_date."""
    dim = read_table(spark, root, "dim_date").where(F.col("full_date").isNotNull())
    derived = dict(zip(DATE_CHECK_COLUMNS, calendar_columns("full_date")))
    mismatch = [
        F.sum(F.when(F.col(c).cast("string").eqNullSafe(derived[c].cast("string")), 0).otherwise(1)).alias(c)
        for c in DATE_CHECK_COLUMNS
    ]
    agg = dim.agg(*mismatch)
    stacked = agg.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in DATE_CHECK_COLUMNS])).alias("s")
    )
    return stacked.select("s.column_name", F.coalesce("s.m", F.lit(0)).cast("bigint").alias("mismatches"))


STAR_IDS = {
    "dim_customer": "customer_id",
    "dim_merchant": "merchant_id",
    "dim_date": "date_id",
    "fact_transactions": "transaction_id",
}
FOREIGN_KEYS = {"customer_id": "dim_customer", "merchant_id": "dim_merchant", "date_id": "dim_date"}


def star_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, NULL and duplicate primary keys, and NULL or dangling foreign keys.

    One pass per table counts its rows and NULLs; repeated and dangling ids each take one more over that column.
    """
    found = F.count(F.lit(1)).cast("bigint")

    def report(table: str, counts: DataFrame) -> DataFrame:
        checks = F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n")) for c in counts.columns))
        return counts.select(F.lit(table).alias("table_name"), F.inline(checks))

    parts = [report("card_txn_raw", read_raw(spark, root).agg(found.alias("rows")))]
    for table, key in STAR_IDS.items():
        rows = read_table(spark, root, table)
        foreign = FOREIGN_KEYS if table == "fact_transactions" else {}
        nulls = {"null_id": key} | {f"null_{fk}": fk for fk in foreign}
        parts.append(report(table, rows.agg(found.alias("rows"), *(F.count_if(F.col(c).isNull()).alias(n) for n, c in nulls.items()))))
        repeated = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        parts.append(report(table, repeated.agg(found.alias("duplicate_id"))))
        for fk, dim in foreign.items():
            ids = rows.where(F.col(fk).isNotNull()).groupBy(fk).agg(found.alias("facts"))
            dangling = ids.join(read_table(spark, root, dim).select(fk), fk, "left_anti")
            parts.append(report(table, dangling.agg(F.coalesce(F.sum("facts"), F.lit(0)).alias(f"orphan_{fk}"))))
    return functools.reduce(DataFrame.unionByName, parts)
