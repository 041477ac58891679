"""Loads and feed checks: CSV binding, exactly-once incremental loads, latest versions,
conformance reasons."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from fraudstar.plans import ingest, quality, staging
from fraudstar.sources import csv as csv_source
from fraudstar.sources.schemas import RAW, STAGING_COLUMNS
from helpers import raw_line, write_raw


def test_csv_binds_by_position_and_keeps_bytes(spark, tmp_root):
    folder = os.path.join(tmp_root, "delivery")
    os.makedirs(folder)
    header = ",".join(["idx"] + [f"col{i}" for i in range(22)])  # names deliberately wrong
    line = ['0', '2019-3-7 9:05:01', '4100000000000001', '"Shop, ""Best"""', 'grocery_instore', '12.30',
            'Ada ', 'Lovel', 'F', '1 Road', 'Town', 'TX', '01234', '30.5', '-90.25', '1000', 'Job', '1980-01-01',
            'abc', '123', '30.1', '-90.1', '0']
    empty = list(line)
    empty[7] = ""
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(line) + "\n" + ",".join(empty) + "\n")
    added, staged = csv_source.ingest_csv(spark, folder, os.path.join(tmp_root, "staging"))
    assert added == 2
    rows = staged.collect()
    assert staged.columns == STAGING_COLUMNS
    first = [r for r in rows if r.last_name == "Lovel"][0]
    assert first.merchant == 'Shop, "Best"' and first.first_name == "Ada " and first.amt == D("12.30")
    assert first.zip == "01234" and first.lat == 30.5
    assert [r for r in rows if r.last_name is None]
    added_again, staged_again = csv_source.ingest_csv(spark, folder, os.path.join(tmp_root, "staging"))
    assert added_again == 2 and staged_again.count() == 2
    assert spark.read.parquet(os.path.join(tmp_root, "staging")).count() == 4


def test_csv_missing_path_fails(spark, tmp_root):
    with pytest.raises(AnalysisException):
        csv_source.read_transactions_csv(spark, os.path.join(tmp_root, "nothing-here")).count()


def _deliveries(spark, files):
    lines = []
    for name, n, arrived in files:
        for i in range(n):
            lines.append(raw_line(row_idx=i, src_file=name, trans_num=f"{name}-{i}", arrived_at=arrived))
    return spark.createDataFrame(lines, RAW)


def test_incremental_load_is_exactly_once_across_reruns_and_stops(spark, tmp_root):
    t = dt.datetime(2019, 1, 1)
    first = _deliveries(spark, [("a.csv", 3, t), ("b.csv", 2, t)])
    both = first.unionByName(_deliveries(spark, [("b.csv", 2, t), ("c.csv", 4, t)]))  # b delivered twice
    st, rec = os.path.join(tmp_root, "staging"), os.path.join(tmp_root, "record")
    ingest.load_new_files(spark, first, st, rec)
    # A stopped run: lines written as a batch, but the record never appended.
    orphan = _deliveries(spark, [("c.csv", 4, t)]).withColumn("load_batch", F.lit("stopped-run"))
    orphan.write.mode("append").partitionBy("load_batch").parquet(st)
    record = ingest.load_new_files(spark, both, st, rec)
    ingest.load_new_files(spark, both, st, rec)  # a rerun loads nothing new
    got = {r.src_file: r.rows_loaded for r in record.collect()}
    assert got == {"a.csv": 3, "b.csv": 2, "c.csv": 4}
    staged = ingest.read_staging(spark, st, rec)
    assert staged.count() == 9
    assert staged.select("src_file", "row_idx").distinct().count() == 9


def test_a_partly_written_record_loads_the_other_files_once(spark, tmp_root):
    lines = spark.createDataFrame([raw_line(src_file=f, trans_num=f) for f in ("f1", "f2")], RAW)
    staged, record = f"{tmp_root}/staging", f"{tmp_root}/record"
    ingest.load_new_files(spark, lines, staged, f"{tmp_root}/whole-record")
    spark.read.parquet(f"{tmp_root}/whole-record").where("src_file = 'f1'").write.parquet(record)
    ingest.load_new_files(spark, lines, staged, record)
    assert sorted(r.src_file for r in ingest.read_staging(spark, staged, record).collect()) == ["f1", "f2"]


def test_conformance_reasons_in_order(spark, tmp_root):
    lines = [
        raw_line(row_idx=0, trans_num="ok"),
        raw_line(row_idx=1, trans_num="bad", trans_datetime="2019-02-29 10:00:00", dob="1987-02-30",
                 gender="FF", state="TEX", job="j" * 101),
        raw_line(row_idx=2, trans_num="nulls", trans_datetime=None, dob=None, gender=None),
    ]
    write_raw(spark, tmp_root, lines)
    out = quality.staging_conform_quarantine(spark, tmp_root, f"{tmp_root}/conform")
    got = {r.trans_num: (r.ok, r.reasons) for r in out.collect()}
    assert got["ok"] == (True, [])
    assert got["nulls"] == (True, [])
    assert got["bad"] == (False, ["bad_trans_datetime", "bad_dob", "too_long_gender", "too_long_state", "too_long_job"])
    assert spark.read.parquet(f"{tmp_root}/conform/quarantine").count() == 1
    conformed = spark.read.parquet(f"{tmp_root}/conform/conformed")
    assert conformed.count() == 2 and dict(conformed.dtypes)["lat"] == "decimal(9,6)"


def test_conformance_fail_mode_stops_the_load(spark, tmp_root):
    lines = [raw_line(row_idx=0, trans_num="ok"), raw_line(row_idx=1, trans_num="bad", gender="FF")]
    df = spark.createDataFrame(lines, RAW)
    with pytest.raises(Exception):
        quality.write_conformed(spark, df, f"{tmp_root}/a", f"{tmp_root}/q", on_error="fail")


def test_column_profile_against_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count)
           for r in staging.staging_column_profile(spark, root).collect()}
    pdf = spark.read.parquet(f"{root}/card_txn_raw.parquet").toPandas()
    for c in pdf.columns:
        col = pdf[c]
        expected = (len(col), int(col.isna().sum()), int(col.dropna().nunique()))
        assert got[c] == expected, c


def test_an_empty_feed_loads_nothing(spark, tmp_root):
    write_raw(spark, tmp_root, [])
    assert ingest.staging_incremental_load(spark, tmp_root, f"{tmp_root}/out").collect() == []
    assert ingest.read_staging(spark, f"{tmp_root}/out/staging", f"{tmp_root}/out/load_record").collect() == []


def test_numbers_conflict_by_value(spark, tmp_root):
    write_raw(spark, tmp_root, [raw_line(lat=0.0), raw_line(lat=-0.0, row_idx=1, city="Elsewhere")])
    assert [(r.attribute, r.value_count) for r in staging.customer_attribute_conflicts(spark, tmp_root).collect()] == [("city", 2)]
