"""Streaming jobs: results equal the batch definitions and survive a restart with more files."""

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
from fraudstar.sources.schemas import RAW
from fraudstar.streaming import jobs
from helpers import raw_line, rows


def _files():
    """Made-up deliveries: (file name, arrival, lines)."""
    t0 = dt.datetime(2019, 3, 8, 10)
    return [
        ("f1.csv", t0, [raw_line(row_idx=0, trans_num="a", is_fraud=0, amt=D("5.00")),
                        raw_line(row_idx=1, trans_num="b", is_fraud=1, amt=D("7.00"), category="Food"),
                        raw_line(row_idx=1, trans_num="b", is_fraud=1, amt=D("7.00"), category="Food")]),
        ("f2.csv", t0 + dt.timedelta(days=1), [raw_line(row_idx=0, trans_num="c", is_fraud=0, category="FOOD ")]),
        ("f3.csv", t0 + dt.timedelta(days=10), [raw_line(row_idx=0, trans_num="a", is_fraud=1, amt=D("5.00")),
                                                 raw_line(row_idx=1, trans_num="d", trans_datetime="2019-02-29 1:00:00")]),
    ]


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
                                  "double": pa.float64(), "decimal(10,2)": pa.decimal128(10, 2),
                                  "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in RAW.fields])
    for name, arrived, lines in files:
        fixed = [tuple(name if f.name == "src_file" else arrived if f.name == "arrived_at" else v
                       for f, v in zip(RAW.fields, line)) for line in lines]
        table = pa.Table.from_pylist([dict(zip(RAW.fieldNames(), r)) for r in fixed], schema=schema)
        path = os.path.join(folder, f"{name}.parquet")
        pq.write_table(table, path)
        stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def _batch(spark, files):
    lines = []
    for name, arrived, ls in files:
        for line in ls:
            lines.append(tuple(name if f.name == "src_file" else arrived if f.name == "arrived_at" else v
                               for f, v in zip(RAW.fields, line)))
    return spark.createDataFrame(lines, RAW)


def test_alerts_once_per_transaction_from_first_flagged_line(spark, tmp_root):
    files = _files()
    landing = os.path.join(tmp_root, "landing")
    _land(landing, files)
    alerts = jobs.fraud_alerts(spark, landing, f"{tmp_root}/alerts", f"{tmp_root}/ck", files_per_batch=1)
    got = {r.trans_num: r.first_flagged_at for r in alerts.collect()}
    assert got == {"b": files[0][1], "a": files[2][1]}


def test_category_totals_and_hourly_kpis(spark, tmp_root):
    files = _files()
    landing = os.path.join(tmp_root, "landing")
    _land(landing, files)
    totals = jobs.category_totals(spark, landing, f"{tmp_root}/totals", f"{tmp_root}/ck", files_per_batch=2)
    got = {r.category: (r.lines, r.revenue, r.fraud_lines, r.fraud_loss) for r in totals.collect()}
    assert got == {"FOOD ": (2, D("17.00"), 1, D("7.00")), "grocery_instore": (3, D("20.00"), 1, D("5.00"))}
    hourly = jobs.hourly_fraud_kpis(spark, landing, f"{tmp_root}/hourly", f"{tmp_root}/late", f"{tmp_root}/ck2",
                                    files_per_batch=2).collect()
    assert len(hourly) == 1
    h = hourly[0]
    # Every valid line is at 2019-03-07 09:05:01; f3 arrives 11 days later and is late.
    assert (h.lines, h.fraud_lines, h.late_lines) == (3, 1, 1)
    assert spark.read.parquet(f"{tmp_root}/late").count() == 1


def test_alerts_are_not_repeated_after_a_restart(spark, tmp_root):
    files = _files()
    landing = os.path.join(tmp_root, "landing")
    _land(landing, files[:1])
    first = jobs.fraud_alerts(spark, landing, f"{tmp_root}/alerts", f"{tmp_root}/ck", files_per_batch=1)
    assert [r.trans_num for r in first.collect()] == ["b"]
    _land(landing, files[1:])
    alerts = jobs.fraud_alerts(spark, landing, f"{tmp_root}/alerts", f"{tmp_root}/ck", files_per_batch=1).collect()
    assert sorted(r.trans_num for r in alerts) == ["a", "b"]


def test_a_file_that_lands_days_after_newer_ones_is_read(spark, tmp_root):
    files = _files()
    landing = os.path.join(tmp_root, "landing")
    _land(landing, files[2:])
    jobs.ingest_staging(spark, landing, f"{tmp_root}/staging", f"{tmp_root}/ck", files_per_batch=1)
    _land(landing, files[:2])
    staged = jobs.ingest_staging(spark, landing, f"{tmp_root}/staging", f"{tmp_root}/ck", files_per_batch=1)
    assert {r.src_file for r in staged.select("src_file").distinct().collect()} == {"f1.csv", "f2.csv", "f3.csv"}


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks in New York skip from 2:00 to 3:00 on that day.
        line = spark.createDataFrame([raw_line(trans_datetime="2019-03-10 02:30:00")], RAW)
        assert jobs._hourly_lines(line).first().window_start == dt.datetime(2019, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
