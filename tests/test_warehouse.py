"""Star-schema builds: strict time parsing, collation-merged keys, independent minima, ids."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time, parse_ymd
from fraudstar.operators.keys import hashed_ids, ordered_keys
from fraudstar.plans import quality, warehouse
from fraudstar.sources.schemas import RAW
from helpers import raw_line, write_raw


def test_trans_time_parsing_is_strict(spark):
    cases = {
        "2019-03-07 09:05:01": dt.datetime(2019, 3, 7, 9, 5, 1),
        "2019-3-7 9:05:01": dt.datetime(2019, 3, 7, 9, 5, 1),
        "2020-02-29 10:15:00": dt.datetime(2020, 2, 29, 10, 15),
        "2019-02-29 10:15:00": None,
        "2019-06-15T14:03:22": None,
        "2019-01-01 24:00:00": None,
        "2019-01-01 23:59:60": None,
        "19-01-01 10:00:00": None,
        "2019-01-01  10:00:00": None,
        "garbage": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", parse_trans_time("s").alias("t")).collect())
    assert got == cases


def test_birth_date_parsing(spark):
    cases = {"1987-02-28": dt.date(1987, 2, 28), "1987-2-3": dt.date(1987, 2, 3), "1987-02-30": None, "1987/02/03": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert dict(df.select("s", parse_ymd("s").alias("d")).collect()) == cases


def _lines():
    return [
        raw_line(row_idx=0, first_name="Zoë", last_name="Quist", street="1 Road", gender="f", job="B job", dob="1980-5-1",
                 city="b-town", lat=30.1234565, trans_num="a", merchant="Shop", category="Food", merch_lat=1.0, merch_lng=2.0),
        raw_line(row_idx=1, first_name="ZOË", last_name="quist ", street="1 Road", gender="F", job="a job", dob="1980-05-01",
                 city="A-town", lat=30.5, trans_num="b", merchant="SHOP", category="food ", merch_lat=3.0, merch_lng=None),
        raw_line(row_idx=2, first_name="Max", last_name="Null", street=None, trans_num="c", merchant=None),
        raw_line(row_idx=3, first_name="Eve", last_name="Bad", street="9 Lane", trans_num="d",
                 trans_datetime="2019-02-29 10:00:00"),
    ]


def test_customer_dimension_merges_spellings_and_takes_independent_minima(spark, tmp_root):
    write_raw(spark, tmp_root, _lines())
    dim = warehouse.dim_customer_build(spark, tmp_root, f"{tmp_root}/out_c")
    rows = {(r.first_name, r.last_name, r.street): r for r in dim.collect()}
    assert set(rows) == {("ZOË", "Quist", "1 Road"), ("Max", "Null", None), ("Eve", "Bad", "9 Lane")}
    z = rows[("ZOË", "Quist", "1 Road")]
    assert z.gender == "F" and z.job == "a job" and z.city == "A-town"
    assert z.date_of_birth == dt.date(1980, 5, 1)
    ids = [r.customer_id for r in dim.collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1


def test_customer_birth_date_is_least_text_then_parsed(spark, tmp_root):
    lines = [raw_line(row_idx=0, dob="1980-5-1", trans_num="a"), raw_line(row_idx=1, dob="1980-05-01", trans_num="b")]
    write_raw(spark, tmp_root, lines)
    row = warehouse.dim_customer_build(spark, tmp_root, f"{tmp_root}/out").first()
    assert row.date_of_birth == dt.date(1980, 5, 1)


def test_merchant_dimension_mean_coordinates(spark, tmp_root):
    write_raw(spark, tmp_root, _lines())
    dim = {(r.merchant_name, r.category): r for r in warehouse.dim_merchant_build(spark, tmp_root, f"{tmp_root}/m").collect()}
    shop = dim[("SHOP", "Food")]
    assert shop.merch_lat == D("2.000000") and shop.merch_lng == D("2.000000")
    assert (None, "grocery_instore") in dim


def test_date_dimension_one_row_per_valid_second(spark, tmp_root):
    lines = [raw_line(row_idx=0, trans_datetime="2019-03-07 09:05:01"), raw_line(row_idx=1, trans_datetime="2019-3-7 9:5:1"),
             raw_line(row_idx=2, trans_datetime="2019-02-29 10:00:00"), raw_line(row_idx=3, trans_datetime=None)]
    write_raw(spark, tmp_root, lines)
    rows = warehouse.dim_date_build(spark, tmp_root, f"{tmp_root}/d").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date_id, r.year, r.month, r.day, r.hour, r.weekday, r.is_weekend) == (20190307090501, 2019, 3, 7, 9, "Thursday", 0)


def test_fact_matches_each_loadable_line_once(spark, tmp_root):
    write_raw(spark, tmp_root, _lines())
    fact = warehouse.fact_transactions_build(spark, tmp_root, f"{tmp_root}/star").collect()
    assert sorted(r.trans_num for r in fact) == ["a", "b"]
    assert len({r.customer_id for r in fact}) == 1 and len({r.merchant_id for r in fact}) == 1
    assert len({r.transaction_id for r in fact}) == 2


def test_fact_keeps_repeated_lines(spark, tmp_root):
    line = raw_line(row_idx=0, trans_num="a")
    write_raw(spark, tmp_root, [line, line])
    fact = warehouse.fact_transactions_build(spark, tmp_root, f"{tmp_root}/star").collect()
    assert len(fact) == 2 and len({r.transaction_id for r in fact}) == 2


def test_fact_ids_do_not_depend_on_how_lines_are_read(spark):
    lines = [raw_line(src_file=f, row_idx=i, trans_num=f"{f}{i}{k}") for f in ("f1", "f2") for i in range(20) for k in range(1 + i % 3)]
    df = spark.createDataFrame(lines, RAW)
    once, again = (dict(warehouse.numbered_lines(d).select("trans_num", "transaction_id").collect())
                   for d in (df.repartition(1), df.repartition(7).orderBy(F.desc("trans_num"))))
    assert once == again and len(set(once.values())) == len(lines) and min(once.values()) == 1


def test_sequential_keys_do_not_depend_on_partitioning(spark):
    values = [f"{i:04x}" for i in range(0, 5000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    a = dict(ordered_keys(df.repartition(7), "k", "id").collect())
    b = dict(ordered_keys(df.repartition(3).orderBy(F.desc("k")), "k", "id").collect())
    assert a == b == {v: i + 1 for i, v in enumerate(sorted(values))}
    # Every value shares one long prefix: the sort still spreads them over partitions.
    skewed = spark.createDataFrame([(f"0000000000{i:06d}",) for i in range(3000)], "k string").repartition(5)
    got = dict(ordered_keys(skewed, "k", "id").collect())
    assert got == {f"0000000000{i:06d}": i + 1 for i in range(3000)}
    h = [r.id for r in hashed_ids(df, ["k"], "id").collect()]
    assert sorted(h) == list(range(1, len(values) + 1))


def test_fact_dedup_keeps_least_id_and_null_numbers(spark):
    from fraudstar.sources.schemas import FACT_TRANSACTIONS
    rows = [(3, 1, 1, 1, D("1"), "x", 0), (1, 1, 1, 1, D("2"), "x", 0), (2, None, 1, 1, D("1"), None, 1),
            (4, 1, 1, 1, D("1"), None, 0)]
    fact = spark.createDataFrame(rows, FACT_TRANSACTIONS)
    assert sorted(r.transaction_id for r in quality.dedup_fact(fact).collect()) == [1, 2, 4]


def test_fact_build_reports_the_lines_left_out(spark, tmp_root):
    write_raw(spark, tmp_root, [raw_line(), raw_line(row_idx=1, street=None), raw_line(row_idx=2, trans_datetime="2019-02-30 10:00:00")])
    assert warehouse.fact_transactions_build(spark, tmp_root, f"{tmp_root}/star").count() == 1
    left_out = {r.outcome: r.lines for r in spark.read.parquet(f"{tmp_root}/star/fact_left_out").collect() if r.lines}
    assert left_out == {"staged": 3, "loaded": 1, "left_out": 2, "null_street": 1, "bad_trans_datetime": 1}
