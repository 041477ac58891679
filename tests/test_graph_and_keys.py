"""Connected components and ordered keys on small made-up inputs."""

import pytest
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time, parse_ymd
from fraudstar.operators.components import connected_components
from fraudstar.operators.keys import ordered_keys


def test_a_long_chain_is_one_component(spark):
    chain = [((i * 37) % 401, ((i + 1) * 37) % 401) for i in range(400)]
    links = spark.createDataFrame([*chain, (1000, 1001), (2000, 2000), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(401)} | {1000: 1000, 1001: 1000, 2000: 2000}


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_ordered_keys_have_no_gaps_or_repeats(spark, reuse, adaptive):
    settings = {"spark.sql.exchange.reuse": reuse, "spark.sql.adaptive.enabled": adaptive}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        values = spark.range(50_000).select(F.sha1(F.col("id").cast("string")).alias("v"))
        rows = ordered_keys(values, "v", "k").orderBy("v").collect()
        assert [r.k for r in rows] == list(range(1, 50_001))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_a_trailing_line_break_makes_times_and_dates_invalid(spark):
    row = spark.createDataFrame([("2019-03-07 9:05:01\n", "1987-02-03\n")], "t string, d string")
    assert tuple(row.select(parse_trans_time("t"), parse_ymd("d")).first()) == (None, None)
