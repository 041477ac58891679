"""Estimates of active cards against exact counts, and late lines."""

import datetime as dt

import duckdb
from helpers import raw_line
from pyspark.sql import functions as F

from fraudstar.plans import activity
from fraudstar.sources import schemas

EXACT = """
WITH lines AS (
  SELECT DISTINCT cc_num, CAST(try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM '{root}/card_txn_raw.parquet'
  WHERE regexp_full_match(trans_datetime, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM lines)
SELECT days.day, n, count(DISTINCT cc_num) FROM days CROSS JOIN (VALUES (7), (30), (90)) AS windows(n)
LEFT JOIN lines ON lines.day BETWEEN days.day - n + 1 AND days.day GROUP BY ALL
"""


def test_estimates_lie_within_five_per_cent(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    exact = {(day, n): cards for day, n, cards in duckdb.sql(EXACT.format(root=root)).fetchall()}
    found = {(r.day, r.window_days): r.approx_cards for r in activity.rolling_active_cards(spark, root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_late_lines_join_their_own_day(spark, tmp_path):
    path = str(tmp_path / "days")

    def lines(*days_and_cards):
        return spark.createDataFrame([raw_line(trans_datetime=f"{day} 10:00:00", cc_num=card) for day, card in days_and_cards], schemas.RAW)

    activity.add_lines(lines(("2019-03-01", 1), ("2019-03-01", 2), ("2019-03-12", 1), ("2019-02-30", 9)), path)
    activity.add_lines(lines(("2019-03-01", 2), ("2019-03-01", 3)), path)
    assert activity.active_cards(spark, path, dt.date(2019, 3, 1), dt.date(2019, 3, 1)) == 3
    assert activity.active_cards(spark, path, dt.date(2019, 3, 2), dt.date(2019, 3, 12)) == 1
    assert activity.active_cards(spark, path, dt.date(2020, 1, 1), dt.date(2020, 1, 2)) == 0
    week = activity.rolling_cards(activity.daily_summaries(spark, path), (7,)).orderBy("day")
    assert [r.approx_cards for r in week.collect()] == [3.0] * 7 + [0.0] * 4 + [1.0]
    assert activity.rolling_cards(activity.daily_summaries(spark, path).where(F.lit(False))).collect() == []
