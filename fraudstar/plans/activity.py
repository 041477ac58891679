"""Distinct active cards over any range of days, from one stored summary per day.

A summary is a HyperLogLog sketch of the cards seen on a day.  Sketches of several days merge into that of their union, and
a card that is added again changes nothing, so late or repeated lines are simply merged into their own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_trans_time
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_raw

PRECISION = 14
"""Sketches of 2 to this power cells, 16 KB at most: a standard error of 0.8 %."""

WINDOW_DAYS = (7, 30, 90)


def add_lines(lines: DataFrame, path: str) -> None:
    """Merge the cards of ``lines`` into the daily summaries at ``path``.

    Each call adds one sketch for every day that its lines touch; readers merge them.
    """
    days = lines.select(F.to_date(parse_trans_time("trans_datetime")).alias("day"), "cc_num").where("day IS NOT NULL")
    days.groupBy("day").agg(F.hll_sketch_agg("cc_num", PRECISION).alias("cards")).write.mode("append").parquet(path)


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``day`` with the sketch of its ``cards``."""
    return spark.read.parquet(path).groupBy("day").agg(F.hll_union_agg("cards").alias("cards"))


def estimate(cards: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(cards), F.lit(0)).cast("double")


def active_cards(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> float:
    """About how many cards were used from ``first`` to ``last``, both included."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(estimate(F.hll_union_agg("cards"))).first()[0]


def rolling_cards(summaries: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """For every day from the first to the last, about how many cards were used in the ``window_days`` days that end with it.

    There is one row per calendar day to merge, however many transactions there are.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    days = summaries.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    days = days.join(summaries, "day", "left").withColumn("number", number)
    windows = F.array(*(
        F.struct(F.lit(n).alias("window_days"), estimate(F.hll_union_agg("cards").over(Window.orderBy("number").rangeBetween(1 - n, 0))).alias("approx_cards"))
        for n in window_days
    ))
    return days.select("day", windows.alias("windows")).select("day", F.inline("windows"))


def rolling_active_cards(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Summarises all delivered lines by day in ``output`` and returns the rolling numbers of active cards."""
    path = output or work_dir(spark, "daily-cards")
    add_lines(read_raw(spark, root), path)
    return rolling_cards(daily_summaries(spark, path))
