"""Opening the feed and the warehouse tables stored as Parquet under one root folder."""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.functions.measures import STANDARD_MEASURES, Measure, merges, partials
from fraudstar.operators.rollup import summarize_per_key
from fraudstar.sources.schemas import STAR_SCHEMAS
from fraudstar.sources.storage import checkpoint_root, exists


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The landing feed: one row per delivered CSV line, with its file name and arrival time."""
    return read_table(spark, root, "card_txn_raw")


SHARED_KEYS = ("merchant_id", "customer_id")
CALENDAR = ("year", "month", "hour", "weekday", "is_weekend", "txn_date")


class Star:
    """The four warehouse tables under ``root``, each opened on first use, and optionally
    shared per-key aggregates of the fact.

    Opening a Parquet table reads its footer, so a report only pays for the tables it uses.
    Before the first load a missing table reads as an empty table of its warehouse schema.
    """

    def __init__(self, spark: SparkSession, root: str, cubes: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.cubes = dict(cubes or {})

    def _open(self, name: str) -> DataFrame:
        try:
            return read_table(self.spark, self.root, name)
        except AnalysisException:
            if exists(self.spark, table_path(self.root, name)):
                raise
            return self.spark.createDataFrame([], STAR_SCHEMAS[name])

    @functools.cached_property
    def fact(self) -> DataFrame:
        return self._open("fact_transactions")

    @functools.cached_property
    def customer(self) -> DataFrame:
        return self._open("dim_customer")

    @functools.cached_property
    def merchant(self) -> DataFrame:
        return self._open("dim_merchant")

    @functools.cached_property
    def date(self) -> DataFrame:
        return self._open("dim_date")

    def per_key(self, key: str, measures: Sequence[Measure]) -> DataFrame:
        """Partial ``measures`` per non-NULL ``key`` of the fact.

        When the star carries a shared aggregate for ``key`` (see ``shared_star``) it is used
        instead of scanning the fact again.
        """
        names = [m.name for m in measures]
        if key in self.cubes:
            return self.cubes[key].select(key, *names)
        return self.fact.where(F.col(key).isNotNull()).groupBy(key).agg(*partials(measures))

    @property
    def calendar(self) -> DataFrame:
        """The date dimension with its calendar columns as ints and the calendar date."""
        numbers = (F.col(c).cast("int").alias(c) for c in ("year", "month", "hour", "is_weekend"))
        return self.date.select("date_id", *numbers, "weekday", F.to_date("full_date").alias("txn_date"))

    def per_calendar(self, measures: Sequence[Measure], columns: Sequence[str]) -> DataFrame:
        """``measures`` per group of calendar ``columns``, from the shared aggregate if there is one."""
        if "calendar" in self.cubes:
            return self.cubes["calendar"].groupBy(*columns).agg(*merges(measures))
        return summarize_per_key(self.per_key("date_id", measures), "date_id", self.calendar, measures, (), columns)


_SHARED: dict[str, Star] = {}


def open_star(spark: SparkSession, root: str) -> Star:
    if root in _SHARED:
        return _SHARED[root]
    return Star(spark, root)


@contextlib.contextmanager
def shared_star(spark: SparkSession, root: str) -> Iterator[Star]:
    """Within the block, every report over ``root`` shares one aggregate of the fact per merchant, per
    customer and per hour (all standard measures), checkpointed to the shared checkpoint folder.

    A job that runs many reports (publishing the dashboard) then reads the fact once per aggregate
    instead of once per report.  Nearly every transaction has a second of its own, so what is shared by
    time is grouped by calendar values, of which there are few.
    """
    checkpoint_root(spark)
    base = open_star(spark, root)
    cubes = {key: base.per_key(key, STANDARD_MEASURES).checkpoint() for key in SHARED_KEYS}
    cubes["calendar"] = base.per_calendar(STANDARD_MEASURES, CALENDAR).checkpoint()
    shared = Star(spark, root, cubes)
    _SHARED[root] = shared
    try:
        yield shared
    finally:
        _SHARED.pop(root, None)
