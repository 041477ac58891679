"""Tables made of parts, so that a load adds or replaces a few parts instead of writing whole tables.

A part is a folder of Parquet files that belongs to a table and, if the table is kept by month, to a month.  The parts
that are current stand in a manifest.  A load writes its parts to a folder of its own and then lists the new state in
one manifest file; until then readers see the old state, and a load that stops before is simply run again.  One load may
run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudstar.sources.storage import exists

MANIFEST_SQL = "version long, table_name string, month int, folder string"


@dataclass(frozen=True)
class Part:
    table_name: str
    month: int | None
    folder: str


class PartedTables:
    """The tables under ``path``, with the columns that ``schemas`` gives them."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = schemas

    def state(self) -> tuple[int, list[Part]]:
        """The newest version, 0 before the first, and its parts."""
        if not exists(self.spark, f"{self.path}/_manifest"):
            return 0, []
        manifest = self.spark.read.schema(MANIFEST_SQL).parquet(f"{self.path}/_manifest")
        version = manifest.agg(F.max("version")).first()[0]
        rows = manifest.where(F.col("version") == version).collect()
        return version, [Part(r.table_name, r.month, r.folder) for r in rows]

    def read(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Table ``name``, or its parts of some ``months``; empty if it has none."""
        return self.read_parts(name, [p for p in self.state()[1] if p.table_name == name and (months is None or p.month in months)])

    def read_parts(self, name: str, parts: Iterable[Part]) -> DataFrame:
        """Some ``parts`` of table ``name``, current or not."""
        folders = [f"{self.path}/{p.folder}" for p in parts]
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*folders)

    def new_folder(self) -> str:
        """A name for the folder of a load, unlike that of any other run."""
        return f"load-{uuid.uuid4().hex}"

    def write(self, load: str, name: str, rows: DataFrame, month: str | None = None) -> list[Part]:
        """Write ``rows`` to the folder of a load, by their ``month`` column if one is named; the parts aren't current yet."""
        folder = f"{load}/{name}"
        rows = rows.select(*self.schemas[name].fieldNames())
        if month is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return [Part(name, None, folder)]
        rows.withColumn("part", F.col(month)).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/{folder}")
        months = self.spark.read.schema("part int").parquet(f"{self.path}/{folder}").distinct().collect()
        return [Part(name, r.part, f"{folder}/part={r.part}") for r in months]

    def publish(self, added: Iterable[Part], replaced: Collection[Part] = ()) -> None:
        """Make ``added`` current, besides all parts of the version before but those ``replaced``."""
        version, parts = self.state()
        rows = [(version + 1, p.table_name, p.month, p.folder) for p in [*(p for p in parts if p not in replaced), *added]]
        self.spark.createDataFrame(rows, MANIFEST_SQL).coalesce(1).write.mode("append").parquet(f"{self.path}/_manifest")
