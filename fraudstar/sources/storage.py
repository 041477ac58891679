"""Where jobs keep their working data, and atomic replacement of table sets.

Scratch and output folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path: every executor must see them and
they must survive the loss of an executor.  A session that names no checkpoint folder works under
its warehouse folder, which must be shared as well.

``TableSet`` replaces a set of tables together.  Each commit writes every table into a new
version folder and only then appends one row to a manifest; readers open the newest version
listed in the manifest, so they see either the old set or the new set, never a mix.  A job
that stops before the manifest row is written leaves an unlisted folder behind and the old
set in place; rerunning it writes a fresh version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or else one under the warehouse folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share: the warehouse folder is on a local disk")
        folder = f"{warehouse}/_working"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/fraudstar/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


MANIFEST = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


class TableSet:
    """A set of Parquet tables under ``path`` that is replaced as a whole.

    A version folder holds ``<name>.parquet`` tables, so it can be handed to any job that
    reads tables from a root folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/_manifest"

    def version(self) -> int | None:
        """The newest published version, or None before the first publish."""
        if not exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(MANIFEST).parquet(self.manifest_path).agg(F.max("version")).first()[0]

    def root(self, version: int | None = None) -> str:
        """The folder of ``version`` (default: the newest published one)."""
        v = self.version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no published version under {self.path}")
        return f"{self.path}/version-{v:06d}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` of ``version`` (default: the newest).  To read several tables of one
        version, ask for ``version()`` once and name it each time."""
        return self.spark.read.parquet(f"{self.root(version)}/{name}.parquet")

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to table ``name`` of the newest version, for tables whose readers expect this."""
        df.write.mode("append").parquet(f"{self.root()}/{name}.parquet")

    def superseded(self, keep: int = 2) -> list[str]:
        """The folders of all versions but the newest ``keep``.  Nothing here deletes them: a reader may
        still be at work, so the storage's own clean-up should remove them once they are old enough."""
        return [self.root(v) for v in range(1, (self.version() or 0) - keep + 1)]

    def begin(self) -> int:
        """The number of the next version; its folder is invisible to readers until published.
        A run that stopped before publishing is simply overwritten by the next attempt."""
        return (self.version() or 0) + 1

    def write(self, version: int, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write table ``name`` into ``version`` and return it as read back."""
        path = f"{self.root(version)}/{name}.parquet"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, version: int, names: list[str]) -> None:
        """Make ``version`` the current set with one manifest row."""
        row = [(version, sorted(names), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def commit(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> int:
        """Write every table into a new version, then publish it."""
        partition_by = partition_by or {}
        v = self.begin()
        for name, df in tables.items():
            self.write(v, name, df, partition_by.get(name))
        self.publish(v, list(tables))
        return v
