"""Compressing vectors to short codes, one codebook entry per part of a vector.

Vectors are cut into equal parts, and Lloyd's algorithm finds a codebook for each part position.  Each
task arranges its vectors' parts in cover trees, once.  A node of a tree stands for a run of points within
a known radius of its first one, and running sums give the total of any run.  If one codebook entry is
nearest for the whole ball, by the triangle inequality, the run is assigned at once; only runs between
entries are opened, down to single points, which are compared exactly.

All arithmetic is on integers, so the codes don't depend on how the table is split into tasks or blocks.
Only codebooks and their sums pass through the driver; their size is fixed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.vectors import as_integers, as_matrix, is_finite
from fraudstar.sources.storage import work_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

BLOCK_ROWS = 2048
"""Vectors whose trees are stored and read as one row."""

LEAF_POINTS = 16
"""Runs of up to this many points are compared point by point rather than divided further."""

LARGEST = 2**28
"""Integer components up to this size keep all squares and sums exact."""


@dataclass
class Forest:
    """One cover tree per part position over the vectors of a block, all in the same arrays.

    ``points`` holds the trees' points one tree after another, each in the order of its tree, and ``place``
    the position in the block of the vector that a point comes from.  The nodes' runs of points go from
    ``start`` up to ``end``, and their children are the nodes from ``first`` up to ``last``.
    """

    points: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def plant(cls, vectors: np.ndarray, parts: int) -> Forest:
        """Trees over the integer ``vectors``, cut into ``parts``."""
        size = len(vectors)
        cut = vectors.reshape(size, parts, -1)
        order = np.tile(np.arange(size), parts)
        nodes = [[part * size, (part + 1) * size, 0.0, 0, 0] for part in range(parts)]
        for at, node in enumerate(nodes):
            start, end = node[:2]
            points = cut[:, start // size]
            members = order[start:end]
            distance = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(1))
            node[2] = distance.max()
            if node[2] == 0 or end - start <= LEAF_POINTS:
                continue
            node[3], groups = len(nodes), []
            while len(members):
                near = distance <= node[2] / 2
                groups.append(members[near])
                members = members[~near]
                nodes.append([start, start + len(groups[-1]), 0.0, 0, 0])
                start = nodes[-1][1]
                if len(members):
                    distance = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(1))
            node[4] = len(nodes)
            order[node[0] : end] = np.concatenate(groups)
        start, end, radius, first, last = (np.array(column) for column in zip(*nodes))
        return cls(cut[order, np.repeat(np.arange(parts), size)], order, start, end, radius, first, last)

    def assign(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points as ``start``, ``end`` and the codebook entry nearest to all of their points."""
        parts = len(codebooks)
        size = len(self.points) // parts
        nodes, runs = np.arange(parts), []
        while len(nodes):
            squares = self.squares(self.start[nodes], codebooks, size)
            nearest = squares.argmin(1)
            distance = np.sqrt(squares)
            best = distance[np.arange(len(nodes)), nearest]
            distance[np.arange(len(nodes)), nearest] = np.inf
            # The factor keeps rounding of the square roots on the safe side.
            whole = (distance.min(1) * (1 - 1e-9) > best + 2 * self.radius[nodes]) | (self.radius[nodes] == 0)
            runs.append((self.start[nodes[whole]], self.end[nodes[whole]], nearest[whole]))
            nodes = nodes[~whole]
            leaves = nodes[self.first[nodes] == self.last[nodes]]
            single = each(self.start[leaves], self.end[leaves])
            runs.append((single, single + 1, self.squares(single, codebooks, size).argmin(1)))
            nodes = each(self.first[nodes], self.last[nodes])
        return tuple(np.concatenate(column) for column in zip(*runs))

    def squares(self, at: np.ndarray, codebooks: np.ndarray, size: int) -> np.ndarray:
        """Squared distances of the points ``at`` to all entries of their part's codebook."""
        return ((self.points[at, None] - codebooks[at // size]) ** 2).sum(2)


def each(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``start`` up to ``end``, one range after another."""
    length = end - start
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


FOREST_SQL = "points array<int>, place array<int>, start array<int>, end array<int>, radius array<double>, first array<int>, last array<int>"


def plant_blocks(batches: Iterable[pa.RecordBatch], parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    """A row for each block of vectors: ids, groups and trees."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            vectors = as_integers(as_matrix(block["vector"]), scale, LARGEST)
            if vectors.shape[1] == 0 or vectors.shape[1] % parts:
                raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {parts} equal parts")
            forest = Forest.plant(vectors, parts)
            arrays = [pa.array(getattr(forest, f.name).ravel(), pa.float64() if f.name == "radius" else pa.int32()) for f in fields(forest)]
            columns = [block["id"], block["grouping"], *arrays]
            names = ["id", "grouping", *(f.name for f in fields(forest))]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names)


def stored_blocks(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, Forest]]:
    """Each stored block as a batch of one row, with its trees."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            arrays = {f.name: row[f.name].flatten().to_numpy().astype(np.float64 if f.name == "radius" else np.int64) for f in fields(Forest)}
            arrays["points"] = arrays["points"].reshape(len(arrays["place"]), -1)
            yield row, Forest(**arrays)


def total_parts(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each part and entry of the codebooks, how many points of the task are nearest to it, and their sum."""
    parts, entries, width = codebooks.shape
    count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
    for _, forest in stored_blocks(batches, parts):
        running = np.concatenate([np.zeros((1, width), np.int64), forest.points.cumsum(0)])
        start, end, entry = forest.assign(codebooks)
        key = start // (len(forest.points) // parts) * entries + entry
        np.add.at(count, key, end - start)
        np.add.at(total, key, running[end] - running[start])
    used = np.flatnonzero(count)
    sums = pa.array(list(total[used]), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), sums], ["key", "n", "total"])


def code_blocks(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Code and squared error of every vector."""
    parts = len(codebooks)
    for row, forest in stored_blocks(batches, parts):
        size = len(forest.points) // parts
        start, end, entry = forest.assign(codebooks)
        at, entry = each(start, end), np.repeat(entry, end - start)
        codes, error = np.empty((size, parts), np.int64), np.zeros(size, np.int64)
        codes[forest.place[at], at // size] = entry
        np.add.at(error, forest.place[at], ((forest.points[at] - codebooks[at // size, entry]) ** 2).sum(1))
        yield pa.RecordBatch.from_arrays(
            [row["id"].flatten(), row["grouping"].flatten(), pa.array(list(codes), pa.list_(pa.int64())), pa.array(error)],
            ["id", "grouping", "codes", "error"],
        )


@dataclass
class CodedVectors:
    """``rows`` has ``id``, ``grouping``, ``codes`` (an entry number for each part) and ``error``, the squared
    distance between the integer vector and its entries.  ``codebooks`` is indexed by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str | None = None,
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> CodedVectors:
    """Learn codebooks from all ``vectors`` and code each of them.

    Components count in steps of 1 / ``scale``, rounded down.  The codebooks start from the vectors with the
    smallest ids; if there are fewer than ``entries``, so are the entries.  A point between entries goes to the
    first of them, and an entry without points stays where it is.

    Rows whose vector is null, or has a null or non-finite component, are left out.  Rows that repeat are
    coded each; a null id sorts first.  ``group_column`` is carried along, other columns are left behind,
    whatever their names.  An empty table gives an empty one.  Vectors must have one length, a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    kept = vectors.select(
        F.col(id_column).alias("id"), (F.col(group_column) if group_column else F.lit(None).cast("int")).alias("grouping"),
        F.col(vector_column).alias("vector"),
    ).where(is_finite("vector"))
    types = dict(kept.dtypes)
    first = kept.orderBy(F.asc_nulls_first("id"), "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    codebooks = as_integers(as_matrix(first), scale, LARGEST).reshape(len(first), parts, -1 if len(first) else 0).swapaxes(0, 1)

    path = work_dir(spark, "vector-trees")
    kept.mapInArrow(
        lambda batches: plant_blocks(batches, parts, scale), f"id array<{types['id']}>, grouping array<{types['grouping']}>, {FOREST_SQL}"
    ).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds if len(first) else 0):
        totals = blocks.mapInArrow(lambda batches, books=codebooks: total_parts(batches, books), "key long, n long, total array<long>")
        width = codebooks.shape[2]
        sums = totals.groupBy("key").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
        codebooks = codebooks.copy()
        for key, n, total in sums.collect():
            codebooks[divmod(key, codebooks.shape[1])] = np.array(total) // n
    rows = blocks.mapInArrow(
        lambda batches: code_blocks(batches, codebooks), f"id {types['id']}, grouping {types['grouping']}, codes array<long>, error long"
    )
    return CodedVectors(rows, codebooks)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code in hexadecimal digits and its error, with the total error of its label."""
    coded = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), group_column="label")
    path = work_dir(spark, "vector-codes")
    coded.rows.write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy("grouping").agg(F.sum("error").alias("label_error")).write.parquet(f"{path}/labels")
    # Read back, the table has a known size: Spark broadcasts it if it is small and joins by sorting if not.
    labels = spark.read.parquet(f"{path}/labels").withColumnRenamed("grouping", "label")
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel())).encode()).hexdigest()
    return rows.join(labels, F.col("grouping").eqNullSafe(F.col("label"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
