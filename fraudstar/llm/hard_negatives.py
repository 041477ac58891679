"""Mining hard negatives: vectors of another label that score just below an anchor's positives.

Each positive opens a window of scores, up to a share of its own.  An anchor's windows overlap, so it would
be wasteful to fill each by itself.  Their upper limits cut the scores into slots that don't overlap.  Every
task keeps the best rows per slot, and a window takes the best of its own slot and all slots below it.

Anchors are handled in blocks of a fixed size.  A block is broadcast, and all rows are scored against it
where they are, so that only the best few rows of each task are exchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudstar.llm.vectors import as_integers, as_matrix, first_per, is_finite
from fraudstar.sources.storage import work_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)

BLOCK_ANCHORS = 4096
"""Anchors that are broadcast at once, with their vectors; more anchors take more passes."""

SCORES_AT_ONCE = 2_000_000
LARGEST = 2**24
"""Integer components up to this size keep inner products of up to 32,768 components within 64 bits."""

Slots = Callable[[dict, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]
"""From a block of anchors, their scores for some rows and the rows' labels: each slot and which scores belong to it."""

BEST_SQL = "anchor_id long, slot int, id long, score long"


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer products, by floating point where all sums fit its precision."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def best_entries(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, equal scores by smaller id."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    if k < masked.shape[1]:
        bar = np.partition(masked, -k, axis=1)[:, -k, None]
        allowed = allowed & (masked >= bar)
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    order = order[first_per(row[order], k)]
    return row[order], column[order]


def keep_best(batches: Iterable[pa.RecordBatch], block: dict, scale: int, k: int, slots: Slots) -> Iterator[pa.RecordBatch]:
    """The task's ``k`` best rows for every anchor and slot."""
    ids = block["id"]
    if not len(ids):
        return
    best: dict[int, np.ndarray] = {}
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            row_ids, labels = (part[name].to_numpy(zero_copy_only=False) for name in ("id", "label"))
            scores = inner_products(block["vectors"], as_integers(as_matrix(part["vector"]), scale, LARGEST))
            for slot, allowed in slots(block, scores, labels):
                anchor, row = best_entries(scores, allowed & (ids[:, None] != row_ids), row_ids, k)
                found = np.stack([anchor, row_ids[row], scores[anchor, row]])
                found = np.concatenate([best.get(slot, found[:, :0]), found], axis=1)
                found = found[:, np.lexsort((found[1], -found[2], found[0]))]
                best[slot] = found[:, first_per(found[0], k)]
    for slot, (anchor, row, score) in best.items():
        columns = [ids[anchor], np.full(len(anchor), slot, np.int32), row, score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "id", "score"])


def same_label(block: dict, scores: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, block["labels"][:, None] == labels


def between_limits(block: dict, scores: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of other labels in the slots that the anchors' falling ``limits`` cut; the last slot is open below."""
    other = block["labels"][:, None] != labels
    limits = block["limits"]
    for slot in range(limits.shape[1]):
        inside = other & (scores <= limits[:, slot, None])
        if slot + 1 < limits.shape[1]:
            inside &= scores > limits[:, slot + 1, None]
        yield slot, inside


def ranked(rows: DataFrame, per: list[str], k: int) -> DataFrame:
    """The first ``k`` rows for each ``per`` with their ``rank``; Spark cuts them to ``k`` in each task before it exchanges them."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within the positive's window.

    ``anchors`` says which rows are anchors.  A row's score is its inner product with the anchor, over
    components in steps of 1 / ``scale``, rounded down; equal scores go by smaller id.  Positives have the anchor's label,
    negatives another one and a score within ``window``, in per cent of the positive's score.  The
    result has ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.  Rows that repeat count
    each, but none with the anchor's own id; of anchors with one id, the smallest by label and vector stands for all.  Other columns are left behind, whatever their names.  Anchors
    without positives or negatives, and an empty table, give no rows.  Vectors must have one length.
    """
    spark = vectors.sparkSession
    # Labels of any type are compared by a number that stands for them.
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"), anchors.alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))
    if dict(rows.dtypes)["label"] not in ("tinyint", "smallint", "int", "bigint"):
        rows = rows.withColumn("label", F.xxhash64("label"))
    rows = rows.withColumn("label", F.col("label").cast("long"))
    chosen = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    n_blocks = max(1, math.ceil(chosen.count() / BLOCK_ANCHORS))
    path = work_dir(spark, "hard-negatives")
    for b in range(n_blocks):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == b)
        table = table.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").orderBy("id").toArrow()
        block = {"id": table["id"].to_numpy(), "labels": table["label"].to_numpy()}
        block["vectors"] = as_integers(as_matrix(table["vector"].combine_chunks()), scale, LARGEST)
        mine_block(rows, block, positives, negatives, window, scale, path, b)
    return spark.read.parquet(f"{path}/negatives").drop("block")


def mine_block(
    rows: DataFrame, block: dict, positives: int, negatives: int, window: tuple[int, int], scale: int, path: str, number: int
) -> None:
    """Write the hard negatives of the anchors in ``block``."""
    spark = rows.sparkSession
    low, high = window
    near = best_rows(rows, block, scale, positives, same_label)
    near = ranked(near, ["anchor_id"], positives).withColumns({"positive_slot": F.col("rank") - 1, "positive_score": F.col("score")})
    near = near.select("anchor_id", F.col("id").alias("positive_id"), "positive_slot", "positive_score")
    near.write.parquet(f"{path}/positives/block={number}")
    near = spark.read.parquet(f"{path}/positives/block={number}")

    # The limits fall from slot to slot, as the positives' scores do; an anchor with fewer positives has empty slots.
    found = near.toArrow()
    limits = np.full((len(block["id"]), positives), np.iinfo(np.int64).min)
    anchor, slot, score = (found[name].to_numpy() for name in ("anchor_id", "positive_slot", "positive_score"))
    limits[np.searchsorted(block["id"], anchor), slot] = score * high // 100
    far = ranked(best_rows(rows, block | {"limits": limits}, scale, negatives, between_limits), ["anchor_id", "slot"], negatives)
    inside = (F.col("slot") >= F.col("positive_slot")) & (F.col("score") * 100 >= F.col("positive_score") * low)
    ranked(far.drop("rank").join(near, "anchor_id").where(inside), ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    ).write.parquet(f"{path}/negatives/block={number}")


def best_rows(rows: DataFrame, block: dict, scale: int, k: int, slots: Slots) -> DataFrame:
    """Each task's ``k`` best rows for every anchor of ``block`` and slot: ``anchor_id``, ``slot``, ``id`` and ``score``."""
    sent = rows.sparkSession.sparkContext.broadcast(block)
    return rows.mapInArrow(lambda batches: keep_best(batches, sent.value, scale, k, slots), BEST_SQL)
