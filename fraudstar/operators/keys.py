"""Gap-free sequential keys without funnelling rows through one task.

A global ``row_number`` sorts everything in a single task, and ``monotonically_increasing_id``
alone changes with the partitioning.  ``sequential_ids`` splits rows into buckets whose order
agrees with the key order, numbers each bucket in its own window task, and adds each bucket's
offset, the number of rows in the buckets before it; ``ordered_keys`` does the same over the
partitions of a distributed sort.  The offsets come from one small aggregate (one row
per bucket, a number bounded by the bucket function, so it is broadcast).  The same input
gives the same keys however it is partitioned or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudstar.sources.storage import checkpoint_root

# Number of hash buckets for keys whose order is free.
HASH_BUCKETS = 1024


def sequential_ids(df: DataFrame, order: Sequence[str | Column], bucket: Column, name: str) -> DataFrame:
    """Number ``df``'s rows 1, 2, 3 ... in (``bucket``, ``order``) order as column ``name``.

    ``bucket`` must be non-NULL and take a bounded number of values.  Rows that tie on
    ``order`` are identical for the caller's purpose and get distinct numbers in any order.
    """
    b = df.withColumn("__bucket", bucket)
    sizes = b.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(*order)
    numbered = b.join(F.broadcast(offsets), "__bucket").withColumn(
        name, (F.col("__offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("__bucket", "__offset", "__size")


def ordered_keys(df: DataFrame, col: str, name: str) -> DataFrame:
    """Keys 1, 2, 3 ... for the distinct values of ``col`` in ``df``, in ascending order.

    A distributed sort range-partitions the values by sampled bounds, so partitions stay
    balanced however the values cluster (a shared prefix cannot overload a task).  Within a
    sorted partition a value's position comes from ``monotonically_increasing_id`` minus the
    partition's base; each partition's offset is the number of values in the partitions before
    it, from a small aggregate with one row per partition, broadcast back.  The numbering and the
    offsets read the same checkpoint of the sorted values, and the ids are the values' ranks, so the same
    input gives the same keys however it is partitioned or ordered.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.select(col).orderBy(F.asc_nulls_first(col))
    tagged = ordered.select(
        col,
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono"),
    ).withColumn("__pos", F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)).checkpoint()
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.select(col, (F.col("__offset") + F.col("__pos") + 1).cast("bigint").alias(name))


def hashed_ids(df: DataFrame, key_cols: Sequence[str], name: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Unique positive ids 1..n for rows of ``df``, balanced across ``buckets`` window tasks
    by a hash of ``key_cols`` (so a skewed key prefix cannot overload one task)."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets))
    return sequential_ids(df, [F.asc_nulls_first(c) for c in key_cols], bucket, name)
