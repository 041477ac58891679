"""Approximate nearest neighbours by cosine, over a graph that links each vector to near ones.

NN-descent builds the graph (Dong et al., 2011): from links within random groups, each round introduces the neighbours of every
vector to each other and keeps the nearest links, as a neighbour of a neighbour is likely to be one itself.
Queries then walk the graph greedily: they visit the neighbours of the nearest vectors found so far until
none of them leads to a nearer one.

Introductions and visits are grouped in blocks, and each vector is sent to a block once, however many of the block's
pairs need it.  Equal vectors are one point of the graph, so copies can't fill each other's links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.llm.vectors import as_matrix, first_per, is_finite
from fraudstar.sources.storage import work_dir

LINKS = 48
"""Neighbours that each point keeps in the graph."""

BEAM = 128
"""Nearest points that a query remembers; it stops when it has visited the neighbours of all of them."""

SETTLED = 0.05
"""Rounds, and steps of a search, end when a smaller share of the links is new."""

MOST_ROUNDS = 15
GROUP_POINTS = 512
"""Points that meet at once at the start, as they lie on the same sides of some random planes."""

GROUPINGS = 4
PLANES = 40
SEED = 11
BLOCK_CENTRES = 4096
LEAST_BLOCKS = 16
"""Small tables are cut into so many blocks, to keep all cores at work."""

BLOCK_QUERIES = 256
SCORES_AT_ONCE = 1_000_000

LINK_SQL = "a long, b long, score float"


def pack_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as bytes, which Spark moves far faster than arrays; and their ``sides`` of random planes.

    There is one number for each grouping, with one bit for each plane.
    """
    for batch in batches:
        vectors = as_matrix(batch["vector"])
        units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], GROUPINGS * PLANES))
        sides = (units @ planes > 0).reshape(len(units), GROUPINGS, PLANES) @ (1 << np.arange(PLANES))
        columns = [batch["id"], pa.array([unit.tobytes() for unit in units], pa.binary()), pa.array(list(sides), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "unit", "sides"])


def unpack(units: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float32).reshape(len(units), -1)


def nearest_links(a: np.ndarray, b: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best links of each ``a``, a position in a block, by scores up to 1; a link that comes twice counts once."""
    # Sorting one number per link is several times faster than sorting by several columns.
    pair = a * (int(b.max(initial=0)) + 1) + b
    order = np.argsort(pair)
    order = order[np.diff(pair[order], prepend=-1) != 0]
    order = order[np.argsort(a[order] * 8.0 - score[order])]
    order = order[first_per(a[order], k)]
    return a[order], b[order], score[order]


def introduce(meetings: pa.Table, points: pa.Table, most: int) -> pa.Table:
    """Score the members of each centre against each other, and propose links that are better than their worst one.

    A point gets up to ``most`` proposals, the best of all its meetings in the block.

    Pairs that have met before, as neither of them is a fresh neighbour, are left out.
    """
    points = points.sort_by("id")
    ids, bar = points["id"].to_numpy(), points["bar"].to_numpy()
    units = unpack(points["unit"])
    meetings = meetings.sort_by("centre")
    member, fresh, centre = np.searchsorted(ids, meetings["member"].to_numpy()), meetings["fresh"].to_numpy(), meetings["centre"].to_numpy()
    start = np.flatnonzero(np.diff(centre, prepend=centre[0] - 1))
    size = np.diff(np.append(start, len(centre)))
    width, found = int(size.max()), []
    for at in range(0, len(start), step := max(1, SCORES_AT_ONCE // width**2)):
        seats = np.arange(width)
        taken = seats < size[at : at + step, None]
        seat = np.where(taken, start[at : at + step, None] + seats, 0)
        who, new = member[seat], fresh[seat]
        scores = units[who] @ units[who].swapaxes(1, 2)
        useful = taken[:, :, None] & taken[:, None] & (new[:, :, None] | new[:, None]) & (who[:, :, None] != who[:, None])
        scores = np.where(useful & (scores > bar[who][:, :, None]), scores, -np.inf)
        keep = min(most, width)
        best = np.argpartition(-scores, keep - 1, axis=2)[:, :, :keep]
        score = np.take_along_axis(scores, best, 2)
        c, i, j = np.nonzero(score > -np.inf)
        found.append(nearest_links(who[c, i], who[c, best[c, i, j]], score[c, i, j], most))
    a, b, score = nearest_links(*(np.concatenate(column) for column in zip(*found)), most)
    return pa.table({"a": ids[a], "b": ids[b], "score": score})


def visit(visits: pa.Table, points: pa.Table) -> pa.Table:
    """Score pairs of a query's point ``a`` and a visited point ``b``, and keep the best of each ``a``."""
    points = points.sort_by("id")
    ids, units = points["id"].to_numpy(), unpack(points["unit"])
    a, b = (np.searchsorted(ids, visits[name].to_numpy()) for name in ("a", "b"))
    step = max(1, SCORES_AT_ONCE // units.shape[1])
    score = np.concatenate([np.einsum("ij,ij->i", units[a[at : at + step]], units[b[at : at + step]]) for at in range(0, len(a), step)])
    a, b, score = nearest_links(a, b, score, BEAM)
    return pa.table({"a": ids[a], "b": ids[b], "score": score})


def score_in_blocks(pairs: DataFrame, needed: Column, points: DataFrame, score: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """``score`` applied to each block of ``pairs`` with the ``points`` named by the array ``needed`` of its rows."""
    pairs = pairs.repartition("block")
    wanted = pairs.select(F.col("block").alias("goes_to"), F.explode(needed).alias("id")).distinct()
    return pairs.groupBy("block").cogroup(wanted.join(points, "id").groupBy("goes_to")).applyInArrow(score, LINK_SQL)


def best_links(links: DataFrame, k: int) -> DataFrame:
    """The ``k`` best links of each ``a``; Spark cuts them to ``k`` in each task before it exchanges them."""
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    return links.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def in_block(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), F.col(column)), F.lit(n_blocks)).cast("int").alias("block")


def first_meetings(points: DataFrame, size: int) -> DataFrame:
    """Groups of about ``GROUP_POINTS`` points that lie on the same sides of random planes; crowded places are split by chance."""
    used = max(0, min(PLANES, round(math.log2(max(1, size / GROUP_POINTS)))))
    placed = points.select("id", F.posexplode("sides").alias("grouping", "side"))
    placed = placed.select("id", (F.col("side").bitwiseAND((1 << used) - 1) * GROUPINGS + F.col("grouping")).alias("place"))
    crowds = placed.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / (2 * GROUP_POINTS)).alias("parts"))
    part = F.pmod(F.xxhash64("id", "place"), F.col("parts"))
    return placed.join(crowds, "place").select(F.xxhash64("place", part).alias("centre"), F.col("id").alias("member"), F.lit(True).alias("fresh"))


def neighbour_graph(points: DataFrame, path: str) -> DataFrame:
    """Links ``a``, ``b`` and ``score`` from each of ``points`` (``id`` and ``unit``) to its nearest found; rounds are written to ``path``."""
    spark = points.sparkSession
    size = points.count()
    n_blocks = max(LEAST_BLOCKS, math.ceil(size / BLOCK_CENTRES))
    meetings = first_meetings(points, size)
    links = spark.createDataFrame([], f"{LINK_SQL}, fresh boolean, rank int")
    # Later, a point is introduced in many blocks, so that a share of its links from each is enough.
    most = max(LINKS // 4, 2 * LINKS // n_blocks)
    for number in range(MOST_ROUNDS):
        bars = links.where(F.col("rank") == LINKS).select(F.col("a").alias("id"), F.col("score").alias("bar"))
        known = points.select("id", "unit").join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(-2.0)).cast("float"))
        proposed = score_in_blocks(meetings.withColumn("block", in_block("centre", n_blocks)), F.array("member"), known, partial(introduce, most=LINKS if number == 0 else most))
        both = links.drop("rank").withColumn("fresh", F.lit(False)).unionByName(proposed.withColumn("fresh", F.lit(True)))
        merged = both.repartition("a").groupBy("a", "b").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        best_links(merged, LINKS).write.parquet(f"{path}/links-{number}")
        links = spark.read.parquet(f"{path}/links-{number}")
        total, fresh = links.agg(F.count(F.lit(1)), F.count_if("fresh")).first()
        if fresh <= SETTLED * total:
            break
        # Fresh neighbours meet first; a point that very many link to meets a random part of them.
        ends = links.select("a", "b", "fresh").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "fresh"))
        order = Window.partitionBy("centre").orderBy(F.desc("fresh"), F.xxhash64(F.lit(number), "member"))
        meetings = (
            ends.select(F.col("a").alias("centre"), F.col("b").alias("member"), "fresh")
            .withColumns({"seat": F.row_number().over(order), "any_fresh": F.first("fresh").over(order)})
            .where(F.col("seat") <= 2 * LINKS).where("any_fresh").select("centre", "member", "fresh")
        )
    return links.drop("fresh", "rank")


def greedy_search(queries: DataFrame, links: DataFrame, points: DataFrame, path: str) -> DataFrame:
    """The nearest points found from each of ``queries`` (``a``, a point of the graph) as links; steps are written to ``path``."""
    spark = points.sparkSession
    n_blocks = max(LEAST_BLOCKS, math.ceil(queries.count() / BLOCK_QUERIES))
    back = best_links(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"), LINKS)
    links.unionByName(back.drop("rank")).select(F.col("a").alias("b"), F.col("b").alias("next")).distinct().write.parquet(f"{path}/ways")
    ways = spark.read.parquet(f"{path}/ways")
    links.join(queries, "a", "left_semi").withColumn("fresh", F.lit(True)).write.parquet(f"{path}/beam-0")
    beam, number = spark.read.parquet(f"{path}/beam-0"), 0
    while True:
        total, fresh = beam.agg(F.count(F.lit(1)), F.count_if("fresh")).first()
        if fresh <= SETTLED * total:
            break
        number += 1
        visits = beam.where("fresh").join(ways, "b").select("a", F.col("next").alias("b")).where("a != b")
        visits = visits.withColumn("block", in_block("a", n_blocks)).distinct()
        scored = score_in_blocks(visits, F.array("a", "b"), points.select("id", "unit"), visit).withColumn("fresh", F.lit(True))
        # A point that was visited before may come again; it isn't fresh then.
        both = beam.withColumn("fresh", F.lit(False)).unionByName(scored).repartition("a")
        both = both.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        best_links(both, BEAM).drop("rank").write.parquet(f"{path}/beam-{number}")
        beam = spark.read.parquet(f"{path}/beam-{number}")
    return beam.drop("fresh")


def inner(a: str, b: str) -> Column:
    """The inner product of two vector columns in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row that ``queries`` selects: ``query_id``, ``rank``, ``id`` and ``score``.

    The score is the cosine of the given vectors in double precision; equal scores rank by smaller id.  A query
    may miss a neighbour, but every row is in the graph and can be found.

    Rows with a null id or vector, a null or non-finite component, or all components zero take no part.
    Rows with equal vectors are found alike; a row that repeats a query's id is not its neighbour.  Other columns are left behind,
    whatever their names.  An empty table gives no rows.  Vectors must have one length.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "neighbour-search")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0))
    # The hash spares most comparisons of whole vectors.
    rows = rows.withColumn("hash", F.xxhash64("vector")).dropDuplicates(["id", "hash", "vector"])
    # Of equal vectors, a query needs the first few only: the first one stands for all in the graph.
    order = Window.partitionBy("hash", "vector").orderBy("id")
    copies = rows.drop("asks").withColumns({"copy": F.row_number().over(order), "point": F.min("id").over(order)})
    copies.where(F.col("copy") <= k + 1).write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    copies.where("copy = 1").select("id", "vector").mapInArrow(pack_units, "id long, unit binary, sides array<long>").write.parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")

    first = copies.where("copy = 1").select("point", "hash", "vector")
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "hash", "vector").join(first, ["hash", "vector"])
    asking.select("query_id", F.col("point").alias("a"), F.col("vector").alias("asked")).write.parquet(f"{path}/queries")
    asking = spark.read.parquet(f"{path}/queries")
    asked = asking.select("a").distinct()
    found = greedy_search(asked, neighbour_graph(points, path), points, path)
    # The exact scores decide among a few more than are wanted, besides the query's own copies.
    near = best_links(found, 2 * k).select("a", F.col("b").alias("point")).unionByName(asked.select("a", F.col("a").alias("point")))
    near = near.join(copies.select("point", "id", "vector"), "point").join(asking, "a").where("id != query_id")
    score = inner("asked", "vector") / (F.sqrt(inner("asked", "asked")) * F.sqrt(inner("vector", "vector")))
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.select("query_id", "id", score.alias("score")).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0).withColumnRenamed("id", "vec_id")
