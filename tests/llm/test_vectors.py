"""The operators on vectors against plain formulations.

The rows are made up for the test: clustered vectors with ties, copies, repeated rows, nulls in every column, components
that are no finite numbers, and further columns whose names clash with the operators' own.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudstar.llm.hard_negatives import mine_hard_negatives
from fraudstar.llm.neighbour_search import nearest_neighbours
from fraudstar.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, score string, point string, grouping string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 900)] + 0.3 * rng.normal(size=(900, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]
    vectors[500] = -vectors[501]
    values = [vector.tolist() for vector in vectors]
    values[7], values[8], values[9] = None, [float("nan"), *values[9][1:]], [float("inf"), *values[9][1:]]
    values[10], values[11] = [None, *values[10][1:]], [0.0] * 16
    labels = [None if i % 90 == 0 else int(rng.integers(0, 4)) for i in range(900)]
    made = [(i, value, label, "x", 1, "y", "z", "g") for i, (value, label) in enumerate(zip(values, labels))]
    return [*made, made[20]]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def finite(rows: list[tuple]) -> list[tuple]:
    return sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])


def test_codes_equal_plain_rounds(vectors, rows):
    kept = finite(rows)
    points = np.floor(np.array([r[1] for r in kept]) * 4096).astype(int).reshape(len(kept), 8, 2)
    books = points[:16].swapaxes(0, 1).copy()
    for last in [False] * 6 + [True]:
        squares = ((points[:, :, None] - books) ** 2).sum(3)
        nearest = squares.argmin(2)
        for part, entry in np.ndindex(8, 0 if last else 16):
            mine = points[nearest[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    coded = compress_vectors(vectors, group_column="label")
    found = sorted((r.id, r.codes, r.error) for r in coded.rows.collect())
    assert found == sorted((r[0], codes.tolist(), int(error)) for r, codes, error in zip(kept, nearest, squares.min(2).sum(1)))
    assert (coded.codebooks == books).all()


def test_few_or_no_vectors_are_coded(vectors):
    few = compress_vectors(vectors.where("vec_id < 3"))
    assert [r.error for r in few.rows.collect()] == [0, 0, 0]
    assert compress_vectors(vectors.where("vec_id < 0")).rows.collect() == []


def test_hard_negatives_equal_a_full_sort(vectors, rows):
    kept = [r for r in finite(rows) if r[2] is not None]
    ids, labels = np.array([r[0] for r in kept]), np.array([r[2] for r in kept])
    points = np.floor(np.array([r[1] for r in kept]) * 256).astype(int)
    expected = []
    for anchor in np.unique(np.flatnonzero(ids % 50 == 0)):
        scores = points @ points[anchor]
        ranking = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[anchor]]
        for good in [i for i in ranking if labels[i] == labels[anchor]][:5]:
            bad = [i for i in ranking if labels[i] != labels[anchor] and 30 * scores[good] <= 100 * scores[i] <= 90 * scores[good]]
            expected += [(ids[anchor], ids[good], k, ids[i], scores[good], scores[i]) for k, i in enumerate(bad[:10], 1)]
    found = mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert mine_hard_negatives(vectors, F.lit(False)).collect() == []
    assert mine_hard_negatives(vectors.where("vec_id < 0"), F.lit(True)).collect() == []


def test_nearest_neighbours_are_found(vectors, rows):
    kept = [r for r in finite(rows) if any(r[1])]
    ids = np.array([r[0] for r in kept])
    units = np.array([r[1] for r in kept])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    hits = 0
    for query in np.unique(ids[ids % 20 == 0]):
        scores = np.round(units @ units[ids == query][0], 12)
        best = dict.fromkeys(int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query)
        exact = {int(i): s for i, s in zip(ids, scores)}
        assert sorted(found[query]) == [1, 2, 3, 4, 5]
        assert all(abs(exact[i] - score) < 1e-9 for i, score in found[query].values())
        if 100 <= query < 400:  # copies tie: the smallest ids come first
            assert [found[query][k][0] for k in range(1, 6)] == list(best)[:5]
        hits += len(set(list(best)[:5]) & {i for i, _ in found[query].values()})
    assert hits >= 0.95 * 5 * len(found)


def test_few_vectors_are_all_neighbours(vectors):
    few = nearest_neighbours(vectors.where("vec_id < 4"), F.col("vec_id") == 0)
    assert sorted(r.id for r in few.collect()) == [1, 2, 3]
    assert nearest_neighbours(vectors.where("vec_id < 0"), F.lit(True)).collect() == []
    assert nearest_neighbours(vectors.where("vec_id = 0"), F.lit(True)).collect() == []
