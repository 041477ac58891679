"""Reading vectors: which rows take part, and Arrow columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors whose components are all present and finite; false or null for others."""
    return F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf")))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, in double precision; vectors of different lengths raise an error."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(lengths)[:5]}")
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), *(lengths or [0]))


def as_integers(matrix: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """Components times ``scale``, rounded down; beyond ``limit`` sums would no longer be exact, which raises an error."""
    scaled = np.floor(matrix * scale)
    if scaled.size and np.abs(scaled).max() > limit:
        raise ValueError(f"a component exceeds {limit / scale:g} in size")
    return scaled.astype(np.int64)


def first_per(key: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` entries of every run of equal ``key``."""
    start = np.flatnonzero(np.diff(key, prepend=-1))
    return np.flatnonzero(np.arange(len(key)) - np.repeat(start, np.diff(np.append(start, len(key)))) < k)
