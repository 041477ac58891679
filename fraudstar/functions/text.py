"""Comparing text the way the warehouse does.

Warehouse keys and report groups compare text ignoring case, accents and trailing spaces
(Unicode root collation at primary strength).  Spark's ``UNICODE_CI_AI_RTRIM`` collation has
exactly these three properties.  A group of equal texts is shown under its smallest spelling
in code-point order, so output does not depend on which spelling a task happened to see first.

Grouping directly on a collated string plans as a sort-based aggregate over every input row.
``group_texts`` therefore aggregates on the exact spellings first (a hash aggregate with
map-side combining, which collapses hot keys before any shuffle) and only then merges the
few distinct spellings under the collation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WAREHOUSE_COLLATION = "UNICODE_CI_AI_RTRIM"


def text_key(col: str | Column) -> Column:
    """The column compared under the warehouse collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, WAREHOUSE_COLLATION)


def group_texts(
    df: DataFrame,
    texts: Sequence[str],
    exact: Sequence[str],
    partial: Sequence[Column],
    merge: Sequence[Column],
    spelled_first: bool = True,
) -> DataFrame:
    """Group ``df`` on ``texts`` (collated) and ``exact`` (as they are).

    ``partial`` aggregates the input rows per exact spelling; ``merge`` combines those partial
    columns (referenced by name) within each collated group.  Each text column shows the
    smallest spelling of its group.  NULL is a group of its own.  With ``spelled_first=False``
    the rows are grouped under the collation directly (one shuffle instead of two), for inputs
    already bounded by a small fixed table.
    """
    texts = list(texts)
    exact = list(exact)
    if not spelled_first and texts:
        keys = [text_key(c).alias(f"__key_{i}") for i, c in enumerate(texts)]
        merged = df.groupBy(*keys, *exact).agg(*[F.min(c).alias(c) for c in texts], *partial)
        return merged.drop(*[f"__key_{i}" for i in range(len(texts))])
    spelled = df.groupBy(*texts, *exact).agg(*partial)
    if not texts:
        return spelled
    keys = [text_key(c).alias(f"__key_{i}") for i, c in enumerate(texts)]
    merged = spelled.groupBy(*keys, *exact).agg(*[F.min(c).alias(c) for c in texts], *merge)
    return merged.drop(*[f"__key_{i}" for i in range(len(texts))])


def representative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct collated values of ``cols`` with their smallest spellings (NULLs kept)."""
    return group_texts(df, cols, [], [F.count(F.lit(1)).alias("__n")], []).drop("__n")


def with_group_label(df: DataFrame, col: str, label: str) -> DataFrame:
    """Add ``label``: the smallest spelling of ``col``'s collation group, NULL for NULL.

    Only the distinct spellings are compared under the collation; the mapping from spelling to
    label is then joined back on the exact spelling, so later grouping on ``label`` is a plain
    hash aggregate.
    """
    spellings = df.select(col).where(F.col(col).isNotNull()).distinct()
    labels = spellings.withColumn(label, F.min(col).over(Window.partitionBy(text_key(col))))
    return df.join(labels, col, "left")


def with_group_labels(df: DataFrame, cols: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Add, for the tuple ``cols`` compared under the collation, each column's smallest
    spelling within its group as ``labels``.  NULL parts match NULL (a NULL part is a value of
    its own).  Only distinct spelling tuples are compared under the collation; the labels are
    joined back on the exact spellings.
    """
    cols, labels = list(cols), list(labels)
    tmp = [f"__spelling_{i}" for i in range(len(cols))]
    spellings = df.select(*[F.col(c).alias(t) for c, t in zip(cols, tmp)]).distinct()
    w = Window.partitionBy(*[text_key(t) for t in tmp])
    mapping = spellings.select(*tmp, *[F.min(t).over(w).alias(lab) for t, lab in zip(tmp, labels)])
    cond = [df[c].eqNullSafe(mapping[t]) for c, t in zip(cols, tmp)]
    return df.join(mapping, cond, "left").drop(*tmp)
