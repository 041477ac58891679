"""Aggregating facts by attributes of a dimension.

The direct plan (join every fact row to the dimension, then group) shuffles the whole fact on
the join key and again on the report key.  ``summarize_through`` aggregates the facts by the
foreign key first: the aggregate is combined map-side, so only one partial row per key and task
crosses the network, and a hot key (one merchant may carry a third of all rows) costs no more
than any other.  The per-key result, at most one row per dimension row, is then joined to the
dimension and merged per report group.  Spark picks a broadcast join when the dimension's
measured size is under its threshold and a sort-merge join otherwise, so the plan holds for a
dimension that grows with the data (customers, seconds) as well as for a fixed one (merchants).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudstar.functions.measures import Measure, merges, partials
from fraudstar.functions.text import group_texts


def summarize_through(
    facts: DataFrame,
    key: str,
    dim: DataFrame,
    measures: Sequence[Measure],
    texts: Sequence[str] = (),
    exact: Sequence[str] = (),
) -> DataFrame:
    """Merged ``measures`` per group of the dimension columns ``texts`` and ``exact``.

    ``dim`` must hold ``key`` once per row plus the grouping columns.  Facts whose ``key`` is
    NULL or has no dimension row are left out, as an inner join leaves them out.  ``texts`` are
    compared under the warehouse collation, ``exact`` as they are.
    """
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).agg(*partials(measures))
    return summarize_per_key(per_key, key, dim, measures, texts, exact)


def summarize_per_key(
    per_key: DataFrame,
    key: str,
    dim: DataFrame,
    measures: Sequence[Measure],
    texts: Sequence[str] = (),
    exact: Sequence[str] = (),
    bounded_dim: bool = False,
) -> DataFrame:
    """As ``summarize_through``, from facts already aggregated per ``key``.

    ``bounded_dim`` declares the dimension fixed and small (merchants): the joined rows are then
    merged under the collation directly, without first aggregating exact spellings.
    """
    joined = per_key.join(dim.select(key, *texts, *exact), key)
    return group_texts(joined, texts, exact, merges(measures), merges(measures), spelled_first=not bounded_dim)


def summarize(
    facts: DataFrame,
    measures: Sequence[Measure],
    texts: Sequence[str] = (),
    exact: Sequence[str] = (),
) -> DataFrame:
    """Measures per group of columns of ``facts`` itself."""
    return group_texts(facts, texts, exact, partials(measures), merges(measures))
