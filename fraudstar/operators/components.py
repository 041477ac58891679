"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., 2014) pull every node towards the smallest
node it is connected with.  Long chains shorten by a constant factor in each round, so the number of
rounds grows with the logarithm of their length, and no node's links are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node connected with it, for all nodes of ``links`` (``a``, ``b``).

    A link with a NULL end joins nothing.  A node that is linked only to itself is a component of its own.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars, state = _directed(links).checkpoint(), None
    while state != (state := _state(stars)):
        stars = _small_star(_large_star(stars)).checkpoint()
    return nodes.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _directed(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the set of links; equal once a round changes nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
