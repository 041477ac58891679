"""Customer rows that are probably one cardholder, although a name, street or birth date is misspelt.

Rows are compared by the method of Fellegi and Sunter: each value agrees, nearly agrees or differs, and each outcome counts by
how much likelier it is between two rows of one cardholder than between strangers.  How often strangers agree is
measured on pairs of rows that chance puts together; how often a cardholder's rows agree is learned by
expectation-maximisation.  Only a table of agreement patterns, of a fixed size, reaches the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.text import with_group_label
from fraudstar.sources.storage import work_dir
from fraudstar.sources.tables import read_table

COMPARED = ["first_name", "last_name", "street", "date_of_birth"]

FAR, CLOSE, SLIP, EQUAL, UNKNOWN = range(5)
"""How two values compare: more than three edits apart, up to three, one, equal, or NULL on either side."""

CLOSE_EDITS = 3

BLOCKS = [["last_name", "date_of_birth"], ["last_name", "street"], ["first_name", "street"], ["street", "date_of_birth"]]
"""Rows are compared if they agree on both values of one of these.

Any three equal values include one of them.  Both names together aren't a block, as too many people share them.
"""

USUAL = np.array([0.05, 0.03, 0.07, 0.85])
"""Outcomes to expect between rows of one cardholder before any are seen, counted as ``USUAL_PAIRS`` pairs."""
USUAL_PAIRS = 20

SURE = 0.9
"""The least probability of rows that differ in a single slip or not at all."""


def customers_to_compare(customers: DataFrame) -> DataFrame:
    """Ids, the values as ``<name>`` and what they compare as, ``<name>_key``: one spelling for all equal texts."""
    rows = customers.select("customer_id", *(F.col(c).cast("string").alias(c) for c in COMPARED))
    for name in COMPARED[:3]:
        rows = with_group_label(rows, name, f"{name}_key")
    return rows.withColumn("date_of_birth_key", F.col("date_of_birth"))


def outcome(name: str) -> Column:
    """How ``name`` compares between the rows ``a`` and ``b``."""
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    return (
        F.when(a.isNull() | b.isNull(), UNKNOWN)
        .when(F.col(f"a.{name}_key") == F.col(f"b.{name}_key"), EQUAL)
        .when(F.levenshtein(a, b, 1) >= 0, SLIP)
        .when(F.levenshtein(F.lower(a), F.lower(b), CLOSE_EDITS) >= 0, CLOSE)
        .otherwise(FAR)
    )


def compare(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.customer_id").alias("customer_id_a"), F.col("b.customer_id").alias("customer_id_b"), *(outcome(c).alias(c) for c in COMPARED))


def pairs_in_blocks(rows: DataFrame) -> DataFrame:
    """Each pair of rows that share a block, once: in the first block that they share."""
    keys = [F.when(F.col(f"{x}_key").isNotNull() & F.col(f"{y}_key").isNotNull(), F.xxhash64(F.lit(i), f"{x}_key", f"{y}_key")) for i, (x, y) in enumerate(BLOCKS)]
    placed = rows.select("*", F.posexplode(F.array(*keys)).alias("block", "key")).where("key IS NOT NULL")
    shared = F.coalesce(*(
        F.when((F.col(f"a.{x}_key") == F.col(f"b.{x}_key")) & (F.col(f"a.{y}_key") == F.col(f"b.{y}_key")), i) for i, (x, y) in enumerate(BLOCKS)
    ))
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.customer_id") < F.col("b.customer_id"))
    return placed.alias("a").join(placed.alias("b"), same).where(shared == F.col("a.block"))


def pairs_by_chance(rows: DataFrame, size: int) -> DataFrame:
    """About one pair for each row, with whichever row a hash puts next to it."""
    mixed = F.xxhash64(F.lit("chance"), "customer_id")
    order = Window.partitionBy(F.pmod(mixed, F.lit(1 + size // 1000))).orderBy(mixed, "customer_id")
    row = F.struct(*rows.columns)
    return rows.select(row.alias("a"), F.lead(row).over(order).alias("b")).where("b IS NOT NULL")


def pattern_counts(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct patterns of outcomes, at most 5 to the power of the compared values, and their numbers of pairs."""
    counted = sorted(tuple(r) for r in compared.groupBy(*COMPARED).count().collect())
    table = np.array(counted, np.int64).reshape(-1, len(COMPARED) + 1)
    return table[:, :-1], table[:, -1].astype(float)


def shares(patterns: np.ndarray, weights: np.ndarray, expected: np.ndarray, strength: float) -> np.ndarray:
    """For each value, how its known outcomes are distributed; ``expected`` stands in where few are seen."""
    seen = np.array([[weights[column == level].sum() for level in range(UNKNOWN)] for column in patterns.T])
    seen += strength * expected
    return seen / seen.sum(1, keepdims=True)


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, by_chance: np.ndarray) -> np.ndarray:
    """The probability that a pair with each pattern is one cardholder, learned from how often the patterns occur.

    Each block is learned apart, from the values that don't define it.  What all its pairs share says nothing more: a couple
    has its name and street in common, and the block shows how many such pairs are one person.
    """
    probability, unseen = np.zeros(len(counts)), np.ones(len(counts), bool)
    for block in BLOCKS:
        shared = [COMPARED.index(name) for name in block]
        others = [i for i in range(len(COMPARED)) if i not in shared]
        mine = unseen & (patterns[:, shared] == EQUAL).all(1)
        unseen &= ~mine
        outcomes, pairs = patterns[mine][:, others], counts[mine]
        usual, prior, last = np.tile(USUAL, (len(others), 1)), 0.5, np.zeros(len(pairs))
        for _ in range(500):
            factors = np.column_stack([usual / by_chance[others], np.ones(len(others))])
            odds = prior / (1 - prior) * factors[np.arange(len(others)), outcomes].prod(1)
            matches = odds / (1 + odds)
            if np.abs(matches - last).max(initial=0) < 1e-12:
                break
            last = matches
            prior = (1 + (matches * pairs).sum()) / (2 + pairs.sum())
            usual = shares(outcomes, matches * pairs, USUAL, USUAL_PAIRS)
        probability[mine] = matches
    return probability


def probable_matches(customers: DataFrame) -> DataFrame:
    """Pairs of ``customers`` that are more likely one cardholder than two, with their ``match_probability``.

    Rows that differ in one slip at most, with all values known, are always listed.  Rows that have two
    values far apart never are, such as namesakes and couples.  A NULL counts neither for nor against a match.
    """
    spark = customers.sparkSession
    path = work_dir(spark, "probable-matches")
    customers_to_compare(customers).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    compare(pairs_in_blocks(rows)).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")

    size = rows.count()
    # Where the table is too small to show how rarely strangers agree, assume once in as many pairs as there are rows.
    rare = np.array([1.0, 0.1, 0.1, 0.1])
    by_chance = shares(*pattern_counts(compare(pairs_by_chance(rows, size))), rare, 1.0)
    patterns, counts = pattern_counts(pairs)
    probability = match_probabilities(patterns, counts, by_chance)

    learned = spark.createDataFrame(
        [(*map(int, pattern), float(p)) for pattern, p in zip(patterns, probability)], ", ".join([*(f"{c} int" for c in COMPARED), "learned double"])
    )
    number = lambda test: reduce(Column.__add__, (test(F.col(c)).cast("int") for c in COMPARED))
    sure = (number(lambda c: c == EQUAL) >= len(COMPARED) - 1) & (number(lambda c: c.isin(SLIP, EQUAL)) == len(COMPARED))
    apart = number(lambda c: c == FAR) >= 2
    scored = pairs.join(F.broadcast(learned), COMPARED).withColumn("match_probability", F.when(sure, F.greatest("learned", F.lit(SURE))).otherwise(F.col("learned")))
    return scored.where(~apart & (F.col("match_probability") > 0.5)).select("customer_id_a", "customer_id_b", "match_probability")


def cardholder_probable_matches(spark: SparkSession, root: str) -> DataFrame:
    """Probable double entries of the customer dimension, for review."""
    return probable_matches(read_table(spark, root, "dim_customer"))
