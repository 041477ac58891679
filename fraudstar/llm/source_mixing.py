"""Mixing text sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the mix over its present share.  Every row
draws how often it appears from a Poisson distribution with that rate as its mean, by inverting the
distribution at a number hashed from the row, so a rerun or a retried task draws the same.  The copies
are then dealt out in a random order over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.sources.storage import work_dir

SEED = 17


def uniform(*columns: Column | str) -> Column:
    """A number in (0, 1) hashed from ``columns``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(2.0**53)


def poisson_distribution(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson mean, as far as a double tells them from 1.

    Each probability follows from the one before as a logarithm, which holds for large means too.
    """
    last = F.ceil(mean + 9 * F.sqrt(mean) + 30).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("total"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k)
        return F.struct(log_p.alias("log_p"), F.concat(state["total"], F.array(F.element_at(state["total"], -1) + F.exp(log_p))).alias("total"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["total"])).otherwise(F.array())


def repetition_rates(docs: DataFrame, source_column: str, weights: dict[str | None, float] | None, size: int | None) -> DataFrame:
    """``source`` and the ``rate`` at which its rows repeat, so that the mix has ``size`` rows in the given shares."""
    spark = docs.sparkSession
    rows = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n_rows"))
    if weights is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        given = spark.createDataFrame(list(weights.items()), "target string, weight double")
        rows = rows.join(given, F.col("source").cast("string").eqNullSafe(F.col("target")), "left").na.fill(0.0, ["weight"])
    weight, present = rows.agg(F.sum("weight"), F.sum("n_rows")).first()
    scale = (present if size is None else size) / weight if weight else 0.0
    return rows.select("source", (F.col("weight") * scale / F.col("n_rows")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str | None, float] | None = None, size: int | None = None,
    id_column: str = "doc_id", source_column: str = "source", seed: int = SEED,
) -> DataFrame:
    """``docs`` repeated or thinned so that its sources have the shares that ``weights`` gives, in random order.

    By default all sources weigh the same and the mix has as many rows as ``docs``, on average.  A source
    that ``weights`` lacks gets none; a null source is a source of its own.  All columns stay, and ``copy``
    numbers the appearances of a row from 1 (a column of that name is replaced).  Rows that are equal in
    every column draw the same count.  No rows give no rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "mixing-rates")
    repetition_rates(docs, source_column, weights, size).withColumn("upto", poisson_distribution(F.col("rate"))).write.parquet(path)
    # Read back, the table has a known size: Spark broadcasts it if it is small and joins by sorting if not.
    rates = spark.read.parquet(path)
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    drawn = (
        docs.select(row.alias("row"), F.col(source_column).alias("of"))
        .withColumn("draw", F.xxhash64(F.lit(seed), *(F.col("row")[c] for c in docs.columns if hashable(docs, c))))
        .join(rates, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("times", F.size(F.filter("upto", lambda p: p < uniform(F.lit("count"), F.col("draw")))))
        .where("times > 0")
    )
    copies = drawn.select("row", "draw", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    placed = copies.withColumn("place", F.xxhash64(F.lit("place"), "draw", "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*", F.col("copy").alias("_copy")).drop("copy").withColumnRenamed("_copy", "copy")


def hashable(docs: DataFrame, column: str) -> bool:
    """Whether Spark can hash a column: all but maps and variants."""
    kind = docs.schema[column].dataType.simpleString()
    return "map<" not in kind and "variant" not in kind


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that each source has the same share."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
