"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes the documents that the one before it kept and returns those that it keeps itself.
``run`` writes every stage's result as Parquet in the cluster's shared folder and hands it on from there,
so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudstar.llm.decontamination import drop_contaminated
from fraudstar.llm.line_dedup import drop_repeated_lines
from fraudstar.llm.ngram_join import keep_one_of_each_group
from fraudstar.llm.quality_rules import keep_good_texts
from fraudstar.llm.source_mixing import mix_sources
from fraudstar.sources.storage import work_dir


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_texts(docs)


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that repeat an earlier line, and documents that consist of such lines alone."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give each source the same share, in random order; ``copy`` numbers a document's appearances."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram join", near_duplicates),
    ("decontamination", decontamination),
    ("source mixing", mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
