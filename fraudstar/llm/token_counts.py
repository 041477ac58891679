"""Token counts under a word-level BPE tokenizer, without shuffling words.

Two tiers of lookup run where the text is.  The first is a broadcast table with the token counts
of the most frequent words, counted on a bounded sample of the texts.  The second is a cache in
each worker, filled by encoding the words that the table lacks.  Neither decides a result: every
count is what the tokenizer library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudstar.llm.texts import text_slices

SAMPLE_ROWS = 1_000
"""Texts in which frequent words are counted."""
TABLE_WORDS = 50_000
"""Words in the broadcast table."""
CACHE_WORDS = 1_000_000
"""Words that a worker's cache holds before it starts afresh."""
MAX_TOKENS = 2_048
"""Default context length that a text is compared with."""

SUPPORTED_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
#: Characters that Python's splitting and the tokenizer's pattern may see differently: separators
#: that are no white space in Unicode, and code points that only newer Unicode versions assign.
UNSURE = regex.compile(r"[\x1C-\x1F\p{Cn}]")


class WordCounter:
    """Counts tokens by white-space separated word; words never share a token."""

    def __init__(self, definition: str, frequent: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.frequent = frequent or {}
        self.cache: dict[str, int] = {}

    def words(self, text: str) -> list[str]:
        # One capital sigma form: the tokenizer lower-cases letter by letter.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()

    def count(self, text: str) -> int:
        if UNSURE.search(text) or self.added and self.added.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        total, rare = 0, []
        words = self.words(text)
        for word, n in zip(words, map(self.frequent.get, words)):
            if n is None:
                rare.append(word)
            else:
                total += n
        for word in rare:
            n = self.cache.get(word)
            if n is None:
                if len(self.cache) >= CACHE_WORDS:
                    self.cache.clear()
                n = self.cache[word] = len(self.tokenizer.encode(word, add_special_tokens=False))
            total += n
        return total


@lru_cache(maxsize=2)
def _definition(path: str) -> str:
    """The tokenizer file's text, without truncation or padding."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    normalizer = definition.get("normalizer") or {}
    kinds = [n["type"] for n in normalizer.get("normalizers", [normalizer])]
    if kinds != SUPPORTED_NORMALIZERS or not definition["model"].get("end_of_word_suffix"):
        raise ValueError(f"{path}: only lower-casing tokenizers with word ends can be counted word by word")
    return json.dumps(definition | {"truncation": None, "padding": None})


def _frequent_words(texts: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the words seen most often in a bounded sample."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(definition)
        for _, part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for t in part for w in counter.words(t)], pa.string())})

    words = texts.limit(SAMPLE_ROWS).mapInArrow(split, "word string")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(TABLE_WORDS).collect()
    counter = WordCounter(definition)
    return {r.word: counter.count(r.word) for r in top}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Bytes and tokens of every text: ``id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    One row comes out for each row of ``docs``, repeated rows and null ids included; other columns
    are left behind, whatever their names.  A null text counts as empty.  Special tokens are
    neither added nor, where their strings stand in a text, taken apart: each counts as one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    definition = _definition(tokenizer_path)
    tables = spark.sparkContext.broadcast((definition, _frequent_words(rows.select("text"), definition)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(*tables.value)
        for part, texts in text_slices(batches, "text"):
            counts = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"),
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > max_tokens for n in counts], pa.bool_()),
            })

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the default context length."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), path).withColumnRenamed("id", "doc_id")
