"""Benchmark decontamination with suffix arrays over the training texts.

Every shard of training text gets a suffix array of its words, and every benchmark suffix that can
start a match is looked up in it by binary search.  The hits give the places where a document repeats
a benchmark item word for word and how long each repeat is; documents with any are contaminated.

Benchmarks are far smaller than the corpus.  They are read in blocks of a bounded size, each of which
passes over the corpus once, so a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.texts import text_slices
from fraudstar.sources.storage import work_dir

MATCH_WORDS = 10
"""Words that a document must share with an item; shorter items must occur whole."""
BLOCK_CHARS = 20_000_000
"""Benchmark characters that one pass over the corpus looks for."""

ITEMS_AT_ONCE = 500_000
"""Item ids that leave a worker in one batch, or those of one document if it has more."""

#: The first words of a suffix, as a number of so many bits, tell quickly whether it can occur in a slice of the corpus.
LEAD_WORDS = 3
LEAD_BITS = 24
LEAD_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

#: Letters, digits and all characters beyond ASCII make words; letters A-Z are lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Suffixes(NamedTuple):
    """The distinct starts of benchmark suffixes, in rows of ``MATCH_WORDS`` word numbers.

    Items often share passages, such as a preamble.  Each start is kept once, with the number of the set of items that
    have it, so that neither searching nor memory multiplies items with documents.
    """

    vocabulary: dict[bytes, int]
    words: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    item_set: np.ndarray
    item_sets: list[list[int]]


def leads(words: np.ndarray) -> np.ndarray:
    """A small number made of the first words of each row; rows that start alike have the same one."""
    mixed = words[:, :LEAD_WORDS].astype(np.uint64) @ LEAD_FACTORS
    return (mixed >> np.uint64(64 - LEAD_BITS)).astype(np.int64)


def benchmark_suffixes(items: list[str]) -> Suffixes:
    vocabulary: dict[bytes, int] = {}
    rows, item = [np.zeros((0, MATCH_WORDS), np.int32)], []
    for k, text in enumerate(items):
        numbers = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)], np.int32)
        if len(numbers):
            # A shorter item is one row, filled up with zeros.
            numbers = np.pad(numbers, (0, max(0, MATCH_WORDS - len(numbers))))
            rows.append(np.lib.stride_tricks.sliding_window_view(numbers, MATCH_WORDS))
            item.append(np.full(len(rows[-1]), k))
    words, owner = np.concatenate(rows), np.concatenate([np.zeros(0, np.int64), *item])
    order = np.lexsort([owner, *words.T])
    words, owner = words[order], owner[order]
    start = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(1))[: len(words)])
    numbered: dict[bytes, int] = {}
    owners = (np.unique(owner[low:high]) for low, high in zip(start, np.append(start[1:], len(words))))
    item_set = np.array([numbered.setdefault(o.tobytes(), len(numbered)) for o in owners], np.int64)
    words = words[start]
    return Suffixes(vocabulary, words, (words > 0).sum(1), leads(words), item_set, [np.frombuffer(o, np.int64).tolist() for o in numbered])


def suffix_array(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``words`` in the order of their next ``MATCH_WORDS`` words, and those words.

    Number 0 stands for words that no benchmark item has and for the ends of documents.  No match
    crosses it, so suffixes with fewer than ``least`` words before the next 0 are left out.
    """
    ends = np.flatnonzero(words == 0)
    positions = np.arange(len(words))
    run = ends[np.searchsorted(ends, positions)] - positions
    positions = positions[run >= least]
    padded = np.concatenate([words, np.zeros(MATCH_WORDS, words.dtype)])
    rows = padded[positions[:, None] + np.arange(MATCH_WORDS)]
    order = np.lexsort(rows.T[::-1])
    return positions[order], rows[order]


def search(rows: np.ndarray, words: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """For each benchmark suffix, the first row that doesn't sort before it (``after``: that sorts behind it)."""
    low, high = np.zeros(len(words), np.int64), np.full(len(words), len(rows))
    used = np.arange(MATCH_WORDS) < length[:, None]
    while (active := low < high).any():
        middle = np.minimum((low + high) // 2, len(rows) - 1)
        difference = np.where(used, rows[middle] - words, 0)
        first = np.take_along_axis(difference, (difference != 0).argmax(1)[:, None], 1)[:, 0]
        before = (first <= 0) if after else (first < 0)
        low, high = np.where(active & before, middle + 1, low), np.where(active & ~before, middle, high)
    return low


def find_matches(texts: list[str], suffixes: Suffixes) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each text its number of words and its longest matches as (set of items, first word, words)."""
    counts, numbers = [], []
    for text in texts:
        words = split_words(text)
        counts.append(len(words))
        numbers += [np.fromiter(map(suffixes.vocabulary.get, words, repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
    found: list[tuple[int, list[tuple[int, int, int]]]] = [(n, []) for n in counts]
    positions, rows = suffix_array(np.concatenate(numbers), suffixes.length.min(initial=MATCH_WORDS))
    if not len(rows) or not len(suffixes.words):
        return found
    # Only suffixes whose first words occur here can be found; the others, most of a large benchmark, aren't looked up.
    occurs = np.zeros(1 << LEAD_BITS, bool)
    occurs[leads(rows)] = True
    likely = np.flatnonzero(occurs[suffixes.lead] | (suffixes.length < LEAD_WORDS))
    low, high = (search(rows, suffixes.words[likely], suffixes.length[likely], after) for after in (False, True))
    hits = high - low
    suffix = np.repeat(likely, hits)
    at = positions[np.arange(len(suffix)) + np.repeat(low - np.cumsum(hits) + hits, hits)]
    # Hits at neighbouring places for the same items are one longer match.
    items, length = suffixes.item_set[suffix], suffixes.length[suffix]
    order = np.lexsort((at, length, items))
    at, items, length = at[order], items[order], length[order]
    fresh = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(items, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0))
    words = np.diff(np.append(fresh, len(at))) - 1 + length[fresh]
    starts = np.cumsum([0, *(n + 1 for n in counts)])
    doc = np.searchsorted(starts, at[fresh], side="right") - 1
    for d, *match in zip(doc.tolist(), items[fresh].tolist(), (at[fresh] - starts[doc]).tolist(), words.tolist()):
        found[d][1].append(tuple(match))
    return found


def benchmark_blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the items, at most ``BLOCK_CHARS`` (or one item) at a time; rows without an id or text have no match."""
    ids, texts, size = [], [], 0
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).dropna()
    for item in items.toLocalIterator():
        if texts and size + len(item.text) > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item.id)
        texts.append(item.text)
        size += len(item.text)
    yield ids, texts


FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("matches", pa.list_(pa.struct([("items", pa.list_(pa.string())), ("start", pa.int64()), ("words", pa.int64())]))),
])
FOUND_SQL = "struct<n_words:bigint,matches:array<struct<items:array<string>,start:bigint,words:bigint>>>"


def passes(rows: DataFrame, blocks: Iterable, one_pass: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """``one_pass`` over ``rows`` for each of ``blocks``.

    The result of a pass is written before the next block is read, so that one block at a time is in memory.
    """
    spark = rows.sparkSession
    path, held = work_dir(spark, "decontamination"), None
    for number, block in enumerate(blocks):
        if held is not None:
            rows.write.parquet(f"{path}/{number}")
            rows = spark.read.parquet(f"{path}/{number}")
            held.destroy()
        held = spark.sparkContext.broadcast(block)
        rows = one_pass(rows, held)
    return rows


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Where documents repeat benchmark items: ``id``, ``n_words`` and ``matches``.

    A match has the ``items`` that it repeats (their ids as text), the ``start`` word in the document and the number of
    ``words``: any ``MATCH_WORDS`` of them in a row stand in each of the items.  Where the items change, a new match starts.
    One row comes out for each row of ``docs``, repeated rows and null ids included; other
    columns are left behind, whatever their names.  Null or empty texts, documents or items, have no
    matches; without benchmark rows nothing has.  Very long texts are searched whole.
    """

    def one_pass(rows: DataFrame, block: Broadcast) -> DataFrame:
        def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, suffixes = block.value
            names = [[ids[k] for k in items] for items in suffixes.item_sets]
            for part, texts in text_slices(batches, "text"):
                found, start, size = [], 0, 0
                for end, (n, matches) in enumerate(find_matches(texts, suffixes), 1):
                    found.append({"n_words": n, "matches": [{"items": names[k], "start": at, "words": words} for k, at, words in matches]})
                    size += sum(len(names[k]) for k, _, _ in matches)
                    if size >= ITEMS_AT_ONCE or end == len(texts):
                        docs = part.slice(start, end - start)
                        yield pa.RecordBatch.from_arrays([*docs.columns, pa.array(found, FOUND)], [*docs.schema.names, name])
                        found, start, size = [], end, 0

        name = f"found_{len(rows.columns) - 2}"
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        return rows.mapInArrow(match, f"{schema}, {name} {FOUND_SQL}")

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    blocks = ((ids, benchmark_suffixes(items)) for ids, items in benchmark_blocks(benchmark, item_column, item_text_column))
    rows = passes(rows, blocks, one_pass)
    return rows.select("id", "found_0.n_words", F.concat(*(f"{found}.matches" for found in rows.columns[2:])).alias("matches"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text repeats no benchmark item.

    Null and empty texts repeat nothing and stay; each of several equal rows is judged alike.
    """

    def one_pass(rows: DataFrame, block: Broadcast) -> DataFrame:
        def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts in text_slices(batches, text_column):
                yield part.filter(pa.array([not matches for _, matches in find_matches(texts, block.value)], pa.bool_()))

        return rows.mapInArrow(clean, rows.schema)

    return passes(docs, (benchmark_suffixes(items) for _, items in benchmark_blocks(benchmark, item_column, item_text_column)), one_pass)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_benchmark_text(docs, benchmark)
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["words"] - 1)))
    items = F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"])))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
