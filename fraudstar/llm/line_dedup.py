"""Removing lines that repeat an earlier line of the corpus, word for word or but for one word.

Equal lines meet under one hash, however short they are.  Longer lines that differ by one word (changed, added or left out) meet through
their deletion neighbourhoods: each line emits hashed keys for itself and for ways to leave out one word,
equal keys are joined, and the candidates are checked word by word.  The earliest line stays, by document
id and then by line number.  A line goes only for an earlier one that stays itself, so that a chain of small changes
doesn't shrink to its first line.

A line of n words has n such variants, so a cheap screen comes first.  Two lines one word apart agree in
their first half or in their last half.  Only lines that share a half with a different line emit variants,
and only for words of the other half.  Every group of equal keys is reduced to its earliest lines, never
listed, so a line or phrase that a third of all documents share costs no more than others.

Chinese, Japanese, Thai and other scripts put no spaces between words: there each character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudstar.llm.texts import CHARACTERS_A_WORD, UNSPACED, hash_words, mix, text_slices
from fraudstar.sources.storage import work_dir

LEAST_NEAR_WORDS = 10
"""From this length on, one word may differ."""

_BASE, _ZERO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0)
_UNSPACED = re.compile(f"([{UNSPACED}])")


def words_of(line: str) -> list[bytes]:
    if not line.isascii():
        line = _UNSPACED.sub(r" \1 ", line)
    return line.encode().lower().split()


def may_differ(line: str, words: list[bytes]) -> bool:
    """Whether a line is long enough to be a copy of one that differs in a word."""
    characters = 0 if len(words) < LEAST_NEAR_WORDS or line.isascii() else len(_UNSPACED.findall(line))
    return len(words) - characters + characters // CHARACTERS_A_WORD >= LEAST_NEAR_WORDS


def halves(words: list[bytes]) -> Iterator[tuple[int, int, list[bytes]]]:
    """A line's first and last half, as they fall if the longer line of a pair has as many words or one more.

    Given as the longer line's length, the side (0 for the first half), and the words.
    """
    for longer in (len(words), len(words) + 1):
        yield longer, 0, words[: longer // 2]
        yield longer, 1, words[longer // 2 - longer :]


def signed(keys: list[int]) -> list[int]:
    return np.array(keys, np.uint64).view(np.int64).tolist()


def variant_keys(words: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a line's variants and the side that each is on, from the hashes of its words.

    ``shared`` has bits for the halves, in their order, that a different line has too.  A line with a
    changed word meets another where the same place is left out (side 2).  A line with a word more
    (side 1) meets the whole shorter line (side 0).
    """
    n, middle = len(words), len(words) // 2
    powers = np.multiply.accumulate(np.full(n, _BASE))
    ahead, behind = np.append(_ZERO, np.cumsum(words * powers)), np.append(_ZERO, np.cumsum(words[1:] * powers[:-1]))
    left_out = np.arange(0 if shared & 2 else middle, n if shared & 1 else middle)
    rest = ahead[left_out] + behind[-1] - behind[left_out]
    place = mix((left_out + 1).astype(np.uint64))
    whole = ahead[-1:] if shared & 12 else ahead[:0]
    keys = np.concatenate([mix(whole + np.uint64(n)), mix(rest + np.uint64(n - 1)), mix(rest + np.uint64(n) + place)])
    return keys.view(np.int64), np.repeat([0, 1, 2], [len(whole), len(rest), len(rest)])


def one_word_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one word changed, added or left out turns one line into the other."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def number_lines(docs: DataFrame) -> DataFrame:
    """Every line with words: its place, its hash and, if one word may differ, the keys of its halves."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            of, line_no, line, keys = [], [], [], []
            for row, text in enumerate(texts):
                for n, own in enumerate(text.split("\n")):
                    if words := words_of(own):
                        of.append(row)
                        line_no.append(n)
                        line.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                        parts = halves(words) if may_differ(own, words) else ()
                        keys.append(signed([xxhash.xxh3_64_intdigest(b" ".join(half), 2 * longer + side) for longer, side, half in parts]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(of, pa.int64())), pa.array(line_no, pa.int32()), pa.array(signed(line), pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "line_no", "line", "halves"],
            )

    return docs.mapInArrow(number, f"id {docs.schema['id'].dataType.simpleString()}, line_no int, line bigint, halves array<bigint>")


def lines_sharing_halves(places: DataFrame) -> DataFrame:
    """Lines that have a half in common with a different line, in the order of their first places: ``number``,
    ``line``, ``place``, and in ``shared`` a bit for each such half."""
    halves = places.select("line", F.posexplode("halves").alias("which", "half"))
    common = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select("half")
    shared = halves.join(common, "half").groupBy("line").agg(F.bit_or(F.expr("shiftleft(1, which)")).alias("shared"))
    firsts = places.groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("place"))
    ordered = shared.join(firsts, "line").repartitionByRange("place").sortWithinPartitions("place")
    return ordered.select(F.monotonically_increasing_id().alias("number"), "line", "place", "shared")


def read_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` lines, as ``lines_sharing_halves`` gives them, with their ``text``."""
    by_document = wanted.groupBy(F.col("place.id").alias("id")).agg(F.collect_list(F.struct("number", "line", "place.line_no", "shared")).alias("wanted"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            rows = []
            for text, wanted in zip(texts, part.column("wanted").to_pylist()):
                own = text.split("\n")
                for w in wanted:
                    # Another row of the same id may hold the line that was meant.
                    line = own[w["line_no"]] if w["line_no"] < len(own) else ""
                    if signed([xxhash.xxh3_64_intdigest(b" ".join(words_of(line)))]) == [w["line"]]:
                        rows.append({"number": w["number"], "line": w["line"], "shared": w["shared"], "text": line})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("number", pa.int64()), ("line", pa.int64()), ("shared", pa.int32()), ("text", pa.string())]))

    texts = docs.join(by_document, "id").select("text", "wanted")
    return texts.mapInArrow(read, "number bigint, line bigint, shared int, text string").dropDuplicates(["number"])


def near_repeats(candidates: DataFrame) -> DataFrame:
    """Candidates with an earlier line one word apart: ``line``, and in ``near`` the number of the earliest such line."""

    def vary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            made = [variant_keys(hash_words(words_of(t)), s) for t, s in zip(texts, part.column("shared").to_pylist())]
            number = np.repeat(part.column("number").to_numpy(), [len(keys) for keys, _ in made])
            key, side = (np.concatenate(arrays) for arrays in zip(*made))
            yield pa.RecordBatch.from_pydict({"key": key, "side": side.astype(np.int8), "number": number})

    varied = candidates.mapInArrow(vary, "key bigint, side tinyint, number bigint")
    first = lambda side: F.min(F.when(F.col("side") == side, F.col("number")))
    earliest = varied.groupBy("key").agg(
        first(0).alias("whole"), first(1).alias("longer"), first(2).alias("changed"), F.max("number").alias("last")
    ).where(F.least("whole", "longer", "changed") < F.col("last"))
    other = F.when(F.col("side") == 0, F.col("longer")).when(F.col("side") == 1, F.col("whole")).otherwise(F.col("changed"))
    pairs = varied.join(earliest, "key").select("number", other.alias("near")).where("near < number").groupBy("number").agg(F.min("near").alias("near"))
    near_texts = candidates.select(F.col("number").alias("near"), F.col("text").alias("near_text"))
    both = pairs.join(candidates, "number").join(near_texts, "near").select("number", "line", "near", "text", "near_text")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("text").to_pylist(), batch.column("near_text").to_pylist())
            right = pa.array([one_word_apart(words_of(a), words_of(b)) for a, b in texts], pa.bool_())
            yield batch.select(["number", "line", "near"]).filter(right)

    return both.mapInArrow(verify, "number bigint, line bigint, near bigint")


def with_surviving_copy(near: DataFrame, folder: str) -> DataFrame:
    """The rows of ``near`` whose earlier line stays itself.

    Each line names one earlier line, so chains of them lead back to lines that surely stay; from there on, every other
    line of a chain goes.  ``up`` jumps to the end of the chain in steps that double, and ``odd`` says whether
    the way there has an odd length.
    """
    spark, number = near.sparkSession, 0
    steps = near.withColumns({"up": F.col("near"), "odd": F.lit(True)})
    while True:
        steps.write.parquet(f"{folder}/chains-{number}")
        steps, number = spark.read.parquet(f"{folder}/chains-{number}"), number + 1
        further = steps.select(F.col("number").alias("up"), F.col("up").alias("next"), F.col("odd").alias("next_odd"))
        if steps.join(further, "up", "left_semi").isEmpty():
            return steps.where("odd").select("line", "near")
        steps = steps.join(further, "up", "left").select(
            "number", "line", "near", F.coalesce("next", "up").alias("up"), (F.col("odd") != F.coalesce("next_odd", F.lit(False))).alias("odd")
        )


def find_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: ``id``, ``line_no`` (from 0), and the earlier line's ``first_id``, ``first_line_no``.

    Rows without an id or text have no part in it.  Rows that share an id count as one document whose
    equal line numbers are one place.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    folder = work_dir(spark, "line-dedup")

    def kept(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    places = kept("places", number_lines(texts))
    wanted = kept("wanted", lines_sharing_halves(places))
    near = with_surviving_copy(near_repeats(kept("candidates", read_lines(texts, wanted))), folder)
    near = near.join(wanted.select(F.col("number").alias("near"), F.col("place").alias("near_place")), "near").select("line", "near_place")
    place = F.struct("id", "line_no")
    firsts = places.groupBy("line").agg(F.min(place).alias("first_place")).join(near, "line", "left")
    # A line with an earlier near copy goes wherever it stands; any other stays at its first place.
    return (
        places.select("id", "line_no", "line").join(firsts, "line")
        .where(F.col("near_place").isNotNull() | (place > F.col("first_place")))
        .select("id", "line_no", F.coalesce("near_place", "first_place").alias("first"))
        .select("id", "line_no", F.col("first.id").alias("first_id"), F.col("first.line_no").alias("first_line_no"))
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without repeated lines; rows that had nothing else are dropped, all others keep their columns.

    Rows without an id or text stay as they are.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    repeated = find_repeated_lines(docs, id_column, text_column).groupBy("id").agg(F.collect_list("line_no").alias("gone"))
    rows = docs.select(row, F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(repeated, "id", "left")

    def rest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            left = []
            for text, gone in zip(texts, part.column("gone").to_pylist()):
                gone = set(gone or ())
                left.append("\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone) if gone else None)
            text = pa.array(left, pa.string())
            yield pa.RecordBatch.from_arrays([part.column("row"), text], ["row", "left"])

    done = rows.select("row", "text", "gone").mapInArrow(rest, T.StructType([rows.schema["row"], T.StructField("left", T.StringType())]))
    columns = [F.coalesce("left", F.col("row")[c]).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return done.where(F.col("left").isNull() | F.col("left").rlike(r"[^\x20\x09-\x0D]")).select(*columns)


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines to drop from each document: how many, and their numbers with the place that each repeats."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    repeated = find_repeated_lines(docs).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("line_no", "first_id", "first_line_no"))).alias("repeats"))
    every = docs.select("doc_id").join(repeated, F.col("doc_id") == F.col("id"), "left")
    return every.select("doc_id", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeated"), "repeats")
