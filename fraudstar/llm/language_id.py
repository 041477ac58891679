"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

A text's letters in lower case, with spaces for all else, give runs of one to three characters,
hashed into buckets.  Document frequencies come from all labelled texts.  The model is trained with
follow-the-regularised-leader and an elastic-net penalty, which leaves most weights at zero, on a
sample of bounded size per language; a part of the sample that it never saw sets the temperature that
turns its scores into honest probabilities.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.texts import text_slices

BUCKETS = 1 << 14
LONGEST_GRAM = 3
SAMPLE_PER_LANGUAGE = 1_500
"""Labelled texts of each language that the classifier learns from, on average."""
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-3, 1e-4
UNKNOWN = "und"

_FACTOR = np.uint32(2654435761)
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    lower = (c if len(c := chr(i).lower()) == 1 else chr(i) for i in range(sys.maxunicode + 1))
    return np.fromiter((ord(c) if c.isalpha() else 32 for c in lower), np.uint32, sys.maxunicode + 1)


def gram_counts(text: str) -> np.ndarray | None:
    """How often each bucket's n-grams occur in a text; None if it has no letter."""
    codes = letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    if (codes == 32).all():
        return None
    hashed = codes * _FACTOR
    counts = np.bincount(hashed >> _SHIFT, minlength=BUCKETS)
    for n in range(1, LONGEST_GRAM):
        hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) + codes[n:]
        hashed *= _FACTOR
        counts += np.bincount(hashed >> _SHIFT, minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Unit-length TF-IDF weights of ``counts``, which are those of ``buckets``."""
        weighted = np.log1p(counts) * self.idf[buckets]
        return weighted / (np.sqrt(weighted @ weighted) or 1.0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(features @ self.weights / self.temperature)

    def predict(self, text: str) -> tuple[str, float]:
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        chances = self.probabilities(self.features(counts))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


Example = tuple[np.ndarray, np.ndarray, int]
"""A text's buckets, their features, and the number of its language."""


def train(examples: list[Example], n_languages: int) -> np.ndarray:
    """Weights by follow-the-regularised-leader."""
    z, n = np.zeros((BUCKETS, n_languages)), np.zeros((BUCKETS, n_languages))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[rows]) * L1 - z[rows]
        return np.where(np.abs(z[rows]) <= L1, 0.0, pull / ((BETA + np.sqrt(n[rows])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for rows, x, language in examples:
            now = weights(rows)
            error = softmax(x @ now)
            error[language] -= 1
            gradient = x[:, None] * error
            squares = n[rows] + gradient**2
            z[rows] += gradient - (np.sqrt(squares) - np.sqrt(n[rows])) / ALPHA * now
            n[rows] = squares
    return weights(slice(None))


def calibrate(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature, within 1/50 to 50, under which unseen examples are likeliest (golden-section search).

    One more example than was seen counts as wrong, so that a flawless sample doesn't make the model certain.
    """
    doubt = 1 / (len(scores) + 1)
    wanted = (1 - doubt) * scores[np.arange(len(scores)), languages] + doubt * scores.mean(1)

    def loss(log_temperature: float) -> float:
        scale = math.exp(-log_temperature)
        top = scores.max(1)
        return float((np.log(np.exp(scale * (scores - top[:, None])).sum(1)) + scale * (top - wanted)).mean())

    low, high, golden = math.log(1 / 50), math.log(50), (math.sqrt(5) - 1) / 2
    while high - low > 1e-3:
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return math.exp((low + high) / 2)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts with letters."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for _, part in text_slices(batches, "text"):
            for text in part:
                counts = gram_counts(text)
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "texts": pa.array(seen[used], pa.int64())})

    sums = texts.mapInArrow(count, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    total = np.zeros(BUCKETS + 1)
    for row in sums:
        total[row.bucket] = row.texts
    return total[:-1], int(total[-1])


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from ``labelled`` rows of ``id``, ``text`` and ``lang``; rows without a language or letter teach nothing.

    Document frequencies are counted over all rows.  About ``per_language`` rows of each language, chosen by a
    hash of id and text, reach the driver for training; every fifth of them is kept for calibration.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("id", "text", F.col("lang").cast("string").alias("lang"))
    frequency, n_texts = document_frequencies(labelled)
    sizes = labelled.groupBy("lang").count().withColumn("share", F.lit(float(per_language)) / F.col("count")).drop("count").collect()
    languages = sorted(r.lang for r in sizes)
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) / 1_000_000
    share = F.coalesce(*(F.when(F.col("lang") == r.lang, r.share) for r in sizes)) if sizes else F.lit(0.0)
    sample = labelled.where(place < share)

    def packed(counts: np.ndarray) -> bytes:
        used = np.flatnonzero(counts)
        return np.stack([used, np.minimum(counts[used], 65535)]).astype(np.uint16).tobytes()

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            rows = [(lang, counts) for lang, text in zip(part.column("lang").to_pylist(), texts) if (counts := gram_counts(text)) is not None]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang for lang, _ in rows], pa.string()),
                "counts": pa.array([packed(counts) for _, counts in rows], pa.binary()),
            })

    rows = sorted((languages.index(r.lang), bytes(r.counts)) for r in sample.mapInArrow(vectors, "lang string, counts binary").toLocalIterator())
    model = LanguageModel(languages if rows else [], np.log((1 + n_texts) / (1 + frequency)) + 1, np.zeros((BUCKETS, len(languages))))
    order = np.random.default_rng(0).permutation(len(rows))
    examples: list[Example] = []
    for language, packed_counts in (rows[i] for i in order):
        used, counts = np.frombuffer(packed_counts, np.uint16).reshape(2, -1)
        examples.append((used, model.features(counts.astype(np.float32), used).astype(np.float32), language))
    unseen = examples[::5] if len(examples) >= 50 else []
    model.weights = train([e for i, e in enumerate(examples) if i % 5 or not unseen], len(languages))
    if unseen:
        model.temperature = calibrate(np.stack([x @ model.weights[used] for used, x, _ in unseen]), np.array([k for *_, k in unseen]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of every text: ``id``, ``lang_pred`` and its probability ``score``.

    One row comes out for each row of ``docs``, repeated rows and null ids included; other columns are left
    behind, whatever their names.  Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if the model has no language.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            found = [shared.value.predict(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"),
                "lang_pred": pa.array([lang for lang, _ in found], pa.string()), "score": pa.array([p for _, p in found], pa.float64()),
            })

    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(id_column: Column | str) -> Column:
    """One document in five, by a checksum of its id, that training must not see."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that learned without the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_languages(docs.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_languages(docs, model).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")
