"""Text quality by weak supervision: rules vote, their accuracies are estimated, a posterior decides.

Each rule looks at one trait of a text and votes good, bad, or abstains.  No rule is trusted outright.
Expectation-maximisation over all texts estimates how often each one is right among good and among bad
texts, without labels, and gives every text its probability of being good.  Texts with the same votes
share a probability, so the estimation needs only a count for each combination of votes.  Two limits
hold besides: a text with too few words, or mostly made of repeated phrases, always fails.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.texts import CHARACTERS_A_WORD, UNSPACED, hash_words, text_slices, windows
from fraudstar.sources.storage import work_dir

LEAST_WORDS = 50
MOST_REPEATED = 50
"""Percent of words that may stand in phrases used before."""
LEAST_POSTERIOR = 0.5
PHRASE_WORDS = 3
SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

#: A trait up to the first limit votes good, beyond the second bad, and abstains between them.
RULES = {
    "symbols": (0.03, 0.15),  # symbols per word
    "repeated_lines": (0.10, 0.40),  # lines equal to an earlier line
    "repeated_phrases": (0.15, 0.40),  # words in phrases found twice or more
    "capitals": (0.15, 0.40),  # capital letters among characters
    "marks": (0.12, 0.25),  # digits, punctuation and symbols among characters
    "no_letters": (0.10, 0.25),  # words without a letter
    "word_length": (2.5, 5.0),  # distance of the mean word length from six characters
    "few_sentences": (40.0, 120.0),  # words per sentence end
}
GOOD, BAD, ABSTAIN = 1, 2, 0

# Bytes to delete so that only the capitals A-Z, or only ASCII digits, punctuation and symbols, are left.
_NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_NO_MARKS = bytes(b for b in range(256) if b >= 128 or b <= 32 or chr(b).isalpha())
_LETTER = re.compile(r"[^\W\d_]")
_SENTENCE_END = re.compile(r"[^\W\d_][.!?…](?=\s|$)")
_UNSPACED_WORD = re.compile(f"[{UNSPACED}]{{1,{CHARACTERS_A_WORD}}}")
_WIDE_SENTENCE_END = re.compile("[。！？]")


def spaced(text: str) -> str:
    """The text with spaces and full stops put into scripts that have none, so that the same rules hold for them."""
    if text.isascii() or not _UNSPACED_WORD.search(text):
        return text
    return _UNSPACED_WORD.sub(r" \g<0>", _WIDE_SENTENCE_END.sub(". ", text))


def measure(text: str) -> dict[str, int]:
    """Counts over a whole text that the limits and rules are made of."""
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    phrases = windows(hash_words(words), PHRASE_WORDS)
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(phrases):
        _, kind, times = np.unique(phrases, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[kind] > 1)
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + PHRASE_WORDS, -1)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": int((np.cumsum(repeated) > 0).sum()),
        "n_lines": len(lines),
        "n_letterless": sum(not w.isalpha() and not _LETTER.search(w.decode()) for w in words),
        "n_capitals": len(encoded.translate(None, _NO_CAPITALS)),
        "n_marks": len(encoded.translate(None, _NO_MARKS)),
        "n_sentences": len(_SENTENCE_END.findall(text)),
    }


def vote(counts: dict[str, int]) -> int:
    """The votes of all rules as the digits, to base 3, of one number."""
    words, lines = max(1, counts["n_words"]), max(1, counts["n_lines"])
    traits = {
        "symbols": counts["n_symbols"] / words,
        "repeated_lines": counts["n_dup_lines"] / lines,
        "repeated_phrases": counts["n_repeat_words"] / words,
        "capitals": counts["n_capitals"] / max(1, counts["word_chars"]),
        "marks": counts["n_marks"] / max(1, counts["word_chars"]),
        "no_letters": counts["n_letterless"] / words,
        "word_length": abs(counts["word_chars"] / words - 6),
        "few_sentences": words / max(1, counts["n_sentences"]),
    }
    votes = 0
    for rule, (good, bad) in RULES.items():
        votes = 3 * votes + (GOOD if traits[rule] <= good else BAD if traits[rule] > bad else ABSTAIN)
    return votes


def fails_limits(counts: dict[str, int]) -> bool:
    return counts["n_words"] < LEAST_WORDS or 100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"]


def estimate(counts: dict[int, int], rounds: int = 200, tolerance: float = 1e-9) -> dict[int, float]:
    """Probability of being good for each combination of votes, from how many texts cast it.

    Starts from the majority of the votes.  A smoothing count keeps each rule's rates off 0 and 1, and
    good votes stay at least as likely among good texts as among bad ones, so that the two don't swap.
    """
    if not counts:
        return {}
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns.tolist()], float)
    votes = np.stack([patterns // 3**i % 3 for i in reversed(range(len(RULES)))], 1)
    good, bad = (votes == GOOD), (votes == BAD)
    posterior = (good.sum(1) + 0.5) / (good.sum(1) + 2 * bad.sum(1) + 1)
    for _ in range(rounds):
        share = np.average(posterior, weights=weight)
        log_odds = np.full(len(patterns), np.log((share + 1e-6) / (1 - share + 1e-6)))
        rates = []
        for belief in (posterior * weight, (1 - posterior) * weight):
            up, down = belief @ good + 1, belief @ bad + 1
            rates.append(up / (up + down))
        among_good, among_bad = rates[0], np.minimum(rates[1], rates[0])
        log_odds += good @ np.log(among_good / among_bad) + bad @ np.log((1 - among_good) / (1 - among_bad))
        new = 1 / (1 + np.exp(-log_odds))
        done = np.abs(new - posterior).max() < tolerance
        posterior = new
        if done:
            break
    return dict(zip(patterns.tolist(), posterior.tolist()))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_texts(docs: DataFrame, id_column: str, text_column: str, prepare: Callable[[str], str] = str) -> DataFrame:
    """``id``, the main counts, ``base_failed`` and ``votes`` of every text, as ``prepare`` returns it."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            counts = [measure(prepare(t)) for t in texts]
            yield pa.RecordBatch.from_pydict(
                {"id": part.column("id")}
                | {k: pa.array([c[k] for c in counts], pa.int64()) for k in MEASURES}
                | {"base_failed": pa.array(map(fails_limits, counts), pa.bool_()), "votes": pa.array(map(vote, counts), pa.int64())}
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measured, f"id {kind}, {', '.join(f'{k} bigint' for k in MEASURES)}, base_failed boolean, votes bigint")


def posteriors(measured: DataFrame) -> dict[int, float]:
    """The estimate over all measured texts; at most 3 to the number of rules combinations reach the driver."""
    return estimate({r.votes: r["count"] for r in measured.groupBy("votes").count().collect()})


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts, probability and verdict per text: ``id``, the main counts, ``base_failed``, ``p_good``, ``kept``.

    One row comes out for each row of ``docs``, repeated rows and null ids included; other columns are
    left behind, whatever their names.  A null or empty text has no words and fails the limits.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "text-quality")
    measure_texts(docs, id_column, text_column).write.parquet(path)
    measured = spark.read.parquet(path)
    # One row per combination of votes seen: small enough to broadcast at any size of the corpus.
    known = spark.createDataFrame(list(posteriors(measured).items()), "votes bigint, p_good double")
    kept = ~F.col("base_failed") & (F.col("p_good") >= LEAST_POSTERIOR)
    return measured.join(F.broadcast(known), "votes").select("id", *MEASURES, "base_failed", "p_good", kept.alias("kept"))


def keep_good_texts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` would keep.

    Unlike there, a text in a script without spaces between words counts a few characters as a word, and isn't
    rejected for having few.  Null and empty texts go; repeated rows stay or go together.

    Texts are measured a second time rather than joined with their verdicts, so that neither texts
    nor ids are shuffled, and rows without an id are judged like any other.
    """
    known = posteriors(measure_texts(docs, text_column, text_column, spaced).select("votes"))
    good = docs.sparkSession.sparkContext.broadcast({v for v, p in known.items() if p >= LEAST_POSTERIOR})

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_column):
            counts = [measure(spaced(t)) for t in texts]
            yield part.filter(pa.array([not fails_limits(c) and vote(c) in good.value for c in counts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, probability and verdict of every document."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("id", "doc_id")
