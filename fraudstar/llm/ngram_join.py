"""Near-duplicate documents: an exact Jaccard join on word n-grams with PartEnum signatures.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of their joint size.
PartEnum (Arasu, Ganti and Kaushik, 2006) uses this: it parts the domain of n-grams into more parts than can
differ, so similar sets are equal on some parts, and a hash of a set's share of a part is a signature that
both have.  The number of parts depends on the size of the sets.  Sets therefore fall into bands, each twice
as large as the one before, and a set that may have partners in the next band signs there too.

Four things keep this whole and bounded where many documents share text:

* Equal sets are one member of the join, however many documents have them.
* Signatures travel in packed arrays, and a signature that many members share keeps only its first one, the
  hub; members are tied to hubs instead of to each other.
* Similar sets agree on several parts.  A member that shares fewer signatures than any partner would need,
  as one that has just a common passage, has no partner and is left out before sets are compared.
* Members tied to one hub are compared in blocks of bounded size.  In a block only rare n-grams lead to
  comparisons, and only one link is kept where many lead to the same group.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.llm.texts import hash_words, mix, text_slices, windows
from fraudstar.operators.components import connected_components
from fraudstar.sources.storage import work_dir

NGRAM_WORDS = 5
SIMILARITY = (3, 4)
"""The least intersection over union, as a fraction."""
SMALL_BAND = 32
"""Up to this size every n-gram is a part of its own."""
PART_SHARE = 0.32
"""Parts per n-gram of a band's largest set; must exceed the share that can differ, 2 / 7 for a similarity of 3 / 4."""
BUCKET_SIGNATURES = 3_000_000
"""Signatures that one task holds at once."""
BLOCK_NGRAMS = 3_000_000
"""N-grams of the sets that one task compares at once, about."""

_SIGNED = np.int64


def ngram_set(text: str) -> np.ndarray:
    """The different n-grams of a text as sorted hashes; a text with fewer words is one n-gram."""
    words = hash_words(text.encode().lower().split())
    return np.unique(windows(words, min(NGRAM_WORDS, len(words)))) if len(words) else words


def member_of(ngrams: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(mix(np.array([mix(ngrams + np.uint64(1)).sum() + np.uint64(len(ngrams))], np.uint64)).view(_SIGNED)[0])


def most_different(size: int, largest: int) -> int:
    """In how many n-grams a set of ``size`` can differ from a similar one with at most ``largest``."""
    num, den = SIMILARITY
    return (den - num) * (size + min(largest, size * den // num)) // (den + num)


def signatures(ngrams: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's signatures, and how many of them it shares at least with any similar set."""
    size, band = len(ngrams), (len(ngrams) - 1).bit_length()
    num, den = SIMILARITY
    bands = [band, band + 1] if size * den // num > 1 << band else [band]
    signed, needed = [], []
    for b in bands:
        largest, tag = 1 << b, mix(np.array([b + 1], np.uint64))
        alone = mix(ngrams ^ tag)
        differ = most_different(size, largest)
        if largest > SMALL_BAND:
            parts = math.ceil(PART_SHARE * largest) + 1
            shares = np.zeros(parts, np.uint64)
            np.add.at(shares, (alone >> np.uint64(20)) % np.uint64(parts), alone)
            shares = mix(shares[shares != 0] + tag)
            signed.append(shares)
            needed.append(len(shares) - differ)
            if needed[-1] > 0:
                continue
            # So few parts hold something that two such sets might agree on empty parts only.
            needed[-1] = 1
            signed.append(mix(alone + tag))
        else:
            signed.append(mix(alone + tag))
            needed.append(size - differ)
    return np.concatenate(signed), min(needed)


PACKED = np.dtype([("low", "<u4"), ("high", "<u2")])
OWNER = np.dtype([("member", "<i8"), ("count", "<u4")])


def pack_signatures(docs: DataFrame, buckets: int) -> DataFrame:
    """All signatures, dealt into buckets by their value: rows of ``bucket``, ``owners`` and ``packed``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "text"):
            sets = {member_of(s): s for s in map(ngram_set, texts) if len(s)}
            if not sets:
                continue
            signed = [signatures(s)[0] for s in sets.values()]
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in signed])
            values = np.concatenate(signed)
            bucket = (values >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)
            order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
            values, owner = values[order], owner[order]
            present, cuts = np.unique(bucket[order], return_index=True)
            cuts = np.append(cuts, len(values))
            members = np.fromiter(sets, _SIGNED, len(sets))
            rows: dict[str, list] = {"bucket": [], "owners": [], "packed": []}
            for b, start, end in zip(present.tolist(), cuts, cuts[1:]):
                part, of = values[start:end], owner[start:end]
                who, counts = np.unique(of, return_counts=True)
                owners, packed = np.empty(len(who), OWNER), np.empty(len(part), PACKED)
                owners["member"], owners["count"] = members[who], counts
                packed["low"], packed["high"] = part & np.uint64(0xFFFFFFFF), (part >> np.uint64(32)) & np.uint64(0xFFFF)
                for name, value in (("bucket", b), ("owners", owners.tobytes()), ("packed", packed.tobytes())):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("bucket", pa.int32()), ("owners", pa.binary()), ("packed", pa.binary())]))

    return docs.select("text").mapInArrow(pack, "bucket int, owners binary, packed binary")


def tie_to_hubs(packed: DataFrame) -> DataFrame:
    """Members with a signature in common, tied to its hub: ``hub``, ``member``, ``shared`` signatures.

    A hub is tied to itself as well.  Per signature a task remembers its hub alone, so its memory depends on
    how many different signatures a bucket has and not on how many members share one.
    """

    def tie(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, size = None, [], 0
        known = np.zeros(0, np.uint64), np.zeros(0, _SIGNED)
        for batch in batches:
            for bucket, owners, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current or size >= BUCKET_SIGNATURES:
                    if waiting:
                        ties, known = absorb(known, waiting)
                        yield from ties.to_batches()
                    if bucket != current:
                        current, known = bucket, (known[0][:0], known[1][:0])
                    waiting, size = [], 0
                waiting.append((owners, packed))
                size += len(packed) // PACKED.itemsize
        if waiting:
            yield from absorb(known, waiting)[0].to_batches()

    def absorb(known: tuple[np.ndarray, np.ndarray], waiting: list[tuple[bytes, bytes]]) -> tuple[pa.Table, tuple[np.ndarray, np.ndarray]]:
        values, members = [known[0]], [known[1]]
        for owners, packed in waiting:
            owner, part = np.frombuffer(owners, OWNER), np.frombuffer(packed, PACKED)
            values.append(part["low"] | part["high"].astype(np.uint64) << np.uint64(32))
            members.append(np.repeat(owner["member"], owner["count"]))
        value, member = np.concatenate(values), np.concatenate(members)
        order = np.argsort(value, kind="stable")
        value, member = value[order], member[order]
        start = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        # The hub known from before, or else the smallest member, which makes few hubs for many signatures.
        hub = np.where(order[start] < len(known[0]), member[start], np.minimum.reduceat(member, start))
        hubs = np.repeat(hub, np.diff(np.append(start, len(value))))
        other = hubs != member
        tied = hub[np.logical_or.reduceat(other, start)]
        ties = pa.table({"hub": np.concatenate([hubs[other], tied]), "member": np.concatenate([member[other], tied])})
        counted = ties.group_by(["hub", "member"]).aggregate([([], "count_all")]).select(["hub", "member", "count_all"])
        return counted.rename_columns(["hub", "member", "shared"]).combine_chunks(), (value[start], hub)

    ordered = packed.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(tie, "hub bigint, member bigint, shared bigint")


def number_sets(texts: DataFrame) -> DataFrame:
    """``id``, ``n_ngrams`` and ``member`` of every text; equal sets are the same member, an empty one is none."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            sets = [ngram_set(t) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "n_ngrams": pa.array(map(len, sets), pa.int64()),
                "member": pa.array([member_of(s) if len(s) else None for s in sets], pa.int64()),
            })

    return texts.mapInArrow(number, f"id {texts.schema['id'].dataType.simpleString()}, n_ngrams bigint, member bigint")


def comparable_sets(texts: DataFrame, ties: DataFrame, members: DataFrame) -> DataFrame:
    """``member``, ``size`` and ``ngrams`` of all members that share as many signatures as a partner would."""
    shared = ties.groupBy("member").agg(F.sum("shared").alias("shared")).join(members, "member")

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            rows = []
            for text, member, shared in zip(texts, part.column("member").to_pylist(), part.column("shared").to_pylist()):
                ngrams = ngram_set(text)
                # Another row of the same id may hold the text that was meant.
                if len(ngrams) and member_of(ngrams) == member and shared >= signatures(ngrams)[1]:
                    rows.append({"member": member, "size": len(ngrams), "ngrams": ngrams.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("member", pa.int64()), ("size", pa.int64()), ("ngrams", pa.binary())]))

    chosen = texts.join(shared.select("id", "member", "shared"), "id").select("text", "member", "shared")
    return chosen.mapInArrow(gather, "member bigint, size bigint, ngrams binary").dropDuplicates(["member"])


class Block:
    """Sets to be compared with each other, indexed by n-gram."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        _, ngram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.sets = np.split(ngram, np.cumsum(self.sizes)[:-1])
        self.times = times
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(ngram, kind="stable")]
        self.starts = np.cumsum(times) - times
        # The set whose n-grams are the most common: most likely the original of a group of copies.
        self.centre = int(np.argmax([times[s].mean() for s in self.sets]))
        self.with_centre = self.count_common(self.sets[self.centre])

    def count_common(self, ngrams: np.ndarray) -> np.ndarray:
        """How many of ``ngrams`` each set has."""
        times = self.times[ngrams]
        at = np.arange(times.sum()) + np.repeat(self.starts[ngrams] - np.cumsum(times) + times, times)
        return np.bincount(self.owners[at], minlength=len(self.sets))

    def partners(self, k: int) -> np.ndarray:
        """All sets similar to set ``k``, itself included."""
        own, centre = self.sets[k], self.sets[self.centre]
        apart = np.setdiff1d(centre, own, assume_unique=True)
        if 2 * len(apart) < len(centre):  # cheaper by what it lacks of the centre and has besides
            common = self.with_centre - self.count_common(apart) + self.count_common(np.setdiff1d(own, centre, assume_unique=True))
        else:
            common = self.count_common(own)
        num, den = SIMILARITY
        return np.flatnonzero(den * common >= num * (self.sizes[k] + self.sizes - common))

    def links(self) -> Iterator[tuple[int, int]]:
        """Enough links to connect all sets that similar pairs connect."""
        num, den = SIMILARITY
        root = np.arange(len(self.sets))

        def find(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = int(root[k])
            return k

        # Links among the centre's partners connect nothing new, and links to them show from the other side.
        near_centre = np.zeros(len(self.sets), bool)
        near_centre[self.partners(self.centre)] = True
        for k in [self.centre, *np.flatnonzero(~near_centre).tolist()]:
            # A partner has all but a quarter of the set's n-grams, so more than that can't be the set's alone.
            if den * int((self.times[self.sets[k]] == 1).sum()) > (den - num) * self.sizes[k]:
                continue
            for other in self.partners(k).tolist():
                a, b = find(k), find(other)
                if a != b:
                    root[a] = b
                    yield k, other


def link_members(ties: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between similar members, enough to connect what similar pairs connect: ``a``, ``b``."""
    tied = ties.select("hub", "member").distinct().join(sets.select("member", "size"), "member")
    blocks = tied.groupBy("hub").agg(F.count(F.lit(1)).alias("members"), F.ceil(F.sum("size") / BLOCK_NGRAMS).cast("int").alias("blocks")).where("members > 1")
    # With several blocks every two of them meet once, and so does every pair of members.
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    rows = (
        tied.join(blocks, "hub").withColumn("own", own)
        .select("hub", "member", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select("member", F.struct("hub", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")).alias("block"))
        .join(sets.select("member", "ngrams"), "member")
    )

    def compare(table: pa.Table) -> pa.Table:
        members = table["member"].to_pylist()
        found = list(Block([np.frombuffer(s, np.uint64) for s in table["ngrams"].to_pylist()]).links())
        return pa.table({"a": pa.array([members[a] for a, _ in found], pa.int64()), "b": pa.array([members[b] for _, b in found], pa.int64())})

    return rows.groupBy("block").applyInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents connected by similar n-gram sets: ``id``, ``n_ngrams``, ``component``.

    ``component`` is the smallest id that links lead to, the document's own included.  Texts that are null or
    without words have no n-grams and are linked with nothing.  Rows without an id are left out; rows that are
    repeated come out repeated.  Other columns are left behind, whatever their names.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    folder = work_dir(spark, "ngram-join")

    def kept(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    numbered = kept("documents", number_sets(texts))
    members = numbered.where("member IS NOT NULL").groupBy("member").agg(F.min("id").alias("id"))
    ngrams = numbered.agg(F.sum("n_ngrams")).first()[0] or 0
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = kept("ties", tie_to_hubs(pack_signatures(texts, max(parallel, math.ceil(ngrams / BUCKET_SIGNATURES)))))
    sets = kept("sets", comparable_sets(texts, ties, members))
    groups = connected_components(kept("links", link_members(ties, sets)))
    grouped = members.join(groups.withColumnRenamed("node", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("smallest"))
    named = grouped.join(smallest, "component").select("member", "smallest")
    return numbered.join(named, "member", "left").select("id", "n_ngrams", F.coalesce("smallest", "id").alias("component"))


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id from each group of near duplicates, and all columns.

    Rows without an id stay.  Of rows that share a kept id, one stays for each different text.
    """
    groups = group_near_duplicates(docs, id_column, text_column)
    gone = groups.where("component != id").select(F.col("id").alias("_gone")).distinct()
    # Only rows of repeated ids are compared by text, so that no others are shuffled for it.
    repeated = docs.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    same = F.col(id_column) == F.col("_repeated")
    single = docs.join(repeated, same, "left_anti")
    several = docs.join(repeated, same, "left_semi").dropDuplicates([id_column, text_column])
    return single.unionByName(several).join(gone, F.col(id_column) == F.col("_gone"), "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    groups = group_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), F.col("component").alias("component_id"))
