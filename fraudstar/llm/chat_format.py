"""Chat training texts rebuilt from event logs.

A log tells how each message of a conversation came to be: it starts, grows by streamed deltas, may be
edited or generated anew, or be taken back.  Folding a message's events in order gives its final text,
which is rendered with turn markers.  Marker strings inside texts are escaped so that they can be read
back exactly.  Only what the assistant said is under the loss mask.

Messages fold and render on their own, so a long conversation is spread over many tasks; a conversation's
text is its rendered messages in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Kinds of event.  All but deltas replace what a message held before.
WHOLE, DELTA, EDIT, REGENERATION, REMOVAL = "message", "delta", "edit", "regeneration", "removal"

_RENDERED = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*n?\|)")


def escape(text: Column) -> Column:
    """Put a backslash into all that looks like the start of a marker, ``<|``, or like an escaped one.

    The escaped text has no ``<|``, and no ``<n|``, which stands for a line break in a role.
    """
    return F.regexp_replace(text, r"<(\\*n?\|)", r"<\\$1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of event logs: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (which also orders the messages), ``seq`` (the order of events),
    ``kind``, ``role`` and ``text``; further columns are ignored.  A message's text is that of its last event
    that isn't a delta, with the later deltas appended; deltas alone make a message too.  Removed messages go.
    Null texts and roles count as empty, a null kind as a whole message; events equal in ``seq`` are taken by
    kind, whole messages before deltas, then by text.
    """
    kind = F.coalesce("kind", F.lit(WHOLE))
    event = F.struct(
        "seq", (kind == DELTA).alias("grows"), kind.alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("role", F.lit("")).alias("role"),
    )
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    # Where the last event that replaces the text stands, or 0 if there are deltas only.
    last = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(~e["grows"], i))), F.lit(0))
    return (
        folded.withColumn("last", last)
        .where(F.col("log")[F.col("last")]["kind"] != REMOVAL)
        .select(
            "conv_id", "message", F.array_max("log.role").alias("role"),
            F.array_join(F.slice("log.text", F.col("last") + 1, F.size("log")), "").alias("text"),
        )
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Messages as training text: ``conv_id``, ``message``, ``formatted``, ``loss_start``, ``loss_end``.

    The loss mask is given in code points of ``formatted``, its end exclusive; it is empty (null) for all
    but the assistant's messages.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<n|"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = escape(F.col("text"))
    answers = F.col("role") == "assistant"
    return messages.select(
        "conv_id", "message",
        F.concat(head, text, F.lit(END + "\n")).alias("formatted"),
        F.when(answers, F.length(head)).alias("loss_start"),
        F.when(answers, F.length(head) + F.length(text)).alias("loss_end"),
    )


def read_message(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    role, text = _RENDERED.fullmatch(formatted).groups()
    return unescape(role.replace("<n|", "\n")), unescape(text)


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """A log with one whole message for each row of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows that share a turn, even equal ones, stay messages of their own, in an order that a rerun repeats.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.select(
        "conv_id", "role", "text", F.lit(WHOLE).alias("kind"), F.lit(0).alias("seq"),
        F.struct("turn", F.xxhash64(message).alias("tie"), F.monotonically_increasing_id().alias("row")).alias("message"),
    )


class Digest:
    """What a conversation's rendered messages say, taken in one by one."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        role, text = read_message(formatted)
        self.turns.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            answer = unescape(formatted[loss_start:loss_end])
            self.loss.update(answer.encode())
            self.loss_chars += len(answer)
        self.n_turns += 1
        self.formatted_chars += len(formatted)


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its rendered messages.

    A digest needs a conversation's messages one after the other.  They are sorted by Spark, which can
    spill, and pass through the worker in batches, so that the longest conversation takes no more memory.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, *message in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if digest is None or conv_id != current:
                    if digest:
                        done.append((current, digest))
                    current, digest = conv_id, Digest()
                digest.add(*message)
            yield rows(done)
        if digest:
            yield rows([(current, digest)])

    def rows(done: list[tuple[int, Digest]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [
                {
                    "conv_id": conv_id, "n_turns": d.n_turns, "turns_sha256": d.turns.hexdigest(), "loss_chars": d.loss_chars,
                    "loss_sha256": d.loss.hexdigest(), "formatted_chars": d.formatted_chars,
                }
                for conv_id, d in done
            ],
            types,
        )

    counts = ["n_turns", "loss_chars", "formatted_chars"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = pa.schema([(n, pa.int64() if n in ["conv_id", *counts] else pa.string()) for n in names])
    ordered = rendered.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "message")
    schema = ", ".join(f"{n} {'bigint' if n in ['conv_id', *counts] else 'string'}" for n in names)
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, schema)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered messages of conversations given as rows of turns; see ``render_messages``."""
    return render_messages(fold_events(turns_as_events(conversations)))
