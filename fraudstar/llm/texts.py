"""Reading texts in bounded slices inside tasks, and words as 64-bit hashes.

Texts pass through Python workers as Arrow batches.  A batch may hold thousands of texts or a
few very long ones, so the operators work on slices of a bounded number of characters (a single
longer text is a slice of its own).  White space and letter case are those of ASCII, which is
what splitting and lower-casing UTF-8 bytes gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_CHARS = 2_000_000
"""Characters handled at once in a worker; bounds its memory, not the texts."""

UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
"""Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, as a range of a regular expression: no spaces part their words."""
CHARACTERS_A_WORD = 3
"""So many characters of such a script count as one word of a text's length."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def text_slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of ``batches`` with the texts of ``column``; a null text reads as the empty one."""
    for batch in batches:
        values = batch.column(column)
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        for end, length in enumerate(lengths, 1):
            size += int(length)
            if size >= SLICE_CHARS or end == len(lengths):
                part = batch.slice(start, end - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, size = end, 0


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any of their bits can deal them out evenly."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words; empty when there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for i in range(1, width):
        out = out * _ODD + words[i : i + n]
    return mix(out)
