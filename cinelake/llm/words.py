"""Words of texts as arrays, for the operators that run numpy inside Spark tasks.

A word is a run of characters other than ASCII white space. Each distinct word
of a slice is hashed once; texts are then arrays of 64-bit word hashes. Slices
are bounded in bytes, so a task's memory does not depend on how Spark batches
its rows (one text is never cut, so the longest text is the floor).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20
LONG_WORD = 64
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """The words of several texts: text ``i`` holds ``codes[starts[i]:starts[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for every word, in text order."""
        return hash_words(self.distinct)[self.codes]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column``, each at least one row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(sizes)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    codes = np.asarray(coded.indices, dtype=np.int32)
    starts = np.asarray(lists.offsets, dtype=np.int64)
    starts = starts - starts[0]
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        keep = codes != blank
        starts = np.concatenate(([0], np.cumsum(keep)))[starts]
        codes = codes[keep]
    return Words(coded.dictionary, codes, starts)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, all strings at once and eight bytes at a time; long ones go one by one."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset) if len(words) else np.zeros(1, np.int64)
    data = bytes(words.buffers()[2] or b"")[ends[0] : ends[-1]] + bytes(8)
    # Entry i holds the eight bytes from place i on.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    start, size = ends[:-1] - ends[0], np.diff(ends)
    total = mix(size.astype(np.uint64) * np.uint64(_STEP))
    for done in range(0, LONG_WORD, 8):
        at = np.flatnonzero((size > done) & (size <= LONG_WORD))
        if not len(at):
            break
        unused = 8 * np.maximum(0, 8 - (size[at] - done)).astype(np.uint64)
        total[at] = mix((total[at] ^ (eights[start[at] + done] << unused)) * np.uint64(_STEP))
    for i in np.flatnonzero(size > LONG_WORD):
        total[i] = xxhash.xxh3_64_intdigest(data[start[i] : start[i] + size[i]])
    return total


def sorted_distinct(x: np.ndarray) -> np.ndarray:
    """``x`` sorted, each value once."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def runs_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; entry ``i`` starts at word ``i``."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for j in range(length):
        total += hashes[j : j + n] * np.uint64((_STEP * (2 * j + 1)) & (2**64 - 1))
        total ^= total >> np.uint64(29)
        total *= _MIX[0]
    return mix(total)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as Spark's long."""
    return x.view(np.int64)


def to_planes(x: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers, all their lowest bytes first: the high bytes of small numbers are then one run of zeros."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()
