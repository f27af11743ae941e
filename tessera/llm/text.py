"""Texts of an Arrow batch as one byte buffer, cut into words and hashed by NumPy.

Spark hands a task its rows in Arrow batches.  The operators here look at the
texts of a batch as a single array of UTF-8 bytes, so that work per word or per
byte runs in NumPy and memory stays bounded by the slice size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)
# Letters, digits and all bytes of non-ASCII characters make plain words; the rest only parts them.
IS_GAP = np.array([not (b >= 0x80 or chr(b).isalnum()) for b in range(256)])
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

# Bytes of text that a task works on at once; one longer text is taken alone.
SLICE_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_VECTOR_BYTES = 64


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class TextBytes:
    """Texts end to end in ``data``; text i is ``data[offsets[i]:offsets[i + 1] - 1]``.

    One space follows every text, so no word or n-gram joins two texts, and
    eight zero bytes follow the last, so eight bytes can be read anywhere.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "TextBytes":
        texts = pc.fill_null(texts.cast(pa.string()), "")
        joined = pc.binary_join_element_wise(pc.utf8_lower(texts) if lower else texts, "", " ")
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int32)[joined.offset : joined.offset + len(joined) + 1].astype(np.int64)
        padded = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
        padded[:-8] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        return cls(padded, offsets - offsets[0])

    @cached_property
    def blocks(self) -> np.ndarray:
        """The eight bytes from each position on, as one little-endian integer (a view, not a copy)."""
        return np.ndarray(len(self.data) - 7, np.dtype("<u8"), self.data, strides=(1,))

    def grams(self, n: int) -> np.ndarray:
        """At each position the ``n`` bytes from there on (7 at most), as an exact integer that also holds ``n``."""
        return (self.blocks[:-1] & _MASKS[n]) | np.uint64(n << 56)

    def grams_by_text(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All ``n``-grams that lie inside one text, and the number of that text."""
        inside = np.ones(len(self.data) - 8, bool)
        for k in range(1, n):
            inside[np.maximum(self.offsets[1:] - k, 0)] = False
        return self.grams(n)[inside], np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))[inside]

    def sum_by_text(self, values: np.ndarray, span: int = 1) -> np.ndarray:
        """Sum one value per position over each text, leaving out positions whose ``span`` bytes leave it."""
        total = running_total(values)
        return total[np.maximum(self.offsets[1:] - span + 1, self.offsets[:-1])] - total[self.offsets[:-1]]

    def words(self, is_space: np.ndarray = IS_SPACE) -> "Words":
        inside = ~is_space[self.data[:-8]]
        edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        start, end = edge[::2], edge[1::2]
        return Words(self, start, end, np.searchsorted(start, self.offsets))


@dataclass
class Words:
    """Words as byte ranges; those of text i are numbered ``first[i]`` to ``first[i + 1]``."""

    text: TextBytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum one value per word over each text, zero where it has none."""
        return np.diff(running_total(values)[self.first])

    @cached_property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self.text, self.start, self.end)


def running_total(values: np.ndarray) -> np.ndarray:
    """The sum of the values before each position, and of all of them at the end."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total


def mix(h: np.ndarray) -> np.ndarray:
    h = h * _ODD
    return h ^ (h >> np.uint64(32))


def bucket(h: np.ndarray, bits: int) -> np.ndarray:
    """The hash bucket, below ``2 ** bits``, of 64-bit keys."""
    return (mix(h) * _ODD) >> np.uint64(64 - bits)


def hash_ranges(text: TextBytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range, the same in every batch and process."""
    length = end - start
    h = mix((length + 1).astype(np.uint64) ^ mix(text.blocks[start] & _MASKS[np.minimum(length, 8)]))
    more, at = np.flatnonzero((length > 8) & (length <= _VECTOR_BYTES)), 8
    while more.size:
        h[more] = mix(h[more] ^ (text.blocks[start[more] + at] & _MASKS[np.minimum(length[more] - at, 8)]))
        at += 8
        more = more[length[more] > at]
    for i in np.flatnonzero(length > _VECTOR_BYTES):
        h[i] = xxhash.xxh64_intdigest(text.data[start[i] : end[i]])
    return h


def windows(hashes: np.ndarray, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, with the number of each run's first word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = len(hashes) - n + 1
    inside = np.flatnonzero(words.text_of[:size] == words.text_of[n - 1 :])
    h = np.zeros(size, np.uint64)
    for k in range(n):
        h = mix(h ^ hashes[k : k + size])
    return h[inside], inside
