"""Words of Arrow text batches as 64-bit hashes, computed with numpy in bounded memory.

A word is a maximal run of characters other than space, tab, newline, vertical tab, form
feed and carriage return. All of these are ASCII, so words are cut on the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class Words:
    """Words of some texts in order. bounds[i]:bounds[i + 1] are the words of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser with full avalanche)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with lower, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    forth, back = np.full(n, _BASE), np.full(n, _INVERSE)
    forth[0] = back[0] = 1
    return np.multiply.accumulate(forth), np.multiply.accumulate(back)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash data[start:end] for ascending, non-overlapping spans, in blocks of about BLOCK_BYTES."""
    out, values, k = np.empty(len(starts), np.uint64), byte_values(lower), 0
    while k < len(starts):
        first = int(starts[k])
        after = max(k + 1, int(np.searchsorted(ends, first + BLOCK_BYTES, "right")))
        last = int(ends[after - 1])
        size = last - first
        forth, back = _powers(1 << max(BLOCK_BYTES, size).bit_length())
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[first:last]] * forth[:size], out=total[1:])
        a, b = starts[k:after] - first, ends[k:after] - first
        out[k:after] = (total[b] - total[a]) * back[a] + (b - a).astype(np.uint64)
        k = after
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without copying, and the offsets of its texts (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), bounds


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACES) -> Words:
    """Cut texts into words. breaks: for each byte, whether it separates words."""
    data, bounds = text_bytes(texts)
    first, last = int(bounds[0]), int(bounds[-1])
    inside = np.zeros(last - first + 2, bool)
    np.logical_not(breaks[data[first:last]], out=inside[1:-1])
    edge = inside[1:] != inside[:-1]
    begins, stops = edge & inside[1:], edge & inside[:-1]
    meet = np.unique(bounds) - first  # neighbouring texts have no separator between them
    joined = meet[inside[meet] & inside[meet + 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins) + first, np.flatnonzero(stops) + first
    return Words(hash_spans(data, starts, ends, lower), starts, ends, np.searchsorted(starts, bounds), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words that stay within a text, and their first words."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words.hashes[:n].copy()
    for k in range(1, size):
        total *= _BASE
        total += words.hashes[k:k + n]
    left = np.repeat(words.bounds[1:], words.counts)[:n] - np.arange(n)
    first = np.flatnonzero(left >= size)
    return mix(total[first]), first


def slices(batches: Iterator[pa.RecordBatch], most: int = 4 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `most` bytes of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        k = 0
        while k < len(batch):
            after = max(k + 1, int(np.searchsorted(bounds, bounds[k] + most, "right")) - 1)
            yield batch.slice(k, after - k)
            k = after
