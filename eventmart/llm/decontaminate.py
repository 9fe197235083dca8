"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of the words that a mask selects in a short window, so a passage is found
although words between the selected ones were replaced. Benchmark items come in blocks of
bounded size; each block travels to the tasks, which read every document against it. Around a
hit, the item is laid over the document, and a window in which nearly all words agree confirms it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.words import Words, mix, slices, split_words

#: Words that each mask selects. Together they find any window of WINDOW words with up to
#: SUBSTITUTED words replaced.
MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
WINDOW, SUBSTITUTED = 13, 2
#: Items with fewer words are only found unchanged. They also occur by chance, so nothing is removed for them.
LEAST_CHANGED = 8
#: Words of benchmark items that are sent to the tasks at a time.
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 22
_OTHER = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


@dataclass
class Block:
    """Words of some benchmark items, and for each length and mask the sorted seeds and their places."""

    ids: np.ndarray
    words: Words
    seeds: list[tuple[int, tuple[int, ...], np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Block:
        words = split_words(pa.array(texts, pa.string()), lower=True, breaks=_OTHER)
        words.data = words.data[:0]
        seeds = []
        for n in np.unique(np.minimum(words.counts, WINDOW)).tolist():
            for mask in masks_for(n):
                hashes, first = masked(words, mask)
                owner = np.searchsorted(words.bounds, first, "right") - 1
                # A short item has seeds at its first word only, as all of it has to be there.
                own = words.counts[owner] >= WINDOW if n == WINDOW else (words.counts[owner] == n) & (first == words.bounds[owner])
                hashes, first = hashes[own], first[own]
                order = np.argsort(hashes, kind="stable")
                seeds.append((n, mask, hashes[order], first[order]))
        return cls(np.array(ids, np.int64), words, seeds)


def masks_for(n: int) -> tuple[tuple[int, ...], ...]:
    """Masks that find an item of n words, SUBSTITUTED of them replaced if it has LEAST_CHANGED or more.

    Two replaced words lie in at most two quarters of a short item, so one pair of quarters is intact.
    """
    if n >= WINDOW:
        return MASKS
    if n < LEAST_CHANGED:
        return (tuple(range(n)),) if n else ()
    quarters = [range(n * k // 4, n * (k + 1) // 4) for k in range(4)]
    return tuple((*a, *b) for a, b in combinations(quarters, 2))


def masked(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of one mask at every place where it fits in a text, and those places."""
    n = len(words.hashes) - mask[-1]
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words.hashes[mask[0]:mask[0] + n].copy()
    for k in mask[1:]:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words.hashes[k:k + n]
    fits = np.repeat(words.bounds[1:], words.counts)[:n] - np.arange(n) > mask[-1]
    return mix(total[fits]), np.flatnonzero(fits)


def _overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First word, length and equal words of the stretch in which item, laid over text at shift, agrees."""
    a, b = max(0, shift), min(len(text), shift + len(item))
    size = min(WINDOW, len(item))
    if b - a < size:
        return None
    same = text[a:b] == item[a - shift:b - shift]
    total = np.r_[0, np.cumsum(same)]
    good = np.flatnonzero(total[size:] - total[:-size] >= size - (SUBSTITUTED if size >= LEAST_CHANGED else 0))
    return (a + int(good[0]), int(good[-1] + size - good[0]), int(total[good[-1] + size] - total[good[0]])) if len(good) else None


def match(texts: pa.Array, block: Block) -> list[tuple[int, int, int, int, int]]:
    """Overlaps as (text, item, first word, words, equal words), the longest for each text and item."""
    words, best = split_words(texts, lower=True, breaks=_OTHER), {}
    for item_words, mask, seeds, places in block.seeds:
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[seeds >> np.uint64(64 - _FILTER_BITS)] = True
        hashes, first = masked(words, mask)
        maybe = np.flatnonzero(known[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(seeds, hashes[maybe], "left"), np.searchsorted(seeds, hashes[maybe], "right")
        count = high - low
        at = np.repeat(first[maybe], count)
        place = places[np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())] if count.any() else np.empty(0, np.int64)
        text, item = np.searchsorted(words.bounds, at, "right") - 1, np.searchsorted(block.words.bounds, place, "right") - 1
        shift = (at - words.bounds[text]) - (place - block.words.bounds[item])
        hits = np.unique(np.stack([text, item, shift], axis=1), axis=0)
        if item_words < LEAST_CHANGED:  # all words are in the seed, so the first place will do
            hits = hits[np.unique(hits[:, :2], axis=0, return_index=True)[1]]
        for t, i, s in hits.tolist():
            found = _overlap(words.hashes[words.bounds[t]:words.bounds[t + 1]], block.words.hashes[block.words.bounds[i]:block.words.bounds[i + 1]], s)
            if found and found[2] > best.get((t, i), (0, 0, 0))[2]:
                best[t, i] = found
    return [(t, i, *found) for (t, i), found in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, least_words: int = 1) -> Iterator[Block]:
    """Read benchmark(item_id, text) block by block; the driver holds one partition at a time.

    Items of fewer than least_words words are left out.
    """
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if least_words > 1 and split_words(pa.array([row.text]), breaks=_OTHER).counts[0] < least_words:
            continue
        ids.append(-1 if row.item_id is None else row.item_id)
        texts.append(row.text)
        size += len(row.text.split())
        if size >= BLOCK_WORDS:
            yield Block.of(ids, texts)
            ids, texts, size = [], [], 0
    yield Block.of(ids, texts)


def _finder(block: Block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            rows = np.array(match(batch.column("text"), block), np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[:, 0])), pa.array(block.ids[rows[:, 1]], pa.int64()), *(pa.array(rows[:, k]) for k in (2, 3, 4))],
                ["doc_id", "item_id", "first_word", "n_words", "n_equal"])
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents(doc_id, text) with benchmark(item_id, text).

    One row for each document and item that share a passage: doc_id, item_id, first_word, n_words
    and n_equal. Words are runs of letters and digits in lower case. A passage is WINDOW words (a
    shorter item: all its words) of which at most SUBSTITUTED differ, in items of fewer than
    LEAST_CHANGED words none. Null texts and items without words match nothing; a repeated row is
    reported again; a null item_id is given as -1.
    """
    found = [docs.select("doc_id", "text").mapInArrow(_finder(block), "doc_id long, item_id long, first_word long, n_words long, n_equal long")
             for block in benchmark_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs whose text shares no passage with benchmark, with all their columns.

    Items of fewer than LEAST_CHANGED words remove nothing.
    """
    def cleaner(block: Block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 1 << 20):
                clean = np.ones(len(batch), bool)
                clean[[row[0] for row in match(batch.column("text"), block)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for block in benchmark_blocks(benchmark, LEAST_CHANGED):
        docs = docs.mapInArrow(cleaner(block), docs.schema)
    return docs
