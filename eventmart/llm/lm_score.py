"""How much a document resembles a target corpus: cross-entropy difference of two language models.

The target model counts the documents marked as target, the background model counts all of them.
Both know the same vocabulary and share their smoothing, and the background's counts are scaled to
the size of the target. A token's probability is that of the word after its predecessor,
interpolated with that of the word alone, so a pair found nowhere else is judged by its word. A
document's own words are left out of the counts that score it.

All words and pairs of all documents are counted, so the models grow with the corpus and are never
in one place. Documents are dealt out in slices. A slice adds up its entries before they leave it, so
a pair that stands in every document is one entry a slice; each bucket of entries adds those up over
the corpus, and the sums return to the slices, which score their documents.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import mix, split_words

#: Text whose words and pairs one bucket holds, about.
BUCKET_BYTES = 12 << 20
SLICE_BYTES = 4 << 20
#: Added to the count of every word of the vocabulary.
PSEUDO_COUNT = 0.5
#: Most weight of a pair's conditional probability, and how often its first word must occur for half of that.
PAIR_WEIGHT, HALF_WEIGHT_COUNT = 0.5, 5
_WORD = np.uint64(1)


class SliceCounts:
    """Distinct words and word pairs of each text of a slice with their counts, and of the slice as a whole.

    A mark stands before the first word of a text; it is in the vocabulary but is not scored.
    `edges` tells where each bucket begins in `keys`, the slice's entries in the order of buckets;
    the lowest bit of a key tells words from pairs. `place` leads from a text's entry there. For each
    token, `pair`, `word` and `before` are the text's entries of the pair and of its two words.
    """

    def __init__(self, texts: pa.ChunkedArray, buckets: int) -> None:
        words = split_words(texts.cast(pa.large_string()).combine_chunks(), lower=True)
        n, first = len(words.hashes), words.bounds[:-1][words.counts > 0]
        before = np.r_[np.uint64(0), words.hashes[:-1]][:n]
        before[first] = 0
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + words.hashes) & ~_WORD
        self.n_words, self.token_owner = words.counts, words.owner
        keys = np.concatenate([pairs, words.hashes | _WORD, np.full(len(first), _WORD)])
        owner = np.concatenate([self.token_owner, self.token_owner, self.token_owner[first]])
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])][:len(keys)])
        self.owner, self.counts = owner[new], np.diff(np.r_[new, len(keys)])
        entry = np.empty(len(order), np.int64)
        entry[order] = np.repeat(np.arange(len(new)), self.counts)
        self.pair, self.word = entry[:n], entry[n:2 * n]
        self.before = np.r_[0, self.word[:-1]][:n]
        self.before[first] = entry[2 * n:]
        known, which = np.unique(keys[new], return_inverse=True)
        bucket = ((known >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        self.keys, self.edges = known[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        self.place = back[which]


def _documents(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents among the rows of a slice, and which of them the marks there name."""
    docs, marks = rows.filter(pc.invert(rows.column("is_mark"))), rows.filter(rows.column("is_mark"))
    return docs, pc.is_in(docs.column("doc_id"), value_set=marks.column("doc_id").combine_chunks()).to_numpy()


def _count(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Add up the entries of one slice, a row for each bucket; empty ones too, as each returns its share of the vocabulary's size."""
    def run(table: pa.Table) -> pa.Table:
        docs, marked = _documents(table)
        own = SliceCounts(docs.column("text"), buckets)
        total = np.bincount(own.place, own.counts, len(own.keys)).astype(np.float32)
        within = np.bincount(own.place, own.counts * marked[own.owner], len(own.keys)).astype(np.float32)
        parts = [[column[a:b].tobytes() for a, b in zip(own.edges, own.edges[1:])] for column in (own.keys.astype(np.uint32), total, within)]
        return pa.table([pa.array(range(buckets), pa.int32()), pa.array(np.repeat(table.column("slice")[0].as_py(), buckets), pa.int64()), *(pa.array(p, pa.binary()) for p in parts)],
                        names=["bucket", "slice", "keys", "total", "within"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Counts over the corpus for the entries that each slice has in one bucket, in the slice's order, and the bucket's words."""
    keys, total, within = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", np.uint32), ("total", np.float32), ("within", np.float32)))
    known, which = np.unique(keys, return_inverse=True)
    edges, is_word = np.r_[0, np.cumsum([len(p) // 4 for p in table.column("keys").to_pylist()])], (known & 1).astype(bool)
    sums = [np.bincount(which, part, len(known)) for part in (total, within)]
    parts = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in (s.astype(np.float32)[which] for s in sums)]
    words = [pa.array(np.full(len(table), float(x))) for x in (is_word.sum(), *(s[is_word].sum() for s in sums))]
    return pa.table([table.column("bucket"), table.column("slice"), *parts, *words], names=["bucket", "slice", "total", "within", "vocabulary", "total_words", "within_words"])


def _score(table: pa.Table, sums: pa.Table, buckets: int) -> pa.Table:
    """Score the documents of one slice by the counts of its words and pairs."""
    docs, marked = _documents(table)
    own, sums = SliceCounts(docs.column("text"), buckets), sums.sort_by("bucket")
    total, within = (np.frombuffer(b"".join(sums.column(c).to_pylist()), np.float32).astype(np.float64)[own.place] for c in ("total", "within"))
    vocabulary, total_words, within_words = (pc.sum(sums.column(c)).as_py() or 0.0 for c in ("vocabulary", "total_words", "within_words"))
    length = own.n_words + (own.n_words > 0)
    size = np.maximum(within_words - length * marked, 0)
    scale = size / np.maximum(total_words - length, 1)

    def log_chance(counts: np.ndarray) -> np.ndarray:
        """Log probability of each token, by a model with these counts of the texts' entries."""
        word = (counts[own.word] + PSEUDO_COUNT) / (size[own.token_owner] + PSEUDO_COUNT * vocabulary)
        before = counts[own.before] + HALF_WEIGHT_COUNT
        return np.log(PAIR_WEIGHT * (counts[own.pair] + HALF_WEIGHT_COUNT * word) / before + (1 - PAIR_WEIGHT) * word)

    background = log_chance(scale[own.owner] * np.maximum(total - own.counts, 0))
    target = log_chance(np.maximum(within - own.counts * marked[own.owner], 0))
    score = np.bincount(own.token_owner, background - target, len(docs)) / np.maximum(own.n_words, 1)
    return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(own.n_words, pa.int64()), "loss_difference": pa.array(score, mask=own.n_words == 0)})


def score_by_cross_entropy(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score documents(doc_id, text) by target loss less background loss per token.

    target(doc_id) names the documents of the target corpus; nulls and ids without a document are
    passed over. Returns, for each row of docs, doc_id, n_words and loss_difference: below zero is
    closer to the target than to the corpus as a whole. It is null for texts without words, and 0
    for all others if there is no target document. Repeated rows count and are scored each time. The marks travel with the documents, so texts are shuffled once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = target.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets, slices = max(1, -(-total // BUCKET_BYTES)), max(1, -(-total // SLICE_BYTES))
    rows = docs.withColumn("is_mark", F.lit(False)).unionByName(marks.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_mark")))
    deal = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = rows.withColumn("slice", F.pmod(deal, F.lit(slices))).groupBy("slice")
    counts = dealt.applyInArrow(_count(buckets), "bucket int, slice long, keys binary, total binary, within binary")
    sums = counts.groupBy("bucket").applyInArrow(_add_up, "bucket int, slice long, total binary, within binary, vocabulary double, total_words double, within_words double")

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        return _score(table, sums, buckets)

    return dealt.cogroup(sums.groupBy("slice")).applyInArrow(score, "doc_id long, n_words long, loss_difference double")
