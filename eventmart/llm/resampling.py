"""Draw documents in proportion to how much they resemble a target text collection.

Features of a text are its runs of one to three words, hashed into buckets. The hash is a
checksum, and checksums of neighbours can be composed: an Aho-Corasick automaton over words with
their delimiters finds every known word in one scan and emits its checksum and length, from which
the checksums of the longer runs follow without looking at the text again. Bucket counts of corpus
and target give each bucket a gain; a document's weight is the sum over its features, and a
random term that depends only on its id turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.columns import keeps_columns
from eventmart.llm.ordering import with_position
from eventmart.llm.words import slices
from eventmart.sources.workspace import new_run_dir

BUCKETS = 10_000
LONGEST_RUN = 3
SEED, PERCENT, LEAST_WORDS = 42, 5, 20
#: A dictionary that knows a smaller share of a slice's words is replaced by the words of that slice.
LEAST_KNOWN = 0.7
#: Digits, letters in lower case and all bytes beyond ASCII; every other byte becomes a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_SPACE = zlib.crc32(b" ")


class WordDictionary:
    """Checksums and lengths of the words of a text, most of them from an automaton.

    The automaton holds words that occurred repeatedly in one slice of text, so its size is bounded by
    that of a slice. Words that it lacks are hashed one by one; results do not depend on its content.
    """

    def __init__(self) -> None:
        self._automaton = None

    def _learn(self, words: list[bytes]) -> None:
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for word, n in Counter(words).items():
            if n > 2 and len(word) <= 64:
                self._automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) | len(word) << 32)
        self._automaton.make_automaton()

    def read(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, checksums and lengths of the words of data, which spaces delimit, also at both ends."""
        inside = np.frombuffer(data, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        payload, known = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
        if self._automaton:
            found = np.fromiter(chain.from_iterable(self._automaton.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, found[:, 0])
            payload[at], known[at] = found[:, 1], True
        new = np.flatnonzero(~known)
        words = [data[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        payload[new] = np.fromiter((zlib.crc32(w) | len(w) << 32 for w in words), np.int64, len(words))
        if len(new) > (1 - LEAST_KNOWN) * len(starts):
            self._learn(words if not known.any() else data.split())
        return starts, (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32


@lru_cache(maxsize=1024)
def _passed(length: int) -> np.ndarray:
    """What `length` zero bytes make of a checksum, for each value of each of its four bytes."""
    if length == 0:
        return (np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]).astype(np.uint32)
    if length == 1:
        step = np.array([zlib.crc32(bytes([255 ^ b])) ^ 0xFF000000 for b in range(256)], np.uint32)
        same = _passed(0)
        return step[same & 255] ^ (same >> 8)
    half = _apply(_passed(length // 2), _passed(length // 2))
    return _apply(_passed(1), half) if length % 2 else half


def _apply(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


def append_words(sums: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of texts followed by a space and a word, from the checksums of both and the word's length."""
    sums, out = _apply(_passed(1), sums) ^ np.uint32(_SPACE), words.copy()
    order = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[order], return_index=True)
    for size, part in zip(sizes.tolist(), np.split(order, first[1:])):
        out[part] ^= _apply(_passed(size), sums[part])
    return out


_dictionary = lru_cache(maxsize=1)(WordDictionary)


def feature_buckets(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; buckets of all features, end to end; and where each text's begin."""
    parts = [(t or "").encode() for t in texts]
    data = b"".join([b" ", *chain.from_iterable((p, b" ") for p in parts)]).translate(_WORD_BYTES)
    starts, words, lengths = _dictionary().read(data)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(p) + 1 for p in parts)]))
    n_words = np.diff(bounds)
    left = np.repeat(bounds[1:], n_words) - np.arange(len(starts))  # words up to the end of the text
    runs, sums = np.full((len(starts), LONGEST_RUN), -1, np.int32), words
    for k in range(min(LONGEST_RUN, len(starts))):
        if k:
            sums = append_words(sums[:-1], words[k:], lengths[k:])
        runs[:len(sums), k] = sums % np.uint32(buckets)
    valid = left[:, None] > np.arange(LONGEST_RUN)
    return n_words, runs[valid], np.r_[0, np.cumsum(valid.sum(1))][bounds]


def _features(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, found, begins = feature_buckets(batch.column("text").to_pylist(), buckets)
            lists = pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), lists], ["doc_id", "n_words", "buckets"])
    return run


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column, and where each row's begin."""
    begins = column.offsets.to_numpy()
    return column.values.to_numpy()[begins[0]:begins[-1]], begins - begins[0]


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_values(batch.column("buckets"))[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])
    return run


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of a table lie in each bucket. The driver gets one number for each."""
    out = np.zeros(buckets)
    for row in features.select("buckets").mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of smoothed shares in target and corpus, rounded down."""
    s, t, n = corpus.sum(), target.sum(), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Score documents(doc_id, text) by their likeness to target(text), and draw `percent` of them.

    Returns, for each row, doc_id, n_words, n_features, weight, score and rank: 1, 2, 3... for the
    drawn, else null. Only documents of at least `least_words` words can be drawn; ties go to the smaller
    doc_id. Words are runs of letters and digits, A-Z in lower case. A null text has no words and
    weight 0; a null doc_id counts as empty; repeated rows are scored and drawn each for itself. With an
    empty table or target the gains only reflect the smoothing.
    """
    schema, folder = "doc_id long, n_words long, buckets array<int>", new_run_dir(docs.sparkSession, "features")
    docs.select("doc_id", "text").mapInArrow(_features(buckets), schema).write.parquet(folder)
    features = docs.sparkSession.read.schema(schema).parquet(folder)
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(_features(buckets), schema)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, begins = _values(batch.column("buckets"))
            total = np.r_[0, np.cumsum(gains[found])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(np.diff(begins).astype(np.int64)), pa.array(np.diff(total[begins]))],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))

    able = F.col("n_words") >= least_words
    placed = with_position(scored, able.desc(), F.desc("score"), F.asc("doc_id"), name="rank")
    drawn = placed.where(able).count() * percent // 100
    return placed.withColumn("rank", F.when(able & (F.col("rank") <= drawn), F.col("rank")))


@keeps_columns("doc_id", "text")
def resample(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The rows of docs that score_documents draws, with all their columns; repeats of a drawn row come along."""
    drawn = score_documents(docs, target, **options).where("rank is not null").select(F.col("doc_id").alias("__drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["__drawn"]), "left_semi")
