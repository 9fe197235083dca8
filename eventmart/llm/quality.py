"""Quality of documents by ordinal regression on graded ratings.

One weight per hashed feature is shared by all grades; ordered thresholds turn the weighted sum
into the probability of reaching each grade. Fitting reads at most MOST_RATED rated documents,
chosen by a hash of their id; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.llm.columns import keeps_columns
from eventmart.llm.words import mix, slices, split_words, text_bytes

MOST_RATED = 10_000
FEATURE_BITS = 20
PREFIXES = (4, 5, 6, 7)
#: Features of fewer rated documents get no weight.
LEAST_DOCUMENTS = 5
#: Documents that reach the top grade with this probability are kept.
LEAST_PROBABILITY = 0.5

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_UPPER = np.isin(_BYTES, range(65, 91))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, end to end, and where each text begins.

    Features are the words, how words begin (in PREFIXES bytes, for words never seen before), the
    runs of symbols, and four levels of the text: words that repeat the one before, repeated
    words, capitals and symbols, in tenths.
    """
    n = len(texts)
    words, symbols = split_words(pc.utf8_lower(texts.cast(pa.large_string())), breaks=~_LETTER), split_words(texts, breaks=_LETTER | _SPACE)
    data, bounds = text_bytes(texts)
    owner, found = words.owner, [(words.owner, words.hashes), (symbols.owner, symbols.hashes)]
    starts, ends, key = words.starts, words.ends, np.zeros(len(owner), np.uint64)
    for k in range(PREFIXES[-1]):
        long = ends - starts > k
        owner, starts, ends = owner[long], starts[long], ends[long]
        key = key[long] << np.uint64(8) | words.data[starts + k]
        if k + 1 in PREFIXES:
            found.append((owner, mix(key + np.uint64(k + 1 << 56))))

    def share(table: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(table[data[bounds[0]:bounds[-1]]])]
        return np.diff(total[bounds - bounds[0]]) / np.maximum(np.diff(bounds), 1)

    def distinct(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        keys = owner << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keys.sort()
        return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys

    again = np.r_[False, words.hashes[1:] == words.hashes[:-1]] if len(words.hashes) else np.empty(0, bool)
    counts = np.maximum(words.counts, 1)
    kinds = np.bincount(distinct(words.owner, words.hashes) >> FEATURE_BITS, minlength=n)
    levels = [np.bincount(words.owner[again], minlength=n) / counts, 1 - kinds / counts, share(_UPPER), share(~_LETTER & ~_SPACE)]
    found += [(np.arange(n), mix(np.minimum(level * 10, 9).astype(np.uint64) + np.uint64(100 * (k + 1)))) for k, level in enumerate(levels)]
    keys = distinct(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
    return (keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(keys >> FEATURE_BITS, np.arange(n + 1))


@dataclass
class OrdinalModel:
    """P(grade >= k + 1) is the logistic function of the weighted sum less thresholds[k]."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(self.weights[ids], dtype=np.float64)]
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.diff(total[bounds])[:, None], -50, 50)))


def fit(ids: np.ndarray, bounds: np.ndarray, grades: np.ndarray, steps: int = 150, decay: float = 1.0) -> OrdinalModel:
    """Maximum likelihood with weight decay, by full gradients with momentum scaling (Adam)."""
    top, n, size = int(grades.max(initial=1)), len(grades), 1 << FEATURE_BITS
    owner = np.repeat(np.arange(n), np.diff(bounds))
    active = np.bincount(ids, minlength=size) >= LEAST_DOCUMENTS
    reach = np.array([(grades > k).mean() for k in range(top)]).clip(0.01, 0.99)
    x = np.r_[np.zeros(size), -np.log(reach / (1 - reach))]
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        below = 1 - OrdinalModel(x[:size], x[size:]).tails(ids, bounds)
        edge = np.concatenate([np.zeros((n, 1)), below, np.ones((n, 1))], axis=1)
        low, high = edge[np.arange(n), grades], edge[np.arange(n), grades + 1]
        gradient = np.bincount(ids, (1 - high - low)[owner], minlength=size) * active / n + decay * x[:size] / n
        inside = np.maximum(high - low, 1e-9)
        by_edge = np.zeros(top + 2)
        np.add.at(by_edge, grades, low * (1 - low) / inside)
        np.subtract.at(by_edge, grades + 1, high * (1 - high) / inside)
        gradient = np.r_[gradient, by_edge[1:-1] / n]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        x -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        x[size:] = np.maximum.accumulate(x[size:])
    return OrdinalModel((x[:size] * active).astype(np.float32), x[size:])


def fit_on_ratings(docs: DataFrame, ratings: DataFrame) -> OrdinalModel:
    """Fit on documents(doc_id, text) with ratings(doc_id, grade), grades counting from 0.

    Null grades and ratings without a document are passed over, and of several ratings of a
    document the lowest counts. Without any ratings the model gives every document the same grade.
    """
    rated = ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_RATED)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            ids, bounds = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))], ["doc_id", "grade", "ids"])

    known = docs.select("doc_id", "text").join(rated, "doc_id").mapInArrow(read, "doc_id long, grade int, ids array<int>").toArrow().sort_by("doc_id")
    lists = known.column("ids").combine_chunks()
    if not len(lists):
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1))
    return fit(lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())], known.column("grade").to_numpy())


@keeps_columns("doc_id", "text")
def keep_good(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of docs(text, ...) that the model keeps, with all their columns."""
    return rate_documents(docs, model).where("kept").select(*docs.columns)


def rate_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add expected_grade, top_probability and kept to docs(text, ...), replacing columns of these names.

    top_probability is that of the highest grade. Null and empty texts are rated as texts without words.
    """
    added = {"expected_grade": "double", "top_probability": "double", "kept": "boolean"}
    docs = docs.drop(*added)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            tails = model.tails(*features(batch.column("text")))
            new = [pa.array(tails.sum(1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= LEAST_PROBABILITY)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    schema = StructType(list(docs.schema))
    for name, kind in added.items():
        schema.add(name, kind)
    return docs.mapInArrow(rate, schema)
