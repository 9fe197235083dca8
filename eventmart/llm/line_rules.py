"""Quality rules for documents, and removal of lines that many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.llm.columns import keeps_columns
from eventmart.llm.words import mix, slices, split_words, text_bytes, windows

#: A line in more than this share of a host's documents is boilerplate, if it is in more than LEAST_DOCUMENTS.
MOST_OF_HOST = 0.05
LEAST_DOCUMENTS = 5
#: A document that keeps a smaller share of its words is rejected.
LEAST_SHARE_LEFT = 0.3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_BYTES = np.arange(256)
_NEWLINE = _BYTES == 10
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CONTINUED = (_BYTES & 0xC0) == 0x80
_WORD_CHARS = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32]) & ~_CONTINUED
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, words_left long"


def _count(table: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(bounds[-1] - bounds[0] + 1, np.int64)
    np.cumsum(table[data[bounds[0]:bounds[-1]]], out=total[1:])
    return np.diff(total[bounds - bounds[0]])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal hashes of an owner together, where groups begin, and their sizes."""
    order = np.lexsort((hashes, owner))
    o, h = owner[order], hashes[order]
    begins = np.flatnonzero(np.r_[True, (o[1:] != o[:-1]) | (h[1:] != h[:-1])]) if len(o) else np.empty(0, np.int64)
    return order, begins, np.diff(np.r_[begins, len(o)])


def _find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the lines of each text that hold a word, in order."""
    for batch in slices(batches, 1 << 20):
        words, lines = split_words(batch.column("text"), lower=True), split_words(batch.column("text"), breaks=_NEWLINE)
        low, high = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
        full = high > low
        owner, low, high = lines.owner[full], low[full], high[full]
        place = (np.arange(len(words.hashes)) - np.repeat(low, high - low)).astype(np.uint64)
        keys = np.add.reduceat(mix(words.hashes + place * _STEP), low) if len(low) else np.empty(0, np.uint64)
        ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "text_key")), pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))],
                                         ["doc_id", "source", "text_key", "lines"])


def _cut(text: str, places: list[int]) -> str:
    """The text without the lines at these places, counted over lines that hold a word."""
    kept, place, cut = [], 0, set(places)
    for line in text.split("\n"):
        if line.strip(" \t\v\f\r"):
            place += 1
            if place - 1 in cut:
                continue
        kept.append(line)
    return "\n".join(kept)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1 << 20):
        texts, n = batch.column("text"), len(batch)
        data, bounds = text_bytes(texts)
        words, lines = split_words(texts), split_words(texts, breaks=_NEWLINE)
        owner = words.owner
        hashes, first = windows(words, 3)
        order, begins, sizes = _repeated(owner[first], hashes)
        again = first[order[np.repeat(sizes > 1, sizes)]]
        inside = np.zeros(len(owner), bool)
        for k in range(3):
            inside[again + k] = True

        low, high = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
        full = high > low
        line_owner = lines.owner[full]
        _, begins, sizes = _repeated(line_owner, lines.hashes[full])
        repeats = np.bincount(line_owner, minlength=n) - np.bincount(line_owner[_[begins]], minlength=n)

        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(_count(_WORD_CHARS, data, bounds)), pa.array(_count(_SYMBOLS, data, bounds)),
            pa.array(repeats, pa.int64()), pa.array(np.bincount(owner[inside], minlength=n), pa.int64()),
            pa.array(split_words(batch.column("cleaned")).counts, pa.int64())], [f.split()[0] for f in _SCHEMA.split(", ")])


def _with_cleaned(docs: DataFrame) -> DataFrame:
    """Add the column cleaned: the text without frequent lines."""
    docs = docs.withColumn("text_key", F.xxhash64(F.coalesce("source", F.lit("")), "text"))
    lines = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text", "text_key").mapInArrow(_find_lines, "doc_id long, source string, text_key long, lines array<long>")
    lines = lines.select("doc_id", "source", "text_key", F.posexplode("lines").alias("place", "line"))
    texts = lines.groupBy("source", "line", "text_key").agg(F.min("doc_id").alias("first"))
    frequent = texts.groupBy("source", "line").agg(F.count("*").alias("documents"), F.min("first").alias("first")).where(F.col("documents") > LEAST_DOCUMENTS)
    hosts = docs.select(F.coalesce("source", F.lit("")).alias("source"), "text_key").distinct().groupBy("source").agg(F.count("*").alias("of_host"))
    frequent = frequent.join(hosts, "source").where(F.col("documents") > MOST_OF_HOST * F.col("of_host"))
    lost = lines.join(frequent.select("source", "line", "first"), ["source", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("first")))
    lost = lost.groupBy(F.col("doc_id").alias("lost_id"), F.col("text_key").alias("lost_key")).agg(F.collect_list("place").alias("places"))

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        found = np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False))
        if not len(found):
            return texts
        changed = pa.array([_cut(t, p) for t, p in zip(texts.take(pa.array(found)).to_pylist(), places.take(pa.array(found)).to_pylist())], texts.type)
        return pc.replace_with_mask(texts, places.is_valid(), changed)

    same = (F.col("text_key") == F.col("lost_key")) & F.col("doc_id").eqNullSafe(F.col("lost_id"))
    return docs.join(lost, same, "left").withColumn("cleaned", cut("text", "places")).drop("text_key", "lost_id", "lost_key", "places")


@keeps_columns("doc_id", "source", "text")
def remove_frequent_lines(docs: DataFrame) -> DataFrame:
    """Cut lines that many documents of a source share from the texts of documents(doc_id, source, text, ...).

    Lines are compared in lower case with white space collapsed, within one source (null is a
    source of its own). Exact copies of a text count as one document, and the document with the
    smallest doc_id keeps a frequent line, so no text vanishes with its copies. All rows and
    columns stay.
    """
    return _with_cleaned(docs).select(*(F.col("cleaned").alias("text") if c == "text" else c for c in docs.columns))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measure documents(doc_id, source, text) and decide which to keep.

    Returns, per row, doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, words_left (in the text that remove_frequent_lines returns) and kept. Null and
    blank texts have no words and fail.
    """
    measured = _with_cleaned(docs.select("doc_id", "source", "text")).select("doc_id", "text", "cleaned").mapInArrow(_measure, _SCHEMA)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        "words_left", (~failed & (F.col("words_left") >= LEAST_SHARE_LEFT * F.col("n_words"))).alias("kept"))
