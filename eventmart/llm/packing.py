"""Pack documents into token sequences so that similar documents share a sequence.

The hashed letter pairs of a document are projected to a few dimensions. The place of that point on a
Hilbert curve is the sort key, so neighbours on the curve are neighbours in space. Each range of
the curve is tokenised and cut into full sequences in one pass; what is left at the end of a
range becomes sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventmart.llm.words import byte_values, mix, slices, text_bytes

SEQUENCE_TOKENS = 1024
END = 0
DIMENSIONS, BITS = 4, 8
#: How byte-level tokenizers cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space with this many characters is long.
LONG_RUN = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")
_SCHEMA = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of points, whose coordinates have `bits` bits."""
    x, dims = points.astype(np.int64).T.copy(), points.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(dims):
            turn = (x[i] & bit) != 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turn, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


@lru_cache(maxsize=1)
def _pair_signs() -> list[np.ndarray]:
    """For each pair of bytes a random sign in each dimension, two dimensions to an integer."""
    pairs = np.arange(1 << 16, dtype=np.uint64)
    hashes = mix(byte_values(True)[pairs >> np.uint64(8)] + mix(byte_values(True)[pairs & np.uint64(255)]))
    signs = [((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1 for d in range(DIMENSIONS)]
    return [low + (high << 32) for low, high in zip(signs[::2], signs[1::2])]


def curve_keys(texts: pa.Array) -> pa.Array:
    """Hilbert key of each text: every pair of neighbouring letters adds its signs to the point."""
    data, bounds = text_bytes(texts)
    first, sizes = int(bounds[0]), np.diff(bounds)
    part = data[first:int(bounds[-1])].astype(np.uint16)
    total, ends = np.zeros(max(1, len(part)), np.int64), np.maximum(bounds - first - 1, 0)
    points = np.empty((len(texts), DIMENSIONS))
    for k, signs in enumerate(_pair_signs()):
        np.cumsum(signs[part[:-1] << 8 | part[1:]], out=total[1:])
        begin = np.minimum(bounds[:-1] - first, ends[1:])
        sums = total[ends[1:]] - total[begin]
        low = sums.astype(np.int32).astype(np.int64)
        points[:, 2 * k], points[:, 2 * k + 1] = low, (sums - low) >> 32
    points /= np.maximum(sizes, 1)[:, None]
    return pa.array(hilbert_index(((np.tanh(4 * points) + 1) / 2 * ((1 << BITS) - 1)).round(), BITS))


def text_encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """Ids of a text by a byte-level vocabulary; strings of special tokens are ordinary text.

    ranks_file lists tokens and ranks. Its reader fails on very long runs of white space, so texts with
    such a run are read by the slower library of the .json file that stands beside it.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @lru_cache(maxsize=1)
    def slow():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(text: str) -> list[int]:
        if len(text) > LONG_RUN and _LONG_SPACE.search(text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast(text)
    return encode


def _packer(ranks_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = text_encoder(ranks_file), TaskContext.get().partitionId() << 33
        ids, rows = np.empty(0, np.uint32), np.empty((4, 0), np.int64)  # an open sequence; document, start, place and tokens of its pieces
        missing = np.iinfo(np.int64).min

        def cut(sizes: np.ndarray) -> pa.RecordBatch:
            """Pieces of the first sequences, which have these sizes."""
            edges = np.r_[0, np.cumsum(sizes)]
            at = np.unique(np.r_[rows[2][rows[2] < edges[-1]], edges])
            begin, end = at[:-1], at[1:]
            doc, seq = np.searchsorted(rows[2], begin, "right") - 1, np.searchsorted(edges, begin, "right") - 1
            tokens = pa.ListArray.from_arrays(at.astype(np.int32), pa.array(ids[:edges[-1]].view(np.int32)))
            names = rows[0][doc]
            return pa.RecordBatch.from_arrays(
                [pa.array(names, mask=names == missing), *map(pa.array, (rows[1][doc] + begin - rows[2][doc], end - begin)), tokens, *map(pa.array, (rows[3][doc], sequence + seq, begin - edges[seq]))],
                [f.split()[0] for f in _SCHEMA.split(", ")])

        for batch in slices(batches):
            parts = [array("I", [*encode(text or ""), END]) for text in batch.column("text").to_pylist()]
            begins = np.r_[0, np.cumsum([len(p) for p in parts])]
            doc_ids = batch.column("doc_id").fill_null(missing).to_numpy()
            rows = np.concatenate([rows, [doc_ids, np.zeros_like(doc_ids), begins[:-1] + len(ids), np.diff(begins)]], axis=1)
            ids = np.concatenate([ids, *(np.frombuffer(p, np.uint32) for p in parts)])
            full = len(ids) // SEQUENCE_TOKENS
            if full:
                yield cut(np.full(full, SEQUENCE_TOKENS))
                used, sequence = full * SEQUENCE_TOKENS, sequence + full
                first = np.searchsorted(rows[2], used, "right") - 1
                rows = rows[:, first:]
                rows[2] -= used
                rows[1, 0], rows[2, 0] = rows[1, 0] - rows[2, 0], 0
                ids = ids[used:].copy()
                rows = rows if len(ids) else rows[:, :0]
        if len(ids):
            yield cut(np.array([1 << k for k in range(SEQUENCE_TOKENS.bit_length(), -1, -1) if len(ids) >> k & 1]))
    return run


def pack_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Pack documents(doc_id, text) into sequences of at most SEQUENCE_TOKENS tokens.

    ranks_file: a byte-level vocabulary as base64 tokens and ranks, readable by every task.
    Returns a row per piece: doc_id, start (the document's ids before it), length, ids, doc_tokens
    (END included), sequence_id, and offset in the sequence. A null or empty text is
    END alone. Repeated rows are packed again. Documents on the same point of the curve are dealt
    out by a hash of doc_id, so a large group of copies spreads over tasks.
    """
    @F.arrow_udf(LongType())
    def curve(texts: pa.Array) -> pa.Array:
        parts = [curve_keys(b.column("text")) for b in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.int64())

    keyed = docs.select("doc_id", "text", curve("text").alias("curve"), F.xxhash64("doc_id").alias("deal"))
    order = ["curve", "deal", "doc_id", "text"]
    ranged = keyed.repartitionByRange("curve", "deal").sortWithinPartitions(*order)
    return ranged.select("doc_id", "text").mapInArrow(_packer(ranks_file), _SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by ids_crc32, the checksum of their little-endian 32-bit numbers."""
    @F.arrow_udf(LongType())
    def checksum(ids: pa.Array) -> pa.Array:
        numbers, bounds = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
        return pa.array([zlib.crc32(numbers[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())

    return pieces.select(*(checksum("ids").alias("ids_crc32") if c == "ids" else c for c in pieces.columns))
