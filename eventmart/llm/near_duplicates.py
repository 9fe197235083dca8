"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Its sketch holds, for each of
REGISTERS hash functions, the smallest hash of the set on an exponential scale, rounded down
to a power of BASE and cut to 16 bits. Sketches of parts merge by maximum, and two registers
agree about as often as the sets overlap.

Documents with equal sets form one class, and only classes are compared. Bands of registers
gather classes into clusters, the joint likelihood of larger, smaller and equal registers
picks pairs inside a cluster, and the full sets confirm each link. Clusters of any size are
compared in pairs of blocks, so no task holds a whole one, and each comparison returns only
the links that join parts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.columns import keeps_columns
from eventmart.llm.components import connected_components
from eventmart.llm.words import mix, slices, split_words, windows
from eventmart.sources.workspace import cut_lineage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE = 1.001, 20.0
#: Pairs whose estimate is four standard errors below the limit are not read in full.
LEAST_ESTIMATE = SIMILAR_PERCENT / 100 - 4 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Shingles in one block of a cluster; two blocks are in memory at a time.
BLOCK_SHINGLES = 1_000_000

_MULTIPLIERS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, end to end; and where each text begins.

    A text with fewer than SHINGLE_WORDS words has one shingle, one without words has none.
    """
    words = split_words(texts, lower=True)
    hashes, first = windows(words, SHINGLE_WORDS)
    owner = words.owner[first] if len(first) else np.empty(0, np.int64)
    for i in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS)):
        own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        whole = np.uint64(len(own))
        for h in own:
            whole = mix(np.array([whole ^ h]))[0]
        hashes, owner = np.append(hashes, whole), np.append(owner, i)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets laid end to end, a row of uint16 for each."""
    out = np.empty((len(begins), REGISTERS), np.uint16)
    for i in range(REGISTERS):
        lowest = np.minimum.reduceat((hashes * _MULTIPLIERS[2 * i] + _MULTIPLIERS[2 * i + 1]) >> np.uint64(11), begins)
        exponential = -np.log1p(-(lowest + 0.5) / 2.0**53) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1 << 20):
        hashes, bounds = shingle_sets(batch.column("text"))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        rows, keys = np.full(len(batch), None, object), np.full(len(batch), None, object)
        if len(full):
            begins = bounds[:-1][full]
            rows[full] = [r.tobytes() for r in registers(hashes, begins)]
            pair = np.stack([np.add.reduceat(hashes, begins), np.add.reduceat(mix(hashes), begins)], axis=1)
            keys[full] = [p.tobytes() for p in pair]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_key", "registers"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = mix(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
        keys = np.broadcast_to(salt, rows.shape[:2])
        for k in range(BAND_REGISTERS):
            keys = mix(keys + rows[:, :, k])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), BANDS)), pa.array(keys.ravel().view(np.int64))], ["node", "band"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["node", "cluster", "blocks", "registers"]
    for batch in slices(batches):
        hashes, bounds = shingle_sets(batch.column("text"))
        sets = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sets, pa.binary())], [*names, "shingles"])


def estimate(equal: np.ndarray, larger: np.ndarray, n: int, others: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of a set of n elements and others, by how many registers
    are equal and how many of its registers are larger than theirs."""
    u, v = n / (n + others), others / (n + others)
    smaller = REGISTERS - equal - larger
    b = larger * v**2 + smaller * u**2 + equal * (u**2 + v**2)
    a, c = u * v * REGISTERS, u * v * equal
    return (b - np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / (2 * a)


def _links(table: pa.Table) -> pa.Table:
    """Links that join the parts of one pair of blocks (or of one block with itself)."""
    table = table.sort_by("node")
    nodes, side = table.column("node").to_numpy(), table.column("side").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    rows = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    part, found = np.arange(len(nodes)), []
    for i in range(len(nodes) - 1):
        rest = slice(i + 1, None)
        near = (100 * np.minimum(sizes[rest], sizes[i]) >= SIMILAR_PERCENT * np.maximum(sizes[rest], sizes[i])) & (part[rest] != part[i])
        if side[i] >= 0:
            near &= side[rest] != side[i]
        near = np.flatnonzero(near) + i + 1
        equal = (rows[near] == rows[i]).sum(1)
        near, equal = near[equal >= REGISTERS // 2], equal[equal >= REGISTERS // 2]
        likely = estimate(equal, (rows[near] < rows[i]).sum(1), sizes[i], sizes[near])
        order = np.argsort(-likely, kind="stable")
        for j in near[order[likely[order] >= LEAST_ESTIMATE]]:
            if part[i] == part[j]:
                continue
            both = np.concatenate([sets[i], sets[j]])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[j] - common):
                part[part == part[j]] = part[i]
                found.append((nodes[i], nodes[j]))
    found = np.array(found, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents(doc_id, text) whose shingle sets have a similarity of 0.75 or more.

    Returns, for each row, doc_id, n_shingles, component_id (the smallest doc_id that it reaches
    over links, itself included) and kept (doc_id = component_id). Null or blank texts are linked
    with nothing and kept. Repeated rows are copies of each other; a null doc_id takes part in
    links but is never a component_id unless it stands alone. Other columns are ignored.
    """
    return _grouped(docs).drop("text_key")


@keeps_columns("doc_id", "text")
def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that near_duplicates keeps, with all their columns; of repeated rows, one.

    A text without words stays.
    """
    keys = {"__id": F.col("doc_id"), "__key": F.xxhash64("text")}
    kept = _grouped(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.withColumns(keys).join(kept, F.col("__id").eqNullSafe(F.col("id")) & (F.col("__key") == F.col("key")), "left_semi")
    return rows.dropDuplicates(["__id", "__key"]).select(*docs.columns)


def _grouped(docs: DataFrame) -> DataFrame:
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = cut_lineage(docs.mapInArrow(_sketch, "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(first, F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    classes = cut_lineage(classes.select(F.monotonically_increasing_id().alias("node"), "set_key", "first.doc_id", "first.text_key", "n_shingles", "registers"))

    bands = classes.select("node", "registers").mapInArrow(_bands, "node long, band long")
    leaders = bands.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    clusters = connected_components(bands.join(leaders, "band").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    members = cut_lineage(clusters.withColumnRenamed("component", "cluster").join(classes, "node"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").select("node", "cluster", "blocks", "registers", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))

    texts = docs.join(members, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")))
    sets = texts.select("text", "node", "cluster", "blocks", "registers").mapInArrow(_sets, "node long, cluster long, blocks int, registers binary, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = sets.dropDuplicates(["node"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("node", "cluster", "registers", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"))
    links = pairs.groupBy("cluster", "low", "high").applyInArrow(_links, "a long, b long")

    parts = classes.join(connected_components(links), "node", "left").select("set_key", "doc_id", F.coalesce("component", "node").alias("component"))
    labels = parts.join(parts.groupBy("component").agg(F.min("doc_id").alias("lowest")), "component").select("set_key", "lowest")
    component = F.coalesce("lowest", "doc_id")
    return sketches.select("doc_id", "text_key", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
