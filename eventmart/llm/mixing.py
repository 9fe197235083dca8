"""Mix documents so that groups of them contribute given numbers of words.

Entropy balancing: of all rates at which documents could be taken, those that meet the word targets
and stay closest to taking each document once are exponentials of one tilt for each group. The
tilts solve a convex problem, by Newton steps over tables of group totals. With one grouping, say by
source, every source ends up with one rate; with several (source and language), rates are products.
Rates are then rounded into whole copies, such that rounding errors cancel within small pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventmart.llm.columns import keeps_columns
from eventmart.llm.ordering import with_position
from eventmart.llm.words import _SPACES, slices, text_bytes
from eventmart.sources.workspace import cut_lineage

#: Copies of a document at most.
MOST_COPIES = 2
#: Documents that are rounded together.
PIECE_DOCUMENTS = 2_000
#: Newton steps end when every total is this close to its target, as a share of the group's words.
CLOSE, MOST_STEPS = 1e-6, 200


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of runs of characters other than space, tab and line breaks (null: 0)."""
    counts = []
    for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        data, bounds = text_bytes(part.column("text"))
        first, last = int(bounds[0]), int(bounds[-1])
        space = _SPACES[data[first:last]]
        begins = ~space
        begins[1:] &= space[:-1]
        inner = bounds[:-1][np.diff(bounds) > 0] - first
        begins[inner] = ~space[inner]
        total = np.r_[0, np.cumsum(begins)]
        counts.append(np.diff(total[bounds - first]))
    return pa.array(np.concatenate([np.empty(0, np.int64), *counts]).astype(np.int64))


def sized(docs: DataFrame) -> DataFrame:
    """docs with its texts replaced by their number of words, as size; stored, as several steps read it."""
    return cut_lineage(docs.withColumn("size", count_words("text")).drop("text"))


def shared_targets(sizes: DataFrame, by: str, weights: Sequence[float], share: float, most: float = MOST_COPIES) -> DataFrame:
    """Word targets for groups: sizes(by, size) with a column target.

    The groups, in the order of their names with null last, have the weights in turn and
    share `share` times the words of all. No target exceeds `most` times the group's size; what
    is left over goes to the others by weight. Where all are at that limit, so they stay.
    """
    turn = F.pmod(F.col("__turn") - 1, F.lit(len(weights))).cast("int")
    weighed = with_position(sizes, F.asc_nulls_last(by), name="__turn").withColumn("__weight", F.array(*map(F.lit, map(float, weights)))[turn])
    limit = most * F.col("size")
    budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:  # words for each unit of weight; it only rises as groups reach their limit
        full = limit < F.lit(level) * F.col("__weight")
        used, free = weighed.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("__weight")))).first()
        before, level = level, max(level, (budget - (used or 0)) / free) if free else level
    return weighed.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("__weight"))).drop("__turn", "__weight")


def balanced_rates(cells: DataFrame, by: Sequence[str], most: float = MOST_COPIES) -> DataFrame:
    """Add to cells(size, *by, target_<column> for each of by) the rate at which to take their words.

    Newton steps on the dual: each moves the tilt of a group by its missing words over
    the slope of its total, by at most 1. Groups of different columns take turns. Targets that contradict
    each other or the limit are met as far as the steps get.
    """
    cells = cells.withColumns({f"__tilt_{c}": F.lit(0.0) for c in by})
    tilted = F.exp(reduce(lambda a, b: a + b, (F.col(f"__tilt_{c}") for c in by)))
    words = F.col("size") * F.least(tilted, F.lit(float(most)))
    gap = F.lit(0.0)
    for column in by:
        group = Window.partitionBy(column)
        gap = F.greatest(gap, F.abs(F.sum(words).over(group) - F.col(f"target_{column}")) / F.greatest(F.sum("size").over(group), F.lit(1)))
    for _ in range(MOST_STEPS):
        if (cells.select(gap.alias("gap")).agg(F.max("gap")).first()[0] or 0) <= CLOSE:
            break
        for column in by:
            group = Window.partitionBy(column)
            missing, slope = F.col(f"target_{column}") - F.sum(words).over(group), F.sum(F.col("size") * tilted).over(group)
            step = F.when(slope > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), missing / slope))).otherwise(0.0)
            cells = cells.withColumn(f"__tilt_{column}", F.col(f"__tilt_{column}") + step)
        cells = cut_lineage(cells)
    return cells.withColumn("rate", F.least(tilted, F.lit(float(most)))).drop(*(f"__tilt_{c}" for c in by))


def _round(piece: pa.Table) -> pa.Table:
    """Copies of the documents of a piece, from the longest to the shortest.

    Each gets its rate rounded up or down, whichever keeps the words taken so far closer to the words
    due; the first error is random. Then single documents are rounded the other way for as long as
    that brings the total closer.
    """
    size, rate, deal = (piece.column(c).to_numpy() for c in ("size", "rate", "deal"))
    order = np.lexsort((piece.column("doc_id").fill_null(-1).to_numpy(), deal, -size))
    low = np.floor(rate + 1e-9).astype(np.int64)
    free = (rate - low > 1e-9) & (size > 0)
    copies = np.where(size > 0, low, 0)
    start = due = (np.bitwise_xor.reduce(deal) / 2.0**64) * size.max()
    for i in order[free[order]].tolist():
        due += (rate[i] - low[i]) * size[i]
        if due >= size[i] / 2:
            copies[i] += 1
            due -= size[i]
    due -= start
    while free.any():
        change = np.where(copies > low, -size, size)
        best = np.argmin(np.where(free, np.abs(due - change), np.inf))
        if abs(due - change[best]) >= abs(due) - 1e-6:
            break
        copies[best] += np.sign(change[best])
        due -= change[best]
    return piece.drop_columns(["deal", "rate"]).append_column("copies", pa.array(copies))


def copies_for_targets(docs: DataFrame, targets: dict[str, DataFrame], most: float = MOST_COPIES) -> DataFrame:
    """How often to take each of docs(doc_id, size, and the columns that targets names).

    targets[column] has a row (column, target) for each value of that column, null included: the words
    that its documents shall have in the mix. Returns doc_id, size, those columns and copies. A
    document without words is not taken, nor is one whose value has no target. Repeated rows
    count each for itself.
    """
    by = list(targets)
    docs = docs.select("doc_id", "size", *by)
    cells = docs.groupBy(*by).agg(F.sum("size").alias("size"), F.count("*").alias("__documents"))
    for column, wanted in targets.items():
        wanted = wanted.select(F.col(column).alias("__value"), F.col("target").cast("double").alias(f"target_{column}"))
        cells = cells.join(wanted, F.col(column).eqNullSafe(F.col("__value")), "left").drop("__value").fillna(0.0, [f"target_{column}"])
    cells = balanced_rates(cut_lineage(cells), by, most)
    pieces = F.ceil(F.col("__documents") / PIECE_DOCUMENTS)
    cells = cells.select(*(F.col(c).alias(f"__{c}") for c in by), "rate", pieces.alias("__pieces"), F.monotonically_increasing_id().alias("__cell"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by))
    deal = F.xxhash64("doc_id", "size")
    rated = docs.join(cut_lineage(cells), same).select(*docs.columns, "rate", deal.alias("deal"), "__cell", F.pmod(deal, "__pieces").alias("__piece"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return rated.groupBy("__cell", "__piece").applyInArrow(lambda t: _round(t.drop_columns(["__cell", "__piece"])), f"{kinds}, copies long")


@keeps_columns("doc_id")
def repeat_documents(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of docs as often as copies(doc_id, copies) says, with all their columns."""
    wanted = copies.where("copies > 0").select(F.col("doc_id").alias("__taken"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("__copy"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["__taken"])).select(*(docs[c] for c in docs.columns))
