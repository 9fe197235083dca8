"""Group words of a vocabulary that differ by one letter.

For every position and letter, a bitset over the vocabulary says which words have that letter there.
A word is compared with all words of a block at once: going through its letters, one set holds the
words that agree so far, and others those that have had one error, an exchanged letter at
the same position or a letter too many or too few at the positions next to it.

Two words with one error agree in their first or their last half, so only words that share a half
are put in one block. A half that very many words share is spread over several blocks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import slices
from eventmart.sources.workspace import cut_lineage

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word is a variant of another that occurs this many times as often.
TIMES = 10
#: Letters of the words in one block.
BLOCK_LETTERS = 16_384


def _count_words(drop_every: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words of texts and how often they occur, added up within each slice."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{least},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(letters.findall((text or "").encode().lower().decode())).items():  # bytes.lower changes A-Z alone
                    if drop_every and (h := zlib.crc32(word.encode(), start)) % drop_every == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                    counts[word] += n
            kept = [(w, n) for w, n in counts.items() if len(w) >= least]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])
    return run


def vocabulary(docs: DataFrame, drop_every: int = 0, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of documents(doc_id, text) and their number of occurrences: (word, n).

    A word is a whole run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. drop_every adds
    typing errors for trials: where it divides the checksum of `<doc_id>:<word>`, the word loses the
    letter at that checksum modulo its length. Null texts have no words; repeated rows count again.
    """
    found = docs.select("doc_id", "text").mapInArrow(_count_words(drop_every, least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _compare(block: pa.Table) -> pa.Table:
    """Near words of the words of a block, whose lengths are `short` and one more.

    Only words with the same key are compared, and where side is 0 or 1, only with the other side. A
    word that is here for its last half leaves out those that share its first half, too, as
    another block compares these. Returns for each word with near ones their number and the most frequent.
    """
    block = block.sort_by([("n", "descending"), ("word", "ascending")])  # the first near word is then the most frequent
    short, words, rows = block.column("short")[0].as_py(), block.column("word").to_pylist(), len(block)
    letters = np.frombuffer("".join(w.ljust(short + 2, "\0") for w in words).encode("utf-32-le"), np.uint32)
    kinds, letters = np.unique(letters, return_inverse=True)  # 0 stands after the end
    letters = letters.reshape(rows, short + 2)

    def bitsets(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(flags), -(-rows // 64) * 64), bool)
        padded[:, :rows] = flags
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    has = [bitsets((letters[:, p] == np.arange(len(kinds))[:, None]) & (letters[:, p] > 0)) for p in range(short + 2)]
    keys, key = np.unique(block.column("key").to_numpy(), return_inverse=True)
    side, back, long = (block.column(c).to_numpy() for c in ("side", "back", "long"))
    others = bitsets(np.stack([side == 1, side == 0, side < 0]))
    compared = bitsets(key == np.arange(len(keys))[:, None])[key] & others[side]
    shorter, longer = bitsets(np.stack([~long, long]))
    near = np.empty_like(compared)

    own = np.flatnonzero(~long)
    equal, first_half = compared[own], compared[own]
    exchanged, added = np.zeros_like(equal), np.zeros_like(equal)
    for p in range(short):
        first_half = equal if p == short // 2 else first_half
        letter = letters[own, p]
        here = has[p][letter]
        exchanged = (exchanged & here) | (equal & ~here)
        added = (added | equal) & has[p + 1][letter]
        equal = equal & here
    near[own] = ((exchanged & shorter) | ((added | equal) & longer)) & ~np.where(back[own, None], first_half, np.uint64(0))

    own = np.flatnonzero(long)
    equal, first_half = compared[own], compared[own]
    missing = equal
    for p in range(1, short + 1):
        equal = equal & has[p - 1][letters[own, p - 1]]
        first_half = equal if p == short // 2 else first_half
        missing = (missing & has[p - 1][letters[own, p]]) | equal
    near[own] = missing & shorter & ~np.where(back[own, None], first_half, np.uint64(0))

    found = np.flatnonzero(near.any(axis=1))
    best = np.unpackbits(near[found].view(np.uint8), axis=1, bitorder="little").argmax(axis=1)
    return pa.table({
        "word": block.column("word").take(pa.array(found)), "n_near": np.bitwise_count(near[found]).sum(axis=1).astype(np.int64),
        "form": block.column("word").take(pa.array(best)), "form_n": block.column("n").take(pa.array(best))})


def near_words(words: DataFrame) -> DataFrame:
    """Words of words(word, n) that have others one inserted, deleted or replaced letter away.

    Returns word, n_near, and the most frequent near word as form and form_n (ties: the first by code points).
    """
    size = F.length("word")
    keyed = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("short"), size.alias("size")).where("short > 0")
    keyed = keyed.withColumn("back", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("short") / 2).cast("int")
    half = F.when(F.col("back"), F.right("word", half)).otherwise(F.left("word", half))
    keyed = keyed.select("word", "n", "short", "back", (F.col("size") > F.col("short")).alias("long"), F.xxhash64("short", "back", half).alias("key"))

    sizes = keyed.groupBy("short", "key").agg(F.sum("short").alias("letters"))
    # One row for each word length. Sent to all tasks, as a shuffle by length would put all words of a length in one.
    blocks = sizes.groupBy("short").agg(F.ceil(F.sum("letters") / BLOCK_LETTERS).alias("blocks"))
    large = sizes.where(F.col("letters") > BLOCK_LETTERS).select("key", F.ceil(F.col("letters") / BLOCK_LETTERS).alias("pieces"))
    placed = keyed.join(F.broadcast(blocks), "short").join(large, "key", "left").fillna(1, ["pieces"])
    placed = placed.withColumn("own", F.pmod(F.xxhash64("word"), "pieces")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    side = F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1)
    placed = placed.select(
        "word", "n", "short", "back", "long", "key", side.alias("side"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("pieces") == 1, F.pmod("key", "blocks")).otherwise(F.col("key")).alias("block"))
    found = placed.groupBy("short", "block", "low", "high").applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Lead each word of words(word, n) to the frequent word that it is a variant of.

    Returns word, form, root, n, n_near and form_n. form is the most frequent word one letter
    away, if it occurs `times` times as often, else null, and form_n its number; root follows the
    forms to the last, and is the word itself if it has none. Words have to be distinct and not null.
    """
    words = cut_lineage(words.select("word", "n"))
    is_form = F.col("form_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"))
    found = cut_lineage(found)
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each step doubles the forms that are followed; counts grow along them, so there are few
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
