"""Language of a text: known words first, then ever shorter letter groups of unknown words.

The model is fitted on about MOST_PER_LANGUAGE documents of each language at most, chosen by a hash
of their id, so rare languages are learnt from a corpus of any size; every text is read whole when
languages are predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.words import Words, hash_spans, slices, split_words

MOST_PER_LANGUAGE = 5_000
#: Characters in the letter groups that stand in for an unknown word, in the order they are tried.
GROUPS = (6, 5, 4, 3, 2, 1)
LEAST_COUNT = 2
UNKNOWN = "und"
_NO_LETTER = ~np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.large_string())), breaks=_NO_LETTER)


def _groups(words: Words, chosen: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all groups of `size` characters in the chosen words, and the word that each is from."""
    if not len(chosen):
        return np.empty(0, np.int64), chosen
    first, last = words.starts[chosen[0]], words.ends[chosen[-1]]
    letters = np.r_[np.flatnonzero((words.data[first:last] & 0xC0) != 0x80) + first, last]
    begin = np.searchsorted(letters, words.starts[chosen])
    count = np.maximum(np.searchsorted(letters, words.ends[chosen]) - begin - size + 1, 0)
    at = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
    return hash_spans(words.data, letters[at], letters[at + size]).view(np.int64), np.repeat(chosen, count)


@dataclass
class Frequencies:
    """Log frequencies by language of some words or letter groups, without an entry for those a language lacks.

    Entries edges[i]:edges[i + 1] belong to keys[i]; `gains` is how much more frequent the key is there
    than one that the language lacks, whose log frequency is in `floors`.
    """

    keys: np.ndarray
    edges: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, language: np.ndarray, n: np.ndarray, languages: int) -> Frequencies:
        order = np.argsort(key, kind="stable")
        keys, edges = np.unique(key[order], return_index=True)
        total = np.bincount(language, n, languages) + len(keys) / 2
        return cls(keys, np.r_[edges, len(key)], language[order].astype(np.int32), np.log1p(2 * n[order]).astype(np.float32), np.log(0.5 / np.maximum(total, 0.5)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are known, and their places."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        found = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        return found, at[found]

    def add_to(self, scores: np.ndarray, at: np.ndarray, text: np.ndarray, weight: np.ndarray) -> None:
        """Add the weighted log frequencies of the keys at `at` to the scores of their texts."""
        n = scores.shape[1]
        scores += np.bincount(text, weight, len(scores))[:, None] * self.floors
        count = self.edges[at + 1] - self.edges[at]
        entry = np.arange(count.sum()) + np.repeat(self.edges[at] - np.cumsum(count) + count, count)
        cell = np.repeat(text, count) * n + self.languages[entry]
        scores += np.bincount(cell, self.gains[entry] * np.repeat(weight, count), scores.size).reshape(scores.shape)


@dataclass
class LanguageModel:
    """Frequencies of words (size 0) and of each size of letter groups."""

    languages: list[str]
    tables: dict[int, Frequencies]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        words, scores = _words(texts), np.zeros((len(texts), len(self.languages)))
        text, left = words.owner, np.arange(len(words.hashes))
        for size in (0, *GROUPS):
            keys, owner = _groups(words, left, size) if size else (words.hashes.view(np.int64), left)
            found, at = self.tables[size].find(keys)
            owner = owner[found]
            counts = np.bincount(owner, minlength=len(text))
            self.tables[size].add_to(scores, at, text[owner], 1 / counts[owner])
            left = left[counts[left] == 0]
        lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        chance = np.exp(scores - scores.max(1, keepdims=True))
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(scores.argmax(1), lettered)]
        return names, np.where(lettered, chance.max(1) / chance.sum(1), 0.0)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from documents(doc_id, text, lang). Rows without a text or lang are passed over."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    shares = known.groupBy("lang").agg((F.lit(MOST_PER_LANGUAGE) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(1 << 40)
    known = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("doc_id", "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs = pc.dictionary_encode(batch.column("lang"))
            words = _words(batch.column("text"))
            code = langs.indices.to_numpy()[words.owner]
            for size in (0, *GROUPS):
                keys, owner = _groups(words, np.arange(len(code)), size) if size else (words.hashes.view(np.int64), np.arange(len(code)))
                order = np.lexsort((code[owner], keys))
                keys, lang = keys[order], code[owner][order]
                new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (lang[1:] != lang[:-1])]) if len(keys) else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(new), size, np.int32)), pa.array(keys[new]), langs.dictionary.take(pa.array(lang[new])),
                                                  pa.array(np.diff(np.r_[new, len(keys)]))], ["size", "key", "lang", "n"])

    counts = known.mapInArrow(count, "size int, key long, lang string, n long").groupBy("size", "key", "lang").agg(F.sum("n").alias("n"))
    table = counts.where(F.col("n") >= LEAST_COUNT).toArrow()
    languages = sorted(pc.unique(table.column("lang")).to_pylist())
    size, key, n = (table.column(c).to_numpy() for c in ("size", "key", "n"))
    code = pc.index_in(table.column("lang"), pa.array(languages, pa.string())).to_numpy()
    tables = {s: Frequencies.of(key[size == s], code[size == s], n[size == s], len(languages)) for s in (0, *GROUPS)}
    return LanguageModel(languages, tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of documents(doc_id, text): doc_id, lang_pred and score, its probability.

    A text that is null or has no letter gets UNKNOWN and 0, as does every text if the model knows no language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            names, score = model.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
