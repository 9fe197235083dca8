"""Drawing, mixing and grouping by spelling, against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import decontaminate, line_rules, mixing, near_duplicates, ordering, pii, quality, resampling, spelling


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return words, [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.fixture
def mixed_texts(odd_texts):
    rng = random.Random(11)
    words = ["Été", "naïve", "data", "spark", "x" * 300, "42", "don't", "a", "日本", *(f"w{k}" for k in range(400))]
    return [*odd_texts, *(rng.choice([" ", ", ", "\n\n"]).join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(150)), None, "", "a-b--c"]


def test_importance_scores_match_plain_python(spark, documents, mixed_texts):
    target = ["data spark w1 w2 w3", None, "w1 w2 DATA"]
    found = {r.doc_id: r for r in resampling.score_documents(documents(mixed_texts), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    corpus, wanted = (Counter(b for t in ts for b in features(t)[1]) for ts in (mixed_texts, target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows = []
    for i, text in enumerate(mixed_texts):
        words, buckets = features(text)
        weight, h = sum(gain[b] for b in buckets), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(words), score))
        assert (found[i].n_words, found[i].n_features, found[i].weight, found[i].score) == (len(words), len(buckets), weight, score)
    able = sorted((-score, i) for i, n, score in rows if n >= 20)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[:5 * len(able) // 100])}
    assert ranks and {i: r.rank for i, r in found.items() if r.rank} == ranks


def test_resampling_keeps_columns_and_takes_empty_tables(spark, documents, mixed_texts):
    docs = documents(mixed_texts).withColumnsRenamed({"lang": "rank", "source": "weight"})
    target = spark.createDataFrame([("w1 w2",)], "text string")
    drawn = resampling.resample(docs.unionByName(docs.where("doc_id < 50")), target, percent=50)
    assert drawn.columns == docs.columns and drawn.count() > 50
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert {r.weight == 0 for r in resampling.score_documents(documents([None, ""]), target.limit(0)).collect()} == {True}


def test_operators_accept_any_other_column(spark, documents, odd_texts):
    names = ["id", "key", "spans", "places", "text_key", "kept", "lost_id", "rank", "weight", "copies", "cleaned", "first", "Node"]
    docs = documents([*odd_texts, "call +49 30 1234567 now or mail a@b.org"]).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    target = docs.select("doc_id", "text").withColumnRenamed("doc_id", "item_id")
    model = quality.fit_on_ratings(docs, docs.select("doc_id", (F.col("doc_id") % 3).cast("int").alias("grade")))
    for run in (near_duplicates.remove_near_duplicates, line_rules.remove_frequent_lines, pii.redact, lambda d: decontaminate.remove_contaminated(d, target.limit(0)),
                lambda d: resampling.resample(d, target), lambda d: mixing.repeat_documents(d, d.select("doc_id", F.lit(1).alias("copies"))), lambda d: quality.keep_good(d, model)):
        for table in (docs, docs.limit(0)):
            found = run(table)
            assert found.columns == docs.columns
            assert all(r[n] == f"{n}{r.doc_id}" for r in found.collect() for n in names)


def test_checksums_of_appended_words():
    words = [b"a", b"spark", b"x" * 5000, "é".encode(), b"0" * 64]
    a, b = [w for w in words for _ in words], words * len(words)
    sums = resampling.append_words(*(np.array([zlib.crc32(w) for w in part], np.uint32) for part in (a, b)), np.array([len(w) for w in b]))
    assert sums.tolist() == [zlib.crc32(x + b" " + y) for x, y in zip(a, b)]


def test_positions_number_all_rows(spark):
    rows = [(k * 7919 % 1000, k) for k in range(3000)]
    found = ordering.with_position(spark.createDataFrame(rows, "a long, b long"), F.desc("a"), F.asc("b")).collect()
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r.position)] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r.position for r in found) == list(range(1, 3001))


def test_mix_meets_targets_by_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_DOCUMENTS", 300)
    rng = random.Random(12)
    rows = [(k, rng.choice("aaaaaaaabbbcd") if k % 9 else None, " ".join(["w"] * rng.choice([1, 5, 20, 80, 400]))) for k in range(4000)]
    rows += [(5000, "empty", None), (5001, "empty", " \n"), (5002, "one", "a\x0bb\xa0c d")]
    docs = mixing.sized(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    size = {r.doc_id: r.size for r in docs.collect()}
    assert size == {k: len(re.findall("[^ \t-\r]+", t or "")) for k, _, t in rows}
    total = Counter()
    for k, source, _ in rows:
        total[source] += size[k]
    names = sorted((s for s in total if s is not None)) + [None]
    weight, capped = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:
        level = (1.5 * sum(total.values()) - sum(2 * total[s] for s in capped)) / sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and level * weight[s] > 2 * total[s]}
        if not over:
            break
        capped |= over
    expected = {s: 2 * total[s] if s in capped else level * weight[s] for s in names}
    sizes = docs.groupBy("source").sum("size").withColumnRenamed("sum(size)", "size")
    targets = mixing.shared_targets(sizes, "source", (5, 2, 1), 1.5)
    assert {r.source: r.target for r in targets.collect()} == pytest.approx(expected)
    copies = mixing.copies_for_targets(docs, {"source": targets})
    first, taken = {r.doc_id: r.copies for r in copies.collect()}, Counter()
    for k, source, _ in rows:
        assert 0 <= first[k] <= 2
        taken[source] += first[k] * size[k]
    assert all(abs(taken[s] - expected[s]) <= 10 + 0.002 * total[s] for s in names)
    assert first == {r.doc_id: r.copies for r in copies.collect()}
    assert mixing.repeat_documents(docs, copies).count() == sum(first.values())
    assert mixing.copies_for_targets(docs.limit(0), {"source": targets}).count() == 0


def test_mix_balances_two_groupings_at_once(spark):
    rng = random.Random(13)
    rows = [(k, rng.choice("ab"), rng.choice(["en", "de", "fr"]), rng.randint(1, 60)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")
    total = sum(r[3] for r in rows)
    wanted = {"source": {"a": 0.6 * total, "b": 0.3 * total}, "lang": {"en": 0.4 * total, "de": 0.3 * total, "fr": 0.2 * total}}
    targets = {c: spark.createDataFrame(list(v.items()), f"{c} string, target double") for c, v in wanted.items()}
    found = mixing.copies_for_targets(docs, targets).collect()
    for column, values in wanted.items():
        for value, target in values.items():
            assert sum(r.copies * r.size for r in found if r[column] == value) == pytest.approx(target, rel=0.01)


def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [100, spelling.BLOCK_LETTERS])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", block)
    rng, words = random.Random(14), {}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.choice([1, 2, 7, 7, 8, 9, 12])))
        for _ in range(rng.choice([1, 8])):
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + rng.choice("abé") + word[at:], word[:at] + word[at + 1:], word[:at] + "c" + word[at + 1:]]) or "a"
            words[word] = 10 ** rng.randint(0, 4) + rng.randint(0, 1)
    words |= {"z" * 3000: 50, "z" * 2999: 2}
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [w for w in words if one_error(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == (words[best] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_vocabulary_counts_whole_runs(documents, odd_texts):
    texts = [*odd_texts, "Straßen-Ähren naïveté_x NAÏVETÉ Élégances élégances ELEGANTLY elegantly", "elegantly wonderful Wonderful", None]
    expected = Counter()
    for i, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word[:h % len(word)] + word[h % len(word) + 1:] if h % 3 == 0 else word] += 1
    found = {r.word: r.n for r in spelling.vocabulary(documents(texts), drop_every=3).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    assert spelling.spelling_variants(spelling.vocabulary(documents([]))).count() == 0
