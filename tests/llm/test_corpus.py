"""Operators that compare, score or pack documents, against brute force, round trips and held-out rows."""

import html
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from eventmart.llm import decontaminate, html_text, language, lm_score, near_duplicates, packing, quality
from eventmart.llm.packing import hilbert_index


def prose(rng, n, words=400):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % words}" for _ in range(n))


def test_near_duplicates_match_brute_force(documents, odd_texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)  # large groups are then compared in blocks
    rng = random.Random(1)
    texts = list(odd_texts)
    for _ in range(6):
        base = [f"t{rng.randrange(10**6)}" for _ in range(120)]
        for _ in range(rng.choice([2, 10, 40])):
            copy = [w if rng.random() > rng.choice([0, 0.02, 0.05]) else f"n{rng.randrange(10**6)}" for w in base]
            texts.append(" ".join(copy))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(texts)).collect()}
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace(" ", "_").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == root
    kept = near_duplicates.remove_near_duplicates(documents(texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root))


def test_benchmark_passages_with_replaced_words(spark, documents):
    rng = random.Random(2)
    items = [prose(rng, 30, 10**6) for _ in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    changed = items[1].split()
    changed[8] = changed[20] = "other"
    docs = documents([f"{prose(rng, 50, 10**6)} {items[0].upper()}!! {prose(rng, 9, 10**6)}", " ".join(changed), prose(rng, 80, 10**6), None, "", " ".join(items[2].split()[:20])])
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()} == {(0, 0), (1, 1), (5, 2)}
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()} == {2, 3, 4}
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == 6


def test_short_benchmark_items_match_brute_force(spark, documents):
    rng, items, texts = random.Random(21), [], []
    for n in range(1, 15):
        item = [f"i{n}x{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        changes = [()] + ([(a, b) for a in range(n) for b in range(a, n)] if n >= decontaminate.LEAST_CHANGED else [(rng.randrange(n),)])
        for places in changes:
            text = [w if k not in places else "other" for k, w in enumerate(item)]
            texts.append((n, len(set(places)), " ".join(["before"] * rng.randrange(4) + text + ["after"] * rng.randrange(4))))
        texts.append((n, n, " ".join(item[:-1])))
        texts.append((n, 0, " ".join([*item[:n // 2], "then", *item])))
    docs, benchmark = documents([t for _, _, t in texts]), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    expected = {(k, n) for k, (n, changed, _) in enumerate(texts) if changed <= (2 if n >= decontaminate.LEAST_CHANGED else 0)}
    assert expected <= found and all(texts[k][0] == 14 for k, _ in found - expected)  # 13 of 14 words are a window, too
    kept = {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {k for k, n in found if n >= decontaminate.LEAST_CHANGED}


def test_masks_find_every_pair_of_replaced_words():
    places = range(decontaminate.WINDOW)
    for a in places:
        for b in places:
            assert any(not {a, b} & {k + m for m in mask} for mask in decontaminate.MASKS for k in range(decontaminate.WINDOW - mask[-1]))


def test_hilbert_curve_is_one_path():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_index(grid, 3)
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_holds_every_token_once(documents, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts, "<|endoftext|> plain", *(prose(random.Random(k), 300) for k in range(20))]
    packed = packing.pack_documents(documents(texts), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces, sums = packed.collect(), {(r.doc_id, r.start): r.ids_crc32 for r in packing.with_checksums(packed).collect()}
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], np.uint32), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            part = ids[at:at + p.length]
            assert (p.start, p.doc_tokens, p.ids) == (at, len(ids), part.tolist())
            assert sums[i, at] == zlib.crc32(part.tobytes())
            at += p.length
        assert at == len(ids)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in ends.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packing_takes_very_long_runs_of_white_space():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    encode = packing.text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("a b" + "\n" * 1_000_000 + "end <|endoftext|>", " " * 150_000):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_ordinal_quality_on_held_out_documents(spark, documents):
    rng = random.Random(3)
    marks = ["awful", "meh", "fine"]
    grades = [k % 3 for k in range(300)]
    docs = documents([f"{prose(rng, 60)} {marks[g]} {prose(rng, 20)}" for g in grades] + [None, ""])
    ratings = spark.createDataFrame([(k, g) for k, g in enumerate(grades) if k < 240] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = quality.fit_on_ratings(docs, ratings)
    assert (np.diff(model.thresholds) >= 0).all()
    rated = {r.doc_id: r for r in quality.rate_documents(docs, model).collect()}
    assert sum(rated[k].kept == (grades[k] == 2) for k in range(240, 300)) >= 57
    assert len(rated) == 302
    assert quality.rate_documents(docs, quality.fit_on_ratings(docs, ratings.limit(0))).count() == 302


def test_language_of_known_and_unknown_words(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["ßö", "gr", "un"]}
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 5))) for _ in range(40)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa"), (902, "kato", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"))
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert [found[k] for k, _, _ in rows] == [lang for _, _, lang in rows]
    assert (found[900], found[901], found[902]) == ("und", "und", "aa")
    assert language.fit_languages(docs.limit(0)).predict(pa.array(["kato"]))[0] == ["und"]


def test_letter_groups_are_whole_characters():
    words = language._words(pa.array(["größe Привет", None, "röß 语言识别 ab"]))
    texts = ["größe", "привет", "röß", "语言识别", "ab"]
    for size in language.GROUPS:
        keys, owner = language._groups(words, np.arange(5), size)
        want = [(k, t[i:i + size]) for k, t in enumerate(texts) for i in range(len(t) - size + 1)]
        assert owner.tolist() == [k for k, _ in want]
        assert len(set(zip(keys.tolist(), (g for _, g in want)))) == len(set(keys.tolist())) == len({g for _, g in want})


def test_rare_language_is_learnt_from_a_large_corpus(spark, monkeypatch):
    for name in ("MOST_PER_LANGUAGE", "MOST_SAMPLED"):
        monkeypatch.setattr(language, name, 20, raising=False)
    rows = [(k, "kato mika tomi", "aa") for k in range(4000)] + [(k, "grün größe unß", "bb") for k in range(4000, 4010)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(pa.array(["kato tomi", "größe grün"]))[0] == ["aa", "bb"]


def test_target_likeness_separates_styles(spark, documents, odd_texts):
    rng = random.Random(5)
    texts = [("x" if k % 2 else "y") + (" x" if k % 2 else " y").join(prose(rng, 80, 50).split()) for k in range(200)]
    docs = documents([*texts, *odd_texts])
    target = docs.where("doc_id % 4 = 1 and doc_id < 100")
    found = {r.doc_id: r.loss_difference for r in lm_score.score_by_cross_entropy(docs, target).collect()}
    assert len(found) == len(texts) + len(odd_texts) and found[200] is None
    assert max(found[k] for k in range(101, 200, 2)) < min(found[k] for k in range(100, 200, 2))


def test_target_likeness_of_words_in_new_pairs(documents):
    rng = random.Random(6)
    words = {k: [f"{k}{n}" for n in range(60)] for k in "xy"}
    pairs = {k: [(a, b) for a in words[k] for b in words[k] if (int(a[1:]) + int(b[1:])) % 2] for k in "xy"}
    texts = [" ".join(" ".join(rng.choice(pairs["x" if d % 2 else "y"])) + f" only{d}n{n}" for n in range(60)) for d in range(60)]
    texts += [" ".join(f"{w} new{k}{n}" for n, w in enumerate(words[k])) for k in "xy"]  # each pair stands in one document
    docs = documents(texts)
    found = {r.doc_id: r.loss_difference for r in lm_score.score_by_cross_entropy(docs, docs.where("doc_id % 2 = 1 and doc_id < 60")).collect()}
    assert found[60] < -0.1 and found[61] > 0.1
    assert {r.loss_difference for r in lm_score.score_by_cross_entropy(docs, docs.limit(0)).collect()} == {0.0}


def test_main_text_of_pages():
    page = """<!DOCTYPE html><html><head><title>No</title></head><body><header><a>Home</a></header><div id=sidebar>Side, text. with much, punctuation.</div>
      <div id="content"><h1>Title</h1><p>One &amp; two,   three.<br>Four.<p>Short.</p><script>var a = "</p>";</script><ul><li>a<li>b</ul>
      <div class="comments"><p>Great, post! Really.</p></div></div><div class="cookie-notice">We use cookies.</div><footer>End.</footer></body></html>"""
    assert html_text.main_text(page) == "Title\nOne & two, three. Four.\nShort.\na\nb"
    assert html_text.main_text("<head><script>'</head>'</script></head><script>for(i=0;i<n;i++){}</script><p>Article</p><style>a<b</STYLE ><p>End") == "Article\nEnd"
    assert [html_text.main_text(p) for p in (None, "", "<nav>Menu</nav>", "plain", "<p>open <b>tag", "a < b")] == ["", "", "", "plain", "open tag", "a < b"]


LONG = "<p>One, two. Three, four; five.</p><p>Six, seven. Eight!</p>" * 4
LINES = ["One, two. Three, four; five.", "Six, seven. Eight!"] * 4


@pytest.mark.parametrize("page, expected", [
    (f"<nav>Home</nav><h1>Title</h1><div class=text>{LONG}</div><div><a>About us</a> <a>Jobs</a></div>", ["Title", *LINES]),
    (f"<div class=a><h2>First</h2>{LONG}</div><div class=b><h2>Last</h2><p>Short end.</p><ul><li>x<li>y</ul></div><footer>2026</footer>", ["First", *LINES, "Last", "Short end.", "x", "y"]),
    (f"<section>{LONG}</section><section><p>End</p></section>", [*LINES, "End"]),
    (f"<html><head><meta charset=utf-8><title>No</title><body><p>Yes</p>{LONG}", ["Yes", *LINES]),
    (f"<head><title>No</title><style>p{{}}</style><div>{LONG}</div>", LINES),
    (f"<p title=it's>It is</p><div data-a='>' data-b=\">\">{LONG}</div><p title=that's>so.", ["It is", *LINES, "so."]),
    (f"<main><h1>Title</h1><article>{LONG}</article><article class=comment><p>Great, thanks!</p></article></main>", ["Title", *LINES]),
    (f"<table><tr><td>{LONG}<td><a>Links</a></table>", LINES),
])
def test_no_part_of_an_article_is_lost(page, expected):
    assert html_text.main_text(page).split("\n") == expected


def test_deeply_nested_pages_take_linear_time():
    begin = time.process_time()
    for part in ("<div>", "<div>text, and more. ", "<b>x</b><li>one", "<b>", "<table><tr><td>a"):
        html_text.main_text(part * 3000)
    assert time.process_time() - begin < 5


def test_main_text_equals_the_article_of_plain_pages(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    found = {r.page_id: r for r in html_text.extract_main_text(pages).collect()}
    rows = pages.collect()
    assert found.keys() == {r.page_id for r in rows}
    for r in rows:
        inner = re.search("<article>(.*?)</article>", re.sub("<!--.*?-->|<script.*?</script>|<div class=.ad.>.*?</div>", "", r.html or "", flags=re.S), re.S)
        if inner:
            blocks = re.split("</?(?:p|h1|li|ul)>", inner[1])
            lines = [" ".join(html.unescape(re.sub("<br>", " ", re.sub("</?[ab](?: [^>]*)?>", "", b))).split()) for b in blocks]
            assert found[r.page_id].text == "\n".join(filter(None, lines))
        assert found[r.page_id].n_chars == len(found[r.page_id].text)


@pytest.mark.parametrize("wrapper", ['div class="content with-sidebar"', 'div class="page no-comments"', "form", 'div id="social-page"'])
def test_names_of_a_wrapper_do_not_hide_the_article(wrapper):
    article, end = "<h1>Title</h1><p>One, two. Three, four; five.</p><p>Six, seven. Eight!</p>", wrapper.split()[0]
    extra = '<div class="sidebar"><a>Links</a></div>'
    for body in (article, f"<article>{article}</article>", f"<main>{article}</main>"):
        assert html_text.main_text(f"<body><nav>Home</nav><{wrapper}>{body}{extra}</{end}></body>") == "Title\nOne, two. Three, four; five.\nSix, seven. Eight!"
    assert html_text.main_text(f"<{wrapper}><article><p>Short</p></article></{end}>") == "Short"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_stages_keep_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, small_dir)
        assert docs.columns == columns and 0 < docs.count() <= before
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0 and packed.where("ids is null or size(ids) <> length").count() == 0
