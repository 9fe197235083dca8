"""Personal data, licences and quality rules against plain Python."""

import collections
import hashlib
import re

from eventmart.llm import licenses, line_rules, pii

BASE = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return {"email": True, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_spans(documents, odd_texts):
    # All of this personal data is made up for the test.
    texts = [*odd_texts, "a@b.c_d@e.f x@y.z@q.r", "1.2.3.4.5.6.7.8 01.02.03.0255 999.1.1.1", "é😀 +1 (499) 555-6503 mail: 4111 1111 1111 1111",
             "9" * 5000, "a" * 30_000 + "@b.co", "4111 1111 1111 1111 " * 700, "+" * 50 + "1 " * 40, "a@b..c a@-.- .@.x.y"]
    found = {r.doc_id: r for r in pii.personal_data_report(documents(texts)).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(BASE) for m in re.finditer(pattern, text or "") if holds(kind, m[0]))
        spans = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in want)
        assert found[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), text and text[:60]
        assert [found[i][f"n_{kind}"] for kind, _ in BASE] == [sum(s[3] == kind for s in want) for kind, _ in BASE]


def test_checksums_and_context_decide_further_kinds(documents):
    # Made-up account number, social security number and access token.
    texts = ["DE89 3704 0044 0532 0130 00", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789", 'token = "1eb9c654e721b4f812088970e66a6345cee33dd6"', "1eb9c654e721b4f812088970e66a6345cee33dd6"]
    kinds = [[s.kind for s in r.spans] for r in pii.find_personal_data(documents(texts)).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["ssn"], [], ["key"], []]


def test_redaction_keeps_columns_and_merges_overlaps(documents):
    docs = documents(["mail a@b.co now", None, "", "nothing", "+1 (499) 555-6503"])
    out = pii.redact(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["mail <EMAIL> now", None, "", "nothing", "<PHONE>"]


def test_license_names_and_notices(documents, odd_texts):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use"
    texts = [*odd_texts, "MIT License mit-license\nGeneral  Public License", "license", "x " * 40 + mit, "x " * 40 + mit.replace("person", "one human"), "mit license " * 500, "Licensed under CC BY-NC 4.0."]
    found = {r.doc_id: r for r in licenses.license_report(documents(texts)).collect()}
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for phrase, label in names.items() for p in [phrase.split()] for k in range(len(words)) if words[k:k + len(p)] == p]
        begins = [k for k, _ in at]
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word) == (len(words), len(at), min(begins, default=None), max(begins, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in at}))
    n = len(odd_texts)
    assert [found[n + k].labels for k in (2, 3, 5)] == ["mit", "mit", "cc-by-nc"]


def test_further_licenses(documents):
    cases = {"Boost Software License - Version 1.0": "boost", "CC0 1.0 Universal": "cc0", "GNU Lesser General Public License": "gpl,lgpl", "GNU Affero General Public License v3": "agpl,gpl",
             "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
             "The author has waived all copyright and related or neighboring rights to this work.": "cc0",
             " * Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd",
             "The authors held a public meeting on software and the general use of fonts.": ""}
    found = licenses.license_report(documents(list(cases))).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(cases.values())


def test_measures_of_quality_rules(documents, odd_texts):
    texts = [*odd_texts, "é<b> #1\r\na b\na b\na b"]
    found = {r.doc_id: r for r in line_rules.apply_quality_rules(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, again = collections.Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            again |= {k, k + 1, k + 2} if runs[tuple(words[k:k + 3])] > 1 else set()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_lines_that_many_documents_share_are_removed(documents):
    shared = " ".join(f"menu{k}" for k in range(100))
    texts = [f"{shared}\n" + " ".join(f"own{d}x{k}" for k in range(20 if d % 2 else 200)) for d in range(40)]
    found = {r.doc_id: r for r in line_rules.apply_quality_rules(documents(texts)).collect()}
    assert found[0].words_left == 300 and found[2].words_left == 200 and found[1].words_left == 20
    assert all(found[d].kept == (d % 2 == 0) for d in range(40))
    assert all(r.kept for r in line_rules.apply_quality_rules(documents([texts[1]] * 40)).collect())  # copies are one document


def test_texts_come_back_without_frequent_lines(documents):
    texts = [f"own {d}\n \n{'Home  | About' if d % 2 else 'home | about'}\r\n\nend {d}" for d in range(30)] + [None, "", "home | about"]
    docs = documents(texts)
    out = line_rules.remove_frequent_lines(docs)
    found = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and len(found) == len(texts)
    assert found == {0: texts[0], **{d: f"own {d}\n \n\nend {d}" for d in range(1, 30)}, 30: None, 31: "", 32: ""}


def test_frequent_lines_depend_on_the_share_of_documents(documents):
    for size in (100, 1000):  # one line in a tenth of the documents, one in a fortieth
        texts = [f"own {d}" + "\nmenu" * (d % 10 == 0) + "\nthank you" * (d % 40 == 1) for d in range(size)]
        left = " ".join(r.text for r in line_rules.remove_frequent_lines(documents(texts)).collect())
        assert (left.count("menu"), left.count("thank you")) == (1, -(-(size - 1) // 40))
