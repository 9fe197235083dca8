"""Licences named or quoted in files, found by a positional index of rare words.

Of the words of each notice, those that the fewest files hold are its anchors. The index leads from
an anchor to the notices that hold it and its places there. Where anchors stand in a file, their places
less those in a notice tell where the notice would begin; places that enough anchors agree on are
verified by the notice's key phrases. A file is looked up once for all notices. Everything is a column
expression over one row, so no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anchors of a notice, and how many of them must agree on a place.
ANCHORS, AGREE = 8, 2
#: How far a key phrase may stand from its place in the notice, as words are added or left out.
SLACK = 4
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice and the phrases that it must hold. An exact one stands word for word; a base one is counted by itself."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    exact: bool = False
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


# Names of licences that are looked for word for word.
NAMES = (
    Notice("mit", "mit license", exact=True, base=True),
    Notice("apache", "apache license", exact=True, base=True),
    Notice("gpl", "general public license", exact=True, base=True),
)
# Titles of further licences, also looked for word for word.
TITLES = tuple(Notice(label, title, exact=True) for label, title in (
    ("agpl", "affero general public license"),
    ("artistic", "artistic license"),
    ("boost", "boost software license"),
    ("bsd", "bsd license"),
    ("bsl", "business source license"),
    ("cc0", "cc0 1 0 universal"),
    ("cddl", "common development and distribution license"),
    ("epl", "eclipse public license"),
    ("eupl", "european union public licence"),
    ("isc", "isc license"),
    ("lgpl", "lesser general public license"),
    ("lgpl", "library general public license"),
    ("mpl", "mozilla public license"),
    ("ofl", "sil open font license"),
    ("zlib", "zlib license"),
))
# Notices by which texts declare their licence, in lower case without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software", ("permission is hereby granted free of charge", "without restriction")),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", ("except in compliance with the license",)),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("you can redistribute it and or modify it under the terms of the gnu",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", ("redistributions of source code must retain the above copyright notice",)),
    Notice("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution", ("redistributions in binary form must reproduce the above copyright notice",)),
    Notice("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", ("may be used to endorse or promote products derived from this software",)),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", ("any person or organization obtaining a copy of the software and accompanying documentation",)),
    Notice("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", ("in no event will the authors be held liable for any damages arising from the use of this software",)),
    Notice("cc0", "waived all copyright and related or neighboring rights to", ("waived all copyright and related or neighboring rights",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ("gnu lesser general public license as published by",)),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", ("gnu affero general public license as published by",)),
    Notice("ofl", "this font software is licensed under the sil open font license", ("font software is licensed under the sil open font license",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("for any purpose with or without fee is hereby granted",)),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license", ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software released into the public domain",)),
    Notice("cc-by", "licensed under cc by 4 0", ("under cc by 4 0",)),
    Notice("cc-by-nc", "licensed under cc by nc", ("under cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa", ("under cc by sa",)),
    Notice("cc-by", "licensed under a creative commons attribution", ("creative commons attribution",)),
)
KNOWN = (*NAMES, *TITLES, *NOTICES)


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BREAKS), "")


def word_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of the notices stands; one entry a word of KNOWN at most."""
    known = sorted({w for n in KNOWN for w in n.words})
    found = docs.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def _phrases(notice: Notice) -> Column:
    """The key phrases of a notice with their places in it."""
    def at(phrase: str) -> int:
        return len(f" {notice.text} ".split(f" {phrase} ")[0].split())
    return F.array(*(F.struct(F.lit(at(p)).alias("at"), F.array(*map(F.lit, p.split())).alias("words")) for p in notice.phrases or (notice.text,)))


def _index(frequencies: dict[str, int]) -> tuple[Column, Column, list[str]]:
    """The notices; for each anchor, its notices with its places there; and all anchors. Words that
    no file holds come last in the choice of anchors, as they can find nothing."""
    notices, postings = [], {}
    for k, notice in enumerate(KNOWN):
        words = notice.words
        rare = sorted((w for w in set(words) if words.count(w) == 1), key=lambda w: (frequencies.get(w, float("inf")), w))
        chosen = words if notice.exact else rare[:ANCHORS]
        agree = len(chosen) if notice.exact else AGREE
        for w in chosen:
            postings.setdefault(w, []).append(F.struct(F.lit(k).alias("notice"), F.lit(words.index(w)).alias("at"), F.lit(agree).alias("agree")))
        notices.append(F.struct(F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base"), F.lit(0 if notice.exact else SLACK).alias("slack"),
                                F.array(*map(F.lit, words)).alias("words"), _phrases(notice).alias("phrases")))
    return F.array(*notices), F.create_map(*(c for w, found in postings.items() for c in (F.lit(w), F.array(*found)))), sorted(postings)


def _begins(postings: Column, places: Column, words: Column) -> Column:
    """Which notices may begin where: places that enough of a notice's anchors agree on, in order."""
    def votes(place: Column) -> Column:
        return F.transform(F.element_at(postings, F.get(words, place)), lambda p: F.struct(p["notice"].alias("notice"), (place - p["at"]).alias("begin"), p["agree"].alias("agree")))

    def agreed(sorted_votes: Column) -> Column:
        return F.filter(sorted_votes, lambda x, i: (i + 1 >= x["agree"]) & (F.get(sorted_votes, i - x["agree"] + 1) == x))

    return F.array_distinct(F.flatten(F.transform(F.array(F.array_sort(F.flatten(F.transform(places, votes)))), agreed)))


def _verified(notice: Column, begin: Column, words: Column) -> Column:
    def stands(phrase: Column) -> Column:
        def there(shift: Column) -> Column:
            at = begin + phrase["at"] + shift
            return (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(phrase["words"])) == phrase["words"])
        return F.exists(F.sequence(-notice["slack"], notice["slack"]), there)
    return F.forall(notice["phrases"], stands)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Add n_words and licenses to docs(text, ...), replacing columns of these names.

    licenses is an array of (label, base, begin, score): begin counts words from 0, base marks
    names found word for word, and score is the share of the notice's words that stand there.
    Null and empty texts have no words. Reads docs twice, first to count the notices' words.
    """
    notices, postings, anchors = _index(word_frequencies(docs))
    names = [c for c in docs.columns if c not in ("n_words", "licenses")]
    split = docs.select(*names, _words(F.col("text")).alias("__words"))
    at = F.filter(F.transform("__words", lambda w, i: F.when(w.isin(*anchors), i)), lambda i: i.isNotNull())
    placed = split.select("*", at.alias("__places"))

    words = F.col("__words")

    def found(x: Column) -> Column:
        notice = F.get(notices, x["notice"])
        there = F.slice(words, F.greatest(x["begin"], F.lit(0)) + 1, F.size(notice["words"]) + SLACK)
        return F.struct(notice["label"].alias("label"), notice["base"].alias("base"), x["begin"].alias("begin"),
                        (F.size(F.array_intersect(there, notice["words"])) / F.size(F.array_distinct(notice["words"]))).alias("score"))

    begins = F.filter(_begins(postings, F.col("__places"), words), lambda x: _verified(F.get(notices, x["notice"]), x["begin"], words))
    none = F.array().cast("array<struct<label:string,base:boolean,begin:int,score:double>>")
    licenses = F.when(F.size("__places") > 1, F.transform(begins, found)).otherwise(none)
    return placed.select(*names, F.size("__words").cast("long").alias("n_words"), licenses.alias("licenses"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of documents(doc_id, text): doc_id, n_words, how many names of licences stand there
    (n_base), where the first and the last begin, their labels, all labels, and the best score."""
    base = F.filter("licenses", lambda x: x["base"])
    begins = F.transform(base, lambda x: x["begin"].cast("long"))

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return find_licenses(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(begins).alias("first_word"), F.array_max(begins).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"))
