"""Licence phrases against plain search, notices with changed words, odd texts."""

from __future__ import annotations

import random
import re

from gridweek.llm.licenses import PHRASES, phrase_places, scan_licenses, text_words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_words_and_phrases():
    rng = random.Random(3)
    parts = ["cc", "BY", "cc by", "-", "General", "Public license", "É", "all rights", "reserved.", "\x85", "x9"]
    for _ in range(200):
        text = " ".join(rng.choices(parts, k=12))
        words = re.findall(WORD, lower(text))
        assert [w.decode() for w in text_words(text.encode())] == words
        expected = [
            (i, label)
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        places, labels = phrase_places(text_words(text.encode()))
        assert (sorted(places), labels) == (sorted(i for i, _ in expected), {x for _, x in expected})


def test_documents(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the 'Software'), to deal in the Software without restriction"
    )
    texts = {
        1: "Intro. Released under the MIT License.",
        2: grant.replace("any person", "any kind person").replace("free of charge", "free"),
        3: "licensed under the apache license version 2 0 and licensed under CC BY-NC 4.0",
        4: "we released the dog under the bridge, licensed by nobody, all rights are reserved",
        5: None,
        6: "",
        7: "word " * 30_000 + "Licensed under the GNU General Public License, version 3. " * 2,
        8: "Licensed under the GNU Affero General Public License",
        None: "All rights reserved",
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, label string")
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert {i: r["labels"] for i, r in got.items()} == {
        1: ["mit"],
        2: ["mit"],
        3: ["apache-2.0", "cc-by", "cc-by-nc-4.0"],
        4: [],
        5: [],
        6: [],
        7: ["gpl"],
        8: ["agpl", "gpl"],
        None: ["reserved"],
    }
    assert (got[7]["n_phrases"], got[7]["first_word"], got[7]["last_word"]) == (2, 30_004, 30_013)
    assert (got[5]["n_words"], got[5]["first_word"], got[5]["score"]) == (0, None, 0.0)
    assert 0.8 <= got[2]["score"] < 1 == got[1]["score"]
    assert scan_licenses(docs.limit(0)).count() == 0
