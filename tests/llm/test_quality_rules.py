"""Counts against plain definitions, rules by held-out accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridweek.llm import quality_rules as q


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len({i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}),
    }


@pytest.mark.parametrize("seed", range(30))
def test_counts(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(["a", "b", "é", "#", " ", "\x1c"]) + rng.choice([" ", "", "\n", "\t "]) for _ in range(rng.randint(0, 80)))
    found = dict(zip(q.COUNTS, q.text_counts(text), strict=True))
    assert {k: found[k] for k in plain_counts(text)} == plain_counts(text)


def test_rules_find_bad_rows_on_held_out_data():
    rng = np.random.default_rng(1)
    table = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = ((table["a"] > 0.8) & (table["b"] <= 0.5)) | (table["b"] > 0.95)
    rules = q.learn_rules({k: v[:1500] for k, v in table.items()}, bad[:1500])
    rest = {k: v[1500:] for k, v in table.items()}
    found = np.any([q.covers(r, rest, 1500) for r in rules], axis=0)
    assert (found == bad[1500:]).mean() > 0.97
    assert q.learn_rules(table, np.zeros(3000, bool)) == q.learn_rules(table, np.ones(3000, bool)) == []
    assert q.learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_documents_are_judged_in_spark(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(60)]
    junk = [t.replace("w", "***") for t in good]
    texts = [*good, *junk, None, "", "short text", "a b c " * 400]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, quality string")
    marks = [(i, int(i < 60)) for i in range(0, 120, 2)] + [(None, 1), (3, None), (9999, 0)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    rules = q.learned_from(docs, labels)
    assert all(str(c) for rule in rules for c in rule)
    rows = {r["doc_id"]: r for r in q.judged(docs, rules).collect()}
    assert [i for i, r in rows.items() if r["kept"]] == list(range(60))
    assert [i for i, r in rows.items() if r["base_failed"]] == [120, 121, 122, 123]
    assert q.learned_from(docs, labels.limit(0)) == []
    assert q.judged(docs.limit(0), rules).count() == 0
