"""Hashed shingles of lines against sets of word tuples."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridweek.llm.line_shingles import line_shingles, shingled_lines


def hashed(spark, texts, width):
    """The shingles of every line, texts and lines in order."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    found = lines.select("doc_id", "line_no", line_shingles("line", width).alias("shingles"))
    return [((r["doc_id"], r["line_no"]), r["shingles"]) for r in found.orderBy("doc_id", "line_no").collect()]


def test_shingles_are_equal_where_their_words_are(spark):
    rng = random.Random(1)
    words = ["a", "b", "ab", "ba", "é", " ", "f", "x" * 3000]
    blanks = [" ", "  ", "\t", "\v", "\f", "\r", "\n", "\n\n", " \n "]
    texts = ["", " ", "\n", "a", "a\n"]
    texts += ["".join(rng.choice(words) + rng.choice(blanks) for _ in range(rng.randrange(60))) for _ in range(50)]
    wanted = []
    for i, text in enumerate(texts):
        for n, line in enumerate(text.encode().split(b"\n")):
            found = line.split()
            shingles = [tuple(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
            wanted.append(((i, n), list(dict.fromkeys(shingles))))
    got = hashed(spark, texts, width=3)
    assert [(line, len(hashes)) for line, hashes in got] == [(line, len(shingles)) for line, shingles in wanted]
    pairs = {pair for (_, h), (_, s) in zip(got, wanted, strict=True) for pair in zip(h, s, strict=True)}
    assert len(pairs) == len({h for h, _ in pairs}) == len({s for _, s in pairs}) > 100


def test_texts_without_words_have_no_shingles(spark):
    assert hashed(spark, ["", " \n"], width=5) == [((0, 0), []), ((1, 0), []), ((1, 1), [])]


def test_shingles_are_hashed_by_sql_functions_alone(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string").coalesce(1)
    plan = shingled_lines(docs, 5, 0.8)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan and "Python" not in plan
