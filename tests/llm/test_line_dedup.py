"""Repeated lines against brute force over all pairs of lines."""

from __future__ import annotations

import random

from gridweek.llm.line_dedup import _measured, _meetings, drop_repeated_lines, line_classes, repeated_lines


def shingles(line):
    words = [w for w in line.replace("\t", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    lines = [(i, n, shingles(x)) for i, t in sorted(rows) if t is not None for n, x in enumerate(t.split("\n"))]
    return {
        (i, n)
        for k, (i, n, s) in enumerate(lines)
        if s and any(e and len(s & e) >= 0.8 * len(s | e) for _, _, e in lines[:k])
    }


def edited(rng, line, changes):
    words = line.split(" ")
    for _ in range(changes):
        words[rng.choice([0, len(words) - 1, rng.randrange(len(words))])] = f"x{rng.randrange(99)}"
    return " ".join(words)


def test_same_repeats_as_brute_force(spark):
    rng = random.Random(4)
    fresh = lambda size: " ".join(f"w{rng.randrange(400)}" for _ in range(size))
    shared = [fresh(size) for size in (5, 6, 12, 30, 60, 100)]
    rows = []
    for i in range(80):
        lines = [fresh(rng.choice([2, 7, 40])), "all rights reserved"]
        lines += [edited(rng, rng.choice(shared), rng.choice([0, 0, 1, 2, 4])) for _ in range(4)]
        lines += [fresh(30) + " " + shared[4]]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_lines(docs).collect()
    assert {(r["doc_id"], r["line_no"]) for r in found} == brute_force(rows)
    assert len(found) == len(brute_force(rows)) > 100
    assert all((r["earlier_doc_id"], r["earlier_line_no"]) < (r["doc_id"], r["line_no"]) for r in found)


def test_classes_and_links_as_by_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    edits = [(), (0,), (59,), (0, 1, 2, 3, 4, 5), (54, 55, 56, 57, 58, 59), (0, 59), (), (30,), (0,)]
    texts = [" ".join(f"x{i}" if i in at else w for i, w in enumerate(base)) for at in edits]
    # The first two lines resemble the third, but not each other.
    texts = [texts[3], texts[4], *texts, "menu", "menu", "", "a line of its own words"]
    rows = [(i // 2, "\n".join(texts[i : i + 2])) for i in range(0, len(texts), 2)]
    lines = {(i, n): shingles(x) for i, t in rows for n, x in enumerate(t.split("\n")) if x}
    alike = lambda a, b: len(lines[a] & lines[b]) >= 0.8 * len(lines[a] | lines[b])
    first = {a: min(b for b in lines if lines[a] == lines[b]) for a in lines}
    near = {a: {b for b in set(first.values()) if b != first[a] and alike(a, b)} for a in lines}
    assert not alike((0, 0), (0, 1)) and near[0, 0] & near[0, 1]
    root = dict(first)
    for _ in lines:
        root = {a: min([root[a], *(root[b] for b in near[a]), root[first[a]]]) for a in lines}
    wanted = set()
    for a in lines:
        if near[a] or sum(f == first[a] for f in first.values()) > 1:
            earlier = [b for b in near[a] if b < a] if a == first[a] else []
            removed = any(b < a for b in {*near[a], first[a]})
            wanted |= {(*a, *first[a], *root[a], len(near[a]), *b, removed) for b in earlier or [(None, None)]}
    rng.shuffle(rows)
    got = [tuple(r) for r in line_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_edited_copies_meet_about_once(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:i], f"x{i}", *base[i + 1 :]])) for i in range(0, 100, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    met = _meetings(_measured(docs)).collect()
    assert len(set(met)) == 20 * 19 / 2  # any two have at least 86 of 106 shingles in common
    assert len(met) < 4 * len(set(met))
    assert len(repeated_lines(docs).collect()) == 19


def test_many_lines_with_few_repeats(spark):
    rng = random.Random(6)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(6)) for _ in range(21_000)]
    lines += [rng.choice(lines) for _ in range(300)]
    rng.shuffle(lines)
    rows = [(i // 100, "\n".join(lines[i : i + 100])) for i in range(0, len(lines), 100)]
    first, wanted = {}, set()
    for i, line in enumerate(lines):
        if first.setdefault(line, i) < i:
            wanted.add((*divmod(i, 100), *divmod(first[line], 100)))
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == wanted


def test_words_end_at_blanks_and_not_at_letters(spark):
    rows = [
        (1, "one two three four of five"),
        (2, "one two three four o ive"),
        (3, "one\ftwo\vthree\tfour of\r five\f"),
        (4, "fine one two three four off"),
        (5, "ine one two three four o"),
    ]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["earlier_doc_id"]) for r in found] == [(3, 1)]


def test_short_lines_match_equal_lines_only(spark):
    rows = [(1, "all rights reserved\n\n \nmenu"), (2, " menu\n\nall rights\nall  rights reserved"), (3, "rights reserved all")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(2, 0, 1, 3), (2, 3, 1, 0)}


def test_lines_are_dropped_from_the_text(spark):
    line, other = "one two three four five six", "seven eight nine ten eleven"
    rows = [(1, f"{line}\nown"), (2, f"a\n{line}\n\n\t{line}  \nb"), (3, line), (4, None), (5, ""), (None, line), (6, other)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, line_no string")
    kept = drop_repeated_lines(docs, repeated_lines(docs)).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: rows[0][1], 2: "a\n\nb", 4: None, 5: "", None: line, 6: other}
    assert kept[0].asDict().keys() == {"doc_id", "text", "line_no"}
    assert repeated_lines(docs.limit(0)).count() == 0
