"""Removes lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join over the lines' five-word shingles. A line's
shingles are ordered by rarity; two lines of Jaccard similarity 0.8 must then
have one of their first, rarest fifth in common. Pairs that meet there pass
filters on their lengths and on how many shingles can still follow before their
whole sets are compared. They meet once for each run of common shingles, not for
each shingle. Common passages, whose shingles come last in the order, bring no
pairs together by themselves.

Equal sets are searched as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridweek.llm.components import connected_components
from gridweek.llm.key_filter import split_by_keys
from gridweek.llm.line_shingles import line_shingles, shingled_lines
from gridweek.llm.staging import staged

SIMILARITY = 0.8
SHINGLE_WORDS = 5

LINE = ["doc_id", "line_no"]


def _measured(documents: DataFrame) -> DataFrame:
    """Every line with words, the key and size of its set of shingles, and the rarest of them."""
    texts = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return staged(shingled_lines(texts, SHINGLE_WORDS, SIMILARITY), "lines").filter("members > 0")


def _sets(measured: DataFrame) -> DataFrame:
    """First line and number of lines of every set."""
    firsts = measured.groupBy("set_key").agg(F.min(F.struct(*LINE)).alias("first"), F.count("*").alias("copies"))
    return staged(firsts, "line-sets")


def _meetings(measured: DataFrame) -> DataFrame:
    """Keys ``a`` < ``b`` of different sets that may reach the similarity, once for each run of rare shingles in common."""
    sets = measured.select("set_key", "members", "rarest").dropDuplicates(["set_key"])
    posted = sets.select("set_key", "members", F.posexplode("rarest").alias("place", "shingle"))
    # Most shingles have a single set; they are sorted out first, so that only one shuffle sees them.
    around = Window.partitionBy("shingle")
    shared = posted.withColumn("differ", F.min("set_key").over(around) != F.max("set_key").over(around)).filter("differ")
    own = Window.partitionBy("set_key")
    in_order = own.orderBy("place")
    shared = shared.withColumn("before", F.lag("shingle").over(in_order))
    shared = shared.withColumn("left", F.count("*").over(own) - F.row_number().over(in_order) + 1)
    shared = staged(shared, "shared-shingles")

    # Nothing is common before the first shingle at which two sets meet, so there all that they need must
    # still follow: among the rare shingles left, and among the others of the set whose rare ones end first.
    # Where the shingle before is the same too, they have met already.
    needed = f"{SIMILARITY}BD / (1 + {SIMILARITY}BD) * (a.members + b.members) - 0.001BD"  # a little less, for rounding
    may_match = F.expr(
        f"""a.shingle = b.shingle AND a.set_key < b.set_key AND coalesce(a.before <> b.before, true)
        AND least(a.members, b.members) >= {SIMILARITY}BD * greatest(a.members, b.members)
        AND least(a.members - a.place, b.members - b.place) >= {needed}
        AND least(a.left, b.left) + ceil({SIMILARITY}BD * greatest(a.members, b.members)) - 1 >= {needed}"""
    )
    met = shared.alias("a").join(shared.alias("b"), may_match)
    return met.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b"))


def _shingle_sets(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``set_key``, ``first`` and whole set of shingles for the first lines in ``lines``, read from the texts again."""
    wanted = lines.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("set_key", "first")).alias("wanted")
    )
    wanted = staged(wanted, "wanted-lines")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = split_by_keys(texts, wanted)[0].join(wanted, "doc_id")
    at = r"transform(array(split(text, '\n')), l -> transform(wanted, w -> struct(w.*, l[w.first.line_no] AS line)))[0]"
    at = at.replace("w.*", "w.set_key AS set_key, w.first AS first")
    chosen = texts.select(F.explode(F.expr(at)).alias("at"))
    return staged(chosen.select("at.set_key", "at.first", line_shingles("at.line", SHINGLE_WORDS).alias("shingles")), "shingle-sets")


def _set_links(measured: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """All pairs of different sets that reach the similarity, each set given by its key and first line."""
    pairs = staged(_meetings(measured).distinct(), "line-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    found = _shingle_sets(documents, sets.join(ends, "set_key"))
    side = lambda name: found.select(
        F.col("set_key").alias(name), F.struct("first", "set_key").alias(f"{name}_set"), F.col("shingles").alias(f"{name}_all")
    )
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("a_all", "b_all")))
    alike = both.filter(f"common >= {SIMILARITY}BD * (size(a_all) + size(b_all) - common)")
    ordered = alike.select(F.greatest("a_set", "b_set").alias("later"), F.least("a_set", "b_set").alias("earlier")).distinct()
    return staged(
        ordered.select(
            "later.first.*",
            F.col("earlier.first.doc_id").alias("earlier_doc_id"),
            F.col("earlier.first.line_no").alias("earlier_line_no"),
            F.col("later.set_key").alias("set_key"),
            F.col("earlier.set_key").alias("earlier_set_key"),
        ),
        "near-lines",
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that match an earlier line, and one such earlier line for each.

    Returns ``doc_id``, ``line_no`` (from 0), ``earlier_doc_id`` and
    ``earlier_line_no``. Lines end at line feeds and are ordered by document id
    and place. Two lines match if the Jaccard similarity of their sets of
    five-word shingles is at least 0.8; a line of one to four words is a single
    shingle, so it matches equal lines only. Blank lines never match. An earlier
    line counts whether or not it is itself a repeat. Null texts have no lines,
    documents without an id take no part, and rows that share an id count as one
    document. Only ``doc_id`` and ``text`` are read.
    """
    measured = _measured(documents)
    sets = _sets(measured)
    equal = measured.select(*LINE, "set_key").join(sets.filter("copies > 1"), "set_key")
    equal = equal.filter(F.struct(*LINE) > F.col("first")).select(*LINE, F.col("first").alias("earlier"))
    near = _set_links(measured, sets, documents).groupBy(*LINE)
    near = near.agg(F.min(F.struct(F.col("earlier_doc_id").alias("doc_id"), F.col("earlier_line_no").alias("line_no"))).alias("earlier"))
    return equal.unionByName(near).select(
        *LINE, F.col("earlier").getField("doc_id").alias("earlier_doc_id"), F.col("earlier").getField("line_no").alias("earlier_line_no")
    )


def line_classes(documents: DataFrame) -> DataFrame:
    """Every line that matches another one, with its class and all links between different lines.

    Lines match as in ``repeated_lines``. Lines with equal shingle sets are given
    by the first of them, ``first_doc_id`` and ``first_line_no``. ``n_links`` is
    the number of different sets that match the line's own. A class is what hangs
    together over links, named by its first line, ``class_doc_id`` and
    ``class_line_no``. The first line of a set has one row for each matching set
    that begins earlier, whose first line is ``near_doc_id`` and ``near_line_no``.
    These are null in the one row of any other line. ``removed`` says whether any
    earlier line matches.
    """
    measured = _measured(documents)
    firsts = _sets(measured)
    links = _set_links(measured, firsts, documents)

    ends = links.select("set_key", F.struct(*LINE).alias("first")).unionByName(
        links.select(
            F.col("earlier_set_key").alias("set_key"),
            F.struct(F.col("earlier_doc_id").alias("doc_id"), F.col("earlier_line_no").alias("line_no")).alias("first"),
        )
    )
    alone = firsts.filter("copies > 1").select("set_key", "first", F.lit(0).alias("link"))
    sets = ends.withColumn("link", F.lit(1)).unionByName(alone).groupBy("set_key")
    sets = sets.agg(F.min("first").alias("first"), F.sum("link").alias("n_links"))
    found = connected_components(links.select(F.col("set_key").alias("a"), F.col("earlier_set_key").alias("b")))
    sets = sets.join(found, F.col("set_key") == F.col("node"), "left")
    sets = staged(sets.select("set_key", "first", "n_links", F.coalesce("component", "set_key").alias("root")), "linked-sets")
    classes = sets.groupBy("root").agg(F.min("first").alias("class"))
    lines = measured.select(*LINE, "set_key").join(sets.join(classes, "root"), "set_key")

    near = links.select(
        *LINE, F.col("earlier_doc_id").alias("near_doc_id"), F.col("earlier_line_no").alias("near_line_no")
    )
    return lines.join(near, LINE, "left").select(
        *LINE,
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        F.col("class.doc_id").alias("class_doc_id"),
        F.col("class.line_no").alias("class_line_no"),
        "n_links",
        "near_doc_id",
        "near_line_no",
        (F.col("near_doc_id").isNotNull() | (F.struct(*LINE) > F.col("first"))).alias("removed"),
    )


def drop_repeated_lines(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """The documents without the lines that ``repeats`` names, other columns as they were.

    A document that had words and loses the last of them goes altogether;
    documents without repeats stay as they are.
    """
    gone = staged(repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone_lines")), "gone-lines")
    affected, untouched = split_by_keys(documents, gone)
    gone = gone.select(F.col("doc_id").alias("gone_doc_id"), "gone_lines")
    # The other columns in a single one, so that their names can't clash.
    others = F.struct(*(F.col(c) for c in documents.columns if c != "text")).alias("others")
    both = affected.select("doc_id", "text", others)
    both = both.join(gone, both["doc_id"] == gone["gone_doc_id"], "left")
    # A map lookup per line would be slow for long documents; set difference is not.
    rest = F.expr(
        r"""CASE WHEN gone_lines IS NULL THEN text ELSE
              transform(array(split(text, '\n')), l -> array_join(transform(
                array_except(sequence(0, size(l) - 1), gone_lines), i -> l[i]), '\n'))[0] END"""
    )
    kept = both.withColumn("text", rest).filter(r"gone_lines IS NULL OR text RLIKE '[^ \\t\\n\\u000b\\f\\r]'")
    columns = [F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in documents.columns]
    return kept.select(*columns).unionByName(untouched)
