"""Sets of word shingles of every line, and the rarest shingles of each set.

Shingles are first counted over the whole corpus, in a fixed number of hash
buckets, so that each line can put its own in order of rarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets in which shingles are counted to order them by rarity.
RARITY_BUCKETS = 1 << 16

#: All blanks but the space. As in SQL text, where \f would be the letter f.
OTHER_BLANKS = r"\t\u000b\u000c\r"


def _words(text: str, blanks: str = OTHER_BLANKS) -> str:
    """SQL for the words of a text; splitting at a single character takes a third of the time of a pattern."""
    return f"array_remove(split(regexp_replace({text}, '[{blanks}]', ' '), ' '), '')"


def _shingle(width: int) -> str:
    """SQL for the hash of the shingle that begins at word ``i``; ``get`` gives null beyond the end, which hashes skip."""
    return f"xxhash64({', '.join(f'get(words, i + {k})' for k in range(width))})"


def line_shingles(line: str, width: int) -> Column:
    """The hashes of a line's different shingles; empty for a blank line.

    A line of fewer than ``width`` words is one shingle. The words are bound to a
    lambda variable so that they are split only once.
    """
    return F.array_distinct(
        F.expr(
            f"""transform(array({_words(line)}), words -> if(size(words) = 0, array(), transform(
                  sequence(0, greatest(size(words) - {width}, 0)), i -> {_shingle(width)})))[0]"""
        )
    )


def shingle_counts(texts: DataFrame, width: int) -> list[int]:
    """Number of shingles in each hash bucket; those that reach over a line's end are counted too."""
    words = texts.select(F.expr(_words("text", OTHER_BLANKS + r"\n")).alias("words"))
    places = words.select("words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {width}, 0))")).alias("i"))
    buckets = places.select(F.expr(f"{_shingle(width)} & {RARITY_BUCKETS - 1}").alias("bucket"))
    counts = [0] * RARITY_BUCKETS
    for bucket, n in buckets.groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def shingled_lines(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Every line of ``texts``: its set's key and size, and the rarest shingles of the set in order.

    Returns ``doc_id``, ``line_no`` (from 0), ``set_key``, ``members`` and
    ``rarest``; a blank line has no members. Different sets that reach the Jaccard
    ``similarity`` have one of these shingles in common. A shingle is a number
    whose high bits tell how frequent its bucket is and whose low 48 bits are the
    rest of its hash.
    """
    counts = ",".join(str(min(n, 32767)) for n in shingle_counts(texts, width))
    by_rarity = f"""transform(shingles, s -> shiftrightunsigned(s, 16) | shiftleft(
        get(cast(split('{counts}', ',') AS array<bigint>), cast(s & {RARITY_BUCKETS - 1} AS int)), 48))"""
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    sets = lines.select("doc_id", "line_no", line_shingles("line", width).alias("shingles"))
    ordered = sets.select(
        "doc_id",
        "line_no",
        F.xxhash64(F.sort_array("shingles")).alias("set_key"),
        F.size("shingles").alias("members"),
        F.sort_array(F.expr(by_rarity)).alias("ordered"),
    )
    needed = f"if(members = 0, 0, members - cast(ceil({similarity}BD * members) AS int) + 1)"
    return ordered.select("doc_id", "line_no", "set_key", "members", F.expr(f"slice(ordered, 1, {needed})").alias("rarest"))
