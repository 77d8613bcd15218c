"""Mixes the sources of a corpus to target weights, spread evenly over shards.

Each source's documents lie one after another in a random order, which gives
every word a place. The mix takes places up to the source's target, going
round again where the target exceeds the source, in blocks of equal length. A
splitting tree deals the blocks out: it halves the shards and draws, without
replacement, which half of all blocks goes left. That is a multivariate
hypergeometric draw of each source's quota, exact at every node. A shard then
takes the next blocks of each source in a second random order and shuffles them.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A source may be repeated so many times.
REPEATS = 3
#: Blocks of the whole mix, besides one begun block for each source. The tree works on their number alone.
BLOCKS = 8192
#: Parts of a source in which places are counted on their own; a power of two.
PARTS = 4096


def _random(*parts: str | int) -> str:
    return f"xxhash64({', '.join(map(str, parts))})"


def _targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Sources with their number, size and target.

    A target is the smaller of its limit and its weight's share. Taking sources
    by rising limit per weight, the share is what full ones before have left,
    and the true share is the largest such value.
    """
    weight = f"array({', '.join(map(str, weights))})[cast((source_no - 1) % {len(weights)} AS int)]"
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .selectExpr("*", "row_number() OVER (ORDER BY source ASC NULLS LAST) AS source_no")
        .selectExpr("*", f"{weight} AS weight", f"cast({REPEATS} * source_size AS double) AS most")
        .selectExpr(
            "*",
            """(sum(source_size) OVER () - coalesce(sum(most) OVER (ORDER BY most / weight, source_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
               / (sum(weight) OVER () - coalesce(sum(weight) OVER (ORDER BY most / weight, source_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS share""",
        )
        .selectExpr("source", "source_no", "source_size", "least(most, weight * max(share) OVER ()) AS target")
    )


def _placed(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Documents with ``begins``, the words before them in their source's random order."""
    sourced = sizes.join(targets.withColumnRenamed("source", "name"), F.expr("source <=> name")).drop("name")
    drawn = sourced.withColumn("draw", F.expr(_random("doc_id", "size", seed))).withColumn(
        "part", F.expr(f"shiftrightunsigned(draw, {64 - PARTS.bit_length() + 1})")
    )
    parts = drawn.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.selectExpr(
        "source_no", "part", "sum(part_size) OVER (PARTITION BY source_no ORDER BY part) - part_size AS before_part"
    )
    within = drawn.selectExpr(
        "*",
        """sum(size) OVER (PARTITION BY source_no, part ORDER BY draw, doc_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - size AS before_here""",
    )
    return within.join(parts, ["source_no", "part"]).withColumn("begins", F.expr("before_part + before_here"))


def _quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Blocks of each source for each shard, drawn down a binary tree of shards.

    At each node, numbered tickets stand for the blocks. A random half of them
    goes left, where the shards of the left half share them.
    """
    nodes = blocks.selectExpr("0 AS node", "source_no", "blocks")
    for level in range(shards.bit_length() - 1):
        order = _random("node", "source_no", "ticket", level, seed)
        tickets = nodes.withColumn("ticket", F.explode(F.expr("sequence(1, blocks)"))).selectExpr(
            "node",
            "source_no",
            f"row_number() OVER (PARTITION BY node ORDER BY {order}, source_no, ticket) AS place",
            "count(*) OVER (PARTITION BY node) AS tickets",
        )
        side = F.expr("node * 2 + if(2 * place <= tickets + node % 2, 0, 1)")
        nodes = tickets.groupBy(side.alias("node"), "source_no").agg(F.count("*").alias("blocks"))
    return nodes.withColumnRenamed("node", "shard")


def _dealt(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of every block: each takes its quota from the source's shuffled blocks."""
    quotas = (
        _quotas(blocks, shards, seed)
        .selectExpr("*", "sum(blocks) OVER (PARTITION BY source_no ORDER BY shard) AS last")
        .selectExpr("source_no", "shard", "explode(sequence(last - blocks + 1, last)) AS place")
    )
    shuffled = blocks.selectExpr("source_no", "explode(sequence(0, blocks - 1)) AS block").selectExpr(
        "*", f"row_number() OVER (PARTITION BY source_no ORDER BY {_random('source_no', 'block', seed)}, block) AS place"
    )
    return shuffled.join(quotas, ["source_no", "place"]).drop("place")


def word_count(text: str) -> Column:
    """Words of a text, which end at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_documents(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    shards: int = 8,
    seed: int = 11,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """What the mix takes of every document, and the shard that gets it.

    Sources have the ``weights`` in turn, by code point, null last. They share
    the corpus' words by weight; none is taken more than three times, and what
    it can't give is shared by the others. Returns one row for each time that a
    document is taken, or one with a null ``shard`` if it isn't: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target``, ``copy`` (from 0),
    ``words`` and ``shard``. ``words`` is less than ``size`` only for the document
    at which a source's target is reached: its first words are taken. Rows are
    sorted by shard and, inside it, at random.

    ``shards`` must be a power of two. The same rows give the same mix in any
    partitioning. Null texts have no words and are never taken; nor are texts
    without words. Repeated rows are documents of their own, null ids allowed.
    Only ``doc_id``, ``source`` and ``text`` are read, and the ``carried`` columns,
    such as a key of each row, which are returned as they are.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    sizes = staged(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), "source", word_count("text").alias("size"), *carried
        ),
        "sizes",
    )
    targets = staged(_targets(sizes, weights).withColumn("goal", F.expr("cast(round(target) AS long)")), "targets")
    total = targets.agg(F.sum("goal")).first()[0] or 0
    length = max(1, -(-total // BLOCKS))
    blocks = targets.filter("goal > 0").selectExpr("source_no", f"cast(ceil(goal / {length}) AS int) AS blocks")
    shard_of = staged(_dealt(blocks, shards, seed), "blocks")

    taken = _placed(sizes, targets, seed).selectExpr(
        "*",
        """explode_outer(if(size > 0 AND begins < goal,
             sequence(0L, (goal - begins - 1) div source_size), NULL)) AS copy""",
    )
    counted = taken.selectExpr(
        "*",
        "if(copy IS NULL, 0L, least(size, goal - begins - copy * source_size)) AS words",
        f"(begins + copy * source_size) div {length} AS block",
    )
    dealt = counted.join(shard_of, ["source_no", "block"], "left")
    mixed = dealt.withColumn("order", F.expr(_random("shard", "copy", "draw", seed)))
    return mixed.orderBy("shard", "order").select(
        "doc_id", "source", "size", "source_size", "target", "copy", "words", "shard", *carried
    )


def mixed_texts(documents: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: once, repeatedly or not at all, and always whole.

    The one document at which a source's target is reached is taken whole if
    that comes as near to the target as leaving it out. Columns are those of
    ``documents``. Both tables have the column ``key``, of which every document
    must have a value of its own.
    """
    taken = mix.filter("words > 0 AND 2 * words >= size").select(F.col(key).alias("mixed_key"))
    return documents.join(taken, documents[key] == taken["mixed_key"]).select(*documents.columns)
