"""Connected components of a link table, found by alternating star contractions.

Every round replaces links by links to smaller nodes, first towards a node's
larger neighbours (large star), then towards its smaller ones (small star).
The number of links never grows and the rounds grow with the logarithm of the
longest chain. Minima are combined before each shuffle and a node with very
many links sits on one side of a plain join, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged


def _point_to(links: DataFrame, roots: DataFrame, moved) -> DataFrame:
    return (
        links.join(roots, "a")
        .select(F.explode(moved).alias("link"))
        .select("link.a", "link.b")
        .filter("a > b")
        .distinct()
    )


def _link(a: str, b: str):
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    loops don't matter, links with a null end are ignored. Returns ``node`` and
    ``component`` for each node with a link to another one whose component is
    smaller than itself; all other nodes are their own component.
    """
    now = staged(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _point_to(both.filter("b > a"), roots, F.array(_link("b", "m")))
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        now = staged(_point_to(large, roots, F.array(_link("b", "m"), _link("a", "m"))), "links")
