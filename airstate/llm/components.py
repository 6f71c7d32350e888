"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.common import Rounds


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node among it and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.join(least, "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and ``root``; a node
    without a link to another has no row. Alternating the two hooking steps shortens all
    paths at once, so rounds grow with the logarithm of the longest chain. Every step is
    an aggregate and a join whose large keys Spark can split. Each round is written to
    the shared folder.
    """
    rounds = Rounds(links.sparkSession, "links")
    edges = rounds.store(links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        edges = rounds.store(_hook_smaller(_hook_larger(edges)))
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
