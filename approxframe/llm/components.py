"""Connected components of a graph given as an edge table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or itself where that is smaller."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _rewire(edges: DataFrame) -> DataFrame:
    """One round: every node passes its smallest neighbour on to its larger, then to its smaller neighbours.

    Components stay as they are while paths to the smallest node get shorter; edges never
    grow in number.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = (both.join(_smallest_neighbour(both), "a").where("b > a and b <> low")
              .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    smaller = larger.join(_smallest_neighbour(larger), "a")
    return (smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smaller.select("a", F.col("low").alias("b"))).distinct())


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every node of an edge table ``(a, b)`` to the smallest node it is linked to.

    Returns ``(node, root)`` for nodes that are not their own root. Edges may repeat and
    run either way; an edge from a node to itself is ignored. Each round ends in a
    checkpoint, so the plan does not grow and a lost executor costs one round at most. The
    rounds end when one changes nothing; their number grows with the logarithm of the
    longest path.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    table = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(table)
    while before[0]:
        table = checkpointed(_rewire(table))
        after = state(table)
        if after == before:
            break
        before = after
    return table.select(F.col("a").alias("node"), F.col("b").alias("root"))
