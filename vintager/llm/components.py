"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.storage import stored


def _pointed_at_least(edges: DataFrame) -> DataFrame:
    """Every neighbour of a node beside the least of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(least.hint("merge"), "a")


def component_roots(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has two columns of node keys, in any direction, with repeats and
    self-links allowed. Returns ``(node, root)`` for every node that is not itself a
    root; a node without a row is its own root, so an empty table gives no rows.

    Each round hangs the larger neighbours of every node on its least neighbour, then
    does the same with the smaller ones. All work is grouped minima and equi-joins, so
    a node with very many links costs one row per task before the shuffle and a join
    that adaptive execution can split. The joins are merge joins, since broadcasts of links,
    two in each round, would fill the driver before it lets go of them.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct(), "links"
    )
    before = None
    while True:
        mark = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            _pointed_at_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        near = _pointed_at_least(larger)
        smaller = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(near.select("a", F.col("low")))
        edges = stored(smaller.filter("a <> b").distinct(), "links")
