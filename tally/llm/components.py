"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.frames import stored


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's neighbours (``a`` to ``b``) with the smallest of them and the node itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(smallest, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` that is not its component's smallest.

    Rounds of large-star and small-star steps link each node to ever smaller ones until every
    component is one star. A node with very many links only adds rows to a join, which Spark
    can split, and each round starts from a stored table. Links with a null end count as none.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.where("a != b").where(links["a"].isNotNull() & links["b"].isNotNull()).distinct(), "links")
    before, now = None, _summary(edges)
    while now != before:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large)
        edges = stored(small.select("a", F.col("least").alias("b"))
                       .union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .where("a != b").distinct(), "links")
        before, now = now, _summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
