"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm._tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """The component of every node that ``pairs`` (columns ``a`` and ``b``) mentions.

    Returns ``node`` and ``root``, the smallest node of the component. Alternates two
    steps until nothing changes: each node ties its larger neighbours to the smallest
    one it knows, then ties itself and its smaller neighbours to it. Every step is a
    grouped minimum and a join, so a node with very many neighbours is no special
    case, and the number of steps grows with the logarithm of the graph.
    """
    edges = stored(
        pairs.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = stored(small.union(low.select("u", F.col("low").alias("v"))).distinct(), "edges")
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())
