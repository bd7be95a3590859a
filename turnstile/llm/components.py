"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge from both of its ends."""
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(neighbours: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the smallest of them and ``a`` itself."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = neighbours.join(least, "a")
    if only_larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Nodes ``id`` and the smallest node ``component`` of their component, for edges ``a``-``b`` of longs.

    Every step links the larger, then the smaller neighbours of each node to the smallest one, until all
    nodes hang on their component's smallest. The number of steps grows with the logarithm of the graph's
    size. Only minima are gathered per node, so a node may have any number of neighbours. Each step is
    checkpointed. Loops and repeated edges do no harm; a node without an edge to another isn't returned.
    """
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        larger = _to_smallest(_directed(edges), only_larger=True).where("a <> b").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = _to_smallest(down, only_larger=False).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
