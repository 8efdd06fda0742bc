"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.session import materialize


def _to_smallest(edges: DataFrame, small: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger ones, or the others."""
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = both.join(least, "a")
    moved = tied.filter("b <> m" if small else "b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved.unionByName(least.filter("a <> m").select("a", F.col("m").alias("b"))) if small else moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` but those
    smallest ones.

    ``links`` has the columns ``a`` and ``b``.  Neighbours are tied to their smallest neighbour, in
    turn over larger and smaller nodes, until the edges are stars; a star of any size is summed up by
    ``min``, never gathered.  The steps grow with the logarithm of the longest path.
    """
    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                      F.least("a", "b").alias("b")).distinct(), "edges")
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    seen = mark(edges)
    while seen[0]:
        edges = materialize(_to_smallest(_to_smallest(edges, small=False), small=True), "edges")
        now = mark(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
