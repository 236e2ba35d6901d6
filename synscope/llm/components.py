"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.llm.frames import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest ``b``, as a table, so that a join with it can split a frequent ``a``."""
    return stored(links.groupBy("a").agg(F.min("b").alias("least")), "component_minima")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    ``links`` has two columns of longs, in either direction; repeated links and
    loops don't matter. A node without links has no row.

    Large-star and small-star steps alternate: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. That never
    adds links and ends with a star around the smallest node of each component,
    after a number of rounds that grows with the logarithm of its size. No
    neighbour list is ever gathered, and each round is stored.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stored(edges, "component_links")
    before = None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        edges = stored(large.distinct(), "component_links")
        small = edges.join(_to_smallest(edges), "a")
        edges = stored(
            small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", "least").toDF("a", "b")).distinct(),
            "component_links",
        )
