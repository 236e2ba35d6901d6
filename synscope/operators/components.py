"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synscope.session import new_run_dir
from synscope.sources.sinks import write_and_reload


def _stored(df: DataFrame, name: str) -> DataFrame:
    """A round's table in the shared folder, so that a lost executor costs one round."""
    return write_and_reload(df.sparkSession, df, new_run_dir(df.sparkSession, name))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each ``a`` with its smallest ``b``, as a table, so that a join with it can split a frequent ``a``."""
    return _stored(links.groupBy("a").agg(F.min("b").alias("least")), "component_minima")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    ``links`` has two columns of one type that can be ordered, in either
    direction; text is ordered by code point. Repeated links and links with a
    null end don't matter. A node that only links to itself is its own component.

    Large-star and small-star steps alternate: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. That never
    adds links and ends with a star around the smallest node of each component,
    after a number of rounds that grows with the logarithm of its size.
    """
    a, b = links.columns
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    all_edges = _stored(ends.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "component_links")
    edges, before = all_edges.where("a > b"), None
    while True:
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        edges = _stored(large.distinct(), "component_links")
        small = edges.join(_to_smallest(edges), "a")
        edges = _stored(
            small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", "least").toDF("a", "b")).distinct(),
            "component_links",
        )
    alone = all_edges.where("a = b").select("a").join(edges.select("a"), "a", "left_anti")
    centres = edges.select("b").union(alone).distinct().toDF("node")
    return edges.toDF("node", "component").union(centres.select("node", "node"))
