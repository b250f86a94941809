"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.llm.shared import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node ``a`` that links (``a``, ``b``) connect to a smaller one, the smallest such node ``b``.

    Alternates large-star and small-star steps (Kiveris et al., 2014): each points a node's
    neighbours at the smallest of them, which about halves the distance to the root.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(links.where("a <> b").select(*larger).distinct(), "links")
    before, now = None, state(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = saved(edges, "large-star")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        near = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(near.union(least).distinct(), "small-star")
        before, now = now, state(edges)
    return edges
