"""Connected components of a graph of links, computed by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round hangs every node's neighbours under the smallest of them,
    first the larger ones, then the smaller ones, until nothing changes.
    The number of rounds grows with the logarithm of the longest chain.
    Links of a node to itself name a component of one.  Nulls are left out.
    """
    edges = stored(links.select("a", "b").dropna().distinct(), "links")
    alone = edges.filter("a = b").select("a", "b")
    before = None
    while True:
        both = edges.filter("a != b").select("a", "b").union(edges.filter("a != b").select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(low, "a")
        edges = stored(joined.select("a", F.col("low").alias("b"))
                       .union(joined.filter("b != low").select("b", "low")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = edges.union(edges.select("b", "b")).union(alone).toDF("node", "component")
    return found.groupBy("node").agg(F.min("component").alias("component"))
