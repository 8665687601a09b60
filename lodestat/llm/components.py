"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), long columns; the
    component is its smallest node.

    Alternates two steps until the edges stay the same: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The graph becomes one star per component in a few rounds.  Minima are
    taken map-side, and each round is checkpointed, so neither a node with very
    many edges nor a lost executor is a problem.  Self-loops count as nodes;
    edges with a null end are ignored.
    """
    nodes = edges.where("a is not null and b is not null")
    pairs = nodes.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct().checkpoint()
    alone = pairs.where("v = u").select(F.col("v").alias("node"))
    links, before = pairs.where("v > u"), None
    while True:
        both = links.union(links.select("u", "v"))
        low = both.groupBy("v").agg(F.min("u").alias("low")).select("v", F.least("low", "v").alias("low"))
        large = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("low").alias("u")).distinct()
        low = large.groupBy("v").agg(F.min("u").alias("low"))
        small = large.join(low, "v")
        links = small.select(F.explode(F.array(F.struct("v", F.col("low").alias("u")), F.struct(F.col("u").alias("v"), F.col("low").alias("u")))).alias("e")).select(
            "e.*").where("v > u").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = links.select(F.col("u").alias("node")).union(alone).distinct().join(members, "node", "left_anti")
    return members.unionByName(roots.withColumn("component", F.col("node")))
