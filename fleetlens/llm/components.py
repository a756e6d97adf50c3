"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); component is its smallest node.

    A large-star step points each node's larger neighbours at the smallest node of its
    neighbourhood, a small-star step its smaller ones, until nothing changes: a chain of n
    links takes about log n steps. The smallest neighbour comes from an aggregate that is
    joined back, so a node with very many links is split over tasks.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = stored(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(small.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .union(least.select("u", "m")).distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
