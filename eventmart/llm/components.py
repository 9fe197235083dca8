"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.sources.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of edges(a, b) the smallest node it can reach: (node, component).

    Alternates large-star and small-star steps, each a grouped minimum and a join, until the
    edges no longer change; the number of steps grows with the logarithm of the graph. A node
    with very many neighbours is only ever a join key, which adaptive execution can split.
    Edges with a null end are ignored, repeated edges and loops are harmless.
    """
    def settled(e: DataFrame) -> tuple[DataFrame, tuple]:
        e = cut_lineage(e.distinct())
        return e, tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = settled(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        )).alias("e")).select("e.*").where("a <> b")
        edges, after = settled(small)
        if after == state:
            break
        state = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
