"""Connected components of a graph that is a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, path: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Large-star and small-star steps alternate until nothing changes: each links
    the neighbours of a node to the smallest of them, so paths shrink quickly.
    A node's edges meet in one partition of a join, which adaptive execution
    splits when it outgrows the others. Every round's edges are written below
    ``path``. Edges with a null end are ignored, and a node whose
    only edge leads to itself is a component of its own.
    """
    spark = edges.sparkSession
    nodes = edges.where("a is not null and b is not null")
    current = nodes.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for k in range(1000):
        current.write.parquet(f"{path}/round-{k}")
        current = spark.read.parquet(f"{path}/round-{k}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = least.select("a", F.col("m").alias("b")).union(small).distinct()
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(found.select("component", "component")).union(
        nodes.where("a = b").select("a", "b")).groupBy("node").agg(F.min("component").alias("component"))
