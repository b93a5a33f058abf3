"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpress.workspace import checkpoint_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each node to its least neighbour or itself."""
    near = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    moved = joined.where("b > a") if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.union(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` of all nodes of the links ``a, b`` that aren't the least of their component.

    Alternates large-star and small-star steps, which need a number of rounds
    that grows with the logarithm of the nodes. Each round is checkpointed, and no links reach the driver.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seal = lambda e: tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = None
    while (now := seal(edges)) != before:
        before = now
        if not now[0]:
            break
        edges = _stars(_stars(edges, True), False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
