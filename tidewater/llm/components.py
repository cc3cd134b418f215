"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import save_table


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links`` (two id columns): its component's
    smallest node.

    Links with a null end and self-links are ignored. Only edges are exchanged, one row per
    edge and step; a step never gathers the neighbours of a node. Every round is written to
    the shared folder, and rounds go on until the edges no longer change.
    """
    first, second = links.columns[:2]
    edges = links.select(F.col(first).alias("u"), F.col(second).alias("v")).where(
        F.col("u") != F.col("v"))
    edges = save_table(edges, "components")
    before = None
    while True:
        edges = save_table(small_star(large_star(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
