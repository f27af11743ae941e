"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Each round points larger neighbours, then smaller ones, at the least node
    that their common neighbour sees, until every node points straight at the
    least one of its component.  Minima combine map-side, so a node with very
    many links is no burden to one task.  Every round is written to the
    checkpoint folder.  Links with a null end are ignored.
    """
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = smaller.union(least).distinct().checkpoint()
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.union(roots.select("node", "node")).toDF("node", "component")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
