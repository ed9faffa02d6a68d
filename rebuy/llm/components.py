"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.session import materialize


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Points every larger neighbour of a node at the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (both.join(least, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Points a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"),
                                                          F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of a link: the smallest node it reaches.

    ``links`` has two columns of comparable node ids, in either direction and
    with repeats.  Each step writes its edges under the checkpoint folder; the
    loop ends when a step changes nothing, which leaves one star a component.
    A link of a node to itself, or with a missing end, is ignored.
    """
    one, other = links.columns
    edges = materialize(links.select(F.greatest(one, other).alias("a"),
                                     F.least(one, other).alias("b"))
                        .filter(F.col(one).isNotNull() & F.col(other).isNotNull())
                        .filter("a != b").distinct(), "edges")
    before, now = None, _signature(edges)
    while now != before:
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
        before, now = now, _signature(edges)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
