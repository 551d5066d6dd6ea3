"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from regstack.session import cut_lineage


def _pointed(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows of ``node`` and ``root``, the smallest node it is connected with.

    ``edges`` has columns ``u`` and ``v``.  Roots themselves, and nodes without an
    edge to another, have no row.  Each round joins every node's neighbours to the
    smallest of them, first for larger neighbours, then for smaller ones, until
    only stars are left.  What is joined is written first, so that both sides have
    an exchange of their own and Spark can split a node with many neighbours.
    """
    edges = cut_lineage(_pointed(edges))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
        edges = _pointed(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = cut_lineage(edges)
        least = cut_lineage(edges.groupBy("u").agg(F.min("v").alias("m")))
        small = edges.join(least, "u")
        edges = cut_lineage(_pointed(small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)))
