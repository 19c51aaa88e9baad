"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; each link
    counts both ways. Every round ties a node's larger neighbours to its
    smallest neighbour, then its smaller ones, until every node hangs on its
    root. A hub with very many links is aggregated, never gathered.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "components")
    while not _flat(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
                                             .alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        edges = saved(small, "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _flat(edges: DataFrame) -> bool:
    """Whether each node hangs on one root, and no root hangs on another."""
    ends = edges.union(edges.select(F.col("v").alias("u"), "v"))
    return ends.groupBy("u").agg(F.min("v").alias("l"), F.max("v").alias("h")).where("l < h").isEmpty()
