"""Connected components, by contracting every component to a star.

Each pass links the larger neighbours of a node to its smallest neighbour,
then the smaller ones (the "large star, small star" alternation), so that
long chains shorten by a factor per pass rather than by one hop. A pass is
partial aggregates and joins over narrow edge rows: no node pairs are
enumerated, and no link or label reaches the Spark driver. It ends when
only stars are left; every pass is written to the shared checkpoint
directory, so a lost executor recomputes one pass only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.sources.catalog import fresh_dir


def _saved(edges: DataFrame) -> DataFrame:
    """Write the edges of a pass and read them back, in as few splits as their size needs."""
    path = fresh_dir(edges.sparkSession, "component-edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    ends = edges.select(F.col("_high").alias("_node"), F.lit(1).alias("_up"), F.lit(0).alias("_down")).unionByName(
        edges.select(F.col("_low").alias("_node"), F.lit(0).alias("_up"), F.lit(1).alias("_down"))
    )
    nodes = ends.groupBy("_node").agg((F.sum("_up") + F.max("_down")).alias("_roles"))
    return (nodes.agg(F.max("_roles")).first()[0] or 1) == 1


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds undirected links between two columns of one type. Links
    with a null end or of a node with itself are ignored. Returns
    (node, component) for nodes of components of two or more nodes.
    """
    edges = _saved(
        links.select(F.greatest(left, right).alias("_high"), F.least(left, right).alias("_low"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("_high") != F.col("_low")))
        .distinct()
    )
    while not _all_stars(edges):
        ends = edges.select(F.col("_high").alias("_node"), F.col("_low").alias("_other")).unionByName(
            edges.select(F.col("_low").alias("_node"), F.col("_high").alias("_other"))
        )
        smallest = ends.groupBy("_node").agg(F.min("_other").alias("_least"))
        large = (
            ends.filter(F.col("_other") > F.col("_node"))
            .join(smallest, "_node")
            .select(F.col("_other").alias("_high"), F.least("_node", "_least").alias("_low"))
            .distinct()
        )
        root = large.groupBy("_high").agg(F.min("_low").alias("_root"))
        edges = _saved(
            large.join(root, "_high")
            .filter(F.col("_low") != F.col("_root"))
            .select(F.col("_low").alias("_high"), F.col("_root").alias("_low"))
            .unionByName(root.select("_high", F.col("_root").alias("_low")))
            .distinct()
        )
    return edges.select(F.col("_high").alias("node"), F.col("_low").alias("component")).unionByName(
        edges.select(F.col("_low").alias("node"), F.col("_low").alias("component")).distinct()
    )


def connected_components(edges: DataFrame, key: str, value: str) -> DataFrame:
    """Label keys that share values, directly or through other keys.

    ``edges`` holds (key, value) pairs. Every key of a value is linked to the
    smallest key of that value, never to all others. Returns (key, component)
    for keys in components of two or more keys.
    """
    pairs = edges.select(key, value).distinct()
    smallest = pairs.groupBy(value).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_keys"))
    links = pairs.join(smallest.filter(F.col("_keys") >= 2).select(value, "_first"), value)
    return linked_components(links, key, "_first").withColumnRenamed("node", key)
