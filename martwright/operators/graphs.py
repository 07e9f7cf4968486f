"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from martwright.operators.joins import join_per_key
from martwright.session import written_out


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood, including itself."""
    min_neighbors = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = join_per_key(
        edges.withColumnRenamed("low", "node"), min_neighbors, ["node"], "left"
    )
    return joined.select("high", coalesce("smallest", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return join_per_key(edges, min_neighbors, ["high"]).select(
        new_high.alias("high"), col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star center or a leaf with exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` with its ``component``, identified by the component's smallest node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The iteration count is logarithmic in the longest path, the edge count never
    grows, and no step collects a node's neighbors, so high-degree nodes are not a bottleneck.
    """
    ordered = edge_list.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = ordered.filter(col("high") != col("low"))
    while not _is_star_forest(edges):
        edges = written_out(_small_star(_large_star(edges)).distinct())
    self_loops = ordered.select(explode(array("high", "low")).alias("high")).withColumn(
        "low", col("high")
    )
    return (
        edges.union(self_loops)
        .groupBy(col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )
