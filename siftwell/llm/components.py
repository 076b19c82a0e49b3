"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from siftwell.operators.joins import lookup_join
from siftwell.runtime import materialize


def _with_parent(edges: DataFrame, node_col: str) -> DataFrame:
    """Add a ``parent`` column holding the minimum of the node in ``node_col`` and its neighbours."""
    parents_df = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )
    return lookup_join(edges, parents_df, [node_col], "left").withColumn(
        "parent", coalesce("parent", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_parent(edges, "low").select("high", col("parent").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        _with_parent(edges, "high")
        .select(child.alias("high"), col("parent").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum(1 - col("side")) + F.max("side")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").isEmpty()


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted from the result. Each step is materialized, and a node's
    neighbours are never collected into a single task.
    """
    node_cols = edge_list.columns
    oriented_df = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(oriented_df.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")
