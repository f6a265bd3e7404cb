"""Connected components using iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veragauge.operators.grouping import broadcast_if_small
from veragauge.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``root``, the smallest node in its
    component. Nodes with only self-loops are omitted.

    In each iteration, a node takes its smallest neighbour as parent. The parent edge is shortcut to
    the grandparent, and all other edges move to their endpoints' parents (based on Liu and Tarjan,
    2019). Path lengths halve, so few iterations are needed, and no step collects all of a node's
    neighbours in one task.
    """
    edges = materialize(
        _canonicalize_edges(edges, *map(F.col, edges.columns), F.lit(True))
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_contract_edges(edges))
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return edges.drop("moved").union(roots).toDF("node", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = broadcast_if_small(
        materialize(edges.groupBy("high").agg(F.min("low").alias("up")))
    )
    with_parents = edges.join(parents.toDF("high", "parent"), "high")
    with_parents = with_parents.join(parents.toDF("low", "above_low"), "low", "left")
    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    moved = ~is_parent_edge | F.col("above_low").isNotNull()
    return _canonicalize_edges(with_parents, src, F.coalesce("above_low", "low"), moved)


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping duplicates and self-loops."""
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
