"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and long paths converge in few steps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from navlake.operators.skew import salted_join
from navlake.sources.folders import materialize


def connected_components(
    input_edges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Given edges (`id`, `other_id`), map each `id` to its `root`, the lowest id in its component.

    Root nodes are omitted. Every step is materialized to shared storage, which truncates the
    lineage and tolerates executor loss.
    """
    edges = _materialize_edges(input_edges, group_cols, "id", "other_id")
    while not _is_star_forest(edges, group_cols):
        edges = _small_star(_large_star(edges, group_cols), group_cols)
    return edges.selectExpr(*group_cols, "high AS id", "low AS root")


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect every node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges, group_cols).withColumnRenamed("high", "low")
    joined = salted_join(
        edges, min_neighbours, [*group_cols, "low"], spread_by=["high"], how="left"
    )
    return _materialize_edges(joined, group_cols, "high", "coalesce(lowest, low)")


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect every node and its lower neighbours to the lowest of them."""
    min_neighbours = _min_neighbours(edges, group_cols)
    joined = salted_join(
        edges, min_neighbours, [*group_cols, "high"], spread_by=["low"]
    )
    return _materialize_edges(
        joined, group_cols, "IF(low = lowest, high, low)", "lowest"
    )


def _min_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "high").agg(F.min("low").alias("lowest"))


def _materialize_edges(
    df: DataFrame, group_cols: Sequence[str], src: str, dst: str
) -> DataFrame:
    endpoints = (f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low")
    return materialize(
        df.selectExpr(*group_cols, *endpoints).filter("high != low").distinct()
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    return (
        edges.selectExpr(
            *group_cols, "stack(2, high, true, low, false) AS (node, is_high)"
        )
        .groupBy(*group_cols, "node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
