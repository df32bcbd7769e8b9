"""Connected components of a document graph, computed per partition and then merged globally."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from navlake.operators.components import connected_components

EDGE_SCHEMA = "id bigint, other_id bigint"


def components(edges: DataFrame, links_per_task: int = 1 << 18) -> DataFrame:
    """Map each non-root `id` to its component `root`, given materialized edges (`id`, `other_id`).

    Edges are hashed into partitions of bounded size, and each partition is reduced to star graphs
    in memory. Merging the partitions then takes far fewer distributed iterations.
    """

    def to_star_edges(partition: pa.Table) -> pa.Table:
        nodes, roots = find_component_roots(
            partition["id"].to_numpy(), partition["other_id"].to_numpy()
        )
        return pa.table({"id": nodes, "other_id": roots})

    edges = edges.select("id", "other_id").filter("id != other_id")
    partition_id = pmod(
        xxhash64("id", "other_id"), lit(edges.count() // links_per_task + 1)
    )
    partitions = edges.distinct().withColumn("part", partition_id).groupBy("part")
    return connected_components(partitions.applyInArrow(to_star_edges, EDGE_SCHEMA), [])


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the minimum node in each one's component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    union_edges(roots, indices[: len(src)], indices[len(src) :])
    return nodes, nodes[roots]


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into `roots`, which maps each index to its component's minimum index."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
