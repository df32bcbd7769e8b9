"""Serialization and distributed aggregation of dense vectors and matrices.

Values are stored as raw doubles in binary columns, which the JVM transfers without deserializing.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

# Maximum number of partial matrices summed per task.
_FAN_IN = 16


def to_bytes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, dtype="<f8").tobytes()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty binary column of equal-length vectors into a matrix, one vector per row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def sum_matrices(matrices: Iterable[bytes]) -> np.ndarray:
    """Return the element-wise sum of encoded matrices as a flat array."""
    return sum(np.frombuffer(matrix, "<f8") for matrix in matrices)


def reduce_partials(
    partials: DataFrame, group_cols: Sequence[str], n_shards: int
) -> DataFrame:
    """Sum `matrix` across shards by tree reduction until each group has at most `_FAN_IN` rows."""

    def merge_partials(group_key: tuple, table: pa.Table) -> pa.Table:
        total = to_bytes(sum_matrices(table["matrix"].to_pylist()))
        return (
            table.select([*group_cols, "shard"])
            .slice(0, 1)
            .append_column("matrix", [[total]])
        )

    partials = partials.select(*group_cols, "shard", "matrix")
    while n_shards > _FAN_IN:
        n_shards = -(-n_shards // _FAN_IN)
        resharded = partials.withColumn("shard", col("shard") % n_shards)
        partials = resharded.groupBy(*group_cols, "shard").applyInArrow(
            merge_partials, partials.schema
        )
    return partials


def compute_principal_axes(vectors: DataFrame, n_components: int) -> np.ndarray | None:
    """Return the top `n_components` principal axes of the vectors as matrix columns.

    Each axis is oriented so the mean vector's projection is non-negative. Second moments are summed
    per partition, and their size depends only on the vector dimension. Returns None for empty input.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            partial = np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
            total = partial if total is None else total + partial
        if total is not None:
            yield pa.record_batch({"matrix": [to_bytes(total)]})

    partials = vectors.select("vector").mapInArrow(sum_moments, "matrix binary")
    shards = partials.withColumn("shard", spark_partition_id())
    reduced_rows = reduce_partials(shards, [], vectors.rdd.getNumPartitions()).collect()
    if not reduced_rows:
        return None
    total = sum_matrices(row.matrix for row in reduced_rows)
    total = total.reshape(-1, int(np.sqrt(total.size)))
    _, eigenvectors = np.linalg.eigh(total[:-1])
    axes = eigenvectors[:, ::-1][:, :n_components]
    return axes * np.where(total[-1] @ axes < 0, -1, 1)
