"""Utilities for transferring rows between Spark and Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
_BATCH_ROWS = 512


class WorkerCache[Tool]:
    """Lazily build an object from a broadcast model, cached per Python worker across tasks."""

    def __init__(self, spark: SparkSession, model: Any, factory: Callable[[Any], Tool]):
        self._shared = spark.sparkContext.broadcast({"model": model})
        self._build = factory

    def get(self) -> Tool:
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["model"])
        return cache["tool"]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `partition_fn`, which takes and yields plain tuples."""
    output_schema = arrow_schema(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield from zip(
                    *(c.to_pylist() for c in batch.slice(start, _BATCH_ROWS).columns)
                )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_weight(
            partition_fn(iter_rows(batches)), _estimate_row_bytes, BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*rows), output_schema)
            ]
            yield pa.record_batch(columns, schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def chunk_by_weight[Item](
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Yield consecutive chunks of `items`, flushing when a chunk reaches `target_weight`."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_fn(item)
        if chunk_weight >= target_weight:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each has about `BATCH_BYTES` of text in `column`."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        _, start_indices = np.unique(offsets[:-1] // BATCH_BYTES, return_index=True)
        for start, end in zip(start_indices, [*start_indices[1:], len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets, rebased to 0."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat `data` and element `offsets`.

    This is the inverse of `flatten_bytes`, generalized to elements of any byte width.
    """
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _estimate_row_bytes(row: tuple) -> int:
    sized_values = (
        value for value in row if isinstance(value, (str, bytes, list, np.ndarray))
    )
    return BATCH_BYTES // 4096 + sum(map(len, sized_values))
