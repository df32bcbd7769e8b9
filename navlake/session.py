"""Helpers for creating and tuning a SparkSession and running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from navlake.settings import INPUT_BYTES, TASK_BYTES

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 6

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Above this, the overhead of tracking shuffle blocks outweighs the benefit of smaller tasks.
MAX_PARTITIONS = 1 << 18

TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Approximate ratio of shuffle size (prices and metrics) to Parquet size (prices only).
_SHUFFLE_EXPANSION_FACTOR = 8

BATCH_SIZE_KEYS = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.inMemoryColumnarStorage.batchSize",
)
_LARGE_ROWS_PER_BATCH = "16"

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_UNION_PARTITIONING_KEY = "spark.sql.unionOutputPartitioning"

SESSION_SETTINGS = {
    # Adaptive query execution (AQE) sizes the output files of table writes and splits skewed joins.
    "spark.sql.adaptive.enabled": "true",
    # Refreshes run similar plans for several tables, and streams do so for every micro-batch.
    # Together they generate far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Active `setting` overrides per (session, key), oldest first, each mapped to the value to restore.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = Lock()


def get_session(app_name: str = "navlake") -> SparkSession:
    """Get or create a SparkSession configured with `SESSION_SETTINGS`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the session's initial shuffle partition count to the input size.

    The count is never decreased. AQE coalesces small partitions.
    """
    _increase_initial_partitions(spark, input_bytes // INPUT_BYTES.get(spark))


def limit_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Cap the session's partition sizes for a highly compressed input of the given size.

    Spark sizes tasks by compressed bytes, so one task can receive many millions of rows. With the
    cap, larger inputs produce more tasks instead of larger ones. Sizes are never increased.
    """
    task_bytes = max(TASK_BYTES.get(spark), input_bytes // MAX_PARTITIONS)
    if input_bytes <= task_bytes:
        return
    for key in TASK_SIZE_KEYS:
        if task_bytes < _parse_byte_size(spark.conf.get(key)):
            spark.conf.set(key, task_bytes)
    _increase_initial_partitions(
        spark, input_bytes * _SHUFFLE_EXPANSION_FACTOR // task_bytes
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL config value.

    Contexts in different threads may exit in any order. The most recent active override takes
    precedence, and the last context to exit restores the original value.
    """
    token = object()
    with _OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        overrides = _ACTIVE_OVERRIDES.setdefault((spark, key), {})
        overrides[token] = previous_value
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            active_tokens = list(overrides)
            newer_tokens = active_tokens[active_tokens.index(token) + 1 :]
            previous_value = overrides.pop(token)
            if not overrides:
                del _ACTIVE_OVERRIDES[spark, key]
            if newer_tokens:
                overrides[newer_tokens[0]] = previous_value
            elif previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action finishes.

    Otherwise they remain until garbage collection and accumulate across a job's steps.
    """
    return setting(spark, SHUFFLE_CLEANUP_KEY, "true")


def disable_union_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable union output partitioning so each input runs in its own tasks.

    Otherwise Spark runs single-partition inputs together in one task.
    """
    return setting(spark, _UNION_PARTITIONING_KEY, "false")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the batch sizes of the Parquet reader and the in-memory cache.

    Default batches hold thousands of rows, or hundreds of MB per task when rows are full downloads.
    """
    read_conf, cache_conf = (
        setting(spark, key, _LARGE_ROWS_PER_BATCH) for key in BATCH_SIZE_KEYS
    )
    with read_conf, cache_conf:
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so straggler tasks do not block other actions."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _increase_initial_partitions(spark: SparkSession, n_partitions: int) -> None:
    n_partitions = min(n_partitions, MAX_PARTITIONS)
    current = spark.conf.get(
        INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if n_partitions > int(current):
        spark.conf.set(INITIAL_PARTITIONS_KEY, n_partitions)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as `1024`, `1024b` or `64MB`, into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
