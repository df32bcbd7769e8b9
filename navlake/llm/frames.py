"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract_all,
    struct,
)

from navlake.session import setting, scale_shuffle_partitions
from navlake.sources.folders import Folder, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES = 24 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, folder: str, name: str, key: str | None = None
) -> DataFrame:
    """Read `<name>.parquet`, scaling parallelism to its size.

    A large table increases the session's shuffle partitions. A table too small to be split is
    repartitioned by `key`, if given, to use all cores.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = Folder(spark, path).size()
    scale_shuffle_partitions(spark, size_bytes)
    if key and size_bytes < _SMALL_TABLE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, key)
    return df


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, treating null text as empty."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(coalesce(text, '') AS BINARY) AS text"
    )


def save(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage, clean up its shuffle files, and read it back.

    Materialized data survives executor loss. Spark also knows its size, so it broadcasts the data
    only if it is small, and can otherwise split a skewed join key across many tasks.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP, "true"):
        return materialize(df)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow per-document rows that will be joined to texts by id.

    These rows grow with the corpus, so they are never broadcast. Each task builds a hash table
    from its partition and probes it with the texts, which avoids sorting them.
    """
    return df.hint("shuffle_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_offsets(
    df: DataFrame,
    size_col: str,
    order_cols: Sequence[str],
    bucket: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size_col` per group, ordered by `order_cols`.

    `bucket` must be non-decreasing in that order. Buckets are summed separately and only their
    totals are combined, so no task sorts a whole group. `df` is read twice and should be
    materialized.
    """

    def exclusive_prefix_sum(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(column)

    key_cols = [*group_cols, "_section"]
    bucketed = df.withColumn("_section", bucket)
    bucket_offsets = save(
        bucketed.groupBy(*key_cols)
        .agg(F.sum(size_col).alias("_total"))
        .select(
            *key_cols,
            exclusive_prefix_sum("_total", group_cols, ["_section"]).alias("_base"),
        )
    )
    offset = col("_base") + exclusive_prefix_sum(size_col, key_cols, order_cols)
    return null_safe_join(bucketed, bucket_offsets, key_cols).select(
        *df.columns, offset.alias("offset")
    )


def find_first_occurrences(
    spans: DataFrame, key_cols: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest span (`first`) and the span count (`n_spans`) for each key.

    `first` is a struct of `doc_id`, `start`, `end` and any extra columns listed in `also`.
    """
    first_span = F.min(struct("doc_id", "start", "end", *also))
    return spans.groupBy(*key_cols).agg(
        first_span.alias("first"), count("*").alias("n_spans")
    )


def find_later_occurrences(
    spans: DataFrame, first_occurrences: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return spans that start after their key's first, as given by `find_first_occurrences`."""
    duplicate_keys = save(
        first_occurrences.filter("n_spans > 1").select(*key_cols, "first")
    )
    return (
        spans.join(duplicate_keys, list(key_cols))
        .filter("doc_id != first.doc_id OR start != first.start")
        .select("doc_id", "start", "end")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted `spans` array per `doc_id`."""
    window_spec = "PARTITION BY doc_id ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr("*", f"IF(start <= {prev_max_end}, NULL, start) AS opening")
        .selectExpr("doc_id", "end", f"max(opening) OVER ({window_spec}) AS start")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )
