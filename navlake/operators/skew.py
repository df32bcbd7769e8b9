"""Joins and window operations that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from navlake.settings import GROUP_ROWS


def max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Only small inputs are shuffled, since larger ones already use every core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to distribute their fact rows across tasks.

    Hot keys are detected with a pre-aggregated count, and only their `lookup` rows are replicated.
    The salt is a hash of the `spread_by` columns, so it is deterministic across task retries.
    """
    target_rows = rows_per_task or GROUP_ROWS.get(facts.sparkSession)
    # At most one hot key per `target_rows` fact rows: a million for two trillion rows by default.
    hot_keys = broadcast(
        facts.groupBy(*join_keys)
        .agg(expr(f"CAST(ceil(count(*) / {target_rows}) AS INT) AS _ways"))
        .filter("_ways > 1")
    )
    salt_expr = (
        f"CAST(pmod(xxhash64({', '.join(spread_by)}), coalesce(_ways, 1)) AS INT)"
    )
    salted = facts.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", expr(salt_expr)
    )
    replicated = lookup.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def with_predecessor(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    bucket_exprs: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `predecessor`, a struct of `value_cols` from the previous row with the same key.

    Equivalent to `lag`, without sorting all of a key's rows in one task. `order_by` must be unique
    within a key. `bucket_exprs` are SQL expressions, from finest to coarsest, that split the
    ordering into contiguous buckets. Predecessors are resolved within each bucket, and only its
    first and last rows move up a level to be matched with those of adjacent buckets.
    """
    value_struct = f"struct({', '.join(value_cols)})"
    result = df.selectExpr(
        "*", f"IF(false, {value_struct}, NULL) AS predecessor", "true AS _at_edge"
    )
    for bucket_expr in [*bucket_exprs, "0"]:
        # Interior rows are already resolved and stay in their finest bucket to avoid skew.
        window = f"""OVER (
            PARTITION BY {", ".join(key_cols)},
                IF(_at_edge, {bucket_expr}, NULL), IF(_at_edge, NULL, {bucket_exprs[0]})
            ORDER BY {", ".join(order_by)})"""
        result = result.selectExpr(
            *df.columns,
            f"coalesce(predecessor, lag({value_struct}) {window}) AS predecessor",
            f"_at_edge AND (lag(1) {window} IS NULL OR lead(1) {window} IS NULL) AS _at_edge",
        )
    return result.drop("_at_edge")
