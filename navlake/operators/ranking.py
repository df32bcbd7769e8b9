"""Exact ranks and quantiles within peer groups of any size.

A group that fits in one task is sorted there. Above `spark.navlake.maxGroupRows`, every group is
split into narrow buckets by value. Buckets are sorted independently and offset by the size of the
preceding buckets. Hot values are only counted, and their rows stay distributed across tasks.
Both strategies produce the same rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, count, expr

from navlake.functions.numbers import double_literal
from navlake.operators.skew import max_group_size
from navlake.settings import GROUP_ROWS
from navlake.sources.folders import materialize

# Non-decreasing in the value, with 1024 buckets per power of two. It needs no sampling, so buckets
# are deterministic across task retries. The magnitude of a double lies within 2 ** ±1075.
_BUCKET_EXPR = """coalesce(
    int(nanvl(signum(_value), 1)) * int(1024 * (least(log2(abs(_value)), 1075) + 1075)), 0)"""


def rank_among_peers(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, str],
    id_cols: Sequence[str] = ("fund",),
    max_peers: int | None = None,
    keys_only: bool = False,
    prepartitioned: bool = False,
) -> DataFrame:
    """Add `<name>_rank`, `<name>_peers` and `<name>_pct` for each named SQL measure.

    The rank counts the group's rows whose value is at most this row's, so ties take the highest
    rank and the largest value has a percentile of 1. Null values are neither ranked nor counted.
    `id_cols` identifies a row within its group. `max_peers` is an upper bound on the size of a
    group; without it the groups are counted first.

    With `keys_only`, only `group_cols`, `id_cols` and the rank columns are returned. Spark then
    sorts once instead of once per measure, and skips the shuffle if the input is `prepartitioned`,
    with each group in a single partition.
    """
    if not _groups_fit_one_task(df, group_cols, max_peers):
        ranked = _rank_with_buckets(
            _materialize_by_group(df, group_cols), group_cols, measures, id_cols
        )
    elif keys_only:
        ranked = _rank_with_arrays(df, group_cols, measures, id_cols, prepartitioned)
    else:
        ranked = _rank_with_window(df, group_cols, measures)
    rank_exprs = (
        column
        for name in measures
        for column in (
            f"{name}_rank",
            f"{name}_peers",
            f"try_divide({name}_rank, {name}_peers) AS {name}_pct",
        )
    )
    return ranked.selectExpr(
        *([*group_cols, *id_cols] if keys_only else df.columns), *rank_exprs
    )


def peer_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
    max_peers: int | None = None,
) -> DataFrame:
    """Compute the named quantiles and value count `peers` per group and `measure` with values.

    Quantiles are exact and interpolate linearly between the two nearest values.
    """
    if _groups_fit_one_task(df, group_cols, max_peers):
        return _quantiles_with_arrays(df, group_cols, measures, quantiles)
    materialized = _materialize_by_group(df.select(*group_cols, *measures), group_cols)
    return _quantiles_with_buckets(materialized, group_cols, measures, quantiles)


def _groups_fit_one_task(
    df: DataFrame, group_cols: Sequence[str], max_peers: int | None
) -> bool:
    max_size = max_group_size(df, group_cols) if max_peers is None else max_peers
    return max_size <= GROUP_ROWS.get(df.sparkSession)


def _materialize_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Materialize evenly sized files clustered by group, so bucket counts combine map-side."""
    return materialize(df.hint("rebalance", *group_cols))


def _rank_with_window(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    # The last group column has the highest cardinality, and a sort compares its first key fastest.
    partition_by = f"PARTITION BY {', '.join(reversed(group_cols))}"
    ranked = df.selectExpr(
        "*", *(f"double({sql}) AS _{name}" for name, sql in measures.items())
    )
    # Replace each value with its rank, so all sorts share a row layout and reuse generated code.
    for name in measures:
        rank_expr = f"double(count(_{name}) OVER ({partition_by} ORDER BY _{name}))"
        ranked = ranked.selectExpr(
            f"* EXCEPT (_{name})", f"IF(_{name} IS NULL, NULL, {rank_expr}) AS _{name}"
        )
    return ranked.selectExpr(
        *df.columns,
        *(f"bigint(_{name}) AS {name}_rank" for name in measures),
        *(f"count(_{name}) OVER ({partition_by}) AS {name}_peers" for name in measures),
    )


def _rank_with_arrays(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, str],
    id_cols: Sequence[str],
    prepartitioned: bool,
) -> DataFrame:
    """Sort rows by group, then rank the values of each group and measure with NumPy."""
    key_cols = [*group_cols, *id_cols]
    measure_names = list(measures)
    sort_cols = list(reversed(group_cols))
    rank_cols = [
        f"{name}_{suffix}" for name in measure_names for suffix in ("rank", "peers")
    ]

    def find_group_starts(table: pa.Table) -> np.ndarray:
        if not prepartitioned:
            return np.flatnonzero(table["_place"].to_numpy() == 1)
        codes = [
            table[name].combine_chunks().dictionary_encode("encode").indices
            for name in group_cols
        ]
        return np.flatnonzero(
            np.diff([c.to_numpy() for c in codes], prepend=-1).any(axis=0)
        )

    def rank_groups(table: pa.Table) -> pa.Table:
        columns = table.select(key_cols).columns
        boundaries = [*find_group_starts(table), len(table)]
        for name in measure_names:
            values = table[f"_{name}"].to_numpy()
            not_null = table[f"_{name}"].is_valid().to_numpy()
            ranks, peer_counts = np.zeros((2, len(table)), np.int64)
            for start, end in zip(boundaries, boundaries[1:]):
                indices = start + np.flatnonzero(not_null[start:end])
                indices = indices[values[indices].argsort()]
                sorted_values = values[indices]
                ranks[indices], peer_counts[start:end] = sorted_values.searchsorted(
                    sorted_values, "right"
                ), len(indices)
            columns += [pa.array(ranks, mask=~not_null), pa.array(peer_counts)]
        return pa.table(columns, names=[*key_cols, *rank_cols])

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A group can span batches, so buffer each batch's last group until it is complete.
        pending = []
        for batch in batches:
            if last_start := find_group_starts(pa.table(batch)).max(initial=0):
                yield from rank_groups(
                    pa.Table.from_batches([*pending, batch[:last_start]])
                ).to_batches()
                pending = []
            pending.append(batch[last_start:])
        if pending:
            yield from rank_groups(pa.Table.from_batches(pending)).to_batches()

    value_exprs = [f"double({sql}) AS _{name}" for name, sql in measures.items()]
    if not prepartitioned:
        # The window shuffles each group into one partition and marks its first row.
        partition_key = ", ".join(sort_cols)
        value_exprs.append(
            f"row_number() OVER (PARTITION BY {partition_key} ORDER BY {sort_cols[0]}) AS _place"
        )
    sorted_df = df.selectExpr(*key_cols, *value_exprs).sortWithinPartitions(*sort_cols)
    schema = df.selectExpr(
        *key_cols, *(f"bigint(NULL) AS {name}" for name in rank_cols)
    ).schema
    return sorted_df.mapInArrow(rank_partition, schema)


def _rank_with_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, str],
    id_cols: Sequence[str],
) -> DataFrame:
    """Compute sub-bucket offsets for all measures at once, then rank with one shuffle per measure."""
    measure_key = [*group_cols, "_measure"]
    measures_sql = ", ".join(f"double({sql})" for sql in measures.values())
    values = _with_value_bucket(
        df.selectExpr(
            *group_cols, f"posexplode(array({measures_sql})) AS (_measure, _given)"
        )
    )
    hot_values = broadcast(materialize(_find_hot_values(values, measure_key)))
    sub_buckets = _split_buckets_at_hot_values(values, hot_values, measure_key)
    offsets = materialize(
        _offsets(sub_buckets, measure_key, ["_slice", "_piece", "_ways"])
    )
    salted_offsets = offsets.selectExpr(
        "* EXCEPT (_ways)", "explode(sequence(0, _ways - 1)) AS _salt"
    )

    salted_key = ["_slice", "_piece", "_salt", *group_cols]
    local_rank = (
        f"count(_given) OVER (PARTITION BY {', '.join(salted_key)} ORDER BY _value)"
    )
    rank_expr = f"IF(_given IS NULL, NULL, _below + IF(_ways > 1, _size, {local_rank}))"
    ranked = df
    for i, (name, sql) in enumerate(measures.items()):
        bucketed = _with_value_bucket(
            ranked.selectExpr("*", f"double({sql}) AS _given")
        )
        ranked = (
            _split_buckets_at_hot_values(
                bucketed, hot_values.filter(f"_measure = {i}"), group_cols
            )
            .selectExpr("*", f"pmod(hash({', '.join(id_cols)}), _ways) AS _salt")
            .join(
                salted_offsets.filter(f"_measure = {i}").hint("shuffle_hash"),
                salted_key,
            )
            .selectExpr(
                *ranked.columns, f"{rank_expr} AS {name}_rank", f"peers AS {name}_peers"
            )
        )
    return ranked


def _with_value_bucket(df: DataFrame) -> DataFrame:
    """Add `_value` and its bucket, `_slice`. Nulls go in the zero bucket but do not count as peers."""
    filled = df.selectExpr("*", "coalesce(_given, 0D) AS _value")
    return filled.selectExpr("*", f"{_BUCKET_EXPR} AS _slice")


def _find_hot_values(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find, per bucket, the values exceeding the per-task row limit and the task count they need.

    Hot values, like the oversized buckets containing them, number at most total rows / row limit.
    """
    max_rows = GROUP_ROWS.get(values.sparkSession)
    bucket_key = [*group_cols, "_slice"]
    oversized_buckets = (
        values.groupBy(*bucket_key).count().filter(f"count > {max_rows}")
    )
    return (
        values.join(broadcast(oversized_buckets), bucket_key, "left_semi")
        .groupBy(*bucket_key, "_value")
        .count()
        .filter(f"count > {max_rows}")
        .groupBy(*bucket_key)
        .agg(
            collect_list("_value").alias("_crowded"),
            expr(f"int(ceil(max(count) / {max_rows})) AS _tasks"),
        )
    )


def _split_buckets_at_hot_values(
    values: DataFrame, hot_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Isolate each hot value in its own sub-bucket (`_piece`) and set its salt count (`_ways`)."""
    sub_bucket_expr = "aggregate(_crowded, 0, (n, crowd) -> n + int(_value >= crowd) + int(_value > crowd))"
    return (
        values.join(hot_values, [*group_cols, "_slice"], "left")
        .selectExpr(
            *values.columns, "_tasks", f"coalesce({sub_bucket_expr}, 0) AS _piece"
        )
        .selectExpr("* EXCEPT (_tasks)", "IF(_piece % 2 = 1, _tasks, 1) AS _ways")
    )


def _offsets(
    values: DataFrame, group_cols: Sequence[str], bucket_cols: Sequence[str]
) -> DataFrame:
    """Count values in each bucket (`_size`), preceding buckets (`_below`) and its group (`peers`)."""
    group_window = Window.partitionBy(*group_cols)
    return (
        values.groupBy(*group_cols, *bucket_cols)
        .agg(count("_given").alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy(*bucket_cols)) - col("_size"),
        )
        .withColumn("peers", F.sum("_size").over(group_window))
    )


def _quantiles_with_arrays(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    array_exprs = (f"sort_array(collect_list({name})) AS {name}" for name in measures)
    return (
        df.groupBy(*group_cols)
        .agg(*map(expr, array_exprs))
        .unpivot(list(group_cols), list(measures), "measure", "ordered")
        .selectExpr("*", "bigint(size(ordered)) AS peers")
        .filter("peers > 0")
        .selectExpr(
            *group_cols,
            "measure",
            "peers",
            *_interpolation_exprs(quantiles, "ordered[{position}]"),
        )
    )


def _quantiles_with_buckets(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Count values per bucket, then search only the buckets that contain a quantile."""
    measure_key = [*group_cols, "measure"]
    bucket_key = [*measure_key, "_slice"]
    unpivoted = df.unpivot(list(group_cols), list(measures), "measure", "_given")
    values = _with_value_bucket(unpivoted.filter("_given IS NOT NULL"))
    contains_quantile = " OR ".join(
        f"ceil({position}) >= _below AND floor({position}) < _below + _size"
        for position in map(_quantile_position_expr, quantiles.values())
    )
    target_buckets = materialize(
        _offsets(values, measure_key, ["_slice"]).filter(contains_quantile)
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*bucket_key).orderBy("_value")
    )
    # Spark pushes the semi-join below the count when `target_buckets` is small enough to broadcast.
    return (
        values.groupBy(*bucket_key, "_value")
        .count()
        .join(target_buckets, bucket_key, "left_semi")
        .join(target_buckets, bucket_key)
        .withColumn("at_most", col("_below") + running_count)
        .groupBy(*measure_key, "peers")
        .agg(
            *map(
                expr,
                _interpolation_exprs(
                    quantiles, "min(IF(at_most > {position}, _value, NULL))"
                ),
            )
        )
    )


def _quantile_position_expr(fraction: float) -> str:
    return f"({double_literal(fraction)} * (peers - 1))"


def _interpolation_exprs(
    quantiles: Mapping[str, float], value_template: str
) -> list[str]:
    """Return SQL for each quantile, given a template for the value at a zero-based `position`."""
    exprs = []
    for name, fraction in quantiles.items():
        position = _quantile_position_expr(fraction)
        lower = value_template.format(position=f"floor({position})")
        upper = value_template.format(position=f"ceil({position})")
        exprs.append(f"{lower} + ({upper} - {lower}) * ({position} % 1) AS {name}")
    return exprs
