"""Non-dominated sorting into Pareto frontiers of gain versus cost, for groups of any size.

A point's layer is the length of the longest dominance chain that ends at it. A large group is
partitioned by rank into a grid whose rows and columns each fit in one task. A cell depends only on
a small boundary summary from the cell above it and the cell to its left, so all cells on one
anti-diagonal run in parallel.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame

from navlake.operators.ranking import rank_among_peers
from navlake.operators.skew import max_group_size, salted_join
from navlake.settings import GROUP_ROWS
from navlake.sources.folders import materialize

# Sentinel rank for a summary point that precedes the receiving cell's entire row or column.
_BEFORE = -1
# Cells are processed in a Python loop, so the row limit is far lower than for a JVM sort.
_CELL_ROWS = 200_000


def with_frontier_layer(
    df: DataFrame,
    group_cols: Sequence[str],
    gain: str,
    cost: str,
    id_cols: Sequence[str] = ("fund",),
) -> DataFrame:
    """Add `layer`: 1 if a row is non-dominated in its group, else 1 + its dominators' highest layer.

    A row dominates another if its gain is no lower, its cost is no higher, and at least one differs.
    """
    df = materialize(df)
    cell_size = min(GROUP_ROWS.get(df.sparkSession), _CELL_ROWS)
    max_peers = max_group_size(df, group_cols)
    grid_size = max(1, -(-max_peers // cell_size))
    distinct_points = df.select(*group_cols, gain, cost).distinct()
    points = _to_rank_space(
        distinct_points, group_cols, gain, cost, max_peers if grid_size == 1 else None
    )
    cells = points.selectExpr(
        "*",
        f"x DIV {cell_size} AS grid_row",
        f"y DIV {cell_size} AS grid_column",
        "0 AS layer",
    )
    if grid_size == 1:
        layers = _assign_layers(cells, group_cols).where(f"least(x, y) != {_BEFORE}")
    else:
        layers = _sweep_diagonals(cells, group_cols, grid_size)
    join_key = [*group_cols, gain, cost]
    return salted_join(
        df, layers.select(*join_key, "layer"), join_key, spread_by=id_cols
    ).select(*df.columns, "layer")


def _to_rank_space(
    points: DataFrame,
    group_cols: Sequence[str],
    gain: str,
    cost: str,
    max_peers: int | None,
) -> DataFrame:
    """Add unique ranks `x` and `y`, such that a point dominates exactly those greater in both."""
    ranked = points
    for axis, sort_key, tiebreaker in (
        ("x", f"-{gain}", cost),
        ("y", cost, f"-{gain}"),
    ):
        columns, id_cols = ranked.columns, [gain, cost]
        primary_ranks = rank_among_peers(
            ranked, group_cols, {"_first": sort_key}, id_cols, max_peers
        )
        tie_cols = [*group_cols, "_first_rank"]
        tie_ranks = rank_among_peers(
            primary_ranks, tie_cols, {"_tied": tiebreaker}, id_cols, max_peers
        )
        ranked = tie_ranks.selectExpr(
            *columns, f"_first_rank - _tied_peers + _tied_rank - 1 AS {axis}"
        )
    return ranked


def _sweep_diagonals(
    cells: DataFrame, group_cols: Sequence[str], grid_size: int
) -> DataFrame:
    partitioned = materialize(
        cells.selectExpr("*", "grid_row + grid_column AS diagonal"), ["diagonal"]
    )
    summaries = partitioned.drop("diagonal").limit(0)
    layer_dfs = []
    for diagonal in range(2 * grid_size - 1):
        wavefront = (
            partitioned.where(f"diagonal = {diagonal}")
            .drop("diagonal")
            .unionByName(summaries)
        )
        result = materialize(_assign_layers(wavefront, group_cols))
        layer_dfs.append(result.where(f"least(x, y) != {_BEFORE}"))
        summaries = result.where(
            f"least(x, y) = {_BEFORE} AND greatest(grid_row, grid_column) < {grid_size}"
        )
    return reduce(DataFrame.unionByName, layer_dfs)


def _assign_layers(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    by_cell = cells.groupBy(*group_cols, "grid_row", "grid_column")
    return by_cell.applyInPandas(_assign_cell_layers, cells.schema)


def _assign_cell_layers(cell: pd.DataFrame) -> pd.DataFrame:
    """Assign layers to a cell's points and append summaries for its two downstream cells.

    Points are scanned in `x` order while tracking the minimum `y` per layer as a step function.
    The cell below receives those steps; the cell to the right, the first `x` to reach each layer.
    """
    cell = cell.sort_values(["x", "y"])
    step_ys, step_layers, layers = [], [], []
    max_layer_by_x, max_layer = {}, 0
    for x, y, known_layer in zip(
        cell["x"].tolist(), cell["y"].tolist(), cell["layer"].tolist()
    ):
        index = bisect_right(step_ys, y)
        dominating_layer = step_layers[index - 1] if index else 0
        layer = known_layer or dominating_layer + 1
        layers.append(layer)
        if layer > dominating_layer:
            stale_steps = slice(
                bisect_left(step_ys, y), bisect_right(step_layers, layer)
            )
            step_ys[stale_steps], step_layers[stale_steps] = [y], [layer]
        if layer > max_layer:
            max_layer = max_layer_by_x[x] = layer

    def build_summary(grid_axis: str, **values: list[int] | int) -> pd.DataFrame:
        rows = cell.iloc[[0] * len(values["layer"])]
        return rows.assign(**values, **{grid_axis: rows[grid_axis] + 1})

    return pd.concat(
        [
            cell.assign(layer=layers)[cell["layer"] == 0],
            build_summary("grid_row", x=_BEFORE, y=step_ys, layer=step_layers),
            build_summary(
                "grid_column",
                x=list(max_layer_by_x),
                y=_BEFORE,
                layer=list(max_layer_by_x.values()),
            ),
        ]
    )
