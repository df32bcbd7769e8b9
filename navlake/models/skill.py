"""A two-way fixed effects model that separates fund skill from category-wide returns.

The model is `growth = series effect + date level`, fitted by least squares. Given the levels, each
effect is a simple mean. Substituting it leaves one normal equation per market day, regardless of
the number of funds. The equations are aggregated across tasks and solved directly, so funds that
are only weakly connected by overlapping dates are fitted as accurately as any others.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from navlake.domain import CROSS_SECTION_KEY, SERIES_KEY
from navlake.operators.matrices import sum_matrices, reduce_partials, to_bytes
from navlake.operators.series import growth_points, market_days, pack_series
from navlake.operators.skew import max_group_size
from navlake.settings import MATRIX_ROWS
from navlake.sources.folders import materialize


def fit_skill_effects(points: DataFrame) -> DataFrame:
    """Fit each series' `effect`, with a day-weighted mean of 0 over series connected by dates."""
    daily_growth = growth_points(points)
    indexed_growth = daily_growth.join(
        broadcast(market_days(daily_growth)), CROSS_SECTION_KEY
    )
    series = materialize(
        pack_series(indexed_growth, ["day_no", "growth", "market_days"]).withColumn(
            "market_days", expr("market_days[0]")
        )
    )
    n_shards = max(
        1,
        -(
            -max_group_size(series, ["category"])
            // MATRIX_ROWS.get(points.sparkSession)
        ),
    )
    partials = (
        series.withColumn("shard", pmod(F.hash("fund"), lit(n_shards)))
        .groupBy("category", "shard")
        .applyInPandas(
            _build_partial_equations, "category string, shard int, matrix binary"
        )
    )
    # Small enough to broadcast: one row per category, with one value per market day.
    levels = (
        reduce_partials(partials, ["category"], n_shards)
        .groupBy("category")
        .applyInPandas(_solve_levels, "category string, levels array<double>")
    )
    excess_expr = "zip_with(growth, day_no, (move, day) -> move - levels[day])"
    return series.join(broadcast(levels), "category").selectExpr(
        *SERIES_KEY,
        "n_days",
        f"aggregate({excess_expr}, 0D, (total, one) -> total + one) / n_days AS effect",
    )


def _build_partial_equations(shard: pd.DataFrame) -> pd.DataFrame:
    """Build a shard's day overlap matrix and its daily sums of demeaned and raw growth."""
    incidence = np.zeros((len(shard), shard["market_days"].iloc[0]))
    growth_sums, demeaned_sums = np.zeros((2, incidence.shape[1]))
    for row, days, growth in zip(incidence, shard["day_no"], shard["growth"]):
        row[days] = 1 / np.sqrt(len(days))
        growth_sums[days] += growth
        demeaned_sums[days] += growth - growth.mean()
    matrix = to_bytes(np.vstack([incidence.T @ incidence, demeaned_sums, growth_sums]))
    return shard[["category", "shard"]].head(1).assign(matrix=[matrix])


def _solve_levels(partials: pd.DataFrame) -> pd.DataFrame:
    flat = sum_matrices(partials["matrix"])
    equations = flat.reshape(-1, int(np.sqrt(flat.size)))
    overlap = equations[:-2]
    demeaned_sums = equations[-2]
    growth_sums = equations[-1]
    fund_counts = overlap.sum(axis=1)
    component_ids = _label_connected_days(overlap > 0)
    # Levels are identified only up to a constant per component: anchor its first day, then recentre.
    is_anchor = component_ids == np.arange(len(component_ids))
    levels = np.linalg.solve(np.diag(fund_counts + is_anchor) - overlap, demeaned_sums)
    residual_sums = np.bincount(component_ids, growth_sums - fund_counts * levels)
    levels += (
        residual_sums[component_ids]
        / np.bincount(component_ids, fund_counts)[component_ids]
    )
    return partials[["category"]].head(1).assign(levels=[levels])


def _label_connected_days(adjacency: np.ndarray) -> np.ndarray:
    component_ids = np.full(len(adjacency), -1)
    for root in range(len(component_ids)):
        frontier = [root] if component_ids[root] < 0 else []
        while len(frontier):
            component_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return component_ids
