"""Change point detection for persistent shifts in a fund's residual volatility or category beta."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, unix_date

from navlake.domain import SERIES_KEY
from navlake.functions.dates import month_number
from navlake.operators.peer_moves import with_peer_move
from navlake.operators.series import growth_points, pack_series
from navlake.operators.skew import ensure_min_parallelism
from navlake.sources.folders import materialize

_STATISTIC_COLUMNS = (
    "volatility_before",
    "volatility_after",
    "beta_before",
    "beta_after",
    "evidence",
)
# Noise scales with the square root of the gap between prices. A single weekend is not counted.
_STEP_SCALE = "sqrt(greatest(datediff(nav_date, previous_date) - 2, 1))"
# A portfolio has at most a few share classes, and they all change together.
_SHARE_CLASSES = 4


class RegressionFit(NamedTuple):
    """A regression of growth on peer returns, for one segment or an array of segments."""

    beta: np.ndarray
    volatility: np.ndarray
    log_likelihood: np.ndarray


@dataclass(frozen=True)
class ChangePointCriteria:
    """Thresholds that a change point must meet to count as a change in a fund's style."""

    min_days: int = 60
    min_evidence: float = 25.0
    min_volatility_ratio: float = 1.75
    min_beta_shift: float = 0.35
    max_category_share: float = 0.1

    def kind(self, before: RegressionFit, after: RegressionFit) -> str | None:
        low_volatility, high_volatility = sorted([before.volatility, after.volatility])
        risk_changed = high_volatility >= self.min_volatility_ratio * low_volatility
        beta_changed = abs(after.beta - before.beta) >= self.min_beta_shift * max(
            1, abs(before.beta + after.beta) / 2
        )
        return (
            "both"
            if risk_changed and beta_changed
            else "risk" if risk_changed else "market_tie" if beta_changed else None
        )


def detect_style_changes(
    points: DataFrame, criteria: ChangePointCriteria = ChangePointCriteria()
) -> DataFrame:
    """Return one row per series and `change_date`; `changed` is `risk`, `market_tie` or `both`.

    Growth is regressed on the return of the category's other funds, so market-wide volatility does
    not count as a change. `beta` is the slope and `volatility` the residual standard deviation.
    `evidence` is the log-likelihood ratio of two regressions against one. Every observation is
    used, with multi-day returns scaled to one day, so a permanently stale price also counts as a
    change. Temporary shifts that revert do not. `category_wide` flags a change point shared by much
    of the category, which may reflect a change in the benchmark rather than in the fund.
    """

    def detect_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            changes = [
                (series.category, series.fund, series.day[position], *stats)
                for series in batch.itertuples()
                for position, *stats in _detect_series_changes(
                    series.growth, series.peer_move, criteria
                )
            ]
            if changes:
                yield pd.DataFrame(changes)

    daily_df = (
        with_peer_move(growth_points(points))
        .withColumns(
            {name: expr(f"{name} / {_STEP_SCALE}") for name in ("growth", "peer_move")}
        )
        .withColumn("day", unix_date("nav_date"))
    )
    packed_df = pack_series(daily_df, ["day", "growth", "peer_move"])
    eligible_df = materialize(packed_df.where(f"n_days >= {2 * criteria.min_days}"))
    stats_ddl = ", ".join(f"{name} double" for name in _STATISTIC_COLUMNS)
    changes_df = (
        ensure_min_parallelism(eligible_df)
        .mapInPandas(
            detect_in_partition,
            f"category string, fund string, day int, changed string, {stats_ddl}",
        )
        .selectExpr(
            *SERIES_KEY,
            "date_from_unix_date(day) AS change_date",
            "changed",
            *_STATISTIC_COLUMNS,
        )
    )
    return _flag_category_wide(materialize(changes_df), eligible_df, criteria)


def _flag_category_wide(
    changes_df: DataFrame, eligible_df: DataFrame, criteria: ChangePointCriteria
) -> DataFrame:
    """Add `category_wide`, which is true if many peers changed in the same or an adjacent month."""
    first_month, last_month = (
        month_number(f"date_from_unix_date(element_at(day, {i}))") for i in (1, -1)
    )
    with_month_df = changes_df.selectExpr(
        "*", f"{month_number('change_date')} AS month"
    )
    month_window = Window.partitionBy("category").orderBy("month").rangeBetween(-1, 1)
    # At most one row per category and calendar month, so safe to broadcast.
    category_wide_df = (
        eligible_df.selectExpr(
            "category", f"explode(sequence({first_month}, {last_month})) AS month"
        )
        .groupBy("category", "month")
        .agg(count("*").alias("funds"))
        .join(with_month_df.groupBy("category", "month").count(), ["category", "month"])
        .withColumn("breaks", F.sum("count").over(month_window))
        .where(
            f"breaks > greatest({_SHARE_CLASSES}, {criteria.max_category_share} * funds)"
        )
    )
    flagged_df = with_month_df.join(
        broadcast(category_wide_df), ["category", "month"], "left"
    )
    return flagged_df.selectExpr(
        *changes_df.columns, "breaks IS NOT NULL AS category_wide"
    )


def _detect_series_changes(
    growth: np.ndarray, peer_move: np.ndarray, criteria: ChangePointCriteria
) -> list[tuple]:
    """Return the position, kind and statistics of each change point in one series."""
    growth = _clip_outliers(growth, peer_move)
    terms = np.column_stack(
        [np.ones_like(growth), peer_move**2, peer_move * growth, growth**2]
    )
    prefix_sums = np.vstack([np.zeros(4), terms.cumsum(axis=0)])
    bounds = _merge_similar_segments(
        prefix_sums,
        [
            0,
            *_run_binary_segmentation(prefix_sums, 0, len(growth), criteria),
            len(growth),
        ],
        criteria,
    )
    fits = [_fit_segment(prefix_sums, start, end) for start, end in pairwise(bounds)]
    changes = []
    for i, (before, after) in enumerate(pairwise(fits), start=1):
        if all(
            criteria.kind(earlier, later)
            for earlier, later in product(fits[:i], fits[i:])
        ):
            stats = before.volatility, after.volatility, before.beta, after.beta
            evidence = _log_likelihood_ratio(prefix_sums, *bounds[i - 1 : i + 2])
            changes.append((bounds[i], criteria.kind(before, after), *stats, evidence))
    return changes


def _merge_similar_segments(
    prefix_sums: np.ndarray, bounds: list[int], criteria: ChangePointCriteria
) -> list[int]:
    """Prune splits that fail `criteria`, weakest first, as each removal affects its neighbours."""
    weak_splits = [
        (evidence, split)
        for start, split, end in zip(bounds, bounds[1:], bounds[2:])
        if (evidence := _log_likelihood_ratio(prefix_sums, start, split, end))
        < criteria.min_evidence
        or not criteria.kind(
            _fit_segment(prefix_sums, start, split),
            _fit_segment(prefix_sums, split, end),
        )
    ]
    if not weak_splits:
        return bounds
    return _merge_similar_segments(
        prefix_sums,
        [bound for bound in bounds if bound != min(weak_splits)[1]],
        criteria,
    )


def _run_binary_segmentation(
    prefix_sums: np.ndarray, start: int, end: int, criteria: ChangePointCriteria
) -> list[int]:
    """Split where the log-likelihood ratio is highest, then recurse into both sides."""
    candidates = np.arange(start + criteria.min_days, end - criteria.min_days + 1)
    evidence = _log_likelihood_ratio(prefix_sums, start, candidates, end)
    if evidence.max(initial=0) < criteria.min_evidence:
        return []
    split = candidates[evidence.argmax()]
    return [
        *_run_binary_segmentation(prefix_sums, start, split, criteria),
        split,
        *_run_binary_segmentation(prefix_sums, split, end, criteria),
    ]


def _log_likelihood_ratio(
    prefix_sums: np.ndarray, start: int, split: int | np.ndarray, end: int
) -> np.ndarray:
    split_log_likelihood = (
        _fit_segment(prefix_sums, start, split).log_likelihood
        + _fit_segment(prefix_sums, split, end).log_likelihood
    )
    return split_log_likelihood - _fit_segment(prefix_sums, start, end).log_likelihood


def _fit_segment(
    prefix_sums: np.ndarray, start: int | np.ndarray, end: int | np.ndarray
) -> RegressionFit:
    n_days, sum_xx, sum_xy, sum_yy = (prefix_sums[end] - prefix_sums[start]).T
    beta = sum_xy / np.maximum(sum_xx, 1e-18)
    variance = np.maximum((sum_yy - beta * sum_xy) / n_days, 1e-12)
    return RegressionFit(beta, np.sqrt(variance), -n_days * np.log(variance) / 2)


def _clip_outliers(
    growth: np.ndarray, peer_move: np.ndarray, window: int = 61
) -> np.ndarray:
    """Clip outliers by rolling median absolute residual so one bad price is not a change point."""
    expected = peer_move * (peer_move @ growth) / max(peer_move @ peer_move, 1e-18)
    residual_windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(np.abs(growth - expected), window // 2, mode="reflect"), window
    )
    threshold = 5 * np.median(residual_windows, axis=1)
    return np.where(
        growth == 0, 0, growth.clip(expected - threshold, expected + threshold)
    )
