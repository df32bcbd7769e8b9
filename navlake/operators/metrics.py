"""Trailing returns, variances and positive rates over calendar-day windows.

A window of `days` days covers `days + 1` calendar days, and a day without a row counts as zero
growth. Those zeros are never materialised: every metric is computed from running totals at the
window boundaries. The cost per row does not depend on the window's length, and any number of
metrics share one shuffle and one sort.
"""

from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from navlake.domain import HORIZONS, QUARTER_DAYS, SERIES_KEY
from navlake.functions.numbers import split_for_exact_sum
from navlake.functions.windows import as_of, running_aggregate
from navlake.operators.series import with_category_latest

# Scale factor for reported variances, and the decimal places they are rounded to for comparison.
VARIANCE_SCALE = 100
VARIANCE_DECIMALS = 12

_DAY_GROWTH = "coalesce(growth, 0D)"
_GROWTH_PLACES = (24, 60)
_SQUARE_PLACES = (0, 36, 72)
# Squared deviations this small relative to the sum of squares are rounding error on constant growth.
_ZERO_TOLERANCE = "1E-12"
# Days since the series' first row. The lambda is deliberate: it keeps the totals out of whole-stage
# code generation, where they and the formulas would make one method too long for the JIT compiler.
_SERIES_AGE_SQL = (
    "transform(array(_first_date), first_date -> datediff(nav_date, first_date))[0]"
)


@dataclass(frozen=True)
class Metric:
    """A metric column computed in stages, each mapping column names to SQL expressions.

    `terms` are per-row values, `readings` are window expressions over them, `totals` are
    differences of readings, and `formula` gives the result. Intermediate columns with the same
    name are shared between metrics.
    """

    name: str
    formula: str
    readings: Mapping[str, str]
    terms: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)


def trailing_return(days: int, lag: int = 0, name: str | None = None) -> Metric:
    """Define the return on accumulated NAV over `days` days, ending `lag` days ago.

    A negative `lag` looks ahead. Each boundary uses the latest price as of that day. A missing or
    zero base price gives null.
    """
    end_col = _window_column_name("worth", lag)
    base_col = _window_column_name("worth", lag + days)
    return Metric(
        name or f"ret_{days}d",
        f"try_divide({end_col} - {base_col}, {base_col})",
        {end_col: as_of("acc_worth", lag), base_col: as_of("acc_worth", lag + days)},
    )


def rolling_variance(days: int, lag: int = 0, name: str | None = None) -> Metric:
    """Define the scaled sample variance of daily growth over a window ending `lag` days ago.

    The running totals are exact, so the result depends only on the window's rows. An incremental
    update therefore matches a full load bit for bit, and funds with equal prices tie.
    """
    sum_terms = {
        "growth": split_for_exact_sum(_DAY_GROWTH, _GROWTH_PLACES),
        "square": split_for_exact_sum(f"{_DAY_GROWTH} * {_DAY_GROWTH}", _SQUARE_PLACES),
    }

    def variance_expr(total: str, sum_sq: str) -> str:
        sum_sq_dev = f"({sum_sq} - {total} * {total} / {days + 1})"
        return f"IF({sum_sq_dev} <= {_ZERO_TOLERANCE} * {sum_sq}, 0D, {sum_sq_dev} / {days} * {VARIANCE_SCALE})"

    return _rolling_metric(name or f"var_{days}d", sum_terms, variance_expr, days, lag)


def positive_rate(days: int) -> Metric:
    """Define the fraction of a window's calendar days without a loss, including non-trading days."""
    sum_terms = {"losses": ["IF(growth < 0, 1, 0)"]}

    def rate_expr(loss_count: str) -> str:
        return f"({days + 1} - {loss_count}) / {days + 1}"

    return _rolling_metric(f"pos_{days}d", sum_terms, rate_expr, days)


def _rolling_metric(
    name: str,
    sum_terms: Mapping[str, Sequence[str]],
    formula: Callable[..., str],
    days: int,
    lag: int = 0,
) -> Metric:
    """Build a metric from window totals; null if the window starts before the series' first row.

    `sum_terms` gives, for each argument of `formula`, the components of the per-row value to sum.
    """
    terms, totals = {}, {}
    window_exprs = {"_first_date": running_aggregate("min(nav_date)")}
    for label, components in sum_terms.items():
        differences = []
        for i, sql in enumerate(components):
            term = f"{label}{i}"
            end_col = _window_column_name(term, lag)
            base_col = _window_column_name(term, lag + days + 1)
            terms[f"_{term}"] = sql
            window_exprs[end_col] = running_aggregate(f"sum(_{term})", lag)
            window_exprs[base_col] = running_aggregate(f"sum(_{term})", lag + days + 1)
            differences.append(f"({end_col} - coalesce({base_col}, 0))")
        totals[f"_{name}_{label}"] = " + ".join(differences)
    result_expr = f"IF(_age >= {lag + days}, {formula(*totals)}, NULL)"
    return Metric(
        name, result_expr, window_exprs, terms, {"_age": _SERIES_AGE_SQL, **totals}
    )


def _window_column_name(label: str, days_back: int) -> str:
    return f"_{label}_{'back' if days_back >= 0 else 'ahead'}_{abs(days_back)}"


# How many days ago each of the three earlier quarters ended.
_QUARTER_LAGS = {f"q{number}": QUARTER_DAYS * (number - 1) for number in (2, 3, 4)}

HORIZON_RETURNS = tuple(map(trailing_return, HORIZONS))
EARLIER_QUARTER_RETURNS = tuple(
    trailing_return(QUARTER_DAYS, lag, f"ret_{quarter}")
    for quarter, lag in _QUARTER_LAGS.items()
)
RETURNS = HORIZON_RETURNS + EARLIER_QUARTER_RETURNS
VARIANCES = tuple(map(rolling_variance, HORIZONS)) + tuple(
    rolling_variance(QUARTER_DAYS, lag, f"var_{quarter}")
    for quarter, lag in _QUARTER_LAGS.items()
)
POSITIVE_RATES = tuple(map(positive_rate, HORIZONS))
ALL_METRICS = RETURNS + VARIANCES + POSITIVE_RATES

# The longest lookback required by any of these windows.
LOOKBACK_DAYS = max(*HORIZONS, QUARTER_DAYS + max(_QUARTER_LAGS.values()))


def names(metrics: Iterable[Metric]) -> list[str]:
    return [metric.name for metric in metrics]


def with_metrics(nav: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Add one column per metric. Return metrics need `acc_worth`; the others need `growth`."""
    result = nav
    for stage_exprs in (
        ChainMap(*(metric.terms for metric in metrics)),
        ChainMap(*(metric.readings for metric in metrics)),
        ChainMap(*(metric.totals for metric in metrics)),
        {metric.name: metric.formula for metric in metrics},
    ):
        result = result.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in stage_exprs.items())
        )
    return result.selectExpr(*nav.columns, *names(metrics))


def compute_latest_returns(prices: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Compute trailing returns for each series that has a row on its category's latest date.

    Only one date is needed, so the prices are aggregated before the shuffle instead of sorted.
    """

    def nav_as_of(days_back: int) -> str:
        is_available = f"acc_worth IS NOT NULL AND datediff(category_latest, nav_date) >= {days_back}"
        return f"max_by(acc_worth, IF({is_available}, nav_date, NULL))"

    return_exprs = (
        f"try_divide({nav_as_of(0)} - {nav_as_of(days)}, {nav_as_of(days)}) AS ret_{days}d"
        for days in horizons
    )
    return (
        with_category_latest(prices)
        .groupBy(*SERIES_KEY, "category_latest")
        .agg(F.max("nav_date").alias("last_date"), *map(expr, return_exprs))
        .filter("last_date = category_latest")
        .drop("category_latest")
        .withColumnRenamed("last_date", "nav_date")
    )
