"""Per-fund performance reports: returns, dividends, drawdowns and risk.

Each report takes price points and requires a single shuffle on the series key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sqrt,
    stddev,
    when,
)

from navlake.domain import HORIZONS, SERIES_KEY, SERIES_DATE_KEY, YEAR_DAYS
from navlake.functions.numbers import double_literal, median_of_sorted
from navlake.functions.windows import (
    over_ordered_series,
    series_lag,
    running_aggregate,
    series_aggregate,
)
from navlake.operators.metrics import trailing_return, with_metrics
from navlake.operators.series import growth_points, with_growth

_PERIOD_KINDS = ("month", "quarter", "year")
_DAYS_PER_YIELD_YEAR = 365
_MAX_NEWTON_STEPS = 100


def period_returns(points: DataFrame) -> DataFrame:
    """Compute the close, low, high and return per calendar month, quarter and year.

    Returns are measured from the last price before each period, so monthly returns compound to
    the yearly return.
    """
    monthly_prices = (
        points.selectExpr("*", f"{series_lag('acc_worth')} AS previous_worth")
        .groupBy(*SERIES_KEY, expr("trunc(nav_date, 'month') AS month"))
        .agg(
            count("*").alias("points"),
            F.max("nav_date").alias("last_date"),
            max_by("acc_worth", "nav_date").alias("last_worth"),
            F.min("acc_worth").alias("low"),
            F.max("acc_worth").alias("high"),
            min_by("previous_worth", "nav_date").alias("base"),
        )
    )
    periods_sql = ", ".join(
        f"struct('{kind}' AS period_kind, trunc(month, '{kind}') AS period_start)"
        for kind in _PERIOD_KINDS
    )
    close_price = max_by("last_worth", "month")
    base_price = min_by("base", "month")
    return (
        monthly_prices.selectExpr("*", f"inline(array({periods_sql}))")
        .groupBy(*SERIES_KEY, "period_kind", "period_start")
        .agg(
            F.sum("points").alias("n_points"),
            F.max("last_date").alias("close_date"),
            close_price.alias("close_worth"),
            F.min("low").alias("low_worth"),
            F.max("high").alias("high_worth"),
            ((close_price - base_price) / base_price).alias("period_return"),
        )
    )


def infer_dividends(points: DataFrame) -> DataFrame:
    """Infer dividends from increases in the difference between accumulated and unit NAV.

    Prices have at most four decimal places, so smaller changes are treated as rounding error.
    """
    cumulative_dividends_sql = "(acc_worth - net_worth)"
    return (
        points.selectExpr(
            *SERIES_DATE_KEY,
            f"{series_lag('nav_date')} AS previous_date",
            f"{cumulative_dividends_sql} - {series_lag(cumulative_dividends_sql)} AS rise",
            f"{series_lag('net_worth')} AS previous_net",
        )
        .filter("rise >= 0.00005D")
        .selectExpr(
            *SERIES_DATE_KEY,
            "previous_date",
            "round(rise, 4) AS payout",
            "round(rise, 4) / previous_net AS payout_yield",
            f"{over_ordered_series('row_number()')} AS event_no",
        )
    )


def cumulative_wealth(points: DataFrame) -> DataFrame:
    """Compute wealth indices starting at 1, with dividends `reinvested` or `held` as cash."""
    running_window = Window.partitionBy("fund", "category").orderBy("nav_date")
    gain = col("acc_worth") - first("acc_worth").over(running_window)
    return with_growth(points).select(
        *SERIES_DATE_KEY,
        product(1 + col("growth")).over(running_window).alias("reinvested"),
        (1 + gain / first("net_worth").over(running_window)).alias("held"),
    )


def max_drawdowns(points: DataFrame) -> DataFrame:
    """Return each series' maximum drawdown with its dates, and its current drawdown."""
    # The field order makes max() select the largest drawdown, breaking ties by earliest date.
    drawdown_sql = (
        "IF(drawdown > 0, struct(drawdown, -unix_date(nav_date), nav_date, peak), NULL)"
    )
    at_peak_sql = "acc_worth >= deepest.peak"
    return (
        points.selectExpr("*", f"{running_aggregate('max(acc_worth)')} AS peak")
        .selectExpr("*", "(peak - acc_worth) / peak AS drawdown")
        .selectExpr("*", f"{series_aggregate(f'max({drawdown_sql})')} AS deepest")
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            expr(
                f"max(IF({at_peak_sql} AND nav_date < deepest.nav_date, nav_date, NULL))"
            ).alias("peak_date"),
            F.max("deepest.nav_date").alias("trough_date"),
            expr(
                f"min(IF({at_peak_sql} AND nav_date > deepest.nav_date, nav_date, NULL))"
            ).alias("recovery_date"),
            max_by("drawdown", "nav_date").alias("current_drawdown"),
        )
    )


def yearly_risk(points: DataFrame, n_quantiles: int = 20) -> DataFrame:
    """Compute volatility, risk-adjusted return and tail risk per series and year, not annualised.

    The tail is the worst `1 / n_quantiles` of daily returns. Years with fewer than `n_quantiles`
    observations are excluded.
    """
    year_window = Window.partitionBy("fund", "category", "nav_year").orderBy("growth")
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_tail = (row_number().over(year_window) - 1) * n_quantiles < count("*").over(
        full_window
    )
    sharpe_sql = (
        "IF(min(growth) < max(growth), try_divide(avg(growth), stddev(growth)), NULL)"
    )
    return (
        growth_points(points)
        .selectExpr(*SERIES_KEY, "year(nav_date) AS nav_year", "growth")
        .withColumn("tail_growth", when(in_tail, col("growth")))
        .groupBy(*SERIES_KEY, "nav_year")
        .agg(
            count("*").alias("n_days"),
            avg("growth").alias("mean_growth"),
            stddev("growth").alias("volatility"),
            expr(sharpe_sql).alias("reward_to_risk"),
            expr("sqrt(avg(IF(growth < 0, growth * growth, 0D)))").alias("downside"),
            F.max("tail_growth").alias("value_at_risk"),
            avg("tail_growth").alias("shortfall"),
        )
        .filter(f"n_days >= {n_quantiles}")
    )


def exponentially_weighted_volatility(
    points: DataFrame, decay: float = 0.94
) -> DataFrame:
    """Compute EWMA volatility and standardise each daily return by the previous volatility.

    The recurrence `v = decay * v + (1 - decay) * growth ** 2` is evaluated as a running sum of
    terms that are scaled up by step, then scaled back down. The scale factor resets every epoch
    to avoid overflow. Terms more than two epochs old underflow a double and are omitted.
    """
    epoch_steps = int(math.log(1e-200) / math.log(decay))
    epoch_decay = decay**epoch_steps
    scaled_terms = (
        growth_points(points)
        .selectExpr(
            *SERIES_DATE_KEY,
            "growth",
            f"{over_ordered_series('row_number()')} - 1 AS step",
        )
        .selectExpr(
            "*",
            f"step DIV {epoch_steps} AS epoch",
            f"pow({double_literal(decay)}, step % {epoch_steps}) AS scale",
        )
        .selectExpr(
            "*",
            f"IF(step = 0, 1D, {double_literal(1 - decay)}) * growth * growth / scale AS term",
        )
    )
    series_window = Window.partitionBy("fund", "category").orderBy("epoch")
    epoch_window = Window.partitionBy("fund", "category", "epoch").orderBy("step")

    def sum_epoch(lag: int):
        return coalesce(
            F.sum("term").over(series_window.rangeBetween(-lag, -lag)), lit(0.0)
        )

    prior_epochs_sum = (sum_epoch(2) * epoch_decay + sum_epoch(1)) * epoch_decay
    variance = (prior_epochs_sum + F.sum("term").over(epoch_window)) * col("scale")
    return scaled_terms.withColumn("volatility", sqrt(variance)).selectExpr(
        *SERIES_DATE_KEY,
        "growth",
        "volatility",
        f"try_divide(growth, {series_lag('volatility')}) AS surprise",
    )


def holding_period_stats(
    points: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Summarise holding-period returns across all purchase dates, per series and horizon."""
    forward_returns = [
        trailing_return(days, lag=-days, name=f"after_{days}") for days in horizons
    ]
    sorted_returns_sql = ", ".join(
        f"""struct({days} AS horizon,
            sort_array(collect_list(IF(days_left >= {days}, after_{days}, NULL))) AS outcomes)"""
        for days in horizons
    )
    return (
        with_metrics(points, forward_returns)
        .selectExpr(
            "*", f"datediff({series_aggregate('max(nav_date)')}, nav_date) AS days_left"
        )
        .groupBy(*SERIES_KEY)
        .agg(expr(f"array({sorted_returns_sql}) AS horizons"))
        .selectExpr(*SERIES_KEY, "inline(horizons)")
        .filter("size(outcomes) > 0")
        .selectExpr(
            *SERIES_KEY,
            "horizon",
            "bigint(size(outcomes)) AS n_purchases",
            "size(filter(outcomes, outcome -> outcome > 0)) / size(outcomes) AS win_share",
            "element_at(outcomes, 1) AS worst",
            f"{median_of_sorted('outcomes')} AS middle",
            "element_at(outcomes, -1) AS best",
        )
    )


def savings_plan_irr(points: DataFrame) -> DataFrame:
    """Compute the annual internal rate of return (IRR) of investing 1 at each month's first price.

    Series spanning less than a year are excluded. The log of the payments' future value is convex
    in the continuously compounded rate, so Newton's method converges monotonically from above.
    """
    payments = (
        points.groupBy(*SERIES_KEY, expr("trunc(nav_date, 'month')"))
        .agg(
            F.min("nav_date").alias("paid_on"),
            min_by("acc_worth", "nav_date").alias("price"),
            F.max("nav_date").alias("close_date"),
            max_by("acc_worth", "nav_date").alias("close_worth"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            expr("sort_array(collect_list(struct(paid_on, price))) AS payments"),
            F.max("close_date").alias("last_date"),
            max_by("close_worth", "close_date").alias("last_worth"),
        )
        .filter(f"datediff(last_date, payments[0].paid_on) >= {YEAR_DAYS}")
    )
    plans = payments.selectExpr(
        *SERIES_KEY,
        "bigint(size(payments)) AS n_payments",
        "aggregate(payments, 0D, (total, paid) -> total + last_worth / paid.price) AS final_value",
        f"transform(payments, paid -> datediff(last_date, paid.paid_on) / {_DAYS_PER_YIELD_YEAR})"
        " AS years",
    )
    newton_step_sql = """aggregate(years, struct(0D AS worth, 0D AS slope),
        (total, held) -> struct(total.worth + exp(guess.rate * held) AS worth,
            total.slope + held * exp(guess.rate * held) AS slope),
        total -> coalesce(
            try_divide(ln(total.worth / final_value) * total.worth, total.slope), 0D))"""
    rate_sql = f"""aggregate(sequence(1, {_MAX_NEWTON_STEPS}),
        struct(ln(final_value) / years[0] AS rate, double('inf') AS before),
        (guess, attempt) -> IF(guess.before - guess.rate < 1E-14, guess,
            struct(guess.rate - {newton_step_sql} AS rate, guess.rate AS before))).rate"""
    # Take the sign from the net gain so rounding error cannot give a break-even plan a nonzero IRR.
    irr_sql = f"signum(final_value - n_payments) * abs(expm1({rate_sql}))"
    return plans.selectExpr(
        *SERIES_KEY, "n_payments", "final_value", f"{irr_sql} AS yearly_yield"
    )
