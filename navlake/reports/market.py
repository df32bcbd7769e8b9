"""Category-level and market-wide reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    percentile_approx,
    product,
    year,
)

from navlake.domain import CROSS_SECTION_KEY, HORIZONS, SERIES_KEY, SERIES_DATE_KEY
from navlake.operators.metrics import (
    HORIZON_RETURNS,
    names,
    trailing_return,
    with_metrics,
)
from navlake.operators.ranking import peer_quantiles
from navlake.operators.series import growth_points, latest_dates

INDEX_BASE = 1000
GROWTH_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_BAND_QUANTILES = {"low": 0.0, "q1": 0.25, "mid": 0.5, "q3": 0.75, "high": 1.0}
# The relative rank error of a quantile sketch is at most 1 / accuracy.
_SKETCH_ACCURACY = 4000
# 2 ** 7 cut points per day keep the estimated percentile within 0.008 of the exact value.
_CUT_BITS = 7
# The leave-one-out mean subtracts a fund's own value from the total, so even a constant benchmark
# has floating-point noise of about this size.
_ROUNDING_TOLERANCE = 1e-14
_DAYS_PER_AGE_YEAR = 365


def equal_weight_index(points: DataFrame) -> DataFrame:
    """Compute each category's daily breadth, mean growth and compounded index level."""
    cumulative_window = Window.partitionBy("category").orderBy("nav_date")
    return (
        growth_points(points)
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            count("*").alias("n_funds"),
            expr("count_if(growth > 0) AS n_up"),
            expr("count_if(growth < 0) AS n_down"),
            avg("growth").alias("mean_growth"),
        )
        .withColumn(
            "index_level",
            INDEX_BASE * product(1 + col("mean_growth")).over(cumulative_window),
        )
    )


def betas(points: DataFrame, min_days: int = 60) -> DataFrame:
    """Regress each series' growth on the mean growth of the other funds in its category.

    The leave-one-out mean is derived from the daily total, which avoids a pairwise self-join.
    """
    daily_growth = growth_points(points)
    # Small enough to broadcast: one row per category and calendar day.
    daily_totals = daily_growth.groupBy(*CROSS_SECTION_KEY).agg(
        F.sum("growth").alias("total"), count("*").alias("reports")
    )
    benchmark_varies = f"max(benchmark) - min(benchmark) > {_ROUNDING_TOLERANCE}"
    slope = "try_divide(covar_pop(growth, benchmark), var_pop(benchmark))"
    beta = f"IF({benchmark_varies}, {slope}, NULL)"
    correlation = f"""IF({benchmark_varies} AND min(growth) < max(growth), try_divide(
        covar_pop(growth, benchmark), sqrt(var_pop(growth) * var_pop(benchmark))), NULL)"""
    return (
        daily_growth.join(
            broadcast(daily_totals.filter("reports > 1")), CROSS_SECTION_KEY
        )
        .selectExpr(
            *SERIES_KEY, "growth", "(total - growth) / (reports - 1) AS benchmark"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            expr(f"{beta} AS beta"),
            expr(f"avg(growth) - {beta} * avg(benchmark) AS alpha"),
            expr(f"{correlation} AS correlation"),
            expr("stddev(growth - benchmark) AS tracking_error"),
        )
        .filter(f"n_days >= {min_days}")
    )


def return_bands(points: DataFrame, max_peers: int | None = None) -> DataFrame:
    """Compute the count, range and exact quartiles of returns per cross-section and horizon."""
    measures = names(HORIZON_RETURNS)
    returns = with_metrics(points, HORIZON_RETURNS).select(
        *CROSS_SECTION_KEY, *measures
    )
    horizon_cases = " ".join(
        f"WHEN '{name}' THEN {days}" for name, days in zip(measures, HORIZONS)
    )
    return peer_quantiles(
        returns, CROSS_SECTION_KEY, measures, _BAND_QUANTILES, max_peers
    ).selectExpr(
        *CROSS_SECTION_KEY,
        f"CASE measure {horizon_cases} END AS horizon",
        "peers",
        *_BAND_QUANTILES,
    )


def growth_distribution(
    points: DataFrame, quantiles: Mapping[str, float] = GROWTH_QUANTILES
) -> DataFrame:
    """Estimate quantiles of daily growth per category and year using mergeable sketches."""
    estimates = percentile_approx("growth", list(quantiles.values()), _SKETCH_ACCURACY)
    return (
        growth_points(points)
        .groupBy("category", year("nav_date").alias("nav_year"))
        .agg(count("*").alias("n_growths"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )


def market_percentiles(points: DataFrame, days: int = 30) -> DataFrame:
    """Estimate each return's percentile among all funds on the same date, to within 0.01.

    This avoids shuffling all of a date's returns to one partition. A quantile sketch provides cut
    points, about a kilobyte per calendar day, and each row is bucketed by binary search.
    """
    metric = trailing_return(days)
    n_cuts = 2**_CUT_BITS
    returns = with_metrics(points, [metric]).filter(f"{metric.name} IS NOT NULL")
    probabilities = ", ".join(f"{(i + 1) / n_cuts}D" for i in range(n_cuts))
    cut_points = returns.groupBy("nav_date").agg(
        expr(
            f"percentile_approx({metric.name}, array({probabilities}), {_SKETCH_ACCURACY}) AS cuts"
        )
    )
    bucketed = returns.join(broadcast(cut_points), "nav_date").withColumn(
        "passed", lit(0)
    )
    for stride in [*(2**bit for bit in reversed(range(_CUT_BITS))), 1]:
        increment = f"IF(cuts[passed + {stride - 1}] <= {metric.name}, {stride}, 0)"
        bucketed = bucketed.withColumn("passed", expr(f"passed + {increment}"))
    return bucketed.selectExpr(
        *SERIES_DATE_KEY, metric.name, f"passed / {n_cuts} AS market_pct"
    )


def cohort_life_table(history: DataFrame, closed_after_days: int = 30) -> DataFrame:
    """Compute Kaplan-Meier survival for each inception-year cohort, by age in whole years.

    A series counts as closed if it lags its category by more than `closed_after_days` days.
    """
    days_behind = datediff("category_latest", "last_date")
    lifetime_counts = (
        history.groupBy(*SERIES_KEY)
        .agg(
            F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date")
        )
        .join(broadcast(latest_dates(history)), "category")
        .groupBy(
            "category",
            year("first_date").alias("cohort_year"),
            expr(
                f"int(datediff(last_date, first_date) DIV {_DAYS_PER_AGE_YEAR}) AS final_age"
            ),
        )
        .agg(
            count("*").alias("series"),
            count_if(days_behind > closed_after_days).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy("category", "cohort_year").orderBy("age")
    return (
        lifetime_counts.selectExpr("*", "explode(sequence(0, final_age)) AS age")
        .groupBy("category", "cohort_year", "age")
        .agg(
            F.sum("series").alias("n_at_risk"),
            expr("sum(IF(age = final_age, closed, 0)) AS n_closed"),
        )
        .withColumn(
            "survival",
            product(expr("1 - n_closed / n_at_risk")).over(cumulative_window),
        )
    )
