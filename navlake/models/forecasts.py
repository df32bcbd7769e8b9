"""Forecasting models, each trained on historical data and scored on a final holdout period."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, date_sub, expr

from navlake.domain import (
    CROSS_SECTION_KEY,
    QUARTER_DAYS,
    SERIES_KEY,
    SERIES_DATE_KEY,
    YEAR_DAYS,
)
from navlake.functions.dates import month_ends
from navlake.functions.numbers import clip, double_literal
from navlake.functions.windows import series_lead, series_aggregate
from navlake.operators.metrics import (
    Metric,
    names,
    rolling_variance,
    trailing_return,
    with_metrics,
)
from navlake.operators.peer_moves import with_peer_move
from navlake.operators.series import growth_points, with_growth
from navlake.sources.folders import materialize

# Added to variances before taking logarithms, since a constant price has zero variance.
_VARIANCE_FLOOR = double_literal(1e-6)
# A fund without a price for this many days is considered to have stopped reporting.
_INACTIVE_DAYS = 30
# Shrinkage strength: the sum of squared peer returns needed to outweigh the prior beta of 1.
_BETA_PRIOR = double_literal(1e-5)


def forecast_variance(points: DataFrame, test_days: int = YEAR_DAYS) -> DataFrame:
    """Forecast the next quarter's variance at each month end in the last `test_days` days.

    A regression pooled across all funds predicts the change from the last quarter's variance, using
    the monthly, half-yearly and yearly variances relative to it. Ratios are log-transformed and
    clipped so that stale or bad prices do not dominate the fit.
    """
    feature_metrics = [rolling_variance(days) for days in (30, 180, YEAR_DAYS)]
    past_var = rolling_variance(QUARTER_DAYS, name="past_var")
    actual_var = rolling_variance(QUARTER_DAYS, lag=-QUARTER_DAYS, name="actual_var")

    def build_log_ratio(variance_col: str) -> str:
        ratio = f"({variance_col} + {_VARIANCE_FLOOR}) / (past_var + {_VARIANCE_FLOOR})"
        return f"coalesce({clip(f'ln({ratio})', -2, 2)}, 0D)"

    examples_df = materialize(
        _compute_month_end_metrics(
            points, [past_var, actual_var, *feature_metrics], test_days
        ).filter(
            f"past_var IS NOT NULL AND datediff(last_date, nav_date) >= {QUARTER_DAYS}"
        )
    )
    features = [build_log_ratio(name) for name in names(feature_metrics)]
    train_filter = (
        f"datediff(last_date_at_cutoff, nav_date) >= {QUARTER_DAYS} AND past_var > 0"
    )
    train_df = _build_training_examples(
        examples_df.filter(train_filter), features, build_log_ratio("actual_var")
    )
    predicted_log_ratio = "0D"
    if not train_df.isEmpty():
        predicted_log_ratio = _linear_score(
            LinearRegression(regParam=0.01).fit(train_df), features
        )
    return examples_df.filter("nav_date > cutoff").selectExpr(
        *SERIES_KEY,
        "nav_date AS month_end",
        "past_var",
        "actual_var",
        f"past_var * exp({predicted_log_ratio}) AS predicted_var",
    )


def forecast_closure(
    points: DataFrame, within_days: int = 180, test_days: int = YEAR_DAYS
) -> DataFrame:
    """Estimate, at recent month ends, the probability that a fund stops reporting `within_days`.

    A logistic regression is trained on how funds performed before closing, on their own and
    relative to their category. A label is considered known only once a further month is observable
    after the forecast horizon to confirm inactivity.
    """
    return_metrics = [trailing_return(days) for days in (QUARTER_DAYS, 180, YEAR_DAYS)]
    examples_df = materialize(
        _compute_month_end_metrics(points, return_metrics, test_days).filter(
            f"ret_90d IS NOT NULL AND datediff(nav_date, priced_on) < {_INACTIVE_DAYS}"
        )
    )
    # One row per category and month, so safe to broadcast.
    category_means_df = examples_df.groupBy(*CROSS_SECTION_KEY).agg(
        *(
            expr(f"avg({clip(name, -1, 1)}) AS usual_{name}")
            for name in names(return_metrics)
        )
    )
    # Fall back to a shorter lookback when a fund lacks the history for a longer one.
    excess_returns = [
        f"{clip(name, -1, 1)} - usual_{name}" for name in names(return_metrics)
    ]
    features = [
        f"coalesce({', '.join(excess_returns[i::-1])})"
        for i in range(len(excess_returns))
    ]
    features.append(f"datediff(nav_date, priced_on) / {_INACTIVE_DAYS}")
    examples_df = examples_df.join(broadcast(category_means_df), CROSS_SECTION_KEY)

    label_delay_days = within_days + _INACTIVE_DAYS
    train_df = _build_training_examples(
        examples_df.filter(f"datediff(cutoff, nav_date) >= {label_delay_days}"),
        features,
        f"datediff(last_date_at_cutoff, nav_date) <= {within_days}",
    )
    test_df = examples_df.filter(
        f"datediff(nav_date, cutoff) BETWEEN 1 AND {test_days - label_delay_days}"
    )
    base_rate = train_df.agg(avg("label")).first()[0] or 0.0
    risk = double_literal(base_rate)
    if 0 < base_rate < 1:
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(train_df)
        risk = f"1 / (1 + exp(-({_linear_score(model, features)})))"
    return test_df.selectExpr(
        *SERIES_KEY,
        "nav_date AS month_end",
        f"datediff(last_date, nav_date) <= {within_days} AS closed",
        f"{risk} AS risk",
    )


def nowcast_growth(
    points: DataFrame,
    test_days: int = 30,
    min_days: int = 60,
    half_life_days: int = 180,
) -> DataFrame:
    """Estimate each growth value in the last `test_days` days from the fund's peer returns.

    The estimate is the peer return times the fund's beta. Beta is fitted on data before the test
    period, with exponentially decaying weights because fund styles drift over time.
    """
    weight = f"IF(nav_date <= cutoff, pow(0.5D, datediff(cutoff, nav_date) / {half_life_days}), 0D)"
    sum_xy = series_aggregate(f"sum({weight} * peer_move * growth)")
    sum_xx = series_aggregate(f"sum({weight} * peer_move * peer_move)")
    return (
        _with_cutoff(with_peer_move(growth_points(points)), points, test_days)
        .selectExpr(
            "*",
            f"{series_aggregate('count_if(nav_date <= cutoff)')} AS n_days",
            f"({sum_xy} + {_BETA_PRIOR}) / ({sum_xx} + {_BETA_PRIOR}) AS beta",
        )
        .filter(f"nav_date > cutoff AND n_days >= {min_days}")
        .selectExpr(*SERIES_DATE_KEY, "growth", "beta * peer_move AS estimate")
    )


def _with_cutoff(df: DataFrame, points: DataFrame, test_days: int) -> DataFrame:
    """Add `cutoff`, the last date of the training period."""
    return df.withColumn(
        "cutoff", points.agg(date_sub(F.max("nav_date"), test_days)).scalar()
    )


def _compute_month_end_metrics(
    points: DataFrame, metrics: Sequence[Metric], test_days: int
) -> DataFrame:
    """Compute metrics at each month end (`nav_date`), up to a month after a series' last point.

    Each point is exploded into itself plus a placeholder row per month end before the next point,
    so window metrics can be evaluated there without a join. `priced_on` is the latest point's date.
    """
    valid_until = f"coalesce(date_sub({series_lead('nav_date')}, 1), date_add(nav_date, {_INACTIVE_DAYS}))"
    intervals_df = _with_cutoff(with_growth(points), points, test_days).selectExpr(
        *SERIES_KEY,
        "cutoff",
        "acc_worth",
        "growth",
        "nav_date AS priced_on",
        f"{valid_until} AS until",
        f"{series_aggregate('max(nav_date)')} AS last_date",
        f"{series_aggregate('max(IF(nav_date <= cutoff, nav_date, NULL))')} AS last_date_at_cutoff",
    )
    dates_sql = f"array_prepend({month_ends('priced_on', 'until')}, priced_on)"
    exploded_df = intervals_df.selectExpr(
        "*", f"posexplode({dates_sql}) AS (probe_no, nav_date)"
    ).withColumn("growth", expr("IF(probe_no = 0, growth, NULL)"))
    month_end_df = with_metrics(exploded_df, metrics).filter("probe_no > 0")
    return month_end_df.drop("acc_worth", "growth", "until", "probe_no")


def _build_training_examples(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    return df.select(vector.alias("features"), expr(f"double({label}) AS label"))


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    """Return a fitted model's linear predictor as SQL, so scoring needs no feature vectors."""
    terms = (
        f"{double_literal(weight)} * ({sql})"
        for weight, sql in zip(model.coefficients, features)
    )
    return " + ".join([double_literal(model.intercept), *terms])
