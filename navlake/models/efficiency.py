"""Risk-return efficiency of funds over the trailing year."""

from pyspark.sql import DataFrame

from navlake.domain import SERIES_KEY, YEAR_DAYS
from navlake.operators.frontiers import with_frontier_layer
from navlake.operators.metrics import (
    VARIANCE_DECIMALS,
    rolling_variance,
    trailing_return,
    with_metrics,
)
from navlake.operators.series import with_category_latest, with_growth
from navlake.operators.watermarks import prune_old_history


def compute_frontier_layers(points: DataFrame) -> DataFrame:
    """Rank each category's series into Pareto frontier layers by return and variance.

    Only active series with at least a year of history are included.
    """
    metrics = [trailing_return(YEAR_DAYS), rolling_variance(YEAR_DAYS)]
    is_recent = f"datediff(category_latest, nav_date) <= {YEAR_DAYS}"
    last_year_df = prune_old_history(with_category_latest(points), is_recent)
    latest_df = (
        with_metrics(with_growth(last_year_df), metrics)
        .filter("nav_date = category_latest AND ret_366d IS NOT NULL")
        .selectExpr(
            *SERIES_KEY, "ret_366d", f"round(var_366d, {VARIANCE_DECIMALS}) AS var_366d"
        )
    )
    return with_frontier_layer(
        latest_df, ["category"], gain="ret_366d", cost="var_366d"
    )
