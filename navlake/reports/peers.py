"""Reports on fund peer rankings and their persistence over time.

`max_peers` is an upper bound on the peer group size, such as the number of series. Passing it
avoids an extra pass to compute the group sizes before ranking.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    row_number,
    trunc,
)

from navlake.domain import (
    CROSS_SECTION_KEY,
    HORIZONS,
    QUARTER_DAYS,
    SERIES_KEY,
    SERIES_DATE_KEY,
    YEAR_DAYS,
)
from navlake.functions.dates import month_number
from navlake.functions.numbers import quantile_bucket
from navlake.functions.windows import series_aggregate
from navlake.operators.catalog import with_category
from navlake.operators.metrics import (
    EARLIER_QUARTER_RETURNS,
    Metric,
    compute_latest_returns,
    names,
    trailing_return,
    with_metrics,
)
from navlake.operators.ranking import rank_among_peers
from navlake.operators.series import with_category_latest, with_run_number

_MONTH_RETURN = trailing_return(30)
_QUARTER_RETURN = trailing_return(QUARTER_DAYS)
_YEAR_RETURN = trailing_return(YEAR_DAYS)


def leaderboard(
    prices: DataFrame, catalog: DataFrame, max_peers: int | None = None
) -> DataFrame:
    """Rank 30-day returns within each category on its latest date, and add the fund names."""
    returns = compute_latest_returns(prices, [30])
    fund_names = catalog.groupBy("fund").agg(F.min("fund_name").alias("fund_name"))
    return (
        rank_among_peers(returns, ["category"], {"ret": "ret_30d"}, max_peers=max_peers)
        .join(fund_names, "fund", "left")
        .selectExpr(
            *SERIES_KEY,
            "fund_name",
            "nav_date",
            "ret_30d",
            "ret_peers AS peers",
            "ret_rank",
            "ret_pct",
        )
    )


def horizon_screen(points: DataFrame, max_peers: int | None = None) -> DataFrame:
    """Compute the latest percentile per horizon and flag funds in the top half on all horizons."""
    measures = {f"ret_{days}d": f"ret_{days}d" for days in HORIZONS}
    pct_cols = [f"{name}_pct" for name in measures]
    returns = compute_latest_returns(points, HORIZONS)
    return rank_among_peers(
        returns, ["category"], measures, max_peers=max_peers
    ).selectExpr(
        *SERIES_KEY,
        *(f"{name} AS pct_{days}d" for name, days in zip(pct_cols, HORIZONS)),
        f"least({', '.join(pct_cols)}) AS worst_pct",
        f"({' AND '.join(f'{name} > 0.5' for name in pct_cols)}) IS TRUE AS passes",
    )


def ranks_within_type(
    points: DataFrame,
    catalog: DataFrame,
    fund_types: DataFrame,
    max_peers: int | None = None,
) -> DataFrame:
    """Rank 90-day returns daily within each catalog fund type of the series' category."""
    series_types = (
        with_category(catalog, fund_types).select(*SERIES_KEY, "fund_type").distinct()
    )
    returns = (
        _complete_returns(points, _QUARTER_RETURN)
        .join(series_types, SERIES_KEY)
        .drop("category")
    )
    group_cols = ["fund_type", "nav_date"]
    return rank_among_peers(
        returns, group_cols, {"type": "ret_90d"}, max_peers=max_peers
    ).selectExpr(
        "fund_type",
        "fund",
        "nav_date",
        "ret_90d",
        "type_peers AS peers",
        "type_rank",
        "type_pct",
    )


def monthly_leaders(points: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top funds by month-end 30-day return, with their prior-month rank.

    Each task keeps only its local top N per date, so a full cross-section is never sorted.
    """
    rank_window = Window.partitionBy(*CROSS_SECTION_KEY).orderBy(
        desc("ret_30d"), "fund"
    )
    prev_month_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("month").rangeBetween(-1, -1)
    )
    return (
        _filter_month_ends(_complete_returns(points, _MONTH_RETURN), points)
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .withColumn("month", expr(month_number("nav_date")))
        .withColumn("previous_place", F.max("place").over(prev_month_window))
        .select(*CROSS_SECTION_KEY, "place", "fund", "ret_30d", "previous_place")
    )


def rank_consistency(points: DataFrame, max_peers: int | None = None) -> DataFrame:
    """Compute each fund's worst and mean percentile over the last four quarters, per month end."""
    quarterly_metrics = (_QUARTER_RETURN, *EARLIER_QUARTER_RETURNS)
    returns = _filter_month_ends(_complete_returns(points, *quarterly_metrics), points)
    measures = {name: name for name in names(quarterly_metrics)}
    pct_cols = [f"{name}_pct" for name in measures]
    return rank_among_peers(
        returns, CROSS_SECTION_KEY, measures, max_peers=max_peers
    ).selectExpr(
        *SERIES_DATE_KEY,
        f"least({', '.join(pct_cols)}) AS worst_pct",
        f"({' + '.join(pct_cols)}) / {len(pct_cols)} AS mean_pct",
        f"{' + '.join(f'int({name} > 0.5)' for name in pct_cols)} AS good_quarters",
    )


def transitions(points: DataFrame, max_peers: int | None = None) -> DataFrame:
    """Compute each category's quarter-to-quarter transition matrix of return quartiles."""
    returns = _complete_returns(points, _QUARTER_RETURN, EARLIER_QUARTER_RETURNS[0])
    measures = {"from": "ret_q2", "to": "ret_90d"}
    quartile_exprs = (
        f"{quantile_bucket(f'{name}_rank', f'{name}_peers', 4)} AS {name}_quartile"
        for name in measures
    )
    from_quartile_window = Window.partitionBy("category", "from_quartile")
    return (
        rank_among_peers(returns, CROSS_SECTION_KEY, measures, max_peers=max_peers)
        .groupBy("category", *map(expr, quartile_exprs))
        .agg(count("*").alias("n_cases"))
        .withColumn(
            "case_share", col("n_cases") / F.sum("n_cases").over(from_quartile_window)
        )
    )


def leading_streaks(points: DataFrame, max_peers: int | None = None) -> DataFrame:
    """Find each fund's runs of consecutive observations in the top quartile by 90-day return."""
    returns = _complete_returns(points, _QUARTER_RETURN)
    ranked = rank_among_peers(
        returns, CROSS_SECTION_KEY, {"ret": "ret_90d"}, max_peers=max_peers
    )
    flagged = ranked.selectExpr(*SERIES_DATE_KEY, "ret_pct", "ret_pct > 0.75 AS leads")
    return (
        with_run_number(flagged, ["leads"])
        .filter("leads")
        .groupBy(*SERIES_KEY, "run_no")
        .agg(
            F.min("nav_date").alias("start_date"),
            F.max("nav_date").alias("end_date"),
            count("*").alias("n_points"),
            avg("ret_pct").alias("mean_pct"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("run_no")
    )


def forward_returns_by_rank(
    points: DataFrame, max_peers: int | None = None
) -> DataFrame:
    """Compute the mean next-quarter return per one-year return quintile at each month end.

    Funds that close during the quarter carry their last price forward, avoiding survivorship bias.
    """
    forward_return = trailing_return(QUARTER_DAYS, lag=-QUARTER_DAYS, name="ret_ahead")
    returns = _complete_returns(
        with_category_latest(points), _YEAR_RETURN, forward_return
    ).filter(f"datediff(category_latest, nav_date) >= {QUARTER_DAYS}")
    month_end_returns = _filter_month_ends(returns, points)
    return (
        rank_among_peers(
            month_end_returns,
            CROSS_SECTION_KEY,
            {"past": "ret_366d"},
            max_peers=max_peers,
        )
        .groupBy(
            *CROSS_SECTION_KEY,
            expr(f"{quantile_bucket('past_rank', 'past_peers', 5)} AS quintile"),
        )
        .agg(
            count("*").alias("n_funds"),
            avg("ret_366d").alias("mean_past"),
            avg("ret_ahead").alias("mean_forward"),
        )
    )


def measure_survivorship_bias(
    points: DataFrame, max_peers: int | None = None
) -> DataFrame:
    """Compare each day's one-year returns and percentiles with and without closed funds."""
    is_survivor = f"{series_aggregate('max(nav_date)')} = category_latest"
    returns = _complete_returns(with_category_latest(points), _YEAR_RETURN).selectExpr(
        *SERIES_DATE_KEY,
        "ret_366d",
        f"IF({is_survivor}, ret_366d, NULL) AS survivor_return",
    )
    measures = {"overall": "ret_366d", "survivor": "survivor_return"}
    return (
        rank_among_peers(returns, CROSS_SECTION_KEY, measures, max_peers=max_peers)
        .groupBy(*CROSS_SECTION_KEY)
        .agg(
            count("*").alias("n_all"),
            avg("ret_366d").alias("mean_all"),
            count("survivor_return").alias("n_survivors"),
            avg("survivor_return").alias("mean_survivors"),
            expr("max(abs(survivor_pct - overall_pct)) AS max_pct_shift"),
        )
    )


def _complete_returns(points: DataFrame, *metrics: Metric) -> DataFrame:
    """Add `metrics`, keep the rows where all of them are non-null, and drop the price columns."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in names(metrics))
    return (
        with_metrics(points, metrics)
        .filter(all_not_null)
        .drop("net_worth", "acc_worth")
    )


def _filter_month_ends(df: DataFrame, points: DataFrame) -> DataFrame:
    """Keep the rows that fall on their category's last NAV date of each month in `points`."""
    # Small enough to broadcast: one row per category and calendar month.
    month_ends = points.groupBy("category", trunc("nav_date", "month")).agg(
        F.max("nav_date").alias("nav_date")
    )
    return df.join(broadcast(month_ends.select(*CROSS_SECTION_KEY)), CROSS_SECTION_KEY)
