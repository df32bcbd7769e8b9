"""Data quality reports on the NAV history: coverage, duplicates, gaps, late data and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    min_by,
    year,
)

from navlake.domain import CROSS_SECTION_KEY, SERIES_KEY, SERIES_DATE_KEY
from navlake.functions.dates import month_ends
from navlake.functions.windows import (
    series_lead,
    series_lag,
    running_aggregate,
    series_aggregate,
)
from navlake.operators.ranking import peer_quantiles
from navlake.operators.series import (
    growth_points,
    latest_dates,
    market_days,
    impute_acc_worth,
    with_run_number,
)
from navlake.operators.watermarks import watermarks

# Theta sketches retain 2 ** 14 hashes. Counts are exact up to that, with 0.8% standard error above.
_SKETCH_BITS = 14


def series_freshness(history: DataFrame) -> DataFrame:
    """Return each series' date range and the number of days its watermark lags its category."""
    return (
        history.groupBy(*SERIES_KEY)
        .agg(
            F.min("nav_date").alias("first_date"),
            F.max("nav_date").alias("watermark"),
            count_distinct("nav_date").alias("n_dates"),
            count("*").alias("n_rows"),
        )
        .join(broadcast(latest_dates(history)), "category")
        .selectExpr(
            "*",
            "datediff(category_latest, watermark) AS days_behind",
            "watermark = category_latest AS active",
        )
    )


def category_coverage(history: DataFrame, listed_series: DataFrame) -> DataFrame:
    """Return each category's latest date and reconcile its listed, stored and active funds."""
    stored_series = watermarks(history).join(
        broadcast(latest_dates(history)), "category"
    )
    return (
        listed_series.selectExpr(*SERIES_KEY, "true AS is_listed")
        .join(stored_series, SERIES_KEY, "full")
        .groupBy("category")
        .agg(
            F.max("watermark").alias("latest_date"),
            count("is_listed").alias("n_listed"),
            count("watermark").alias("n_stored"),
            expr("count_if(watermark = category_latest) AS n_active"),
            expr("count_if(watermark IS NULL) AS n_never_loaded"),
            expr("count_if(is_listed IS NULL) AS n_unlisted"),
        )
    )


def cross_category_mismatches(prices: DataFrame) -> DataFrame:
    """Count dates with missing or mismatched prices for each fund stored in multiple categories.

    All copies come from the same downloads, so a discrepancy indicates a load or correction that
    was applied to only some of the categories.
    """
    nav_sql = "struct(net_worth, acc_worth)"
    multi_category_funds = (
        prices.groupBy("fund")
        .agg(count_distinct("category").alias("n_categories"))
        .filter("n_categories > 1")
    )
    return (
        prices.join(multi_category_funds, "fund")
        .groupBy("fund", "n_categories", "nav_date")
        .agg(
            count("*").alias("copies"),
            expr(f"min({nav_sql}) != max({nav_sql}) AS differs"),
        )
        .groupBy("fund", "n_categories")
        .agg(
            count("*").alias("n_dates"),
            expr("count_if(copies < n_categories) AS n_incomplete"),
            count_if("differs").alias("n_different"),
            expr("min(IF(differs, nav_date, NULL)) AS first_different"),
        )
    )


def imputation_errors(prices: DataFrame) -> DataFrame:
    """Return each run of imputed accumulated NAV and the imputation error at its end.

    Imputation assumes that no dividend is paid. `missed` is the next reported value minus the
    value that would have been imputed, and appears as spurious growth on `resumed_on`. Both are
    null for an ongoing run.
    """
    dividends_sql = "(acc_worth - net_worth)"
    filled_prices = impute_acc_worth(prices).selectExpr(
        "*",
        f"{series_lead('nav_date')} AS next_date",
        f"{series_lead(dividends_sql)} - {dividends_sql} AS jump",
    )
    return (
        filled_prices.filter("imputed")
        .groupBy(*SERIES_KEY, "anchor_date")
        .agg(
            F.min("nav_date").alias("start_date"),
            F.max("nav_date").alias("end_date"),
            count("*").alias("n_repaired"),
            max_by("next_date", "nav_date").alias("resumed_on"),
            max_by("jump", "nav_date").alias("missed"),
        )
    )


def find_duplicate_days(history: DataFrame) -> DataFrame:
    """Find duplicate (series, date) keys and flag those with conflicting prices."""
    versions = history.groupBy(*SERIES_DATE_KEY, "net_worth", "acc_worth").agg(
        count("*").alias("copies"),
        F.min("row_id").alias("first_id"),
        F.max("row_id").alias("last_id"),
    )
    return (
        versions.groupBy(*SERIES_DATE_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_versions"),
            expr("count(*) > 1 AS conflicting"),
            min_by("net_worth", "first_id").alias("first_net"),
            min_by("acc_worth", "first_id").alias("first_acc"),
            max_by("net_worth", "last_id").alias("last_net"),
            max_by("acc_worth", "last_id").alias("last_acc"),
        )
        .filter("n_rows > 1")
    )


def month_end_prices(history: DataFrame) -> DataFrame:
    """Return each series' point-in-time (known) and latest revised (final) month-end prices.

    A row is eligible as the final price from the month of its NAV date, and as the known price
    once it has also been loaded. The latest row that becomes eligible in each month is selected
    before the shuffle, then forward-filled with a running maximum.
    """
    candidate_sql = (
        "IF(acc_worth IS NULL, NULL, struct(nav_date AS day, row_id, acc_worth))"
    )
    monthly_candidates = (
        history.groupBy(
            *SERIES_KEY,
            expr("last_day(nav_date) AS final_from"),
            expr("last_day(greatest(nav_date, CAST(loaded_at AS DATE))) AS known_from"),
        )
        .agg(
            expr(f"max({candidate_sql}) AS best"), F.max("nav_date").alias("last_date")
        )
        .selectExpr(
            "*",
            """inline(array(struct(final_from AS nav_date, false AS is_known),
                struct(known_from AS nav_date, true AS is_known)))""",
        )
    )
    valid_to_sql = f"date_sub({series_lead('nav_date')}, 1)"
    return (
        monthly_candidates.selectExpr(
            *SERIES_DATE_KEY,
            f"{running_aggregate('max(IF(is_known, best, NULL))')} AS known",
            f"{running_aggregate('max(best)')} AS final",
            f"least({valid_to_sql}, {series_aggregate('max(last_date)')}) AS holds_until",
        )
        .selectExpr(
            "*", f"explode({month_ends('nav_date', 'holds_until')}) AS month_end"
        )
        .selectExpr(
            *SERIES_KEY,
            "month_end",
            "known.day AS known_date",
            "known.acc_worth AS known_worth",
            "final.day AS final_date",
            "final.acc_worth AS final_worth",
            "NOT (known.day <=> final.day AND known.acc_worth <=> final.acc_worth) AS revised",
        )
    )


def find_reporting_gaps(history: DataFrame) -> DataFrame:
    """Find gaps in each series during which other funds in its category reported prices."""
    return (
        history.select(*SERIES_DATE_KEY)
        .distinct()
        .join(broadcast(market_days(history)), CROSS_SECTION_KEY)
        .selectExpr(
            *SERIES_KEY,
            f"{series_lag('nav_date')} AS last_seen",
            "nav_date AS next_seen",
            f"datediff(nav_date, {series_lag('nav_date')}) AS calendar_days",
            f"bigint(day_no - {series_lag('day_no')} - 1) AS missed_days",
        )
        .filter("missed_days > 0")
    )


def find_stale_runs(points: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs of at least `min_points` consecutive points with unchanged prices."""
    return (
        with_run_number(points, ["net_worth", "acc_worth"])
        .groupBy(*SERIES_KEY, "run_no")
        .agg(
            F.min("nav_date").alias("start_date"),
            F.max("nav_date").alias("end_date"),
            count("*").alias("n_points"),
            F.min("net_worth").alias("net_worth"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(f"n_points >= {min_points}")
        .drop("run_no")
    )


def find_outliers(
    points: DataFrame, min_score: float = 10, max_peers: int | None = None
) -> DataFrame:
    """Find daily returns more than `min_score` median absolute deviations from the series median.

    `peer_median` helps distinguish a category-wide move from a suspect price.
    """
    returns = growth_points(points).select(*SERIES_DATE_KEY, "growth")
    # Small enough to broadcast: one row per category and calendar day.
    medians = peer_quantiles(
        returns, CROSS_SECTION_KEY, ["growth"], {"peer_median": 0.5}, max_peers
    )
    return (
        returns.selectExpr(
            "*", f"growth - {series_aggregate('median(growth)')} AS deviation"
        )
        .selectExpr(
            "*", f"{series_aggregate('median(abs(deviation))')} AS usual_deviation"
        )
        .selectExpr("*", "try_divide(deviation, usual_deviation) AS score")
        .filter(f"abs(score) > {min_score}")
        .join(broadcast(medians), CROSS_SECTION_KEY)
        .select(*SERIES_DATE_KEY, "growth", "score", "peer_median")
    )


def quality_cube(history: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Count duplicates, invalid prices and late loads by category and month; `all` marks totals."""
    daily_stats = history.groupBy(*SERIES_DATE_KEY).agg(
        count("*").alias("copies"),
        expr("count_if(net_worth IS NULL OR net_worth <= 0) AS bad_net"),
        expr("count_if(acc_worth IS NULL) AS null_acc"),
        expr("datediff(CAST(min(loaded_at) AS DATE), nav_date) AS delay"),
    )
    # Pre-aggregate by month so the cube expands about 20x fewer rows.
    monthly_stats = daily_stats.groupBy(
        *SERIES_KEY, expr("trunc(nav_date, 'MM') AS month")
    ).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("days"),
        F.sum("bad_net").alias("bad_net"),
        F.sum("null_acc").alias("null_acc"),
        expr(f"count_if(delay > {late_after_days}) AS late"),
        F.max("delay").alias("longest_delay"),
    )
    return (
        monthly_stats.cube("category", "month")
        .agg(
            F.sum("copies").alias("n_rows"),
            count_distinct("fund").alias("n_funds"),
            F.sum("days").alias("n_keys"),
            F.sum("bad_net").alias("n_bad_net"),
            F.sum("null_acc").alias("n_null_acc"),
            F.sum("late").alias("n_late"),
            F.max("longest_delay").alias("max_delay"),
        )
        .selectExpr(
            "coalesce(category, 'all') AS category",
            "coalesce(left(string(month), 7), 'all') AS nav_month",
            "* EXCEPT (category, month)",
        )
    )


def coverage_estimates(history: DataFrame) -> DataFrame:
    """Estimate the distinct funds and fund days by category and year; `all` marks totals.

    Only fixed-size theta sketches are shuffled. They retain the smallest hashes, so estimates are
    unaffected by duplicates or row order. Totals are unions of the same sketches.
    """
    hash_exprs = {
        "approx_funds": "xxhash64(fund)",
        "approx_fund_days": "xxhash64(fund, nav_date)",
    }
    sketch_exprs = (
        f"theta_sketch_agg({sql}, {_SKETCH_BITS}) AS _{name}"
        for name, sql in hash_exprs.items()
    )
    estimate_exprs = (
        f"theta_sketch_estimate(theta_union_agg(_{name}, {_SKETCH_BITS})) AS {name}"
        for name in hash_exprs
    )
    return (
        history.groupBy("category", year("nav_date").alias("year"))
        .agg(count("*").alias("copies"), *map(expr, sketch_exprs))
        .rollup("category", "year")
        .agg(F.sum("copies").alias("n_rows"), *map(expr, estimate_exprs))
        .selectExpr(
            "coalesce(category, 'all') AS category",
            "coalesce(string(year), 'all') AS nav_year",
            "n_rows",
            *hash_exprs,
        )
    )
