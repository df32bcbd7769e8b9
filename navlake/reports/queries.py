"""Report entry points. Each runs against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from navlake.domain import SERIES_DATE_KEY
from navlake.operators import catalog, payloads, series
from navlake.operators.metrics import (
    POSITIVE_RATES,
    RETURNS,
    VARIANCES,
    Metric,
    names,
    with_metrics,
)
from navlake.reports import market, peers, performance, quality
from navlake.sources.downloads import read_nav_downloads, save_nav_downloads
from navlake.sources.folders import scratch_folder
from navlake.sources.inputs import Inputs


def catalog_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each entry in each catalog download is accepted or rejected."""
    inputs = Inputs(spark, data_dir)
    return catalog.audit_entries(inputs.catalog_files, inputs.fund_types)


def payload_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid download into raw price points, without imputation or filtering."""
    valid_files = payloads.decode_valid_files(Inputs(spark, data_dir).nav_files)
    return payloads.explode_unit_points(valid_files, ["file_id", "fund"]).select(
        "file_id", "point_no", "fund", "nav_date", "net_worth", "acc_worth"
    )


def impute_acc_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing accumulated NAV in the stored prices from changes in unit NAV."""
    return series.impute_acc_worth(_read_prices(spark, data_dir))


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dividend-adjusted return between consecutive stored prices."""
    return series.with_growth(_read_prices(spark, data_dir)).selectExpr(
        *SERIES_DATE_KEY,
        "previous_date",
        "datediff(nav_date, previous_date) AS gap_days",
        "growth"
    )


def dense_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each series to one row per calendar day, forward-filling prices."""
    return series.fill_calendar(_read_prices(spark, data_dir))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing and prior-quarter returns for each stored date."""
    return _daily_metrics(spark, data_dir, RETURNS)


def rolling_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and prior-quarter variances for each stored date."""
    return _daily_metrics(spark, data_dir, VARIANCES)


def positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling fraction of non-negative daily returns for each stored date."""
    return _daily_metrics(spark, data_dir, POSITIVE_RATES)


def fund_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' watermark and whether the series is still active."""
    return quality.series_freshness(_read_history(spark, data_dir))


def category_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's listed, stored, active, never-loaded and unlisted funds."""
    inputs = Inputs(spark, data_dir)
    return quality.category_coverage(inputs.nav_history, inputs.listed)


def cross_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a fund stored under several categories has the same prices in each."""
    return quality.cross_category_mismatches(_read_prices(spark, data_dir))


def repair_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of each run of imputed accumulated NAV against the next reported value."""
    return quality.imputation_errors(_read_prices(spark, data_dir))


def nav_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, date) keys and flag those with conflicting prices."""
    return quality.find_duplicate_days(_read_history(spark, data_dir))


def month_end_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time month-end prices alongside their latest revised values."""
    return quality.month_end_prices(_read_history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a fund reported no prices while others in its category did."""
    return quality.find_reporting_gaps(_read_history(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices, which understate a fund's volatility."""
    return quality.find_stale_runs(_read_price_points(spark, data_dir))


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each fund's daily returns, with the peer median for the same date."""
    return quality.find_outliers(
        _read_price_points(spark, data_dir), max_peers=_series_count(spark, data_dir)
    )


def load_quality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicates, missing prices and late loads by category and month."""
    return quality.quality_cube(_read_history(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct funds and fund days that the history covers."""
    return quality.coverage_estimates(_read_history(spark, data_dir))


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's close, low, high and return per calendar month, quarter and year."""
    return performance.period_returns(_read_price_points(spark, data_dir))


def dividend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dividend payments inferred from prices."""
    return performance.infer_dividends(_read_price_points(spark, data_dir))


def reinvested_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's wealth indices, with dividends reinvested or held as cash."""
    return performance.cumulative_wealth(_read_price_points(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's maximum drawdown and its recovery date."""
    return performance.max_drawdowns(_read_price_points(spark, data_dir))


def yearly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's volatility, risk-adjusted return and tail risk per calendar year."""
    return performance.yearly_risk(_read_price_points(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's exponentially weighted moving average (EWMA) volatility."""
    return performance.exponentially_weighted_volatility(
        _read_price_points(spark, data_dir)
    )


def holding_period_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fund's holding-period returns and win rate per horizon."""
    return performance.holding_period_stats(_read_price_points(spark, data_dir))


def savings_plan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual internal rate of return of a fixed monthly investment in each fund."""
    return performance.savings_plan_irr(_read_price_points(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted daily index and market breadth for every category."""
    return market.equal_weight_index(_read_price_points(spark, data_dir))


def category_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's beta and alpha against the rest of its category."""
    return market.betas(_read_price_points(spark, data_dir))


def peer_return_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return quartiles per category, date and horizon."""
    return market.return_bands(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def approx_growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles per category and year, including the tails."""
    return market.growth_distribution(_read_price_points(spark, data_dir))


def approx_market_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's daily percentile by 30-day return across all categories."""
    return market.market_percentiles(_read_price_points(spark, data_dir))


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the funds in each launch-year cohort that stop reporting at each age."""
    return market.cohort_life_table(_read_history(spark, data_dir))


def latest_return_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fund's 30-day return within its category on the category's latest date."""
    fund_list = Inputs(spark, data_dir).fund_list
    return peers.leaderboard(
        _read_prices(spark, data_dir), fund_list, _series_count(spark, data_dir)
    )


def multi_horizon_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen active funds for those in the top half of their category on all horizons."""
    return peers.horizon_screen(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def type_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 90-day returns daily within the catalog type instead of the broader category."""
    inputs = Inputs(spark, data_dir)
    return peers.ranks_within_type(
        _read_price_points(spark, data_dir),
        inputs.fund_list,
        inputs.fund_types,
        _series_count(spark, data_dir),
    )


def monthly_top_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's top ten funds by 30-day return at each month end."""
    return peers.monthly_leaders(_read_price_points(spark, data_dir))


def quarter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure at each month end how consistently a fund outperformed peers over four quarters."""
    return peers.rank_consistency(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def quartile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether rank persists from one quarter to the next."""
    return peers.transitions(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def top_quartile_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks in which a fund stayed in its category's top quartile."""
    return peers.leading_streaks(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def rank_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by month whether a high one-year rank predicts higher next-quarter returns."""
    return peers.forward_returns_by_rank(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in historical results from ranking only currently active funds."""
    return peers.measure_survivorship_bias(
        _read_price_points(spark, data_dir), _series_count(spark, data_dir)
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).nav_history


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.current_prices(_read_history(spark, data_dir))


def _read_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.price_points(_read_history(spark, data_dir))


def _series_count(spark: SparkSession, data_dir: str) -> int:
    return series.count_series(_read_history(spark, data_dir))


def _daily_metrics(
    spark: SparkSession, data_dir: str, metrics: tuple[Metric, ...]
) -> DataFrame:
    nav = series.with_growth(_read_prices(spark, data_dir))
    return with_metrics(nav, metrics).selectExpr(*SERIES_DATE_KEY, *names(metrics))
