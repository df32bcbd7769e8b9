"""Entry points that run each model on the price history in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from navlake.models import (
    behaviour,
    efficiency,
    forecasts,
    garch,
    lookalikes,
    skill,
    style,
)
from navlake.models.change_points import detect_style_changes
from navlake.models.vectors import compute_factor_loadings, build_growth_vectors
from navlake.operators.series import price_points
from navlake.sources.inputs import Inputs


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five most correlated peers in its category over the last year."""
    return lookalikes.find_closest_peers(
        build_growth_vectors(_read_price_points(spark, data_dir))
    )


def approx_lookalike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund pairs with near-identical returns across categories by approximate search."""
    return lookalikes.find_near_identical_pairs(
        build_growth_vectors(_read_price_points(spark, data_dir))
    )


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group share classes and index trackers, so that each portfolio can be counted once."""
    return lookalikes.find_portfolio_groups(
        build_growth_vectors(_read_price_points(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's loadings on the top three principal factors of the last year's returns."""
    return compute_factor_loadings(
        build_growth_vectors(_read_price_points(spark, data_dir))
    )


def risk_return_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category's active funds into Pareto frontiers of one-year return versus variance."""
    return efficiency.compute_frontier_layers(_read_price_points(spark, data_dir))


def fund_skill_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's fixed effect on daily growth, controlling for category-wide returns."""
    return skill.fit_skill_effects(_read_price_points(spark, data_dir))


def style_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each fund's returns as a weighted combination of the six categories' returns."""
    return style.fit_style_weights(_read_price_points(spark, data_dir))


def style_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of persistent changes in a fund's risk or market exposure."""
    return detect_style_changes(_read_price_points(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into six peer groups by behaviour rather than by catalog label."""
    return behaviour.cluster_by_behaviour(_read_price_points(spark, data_dir))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's category from its prices, to flag miscategorized funds."""
    return behaviour.predict_categories(_read_price_points(spark, data_dir))


def variance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fund's variance over the next 90 days, alongside the realized variance."""
    return forecasts.forecast_variance(_read_price_points(spark, data_dir))


def closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a fund stops reporting within 180 days, alongside the outcome."""
    return forecasts.forecast_closure(_read_price_points(spark, data_dir))


def growth_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the last 30 days' growth from other funds' reports, alongside the actual values."""
    return forecasts.nowcast_growth(_read_price_points(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) volatility model to each fund and forecast its next-day variance."""
    return garch.fit_garch(_read_price_points(spark, data_dir))


def _read_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_points(Inputs(spark, data_dir).nav_history)
