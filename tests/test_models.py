"""Validate fitted models against brute-force results, synthetic ground truth and held-out data."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, when

from navlake.domain import CATEGORIES, SERIES_KEY
from navlake.models import behaviour, change_points, forecasts, queries, skill
from navlake.models.vectors import build_growth_vectors
from navlake.operators import similarity
from navlake.operators.matrices import to_matrix
from navlake.operators.series import price_points
from navlake.sources.inputs import Inputs
from navlake.sources.warehouse import PRICES_SCHEMA
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_df,
    reference_points,
    to_pandas,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_growths(data_dir: str) -> pd.DataFrame:
    return reference_points(data_dir).dropna(subset="growth")


def unit_vectors(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    vectors_pdf = (
        run_reference_query("yearly_vectors", data_dir)
        .to_pandas()
        .sort_values(SERIES_KEY)
    )
    centred = np.stack(vectors_pdf.centred)
    keys = list(zip(vectors_pdf.category, vectors_pdf.fund))
    return keys, centred / np.linalg.norm(centred, axis=1, keepdims=True)


def points_from_growths(
    spark, growth_by_fund: dict[str, np.ndarray], start_date=date(2015, 1, 1)
):
    rows = [
        ("hybrid", fund, start_date + timedelta(i), nav, nav)
        for fund, growth in growth_by_fund.items()
        for i, nav in enumerate(np.cumprod(1 + growth))
    ]
    return make_df(spark, rows, PRICES_SCHEMA)


@pytest.mark.parametrize("source", ["awkward_dir", "large_dir"])
@pytest.mark.parametrize("matrix_rows", [4096, 2])
def test_lookalike_pairs_have_high_recall_and_no_false_positives(
    spark, request, limits, source, matrix_rows
):
    data_dir = request.getfixturevalue(source)
    limits(group_rows=1000, matrix_rows=matrix_rows)
    keys, vectors = unit_vectors(data_dir)
    correlations = vectors @ vectors.T
    expected = {
        (*keys[i], *keys[j]): correlations[i, j]
        for i, j in zip(*np.nonzero(correlations >= 0.99))
        if keys[i][1] < keys[j][1]
    }
    rows = queries.approx_lookalike_pairs(spark, data_dir).collect()
    actual = {row[:4]: row.correlation for row in rows}
    assert len(actual) == len(rows) >= 0.95 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual}, abs=1e-12)
    assert all(pair in actual for pair, value in expected.items() if value > 1 - 1e-12)


def test_factor_loadings_match_svd(spark, data_dir):
    keys, vectors = unit_vectors(data_dir)
    expected = vectors @ np.linalg.svd(vectors)[2][:3].T
    expected *= np.sign(expected.sum(axis=0))
    result = (
        to_pandas(queries.return_factors(spark, data_dir))
        .set_index(SERIES_KEY)
        .sort_index()
    )
    assert list(result.index) == keys
    np.testing.assert_allclose(result.filter(like="loading"), expected, atol=1e-9)
    np.testing.assert_allclose(result.explained, (expected**2).sum(axis=1), atol=1e-9)


@pytest.mark.parametrize("group_rows", [1_000_000, 7])
def test_risk_return_layers_follow_pareto_dominance(
    spark, data_dir, limits, group_rows
):
    limits(group_rows)
    layers = to_pandas(queries.risk_return_layers(spark, data_dir)).set_index(
        SERIES_KEY
    )
    expected = {}
    for key, series_pdf in reference_points(data_dir).groupby(SERIES_KEY):
        year_ago = series_pdf.category_latest.iloc[0] - pd.Timedelta(days=366)
        is_active = series_pdf.nav_date.max() == series_pdf.category_latest.iloc[0]
        if is_active and series_pdf.nav_date.min() <= year_ago:
            base_nav = series_pdf.acc_worth[series_pdf.nav_date <= year_ago].iloc[-1]
            calendar = pd.date_range(year_ago, periods=367)
            daily_growth = series_pdf.set_index("nav_date").growth.reindex(calendar)
            expected[key] = (
                series_pdf.acc_worth.iloc[-1] - base_nav
            ) / base_nav, 100 * daily_growth.fillna(0).var()
    assert sorted(layers.index) == sorted(expected)
    for key, (annual_return, variance, layer) in layers.iterrows():
        assert (annual_return, variance) == pytest.approx(
            expected[key], rel=1e-12, abs=1e-12
        )
        peers = layers.loc[key[0]]
        weakly_dominates = (peers.ret_366d >= annual_return) & (
            peers.var_366d <= variance
        )
        differs = (peers.ret_366d != annual_return) | (peers.var_366d != variance)
        assert layer == 1 + max(peers.layer[weakly_dominates & differs], default=0)


def effects_by_least_squares(growth_pdf: pd.DataFrame) -> pd.Series:
    """Solve for fund fixed effects by eliminating the date effects rather than the fund effects.

    The solution with the minimum weighted norm is already centred.
    """
    panel = growth_pdf.pivot(index="nav_date", columns="fund", values="growth")
    observed = panel.notna().to_numpy(float)
    weights = observed / observed.sum(axis=1, keepdims=True)
    normal_matrix = np.diag(observed.sum(axis=0)) - observed.T @ weights
    excess = panel.sub(panel.mean(axis=1), axis=0).sum()
    scale = observed.sum(axis=0) ** -0.5
    eigvals, eigvecs = np.linalg.eigh(normal_matrix * np.outer(scale, scale))
    eigvecs = eigvecs[:, eigvals > 1e-10]
    eigvals = eigvals[eigvals > 1e-10]
    return pd.Series(
        scale * (eigvecs @ (eigvecs.T @ (scale * excess) / eigvals)), panel.columns
    )


@pytest.mark.parametrize("matrix_rows", [4096, 1])
def test_skill_effects_match_least_squares(spark, data_dir, limits, matrix_rows):
    limits(group_rows=1000, matrix_rows=matrix_rows)
    result = (
        to_pandas(queries.fund_skill_effects(spark, data_dir))
        .set_index(SERIES_KEY)
        .sort_index()
    )
    growth_pdf = reference_growths(data_dir)
    assert result.n_days.to_dict() == growth_pdf.groupby(SERIES_KEY).size().to_dict()
    for category, category_pdf in growth_pdf.groupby("category"):
        expected = effects_by_least_squares(category_pdf)
        np.testing.assert_allclose(result.effect[category], expected, atol=1e-9)


def test_skill_effects_propagate_only_within_connected_components(spark):
    true_effects = {f"{code:06}": 0.001 * code for code in range(30)}
    rows = [
        (
            "bond",
            fund,
            date(2015, 1, 1) + timedelta(2 * i + step),
            *[(1 + effect) ** step] * 2,
        )
        for i, (fund, effect) in enumerate(true_effects.items())
        for step in range(4)
    ]
    rows += [("bond", "000099", date(2018, 1, day), day, day) for day in (1, 2, 3)]
    result = skill.fit_skill_effects(make_df(spark, rows, PRICES_SCHEMA)).collect()
    expected = {
        fund: effect - np.mean(list(true_effects.values()))
        for fund, effect in true_effects.items()
    }
    assert {r.fund: r.effect for r in result} == pytest.approx(
        expected | {"000099": 0}, abs=1e-12
    )


def test_style_weights_are_optimal(spark, data_dir):
    growth_pdf = reference_growths(data_dir)
    market = growth_pdf.pivot_table("growth", "nav_date", "category")
    market = market.reindex(columns=CATEGORIES).fillna(0)
    fits = {row[:2]: row for row in queries.style_weights(spark, data_dir).collect()}
    for key, series_pdf in growth_pdf.groupby(SERIES_KEY):
        if len(series_pdf) >= 120:
            fit = fits.pop(key)
            weights = np.array([fit[f"w_{category}"] for category in CATEGORIES])
            excess = (
                series_pdf.growth.to_numpy()[:, None]
                - market.loc[series_pdf.nav_date].to_numpy()
            )
            residuals = excess @ weights
            assert fit.n_days == len(series_pdf)
            assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
            assert fit.misfit == pytest.approx(
                np.sqrt(np.mean(residuals**2)), rel=1e-6, abs=1e-9
            )
            # At the optimum, shifting weight towards any single category cannot reduce the error.
            assert (residuals @ excess / len(series_pdf)).min() >= fit.misfit**2 * (
                1 - 1e-4
            ) - 1e-16
    assert not fits


def test_style_changes_detect_only_injected_change_points(spark):
    rng = np.random.default_rng(3)
    market = rng.normal(0, 0.01, 900) * np.where(np.arange(900) // 150 == 4, 3, 1)
    after_change = np.arange(900) >= 400

    def sample_noise() -> np.ndarray:
        return rng.normal(0, 0.003, 900)

    funds = {f"{code:06}": market + sample_noise() for code in range(30)}
    funds["000000"][300] = 0.5
    funds["000001"] += np.where(
        (np.arange(900) - 500) // 15 == 0, 3 * sample_noise(), 0
    )
    funds["000002"] += np.where(np.arange(900) // 150 == 2, 4 * sample_noise(), 0)
    funds["100001"] = market + sample_noise() * np.where(after_change, 3, 1)
    funds["100002"] = market * np.where(after_change, 0.3, 1) + sample_noise()
    funds["100003"] = market * np.where(
        after_change, 1.8, 1
    ) + sample_noise() * np.where(after_change, 2.5, 1)
    changes = change_points.detect_style_changes(
        points_from_growths(spark, funds)
    ).collect()
    assert sorted((row.fund, row.changed) for row in changes) == [
        ("100001", "risk"),
        ("100002", "market_tie"),
        ("100003", "both"),
    ]
    assert all(
        abs((row.change_date - date(2015, 1, 1)).days - 400) <= 10 for row in changes
    )


def test_style_changes_include_frozen_nav_and_all_share_classes(spark):
    rng = np.random.default_rng(5)
    market = rng.normal(0, 0.01, 900)
    after_change = np.arange(900) >= 400
    funds = {f"{code:06}": market + rng.normal(0, 0.003, 900) for code in range(40)}
    portfolio = market + rng.normal(0, 0.003, 900) * np.where(after_change, 3, 1)
    changed_funds = {f"10000{code}": portfolio for code in range(5)}
    changed_funds["200000"] = np.where(after_change, 0, funds["000000"])
    changes = change_points.detect_style_changes(
        points_from_growths(spark, funds | changed_funds)
    ).collect()
    assert sorted(row.fund for row in changes) == sorted(changed_funds)
    assert all(
        abs((row.change_date - date(2015, 1, 1)).days - 400) <= 10 for row in changes
    )


def test_benchmark_change_is_flagged_as_category_wide(spark):
    rng = np.random.default_rng(4)
    market = rng.normal(0, 0.01, 600)
    stable_funds = {
        f"{code:06}": market + rng.normal(0, 0.003, 600) for code in range(10)
    }
    high_beta_funds = {f"{code:06}": 4 * market[300:] for code in range(10, 20)}
    points_df = points_from_growths(spark, stable_funds).unionByName(
        points_from_growths(spark, high_beta_funds, date(2015, 10, 28))
    )
    for max_share, is_category_wide in ((0.1, True), (1, False)):
        criteria = change_points.ChangePointCriteria(max_category_share=max_share)
        flags_df = change_points.detect_style_changes(points_df, criteria).select(
            "fund", "category_wide"
        )
        assert sorted(flags_df.collect()) == [
            (fund, is_category_wide) for fund in stable_funds
        ]


def garch_path(
    growth: np.ndarray, omega: float, alpha: float, beta: float
) -> tuple[float, float]:
    variance, log_likelihood = np.mean(growth**2), 0.0
    for daily_growth in growth.tolist():
        log_likelihood -= (np.log(variance) + daily_growth**2 / variance) / 2
        variance = omega + alpha * daily_growth**2 + beta * variance
    return log_likelihood, variance


def test_garch_fits_are_valid_and_no_worse_than_grid_search(spark, data_dir):
    fits = {row[:2]: row for row in queries.garch_volatility(spark, data_dir).collect()}
    for key, series_pdf in reference_growths(data_dir).groupby(SERIES_KEY):
        growth = series_pdf.growth.to_numpy()
        if len(growth) >= 250 and growth.any():
            fit = fits.pop(key)
            assert (
                fit.omega > 0
                and min(fit.alpha, fit.beta) >= 0
                and fit.alpha + fit.beta < 1
            )
            expected = garch_path(growth, fit.omega, fit.alpha, fit.beta)
            assert (fit.log_likelihood, fit.next_variance) == pytest.approx(
                expected, rel=1e-9
            )
            for alpha, beta in product([0, 0.03, 0.05, 0.1], [0, 0.5, 0.8, 0.88]):
                omega = (1 - alpha - beta) * np.mean(growth**2)
                assert (
                    fit.log_likelihood
                    >= garch_path(growth, omega, alpha, beta)[0] - 1e-3
                )
    assert not fits


@pytest.mark.parametrize("source", ["awkward_dir", "sample_dir", "large_dir"])
def test_clustering_converges_with_low_inertia(spark, request, source):
    data_dir = request.getfixturevalue(source)
    result = (
        to_pandas(queries.behaviour_clusters(spark, data_dir))
        .set_index(SERIES_KEY)
        .sort_index()
    )
    growth_by_series = reference_growths(data_dir).groupby(SERIES_KEY).growth
    profiles = growth_by_series.agg(
        ["size", "mean", "std", lambda growth: (growth < 0).mean()]
    )
    features = result.drop(columns="cluster_no")
    np.testing.assert_allclose(
        features, profiles[profiles["size"] >= 60].iloc[:, 1:], atol=1e-12
    )
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(result.cluster_no).mean()
    assigned_sq_dist = (
        (scaled.to_numpy() - centroids.loc[result.cluster_no].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert result.cluster_no.between(0, 5).all()
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.98
    assert assigned_sq_dist.sum() <= (scaled.to_numpy() ** 2).sum() / 2


@pytest.mark.parametrize(
    ("source", "margin"), [("sample_dir", 0.0), ("large_dir", 0.15)]
)
def test_classifier_beats_majority_class_baseline(spark, request, source, margin):
    result = to_pandas(
        queries.category_classifier(spark, request.getfixturevalue(source))
    )
    baseline_accuracy = result.category.value_counts(normalize=True).max()
    assert (result.predicted == result.category).mean() >= baseline_accuracy + margin
    assert (
        result.confidence.between(0, 1).all()
        and not result.duplicated(SERIES_KEY).any()
    )


def test_classifier_has_no_label_leakage(spark, sample_dir):
    points_df = price_points(Inputs(spark, sample_dir).nav_history).where(
        "category != 'qdii'"
    )
    fund = points_df.groupBy("fund").count().orderBy(desc("count"), "fund").first().fund
    relabelled_df = points_df.withColumn(
        "category", expr(f"IF(fund = '{fund}', 'qdii', category)")
    )
    result = behaviour.predict_categories(
        relabelled_df.dropDuplicates([*SERIES_KEY, "nav_date"])
    )
    assert result.where(col("fund") == fund).first().predicted != "qdii"


def test_two_funds_in_same_hash_bucket_use_separate_folds(spark):
    funds_df = spark.range(40).selectExpr("lpad(id, 6, '0') AS fund")
    fund_a, fund_b = (
        row.fund for row in funds_df.where("pmod(xxhash64(fund), 5) = 0").take(2)
    )
    growth = np.random.default_rng(0).normal(0, 0.01, 100)
    points_df = points_from_growths(spark, {fund_a: growth, fund_b: growth / 9})
    points_df = points_df.withColumn(
        "category", expr(f"IF(fund = '{fund_a}', 'equity', 'bond')")
    )
    predictions_df = behaviour.predict_categories(points_df).select("fund", "predicted")
    assert dict(predictions_df.collect()) == {fund_a: "bond", fund_b: "equity"}


def test_exact_searches_prune_candidates_without_losing_matches(
    spark, large_dir, limits
):
    limits(group_rows=100_000, matrix_rows=16)
    points_df = price_points(Inputs(spark, large_dir).nav_history).where(
        "category = 'hybrid'"
    )
    vectors_df = build_growth_vectors(points_df).selectExpr(
        "category", "fund AS id", "vector"
    )
    blocks_df = similarity.assign_blocks(vectors_df, ["category"])
    table = blocks_df.orderBy("id").toArrow()
    ids = table["id"].to_numpy()
    n_blocks = max(table["block"].to_pylist()) + 1
    correlations = to_matrix(table["vector"]) @ to_matrix(table["vector"]).T
    max_probes = len(ids) * (n_blocks - 1)

    tiles_df = similarity.build_quantized_tiles(blocks_df, ["category"], 0.99).select(
        "id", "lower", "upper"
    )
    assert (
        tiles_df.count()
        == tiles_df.distinct().where("lower < upper").count()
        < 0.7 * max_probes
    )
    assert (
        similarity.probes_above_threshold(blocks_df, ["category"], 0.99).count()
        < 0.02 * max_probes
    )
    self_matches_df = vectors_df.selectExpr("*", "1D AS correlation")
    assert (
        similarity.probes_for_nearest(
            blocks_df, ["category"], self_matches_df, 6
        ).count()
        < max_probes / 3
    )

    pairs = similarity.find_similar_pairs(vectors_df, ["category"], 0.99).collect()
    expected_pairs = ids[np.argwhere(np.triu(correlations >= 0.99, 1))].tolist()
    assert sorted(sorted([row.id, row.other_id]) for row in pairs) == expected_pairs
    neighbors = to_pandas(
        similarity.find_nearest_neighbors(vectors_df, ["category"], 6)
    )
    neighbors_by_rank = neighbors.pivot(index="id", columns="place", values="other_id")
    top_k_indices = np.argsort(-correlations.round(9), axis=1, kind="stable")[:, :6]
    np.testing.assert_array_equal(neighbors_by_rank, ids[top_k_indices])


def test_single_fund_is_clustered_and_classified(spark):
    points_df = points_from_growths(
        spark, {"000001": np.random.default_rng(0).normal(0, 0.01, 100)}
    )
    assert behaviour.cluster_by_behaviour(points_df).first().cluster_no == 0
    assert behaviour.predict_categories(points_df).first().predicted == "hybrid"


@pytest.mark.parametrize("source", ["sample_dir", "large_dir"])
def test_variance_forecast_beats_persistence_baseline(spark, request, source):
    result = to_pandas(
        queries.variance_forecast(spark, request.getfixturevalue(source))
    )
    log_variances = np.log(result.filter(like="_var") + 1e-6)
    mae = log_variances.sub(log_variances.actual_var, axis=0).abs().mean()
    assert result.predicted_var.min() >= 0
    assert mae.predicted_var <= mae.past_var


def month_end_cases(data_dir: str):
    """Yield (key, age in days, series) for each series and month end in the last 366 days.

    Each series is indexed by its day offset from the month end.
    """
    points_pdf = reference_points(data_dir)
    latest_date = points_pdf.nav_date.max()
    for key, series_pdf in points_pdf.groupby(SERIES_KEY):
        for month_end in pd.date_range(
            latest_date - pd.Timedelta(days=365), latest_date, freq="ME"
        ):
            day_offsets = (series_pdf.nav_date - month_end).dt.days
            yield (*key, month_end.date()), (
                latest_date - month_end
            ).days, series_pdf.set_index(day_offsets)


def test_variance_forecast_cases_match_reference(spark, data_dir):
    cases = {
        row[:3]: row for row in queries.variance_forecast(spark, data_dir).collect()
    }
    for key, _, series_pdf in month_end_cases(data_dir):
        if series_pdf.index.min() <= -90 and series_pdf.index.max() >= 90:
            daily_growth = series_pdf.growth.reindex(range(-90, 91)).fillna(0)
            expected = (
                100 * daily_growth.loc[:0].var(),
                100 * daily_growth.loc[0:].var(),
            )
            assert cases.pop(key)[3:5] == pytest.approx(expected, rel=1e-9)
    assert not cases


def test_closure_risk_cases_match_reference(spark, data_dir):
    expected = {
        key: series_pdf.index.max() <= 180
        for key, age_days, series_pdf in month_end_cases(data_dir)
        if age_days >= 210
        and series_pdf.index.min() <= -90
        and len(series_pdf.loc[-29:0])
    }
    rows = queries.closure_risk(spark, data_dir).collect()
    assert {row[:3]: row.closed for row in rows} == expected and len(rows) == len(
        expected
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_closure_risk_meets_auc_threshold(spark, large_dir):
    result = to_pandas(queries.closure_risk(spark, large_dir))
    closed_risk, active_risk = (
        result.risk[result.closed == flag].to_numpy() for flag in (True, False)
    )
    assert (1 + np.sign(closed_risk[:, None] - active_risk)).mean() / 2 >= 0.75


def test_nowcast_covers_last_thirty_days(spark, data_dir):
    growth_pdf = reference_growths(data_dir)
    in_test_period = growth_pdf.nav_date > growth_pdf.nav_date.max() - pd.Timedelta(
        days=30
    )
    has_min_history = (~in_test_period).groupby(
        [growth_pdf.category, growth_pdf.fund]
    ).transform("sum") >= 60
    result = to_pandas(queries.growth_nowcast(spark, data_dir)).sort_values(
        [*SERIES_KEY, "nav_date"]
    )
    assert (
        result.growth.tolist()
        == growth_pdf.growth[in_test_period & has_min_history].tolist()
    )
    assert np.isfinite(result.estimate).all()


@pytest.mark.parametrize("source", ["sample_dir", "large_dir"])
def test_nowcast_beats_zero_growth_baseline(spark, request, source):
    result = to_pandas(queries.growth_nowcast(spark, request.getfixturevalue(source)))
    assert np.linalg.norm(result.estimate - result.growth) <= 0.8 * np.linalg.norm(
        result.growth
    )


@pytest.mark.parametrize(
    ("forecast", "prediction"),
    [
        (forecasts.forecast_variance, "predicted_var"),
        (forecasts.forecast_closure, "risk"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, sample_dir, forecast, prediction):
    points_df = price_points(Inputs(spark, sample_dir).nav_history)
    multiplier_expr = (
        "IF(nav_date > DATE'2018-11-30', 1 + pmod(hash(fund, nav_date), 9) / 10, 1)"
    )
    perturbed_df = points_df.withColumn(
        "acc_worth", expr(f"acc_worth * {multiplier_expr}")
    )
    expected_df, actual_df = (
        forecast(df)
        .where("month_end = DATE'2018-11-30'")
        .select(*SERIES_KEY, prediction)
        for df in (points_df, perturbed_df)
    )
    assert expected_df.count() > 20
    assert_same_rows(actual_df, expected_df, tolerance=1e-6)


def test_nowcast_has_no_target_leakage(spark, sample_dir):
    points_df = price_points(Inputs(spark, sample_dir).nav_history)
    baseline_row = (
        forecasts.nowcast_growth(points_df)
        .orderBy(desc("nav_date"), *SERIES_KEY)
        .first()
    )
    is_target = (col("fund") == baseline_row.fund) & (
        col("nav_date") == baseline_row.nav_date
    )
    perturbed_df = points_df.withColumn(
        "acc_worth", col("acc_worth") * when(is_target, 1.05).otherwise(1)
    )
    perturbed_row = (
        forecasts.nowcast_growth(perturbed_df)
        .where(is_target)
        .orderBy("category")
        .first()
    )
    assert perturbed_row.growth != baseline_row.growth
    assert perturbed_row.estimate == pytest.approx(baseline_row.estimate, abs=1e-14)
