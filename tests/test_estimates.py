"""Check the error bounds of approximate and iterative reports against brute-force results."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from navlake.domain import SERIES_KEY, SERIES_DATE_KEY
from navlake.reports import market, performance, quality, queries
from navlake.sources.inputs import Inputs
from navlake.sources.warehouse import PRICES_SCHEMA
from tests.support import (
    run_reference_query,
    make_df,
    reference_points,
    to_pandas,
    sorted_tuples,
)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_growth_quantiles_are_within_rank_error_bound(spark, data_dir):
    growth_pdf = reference_points(data_dir).dropna(subset="growth")
    groups = dict(
        list(growth_pdf.groupby(["category", growth_pdf.nav_date.dt.year]).growth)
    )
    rows = queries.approx_growth_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        growth = groups[row.category, row.nav_year]
        assert row.n_growths == len(growth)
        for name, probability in market.GROWTH_QUANTILES.items():
            assert (growth < row[name]).sum() <= (probability + 0.001) * len(growth) + 1
            assert (growth <= row[name]).sum() >= (probability - 0.001) * len(
                growth
            ) - 1


def test_market_percentiles_are_within_tolerance_and_monotonic(spark, data_dir):
    exact_pdf = run_reference_query("point_returns", data_dir).to_pandas(
        date_as_object=False
    )
    exact_pdf = exact_pdf.dropna(subset="ret_30d")
    exact_pdf["true_pct"] = exact_pdf.groupby("nav_date").ret_30d.rank(
        method="max", pct=True
    )
    approx_pdf = to_pandas(queries.approx_market_percentiles(spark, data_dir))
    joined_pdf = approx_pdf.merge(
        exact_pdf, on=[*SERIES_DATE_KEY, "ret_30d"]
    ).sort_values("ret_30d")
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    assert (joined_pdf.market_pct - joined_pdf.true_pct).abs().max() <= 0.01
    assert joined_pdf.market_pct.between(0, 1).all()
    assert joined_pdf.groupby("nav_date").market_pct.is_monotonic_increasing.all()
    assert joined_pdf.groupby(["nav_date", "ret_30d"]).market_pct.nunique().max() == 1


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    history_pdf = pd.read_parquet(f"{data_dir}/nav_history.parquet")
    years = history_pdf.nav_date.map(lambda day: str(day.year))
    groups = dict(list(history_pdf.groupby(["category", years])))
    groups |= {
        (category, "all"): pdf for category, pdf in history_pdf.groupby("category")
    }
    groups["all", "all"] = history_pdf
    rows = queries.approx_coverage_counts(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group_pdf = groups[row.category, row.nav_year]
        assert row.n_rows == len(group_pdf)
        assert row.approx_funds == pytest.approx(group_pdf.fund.nunique(), rel=0.05)
        fund_days = len(group_pdf.drop_duplicates(["fund", "nav_date"]))
        assert row.approx_fund_days == pytest.approx(fund_days, rel=0.05)


def test_duplicate_rows_do_not_affect_coverage_estimates(spark, large_dir):
    history_df = Inputs(spark, large_dir).nav_history
    duplicated_df = history_df.unionByName(
        history_df.where("category = 'bond'")
    ).repartition(5)
    expected_df, actual_df = (
        quality.coverage_estimates(df).drop("n_rows")
        for df in (history_df, duplicated_df)
    )
    assert sorted_tuples(expected_df) == sorted_tuples(actual_df)


def yield_by_bisection(years: np.ndarray, final_value: float) -> float:
    low, high = -1.0, 1e9
    for _ in range(100):
        middle = (low + high) / 2
        too_low = ((1 + middle) ** years).sum() < final_value
        low, high = (middle, high) if too_low else (low, middle)
    return low


def test_savings_plan_yields_match_bisection(spark, data_dir):
    plans = {
        row[:2]: row for row in queries.savings_plan_yield(spark, data_dir).collect()
    }
    for key, series_pdf in reference_points(data_dir).groupby(SERIES_KEY):
        days_held = (series_pdf.last_date - series_pdf.nav_date).dt.days
        if days_held.max() >= 366:
            is_payment_date = ~series_pdf.nav_date.dt.to_period("M").duplicated()
            final_value = (
                series_pdf.acc_worth.iloc[-1] / series_pdf.acc_worth[is_payment_date]
            ).sum()
            expected_yield = yield_by_bisection(
                days_held[is_payment_date].to_numpy() / 365, final_value
            )
            expected = (is_payment_date.sum(), final_value, expected_yield)
            assert plans.pop(key)[2:] == pytest.approx(expected, abs=1e-10)
    assert not plans


@pytest.mark.parametrize("last_worth", [1e-4, 1.0, 1e4])
def test_savings_plan_yield_converges_for_extreme_returns(spark, last_worth):
    days = [date(2015, 1, 5), date(2018, 12, 31), date(2019, 1, 1)]
    rows = [
        ("bond", "000001", day, 1.0, nav) for day, nav in zip(days, [1, 1, last_worth])
    ]
    plan = performance.savings_plan_irr(make_df(spark, rows, PRICES_SCHEMA)).first()
    years = np.array([(days[-1] - day).days / 365 for day in days])
    expected = yield_by_bisection(years, plan.final_value)
    assert plan.yearly_yield == pytest.approx(expected, abs=1e-10)
    assert np.sign(plan.yearly_yield) == np.sign(last_worth - 1)


def test_ewma_volatility_matches_recurrence_across_many_epochs(spark):
    growth = np.random.default_rng(0).normal(0, 0.01, 30_000)
    growth[7_000:9_000] = 0
    navs = np.cumprod([1.0, *(1 + growth)])
    start_date = date(1930, 1, 1)
    rows = [
        ("bond", "000001", start_date + timedelta(i), nav, nav)
        for i, nav in enumerate(navs)
    ]
    result = to_pandas(
        performance.exponentially_weighted_volatility(
            make_df(spark, rows, PRICES_SCHEMA)
        )
    )
    result = result.sort_values("nav_date")
    expected = (result.growth**2).ewm(alpha=0.06, adjust=False).mean() ** 0.5
    np.testing.assert_allclose(result.volatility, expected, rtol=1e-10)
