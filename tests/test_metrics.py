"""Example-based and property-based tests for NAV imputation, growth and trailing metrics."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from navlake.operators.metrics import (
    ALL_METRICS,
    LOOKBACK_DAYS,
    names,
    positive_rate,
    rolling_variance,
    trailing_return,
    with_metrics,
)
from navlake.operators.series import impute_acc_worth, with_growth
from navlake.operators.watermarks import trim_to_lookback
from navlake.sources.warehouse import PRICES_SCHEMA
from tests import awkward
from tests.support import make_df, to_pandas, sorted_tuples

# Fields: day of January 2015, unit NAV, published and imputed accumulated NAV, and growth.
WORKED_EXAMPLE = [
    (5, 1.00, None, 1.00, 0),
    (6, 1.10, 1.10, 1.10, 0.1),
    (7, 1.00, 1.10, 1.10, 0),
    (8, 1.05, None, 1.15, 0.05),
    (9, 0.84, None, 0.94, -0.2),
    (12, 1.05, 1.15, 1.15, 0.25),
    (13, 1.05, 1.15, 1.15, 0),
    (17, 1.26, 1.36, 1.36, 0.2),
]

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)
prices = st.integers(0, 30_000).map(lambda ticks: ticks / 10_000)
short_series = st.lists(
    st.tuples(st.integers(1, 6), prices, st.none() | prices), min_size=1
)


def make_series_df(spark, steps):
    day_offsets = np.cumsum([gap for gap, *_ in steps]).tolist()
    dates = (date(2019, 1, 1) + timedelta(offset) for offset in day_offsets)
    rows = [
        ("bond", "000001", day, unit_nav, acc_nav)
        for day, (_, unit_nav, acc_nav) in zip(dates, steps)
    ]
    return make_df(spark, reversed(rows), PRICES_SCHEMA)


@few_examples
@given(steps=short_series)
def test_imputation_carries_unit_nav_changes_forward(spark, steps):
    expected, previous = [], (0.0, 0.0)
    for _, unit_nav, acc_nav in steps:
        previous = (
            unit_nav,
            previous[1] + unit_nav - previous[0] if acc_nav is None else acc_nav,
        )
        expected.append(previous[1])
    imputed = sorted_tuples(
        impute_acc_worth(make_series_df(spark, steps)).select("nav_date", "acc_worth")
    )
    assert [nav for _, nav in imputed] == pytest.approx(expected)


@few_examples
@given(steps=short_series, days=st.integers(1, 8), lag=st.integers(0, 5))
def test_metrics_match_pandas_calendar_day_windows(spark, steps, days, lag):
    metrics = [
        trailing_return(days, lag),
        rolling_variance(days, lag),
        positive_rate(days),
    ]
    result = to_pandas(with_metrics(with_growth(make_series_df(spark, steps)), metrics))
    result = result.set_index("nav_date").sort_index()
    daily_pdf = result.asfreq("D")
    acc_nav = daily_pdf.acc_worth.ffill()
    growth = daily_pdf.growth.fillna(0)
    expected = pd.concat(
        [
            (acc_nav / acc_nav.shift(days).replace(0, np.nan) - 1).shift(lag),
            100 * growth.rolling(days + 1).apply(pd.Series.var).shift(lag),
            (growth >= 0).rolling(days + 1).mean(),
        ],
        axis=1,
    )
    np.testing.assert_allclose(
        result[names(metrics)], expected.loc[result.index], rtol=1e-10
    )


def test_variance_is_unaffected_by_outliers_outside_window(spark):
    baseline = awkward.random_walk(1, date(2019, 1, 1))
    outliers = [(date(2017, 1, 2), 0.0001, 0.0001), (date(2017, 1, 3), 700.0, 700.0)]
    rows = [("bond", "000001", *point) for point in baseline]
    rows += [("bond", "000002", *point) for point in outliers + baseline]
    metrics_df = with_metrics(
        with_growth(make_df(spark, rows, PRICES_SCHEMA)), [rolling_variance(30)]
    )
    variance_by_fund = to_pandas(metrics_df).pivot(
        index="nav_date", columns="fund", values="var_30d"
    )
    recent_variances = variance_by_fund.loc["2019-03-01":]
    assert recent_variances["000001"].tolist() == recent_variances["000002"].tolist()


@pytest.mark.parametrize("daily_gain", [0.0, 0.1])
def test_constant_growth_has_exactly_zero_variance(spark, daily_gain):
    steps = [(1, 1.7, 5.0), *((1, 3.0, 1 + daily_gain * day) for day in range(20))]
    metrics_df = with_metrics(
        with_growth(make_series_df(spark, steps)), [rolling_variance(7)]
    )
    assert {
        variance
        for _, variance in sorted_tuples(metrics_df.select("nav_date", "var_7d"))[9:]
    } == {0.0}


@pytest.mark.parametrize("broadcast_rows", [100, 1])
def test_lookback_metrics_match_full_history_exactly(spark, limits, broadcast_rows):
    limits(broadcast_rows)
    before_gaps = awkward.random_walk(1, date(2015, 1, 1), date(2016, 1, 1))
    between_gaps = awkward.random_walk(2, date(2016, 2, 1), date(2016, 3, 1))
    missing_acc_nav = [(day, unit_nav, None) for day, unit_nav, _ in between_gaps]
    after_gaps = awkward.random_walk(3, date(2019, 3, 1))
    rows = [("bond", "000001", *p) for p in before_gaps + missing_acc_nav + after_gaps]
    for fund in ("000002", "000003"):
        rows += [
            ("bond", fund, *point) for point in awkward.random_walk(4, date(2015, 1, 1))
        ]
    nav_df = make_df(spark, rows, PRICES_SCHEMA)
    watermark = "IF(fund = '000003', DATE'2018-11-20', DATE'2019-06-04')"
    pending_df = nav_df.selectExpr(
        "category", "fund", f"{watermark} AS watermark"
    ).distinct()
    lookback_df = trim_to_lookback(nav_df, pending_df, LOOKBACK_DAYS).select(
        *nav_df.columns
    )
    incremental_df, full_df = (
        with_metrics(with_growth(df), ALL_METRICS).where(f"nav_date > {watermark}")
        for df in (lookback_df, nav_df)
    )
    assert lookback_df.count() < nav_df.count() / 2
    assert sorted_tuples(incremental_df) == sorted_tuples(full_df)
