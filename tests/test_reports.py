"""Test report queries on small synthetic NAV datasets against hand-calculated results."""

from datetime import date, datetime, time, timedelta

import pytest
from navlake.reports import queries
from tests.support import make_payload, sorted_tuples, write_inputs

# Four funds: b and c are share classes with equal returns, and d closes early. Trading days are
# 366, 270, 180 and 90 days before `TODAY`, `TODAY` itself, and 90 days after it.
TODAY = date(2019, 6, 30)
LATER = TODAY + timedelta(90)
DAYS = [TODAY - timedelta(days_ago) for days_ago in (366, 270, 180, 90, 0, -90)]
WORTHS = {
    "a": [1, 2, 4, 2, 4, 2],
    "b": [1, 1, 1, 2, 2, 4],
    "c": [2, 2, 2, 4, 4, 8],
    "d": [4, 2, 1, 1, 0.5],
}


def january_date(day: int) -> date:
    return date(2019, 1, day)


def history(*rows: tuple, category: str = "bond") -> list[tuple]:
    """Build history from (fund, date, unit NAV, accumulated NAV[, load date]) in load order."""
    return [
        (
            row_id,
            category,
            fund,
            day,
            unit_nav,
            acc_nav,
            datetime.combine(max([day, *load_dates]), time(20)),
        )
        for row_id, (fund, day, unit_nav, acc_nav, *load_dates) in enumerate(
            rows, 1000 * len(category)
        )
    ]


def single_fund_rows(*navs: float | tuple) -> list[tuple]:
    """Build fund a's daily history from 1 January, given (unit, accumulated) NAVs or one for both."""
    pairs = (nav if isinstance(nav, tuple) else (nav, nav) for nav in navs)
    return history(
        *(("a", january_date(day), *pair) for day, pair in enumerate(pairs, 1))
    )


def make_download(
    file_id: int, day: int, payload: dict[int, float] | str | None
) -> tuple:
    if isinstance(payload, dict):
        payload = make_payload(
            [(january_date(nav_day), nav, nav) for nav_day, nav in payload.items()]
        )
    return file_id, "a", datetime(2019, 12, day), payload


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, **tables) -> list[tuple]:
        return sorted_tuples(
            query(spark, write_inputs(tmp_path, **tables)).drop("category")
        )

    return run_report


@pytest.fixture(scope="module")
def among_peers(spark, tmp_path_factory):
    rows = [
        (fund, day, nav, nav)
        for fund, navs in WORTHS.items()
        for day, nav in zip(DAYS, navs)
    ]
    fund_list = [
        ("a", "Z", 7),
        ("a", "A", 7),
        ("b", "B", 5),
        ("c", "C", 5),
        ("d", "D", 9),
    ]
    input_dir = tmp_path_factory.mktemp("peers")
    write_inputs(input_dir, nav_history=history(*rows), fund_list=fund_list)
    return lambda query, where="true": sorted_tuples(
        query(spark, input_dir).filter(where).drop("category")
    )


def test_leaderboard_assigns_max_rank_to_ties(among_peers):
    assert among_peers(queries.latest_return_leaderboard) == [
        ("a", "A", LATER, -0.5, 3, 1, 1 / 3),
        ("b", "B", LATER, 1.0, 3, 3, 1.0),
        ("c", "C", LATER, 1.0, 3, 3, 1.0),
    ]


def test_type_peer_ranks_exclude_fund_with_mismatched_category(among_peers):
    assert among_peers(queries.type_peer_ranks, f"nav_date = DATE'{TODAY}'") == [
        (5, "b", TODAY, 0.0, 2, 2, 1.0),
        (5, "c", TODAY, 0.0, 2, 2, 1.0),
        (7, "a", TODAY, 1.0, 1, 1, 1.0),
    ]


def test_screen_passes_funds_in_top_half_on_every_horizon(among_peers):
    assert among_peers(queries.multi_horizon_screen) == [
        ("a", *[1 / 3] * 7, False),
        ("b", *[1.0] * 7, True),
        ("c", *[1.0] * 7, True),
    ]


def test_consistency_counts_quarters_above_median(among_peers):
    assert among_peers(queries.quarter_consistency, f"nav_date = DATE'{TODAY}'") == [
        ("a", TODAY, 0.25, (1 + 1 + 0.25 + 1) / 4, 3),
        ("b", TODAY, 0.75, (0.75 + 0.75 + 1 + 0.75) / 4, 4),
        ("c", TODAY, 0.75, (0.75 + 0.75 + 1 + 0.75) / 4, 4),
        ("d", TODAY, 0.25, (0.25 + 0.25 + 0.5 + 0.25) / 4, 0),
    ]


def test_quartile_transitions_count_all_fifteen_observations(among_peers):
    assert among_peers(queries.quartile_transitions) == [
        (1, 1, 1, 1 / 3),
        (1, 2, 1, 1 / 3),
        (1, 4, 1, 1 / 3),
        (2, 1, 1, 1.0),
        (3, 3, 2, 2 / 6),
        (3, 4, 4, 4 / 6),
        (4, 1, 1, 0.2),
        (4, 2, 1, 0.2),
        (4, 3, 2, 0.4),
        (4, 4, 1, 0.2),
    ]


def test_top_quartile_streaks_exclude_exact_75th_percentile(among_peers):
    assert among_peers(queries.top_quartile_streaks, "fund != 'c'") == [
        ("a", DAYS[1], DAYS[2], 2, 1.0, False),
        ("a", TODAY, TODAY, 1, 1.0, False),
        ("b", DAYS[3], DAYS[3], 1, 1.0, False),
        ("b", LATER, LATER, 1, 1.0, True),
    ]


def test_forward_returns_use_last_price_of_closed_fund(among_peers):
    assert among_peers(queries.rank_forward_returns) == [
        (TODAY, 2, 1, -0.875, 0.0),
        (TODAY, 4, 2, 1.0, 1.0),
        (TODAY, 5, 1, 3.0, -0.5),
    ]


def test_survivorship_bias_inflates_historical_returns(among_peers):
    assert among_peers(queries.survivorship_bias) == [
        (TODAY, 4, 4.125 / 4, 3, 5 / 3, 3 / 4 - 2 / 3),
        (LATER, 3, 7 / 3, 3, 7 / 3, 0.0),
    ]


def test_monthly_top_funds_break_ties_by_code_and_include_previous_rank(report):
    month_ends = [date(2019, 2, 28), date(2019, 3, 31), date(2019, 4, 30)]
    navs = {"a": [1, 2, 2], "b": [1, 2, 3]}
    rows = [
        (fund, day, nav, nav)
        for fund in navs
        for day, nav in zip(month_ends, navs[fund])
    ]
    assert report(queries.monthly_top_funds, nav_history=history(*rows)) == [
        (month_ends[1], 1, "a", 1.0, None),
        (month_ends[1], 2, "b", 1.0, None),
        (month_ends[2], 1, "b", 0.5, 2),
        (month_ends[2], 2, "a", 0.0, 1),
    ]


def test_month_end_is_revised_by_late_rows_and_corrections(report):
    march, may = date(2019, 3, 5), date(2019, 5, 2)
    rows = history(
        ("a", january_date(30), 1, 1, date(2019, 2, 1)),
        ("a", march, 2, 2),
        ("a", date(2019, 3, 31), 9, None),
        ("a", march, 3, 3, may),
    )
    assert report(queries.month_end_as_known, nav_history=rows) == [
        ("a", january_date(31), None, None, january_date(30), 1.0, True),
        ("a", date(2019, 2, 28), january_date(30), 1.0, january_date(30), 1.0, False),
        ("a", date(2019, 3, 31), march, 2.0, march, 3.0, True),
    ]


def test_distinguishes_duplicates_from_conflicts(report):
    duplicates = [("a", january_date(1), 1, None)] * 2
    rows = history(
        *duplicates, *(("a", january_date(2), 1, acc_nav) for acc_nav in (None, 2, 2))
    )
    assert report(queries.nav_conflicts, nav_history=rows) == [
        ("a", january_date(1), 2, 1, False, 1.0, None, 1.0, None),
        ("a", january_date(2), 3, 2, True, 1.0, None, 1.0, 2.0),
    ]


def test_reporting_gaps_require_missed_trading_days(report):
    days = {"a": (1, 2, 5, 8, 9), "b": (1, 8)}
    rows = history(
        *((fund, january_date(day), 1, 1) for fund in days for day in days[fund])
    )
    assert report(queries.reporting_gaps, nav_history=rows) == [
        ("b", january_date(1), january_date(8), 7, 2)
    ]


def test_invalid_row_does_not_break_stale_price_run(report):
    actual = report(
        queries.stale_price_runs,
        nav_history=single_fund_rows(1, 1, 1, 1, 2, 2, 0, 2, 2, 2),
    )
    assert actual == [("a", january_date(5), january_date(10), 5, 2.0, True)]


def test_detects_dividend_when_accumulated_minus_unit_nav_increases(report):
    actual = report(
        queries.dividend_events, nav_history=single_fund_rows((2, 3), (1.5, 3), (2, 3))
    )
    assert actual == [("a", january_date(2), january_date(1), 0.5, 0.25, 1)]


def test_dividends_compound_only_when_reinvested(report):
    assert report(
        queries.reinvested_index, nav_history=single_fund_rows(2, (1, 2), (2, 3))
    ) == [
        ("a", january_date(1), 1.0, 1.0),
        ("a", january_date(2), 1.0, 1.0),
        ("a", january_date(3), 2.0, 1.5),
    ]


def test_max_drawdown_spans_last_peak_to_first_trough(report):
    actual = report(
        queries.max_drawdown, nav_history=single_fund_rows(4, 3, 4, 2, 2, 8, 6)
    )
    assert actual == [
        ("a", 0.5, january_date(3), january_date(4), january_date(6), 0.25)
    ]


def test_calendar_returns_start_from_last_price_before_period(report):
    year_end = date(2018, 12, 31)
    march = date(2019, 3, 1)
    rows = history(
        *(
            ("a", day, nav, nav)
            for day, nav in {year_end: 1, january_date(9): 4, march: 2}.items()
        )
    )
    actual = report(queries.calendar_returns, nav_history=rows)
    assert [row[1:] for row in actual if row[2].year == 2019] == [
        ("month", january_date(1), 1, january_date(9), 4.0, 4.0, 4.0, 3.0),
        ("month", march, 1, march, 2.0, 2.0, 2.0, -0.5),
        ("quarter", january_date(1), 2, march, 2.0, 2.0, 4.0, 1.0),
        ("year", january_date(1), 2, march, 2.0, 2.0, 4.0, 1.0),
    ]
    assert [row[-1] for row in actual if row[2].year == 2018] == [None] * 3


def test_holding_period_outcomes_exclude_incomplete_periods(report):
    actual = report(
        queries.holding_period_outcomes, nav_history=single_fund_rows(1, 4, *[2] * 7)
    )
    assert actual == [("a", 7, 2, 0.5, -0.5, 0.25, 1.0)]


def test_category_status_counts_listed_stored_and_active_funds(report):
    rows = history(
        ("a", january_date(2), 1, 1),
        ("b", january_date(1), 1, 1),
        ("x", january_date(2), 1, 1),
    )
    fund_list = [(fund, "name", 7) for fund in "abcd"]
    actual = report(queries.category_status, nav_history=rows, fund_list=fund_list)
    assert actual == [(january_date(2), 4, 3, 2, 2, 1)]


def test_compares_prices_of_same_fund_across_categories(report):
    hybrid_rows = history(
        ("a", january_date(1), 1, 1), ("a", january_date(2), 2, None), category="hybrid"
    )
    actual = report(
        queries.cross_category_prices,
        nav_history=single_fund_rows(1, 2, 3) + hybrid_rows,
    )
    assert actual == [("a", 2, 3, 1, 1, january_date(2))]


def test_repair_drift_reflects_dividend_paid_during_imputed_period(report):
    rows = single_fund_rows((2, 3), (2, None), (1.5, None), (1.5, 3), (1, None))
    assert report(queries.repair_drift, nav_history=rows) == [
        (
            "a",
            january_date(1),
            january_date(2),
            january_date(3),
            2,
            january_date(4),
            0.5,
        ),
        ("a", january_date(4), january_date(5), january_date(5), 1, None, None),
    ]
