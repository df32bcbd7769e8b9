"""Tests for the table state left by batch jobs after reruns, interruptions and invalid input."""

import re
import shutil
from datetime import date

import pytest
from navlake.operators.catalog import get_listed_series
from navlake.operators.series import current_prices, with_growth
from navlake.plans import prices
from navlake.sources.inputs import Inputs
from navlake.sources.tables import Table
from navlake.sources.warehouse import Warehouse
from tests.support import Stopped, inject_failure, sorted_tuples

CUTOFF = date(2019, 7, 1)


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def listed(inputs):
    return get_listed_series(inputs.fund_list, inputs.fund_types)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def early_files(inputs: Inputs):
    return inputs.nav_files.filter("fetched_at < TIMESTAMP_NTZ'2019-12-16'")


def snapshot_tables(spark, warehouse_dir) -> dict[str, list[tuple]]:
    tables = Warehouse(spark, str(warehouse_dir)).daily
    return {name: sorted_tuples(table.read()) for name, table in tables.items()}


def test_price_merge_recovers_from_failure_and_is_idempotent(
    spark, inputs, listed, tmp_path
):
    baseline, interrupted = (
        prices.price_table(spark, str(tmp_path / name)) for name in "ab"
    )
    for table in (baseline, interrupted):
        table.overwrite(current_prices(inputs.nav_history))
    prices.merge_updates(baseline, inputs.nav_updates, listed)
    with inject_failure(Table, "overwrite_partitions"), pytest.raises(Stopped):
        prices.merge_updates(interrupted, inputs.nav_updates, listed)
    prices.merge_updates(interrupted, inputs.nav_updates, listed)
    assert sorted_tuples(interrupted.read()) == sorted_tuples(baseline.read())
    assert prices.merge_updates(baseline, inputs.nav_updates, listed).isEmpty()
