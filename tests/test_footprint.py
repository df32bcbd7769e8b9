"""Tests for the disk and memory overhead of jobs, beyond their persisted tables."""

import re
import tracemalloc
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from navlake.operators.matrices import to_bytes
from navlake.operators.payloads import prune_older_files
from navlake.operators.series import current_prices, with_growth
from navlake.operators.similarity import find_nearest_neighbors, select_matches
from navlake.operators.watermarks import recent_prices
from navlake.queries import QUERIES
from navlake.session import (
    INITIAL_PARTITIONS_KEY,
    SHUFFLE_CLEANUP_KEY,
    TASK_SIZE_KEYS,
    setting,
)
from navlake.settings import TASK_BYTES
from navlake.sources.inputs import Inputs
from navlake.sources.tables import Table
from navlake.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_query,
    data_files,
    make_df,
    make_payload,
    inject_failure,
    write_inputs,
)

DAYS = [date(2019, 6, 1) + timedelta(offset) for offset in range(40)]
FUNDS = ["000001", "000002", "000003"]
METRIC_TABLES = ["returns", "variances", "positive_rates"]
RANK_TABLES = ["return_ranks", "variance_ranks"]


class Write(NamedTuple):
    shuffles_computed_rows: bool
    releases_shuffles: bool


def fake_price(fund: str, day: date) -> float:
    """Return a deterministic synthetic price for a fund and date."""
    return 1 + day.toordinal() * int(fund) % 11 / 100


@pytest.fixture
def data_dir(tmp_path) -> str:
    keys = [(fund, day) for fund in FUNDS for day in DAYS]
    history = [
        (
            i,
            "bond",
            fund,
            day,
            *[fake_price(fund, day)] * 2,
            datetime.fromordinal(day.toordinal()),
        )
        for i, (fund, day) in enumerate(keys)
    ]
    return write_inputs(tmp_path / "inputs", nav_history=history)


@pytest.fixture
def last_write(spark, monkeypatch) -> dict[str, Write]:
    """Record the shuffle behaviour of each table's latest write, keyed by table name."""
    writes, original_save = {}, DataFrameWriter.save

    def record_write(self, path, **options):
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        final_operators = re.split("Window|InMemoryTableScan", plan)[0]
        cleanup_enabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        writes[Path(path).name] = Write("Exchange" in final_operators, cleanup_enabled)
        original_save(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_write)
    return writes


def assert_matches_reference(spark, query_name: str, data_dir: str) -> None:
    assert_same_rows(
        QUERIES[query_name](spark, data_dir), run_reference_query(query_name, data_dir)
    )


def test_ranks_with_small_deltas_compress_below_one_byte_per_row(spark, tmp_path):
    ranks = Warehouse(spark, str(tmp_path)).return_ranks
    keys = [(f"{fund:06}", day) for fund in range(100) for day in DAYS[:30]]
    rows = [
        ("bond", *key, *[100_000 + i + i % 3, 0.5] * 9) for i, key in enumerate(keys)
    ]
    ranks.overwrite(make_df(spark, rows, ranks.schema))
    row_groups = (
        pq.read_metadata(file).row_group(0).to_dict() for file in data_files(tmp_path)
    )
    columns = (column for row_group in row_groups for column in row_group["columns"])
    sizes = [
        c["total_compressed_size"]
        for c in columns
        if c["path_in_schema"] == "ret_7d_rank"
    ]
    assert 0 < sum(sizes) < len(rows)


def unit_vectors(count: int) -> np.ndarray:
    vectors = np.random.default_rng(0).standard_normal((count, 8))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_select_matches_does_not_materialize_full_correlation_matrix():
    def select_best(tile):
        return np.arange(len(tile.correlations)), tile.correlations.argmax(axis=1)

    vectors = unit_vectors(2000)
    tracemalloc.start()
    rows, columns, _ = select_matches(vectors, vectors, True, select_best, 128)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(rows) == list(columns) == list(range(2000))
    assert peak_bytes < (vectors @ vectors.T).nbytes / 4


def test_nearest_neighbors_are_exact_when_blocks_span_multiple_chunks(spark, limits):
    limits(1000, 200)
    vectors = unit_vectors(500)
    rows = [("bond", f"{i:06}", to_bytes(vector)) for i, vector in enumerate(vectors)]
    vectors_df = spark.createDataFrame(
        rows, "category string, id string, vector binary"
    )
    neighbors = (
        find_nearest_neighbors(vectors_df, ["category"], 3)
        .orderBy("id", "place")
        .collect()
    )
    expected = np.argsort(-vectors @ vectors.T, axis=1)[:, :3]
    assert [int(row.other_id) for row in neighbors] == list(expected.ravel())


def test_stale_watermarks_do_not_extend_lookback_for_other_series(spark, data_dir):
    watermarks = zip(FUNDS, [DAYS[0], DAYS[-2], DAYS[-2]])
    schema = "category string, fund string, watermark date, first_date date"
    pending_df = make_df(
        spark,
        [("bond", *fund_watermark, DAYS[0]) for fund_watermark in watermarks],
        schema,
    )
    prices_df = recent_prices(
        current_prices(Inputs(spark, data_dir).nav_history), pending_df, 7
    )
    counts = dict(prices_df.groupBy("fund").count().collect())
    assert counts == {"000001": 40, "000002": 30, "000003": 30}


def year_end_returns(spark, schema: str):
    """Build synthetic returns with ties and nulls, spanning two categories and two years."""
    rows = [
        (
            category,
            fund,
            day,
            *[fake_price(fund, day)] * 8,
            None if fund == FUNDS[0] else 1.0,
        )
        for category in ("bond", "qdii")
        for fund in FUNDS
        for day in (date(2018, 12, 28) + timedelta(offset) for offset in range(10))
    ]
    return make_df(spark, rows, schema)


@pytest.fixture
def measured(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.returns.overwrite(year_end_returns(spark, warehouse.returns.schema))
    return warehouse


def test_prepartitioned_append_writes_once_without_shuffle(spark, tmp_path, last_write):
    returns = Warehouse(spark, str(tmp_path)).returns
    df = year_end_returns(spark, returns.schema)
    returns.append(df, arranged=True)
    assert [write.shuffles_computed_rows for write in last_write.values()] == [False]
    assert data_files(f"{returns.path}.redo") == set()
    assert_same_rows(returns.read(), df)


@pytest.mark.parametrize("landed", [0, 1, None])
def test_interrupted_append_recovers_idempotently(spark, tmp_path, landed):
    returns = Warehouse(spark, str(tmp_path)).returns
    df = year_end_returns(spark, returns.schema)
    staging_dir = Path(f"{returns.path}.redo", "rows")
    with inject_failure(Table, "add_files"), pytest.raises(Stopped):
        returns.append(df, arranged=True)
    for file in sorted(data_files(staging_dir))[:landed]:
        target_path = returns.path / file.relative_to(staging_dir)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        file.rename(target_path)
    returns.recover()
    returns.recover()
    assert_same_rows(returns.read(), df)


@pytest.fixture
def downloads(spark, tmp_path) -> Inputs:
    """Create three synthetic downloads per fund; the last two share a timestamp."""
    files = [
        (
            10 * int(fund) + i,
            fund,
            datetime(2019, 12, day),
            make_payload([(DAYS[0], 1, 1 + i)]),
        )
        for fund in FUNDS
        for i, day in enumerate([30, 31, 31])
    ]
    fund_list = [(fund, "Fund", 12) for fund in FUNDS]
    return Inputs(
        spark, write_inputs(tmp_path / "in", nav_files=files, fund_list=fund_list)
    )


def test_file_pruning_is_skipped_when_latest_files_exceed_broadcast_limit(
    spark, limits
):
    limits(1)
    files_df = spark.range(20).selectExpr(
        "id AS file_id", "id % 10 AS fund", "0 AS fetched_at"
    )
    assert prune_older_files(files_df) is files_df


def test_partition_count_scales_with_download_volume(spark, downloads):
    files = data_files(Path(downloads.location, "nav_files.parquet"))
    scan_size_key, shuffle_size_key = TASK_SIZE_KEYS
    with (
        setting(spark, scan_size_key, "128MB"),
        setting(spark, shuffle_size_key, "64m"),
        setting(spark, INITIAL_PARTITIONS_KEY, "8"),
        setting(
            spark, TASK_BYTES.key, str(sum(file.stat().st_size for file in files) // 4)
        ),
    ):
        assert downloads.nav_files.rdd.getNumPartitions() >= 4
