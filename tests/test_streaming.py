"""Streaming jobs produce the same result regardless of batching, arrival order or restarts."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from navlake.operators.catalog import get_listed_series
from navlake.sources.inputs import Inputs
from navlake.sources.tables import Table
from navlake.streaming.downloads import DownloadBursts, PayloadIngest
from navlake.streaming.ranks import ReturnRanks
from navlake.streaming.updates import HourlyArrivals, LatestNav, UpdateLog
from tests import awkward
from tests.support import (
    add_input,
    assert_same_rows,
    run_reference_query,
    data_files,
    make_df,
    market_epoch_ms,
    make_payload,
    count_parquet_rows,
    inject_failure,
    sorted_tuples,
)

NOON = datetime(2019, 12, 10, 12)


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="module")
def listed(stored):
    return get_listed_series(stored.fund_list, stored.fund_types)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends files to an input table and streams it, one file per batch."""

    def append_and_stream(table_name, *batches):
        for rows in batches:
            add_input(tmp_path / "arriving", table_name, rows)
        return Inputs(spark, str(tmp_path / "arriving")).stream(
            table_name, files_per_batch=1
        )

    return append_and_stream


@pytest.mark.parametrize(
    ("name", "job_type", "last_write"),
    [
        ("stream_payload_ingest", PayloadIngest, ("overwrite_partitions", "loaded")),
        ("stream_download_bursts", DownloadBursts, ("overwrite_partitions", "bursts")),
        ("stream_update_log", UpdateLog, ("append_missing", "quarantine")),
        ("stream_latest_nav", LatestNav, ("overwrite_partitions", "state")),
        ("stream_hourly_arrivals", HourlyArrivals, ("upsert", "hours")),
        ("stream_return_ranks", ReturnRanks, ("upsert", "ranks")),
    ],
)
def test_out_of_order_batches_match_reference_after_mid_batch_failure(
    spark, awkward_dir, stored, listed, deliver, tmp_path, name, job_type, last_write
):
    history = stored.nav_history
    job_args = {
        PayloadIngest: [listed],
        UpdateLog: [listed],
        ReturnRanks: [listed, history],
    }
    source = (
        "nav_files" if job_type in (PayloadIngest, DownloadBursts) else "nav_updates"
    )
    rows = getattr(awkward, source)()
    random.Random(5).shuffle(rows)

    def restart(*batches):
        job = job_type(spark, str(tmp_path / "job"), *job_args.get(job_type, []))
        job.catch_up(deliver(source, *batches))
        return job

    restart(rows[0::3])
    with inject_failure(Table, *last_write), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        restart(rows[1::3])
    job = restart(rows[2::3])
    expected = run_reference_query(name, awkward_dir)
    assert_same_rows(job.result(), expected)
    job.compact()
    assert_same_rows(job.result(), expected)


@pytest.mark.parametrize("job_type", [PayloadIngest, DownloadBursts, LatestNav])
def test_batch_writes_are_incremental_and_idempotent(spark, tmp_path, job_type):
    codes = [f"{code:06}" for code in range(1000)]
    listed = make_df(
        spark, [("bond", code) for code in codes], "category string, fund string"
    )
    job = job_type(spark, str(tmp_path), *[listed] * (job_type is PayloadIngest))

    def process_batch(batch_id: int, funds: list[str]) -> None:
        indexed_funds = list(enumerate(funds, 10_000 * batch_id))
        payload = make_payload([(date(2019, 12, 2), 1.0, 1.0)])
        fetched_at = NOON + timedelta(minutes=batch_id)
        files = make_df(
            spark,
            [(n, fund, fetched_at, payload) for n, fund in indexed_funds],
            "nav_files",
        )
        files = files.withColumn("fetched_at", files.fetched_at.cast("timestamp_ntz"))
        updates = make_df(
            spark, [update(n, fund, 2, 1.0) for n, fund in indexed_funds], "nav_updates"
        )
        job.handle_batch(
            job.transform(updates if job_type is LatestNav else files), batch_id
        )

    process_batch(0, codes)
    files_before = data_files(tmp_path)
    process_batch(1, codes[:50])
    first_result = sorted_tuples(job.result())
    process_batch(1, codes[:50])
    assert sorted_tuples(job.result()) == first_result and len(first_result) == len(
        codes
    )
    assert (
        files_before < data_files(tmp_path)
        and count_parquet_rows(data_files(tmp_path) - files_before) <= 3 * 50
    )


def test_price_update_rewrites_only_ranks_for_its_date(
    spark, stored, listed, deliver, tmp_path
):
    job = ReturnRanks(spark, str(tmp_path / "job"), listed, stored.nav_history)
    job.catch_up(
        deliver("nav_updates", [update(day, "000001", day, 1.0) for day in range(2, 9)])
    )
    files_before = data_files(job.prices.path) | data_files(job.ranks.path)
    job.catch_up(deliver("nav_updates", [update(9, "000001", 9, 1.0)]))
    files_after = data_files(job.prices.path) | data_files(job.ranks.path)
    assert (
        files_before < files_after
        and count_parquet_rows(files_after - files_before) == 2
    )


def test_only_newer_valid_file_replaces_fund_data(spark, listed, deliver, tmp_path):
    job = PayloadIngest(spark, str(tmp_path / "job"), listed)

    def ingest_and_get_file_ids(
        file_id: int, hours: int, payload: str | None
    ) -> list[tuple]:
        file_row = (file_id, "000001", NOON + timedelta(hours=hours), payload)
        return sorted_tuples(
            job.catch_up(deliver("nav_files", [file_row])).select("file_id")
        )

    recent_payload, old_payload = (
        make_payload([(day, 1.0, 1.0)]) for day in (date(2019, 12, 2), date(2010, 1, 4))
    )
    assert ingest_and_get_file_ids(1, 0, recent_payload) == [(1,)]
    assert ingest_and_get_file_ids(2, 5, None) == [(1,)]
    assert ingest_and_get_file_ids(3, 2, old_payload) == []
    assert ingest_and_get_file_ids(4, 1, recent_payload) == []
    assert sorted_tuples(job.errors.read().select("file_id", "reason")) == [
        (2, "no_payload")
    ]


def test_late_file_merges_two_bursts(spark, deliver, tmp_path):
    job = DownloadBursts(spark, str(tmp_path / "job"))
    first, middle, last = (
        (n, "000001", NOON + timedelta(minutes=15 * n), None) for n in range(3)
    )
    assert job.catch_up(deliver("nav_files", [first, last])).count() == 2
    merged = job.catch_up(deliver("nav_files", [middle]))
    assert sorted_tuples(merged) == [(0, "000001", 2, 3, 3, 1800, True)]


def test_burst_duration_truncates_to_seconds_and_ignores_session_dst(
    spark, deliver, tmp_path
):
    start = datetime(2019, 3, 10, 1, 55, 0, 600_000)
    files = [
        (1, "000001", start, ""),
        (2, "000001", start + timedelta(seconds=600.9), ""),
    ]
    bursts = DownloadBursts(spark, str(tmp_path / "job")).catch_up(
        deliver("nav_files", files)
    )
    assert sorted_tuples(bursts.select("span_seconds")) == [(600,)]


def update(update_id: int, fund: str | None, day: int, nav: float) -> tuple:
    return update_id, fund, market_epoch_ms(date(2019, 12, day)), nav, nav, NOON


def test_each_batch_publishes_only_changed_funds(spark, deliver, tmp_path):
    job = LatestNav(spark, str(tmp_path / "job"))
    job.catch_up(
        deliver(
            "nav_updates", [update(8, "000001", 5, 3.0), update(9, "000002", 5, 1.0)]
        )
    )
    late_updates = [
        update(1, "000001", 4, 2.0),
        update(2, "000002", 5, 7.0),
        update(9, "000002", 5, 1.0),
    ]
    assert job.catch_up(deliver("nav_updates", late_updates)).count() == 2
    assert sorted_tuples(job.changes(0).select("fund", "growth")) == [
        ("000001", None),
        ("000002", None),
    ]
    assert sorted_tuples(job.changes(1).select("fund", "update_id", "growth")) == [
        ("000001", 8, 0.5)
    ]


def test_invalid_updates_are_quarantined_once_with_reason(
    spark, listed, deliver, tmp_path
):
    job = UpdateLog(spark, str(tmp_path / "job"), listed)
    rows = [
        update(1, None, 2, 1.0),
        update(2, "000001", 2, 0.0),
        update(3, "000040", 2, 1.0),
    ]
    assert job.catch_up(deliver("nav_updates", rows, rows)).isEmpty()
    assert sorted_tuples(job.quarantine.read().select("update_id", "fault")) == [
        (1, "missing_key"),
        (2, "bad_price"),
        (3, "unlisted"),
    ]
