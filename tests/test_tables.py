"""Tests for Parquet tables, scratch directories and JDBC databases."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from navlake.domain import SERIES_DATE_KEY
from navlake.plans.prices import compact_history, price_table
from navlake.session import run_concurrently, setting
from navlake.sources.database import SETTINGS_PREFIX, Database
from navlake.sources.downloads import arrow_uri
from navlake.sources.folders import (
    CHECKPOINT_SETTING,
    Folder,
    materialize,
    scratch_scope,
)
from navlake.sources.inputs import Inputs
from navlake.sources.tables import APPEND_OPTIMIZED, Table
from navlake.sources.warehouse import PRICES_SCHEMA
from tests.support import (
    Stopped,
    data_files,
    make_df,
    count_parquet_rows,
    inject_failure,
    sorted_tuples,
)

OLD_ROW = ("bond", "000001", date(2018, 5, 1), 1.0, 1.0)
UNCHANGED_ROW = ("bond", "000002", date(2019, 5, 1), 2.0, None)
INCORRECT_ROW = ("bond", "000001", date(2019, 5, 1), 3.0, 3.0)
CORRECTED_ROW = ("bond", "000001", date(2019, 5, 1), 4.0, 4.0)


@pytest.fixture
def table(spark, tmp_path):
    prices = price_table(spark, str(tmp_path / "prices"))
    prices.overwrite(
        make_df(spark, [OLD_ROW, UNCHANGED_ROW, INCORRECT_ROW], PRICES_SCHEMA)
    )
    return prices


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = price_table(spark, str(tmp_path / "nothing")).read()
    assert df.collect() == [] and df.dtypes == make_df(spark, [], PRICES_SCHEMA).dtypes


def test_overwrite_removes_old_partitions_even_in_dynamic_mode(spark, table):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        table.overwrite(make_df(spark, [CORRECTED_ROW], PRICES_SCHEMA))
    assert sorted_tuples(table.read()) == [CORRECTED_ROW]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = data_files(Path(table.path, "category=bond", "nav_year=2018"))
    table.upsert(make_df(spark, [CORRECTED_ROW], PRICES_SCHEMA), SERIES_DATE_KEY)
    assert sorted_tuples(table.read()) == [OLD_ROW, CORRECTED_ROW, UNCHANGED_ROW]
    assert (
        unaffected_files < data_files(table.path) and len(data_files(table.path)) == 2
    )


def test_upsert_does_not_rewrite_other_months_of_same_year(spark, table):
    files_before = data_files(table.path)
    table.upsert(
        make_df(spark, [(*UNCHANGED_ROW[:2], date(2019, 6, 1), 1, 1)], PRICES_SCHEMA),
        SERIES_DATE_KEY,
    )
    assert files_before < data_files(table.path)


def test_recover_completes_partially_committed_append_exactly_once(
    spark, table, monkeypatch
):
    original_add_files = Table.add_files
    new_rows = [("qdii", *row[1:]) for row in (OLD_ROW, UNCHANGED_ROW)]

    def fail_after_partial_commit(self, df):
        original_add_files(self, df.filter("year(nav_date) = 2019"))
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Table, "add_files", fail_after_partial_commit)
        table.append(make_df(spark, new_rows, PRICES_SCHEMA))
    table.recover()
    table.recover()
    assert sorted_tuples(table.read()) == [
        OLD_ROW,
        INCORRECT_ROW,
        UNCHANGED_ROW,
        *new_rows,
    ]


def test_redo_log_does_not_accumulate_old_changes(spark, table):
    for row in (CORRECTED_ROW, INCORRECT_ROW):
        with inject_failure(Table, "overwrite_partitions"), pytest.raises(Stopped):
            table.upsert(make_df(spark, [row], PRICES_SCHEMA), SERIES_DATE_KEY)
        table.recover()
    assert count_parquet_rows(data_files(f"{table.path}.redo")) == 2


def test_overwrite_with_keep_absent_replaces_only_input_categories(spark, table):
    qdii_row = ("qdii", *OLD_ROW[1:])
    assert table.overwrite(
        make_df(spark, [qdii_row], PRICES_SCHEMA), keep_absent=True
    ) == ["bond"]
    assert table.overwrite(
        make_df(spark, [CORRECTED_ROW], PRICES_SCHEMA), keep_absent=True
    ) == ["qdii"]
    table.overwrite(make_df(spark, [], PRICES_SCHEMA), keep_absent=True)
    assert sorted_tuples(table.read()) == [CORRECTED_ROW, qdii_row]


def test_append_optimized_table_clusters_files_by_month(spark, sample_dir, tmp_path):
    prices = Table(spark, str(tmp_path), PRICES_SCHEMA, APPEND_OPTIMIZED)
    history_2018 = Inputs(spark, sample_dir).nav_history.filter("year(nav_date) = 2018")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        prices.overwrite(history_2018.filter("category = 'hybrid'"))
    file_dates = [
        pq.ParquetFile(path).read()["nav_date"].to_pylist()
        for path in data_files(tmp_path)
    ]
    assert (
        len(file_dates) == 8
        and sum(min(dates) <= date(2018, 6, 15) <= max(dates) for dates in file_dates)
        <= 2
    )


@pytest.mark.parametrize(
    "scheme, known", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_arrow_uri_converts_hadoop_schemes(scheme, known):
    assert arrow_uri(f"{scheme}://example/s3a:x") == f"{known}://example/s3a:x"


def test_upsert_can_empty_partition_without_rewriting_others(spark, table):
    unaffected_files = data_files(Path(table.path, "category=bond", "nav_year=2019"))
    table.upsert(
        make_df(spark, [], PRICES_SCHEMA),
        SERIES_DATE_KEY,
        make_df(spark, [OLD_ROW], PRICES_SCHEMA),
    )
    assert sorted_tuples(table.read()) == [
        INCORRECT_ROW,
        UNCHANGED_ROW,
    ] and unaffected_files <= data_files(table.path)


def test_recover_restores_partition_lost_during_overwrite_exactly_once(spark, table):
    with inject_failure(Table, "overwrite_partitions"), pytest.raises(Stopped):
        table.upsert(make_df(spark, [CORRECTED_ROW], PRICES_SCHEMA), SERIES_DATE_KEY)
    for path in data_files(Path(table.path, "category=bond", "nav_year=2019")):
        path.unlink()
    table.recover()
    assert sorted_tuples(table.read()) == [OLD_ROW, CORRECTED_ROW, UNCHANGED_ROW]
    table.upsert(make_df(spark, [INCORRECT_ROW], PRICES_SCHEMA), SERIES_DATE_KEY)
    table.recover()
    assert sorted_tuples(table.read()) == [OLD_ROW, INCORRECT_ROW, UNCHANGED_ROW]


def test_large_partition_is_split_into_sorted_files(spark, sample_dir, tmp_path):
    with (
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"),
    ):
        compacted = compact_history(
            Inputs(spark, sample_dir).nav_history, str(tmp_path / "once")
        )
    part_files = data_files(Path(compacted.path, "category=hybrid", "nav_year=2019"))
    assert len(part_files) > 2
    for path in part_files:
        rows = pq.ParquetFile(path).read(["fund", "nav_date"])
        assert rows == rows.sort_by([("fund", "ascending"), ("nav_date", "ascending")])
    assert sorted_tuples(
        compact_history(compacted.read(), str(tmp_path / "twice")).read()
    ) == sorted_tuples(compacted.read())


def test_read_partitions_prunes_other_partitions(spark, table):
    for path in data_files(Path(table.path, "category=bond", "nav_year=2019")):
        path.write_text("corrupted on purpose for this test")
    partitions = table.partitions_of(make_df(spark, [OLD_ROW], PRICES_SCHEMA))
    assert sorted_tuples(table.read_partitions(partitions)) == [OLD_ROW]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized = materialize(spark.range(3))
    assert all(
        re.sub("^file:", "", checkpoint_dir) in path
        for path in materialized.inputFiles()
    )
    assert sorted_tuples(materialized) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_files_created_in_scope_by_any_thread(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
    files_exist = [
        Folder(spark, df.inputFiles()[0]).exists() for df in (unscoped_df, *scoped_dfs)
    ]
    assert files_exist == [True, False, False]


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


ROWS_SCHEMA = "fund string, date string, netWorth double, row_id bigint"
ROWS = [
    ("000001", "2019-01-01", None, 1),
    ("000001", "2019-01-01", None, 2),
    ("000002", "2019-03-01", 0.1, 3),
]


def test_database_preserves_duplicates_nulls_and_leading_zeros(spark, database):
    database.replace(
        "prices", make_df(spark, [("000009", "2019-01-01", 9, 0)], ROWS_SCHEMA)
    )
    database.replace(
        "prices", make_df(spark, ROWS, ROWS_SCHEMA), [["fund", "date"]], "row_id"
    )
    database.append("prices", make_df(spark, ROWS, ROWS_SCHEMA), "row_id")
    assert sorted_tuples(database.read("prices", "date")) == [
        row[:3] for row in ROWS for _ in range(2)
    ]
    indexes = database.read(
        "(SELECT conglomeratename FROM sys.sysconglomerates) listing"
    )
    assert ("PRICES_FUND_DATE",) in sorted_tuples(indexes)


def test_task_retries_do_not_duplicate_rows(spark, database, monkeypatch):
    original_write = Database._write

    def write_twice(self, name, df, mode, widths):
        original_write(self, name, df, mode, widths)
        original_write(self, name, df, "append", widths)

    monkeypatch.setattr(Database, "_write", write_twice)
    database.replace("prices", make_df(spark, ROWS[:2], ROWS_SCHEMA), row_id="row_id")
    database.append("prices", make_df(spark, ROWS[2:], ROWS_SCHEMA), "row_id")
    assert sorted_tuples(database.read("prices")) == [row[:3] for row in ROWS]


def test_text_columns_widen_to_fit_values(spark, database):
    rows = [("7" * width, "2019-01-01", 1.0, width) for width in (100, 5000)]
    database.replace("prices", make_df(spark, rows[:1], ROWS_SCHEMA))
    database.append("prices", make_df(spark, rows[1:], ROWS_SCHEMA))
    assert sorted_tuples(database.read("prices")) == rows


def test_append_resumes_after_failure_between_transactions(
    spark, database, monkeypatch
):
    database = replace(database, transaction_rows=10)
    df = make_df(
        spark, [("000001", "2019-01-01", i // 2, i) for i in range(40)], ROWS_SCHEMA
    )
    database.replace("prices", df.limit(0), row_id="row_id")
    original_execute = Database._execute

    def fail_on_third_chunk(self, *statements):
        if statements[-1].endswith("= 2"):
            raise Stopped
        original_execute(self, *statements)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Database, "_execute", fail_on_third_chunk)
        database.append("prices", df, "row_id")
    assert 0 < database.read("prices").count() < 40
    database.append("prices", df, "row_id")
    assert sorted_tuples(database.read("prices")) == sorted_tuples(df.drop("row_id"))


def test_database_connection_is_built_from_session_config(spark):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    config = {
        "url": "jdbc:mysql://db.invalid/funds",
        "password": "made-up",
        "numPartitions": "3",
    }
    for key, value in config.items():
        spark.conf.set(SETTINGS_PREFIX + key, value)
    actual = Database.from_settings(spark)
    for key in config:
        spark.conf.unset(SETTINGS_PREFIX + key)
    assert actual == Database(
        spark, config["url"], {"password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(actual)
