"""End-to-end CLI tests, from downloaded JavaScript files to exported tables."""

from datetime import date

import pytest

from navlake.cli import main
from navlake.queries import QUERIES
from navlake.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_reference_query,
    catalog_text,
    make_payload,
    sorted_tuples,
)


def run(*args) -> None:
    main([str(arg) for arg in args])


def add_downloads(downloads_dir, day: date) -> None:
    date_dir = downloads_dir / str(day)
    date_dir.mkdir(parents=True)
    entries = [(f"{code:06}", "甲", awkward.HYBRID) for code in (1, 2, 3)]
    (date_dir / "catalog_1.js").write_text(catalog_text(entries), encoding="utf-8")
    for code in (1, 2):
        payload = make_payload(
            awkward.random_walk(code, date(2019, 10, 1), day), f"{day} 22:00:00"
        )
        (date_dir / f"{code:06}_{day.day}{code}.js").write_text(
            payload, encoding="utf-8"
        )


def test_incremental_stages_match_full_run(spark, tmp_path, capsys):
    downloads_dir, incremental_dir, full_dir = (
        tmp_path / name for name in ("downloads", "staged", "whole")
    )
    source_args = ["--input", tmp_path, "--downloads", downloads_dir]
    for mode, day in (("full", date(2019, 11, 15)), ("update", date(2019, 11, 22))):
        add_downloads(downloads_dir, day)
        run("catalog", *source_args, "--warehouse", incremental_dir, "--mode", mode)
        run("nav", *source_args, "--warehouse", incremental_dir, "--mode", mode)
        run("metrics", "--warehouse", incremental_dir, "--mode", mode)
        run("ranks", "--warehouse", incremental_dir, "--mode", mode)
    run("run", *source_args, "--warehouse", full_dir)
    for name, table in Warehouse(spark, str(full_dir)).daily.items():
        incremental_table = Warehouse(spark, str(incremental_dir)).daily[name]
        assert (
            sorted_tuples(incremental_table.read()) == sorted_tuples(table.read()) != []
        )

    run("status", "--warehouse", full_dir)
    stdout = capsys.readouterr().out
    assert "2019-11-22" in stdout and "no_file" in stdout
    run("export", "--warehouse", full_dir, "--output", tmp_path / "export")
    assert sum(path.is_dir() for path in (tmp_path / "export").iterdir()) == 7
    errors = {
        path.name: path.read_text() for path in (tmp_path / "export").glob("*.txt")
    }
    assert errors.pop("hybrid_fund_data_error_list.txt") == "['000003']"
    assert list(errors.values()) == ["[]"] * 5

    run(
        "import-legacy",
        "--tables",
        tmp_path / "export",
        "--warehouse",
        tmp_path / "taken",
    )
    original, imported = (
        Warehouse(spark, str(directory)) for directory in (full_dir, tmp_path / "taken")
    )
    assert sorted_tuples(imported.catalog.read()) == sorted_tuples(
        original.catalog.read()
    )
    for name, table in original.daily.items():
        assert sorted_tuples(imported.daily[name].read()) == sorted_tuples(table.read())

    # Replace the catalog with a fake HTTP error page.
    (downloads_dir / "2019-11-22" / "catalog_1.js").write_text("<html>503</html>")
    with pytest.raises(SystemExit, match="refused.*unreadable_file"):
        run("run", *source_args, "--warehouse", full_dir)
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("publish", "--warehouse", full_dir)


def test_maintenance_commands_write_output_tables(spark, awkward_dir, tmp_path):
    run("compact", "--input", awkward_dir, "--output", tmp_path / "compact")
    run("backfill", "--input", awkward_dir, "--output", tmp_path / "returns")
    run(
        "backfill",
        "--input",
        awkward_dir,
        "--output",
        tmp_path / "returns",
        "--since=2019-11-01",
    )
    run("merge-feed", "--input", awkward_dir, "--output", tmp_path / "feed")
    run("stream", "log", "--input", awkward_dir, "--output", tmp_path / "stream")
    for output_dir, query_name in {
        "compact": "current_prices",
        "returns": "trailing_returns",
        "feed/prices": "nav_upsert",
        "stream/log": "stream_update_log",
    }.items():
        output_df = spark.read.parquet(str(tmp_path / output_dir))
        assert output_df.count() == len(run_reference_query(query_name, awkward_dir))


def test_query_command_writes_to_new_directory(spark, awkward_dir, tmp_path):
    run(
        "query", "max_drawdown", "--input", awkward_dir, "--output", tmp_path / "result"
    )
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(output_df, run_reference_query("max_drawdown", awkward_dir))


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    run("queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(QUERIES)
