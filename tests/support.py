"""Helpers for building test inputs and comparing results. All funds and prices are synthetic."""

import json
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from navlake.definitions import load_definition
from navlake.domain import FUND_TYPES
from navlake.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_MARKET_TIME = timezone(timedelta(hours=8))


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    table_cls: type, method: str, table: str = ""
) -> AbstractContextManager:
    """Patch a table method to raise `Stopped` for the named table, or for all tables by default."""
    original = getattr(table_cls, method)

    def fail_or_delegate(self, *args, **kwargs):
        if table in ("", Path(self.path).name):
            raise Stopped
        return original(self, *args, **kwargs)

    return patch.object(table_cls, method, fail_or_delegate)


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        [
            {name: value for (name, _), value in zip(fields, row, strict=True)}
            for row in rows
        ],
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields]),
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, SCHEMAS.get(schema, schema)))


def add_input(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(rows, SCHEMAS[name]), part_file)


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables. `fund_types` defaults to `FUND_TYPES`; the rest default to empty."""
    for name in SCHEMAS:
        add_input(data_dir, name, {"fund_types": FUND_TYPES, **tables}.get(name, []))
    return str(data_dir)


def market_epoch_ms(day: date, hour: int = 0) -> int:
    return int(datetime.combine(day, time(hour), _MARKET_TIME).timestamp()) * 1000


def make_nav_script(
    unit_json: str, acc_json: str, header: str = "2019-12-31 20:00:00"
) -> str:
    """Build a JavaScript price payload from serialized unit and accumulated NAV arrays."""
    return (
        f"/** sample *//*{header}*/var ishb=false;var fees = [[0,1]];"
        f"var Data_netWorthTrend = {unit_json};/*累计净值走势*/"
        f"var Data_ACWorthTrend = {acc_json};/*累计收益率走势*/var other = [];"
    )


def make_payload(points: Sequence[tuple], header: str = "2019-12-31 20:00:00") -> str:
    """Build a price payload from (date, unit NAV, accumulated NAV) points."""
    unit_series = [
        {"x": market_epoch_ms(day), "y": unit_nav, "note": "a;[b]"}
        for day, unit_nav, _ in points
    ]
    acc_series = [[market_epoch_ms(day), acc_nav] for day, _, acc_nav in points]
    return make_nav_script(json.dumps(unit_series), json.dumps(acc_series), header)


def catalog_text(entries: Iterable[tuple], ascii_only: bool = False) -> str:
    """Build the contents of a catalog file from (fund, name, label) entries."""
    records = [[fund, "A", name, label, "B"] for fund, name, label in entries]
    return f"var r = {json.dumps(records, ensure_ascii=ascii_only)};"


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_duckdb_sql(load_definition(name), data_dir)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL against the input tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def reference_points(data_dir: str) -> pd.DataFrame:
    """Compute reference price points and their growth in DuckDB, sorted by series and date."""
    points = run_reference_query("price_points", data_dir).to_pandas(
        date_as_object=False
    )
    return points.sort_values(["category", "fund", "nav_date"], ignore_index=True)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def data_files(directory: str | Path) -> set[Path]:
    """List data files recursively. Every write uses new names, so equal sets mean no change."""
    return set(Path(directory).rglob("part-*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files so that any job that reads them fails."""
    for file in files:
        file.write_text("corrupted for a test")


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and unordered rows. Floats use a relative `tolerance`."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert len(tables[0]) == len(
        tables[1]
    ), f"{len(tables[0])} rows, expected {len(tables[1])}"
    sort_columns = sorted(
        schemas[0], key=lambda column: pa.types.is_floating(column[1])
    )
    actual_sorted, expected_sorted = (
        t.sort_by([(name, "ascending") for name, _ in sort_columns]) for t in tables
    )
    for name, dtype in sort_columns:
        if pa.types.is_floating(dtype):
            matches = np.isclose(
                actual_sorted[name],
                expected_sorted[name],
                tolerance,
                tolerance / 1e4,
                equal_nan=True,
            )
            matches &= np.equal(
                actual_sorted[name].is_null(), expected_sorted[name].is_null()
            )
        else:
            pairs = zip(
                actual_sorted[name].to_pylist(), expected_sorted[name].to_pylist()
            )
            matches = np.array([left == right for left, right in pairs])
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{name} differs in {(~matches).sum()} rows, first in"
                f" {actual_sorted.take(first_mismatch).to_pylist()}, expected {expected_sorted.take(first_mismatch).to_pylist()}"
            )
