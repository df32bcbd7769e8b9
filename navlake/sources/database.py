"""Read and write relational database tables over JDBC."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, octet_length, pmod, xxhash64

from navlake.session import is_local_mode
from navlake.sources.folders import Folder, scratch_folder

SETTINGS_PREFIX = "spark.navlake.jdbc."

_DERBY_CLASS = "org.apache.derby.jdbc.EmbeddedDriver"

# Most databases cannot index or compare Spark's default string type, so string columns are created
# as VARCHAR, sized to their longest value and no narrower than this.
_MIN_COLUMN_WIDTH = 32


@dataclass(frozen=True)
class Database:
    """A JDBC database. `options` are Spark JDBC options, such as `user` and `password`.

    Reading or writing a table opens at most `connections` connections, and each transaction inserts
    about `transaction_rows` rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    transaction_rows: int = 200_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build from the `spark.navlake.jdbc.*` options, or return None if `url` is not set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = options.pop("numPartitions", cls.connections)
        return cls(spark, url, options, int(connections))

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create a Derby database for testing. It runs in-process, so it requires local mode."""
        parsed_uri = urlparse(Folder(spark, scratch_folder(spark, "database")).uri)
        if not is_local_mode(spark) or parsed_uri.scheme != "file":
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        db_dir = unquote(parsed_uri.path)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(
            spark, f"jdbc:derby:{db_dir}/data;create=true", {"driver": _DERBY_CLASS}, 2
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        indexes: Sequence[Sequence[str]] = (),
        row_id: str | None = None,
    ) -> None:
        """Overwrite a table, then create its indexes. See `append` for `row_id`.

        Tasks insert directly, so a task retried after its commit leaves duplicates. If the row
        count does not match the input, the table is reloaded through the slower `append` path.
        """
        output_df = df.drop(row_id) if row_id else df
        row_count, _, widths = _profile_rows(output_df)
        self._write(table, output_df, "overwrite", widths)
        if int(self._first_row(f"SELECT COUNT(*) FROM {table}")[0]) != row_count:
            self._write(table, output_df.limit(0), "overwrite", widths)
            self.append(table, df, row_id)
        for columns in indexes:
            index_name = "_".join([table, *columns])
            self._execute(
                f"CREATE INDEX {index_name} ON {table} ({self._quoted(columns)})"
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        row_id: str | None = None,
        upsert_key: str | None = None,
    ) -> None:
        """Append rows exactly once, even if tasks or the whole call are retried.

        Tasks write to a staging table, whose rows are deduplicated and moved to the target in
        batches, one transaction per batch. The staging table name is derived from a checksum of the
        input, so retrying an interrupted call resumes it. To preserve legitimate duplicates, pass a
        `row_id` column that distinguishes them; it is not written to the target. Existing rows that
        match a new row on `upsert_key` are deleted in the same transaction. String columns are
        widened as needed.
        """
        row_count, checksum, widths = _profile_rows(df)
        num_batches = -(-row_count // self.transaction_rows)
        if not num_batches:
            return
        fingerprint = repr(
            (table, upsert_key, row_count, num_batches, checksum)
        ).encode()
        staging_table = f"staging_{hashlib.sha256(fingerprint).hexdigest()[:16]}"
        batch_column = self._quoted(["part"])
        # The index is created last, so its presence means the staging table is fully loaded.
        if not self._is_indexed(staging_table):
            batch_hash = xxhash64(*([upsert_key] if upsert_key else df.columns))
            batched_df = df.withColumn("part", pmod(batch_hash, num_batches))
            self._write(staging_table, batched_df, "overwrite", widths)
            self._execute(
                f"CREATE INDEX {staging_table}_part ON {staging_table} ({batch_column})"
            )
        self._widen(table, widths)
        columns = self._quoted([name for name in df.columns if name != row_id])
        for batch_id in range(num_batches):
            from_clause = f"FROM {staging_table} WHERE {batch_column} = {batch_id}"
            dedup_sql = f"SELECT DISTINCT {self._quoted(df.columns)} {from_clause}"
            stmts = [
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM ({dedup_sql}) arrived"
            ]
            if upsert_key:
                key = self._quoted([upsert_key])
                delete_condition = f"{key} IN (SELECT DISTINCT {key} {from_clause})"
                stmts.insert(0, f"DELETE FROM {table} WHERE {delete_condition}")
            self._execute(*stmts, f"DELETE {from_clause}")
        self._execute(f"DROP TABLE {staging_table}")

    def count_by(self, table: str, column: str) -> DataFrame:
        """Return the row `count` per value of `column`, with the aggregation pushed down."""
        key = self._quoted([column])
        counts_df = self.read(
            f"(SELECT {key}, COUNT(*) AS n FROM {table} GROUP BY {key}) counts"
        )
        return counts_df.toDF(column, "count")

    def read(self, table: str, date_column: str | None = None) -> DataFrame:
        """Read a table, optionally partitioned by equal ranges of a `yyyy-MM-dd` string column."""
        predicates = self._date_spans(table, date_column) if date_column else None
        options = dict(self.options)
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def _date_spans(self, table: str, date_column: str) -> list[str] | None:
        col = self._quoted([date_column])
        bounds = self._first_row(f"SELECT MIN({col}), MAX({col}) FROM {table}")
        if bounds[0] is None or self.connections == 1:
            return None
        start, end = map(date.fromisoformat, bounds)
        splits = [
            start + (end - start) * n // self.connections
            for n in range(1, self.connections)
        ]
        inner_ranges = (
            f"{col} >= '{lo}' AND {col} < '{hi}'" for lo, hi in zip(splits, splits[1:])
        )
        return [
            f"{col} < '{splits[0]}' OR {col} IS NULL",
            *inner_ranges,
            f"{col} >= '{splits[-1]}'",
        ]

    def _write(
        self, table: str, df: DataFrame, mode: str, widths: Mapping[str, int]
    ) -> None:
        column_types = ", ".join(
            f"`{name}` VARCHAR({width})" for name, width in widths.items()
        )
        writer = df.repartition(self.connections, *df.columns).write.options(
            **self.options
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode)

    def _widen(self, table: str, widths: Mapping[str, int]) -> None:
        is_mysql = self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
        alter_clause = (
            "MODIFY COLUMN {}" if is_mysql else "ALTER COLUMN {} SET DATA TYPE"
        )
        for name, width in widths.items():
            column = self._quoted([name])
            with self._connection() as connection:
                statement = connection.prepareStatement(
                    f"SELECT {column} FROM {table} WHERE 1 = 0"
                )
                current_width = statement.getMetaData().getPrecision(1)
            if current_width < width:
                self._execute(
                    f"ALTER TABLE {table} {alter_clause.format(column)} VARCHAR({width})"
                )

    def _is_indexed(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            table_identifier = connection.getCatalog(), None, name
            exists = metadata.getTables(*table_identifier, None).next()
            return (
                exists and metadata.getIndexInfo(*table_identifier, False, True).next()
            )

    def _quoted(self, columns: Sequence[str]) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _first_row(self, query: str) -> list[str | None]:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Open a direct connection for statements that Spark's JDBC source cannot execute."""
        jvm = self.spark._jvm
        if "driver" in self.options:
            jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _profile_rows(df: DataFrame) -> tuple[int, int | None, dict[str, int]]:
    """Compute the row count, checksum and string column widths in a single pass."""
    str_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    checksum_expr = F.sum(xxhash64(*df.columns).cast("decimal(20)"))
    width_exprs = (
        greatest(F.max(octet_length(c)), lit(_MIN_COLUMN_WIDTH)) for c in str_cols
    )
    row_count, checksum, *widths = df.agg(
        count("*"), checksum_expr, *width_exprs
    ).first()
    return row_count, checksum and int(checksum), dict(zip(str_cols, widths))
