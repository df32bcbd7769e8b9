"""Partitioned Parquet tables that support overwrite, append and upsert."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from navlake.sources.folders import Folder, ManagedFiles

# Metadata file that records a staged commit until it is fully applied.
_PENDING_FILE = "_pending.json"

# Parquet v2 delta-encodes integers, which suits fund ranks because they change little day to day.
_COMPRESSION_OPTIONS = {
    "parquet.writer.version": "v2",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# Published NAVs repeat. Other numeric values rarely do, so dictionary encoding only slows them down.
_LOW_CARDINALITY_DOUBLES = ("net_worth", "acc_worth")

# Readers skip pages using min/max statistics, so a lookup reads roughly this many rows per file.
_PAGE_ROWS = 2048


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order, which enable data skipping in place of indexes.

    `derived` maps integer partition columns that are not in the schema to their SQL expressions.
    With `by_range`, each file in a large partition covers its own range of `order_by`; computing
    the range boundaries takes an extra pass over the data.
    """

    partition_by: Sequence[str]
    order_by: Sequence[str]
    derived: Mapping[str, str] = field(default_factory=dict)
    by_range: bool = False


_YEAR = {"nav_year": "year(nav_date)"}
_MONTH = {**_YEAR, "nav_month": "month(nav_date)"}

# Filters on category or year prune partitions; filters on fund skip row groups and pages.
BY_CATEGORY_AND_YEAR = Layout(["category", *_YEAR], ["fund", "nav_date"], _YEAR)
# For append-only tables. Filters on date or fund also skip most files within a year.
APPEND_OPTIMIZED = Layout(
    ["category", *_YEAR], ["month(nav_date)", "fund", "nav_date"], _YEAR, True
)
# For tables whose dates get overwritten. An update rewrites only the affected months or dates.
BY_MONTH = Layout(["category", *_MONTH], ["fund", "nav_date"], _MONTH)
BY_DATE = Layout(["category", "nav_date"], ["fund"])


class Table:
    """A single-writer Parquet table at `path`. `schema` is a flat DDL string.

    `append`, `upsert` and `rewrite` first stage their rows in a redo log next to the table, so
    `recover` can complete them after a failure at any point. The next commit overwrites any staged
    data left by an interrupted run.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, layout: Layout):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        column_types = dict(column.split() for column in schema.split(","))
        self.columns = list(column_types)
        self._types = column_types | dict.fromkeys(layout.derived, "int")
        self._redo_path = f"{path.rstrip('/')}.redo"

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        return self.folder.exists()

    def scan(self) -> DataFrame:
        """Read all rows, including derived partition columns. A missing table reads as empty."""
        if not self.exists():
            return self._no_rows()
        schema = ", ".join(f"{name} {dtype}" for name, dtype in self._types.items())
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self.scan().selectExpr(*self.columns)

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions and prune the rest. All paths must have the same depth."""
        depth = partitions[0].count("/") + 1 if partitions else 1
        partition_filter = self._partition_name(depth).isin(partitions)
        return self.scan().filter(partition_filter).selectExpr(*self.columns)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths that the rows of `df` map to."""
        partitions_df = self._with_derived(df).select(self._partition_name()).distinct()
        return [name for (name,) in partitions_df.collect()]

    def files(self, depth: int | None = None) -> dict[str, list[str]]:
        """Return table-relative data file paths by partition. File names are never reused."""
        files_by_partition = defaultdict(list)
        for file in sorted(self.scan().inputFiles()):
            *levels, name = map(
                unquote, file.split("/")[-len(self.layout.partition_by) - 1 :]
            )
            files_by_partition["/".join(levels[:depth])].append(
                "/".join([*levels, name])
            )
        return dict(files_by_partition)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` for writing.

        Large partitions are split across tasks and small ones are coalesced, so output files are
        evenly sized regardless of category skew.
        """
        df = self._with_derived(df.selectExpr(*self.columns))
        if self.layout.by_range:
            df = df.repartitionByRange(*self._order())
        else:
            df = df.hint("rebalance", *self.layout.partition_by)
        return df.selectExpr(*self.columns)

    def overwrite(
        self, df: DataFrame, keep_absent: bool = False, *, arranged: bool = False
    ) -> list[str]:
        """Overwrite the whole table. `df` must not be derived from it.

        With `keep_absent`, existing data is retained for values of the first partition column that
        do not appear in `df`. Returns those values.

        Set `arranged` if `df` is already split into suitably sized tasks, each covering few table
        partitions. It is then sorted and written without a shuffle.
        """
        self.recover()
        old_files = self.files() if keep_absent else {}
        self._replace(df, whole_table=not old_files, arranged=arranged)
        if not old_files:
            return []
        new_files = self.files()
        replaced = {
            _first_partition_value(p)
            for p in new_files
            if new_files[p] != old_files.get(p)
        }
        unchanged_partitions = [
            p for p in old_files if new_files.get(p) == old_files[p]
        ]
        self._empty(
            p for p in unchanged_partitions if _first_partition_value(p) in replaced
        )
        return sorted(
            {_first_partition_value(p) for p in unchanged_partitions} - replaced
        )

    def overwrite_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in `df`, which may be derived from this table.

        An interrupted write can lose a partition, so use `upsert` unless the data can be rebuilt.
        See `overwrite` for `arranged`.
        """
        self._replace(df, whole_table=False, arranged=arranged)

    def add_files(self, source: DataFrame | ManagedFiles) -> None:
        """Append a DataFrame or files in the table's layout. A failure can leave a partial write."""
        if isinstance(source, ManagedFiles):
            source.move_into(self.folder)
        else:
            self._writer(source).save(self.path, mode="append")

    def append(self, df: DataFrame) -> None:
        """Append rows in an all-or-nothing commit. They must not already be in the table."""
        self._commit(df, kind="append")

    def append_missing(self, df: DataFrame, key_columns: list[str]) -> None:
        """Append rows whose key is not in the table. A key must always map to one partition."""
        partitions = self.partitions_of(df)
        if partitions:
            self.add_files(
                df.join(self.read_partitions(partitions), key_columns, "left_anti")
            )

    def upsert(
        self, df: DataFrame, key_columns: list[str], replaced: DataFrame | None = None
    ) -> None:
        """Delete rows with matching keys and insert `df`, rewriting only the affected partitions.

        The keys to delete come from `df`, or from `replaced` when some keys have no new rows. A key
        must always map to one partition.
        """
        self.recover()
        keys_df = (df if replaced is None else replaced).select(*key_columns)
        partitions = self.partitions_of(keys_df)
        if partitions:
            unmatched_df = self.read_partitions(partitions).join(
                keys_df, key_columns, "left_anti"
            )
            merged_df = unmatched_df.unionByName(df.selectExpr(*self.columns))
            possibly_empty_partitions = [] if replaced is None else partitions
            self._commit(merged_df, kind="upsert", may_empty=possibly_empty_partitions)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with a DataFrame derived from it."""
        self._commit(df, kind="rewrite")

    def recover(self) -> None:
        """Replay any interrupted commit. Jobs call this before reading data they will modify."""
        commit_info = Folder(self.spark, self._redo_path).read_note(_PENDING_FILE)
        if commit_info:
            self._apply(commit_info, again=True)

    def _commit(self, df: DataFrame, **commit_info: object) -> None:
        self.recover()
        # Pre-partitioned data is staged in its final layout and moved, so it is written only once.
        arranged = bool(commit_info.get("arranged"))
        writer = (
            self._writer(df, arranged)
            if arranged
            else df.selectExpr(*self.columns).write
        )
        staged_files = ManagedFiles(self.spark, writer, f"{self._redo_path}/rows")
        Folder(self.spark, self._redo_path).write_note(_PENDING_FILE, commit_info)
        if arranged:
            self.add_files(staged_files)
            self._finish(commit_info)
        else:
            self._apply(commit_info)
        staged_files.remove()

    def _apply(self, commit_info: dict, again: bool = False) -> None:
        reader = self.spark.read.schema(self.schema)
        staged_df = reader.parquet(f"{self._redo_path}/rows").selectExpr(*self.columns)
        if commit_info["kind"] == "rewrite":
            self._replace(staged_df, whole_table=True)
        elif commit_info["kind"] == "upsert":
            self.overwrite_partitions(staged_df)
            if (
                existing := commit_info["may_empty"]
                and self.files().keys() & commit_info["may_empty"]
            ):
                self._empty(existing - set(self.partitions_of(staged_df)))
        elif again:
            self.add_files(
                staged_df.exceptAll(self.read_partitions(self.partitions_of(staged_df)))
            )
        else:
            self.add_files(staged_df)
        self._finish(commit_info)

    def _finish(self, commit_info: dict) -> None:
        Folder(self.spark, self._redo_path).write_note(_PENDING_FILE, None)

    def _empty(self, partitions: Iterable[str]) -> None:
        """Truncate the given partitions, identified by the keys that `files` returns."""
        for partition in partitions:
            empty_df = self._no_rows().drop(*self.layout.partition_by)
            empty_df.write.parquet(f"{self.path}/{partition}", mode="overwrite")

    def _replace(
        self, df: DataFrame, whole_table: bool, arranged: bool = False
    ) -> None:
        overwrite_mode = "static" if whole_table else "dynamic"
        writer = self._writer(df, arranged).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.save(self.path, mode="overwrite")

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        partition_by = self.layout.partition_by
        sort_order = self._order()
        options = _COMPRESSION_OPTIONS | {
            f"parquet.enable.dictionary#{name}": name in _LOW_CARDINALITY_DOUBLES
            for name in self.columns
            if self._types[name] in ("double", "bigint")
        }
        df = df.selectExpr(*self.columns) if arranged else self.arrange(df)
        df = self._for_files(self._with_derived(df))
        writer = (
            df.sortWithinPartitions(*sort_order)
            .write.format("parquet")
            .options(**options)
        )
        return writer.option("parquet.page.row.count.limit", _PAGE_ROWS).partitionBy(
            *partition_by
        )

    def _for_files(self, df: DataFrame) -> DataFrame:
        return df

    def _order(self) -> list[Column]:
        return [expr(sql) for sql in (*self.layout.partition_by, *self.layout.order_by)]

    def _with_derived(self, df: DataFrame) -> DataFrame:
        derived_columns = self.layout.derived.items()
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in derived_columns)
        )

    def _partition_name(self, depth: int | None = None) -> Column:
        levels = (
            f"concat('{name}=', {name})" for name in self.layout.partition_by[:depth]
        )
        return expr(f"concat_ws('/', {', '.join(levels)})")

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self._types.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


def _first_partition_value(partition: str) -> str:
    return partition.split("/")[0].partition("=")[2]
