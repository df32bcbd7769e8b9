"""Daily tables that track per-series watermarks so incremental updates avoid a full scan."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, year

from navlake.domain import CROSS_SECTION_KEY, SERIES_KEY, SERIES_DATE_KEY
from navlake.operators.watermarks import date_distribution, filter_by_keys
from navlake.settings import WRITE_ROWS
from navlake.sources.tables import APPEND_OPTIMIZED, Table

# Progress writes alternate between two directories (slots). This file points to the active one.
_PROGRESS_FILE = "_progress.json"

# Smaller scans are not worth their overhead, and too many scans bloat the query plan.
_MIN_SCAN_ROWS = 50_000
_MAX_SCANS = 512


class SeriesTable(Table):
    """An append-only table that stores its `progress` state in the table directory.

    Progress is updated in the same recoverable commit as the data. If it is missing, for example
    after an interrupted load, it is rebuilt once from the data.
    """

    _progress_schema = "category string, fund string, nav_date date"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, APPEND_OPTIMIZED)

    def progress(self) -> DataFrame:
        """Return a few progress rows per series. The latest `nav_date` is the series' watermark."""
        self.recover()
        if not self.exists():
            return self._condense(self._as_progress(self.read()))
        if self.folder.read_note(_PROGRESS_FILE) is None:
            self.folder.write_note(
                _PROGRESS_FILE, self._save_progress(self._as_progress(self.read()))
            )
        slot = self.folder.read_note(_PROGRESS_FILE)
        return self.spark.read.schema(self._progress_schema).parquet(
            self._slot_path(slot)
        )

    def read_by_days(self) -> DataFrame | None:
        """Read all rows so each task gets complete cross-sections for one category and date range.

        Files are sorted by month, so each task skips pages for other months and no shuffle is
        needed. Use the result within `disable_union_partitioning`. Returns None if the table is
        empty or would need more than `_MAX_SCANS` scans.
        """
        df = self.scan()
        # Collects at most one row per category and calendar day.
        day_counts = sorted(df.groupBy(*CROSS_SECTION_KEY).count().collect())
        rows_per_core = (
            sum(n for *_, n in day_counts) // self.spark.sparkContext.defaultParallelism
        )
        # Halve the limit because each task sorts twice: once to process and once to write.
        max_rows = min(
            WRITE_ROWS.get(self.spark) // 2, max(rows_per_core, _MIN_SCAN_ROWS)
        )
        date_ranges, range_rows = [], 0
        for category, day, day_rows in day_counts:
            if (
                not date_ranges
                or date_ranges[-1][0] != category
                or range_rows + day_rows > max_rows
            ):
                date_ranges.append((category, []))
                range_rows = 0
            date_ranges[-1][1].append(day)
            range_rows += day_rows
        if not 0 < len(date_ranges) <= _MAX_SCANS:
            return None
        range_dfs = [
            df.filter(col("category") == category)
            .filter(f"nav_year >= {dates[0].year} AND nav_year <= {dates[-1].year}")
            .filter(f"nav_date >= DATE'{dates[0]}' AND nav_date <= DATE'{dates[-1]}'")
            .coalesce(1)
            for category, dates in date_ranges
        ]
        while len(range_dfs) > 1:
            range_dfs = [
                reduce(DataFrame.union, pair) for pair in batched(range_dfs, 2)
            ]
        return range_dfs[0].selectExpr(*self.columns)

    def overwrite(
        self,
        df: DataFrame,
        keep_absent: bool = False,
        watermarks_df: DataFrame | None = None,
        *,
        arranged: bool = False,
    ) -> list[str]:
        """Overwrite the table. See `append` for `watermarks_df`."""
        self.recover()
        retain_progress = keep_absent and watermarks_df is not None and self.exists()
        prior_df = self.progress() if retain_progress else None
        active_slot = self.folder.read_note(_PROGRESS_FILE)
        if active_slot:
            self.folder.write_note(_PROGRESS_FILE, None)
        retained_categories = super().overwrite(df, keep_absent, arranged=arranged)
        if watermarks_df is not None:
            progress_df = self._as_progress(watermarks_df)
            if retained_categories:
                is_retained = col("category").isin(retained_categories)
                progress_df = progress_df.filter(~is_retained).unionByName(
                    prior_df.filter(is_retained)
                )
            self.folder.write_note(
                _PROGRESS_FILE, self._save_progress(progress_df, active_slot)
            )
        return retained_categories

    def append(
        self,
        df: DataFrame,
        watermarks_df: DataFrame | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Append rows and advance the watermarks.

        Pass each series' last processed date in `watermarks_df` if `df` may have no row for it.
        """
        new_progress_df = self._as_progress(
            df if watermarks_df is None else watermarks_df
        )
        progress_df = self.progress().unionByName(new_progress_df)
        slot = self._save_progress(progress_df, self.folder.read_note(_PROGRESS_FILE))
        self._commit(df, kind="append", progress=slot, arranged=arranged)

    def _finish(self, commit_info: dict) -> None:
        self.folder.write_note(_PROGRESS_FILE, commit_info.get("progress"))
        super()._finish(commit_info)

    def _as_progress(self, df: DataFrame) -> DataFrame:
        return df.select(*SERIES_DATE_KEY)

    def _condense(self, progress_df: DataFrame) -> DataFrame:
        return progress_df.groupBy(*SERIES_KEY).agg(F.max("nav_date").alias("nav_date"))

    def _save_progress(
        self, progress_df: DataFrame, active_slot: str | None = None
    ) -> str:
        slot = "second" if active_slot == "first" else "first"
        self._condense(progress_df).write.parquet(
            self._slot_path(slot), mode="overwrite"
        )
        return slot

    def _slot_path(self, slot: str) -> str:
        return f"{self.path}/_progress/{slot}"


class NavTable(SeriesTable):
    """The daily NAV table. Its progress state stores the year-end rows of each series.

    For each year, these are the latest row with an accumulated NAV and the latest row without one.
    A window needs no other rows from the years before its start, however long the gap in a series.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._progress_schema = f"{schema}, first_date date"

    def spans(self) -> DataFrame:
        """Return the `first_date` and `last_date` of each series."""
        date_bounds = F.min("first_date").alias("first_date"), F.max("nav_date").alias(
            "last_date"
        )
        return self.progress().groupBy(*SERIES_KEY).agg(*date_bounds)

    def recent(self, pending_df: DataFrame, window_days: int) -> DataFrame:
        """Read the rows needed for `window_days`-day windows after each pending series' `watermark`.

        Only the years covered by those windows are scanned. The few series that need a longer
        lookback are filtered by key, so they do not widen the scan for the rest.
        """
        pending_df = pending_df.selectExpr(
            "*", f"year(greatest(watermark - {window_days - 1}, first_date)) AS since"
        )
        years = date_distribution(pending_df, "since")
        if years is None:
            return self.read().limit(0)
        df = self.scan().filter(f"nav_year >= {years.usual}")
        if years.earliest < years.usual:
            older_df = self.scan().filter(
                f"nav_year >= {years.earliest} AND nav_year < {years.usual}"
            )
            df = df.unionByName(
                filter_by_keys(
                    older_df, pending_df.filter(f"since < {years.usual}"), SERIES_KEY
                )
            )
        year_end_df = self.progress().filter(f"year(nav_date) < {years.usual}")
        return df.select(*self.columns).unionByName(year_end_df.select(*self.columns))

    def _as_progress(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns, "nav_date AS first_date")

    def _condense(self, progress_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in SERIES_KEY]
        return (
            progress_df.groupBy(*SERIES_KEY, year("nav_date"), isnull("acc_worth"))
            .agg(
                *(max_by(name, "nav_date").alias(name) for name in value_columns),
                F.min("first_date").alias("first_date"),
            )
            .select(*self.columns, "first_date")
        )
