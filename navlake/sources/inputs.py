"""Input tables and their schemas. Timestamps are in UTC, stored without a time zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from navlake.domain import FUND_TYPES
from navlake.operators.catalog import get_listed_series
from navlake.session import limit_task_size, scale_shuffle_partitions
from navlake.sources.downloads import read_catalog_downloads, read_nav_downloads
from navlake.sources.folders import Folder

SCHEMAS = {
    "fund_types": "fund_type bigint, type_label string, category string",
    "fund_list": "fund string, fund_name string, fund_type bigint",
    "catalog_files": "file_id bigint, fetched_on date, payload string",
    "nav_files": "file_id bigint, fund string, fetched_at timestamp_ntz, payload string",
    "nav_history": (
        "row_id bigint, category string, fund string, nav_date date,"
        " net_worth double, acc_worth double, loaded_at timestamp_ntz"
    ),
    "nav_updates": (
        "update_id bigint, fund string, nav_ms bigint,"
        " net_worth double, acc_worth double, sent_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored under `location` as `<name>.parquet` files or directories.

    If `downloads` is set, raw downloads are read from its dated directories of JavaScript files
    instead. Reading a large table scales up the session's shuffle partitions, and reading a large
    `nav_history` or `nav_files` table also reduces the task size.
    """

    spark: SparkSession
    location: str
    downloads: str | None = None

    @property
    def fund_types(self) -> DataFrame:
        """The thirteen fund type codes. Defaults to `FUND_TYPES` if the table is missing."""
        if Folder(self.spark, self._path("fund_types")).exists():
            return self._read("fund_types")
        return self.spark.createDataFrame(FUND_TYPES, SCHEMAS["fund_types"])

    @property
    def fund_list(self) -> DataFrame:
        """The stored list of funds, with one row per fund, name and type."""
        return self._read("fund_list")

    @property
    def listed(self) -> DataFrame:
        """The (category, fund) series to load, according to the stored fund list."""
        return get_listed_series(self.fund_list, self.fund_types)

    @property
    def catalog_files(self) -> DataFrame:
        """Raw catalog downloads. Files with the same date belong to the same download."""
        if self.downloads:
            return read_catalog_downloads(self.spark, self.downloads)
        return self._read("catalog_files")

    @property
    def nav_files(self) -> DataFrame:
        """Raw NAV downloads, each containing one fund's full history."""
        if self.downloads:
            return read_nav_downloads(self.spark, self.downloads)
        return self._read_packed("nav_files")

    @property
    def nav_history(self) -> DataFrame:
        """Append-only daily NAV history. The highest `row_id` is a day's current version."""
        return self._read_packed("nav_history")

    @property
    def nav_updates(self) -> DataFrame:
        """A feed of individual NAV updates. A higher `update_id` supersedes a lower one."""
        return self._read("nav_updates")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that picks up both existing and new files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only if the path is a glob.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        scale_shuffle_partitions(
            self.spark, Folder(self.spark, self._path(name)).size()
        )
        return df

    def _read_packed(self, name: str) -> DataFrame:
        df = self._read(name)
        limit_task_size(self.spark, Folder(self.spark, self._path(name)).size())
        return df
