"""Read and write downloaded JavaScript files, stored in one directory per download date.

NAV files are `<date>/<fund>_<file id>.js` and catalog files are `<date>/catalog_<file id>.js`.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from navlake.operators.skew import ensure_min_parallelism
from navlake.sources.folders import Folder

# Matches six digits. Written to be valid as both a regex and a glob.
_FUND_CODE_PATTERN = "[0-9]" * 6

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_nav_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read NAV files as a `nav_files` table. `fetched_at` is the start of the download date."""
    return _scan_text_files(spark, location, _FUND_CODE_PATTERN).selectExpr(
        "file_id",
        "stem AS fund",
        "CAST(fetched_on AS TIMESTAMP_NTZ) AS fetched_at",
        "payload",
    )


def read_catalog_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read catalog files as a `catalog_files` table."""
    return _scan_text_files(spark, location, "catalog").select(
        "file_id", "fetched_on", "payload"
    )


def save_nav_downloads(nav_files_df: DataFrame, location: str) -> int:
    """Write each payload to its own UTF-8 file from the executors and return the file count.

    Skips failed fetches and, to prevent path traversal, fund codes that are not six digits. Files
    become visible only once fully written, and task retries are idempotent.
    """
    uri = arrow_uri(Folder(nav_files_df.sparkSession, location).uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for day in batch["day"].unique():
                file_system.create_dir(f"{root}/{day}")
            for day, name, content in zip(*batch.columns):
                temp_path = f"{root}/{day}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{day}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    valid_df = nav_files_df.filter(
        col("fund").rlike(rf"\A{_FUND_CODE_PATTERN}\z")
    ).filter("payload != ''")
    output_df = ensure_min_parallelism(valid_df).selectExpr(
        "CAST(CAST(fetched_at AS DATE) AS STRING) AS day",
        "concat(fund, '_', file_id, '.js') AS name",
        "CAST(payload AS BINARY) AS content",
    )
    return (
        output_df.mapInArrow(write_files, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Arrow reads its credentials from the environment."""
    scheme, _, rest = hadoop_uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _scan_text_files(
    spark: SparkSession, location: str, stem_pattern: str
) -> DataFrame:
    """Read each file that follows the naming scheme as one row, with fields parsed from its path."""
    raw_df = spark.read.text(
        location,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"{stem_pattern}_*.js",
    ).selectExpr("_metadata.file_path AS path", "value AS payload")
    path_pattern = (
        rf"/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/({stem_pattern})_(-?[0-9]+)\.js\z"
    )
    day, stem, file_id = (
        regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
    )
    return raw_df.select(
        file_id.try_cast("bigint").alias("file_id"),
        stem.alias("stem"),
        day.try_cast("date").alias("fetched_on"),
        "payload",
    ).filter("file_id IS NOT NULL AND fetched_on IS NOT NULL")
