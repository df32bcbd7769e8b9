"""One-off runs of the streaming jobs: each streams a full input table into a scratch location."""

from pyspark.sql import DataFrame, SparkSession

from navlake.sources.folders import scratch_folder
from navlake.sources.inputs import Inputs
from navlake.streaming.downloads import DownloadBursts, PayloadIngest
from navlake.streaming.ranks import ReturnRanks
from navlake.streaming.updates import HourlyArrivals, LatestNav, UpdateLog


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NAV table after ingesting all downloads."""
    inputs = Inputs(spark, data_dir)
    job = PayloadIngest(spark, scratch_folder(spark, "stream"), inputs.listed)
    return job.catch_up(inputs.stream("nav_files"))


def stream_download_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's download bursts, showing retry storms and fetches that never succeeded."""
    job = DownloadBursts(spark, scratch_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("nav_files"))


def stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of valid updates, with one row per update and fund category."""
    inputs = Inputs(spark, data_dir)
    job = UpdateLog(spark, scratch_folder(spark, "stream"), inputs.listed)
    return job.catch_up(inputs.stream("nav_updates"))


def stream_latest_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's latest price and growth after processing the entire feed."""
    job = LatestNav(spark, scratch_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("nav_updates"))


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of updates, distinct funds, invalid updates and late updates."""
    job = HourlyArrivals(spark, scratch_folder(spark, "stream"))
    return job.catch_up(Inputs(spark, data_dir).stream("nav_updates"))


def stream_return_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day returns and peer ranks for the feed's dates after the end of the history."""
    inputs = Inputs(spark, data_dir)
    job = ReturnRanks(
        spark, scratch_folder(spark, "stream"), inputs.listed, inputs.nav_history
    )
    return job.catch_up(inputs.stream("nav_updates"))
