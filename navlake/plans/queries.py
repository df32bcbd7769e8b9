"""Queries that run the batch jobs in a scratch directory.

Each takes a directory of input tables, runs a job in a new scratch directory and returns its
output. Queries for incremental jobs replay the inputs: they first load the data that arrived before
a `cutoff`, then update with the full input. A scratch directory has no existing data to protect, so
an empty catalog download is loaded like any other.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, year

from navlake.domain import CROSS_SECTION_KEY, SERIES_KEY, SERIES_DATE_KEY
from navlake.operators.catalog import get_listed_series
from navlake.operators.series import current_prices, filter_loaded_before
from navlake.operators.watermarks import series_spans
from navlake.plans import prices
from navlake.session import eager_shuffle_cleanup
from navlake.sources.database import Database
from navlake.sources.folders import materialize, scratch_folder, scratch_scope
from navlake.sources.inputs import Inputs
from navlake.sources.warehouse import Warehouse

HISTORY_CUTOFF = date(2019, 7, 1)
DOWNLOAD_CUTOFF = date(2019, 12, 16)


def nav_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and summarize the retained and removed rows per category and year."""
    history = Inputs(spark, data_dir).nav_history
    compacted = prices.compact_history(
        history, f"{scratch_folder(spark, 'trial')}/nav_history"
    )
    partition_cols = ["category", "nav_year"]
    stats = (
        compacted.scan()
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("fund").alias("n_funds"),
            F.min("nav_date").alias("first_date"),
            F.max("nav_date").alias("last_date"),
            expr("count_if(acc_worth IS NULL) AS n_null_acc"),
            F.sum("net_worth").alias("net_sum"),
        )
    )
    input_counts = history.groupBy(
        "category", year("nav_date").alias("nav_year")
    ).count()
    return stats.join(input_counts, partition_cols).selectExpr(
        *stats.columns, "count - n_rows AS n_removed"
    )


def nav_updates_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into staging and quarantine, and return each update's validation result."""
    inputs = Inputs(spark, data_dir)
    scratch_dir = scratch_folder(spark, "trial")
    staging, quarantine = prices.stage_updates(
        inputs.nav_updates, inputs.listed, scratch_dir
    )
    classified = staging.read().unionByName(quarantine.read())
    return classified.select("update_id", "fund", "nav_date", "deliveries", "verdict")


def nav_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the current prices and return every row with its outcome."""
    inputs = Inputs(spark, data_dir)
    table = prices.price_table(spark, f"{scratch_folder(spark, 'trial')}/prices")
    table.overwrite(current_prices(inputs.nav_history))
    changes = prices.merge_updates(table, inputs.nav_updates, inputs.listed)
    outcomes = changes.select(*SERIES_DATE_KEY, "outcome")
    return (
        table.read()
        .join(outcomes, SERIES_DATE_KEY, "left")
        .fillna({"outcome": "unchanged"})
    )


def _create_scratch_env(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    return Inputs(spark, data_dir), Warehouse(spark, scratch_folder(spark, "trial"))
