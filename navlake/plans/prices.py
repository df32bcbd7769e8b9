"""Jobs that maintain stored prices: compaction and ingestion of the price update feed."""

from pyspark.sql import DataFrame, SparkSession

from navlake.domain import SERIES_DATE_KEY
from navlake.operators.feed import (
    classify_updates,
    filter_valid_updates,
    get_latest_updates,
)
from navlake.operators.series import current_prices
from navlake.sources.folders import cached, materialize
from navlake.sources.inputs import SCHEMAS
from navlake.sources.tables import BY_CATEGORY_AND_YEAR, BY_MONTH, Layout, Table
from navlake.sources.warehouse import PRICES_SCHEMA


def price_table(spark: SparkSession, path: str) -> Table:
    """Return the table of published prices per series and date at `path`."""
    return Table(spark, path, PRICES_SCHEMA, BY_MONTH)


def compact_history(history: DataFrame, path: str) -> Table:
    """Overwrite the table at `path` with the history's current rows, preserving all columns."""
    compacted = Table(
        history.sparkSession, path, SCHEMAS["nav_history"], BY_CATEGORY_AND_YEAR
    )
    compacted.overwrite(current_prices(history, also=["loaded_at", "row_id"]))
    return compacted


def stage_updates(
    updates: DataFrame, listed_series: DataFrame, base_path: str
) -> tuple[Table, Table]:
    """Overwrite `staging` with the accepted updates and `quarantine` with the rest."""
    spark = updates.sparkSession
    schema = (
        f"{SCHEMAS['nav_updates']}, nav_date date, deliveries bigint, verdict string"
    )
    layout = Layout(["verdict"], ["fund", "nav_date"])
    staging = Table(spark, f"{base_path}/staging", schema, layout)
    quarantine = Table(spark, f"{base_path}/quarantine", schema, layout)
    with cached(
        classify_updates(updates, listed_series).select(*staging.columns)
    ) as classified:
        staging.overwrite(classified.filter("verdict = 'accepted'"))
        quarantine.overwrite(classified.filter("verdict != 'accepted'"))
    return staging, quarantine


def merge_updates(
    prices: Table, updates: DataFrame, listed_series: DataFrame
) -> DataFrame:
    """Upsert the feed into a price table and return the inserted and updated rows.

    The latest valid update per fund and date is applied in every category that lists the fund. A
    null accumulated NAV does not overwrite the stored value. Only changed partitions are rewritten,
    and an interrupted merge is safe to rerun.
    """
    prices.recover()
    with cached(
        get_latest_updates(filter_valid_updates(updates)).join(listed_series, "fund")
    ) as incoming:
        existing = prices.read_partitions(prices.partitions_of(incoming)).selectExpr(
            *SERIES_DATE_KEY, "struct(net_worth, acc_worth) AS stored"
        )
        changes = materialize(
            incoming.join(existing, SERIES_DATE_KEY, "left")
            .selectExpr(
                *SERIES_DATE_KEY,
                "net_worth",
                "coalesce(acc_worth, stored.acc_worth) AS acc_worth",
                "stored",
            )
            .filter("stored IS DISTINCT FROM struct(net_worth, acc_worth)")
            .selectExpr(
                *prices.columns, "IF(stored IS NULL, 'inserted', 'updated') AS outcome"
            )
        )
    prices.upsert(changes, SERIES_DATE_KEY)
    return changes
