"""The price update feed: deriving dates, validating and deduplicating updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, max_by

from navlake.functions.dates import market_date, market_date_of_utc
from navlake.operators.skew import salted_join


def annotate_updates(updates: DataFrame) -> DataFrame:
    """Add `nav_date`, `lag_days` (from `nav_date` to `sent_at`) and `fault` (null if valid)."""
    return updates.selectExpr("*", f"{market_date('nav_ms')} AS nav_date").selectExpr(
        "*",
        f"datediff({market_date_of_utc('sent_at')}, nav_date) AS lag_days",
        """CASE WHEN fund IS NULL OR nav_date IS NULL THEN 'missing_key'
            WHEN net_worth IS NULL OR net_worth <= 0 THEN 'bad_price' END AS fault""",
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the annotated updates that have a fund, a timestamp and a positive unit NAV."""
    return annotate_updates(updates).filter("fault IS NULL")


def get_latest_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the prices with the highest `update_id` for each fund and date."""
    latest_prices = (
        max_by(name, "update_id").alias(name) for name in ("net_worth", "acc_worth")
    )
    return valid_updates.groupBy("fund", "nav_date").agg(
        *latest_prices, F.max("update_id").alias("update_id")
    )


def with_categories(
    annotated_updates: DataFrame, listed_series: DataFrame
) -> DataFrame:
    """Add each fund's `categories`. Otherwise valid updates with none get the fault `unlisted`."""
    categories = listed_series.groupBy("fund").agg(
        collect_set("category").alias("categories")
    )
    return salted_join(
        # Null funds can cause skew. Coalesce to an empty string so they are salted like any hot key.
        annotated_updates.withColumn("_code", expr("coalesce(fund, '')")),
        categories.withColumnRenamed("fund", "_code"),
        ["_code"],
        spread_by=["update_id"],
        how="left",
    ).selectExpr(
        "* EXCEPT (_code, fault)",
        "coalesce(fault, IF(categories IS NULL, 'unlisted', NULL)) AS fault",
    )


def classify_updates(updates: DataFrame, listed_series: DataFrame) -> DataFrame:
    """Deduplicate updates, adding `deliveries` and a `verdict`: `accepted` or the rejection reason."""
    deduplicated = updates.groupBy(*updates.columns).agg(count("*").alias("deliveries"))
    latest_ids = get_latest_updates(filter_valid_updates(updates)).selectExpr(
        "update_id", "true AS wins"
    )
    return (
        with_categories(annotate_updates(deduplicated), listed_series)
        .join(latest_ids, "update_id", "left")
        .withColumn(
            "verdict", expr("coalesce(fault, IF(wins, 'accepted', 'superseded'))")
        )
    )
