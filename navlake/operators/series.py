"""Price series: deduplication, imputation, growth and calendars.

Repeated loads can skew the raw history towards one fund. `current_prices` deduplicates it with a
map-side aggregate, leaving one row per series and day, so windows over a series are bounded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, row_number

from navlake.domain import CROSS_SECTION_KEY, SERIES_KEY, SERIES_DATE_KEY
from navlake.functions.windows import as_of, series_lead, series_lag, running_aggregate
from navlake.settings import WRITE_ROWS

# Minimum number of series-days that justifies a separate task and output files.
_MIN_DAYS_PER_TASK = 50_000

# Change in accumulated NAV divided by the previous unit NAV, so dividends do not count as losses.
_GROWTH_EXPR = (
    f"try_divide(acc_worth - {series_lag('acc_worth')}, {series_lag('net_worth')})"
)


def filter_loaded_before(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded before the start of `cutoff_date` in UTC."""
    return history.filter(f"loaded_at < TIMESTAMP_NTZ'{cutoff_date}'")


def current_prices(history: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Keep the last appended prices of each series and day, with the columns named in `also`."""
    latest_exprs = (
        f"max_by({name}, row_id) AS {name}"
        for name in ["net_worth", "acc_worth", *also]
    )
    # Explicit null checks on the key make all uses in a plan identical, so Spark reuses the shuffle.
    filtered = history.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in SERIES_DATE_KEY)
    )
    return filtered.groupBy(*SERIES_DATE_KEY).agg(*map(expr, latest_exprs))


def price_points(history: DataFrame) -> DataFrame:
    """Return the current prices usable for analysis: unit and accumulated NAV are both positive."""
    return current_prices(history).filter("net_worth > 0 AND acc_worth > 0")


def count_series(df: DataFrame) -> int:
    """Count distinct series, an upper bound on the size of any cross-section."""
    return df.select(*SERIES_KEY).distinct().count()


def repartition_by_series_range(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Range-partition by series key, so partitions hold whole series, usually of one category.

    Windows over a series need this shuffle anyway. Their results can then be written without
    another shuffle, to files that each hold their own range of funds. The partition count is
    derived from the date ranges in `spans`.
    """
    spark = df.sparkSession
    total_days = (
        spans.agg(expr("sum(datediff(last_date, first_date) + 1)")).first()[0] or 1
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_days // _MIN_DAYS_PER_TASK
    )
    return df.repartitionByRange(
        max(-(-total_days // WRITE_ROWS.get(spark)), min_partitions), *SERIES_KEY
    )


def impute_acc_worth(prices: DataFrame) -> DataFrame:
    """Impute missing accumulated NAV as its last reported value plus the change in unit NAV since.

    Before the first reported value it equals the unit NAV. Adds `imputed`, and `anchor_date`, the
    date of the reported value that was used. Rows without a unit NAV are dropped.
    """

    def anchor_value_expr(column: str) -> str:
        return as_of(f"IF(acc_worth IS NULL, NULL, {column})")

    # Subtract first, so an unchanged unit NAV leaves the value bit-for-bit identical.
    imputed_expr = (
        f"{as_of('acc_worth')} + (net_worth - {anchor_value_expr('net_worth')})"
    )
    return prices.filter("net_worth IS NOT NULL").withColumns(
        {
            "acc_worth": expr(f"coalesce(acc_worth, {imputed_expr}, net_worth)"),
            "imputed": expr("acc_worth IS NULL"),
            "anchor_date": expr(
                f"IF(acc_worth IS NULL, {anchor_value_expr('nav_date')}, NULL)"
            ),
        }
    )


def with_growth(prices: DataFrame) -> DataFrame:
    """Add `previous_date` and `growth`: 0 on a series' first row, null where it is undefined."""
    return prices.selectExpr(
        "*",
        f"{series_lag('nav_date')} AS previous_date",
        f"IF({series_lag('nav_date')} IS NULL, 0D, {_GROWTH_EXPR}) AS growth",
    )


def growth_points(prices: DataFrame) -> DataFrame:
    """Add growth since the previous price and drop the first row of each series."""
    return with_growth(prices).filter("previous_date IS NOT NULL")


def pack_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate each series into one row with `n_days` and a date-ordered array per column."""
    days_expr = f"sort_array(collect_list(struct(nav_date AS _order, {', '.join(columns)}))) AS days"
    return (
        df.groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_days"), expr(days_expr))
        .selectExpr(
            *SERIES_KEY, "n_days", *(f"days.{name} AS {name}" for name in columns)
        )
    )


def with_run_number(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add `run_no`, shared by a series' consecutive rows with equal `value_cols`, and `is_last`."""
    is_unchanged = " AND ".join(
        f"{column} <=> {series_lag(column)}" for column in value_cols
    )
    return (
        df.selectExpr(
            "*",
            f"{is_unchanged} AS _same",
            f"{series_lead('nav_date')} IS NULL AS is_last",
        )
        .selectExpr("*", f"{running_aggregate('count_if(NOT _same)')} AS run_no")
        .drop("_same")
    )


def latest_dates(df: DataFrame) -> DataFrame:
    """Return each category's latest date as `category_latest` (at most six rows)."""
    return df.groupBy("category").agg(F.max("nav_date").alias("category_latest"))


def with_category_latest(df: DataFrame) -> DataFrame:
    """Add `category_latest`, the latest date among the rows of the same category."""
    return df.join(broadcast(latest_dates(df)), "category")


def market_days(df: DataFrame) -> DataFrame:
    """Return each category's dates with a zero-based index `day_no` and total count `market_days`.

    There is at most one row per category and calendar day, so the result can be broadcast.
    """
    category_window = Window.partitionBy("category")
    return (
        df.select(*CROSS_SECTION_KEY)
        .distinct()
        .withColumn(
            "day_no", row_number().over(category_window.orderBy("nav_date")) - 1
        )
        .withColumn("market_days", count("*").over(category_window))
    )


def fill_calendar(prices: DataFrame) -> DataFrame:
    """Expand each series to one row per calendar day, from its first date to its category's latest.

    Missing days get a forward-filled accumulated NAV and zero growth. Each row is exploded into
    the days up to the next one, which avoids joining a calendar table.
    """
    return (
        with_category_latest(prices)
        .selectExpr(
            *SERIES_DATE_KEY,
            f"{as_of('acc_worth')} AS carried_worth",
            f"coalesce({_GROWTH_EXPR}, 0D) AS growth",
            f"coalesce(date_sub({series_lead('nav_date')}, 1), category_latest) AS held_until",
        )
        .selectExpr("*", "explode(sequence(0, datediff(held_until, nav_date))) AS age")
        .selectExpr(
            *SERIES_KEY,
            "date_add(nav_date, age) AS cal_date",
            "age = 0 AS observed",
            "carried_worth AS acc_worth",
            "IF(age = 0, growth, 0D) AS growth",
        )
    )
