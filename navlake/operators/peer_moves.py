"""Growth of a fund's category peers between its consecutive price dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from navlake.domain import CROSS_SECTION_KEY
from navlake.functions.numbers import clip

# Clip growth to this magnitude so that one bad price cannot distort the category mean.
_MAX_ABS_MOVE = 0.1


def with_peer_move(growth_df: DataFrame) -> DataFrame:
    """Add `peer_move`, the other funds' mean daily growth summed over each row's growth interval.

    It excludes later data and the row's own growth. Growth over a long interval is a weak signal
    for its last day, so it gets a lower weight in that day's mean.
    """
    weighted = growth_df.selectExpr(
        "*",
        "pow(datediff(nav_date, previous_date), -2) AS _weight",
        f"{clip('growth', -_MAX_ABS_MOVE, _MAX_ABS_MOVE)} AS _move",
    )
    daily_stats = _aggregate_category_days(weighted)
    start_levels = daily_stats.selectExpr(
        "category", "nav_date AS previous_date", "_level AS _start_level"
    )
    interim_growth = "_level - _step - coalesce(_start_level, 0D)"
    leave_one_out_mean = "(_total - _weight * _move) / (_weights - _weight)"
    last_day_growth = f"IF(_reports > 1 AND _is_news, {leave_one_out_mean}, 0D)"
    return (
        weighted.join(broadcast(daily_stats), CROSS_SECTION_KEY)
        .join(broadcast(start_levels), ["category", "previous_date"], "left")
        .selectExpr(
            *growth_df.columns, f"{interim_growth} + {last_day_growth} AS peer_move"
        )
    )


def _aggregate_category_days(weighted: DataFrame) -> DataFrame:
    """Compute totals, the weighted mean `_step` and its running sum per category and date.

    Dates with only late-reporting funds contribute zero, as their growth covers days already counted.
    """
    date_window = "OVER (PARTITION BY category ORDER BY nav_date)"
    return (
        weighted.groupBy(*CROSS_SECTION_KEY)
        .agg(
            count("*").alias("_reports"),
            F.sum("_weight").alias("_weights"),
            expr("sum(_weight * _move) AS _total"),
            F.max("previous_date").alias("_since"),
        )
        .selectExpr(
            "*", f"(_since < lag(nav_date, 2) {date_window}) IS NOT TRUE AS _is_news"
        )
        .selectExpr("*", "IF(_is_news, _total / _weights, 0D) AS _step")
        .selectExpr("*", f"sum(_step) {date_window} AS _level")
    )
