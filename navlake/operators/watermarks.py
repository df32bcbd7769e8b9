"""Progress of incremental loads. A series' `watermark` is the latest date already stored."""

from bisect import bisect_right
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by

from navlake.domain import SERIES_KEY, SERIES_DATE_KEY
from navlake.settings import BROADCAST_ROWS
from navlake.sources.folders import materialize

_STRAGGLER_SHARE = 0.05
_MAX_PUSHDOWN_KEYS = 200
# Longer than any holiday, so that nearly every fund has a price this shortly before a window.
_MARGIN_DAYS = 21


class DateDistribution(NamedTuple):
    """The ends of some dates or years, and the `usual` one, before which lie only stragglers."""

    earliest: date | int
    usual: date | int
    latest: date | int


def watermarks(stored: DataFrame) -> DataFrame:
    """Each stored series with its watermark."""
    return stored.groupBy(*SERIES_KEY).agg(F.max("nav_date").alias("watermark"))


def series_spans(nav: DataFrame) -> DataFrame:
    """Each series with its `first_date` and `last_date`."""
    ends = F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date")
    return nav.groupBy(*SERIES_KEY).agg(*ends)


def active_series(spans: DataFrame) -> DataFrame:
    """The spans that end on their category's latest date."""
    # Asking for the same columns on both sides lets them share one scan and one shuffle.
    spans = spans.filter("category IS NOT NULL")
    latest = spans.groupBy("category").agg(
        expr("max(struct(last_date, first_date)) AS latest")
    )
    joined = spans.join(broadcast(latest), "category")
    return joined.filter("last_date = latest.last_date").select(*spans.columns)


def date_distribution(series: DataFrame, column: str) -> DateDistribution | None:
    """How the values of a date or year column lie. Returns None if there are no rows."""
    # At most one row per calendar day.
    counts = sorted(series.groupBy(column).count().collect())
    if not counts:
        return None
    values, sizes = zip(*counts)
    stragglers = _STRAGGLER_SHARE * sum(sizes)
    return DateDistribution(
        values[0], values[bisect_right([*accumulate(sizes)], stragglers)], values[-1]
    )


def filter_by_keys(rows: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose `key` is `wanted`.

    A few keys are also named in a filter, by which the scan skips folders, row groups and pages.
    More are broadcast while they fit the limit, and joined by a shuffle beyond it.
    """
    keys = wanted.select(*key).distinct()
    limit = BROADCAST_ROWS.get(rows.sparkSession)
    named = keys.limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    n_keys = len(named) if len(named) <= _MAX_PUSHDOWN_KEYS else keys.count()
    if n_keys <= _MAX_PUSHDOWN_KEYS:
        for name in key:
            rows = rows.filter(
                col(name).isin(sorted({row[name] for row in named} - {None}))
            )
    return rows.join(broadcast(keys) if n_keys <= limit else keys, key, "left_semi")


def recent_prices(prices: DataFrame, due: DataFrame, days: int) -> DataFrame:
    """Enough rows for windows of `days` days after the `watermark` of each `due` series.

    One date bound, which reaches the scan, serves nearly all series. Older rows are read only for
    those that have no price between it and their first window: stragglers, and funds that had
    paused. If `due` has a `first_date`, funds too young to have older rows are spared the search.
    """
    marks = date_distribution(due, "watermark")
    if marks is None:
        return prices.limit(0)
    reach = timedelta(days + _MARGIN_DAYS)
    bound = marks.usual - reach
    if "first_date" in due.columns and marks.usual < marks.latest:
        bound = max(bound, _best_pruning_bound(due, reach))
    recent = prices.filter(col("nav_date") >= bound)
    earliest = (
        recent.filter(col("nav_date") <= marks.latest - timedelta(days))
        .filter("acc_worth IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(F.min("nav_date").alias("priced_on"))
    )
    lacking = due.join(earliest, SERIES_KEY, "left").filter(
        f"(datediff(watermark, priced_on) >= {days}) IS NOT TRUE"
    )
    if "first_date" in due.columns:
        lacking = lacking.filter(col("first_date") < bound)
    older = prices.filter(col("nav_date") < bound)
    return recent.unionByName(
        filter_by_keys(older, materialize(lacking.select(*SERIES_KEY)), SERIES_KEY)
    )


def trim_to_lookback(nav: DataFrame, due: DataFrame, days: int) -> DataFrame:
    """Cut each `due` series to what windows of `days` days need to run on from its watermark.

    The columns of `due` are added to every row. Older history is never shuffled: if there are too
    many series to broadcast, only those furthest behind are, and one date cuts all the others.
    """
    is_recent = f"datediff(watermark, nav_date) < {days}"
    cutoff = _first_watermark_past_broadcast_limit(due)
    if cutoff is None:
        return prune_old_history(nav.join(broadcast(due), SERIES_KEY), is_recent)
    stragglers = broadcast(due.filter(col("watermark") < cutoff))
    is_old = col("nav_date") <= cutoff - timedelta(days)
    old = prune_old_history(
        nav.filter(is_old).join(stragglers, SERIES_KEY, "left"), is_recent
    )
    needed = nav.filter(~is_old).unionByName(old.select(*nav.columns))
    return prune_old_history(needed.join(due, SERIES_KEY), is_recent)


def prune_old_history(nav: DataFrame, is_recent: str) -> DataFrame:
    """Keep the rows for which the SQL `is_recent` holds, and of the older ones what those need.

    That is two rows per series at most, the last with an accumulated NAV and the last without.
    They give the price in force when a window starts, however long the gap before it, and the
    base of the first growth. The older rows are aggregated away before the shuffle.
    """
    values = [name for name in nav.columns if name not in SERIES_DATE_KEY]
    return (
        nav.groupBy(
            *SERIES_KEY,
            expr(f"IF({is_recent}, nav_date, NULL) AS _recent_day"),
            expr("acc_worth IS NULL AS _unpriced"),
        )
        .agg(
            F.max("nav_date").alias("_last_date"),
            *(max_by(name, "nav_date").alias(name) for name in values),
        )
        .selectExpr(*SERIES_KEY, "_last_date AS nav_date", *values)
    )


def _best_pruning_bound(due: DataFrame, reach: timedelta) -> date:
    """The date bound that skips the most days, given that series behind it are read whole.

    No more series are left behind than can be broadcast.
    """
    # At most one row per calendar day.
    groups = due.groupBy("watermark").agg(count("*"), F.min("first_date")).collect()
    room = BROADCAST_ROWS.get(due.sparkSession)
    n_ahead = sum(size for _, size, _ in groups)
    starts_behind = 0
    starts = {}
    for watermark, size, first_date in sorted(groups):
        if room < 0:
            break
        bound = watermark - reach
        starts[bound] = starts_behind + n_ahead * bound.toordinal()
        starts_behind += size * first_date.toordinal()
        n_ahead, room = n_ahead - size, room - size
    return max(starts, key=starts.get)


def _first_watermark_past_broadcast_limit(due: DataFrame) -> date | None:
    room = BROADCAST_ROWS.get(due.sparkSession)
    # At most one row per calendar day.
    for watermark, n_series in sorted(due.groupBy("watermark").count().collect()):
        room -= n_series
        if room < 0:
            return watermark
    return None
