"""Per-series window expressions. They share partitioning and ordering, so Spark sorts only once."""

# Fund comes first because it has the higher cardinality and sorts compare the first key fastest.
_SERIES_WINDOW = "PARTITION BY fund, category"
_ORDERED_SERIES_WINDOW = f"{_SERIES_WINDOW} ORDER BY nav_date"


def over_ordered_series(function: str) -> str:
    """Apply a ranking or offset function over the series in ascending date order."""
    return f"{function} OVER ({_ORDERED_SERIES_WINDOW})"


def series_lag(value: str) -> str:
    """Return `value` from the previous row of the series."""
    return over_ordered_series(f"lag({value})")


def series_lead(value: str) -> str:
    """Return `value` from the next row of the series."""
    return over_ordered_series(f"lead({value})")


def running_aggregate(aggregate: str, days_back: int = 0) -> str:
    """Aggregate the series up to `days_back` calendar days before each row (after, if negative).

    The window frame is expanding, so Spark adds each row once instead of recomputing a sliding
    frame for every row.
    """
    frame_end = (
        f"{days_back} PRECEDING" if days_back >= 0 else f"{-days_back} FOLLOWING"
    )
    return f"{aggregate} OVER ({_ORDERED_SERIES_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def as_of(value: str, days_back: int = 0) -> str:
    """Return the latest non-null `value` as of `days_back` calendar days ago, with no age limit."""
    return running_aggregate(f"last({value}) IGNORE NULLS", days_back)


def series_aggregate(aggregate: str) -> str:
    """Apply `aggregate` over all rows of the series."""
    return f"{aggregate} OVER ({_SERIES_WINDOW})"
