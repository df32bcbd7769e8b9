"""Market dates and calendar arithmetic. Nothing here depends on the session time zone."""

MARKET_ZONE = "Asia/Shanghai"

_DAY_MS = 86_400_000
_MARKET_OFFSET_MS = 8 * 3_600_000
_FIXED_OFFSET_SINCE_MS = 694_224_000_000  # 1992-01-01, after the zone last observed DST
_FIRST_MS = -62_135_596_800_000  # 0001-01-01
_LAST_MS = 253_402_271_999_999  # end of 9999-12-31 in the market time zone


def market_date_of_utc(timestamp: str) -> str:
    """Convert a timezone-naive UTC timestamp to a market date."""
    return f"CAST(convert_timezone('UTC', '{MARKET_ZONE}', {timestamp}) AS DATE)"


def market_date(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a market date, or null outside the years 1 to 9999.

    Timestamps from 1992 on use integer division, several times faster than a time zone lookup.
    """
    utc = f"timestampadd(MILLISECOND, {epoch_ms}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    epoch_day = f"CAST(({epoch_ms} + {_MARKET_OFFSET_MS}) DIV {_DAY_MS} AS INT)"
    return f"""CASE
        WHEN {epoch_ms} NOT BETWEEN {_FIRST_MS} AND {_LAST_MS} THEN NULL
        WHEN {epoch_ms} >= {_FIXED_OFFSET_SINCE_MS} THEN date_from_unix_date({epoch_day})
        ELSE {market_date_of_utc(utc)} END"""


def month_number(date_expr: str) -> str:
    """Return a month index that increases by one with each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def month_ends(start: str, end: str) -> str:
    """Return an array of the month-end dates from `start` to `end`, inclusive."""
    max_offset = f"{month_number(f'date_add({end}, 1)')} - {month_number(start)} - 1"
    return f"""CASE WHEN last_day({start}) <= {end}
        THEN transform(sequence(0, {max_offset}), n -> last_day(add_months({start}, n)))
        ELSE array() END"""
