"""Floating-point helpers."""

from collections.abc import Sequence


def double_literal(value: float) -> str:
    """Format a Python number as a SQL double literal; a plain `0.5` would parse as a decimal."""
    return f"{float(value)!r}D"


def clip(value: str, low: float, high: float) -> str:
    """Clip `value` to the range [`low`, `high`], preserving nulls."""
    low_literal = double_literal(low)
    high_literal = double_literal(high)
    return f"""CASE WHEN {value} < {low_literal} THEN {low_literal}
        WHEN {value} > {high_literal} THEN {high_literal} ELSE {value} END"""


def split_for_exact_sum(value: str, binary_places: Sequence[int]) -> list[str]:
    """Split a double into parts, coarsest first, whose running sums have no rounding error.

    Each part is an integer multiple of `2 ** -places`. With at most 36 places between consecutive
    parts, 2 ** 17 values sum exactly. The difference of two running sums is then exactly the
    sum of the rows between them, regardless of earlier rows.
    """
    rounded = [
        f"rint({value} * {double_literal(2**places)}) / {double_literal(2**places)}"
        for places in binary_places
    ]
    return [
        rounded[0],
        *(f"{fine} - {coarse}" for coarse, fine in zip(rounded, rounded[1:])),
    ]


def median_of_sorted(values: str) -> str:
    """Return the median of a sorted array, or null if it is empty."""
    return f"(get({values}, (size({values}) - 1) DIV 2) + get({values}, size({values}) DIV 2)) / 2"


def quantile_bucket(rank: str, n_peers: str, n_buckets: int) -> str:
    """Map a rank to a quantile bucket from 1 to `n_buckets`, using integer arithmetic."""
    return f"CAST(({n_buckets} * {rank} + {n_peers} - 1) DIV {n_peers} AS INT)"
