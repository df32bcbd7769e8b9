"""Select, validate and decode downloaded price payloads.

A payload is script text with a header timestamp and two JSON arrays. The unit NAV array has points
`{"x": epoch milliseconds, "y": unit NAV}`; the accumulated NAV array has `[time, accumulated NAV]`
pairs, which are matched to the unit NAV points by position.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, row_number, xxhash64

from navlake.functions.dates import market_date
from navlake.functions.text import (
    parse_json_array,
    parse_json_number,
    string_literal,
    text_before,
    text_between,
)
from navlake.operators.skew import ensure_min_parallelism, with_predecessor
from navlake.settings import BROADCAST_ROWS
from navlake.sources.folders import materialize

# Delimiters that follow the header timestamp and enclose each array.
_HEADER_END = "var ishb=false"
_UNIT_MARKERS = ("Data_netWorthTrend = ", ";/*累计净值走势*/")
_ACC_MARKERS = ("Data_ACWorthTrend = ", ";/*累计收益率走势")

_HEADER_COMMENT = r"/\*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\*/\z"
_DOWNLOAD_ORDER = ("fetched_at", "file_id")

# Number of 64-bit hashes that fit in the broadcast budget for one series.
_HASHES_PER_ROW = 3


def header_date(payload_col: str = "payload") -> str:
    """Return SQL for a payload's header date as written; null if the timestamp is invalid."""
    timestamp_text = f"regexp_extract({text_before(payload_col, _HEADER_END)}, {string_literal(_HEADER_COMMENT)}, 1)"
    return f"CAST(try_cast({timestamp_text} AS TIMESTAMP_NTZ) AS DATE)"


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each fund. Spark drops a task's older files before the shuffle."""
    newest_first = Window.partitionBy("fund").orderBy(*map(desc, _DOWNLOAD_ORDER))
    ranked = files.withColumn("_place", row_number().over(newest_first))
    return ranked.filter("_place = 1").drop("_place")


def prune_older_files(files: DataFrame) -> DataFrame:
    """Filter out older files so `get_latest_files` does not sort and shuffle their payloads.

    The latest files are found without reading payloads, and hashes of their keys are broadcast to
    the scan. If the hashes exceed the broadcast limit, the input is returned unfiltered.
    """
    key_cols = ["fund", *_DOWNLOAD_ORDER]
    latest_hashes = materialize(
        get_latest_files(files.select(*key_cols)).select(
            xxhash64(*key_cols).alias("_latest")
        )
    )
    if latest_hashes.count() > _HASHES_PER_ROW * BROADCAST_ROWS.get(files.sparkSession):
        return files
    return files.join(
        broadcast(latest_hashes), xxhash64(*key_cols) == col("_latest"), "left_semi"
    )


def with_previous_file(
    files: DataFrame, value_cols: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `predecessor`, the previous file's `value_cols` per fund and `partition_cols`.

    To limit skew, a frequently fetched fund is bucketed by hour, then by fetch time and file id.
    """
    bucket_exprs = [
        "struct(fetched_at, shiftright(file_id, 16))",
        "struct(CAST(fetched_at AS DATE), hour(fetched_at))",
    ]
    return with_predecessor(
        files, ["fund", *partition_cols], _DOWNLOAD_ORDER, bucket_exprs, value_cols
    )


def decode_payloads(files: DataFrame, with_digest: bool = False) -> DataFrame:
    """Replace `payload` with its decoded fields, one row per file.

    `defect` is the first validation error, or null for a valid payload. `dates`, `times` and
    `net_worths` are parallel arrays of the unit NAV points, and `acc_pairs` is the accumulated NAV
    array. The optional `digest` is a hash of the raw text of both arrays.
    """
    passthrough_cols = [name for name in files.columns if name != "payload"]
    field_exprs = {
        "defect": """CASE
            WHEN NOT has_payload THEN 'no_payload'
            WHEN NOT has_header THEN 'bad_header'
            WHEN (size(unit) > 0 AND size(acc) > 0) IS NOT TRUE THEN 'bad_series'
            WHEN exists(dates, day -> day IS NULL)
                OR exists(unit.y, y -> y IS NULL OR abs(y) = double('inf'))
                OR exists(acc, pair -> size(pair) IS DISTINCT FROM 2
                    OR abs(get(pair, 1)) <=> double('inf')) THEN 'bad_value'
            WHEN size(array_distinct(dates)) < size(dates) THEN 'repeated_date' END""",
        "dates": "dates",
        "times": "unit.x",
        "net_worths": "unit.y",
        "acc_pairs": "acc",
    }
    if with_digest:
        field_exprs["digest"] = (
            "sha2(concat(octet_length(unit_text), ':', unit_text, acc_text), 256)"
        )
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in field_exprs.items())
    # A one-row generator blocks predicate pushdown, which would parse the payload a second time.
    return _parse_arrays(files).selectExpr(
        *passthrough_cols, f"inline(array(struct({fields_sql})))"
    )


def decode_valid_files(nav_files: DataFrame, with_digest: bool = False) -> DataFrame:
    """Decode all payloads and keep those that pass validation."""
    return decode_payloads(ensure_min_parallelism(nav_files), with_digest).filter(
        "defect IS NULL"
    )


def decode_latest_valid_files(nav_files: DataFrame) -> DataFrame:
    """Decode the latest valid payload for each fund.

    The latest payload is usually valid, so older files are parsed only for funds where it is not.
    """
    latest = materialize(
        decode_payloads(get_latest_files(nav_files.filter("payload IS NOT NULL")))
    )
    failed_funds = latest.filter("defect IS NOT NULL").select("fund")
    # Join only ids by fund, where adaptive execution can split a hot key, then join payloads by id.
    candidate_ids = nav_files.select("fund", "file_id").join(
        failed_funds, "fund", "left_semi"
    )
    candidate_files = nav_files.join(candidate_ids, "file_id", "left_semi")
    fallbacks = get_latest_files(
        decode_payloads(candidate_files).filter("defect IS NULL")
    )
    return latest.filter("defect IS NULL").unionByName(fallbacks)


def explode_unit_points(
    decoded: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode valid files into one row per unit NAV point, matching accumulated NAV by position."""
    return (
        decoded.filter("defect IS NULL")
        .selectExpr(
            *passthrough_cols,
            "net_worths",
            "acc_pairs",
            "posexplode(dates) AS (point_no, nav_date)",
        )
        .selectExpr(
            *passthrough_cols,
            "point_no",
            "nav_date",
            "net_worths[point_no] AS net_worth",
            "get(get(acc_pairs, point_no), 1) AS acc_worth",
        )
    )


def _parse_arrays(files: DataFrame) -> DataFrame:
    """Parse both NAV arrays. Malformed JSON arrays and invalid values become null.

    Most files contain unquoted numbers and are parsed once with a typed schema. The rest are parsed
    again as strings, which accepts quoted numbers and distinguishes bad values from malformed JSON.
    """
    integer_x = f"CASE WHEN {parse_json_number('point.x')} % 1 = 0 THEN {parse_json_number('point.x')} END"
    unit_from_text = f"""transform({parse_json_array("unit_text", "struct<x: string, y: string>")},
        point -> struct(try_cast({integer_x} AS BIGINT) AS x, {parse_json_number("point.y")} AS y))"""
    acc_from_text = f"""transform({parse_json_array("acc_text", "array<string>")},
        pair -> CASE WHEN get(pair, 1) IS NULL OR {parse_json_number("get(pair, 1)")} IS NOT NULL
            THEN transform(pair, item -> {parse_json_number("item")}) END)"""

    def array_of_nulls(json_col: str) -> str:
        return f"transform({parse_json_array(json_col, 'string')}, item -> NULL)"

    return (
        files.selectExpr(
            "*",
            "payload IS NOT NULL AS has_payload",
            f"{header_date()} IS NOT NULL AS has_header",
            f"{text_between('payload', *_UNIT_MARKERS)} AS unit_text",
            f"{text_between('payload', *_ACC_MARKERS)} AS acc_text",
        )
        .selectExpr(
            "*",
            f"{parse_json_array('unit_text', 'struct<x: bigint, y: double>')} AS bare_unit",
        )
        .selectExpr(
            "*",
            f"""IF(forall(bare_unit, point -> point.x IS NOT NULL AND point.y IS NOT NULL),
                bare_unit, coalesce({unit_from_text}, {array_of_nulls("unit_text")})) AS unit""",
            f"""coalesce({parse_json_array("acc_text", "array<double>")},
                {acc_from_text}, {array_of_nulls("acc_text")}) AS acc""",
        )
        .selectExpr("*", f"transform(unit.x, x -> {market_date('x')}) AS dates")
    )
