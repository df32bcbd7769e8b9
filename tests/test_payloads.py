"""Tests for decoding downloaded payloads. All scripts, valid and malformed, are synthetic."""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest

from navlake.domain import FUND_TYPES
from navlake.functions.dates import market_date
from navlake.operators.catalog import (
    parse_catalog_entries,
    clean_catalog,
    get_listed_series,
)
from navlake.operators.payloads import (
    decode_payloads,
    get_latest_files,
    explode_unit_points,
)
from navlake.sources.downloads import (
    read_catalog_downloads,
    read_nav_downloads,
    save_nav_downloads,
)
from tests.support import (
    catalog_text,
    make_df,
    market_epoch_ms,
    make_nav_script,
    sorted_tuples,
)

NOON = datetime(2019, 12, 3, 12)
X = market_epoch_ms(date(2019, 12, 2))
NEXT_X = market_epoch_ms(date(2019, 12, 3))
UNIT = f'[{{"x":{X},"y":1.5}}]'
ACC = f"[[{X},2.5]]"

DEFECTS = {
    "plain": (make_nav_script(UNIT, ACC), None),
    "spaced out": (
        make_nav_script(f'\n[ {{"y" : 1 , "x": {X}}}\r\n] ', f" {ACC}"),
        None,
    ),
    "quoted numbers": (
        make_nav_script(f'[{{"x":{X},"y":"-1.5e0"}}]', f'[[{X},"2.5"]]'),
        None,
    ),
    "whole x with decimals": (make_nav_script(f'[{{"x":{X}.0,"y":0}}]', ACC), None),
    "other fields": (
        make_nav_script(f'[{{"x":{X},"y":1,"z":null,"w":{{"y":[]}}}}]', ACC),
        None,
    ),
    "any accumulated time": (make_nav_script(UNIT, '[["soon",null],[null,1]]'), None),
    "null": (None, "no_payload"),
    "empty": ("", "bad_header"),
    "no such day": (make_nav_script(UNIT, ACC, "2019-02-29 10:00:00"), "bad_header"),
    "no such hour": (make_nav_script(UNIT, ACC, "2019-12-03 24:00:00"), "bad_header"),
    "no such second": (make_nav_script(UNIT, ACC, "2019-12-03 23:59:60"), "bad_header"),
    "date only": (make_nav_script(UNIT, ACC, "2019-12-03"), "bad_header"),
    "header before a later marker": (
        "var ishb=false;" + make_nav_script(UNIT, ACC),
        "bad_header",
    ),
    "cut off": (make_nav_script(UNIT, ACC).partition(";/*累计收益率")[0], "bad_series"),
    "empty unit array": (make_nav_script("[ ]", ACC), "bad_series"),
    "empty accumulated array": (make_nav_script('[{"y":null}]', "[]"), "bad_series"),
    "lone object": (make_nav_script(UNIT[1:-1], ACC), "bad_series"),
    "null for an array": (make_nav_script(UNIT, "null"), "bad_series"),
    "two arrays": (make_nav_script(f"{UNIT},{UNIT}", ACC), "bad_series"),
    "code after the array": (
        make_nav_script(f"{UNIT}.concat(more())", ACC),
        "bad_series",
    ),
    "single quotes": (make_nav_script(UNIT.replace('"', "'"), ACC), "bad_series"),
    "bare NaN": (make_nav_script(UNIT.replace("1.5", "NaN"), ACC), "bad_series"),
    **{
        f"price {text}": (make_nav_script(UNIT.replace("1.5", text), ACC), "bad_value")
        for text in (
            "null",
            '"--"',
            '""',
            '"NaN"',
            '" 1"',
            '"1d"',
            '"+1"',
            "true",
            "[1]",
            "1e999",
        )
    },
    "fractional x": (make_nav_script(f'[{{"x":{X}.5,"y":1}}]', ACC), "bad_value"),
    "x beyond any calendar": (
        make_nav_script(f'[{{"x":{2**63 - 1},"y":1}}]', ACC),
        "bad_value",
    ),
    "point is a number": (make_nav_script("[1]", ACC), "bad_value"),
    "point is null": (make_nav_script("[null]", ACC), "bad_value"),
    **{
        f"pair {text}": (make_nav_script(UNIT, f"[[{X},1],{text}]"), "bad_value")
        for text in ("null", "5", "[]", "[1]", "[1,2,3]", '[1,"--"]', '{"a":1}')
    },
    "same market date": (
        make_nav_script(f'[{{"x":{X},"y":1}},{{"x":{NEXT_X - 1},"y":1}}]', ACC),
        "repeated_date",
    ),
}


def files(spark, payloads):
    rows = [(file_id, "000001", NOON, text) for file_id, text in enumerate(payloads)]
    return make_df(spark, rows, "nav_files")


def test_decode_reports_first_defect_per_payload(spark):
    decoded = decode_payloads(files(spark, [text for text, _ in DEFECTS.values()]))
    actual = [
        defect for _, defect in sorted_tuples(decoded.select("file_id", "defect"))
    ]
    assert dict(zip(DEFECTS, actual)) == {
        case: defect for case, (_, defect) in DEFECTS.items()
    }


def test_arrays_of_different_lengths_are_zipped_by_position(spark):
    unit_json = f'[{{"x":{X},"y":1}},{{"x":{NEXT_X},"y":"2"}}]'
    short_acc = make_nav_script(unit_json, "[[0,5]]")
    long_acc = make_nav_script(UNIT, "[[0,7],[1,8]]")
    decoded = decode_payloads(files(spark, [short_acc, long_acc]))
    assert sorted_tuples(explode_unit_points(decoded, ["file_id"])) == [
        (0, 0, date(2019, 12, 2), 1.0, 5.0),
        (0, 1, date(2019, 12, 3), 2.0, None),
        (1, 0, date(2019, 12, 2), 1.5, 7.0),
    ]


def test_market_date_uses_historical_timezone_offsets(spark):
    zone = ZoneInfo("Asia/Shanghai")
    days = [date(1969, 12, 31), date(1990, 7, 1), date(1992, 1, 1), date(2019, 12, 3)]
    midnights_ms = [
        int(datetime.combine(day, time(), zone).timestamp()) * 1000 for day in days
    ]
    df = make_df(
        spark,
        [(ms + offset,) for ms in midnights_ms for offset in (-1, 0)],
        "ms bigint",
    )
    expected = [(day + timedelta(offset),) for day in days for offset in (-1, 0)]
    assert sorted_tuples(df.selectExpr(market_date("ms"))) == expected


def test_latest_file_is_selected_by_fetch_time_then_highest_id(spark):
    fetch_times = {9: NOON - timedelta(1), 2: NOON, 1: NOON}
    rows = [
        (file_id, "000001", fetched_at, None)
        for file_id, fetched_at in fetch_times.items()
    ]
    assert [
        row.file_id
        for row in get_latest_files(make_df(spark, rows, "nav_files")).collect()
    ] == [2]


def test_catalog_preserves_codes_and_names(spark):
    text = catalog_text(
        [
            ("000001", "甲成长", "混合型-偏股"),
            ("000001", "甲成长", "混合型-偏股"),
            ("000002", "甲成长(后端)", "混合型-偏股"),
            ("000004", "丙全球(QDII);", "QDII"),
            ("000005", "丁黄金", "商品（不含QDII）"),
            ("000006", "戊现金", "货币型"),
            ("000007", "己养老", "qdii"),
        ]
    )
    fund_types = make_df(spark, FUND_TYPES, "fund_types")
    catalog = clean_catalog(
        make_df(spark, [(1, NOON.date(), text)], "catalog_files"), fund_types
    )
    assert sorted_tuples(catalog) == [
        ("000001", "甲成长", 1),
        ("000004", "丙全球(QDII);", 12),
        ("000005", "丁黄金", 11),
        ("000006", "戊现金", 13),
    ]
    assert sorted_tuples(get_listed_series(catalog, fund_types)) == [
        ("commodity", "000005"),
        ("hybrid", "000001"),
        ("qdii", "000004"),
    ]


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        pytest.param(
            catalog_text([("000001", '"\\' * 20, "股票型")] * 20_000), 20_000, id="long"
        ),
        ('var r = [["000001"]];var r = [["000002"]];', None),
        ('var r = [["000001"]]', None),
        (' var r = [["000001"]];', None),
        ('var r = [[1,"A","甲","股票型"]];', None),
        ('var r = [["000001"],null];', None),
        ('var r = [["\\q"]];', None),
    ],
)
def test_catalog_file_is_fully_parsed_or_rejected(spark, text, entries):
    raw = make_df(spark, [(1, NOON.date(), text)], "catalog_files")
    decoded = parse_catalog_entries(raw, make_df(spark, FUND_TYPES, "fund_types"))
    expected = ("kept", entries) if entries else ("unreadable_file", 1)
    assert sorted_tuples(decoded.groupBy("verdict").count()) == [expected]


def test_download_folders_round_trip_byte_for_byte(spark, tmp_path):
    folder = tmp_path / "daily downloads"
    midnight = datetime(2019, 12, 3)
    special_chars = "\N{ZERO WIDTH NO-BREAK SPACE}甲\r\n\n𠀀\n"
    valid_rows = [(1, "000001", midnight, special_chars), (2, "000001", midnight, " ")]
    invalid_rows = [
        (3, "000002", NOON, None),
        (4, "000002", NOON, ""),
        (5, "../002", NOON, "text"),
    ]
    assert (
        save_nav_downloads(
            make_df(spark, valid_rows + invalid_rows, "nav_files"), str(folder)
        )
        == 2
    )
    (folder / "2019-12-03" / "catalog_7.js").write_text("var r = [];")
    (folder / "000009_9.js").write_text("not in a dated folder")
    assert sorted_tuples(read_nav_downloads(spark, str(folder))) == valid_rows
    assert sorted_tuples(read_catalog_downloads(spark, str(folder))) == [
        (7, NOON.date(), "var r = [];")
    ]
