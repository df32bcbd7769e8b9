"""A small set of input tables made mostly of edge cases.

All funds, prices and malformed downloads are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from tests.support import (
    catalog_text,
    market_epoch_ms,
    make_payload,
    make_nav_script,
    write_inputs,
)

LAST_DAY = date(2019, 11, 29)
HOT_FUND = "000001"
HYBRID = "混合型-偏股"
FLEXIBLE = "混合型-灵活"
BOND = "债券型-长债"
EQUITY = "股票型"
MONEY = "货币型"

FUND_LIST = [
    *((f"{code:06}", f"甲{code}", 1) for code in range(1, 20)),
    ("000002", "甲2", 2),
    ("000002", "乙2", 7),
    ("000020", "乙20", 7),
    ("000021", "乙21", 7),
    ("000030", "丙30", 9),
    ("000040", "丁40", 13),
    ("000050", "戊50", 10),
]


def write(folder: Path) -> str:
    return write_inputs(
        folder,
        fund_list=FUND_LIST,
        catalog_files=catalog_files(),
        nav_files=nav_files(),
        nav_history=nav_history(),
        nav_updates=nav_updates(),
    )


def random_walk(
    seed: int, start: date, end: date = LAST_DAY, every: int = 1
) -> list[tuple]:
    """Generate a random walk of weekday prices with occasional dividends."""
    rng = random.Random(seed)
    net = 1.0
    total_dividends = 0.0
    points = []
    for offset in range((end - start).days % every, (end - start).days + 1, every):
        day = start + timedelta(offset)
        if day.weekday() < 5:
            dividend = 0.02 if rng.random() < 0.01 else 0.0
            net = round(net * (1 + rng.gauss(0, 0.01)) - dividend, 4)
            total_dividends = total_dividends + dividend
            points.append((day, net, round(net + total_dividends, 4)))
    return points


def nav_history() -> list[tuple]:
    start, rng = date(2018, 3, 1), random.Random(0)

    def nullify_acc(points: list[tuple], indices: range) -> list[tuple]:
        return [
            (d, n, None if i in indices else a) for i, (d, n, a) in enumerate(points)
        ]

    def corrupt_prices(points: list[tuple]) -> list[tuple]:
        bad_values = [None, 0.0, -1.5, 0.0001, 900.0]
        return [
            (
                d,
                *(
                    rng.choice(bad_values) if rng.random() < 0.02 else price
                    for price in prices
                ),
            )
            for d, *prices in points
        ]

    series = {
        ("hybrid", HOT_FUND): random_walk(1, start),
        ("hybrid", "000002"): random_walk(2, start),
        ("bond", "000002"): random_walk(2, start),
        ("hybrid", "000003"): nullify_acc(random_walk(3, start), range(40)),
        ("hybrid", "000004"): nullify_acc(
            random_walk(4, date(2017, 1, 2)), range(50, 700)
        ),
        ("hybrid", "000005"): nullify_acc(random_walk(5, start), range(10_000)),
        ("hybrid", "000006"): corrupt_prices(random_walk(6, start)),
        ("hybrid", "000007"): random_walk(7, date(2014, 12, 1), date(2015, 2, 1))
        + random_walk(8, date(2019, 6, 20)),
        ("hybrid", "000008"): random_walk(9, start, date(2019, 8, 30)),
        ("hybrid", "000009"): random_walk(10, date(2019, 9, 2)),
        **{
            ("hybrid", f"{code:06}"): random_walk(11, date(2019, 4, 1))
            for code in range(10, 18)
        },
        ("hybrid", "000018"): [(LAST_DAY, 1.0, 1.0)],
        ("hybrid", "000099"): random_walk(12, start, every=7),
        ("bond", "000020"): [(day, 1.0, 1.25) for day, *_ in random_walk(13, start)],
        ("equity", "000030"): random_walk(14, start, LAST_DAY - timedelta(1)),
        ("qdii", "000060"): [(date(2019, 1, 31), None, None)],
    }
    records = []
    for (category, fund), points in series.items():
        for day, net, acc in points:
            delay = rng.choice([5, 40, 200]) if rng.random() < 0.03 else 0
            loaded_at = datetime.combine(
                day + timedelta(delay), time(rng.choice([0, 14, 23]))
            )
            records += [(loaded_at, category, fund, day, net, acc)] * (
                8 if fund == HOT_FUND else 1
            )
            if fund < "000010" and rng.random() < 0.03:
                corrected = rng.choice([acc, None, 1.2345])
                records.append(
                    (loaded_at + timedelta(150), category, fund, day, net, corrected)
                )
    records.sort(key=lambda record: record[0])
    rows = [
        (3 * i, *values, loaded_at) for i, (loaded_at, *values) in enumerate(records)
    ]
    rng.shuffle(rows)
    return rows


def nav_files() -> list[tuple]:
    early = datetime(2019, 12, 10, 23, 50)
    late = datetime(2019, 12, 30, 12)

    def make_download(
        seed: int, as_of: datetime, start: date = date(2019, 10, 1)
    ) -> str:
        points = random_walk(seed, start, as_of.date() - timedelta(1))
        points_with_nulls = [
            (d, n, None if i % 9 < 2 else a) for i, (d, n, a) in enumerate(points)
        ]
        return make_payload(points_with_nulls, f"{as_of:%Y-%m-%d} 20:00:00")

    day1, day2, day3 = (date(2019, 12, day) for day in (2, 3, 4))
    net_point = f'{{"x":{market_epoch_ms(day1)},"y":1}}'
    acc_point = f"[{market_epoch_ms(day1)},1]"
    later_net_point = f'{{"x":{market_epoch_ms(day2, 23)},"y":"1.5"}}'
    files = [
        *(
            (f"{code:06}", ts, make_download(code, ts))
            for code in (1, 2, 3, 30)
            for ts in (early, late)
        ),
        *(
            (HOT_FUND, early + timedelta(minutes=15 * n), make_download(1, early))
            for n in range(12)
        ),
        (HOT_FUND, early + timedelta(minutes=180, microseconds=1), None),
        (HOT_FUND, early + timedelta(minutes=181), make_download(99, early)),
        (
            "000004",
            late,
            "\N{ZERO WIDTH NO-BREAK SPACE}"
            + make_download(4, late, date(2014, 12, 20)),
        ),
        ("000005", early, make_download(5, early)),
        ("000005", late, make_download(5, late)[:-300]),
        (
            "000006",
            early,
            make_payload([(day1, 0, 0), (day2, "1.10", None), (day3, 1.2, 1.3)]),
        ),
        ("000006", early, make_payload([(day1, 1.0, 1.0), (day3, 1.2, 1.3)])),
        (
            "000006",
            late,
            make_payload([(day1, 0, 0), (day2, 1.1, None), (day3, 1.2, 1.3)]),
        ),
        (
            "000007",
            late,
            make_nav_script(f"[{net_point},\r\n{later_net_point}]", "[[null,2]]"),
        ),
        ("000008", late, make_nav_script(f"[{net_point}]", f"[[5,null],{acc_point}]")),
        ("000009", late, make_payload([(day1, 1, 1)], "2019-11-30 23:59:59")),
        ("000010", late, None),
        ("000011", late, ""),
        ("000012", late, "<html>\nbusy</html>"),
        ("000013", late, make_payload([(day1, 1, 1)], "2019-02-30 10:00:00")),
        ("000014", late, make_nav_script("[]", f"[{acc_point}]")),
        ("000015", late, make_payload([(day1, "--", 1)])),
        (
            "000016",
            late,
            make_nav_script(f"[{net_point},{net_point}]", f"[{acc_point}]"),
        ),
        ("000017", late, make_nav_script(f"[{net_point}]", "[[1,2,3]]")),
        ("000019", early, make_download(19, early)),
        ("000019", late, make_payload([(date(2014, 5, 5), 1, 1)])),
        ("000099", late, make_download(99, late)),
        ("../odd", late, make_download(98, late)),
    ]
    return [(7 * i, *file) for i, file in enumerate(files)]


def catalog_files() -> list[tuple]:
    base_funds = [(f"{code:06}", f"甲{code}", HYBRID) for code in range(1, 9)]
    relisted_fund = ("000030", "丙30", EQUITY)
    latest_entries = [
        relisted_fund,
        ("000002", "乙2", BOND),
        ("000009", "甲9", FLEXIBLE),
        ("000010", '甲"10"];(QDII) ', HYBRID),
        ("000020", "乙20", MONEY),
        ("000070", "己70(后端)", HYBRID),
        ("000071", "己71", f"{HYBRID} "),
        (None, "己72", HYBRID),
        ("000073", None, HYBRID),
        ("000074", "己74", "QDII"),
    ]
    downloads = [
        [catalog_text([*base_funds, relisted_fund])],
        [None, "<html></html>", "var r = [];"],
        [catalog_text(base_funds, ascii_only=True) + "\r\n"],
        [
            "\N{ZERO WIDTH NO-BREAK SPACE}"
            + catalog_text(base_funds + latest_entries + base_funds),
            catalog_text(base_funds),
            catalog_text([("000080", "庚80", BOND)])[:-3],
            'var r = [["000081","A","庚81"],[]];',
        ],
    ]
    files = [
        (date(2019, 11, 4) + timedelta(weeks=week), text)
        for week, texts in enumerate(downloads)
        for text in texts
    ]
    return [(100 - i, *file) for i, file in enumerate(files)]


def nav_updates() -> list[tuple]:
    rng, rows = random.Random(1), []
    funds = [HOT_FUND] * 4 + [
        "000002",
        "000003",
        "000020",
        "000040",
        "000050",
        "000099",
        None,
    ]
    for update_id in range(0, 1200, 2):
        day = LAST_DAY + timedelta(rng.randint(-40, 20))
        nav_ms = rng.choice(
            [market_epoch_ms(day, hour) for hour in (0, 7, 8, 23)] * 5 + [None]
        )
        price = round(rng.uniform(0.9, 1.1), 2)
        net, acc = (rng.choice([price] * 12 + [None, 0.0, -1.0]) for _ in range(2))
        sent_at = datetime(2019, 12, 10, 15) + timedelta(
            minutes=30 * rng.randint(0, 100)
        )
        n_deliveries = rng.randint(1, 2)
        rows += [
            (update_id, rng.choice(funds), nav_ms, net, acc, sent_at)
        ] * n_deliveries
    rng.shuffle(rows)
    return rows
