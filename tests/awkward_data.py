"""Small edge-case datasets with ties, boundary values, duplicates and malformed records. All data is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

from tests.support import INF, NAN, utc

CURRENCIES = (
    ["USD"] * 6 + ["EUR"] * 3 + ["EGP", None, "", "usd", " USD", "ＵＳＤ", "a|b"]
)
INVALID_PRICES = [None, 0.0, -0.0, -5.0, NAN, INF, -INF]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2023",
    "2023-3",
    "2023-3-5",
    "2023-02-30T10:00:00Z",
    "2023-03-12T25:00:00Z",
    "10:00:00",
]
PRICE_CELLS = [
    None,
    "",
    " ",
    "#N/A",
    "-",
    "0",
    "-3",
    "NaN",
    "inf",
    " 101 ",
    "1,234.50",
    "1.5d",
    'say "hi"',
    "back\\",
    "1e2",
]
DATE_CELLS = [
    None,
    "",
    "total",
    "2021",
    "2022-7",
    " 2023-1-2",
    "2023-01-02 00:00:00",
    "02/01/2023",
    "#2023-01-02",
]
MALFORMED_DOCUMENTS = [
    "",
    " \n",
    '{"price": ',
    "[1]",
    "42",
    "null",
    '{"price": 1} x',
    "{}{}",
    "{'price': 1}",
    "<html>",
]

# Covers pre-epoch times, both DST transitions in the test time zone, and a year boundary.
START_TIMES = [
    utc("1969-12-30"),
    utc("2023-03-11"),
    utc("2023-11-04"),
    utc("2023-12-30"),
]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, usually on a quarter hour so that ticks fall exactly 30 minutes, an hour or a day apart."""
    if rng.random() < 0.1:
        return utc("2023-03-12T12:00:00")
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return rng.choice(START_TIMES) + timedelta(minutes=15 * rng.randrange(300)) + jitter


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str | None:
    naive = timestamp.replace(tzinfo=None)
    aware = timestamp.astimezone(timezone(timedelta(minutes=rng.choice([330, -300]))))
    alternate_formats = [
        aware.isoformat(),
        naive.isoformat(" "),
        f"\t{naive.isoformat()}Z ",
        str(naive.date()),
    ]
    return rng.choice(
        [f"{naive.isoformat()}Z"] * 10
        + alternate_formats
        + [rng.choice(INVALID_TIMESTAMPS)]
    )


def _price(rng: random.Random) -> float | None:
    fixed_prices = [100.0, 100.0, 100.0, 101.0, 99.0, 105.0, 95.0]
    noisy_prices = [round(rng.gauss(100, 0.6), 2) for _ in range(8)]
    return rng.choice(
        [
            *fixed_prices,
            *noisy_prices,
            rng.choice([10.0, 120.0, 1000.0]),
            rng.choice(INVALID_PRICES),
        ]
    )


def quotes() -> list[tuple]:
    rng, rows = random.Random(1), []
    for quote_id in range(0, 5000, 2):
        timestamp = _random_timestamp(rng)
        delay = timedelta(minutes=rng.choice([0, 0, 0, 15, -15, 60, 75, 120, 3000]))
        note = rng.choice(
            [None] * 8 + ["", 'two\nlines, "quoted" \\ \u2028 \x00 金 🪙']
        )
        rows.append(
            (
                quote_id,
                timestamp + delay,
                _price(rng),
                rng.choice(CURRENCIES),
                _random_timestamp_string(rng, timestamp),
                note,
            )
        )
    rows += rng.choices(rows, k=200) + [rows[0]] * 100
    rows.append((5001, utc("2023-06-01"), 7.0, "ONE", "2023-06-01T00:00:00Z", None))
    rows.append((5003, utc("2023-06-01"), 7.0, "USD", "0001-01-01T12:00:00Z", None))
    rng.shuffle(rows)
    return rows


def _random_document(rng: random.Random, indent: int | None) -> tuple[datetime, str]:
    timestamp = _random_timestamp(rng)
    price = _price(rng)
    if rng.random() < 0.15:
        return timestamp, rng.choice(MALFORMED_DOCUMENTS)
    if price is not None and not math.isfinite(price):
        price = str(price)
    fields = {
        "price": rng.choice(
            [price] * 8 + [str(price), {"price": 1}, [2], True, " 12 "]
        ),
        "currency": rng.choice([*CURRENCIES, 840, False]),
        "updatedAt": rng.choice(
            [_random_timestamp_string(rng, timestamp)] * 9 + [2023]
        ),
        "Price": 1,
        'odd "name"/é': 'ends in \\", {"price": 3}',
    }
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.9
    }
    return timestamp, json.dumps(
        rng.choice([sampled_fields] * 20 + [{}]),
        indent=indent,
        ensure_ascii=rng.random() < 0.5,
    )


def quote_messages() -> list[tuple]:
    rng = random.Random(2)
    documents = [_random_document(rng, rng.choice([None, 2])) for _ in range(400)]
    payloads = [
        (timestamp, text.encode()) for timestamp, text in documents + documents[:40]
    ]
    payloads += [(START_TIMES[1], None), (START_TIMES[1], b'{"currency": "\xff"}')]
    return [(3 * offset, *record) for offset, record in enumerate(payloads)]


def quote_files() -> list[tuple]:
    rng = random.Random(3)
    extensions = [".json"] * 9 + [".JSON", ".json.tmp", ".txt"]
    return [
        (
            f"{rng.choice(['', 'é/b/'])}q{index}{rng.choice(extensions)}",
            *_random_document(rng, 4),
        )
        for index in range(400)
    ]


def _random_date_cell(rng: random.Random) -> str | None:
    return rng.choice(
        [str(date(2022, 12, 20) + timedelta(days=rng.randrange(30)))] * 5
        + [rng.choice(DATE_CELLS)]
    )


def _random_price_cell(rng: random.Random) -> str | None:
    return rng.choice(
        [
            "100",
            "100.0",
            "100.00",
            "101.5",
            "99",
            rng.choice(PRICE_CELLS),
            rng.choice(PRICE_CELLS),
        ]
    )


def history_wide() -> list[tuple]:
    rng = random.Random(4)
    delivery_times = {
        delivery_id: utc("2024-01-01") + timedelta(days=rng.randrange(3))
        for delivery_id in range(8, 0, -1)
    }
    rows = [
        (
            delivery_id,
            line_number,
            delivered_at,
            _random_date_cell(rng),
            *(_random_price_cell(rng) for _ in range(6)),
        )
        for delivery_id, delivered_at in delivery_times.items()
        for line_number in range(1, 4 * delivery_id)
    ]
    return [
        *rows,
        (9, 1, utc("2024-01-01")),
        (9, 2, utc("2024-01-01"), "0001-01-01", "5"),
    ]


def history_prepared() -> list[tuple]:
    rng = random.Random(5)
    tags = [("historical_csv", "batch")] * 5 + [
        ("", "batch"),
        (None, "batch"),
        ("desk, 2", None),
    ]
    rows = [
        (_random_date_cell(rng), _random_price_cell(rng), *rng.choice(tags))
        for _ in range(300)
    ]
    return [
        *rows,
        ("2023-03-12", "100", "gold_api", "stream"),
        ("2023-11-05", "120"),
        (None, None, None, None),
    ]


def history_files() -> list[tuple]:
    bodies = [
        "",
        "\ufeff\n\n",
        ",USD,EUR",
        "Date\n2023-01-02\n",
        "\ufeff\r\n,USD,,USD\r\n2023-01-02,1,2,3,4\r\n\r\n2023-1-3, 5 \r\n,,,\r\n2023-1-3, 5 ",
        '"day, first","E""UR",JPY\n"2023-01-02","1,234.50","7"\n2024,"",-8\ntotal,"a ""b"", c",+9\n',
        ",A,B,C,D\n2023,2023,1e3,2023-01-02,\n2024,2024-05,NaN,x,\n",
    ]
    return [(file_id, utc("2024-01-01"), body) for file_id, body in enumerate(bodies)]


def loaded_prices() -> list[tuple]:
    rng = random.Random(6)
    rows = []
    base_price = 100.0
    for day in (date(2022, 12, 1) + timedelta(days=offset) for offset in range(440)):
        base_price *= math.exp(rng.gauss(0, 0.01))
        prices = {
            "USD": round(base_price),
            "EUR": base_price * 0.9,
            "EGP": base_price * 30 * rng.gauss(1, 0.001),
            "FIX": 0.1,
            "OWN": rng.uniform(50, 60),
            None: base_price,
            "": base_price + 1,
        }
        for currency, price in prices.items():
            for _ in range(rng.choice([0, 1, 1, 3])):
                lag = timedelta(
                    days=rng.choice([1, 1, 1, 90]),
                    seconds=rng.choice([0, 307.999999, 86399]),
                )
                tags = rng.choice(
                    [("gold_api", "stream")] * 3
                    + [("historical_csv", "batch"), (None, ""), ("", None)]
                )
                stored_price = rng.choice([float(price)] * 30 + [NAN, INF, -1.0])
                rows.append((day, stored_price, currency, *tags, utc(str(day)) + lag))
    return [
        *rows,
        (
            date(1969, 12, 29),
            90.0,
            "USD",
            "historical_csv",
            "batch",
            utc("1969-12-31T23:59:59.5"),
        ),
        (date(2023, 3, 12), 100.0, None, "gold_api", "stream", utc("2023-10-01")),
        (date(2023, 3, 12), NAN, "USD", "gold_api", "stream", utc("2023-07-01")),
        (date(2023, 6, 1), 7.0, "ＵＳＤ", "gold_api", "stream", utc("2023-07-01")),
    ]
