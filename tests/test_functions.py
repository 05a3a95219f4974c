"""Test column expressions on hand-written cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.brute_force import murmur3_key
from tests.support import INF, NAN, assert_rows_equal, create_df, utc
from troylake.functions import clock, currency, prices, text

DATE_CASES = {
    "2024-01-01T23:30:00-05:00": date(2024, 1, 1),
    " 2024-1-5\t": date(2024, 1, 5),
    "2024-02-29 and\nanything": date(2024, 2, 29),
    "2024": date(2024, 1, 1),
    "2024-7": date(2024, 7, 1),
    **dict.fromkeys(
        [
            None,
            "",
            "2023-02-29",
            "2024-01-011",
            "12024-01-01",
            "+2024-01-01",
            "0000-01-01",
            "2024-01T",
        ]
    ),
    **dict.fromkeys(["01/02/2024", "2024-01-01x", "\x012024-01-01", "２０２４"]),
}
TIMESTAMP_CASES = {
    "2024-03-05T10:00:00Z": utc("2024-03-05T10:00:00"),
    " 2024-03-10 02:30:00\n": utc("2024-03-10T02:30:00"),
    "2024-01-01T23:30:00-05:00": utc("2024-01-02T04:30:00"),
    "2024-03-05T10:00:00.1234569+05:30": utc("2024-03-05T04:30:00.123456"),
    "2024-03-05T10:00:00.12345": utc("2024-03-05T10:00:00.123450"),
    "2024-03-05T10:00:00-00:30": utc("2024-03-05T10:30:00"),
    "2024-03-05T10:00:00+23:59": utc("2024-03-04T10:01:00"),
    "2024-03-05": utc("2024-03-05"),
    **dict.fromkeys(
        [
            "2024-03-05T10:00:00+24:00",
            "2024-03-05T10:00:00+05:60",
            "2024-03-05T10:00:00+0530",
        ]
    ),
    **dict.fromkeys(
        [
            None,
            "",
            "2024",
            "2024-3-5",
            "2024-03-05T10:00",
            "2024-03-05T24:00:00Z",
            "10:00:00",
        ]
    ),
    **dict.fromkeys(
        ["2024-03-05T10:00:60Z", "2024-02-30T10:00:00Z", "2024-03-05T10:00:00 UTC"]
    ),
}
NUMBER_CASES = {
    " 1990.50 ": 1990.5,
    "-1e3": -1000.0,
    "+.5": 0.5,
    "nan": NAN,
    "-INF": -INF,
    "+Infinity": INF,
    "1e999": INF,
    **dict.fromkeys(
        [
            None,
            "",
            "-",
            ".",
            "1,234.50",
            "1.5d",
            "1f",
            "0x1p3",
            "-NaN",
            "1e",
            "#N/A",
            "1_000",
        ]
    ),
}


def assert_column_function(spark, column_fn, data_type, cases):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert_rows_equal(input_df.select("value", column_fn(col("value"))), cases.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (text.parse_date, DATE_CASES),
        (text.parse_instant, TIMESTAMP_CASES),
        (text.parse_price, NUMBER_CASES),
    ],
)
def test_parsers_accept_only_supported_formats(spark, parse, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert_column_function(session, parse, "string", cases)


def test_time_key_truncates_fractional_seconds_in_utc(spark):
    cases = {
        utc("2024-04-02T00:05:07.999999"): 507,
        utc("1969-12-31T23:59:59.5"): 235959,
        None: None,
    }
    assert_column_function(
        spark,
        lambda value: clock.time_key(clock.second_of_day(value)),
        "timestamp",
        cases,
    )


def test_naive_load_time_is_utc(spark):
    assert_rows_equal(
        spark.range(1).select(clock.load_timestamp(datetime(2024, 4, 2, 0, 5, 7))),
        [(utc("2024-04-02T00:05:07"),)],
    )


def test_weekdays_between_matches_brute_force_count(spark):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(25)]
    cases = [
        (a, b, sum(a < day < b and day.weekday() < 5 for day in days))
        for a in days
        for b in days
        if a < b
    ]
    pairs_df = create_df(spark, "a date, b date", cases)
    assert_rows_equal(
        pairs_df.select("a", "b", clock.weekdays_between(col("a"), col("b"))), cases
    )


def test_currency_keys_are_stable(spark):
    known_keys = {"USD": 342126181, "EGP": 924282037, "EUR": 717912463, None: None}
    assert_column_function(
        spark,
        currency.currency_key,
        "string",
        known_keys | {code: murmur3_key(code) for code in ("", "ＵＳＤ", "E£")},
    )


def test_currency_symbol_lookup_requires_exact_match(spark):
    cases = {"USD": "$", "EGP": "E£", "usd": "Symbol", "": "Symbol", None: None}
    assert_column_function(spark, currency.currency_symbol, "string", cases)


def test_percent_change_ignores_floating_point_error(spark):
    pairs_df = create_df(
        spark,
        "price double, previous double",
        [(0.1 + 0.2, 0.3), (110.0, 100.0), (1.0, None)],
    )
    changes_df = pairs_df.select(prices.percent_change(col("price"), col("previous")))
    assert [change for (change,) in changes_df.collect()] == [0.0, 10.0, None]
