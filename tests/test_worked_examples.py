"""Tests against hand-calculated results, focused on boundary conditions that expose off-by-one errors."""

import math
from datetime import date, timedelta

import pytest

from tests.support import NAN, assert_rows_equal, create_df, utc
from troylake.analytics import dashboard, indicators, intraday, rates
from troylake.operators.series import daily_prices
from troylake.quality import feed, loads, raw_zone
from troylake.schemas import LOADED_PRICES, QUOTE_FILES, QUOTES

TICKS_SCHEMA = "currency string, event_ts timestamp, price double"
NOON = utc("2024-03-01T12:00:00")
EVENING = utc("2024-03-01T18:00:00")
NEXT_NOON = utc("2024-03-02T12:00:00")


@pytest.fixture
def daily(spark):
    prices = [(1, 100.0), (4, 80.0), (4, 90.0), (4, 100.0), (4, NAN), (5, 120.0)]
    return daily_prices(
        create_df(
            spark,
            LOADED_PRICES,
            [(date(2024, 3, day), price, "USD") for day, price in prices],
        )
    )


def test_kpi_cards(daily):
    assert_rows_equal(
        dashboard.kpi_cards(daily),
        [("USD", date(2024, 3, 5), 120.0, 30.0, 100 / 3, 120.0, 80.0, 98.0, 5)],
    )


def test_monthly_average_is_weighted_by_observation_count(daily):
    assert_rows_equal(dashboard.monthly_average(daily), [("USD", 2024, 3, 98.0, 5)])


def test_record_highs_exclude_ties(daily):
    expected = [
        ("USD", date(2024, 3, 1), 100.0, None, None),
        ("USD", date(2024, 3, 5), 120.0, 100.0, 4),
    ]
    assert_rows_equal(indicators.record_highs(daily), expected)


def test_max_drawdown_recovery_excludes_trough_date(daily):
    expected = (
        "USD",
        date(2024, 3, 1),
        100.0,
        date(2024, 3, 4),
        80.0,
        0.8,
        date(2024, 3, 5),
    )
    assert_rows_equal(indicators.max_drawdown(daily), [expected])


@pytest.fixture
def ticks(spark):
    return create_df(
        spark,
        TICKS_SCHEMA,
        [
            (None, NOON, 1.0),
            (None, NOON, 10.0),
            (None, EVENING, 20.0),
            (None, NEXT_NOON, 40.0),
        ],
    )


def test_time_weighted_price_carries_last_price_past_midnight(ticks):
    expected = [
        (None, date(2024, 3, 1), 43_200.0, 15.0),
        (None, date(2024, 3, 2), 86_400.0, 30.0),
    ]
    assert_rows_equal(intraday.time_weighted_daily_price(ticks), expected)


def test_trailing_range_excludes_tick_exactly_one_day_old(ticks):
    expected = [
        (1.0, 1.0, 10.0, 2),
        (10.0, 1.0, 10.0, 2),
        (20.0, 1.0, 20.0, 3),
        (40.0, 20.0, 40.0, 2),
    ]
    assert_rows_equal(
        intraday.trailing_range(ticks).drop("currency", "event_ts"), expected
    )


def test_implied_rate_uses_usd_tick_up_to_one_hour_old_across_midnight(spark):
    usd_ts = utc("2024-03-01T23:30:00")
    expected_rates = {
        utc("2024-03-01T23:29:59.999999"): None,
        usd_ts: 0.9,
        utc("2024-03-02T00:30:00"): 0.9,
        utc("2024-03-02T00:30:00.000001"): None,
    }
    rows = [
        ("USD", usd_ts, 50.0),
        ("USD", usd_ts, 100.0),
        *(("EUR", ts, 90.0) for ts in expected_rates),
    ]
    result = rates.implied_exchange_rates(create_df(spark, TICKS_SCHEMA, rows))
    assert_rows_equal(
        result.select("event_ts", "exchange_rate"), expected_rates.items()
    )


def make_daily_df(spark, prices, currency="USD"):
    return daily_prices(
        create_df(
            spark, LOADED_PRICES, [(day, price, currency) for day, price in prices]
        )
    )


def every_third_day(prices):
    return [
        (date(2020, 1, 1) + timedelta(days=3 * index), price)
        for index, price in enumerate(prices)
    ]


def test_period_returns_use_price_as_of_period_start(spark):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        *(date(2024, 3, day) for day in (24, 25, 31)),
    ]
    returns = dashboard.period_returns(
        make_daily_df(spark, zip(days, [50.0, 60.0, 80.0, 100.0, 110.0, 120.0]))
    )
    assert_rows_equal(
        returns, [("USD", days[-1], 120.0, 20.0, 50.0, 140.0, None, 140.0)]
    )


def test_daily_exchange_rate_requires_same_day_usd_price(spark):
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    prices = [
        (day1, 100.0, "USD"),
        (day1, 300.0, "USD"),
        (day1, 180.0, "EUR"),
        (day2, 9.0, "EUR"),
        (day1, 7.0),
    ]
    result = rates.daily_exchange_rates(
        daily_prices(create_df(spark, LOADED_PRICES, prices))
    )
    assert_rows_equal(result, [("EUR", day1, 180.0, 200.0, 0.9)])


def test_moving_averages_and_crossovers_require_full_windows_of_observed_days(spark):
    prices = every_third_day([100.0] * 200 + [200.0] + [50.0] * 2)
    rows = (
        indicators.moving_averages(make_daily_df(spark, prices))
        .orderBy("event_date")
        .collect()
    )
    expected = {
        48: (None, None, None),
        49: (100.0, None, None),
        198: (100.0, None, None),
        199: (100.0, 100.0, None),
        200: (102.0, 100.5, "up"),
        201: (101.0, 100.25, None),
        202: (100.0, 100.0, "down"),
    }
    assert {index: tuple(rows[index][3:]) for index in expected} == expected


def test_rolling_volatility_starts_on_twenty_first_observed_day(spark):
    prices = every_third_day([100.0] + [200.0] * 21)
    jump_volatility = math.log(2) * math.sqrt(252 / 20)
    expected = [
        ("USD", prices[20][0], prices[1][0], jump_volatility),
        ("USD", prices[21][0], prices[2][0], 0.0),
    ]
    assert_rows_equal(
        indicators.rolling_volatility(make_daily_df(spark, prices)), expected
    )


def test_year_over_year_is_null_when_prior_year_month_is_missing(spark):
    prices = [
        ((2022, 2), 5.0),
        ((2023, 1), 10.0),
        ((2024, 1), 10.0),
        ((2024, 1), 30.0),
        ((2024, 2), 50.0),
    ]
    result = dashboard.year_over_year(
        make_daily_df(spark, [(date(*month, 1), price) for month, price in prices])
    )
    expected = [
        ("USD", 2024, 1, 20.0, 10.0, 2.0, 20.0),
        ("USD", 2024, 2, 50.0, None, None, 30.0),
    ]
    assert_rows_equal(result.filter("year = 2024"), expected)


def test_load_audit_counts_rows_older_than_seven_days_as_late(spark):
    evening = utc("2024-03-09T23:59:59")
    midnight = utc("2024-03-10T00:00:00")
    rows = [
        (date(2024, 3, day), 1.0, "USD", "feed", "", ts)
        for day, ts in [(2, evening), (9, evening), (2, midnight)]
    ]
    expected = [
        (date(2024, 3, 9), "feed", 1, 2, 0, date(2024, 3, 2), date(2024, 3, 9)),
        (date(2024, 3, 10), "feed", 1, 1, 1, date(2024, 3, 2), date(2024, 3, 2)),
    ]
    assert_rows_equal(loads.load_audit(create_df(spark, LOADED_PRICES, rows)), expected)


def test_source_freshness_ignores_weekends(spark):
    friday = date(2024, 3, 1)
    thursday = date(2024, 2, 29)
    wednesday = utc("2024-03-06T12:00:00")
    rows = [
        (friday, 1.0, "USD", "feed", "", NOON),
        (thursday, 1.0, "EUR", "feed", "", NOON),
        (friday, NAN, "EUR", "feed", "", NOON),
        (friday, 1.0, "EUR", "feed", "", wednesday + timedelta(seconds=1)),
    ]
    expected = [
        ("feed", "USD", friday, NOON, 2, False),
        ("feed", "EUR", thursday, NOON, 3, True),
    ]
    assert_rows_equal(
        loads.source_freshness(create_df(spark, LOADED_PRICES, rows), wednesday),
        expected,
    )


def test_landing_gap_across_year_boundary_counts_only_unusable_files_within_gap(spark):
    files = [
        ("a.json", "2023-12-31T22:59:59", "{}"),
        ("b.json", "2023-12-31T22:59:59", ""),
        ("c.json", "2023-12-31T23:00:00", ""),
        ("d.txt", "2024-01-01T01:59:59", "{}"),
        ("e.txt", "2024-01-01T02:00:00", "{}"),
        ("f.json", "2024-01-01T02:30:00", "{}"),
        ("g.json", "2024-01-01T03:59:59", "{}"),
        ("h.json", "2024-01-01T09:00:00", ""),
    ]
    gaps = raw_zone.missed_landing_hours(
        create_df(
            spark, QUOTE_FILES, [(path, utc(ts), body) for path, ts, body in files]
        )
    )
    assert_rows_equal(
        gaps, [(utc("2023-12-31T23:00:00"), utc("2024-01-01T02:00:00"), 3, 2)]
    )


def test_quote_exactly_one_hour_old_is_not_late_and_tied_arrivals_are_in_order(spark):
    arrivals = [(NOON, "11:00:00"), (NOON, "10:59:59.5"), (NOON, "12:00:01")]
    arrivals += [(EVENING, "12:00:01"), (EVENING, "12:00:00")]
    rows = [
        (index, ts, None, "USD", f"2024-03-01T{quote_time}Z")
        for index, (ts, quote_time) in enumerate(arrivals)
    ]
    assert_rows_equal(
        feed.late_quote_report(create_df(spark, QUOTES, rows * 2)),
        [("USD", NOON.date(), 5, 3, 1, 1, 21_600.0)],
    )
