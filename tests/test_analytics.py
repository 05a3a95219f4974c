"""Test analytics and audits that have no reference SQL against brute-force results or their error bounds."""

import bisect
import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, size, when

from tests.brute_force import connected_components, select, sigma_clip, thin_ticks
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    run_sql,
    concurrent_test,
    utc,
)
from troylake.analytics import clipping, comovement, estimates, queries, thinning
from troylake.operators.series import daily_prices
from troylake.quality.queries import currency_code_variants
from troylake.sources.snapshot import read_input
from troylake.specs import get_spec

START = utc("2024-01-01")
TICKS_SCHEMA = "currency string, event_ts timestamp, price double"
USABLE_QUOTES = "dated_quotes WHERE isfinite(price) AND price > 0"
CORRELATIONS_SQL = get_spec("troylake.analytics", "currency_return_correlation")


def make_ticks(prices_by_currency):
    return [
        (currency, START + timedelta(seconds=second), price)
        for currency, prices in prices_by_currency.items()
        for second, price in enumerate(prices)
    ]


@concurrent_test("sample", "awkward")
def test_significant_moves(spark, snapshot):
    expected = thin_ticks(
        select(snapshot, "SELECT currency, event_ts, price FROM ticks")
    )
    assert_rows_equal(queries.significant_price_moves(spark, snapshot), expected)


def test_significant_moves_on_path_dependent_series(finely_cut):
    rng = random.Random(0)
    ticks = make_ticks(
        {
            "ramp": [100 * 1.0001**step for step in range(3000)],
            "walk": [
                100 * math.exp(level)
                for level in accumulate(rng.gauss(0, 0.002) for _ in range(3000))
            ],
            "flat": [100.0] * 500 + [101.0],
            "saw": [100.0, 103.0] * 250,
        }
    )
    assert_rows_equal(
        thinning.significant_price_moves(create_df(finely_cut, TICKS_SCHEMA, ticks)),
        thin_ticks(ticks),
    )


def test_burst_at_one_timestamp_is_chunked_to_avoid_skew(spark):
    burst = [
        ("USD", START + timedelta(days=1), 97 + step / 10_000) for step in range(60_000)
    ]
    ticks = (
        make_ticks({"USD": [97.2, 97.4]})
        + burst
        + [("USD", START + timedelta(days=2), 101.6)]
    )
    ticks_df = create_df(spark, TICKS_SCHEMA, ticks)
    assert_rows_equal(
        thinning.significant_price_moves(ticks_df, piece_rows=1000), thin_ticks(ticks)
    )

    summaries_df = thinning._prune_unreachable_entries(
        thinning._group_into_chunks(ticks_df, 1000), thinning.ThresholdBand(0.99, 1.01)
    )
    max_chunk_size, entry_count = summaries_df.agg(
        F.max("size"), F.sum(size("entries"))
    ).first()
    assert max_chunk_size == 1000 and entry_count < len(burst) / 100


def expected_clipped_days(snapshot):
    days = select(
        snapshot, "SELECT currency, tick_date, list(price) FROM ticks GROUP BY ALL"
    )
    return [(currency, day, *sigma_clip(prices)) for currency, day, prices in days]


@concurrent_test("sample", "awkward")
def test_sigma_clipping(spark, snapshot):
    assert_rows_equal(
        queries.sigma_clipped_daily_price(spark, snapshot),
        expected_clipped_days(snapshot),
    )


def test_sigma_clipping_converges_at_any_magnitude(spark):
    inliers = [100 + step / 100 for step in range(50)]
    series = {
        None: inliers + [101.5, 1e3, 1e4, 1e5, 1e6, 1e18],
        "huge": inliers + [1e200],
        "top": [1.7e308, 1.5e308],
    }
    result_df = clipping.sigma_clipped_daily_price(
        create_df(spark, TICKS_SCHEMA, make_ticks(series))
    )
    expected = [
        (None, 56, 50, 100.245, 6),
        ("huge", 51, 50, 100.245, 1),
        ("top", 2, 2, 1.6e308, 0),
    ]
    assert_rows_equal(result_df.drop("tick_date"), expected)


@concurrent_test("sample", "awkward")
def test_exponential_moving_averages(spark, snapshot):
    expected, emas = [], {}
    for currency, day, price in select(
        snapshot, "SELECT currency, event_date, avg_price FROM daily ORDER BY 2"
    ):
        previous = emas.get(currency, (price, price))
        emas[currency] = [
            alpha * price + (1 - alpha) * ema
            for alpha, ema in zip((2 / 13, 2 / 27), previous)
        ]
        expected.append((currency, day, price, *emas[currency]))
    assert_rows_equal(queries.exponential_moving_averages(spark, snapshot), expected)


@concurrent_test("sample", "awkward")
def test_correlations_are_independent_of_tile_size(spark, snapshot):
    pairs_df = comovement.return_correlations(
        daily_prices(read_input(spark, snapshot, "loaded_prices")), tile_size=3
    )
    assert_matches_sql(pairs_df, snapshot, CORRELATIONS_SQL)


@concurrent_test("sample", "awkward")
def test_currency_blocs(spark, snapshot):
    codes = [
        code
        for (code,) in select(
            snapshot, "SELECT DISTINCT currency FROM usable WHERE currency IS NOT NULL"
        )
    ]
    pairs = collect_rows(run_sql(snapshot, CORRELATIONS_SQL))
    blocs = connected_components(
        codes,
        [(a, b) for a, b, weeks, corr in pairs if weeks >= 26 and (corr or 0) >= 0.95],
    )
    assert any(len(bloc) > 1 for bloc in blocs.values())
    assert_rows_equal(
        queries.currency_blocs(spark, snapshot),
        [(code, min(bloc), len(bloc)) for code, bloc in blocs.items()],
    )


@concurrent_test("sample", "awkward")
def test_currency_code_variants(spark, snapshot):
    variant_counts = defaultdict(dict)
    counts_sql = "SELECT currency, count(DISTINCT quote_id) FROM quotes WHERE currency IS NOT NULL GROUP BY 1 ORDER BY 1"
    for variant, count in select(snapshot, counts_sql):
        variant_counts[
            unicodedata.normalize("NFKC", variant).strip(" \t\n\v\f\r").upper()
        ][variant] = count
    expected = [
        (variant, code, count, max(counts, key=counts.get))
        for code, counts in variant_counts.items()
        for variant, count in counts.items()
        if len(counts) > 1
    ]
    assert_rows_equal(currency_code_variants(spark, snapshot), expected)


@concurrent_test("sample", "awkward")
def test_approx_quantiles_are_observed_prices_within_rank_error(spark, snapshot):
    prices_sql = f"SELECT currency, year(event_date), list(price ORDER BY price) FROM {USABLE_QUOTES} GROUP BY ALL"
    groups = {
        (currency, year): prices
        for currency, year, prices in select(snapshot, prices_sql)
        if year
    }
    for currency, year, count, *values in collect_rows(
        queries.approx_price_quantiles(spark, snapshot)
    ):
        prices = groups.pop((currency, year))
        assert count == len(prices)
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            min_rank = bisect.bisect_left(prices, value) + 1
            max_rank = bisect.bisect_right(prices, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= quantile * count
                <= max_rank + (0.001 * count + 1)
            )
    assert not groups


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    num_rows, row_id = 300_000, col("id")
    price = (
        when(row_id % 1000 == 0, 0.5)
        .when(row_id % 2100 == 1, 0.25)
        .otherwise(row_id * 7919 % num_rows + 1.0)
    )
    quotes_df = spark.range(num_rows, numPartitions=16).select(
        price.alias("price"),
        lit("USD").alias("currency"),
        format_string("2024-%d", row_id % 2 + 1).alias("updated_at"),
    )
    prices = sorted(price for (price,) in collect_rows(quotes_df.select("price")))

    (quantiles,) = estimates.price_quantiles(quotes_df).collect()
    for name, quantile in estimates.QUANTILES.items():
        assert (
            abs(bisect.bisect_right(prices, quantiles[name]) - quantile * num_rows)
            <= 0.001 * num_rows
        )
    overall = (
        estimates.distinct_prices(estimates.monthly_price_sketches(quotes_df))
        .filter("period = 'all'")
        .first()
    )
    assert overall.distinct_prices == pytest.approx(len(set(prices)), rel=0.05)
    (stuck_quote,) = estimates.stuck_quotes(quotes_df).collect()
    assert (stuck_quote.price, stuck_quote.total_quotes) == (0.5, num_rows)
    assert abs(stuck_quote.estimated_count - num_rows / 1000) <= 0.0005 * num_rows


@concurrent_test("sample", "awkward")
def test_distinct_price_estimates(spark, snapshot):
    periods_sql = f"SELECT *, unnest([strftime(event_date, '%Y-%m'), 'all']) AS period FROM {USABLE_QUOTES}"
    counts_sql = f"SELECT currency, period, count(*), count(DISTINCT price) FROM ({periods_sql}) WHERE event_date IS NOT NULL"
    exact_counts = {
        row[:2]: row[2:] for row in select(snapshot, f"{counts_sql} GROUP BY ALL")
    }
    for currency, period, count, estimate in collect_rows(
        queries.approx_distinct_prices(spark, snapshot)
    ):
        assert exact_counts.pop((currency, period)) == (
            count,
            pytest.approx(estimate, rel=0.05, abs=2),
        )
    assert not exact_counts


@concurrent_test("sample", "awkward")
def test_stuck_quotes(spark, snapshot):
    counts = Counter(select(snapshot, f"SELECT currency, price FROM {USABLE_QUOTES}"))
    total = counts.total()
    reported = collect_rows(queries.approx_stuck_quotes(spark, snapshot))
    assert {pair for pair, count in counts.items() if count >= 0.001 * total} <= {
        row[:2] for row in reported
    }
    for currency, price, estimate, total_quotes in reported:
        assert total_quotes == total
        assert (
            counts[currency, price]
            >= 0.0005 * total
            >= abs(estimate - counts[currency, price])
        )


@concurrent_test("sample", "awkward")
def test_stratified_sample_is_unbiased_and_deterministic(spark, snapshot):
    quotes = {
        row[0]: row
        for row in select(
            snapshot, "SELECT quote_id, currency, price, updated_at FROM quotes"
        )
    }
    strata = defaultdict(list)
    for quote_id in sorted(quotes):
        strata[quotes[quote_id][1]].append(quote_id)

    sample = collect_rows(queries.sample_quotes_by_currency(spark, snapshot))
    currency_by_id = {row[0]: row[1] for row in sample}
    assert_rows_equal(
        sample,
        [
            (*quotes[quote_id], len(strata[currency]))
            for quote_id, currency in currency_by_id.items()
        ],
    )
    assert Counter(currency_by_id.values()) == {
        currency: min(len(ids), 100) for currency, ids in strata.items()
    }
    in_lower_half = [
        strata[code].index(quote_id) < len(strata[code]) / 2
        for quote_id, code in currency_by_id.items()
        if len(strata[code]) > 100
    ]
    assert abs(sum(in_lower_half) / len(in_lower_half) - 0.5) <= 0.01 + 2 / math.sqrt(
        len(in_lower_half)
    )

    repartitioned_df = read_input(spark, snapshot, "quotes").repartition(7)
    assert_rows_equal(estimates.sample_by_currency(repartitioned_df), sample)
    assert {
        row[0]
        for row in collect_rows(estimates.sample_by_currency(repartitioned_df, seed=1))
    } != set(currency_by_id)
