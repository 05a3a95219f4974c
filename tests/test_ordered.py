"""Test that block-wise operations on ordered series match plain window functions and split skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    nullif,
    percentile,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tests.brute_force import connected_components
from tests.support import assert_rows_equal, create_df
from troylake.analytics.intraday import trailing_range
from troylake.analytics.rates import implied_exchange_rates
from troylake.operators.components import component_roots
from troylake.operators.ordered import BLOCK_ROWS_SETTING, Series
from troylake.operators.quantiles import exact_quantiles

SERIES = Series(keys=("key",), order=("position", "value"))


def reference_window():
    return Window.partitionBy("key").orderBy("position", "value")


@pytest.fixture(
    params=[1, 7, 10**9], ids=["a cut at every row", "small blocks", "no cuts"]
)
def rows(spark, request):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, str(request.param))
    rng = random.Random(0)
    records = {
        (
            rng.choice(["hot"] * 5 + ["", None]),
            rng.randrange(60),
            rng.randrange(-20, 20),
        )
        for _ in range(400)
    }
    return create_df(
        session, "key string, position long, value long", [*records, ("alone", 0, 0)]
    )


def test_with_previous_matches_lag(rows):
    expected_df = rows.withColumn(
        "previous", lag(struct("position", "value")).over(reference_window())
    )
    assert_rows_equal(SERIES.with_previous(rows), expected_df)


def test_running_aggregates_in_both_directions(rows):
    input_df = rows.withColumns({"total": col("value"), "ahead": col("value")})
    expected_df = rows.withColumns(
        {
            "total": F.sum("value").over(reference_window()),
            "ahead": F.max("value").over(
                reference_window().rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    assert_rows_equal(
        SERIES.running(
            input_df,
            forward={"total": F.sum("total")},
            backward={"ahead": F.max("ahead")},
        ),
        expected_df,
    )


def test_derived_running_aggregates_include_ties_from_later_blocks(rows):
    value = col("value")
    is_odd = col("value") % 2 != 0
    actual_df = SERIES.running(
        rows,
        forward={"total": F.sum("total")},
        backward={"ahead": F.sum("ahead")},
        derived={"total": when(~is_odd, value), "ahead": value},
        ties=("position",),
        backward_only=is_odd,
    )
    expected_df = rows.withColumns(
        {
            "total": F.sum(when(~is_odd, value)).over(
                Window.partitionBy("key").orderBy("position")
            ),
            "ahead": F.sum(value).over(
                reference_window().rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    assert_rows_equal(
        actual_df.select(*expected_df.columns), expected_df.filter(~is_odd)
    )


def test_trailing_range_handles_duplicates_and_nulls(rows):
    ticks_df = rows.union(rows.filter("value % 3 = 0")).select(
        col("key").alias("currency"),
        timestamp_seconds(nullif("position", lit(0)) * 3600).alias("event_ts"),
        nullif("value", lit(0)).cast("double").alias("price"),
    )
    window = (
        Window.partitionBy("currency")
        .orderBy(unix_seconds("event_ts"))
        .rangeBetween(-86_399, 0)
    )
    expected_df = ticks_df.select(
        "*", *(agg.over(window) for agg in (F.min("price"), F.max("price"), count("*")))
    )
    assert_rows_equal(trailing_range(ticks_df), expected_df)
    assert_rows_equal(trailing_range(ticks_df.limit(0)), [])


def test_implied_rates_handle_duplicates_and_null_currencies(rows):
    quotes_df = rows.select(
        expr("if(key = 'hot' AND position % 5 = 1, 'USD', key)").alias("currency"),
        (col("position") * 1200).alias("event_ts"),
        (col("value") + 100.0).alias("price"),
    )
    quotes, expected = quotes_df.collect(), []
    usd_ticks = [(ts, price) for currency, ts, price in quotes if currency == "USD"]
    for currency, ts, price in quotes:
        if currency not in (None, "USD"):
            usd_ts, usd_price = max(
                (tick for tick in usd_ticks if 0 <= ts - tick[0] <= 3600),
                default=(None, None),
            )
            expected.append(
                (
                    currency,
                    ts,
                    price,
                    usd_ts,
                    usd_price,
                    usd_price and price / usd_price,
                )
            )
    ticks_df = quotes_df.union(quotes_df).withColumn(
        "event_ts", timestamp_seconds("event_ts")
    )
    epoch_columns = {name: unix_seconds(name) for name in ("event_ts", "usd_ts")}
    assert_rows_equal(
        implied_exchange_rates(ticks_df).withColumns(epoch_columns), expected
    )
    assert_rows_equal(implied_exchange_rates(ticks_df.limit(0)), [])


def test_with_nearby_spans_multiple_blocks(rows):
    def collect_nearby(window):
        return collect_list("value").over(window.rowsBetween(-3, 3))

    assert_rows_equal(
        SERIES.with_nearby(rows, "nearby", 3, collect_nearby),
        rows.withColumn("nearby", collect_nearby(reference_window())),
    )


def test_exact_quantiles(rows):
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "greatest": 1.0}
    expected_df = rows.groupBy("key").agg(
        count("*"), *(percentile("position", q) for q in quantiles.values())
    )
    assert_rows_equal(exact_quantiles(rows, SERIES, quantiles), expected_df)


def test_block_assignment_is_independent_of_input_partitioning(rows):
    assert_rows_equal(
        SERIES.in_blocks(rows.repartition(7)), SERIES.in_blocks(rows.coalesce(1))
    )


def test_skewed_key_with_tied_positions_is_split_into_blocks(spark):
    row_count = 200_000
    skewed_df = spark.range(row_count).select(
        lit("hot").alias("key"), lit(0).alias("position"), col("id").alias("value")
    )
    block_sizes = [
        row["count"]
        for row in SERIES.in_blocks(skewed_df).groupBy("block").count().collect()
    ]
    assert sum(block_sizes) == row_count
    assert max(block_sizes) < row_count / 20


def test_connected_components_of_long_chains_and_hubs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(300, 500), 200)
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled, shuffled[1:]),
        *((600, leaf) for leaf in range(500, 600)),
    ]
    edges += [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)
    ] + [(1000, 1000), (1, 0)]
    components = connected_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        component_roots(create_df(spark, "a int, b int", edges)), expected
    )
