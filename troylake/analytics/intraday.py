"""Intraday statistics over `series.distinct_ticks`, ordered by timestamp, then price. No task holds an entire currency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    month,
    row_number,
    sort_array,
    struct,
    when,
    year,
)

from troylake.functions.clock import (
    DAY,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
)
from troylake.functions.prices import exceeds_tolerance
from troylake.operators.ordered import Series
from troylake.operators.quantiles import exact_quantiles, sorted_median
from troylake.operators.relational import evaluate_once
from troylake.operators.series import TICK_COLUMNS, TICK_SERIES, effective_prices


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Compute OHLC candles per currency and UTC day, with the earliest timestamps of the high and the low."""
    sort_key = struct("event_ts", "price")
    return ticks.groupBy("currency", utc_date(col("event_ts")).alias("tick_date")).agg(
        F.min(sort_key)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sort_key)["price"].alias("close_price"),
        F.min(struct(-col("price"), "event_ts"))["event_ts"].alias("high_at"),
        F.min(struct("price", "event_ts"))["event_ts"].alias("low_at"),
        count("*").alias("ticks"),
    )


def time_weighted_daily_price(ticks: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), carrying the last price forward past midnight."""
    event_ts = col("event_ts")
    day_start = floor_time(event_ts, DAY)
    # Each tick closes the previous price's interval, and the day's last price stays in effect until midnight.
    previous_duration = when(
        isnotnull("previous"),
        micros_between(greatest("previous.event_ts", day_start), event_ts),
    )
    last_duration = F.min(micros_between(event_ts, shift_time(day_start, DAY)))
    total_duration = coalesce(F.sum(previous_duration), lit(0)) + last_duration
    weighted_sum = coalesce(
        F.sum(previous_duration * col("previous.price")), lit(0.0)
    ) + last_duration * max_by("price", event_ts)
    return (
        TICK_SERIES.with_previous(effective_prices(ticks))
        .groupBy("currency", utc_date(event_ts).alias("tick_date"))
        .agg(
            (total_duration / to_micros(SECOND)).alias("covered_seconds"),
            (weighted_sum / total_duration).alias("weighted_price"),
        )
    )


def largest_tick_moves(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each currency's `top_n` largest tick-to-tick moves in either direction, breaking ties by earliest timestamp.

    Spark applies the rank limit within each task before the shuffle, so no task receives all rows of a skewed currency.
    """
    prices = col("price"), col("previous_price")
    rank_window = Window.partitionBy("currency").orderBy(
        desc("move_factor"), "event_ts", "price"
    )
    return (
        TICK_SERIES.with_previous(ticks)
        .withColumns(
            {
                "previous_ts": col("previous.event_ts"),
                "previous_price": col("previous.price"),
            }
        )
        .filter("price != previous_price")
        .withColumn("move_factor", greatest(*prices) / least(*prices))
        .withColumn("move_rank", row_number().over(rank_window))
        .filter(col("move_rank") <= top_n)
        .select(
            "currency",
            "move_rank",
            "event_ts",
            "price",
            "previous_ts",
            "previous_price",
            "move_factor",
        )
    )


def with_local_median(df: DataFrame, series: Series, radius: int) -> DataFrame:
    """Add `median_price`, the centred rolling median of `price` with `radius` rows per side. Prices must be positive."""
    sentinel = 0.0

    def collect_window_prices(window: WindowSpec) -> Column:
        lags = [
            lag("price", offset, sentinel).over(window)
            for offset in range(1, radius + 1)
        ]
        leads = [
            lead("price", offset, sentinel).over(window)
            for offset in range(1, radius + 1)
        ]
        return array("price", *lags, *leads)

    windowed = series.with_nearby(df, "nearby", radius, collect_window_prices)
    ranked = evaluate_once(
        windowed, ranked=sort_array(array_remove("nearby", sentinel))
    )
    return ranked.select(
        *df.columns, sorted_median(col("ranked")).alias("median_price")
    )


def price_spikes(
    ticks: DataFrame, radius: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Return outlier ticks whose relative deviation from the centred rolling median exceeds `tolerance`."""
    return (
        with_local_median(ticks, TICK_SERIES, radius)
        .withColumn("price_ratio", col("price") / col("median_price"))
        .filter(exceeds_tolerance(col("price_ratio"), tolerance))
    )


def price_validity_periods(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per currency, with `valid_from` and `valid_to` for each price.

    Periods are first merged within each block. Only a block's first and last periods can cross a block boundary, so
    only those are merged again per currency.
    """
    initial_periods = TICK_SERIES.in_blocks(effective_prices(ticks)).select(
        "currency",
        "block",
        col("event_ts").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        col("event_ts").alias("last_seen"),
        "price",
        lit(1).alias("instants"),
    )
    block_periods = _merge_periods(initial_periods, "currency", "block")
    is_boundary = col("is_first") | isnull("valid_to")
    periods = block_periods.filter(~is_boundary).unionByName(
        _merge_periods(block_periods.filter(is_boundary), "currency")
    )
    return periods.drop("block", "is_first")


def _merge_periods(periods: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each open period with the next in its partition if the price matches, or else close it where the next starts.

    Only the last row of each run is kept. The run's start comes from the previous retained row, so one sort is enough.
    """
    window = Window.partitionBy(*partition_cols).orderBy("last_seen")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    helper_cols = {
        "goes_on": isnull("valid_to")
        & lead("price").over(window).eqNullSafe(col("price")),
        "first_from": F.min("valid_from").over(running_window),
        "next_from": lead("valid_from").over(window),
        "counted": F.sum("instants").over(running_window),
    }
    run_start = lag("next_from").over(window)
    merged_cols = {
        "valid_from": coalesce(run_start, "first_from"),
        "valid_to": coalesce("valid_to", "next_from"),
        "instants": col("counted") - lag("counted", 1, 0).over(window),
        "is_first": run_start.isNull(),
    }
    return (
        periods.withColumns(helper_cols)
        .filter(~col("goes_on"))
        .withColumns(merged_cols)
        .drop(*helper_cols)
    )


def trailing_range(ticks: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Add the currency's `low`, `high` and count of `ticks` over the `lookback` window ending at each tick.

    A sliding window would rescan the full frame for every tick. Instead, time is split into buckets of length
    `lookback`, so each frame is a prefix of the tick's bucket plus a suffix of the previous one. Each tick is
    duplicated `lookback` later (feeding the `echo_*` columns), which makes both parts running aggregates within one
    bucket: forward over the original ticks and backward over the shifted copies.
    """
    agg_funcs = {"low": F.min, "high": F.max, "ticks": F.sum}
    agg_inputs = {"low": col("price"), "high": col("price"), "ticks": lit(1)}
    is_original = col("is_own")
    sort_ts = when(is_original, col("event_ts")).otherwise(
        shift_time(col("event_ts"), lookback)
    )
    bucketed = ticks.withColumn("is_own", explode(array(lit(True), lit(False)))).select(
        "currency",
        floor_time(sort_ts, lookback).alias("lap"),
        sort_ts.alias("event_ts"),
        is_original,
        "price",
    )
    # Shifted copies sort before originals at the same timestamp, which excludes ticks exactly `lookback` old.
    aggregated = Series(
        keys=("currency", "lap"), order=("event_ts", "is_own", "price")
    ).running(
        bucketed,
        forward={name: agg_func(name) for name, agg_func in agg_funcs.items()},
        backward={
            f"echo_{name}": agg_func(f"echo_{name}")
            for name, agg_func in agg_funcs.items()
        },
        derived={
            **{name: when(is_original, value) for name, value in agg_inputs.items()},
            **{
                f"echo_{name}": when(~is_original, value)
                for name, value in agg_inputs.items()
            },
        },
        ties=("event_ts",),
        backward_only=~is_original,
    )
    return aggregated.select(
        *TICK_COLUMNS,
        least("low", "echo_low").alias("low"),
        greatest("high", "echo_high").alias("high"),
        (col("ticks") + coalesce("echo_ticks", lit(0))).alias("ticks"),
    )


def monthly_price_quartiles(ticks: DataFrame) -> DataFrame:
    """Compute exact tick price quartiles per currency and UTC month."""
    tick_date = utc_date(col("event_ts"))
    dated_ticks = ticks.withColumns(
        {"year": year(tick_date), "month": month(tick_date)}
    )
    by_price = Series(keys=("currency", "year", "month"), order=("price", "event_ts"))
    quartiles = exact_quantiles(
        dated_ticks, by_price, {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
    )
    return quartiles.withColumnRenamed("size", "ticks")
