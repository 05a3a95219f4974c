"""Exchange rates implied by the gold price per ounce in two currencies, in units per USD."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    max_by,
    when,
)

from troylake.functions.clock import DAY, HOUR, floor_time, shift_time
from troylake.operators.ordered import Series
from troylake.operators.relational import share_aggregation
from troylake.operators.series import TICK_COLUMNS
from troylake.schemas import BASE_CURRENCY


def join_base_price(prices_df: DataFrame, period_col: str, price_col: str) -> DataFrame:
    """Join non-USD prices to the period's `usd_price` and derive the rate. Expects one row per currency and period."""
    is_base = col("currency") == BASE_CURRENCY
    usd_df = prices_df.filter(is_base).select(
        period_col, col(price_col).alias("usd_price")
    )
    rate = (col(price_col) / col("usd_price")).alias("exchange_rate")
    return (
        prices_df.filter(~is_base)
        .join(usd_df, period_col)
        .select("currency", period_col, price_col, "usd_price", rate)
    )


def daily_exchange_rates(daily_df: DataFrame) -> DataFrame:
    """Derive exchange rates from daily mean prices, for days with data in both the currency and USD."""
    return join_base_price(share_aggregation(daily_df), "event_date", "avg_price")


def implied_exchange_rates(ticks_df: DataFrame, max_age: timedelta = HOUR) -> DataFrame:
    """Derive each non-USD tick's exchange rate from the latest USD tick at or before it, within `max_age`.

    This as-of join avoids pairwise comparisons by merging both sides into one series per day and forward-filling
    the latest USD tick. USD ticks shortly before midnight are replicated into the next day's bucket.
    """
    event_ts = col("event_ts")
    is_foreign = col("currency") != BASE_CURRENCY
    bucket_size = max(DAY, max_age)
    valid_until = when(is_foreign, event_ts).otherwise(shift_time(event_ts, max_age))
    usd_columns = {
        "usd_ts": when(~is_foreign, event_ts),
        "usd_price": when(~is_foreign, col("price")),
    }
    # Group by non-USD prices but aggregate USD prices with max, so that no shuffled row carries both.
    merged_df = (
        ticks_df.filter(isnotnull("currency"))
        .groupBy(
            "currency",
            "event_ts",
            when(is_foreign, col("price")).alias("foreign_price"),
        )
        .agg(F.max(usd_columns["usd_price"]).alias("usd_price"))
        .withColumn("price", coalesce("foreign_price", "usd_price"))
        .select(
            *TICK_COLUMNS,
            explode(
                array_distinct(
                    array(
                        floor_time(event_ts, bucket_size),
                        floor_time(valid_until, bucket_size),
                    )
                )
            ).alias("lap"),
            is_foreign.alias("is_foreign"),
        )
    )
    filled_df = Series(
        keys=("lap",), order=("event_ts", "is_foreign", "price", "currency")
    ).running(
        merged_df,
        forward={"usd_ts": F.max("usd_ts"), "usd_price": max_by("usd_price", "usd_ts")},
        derived=usd_columns,
    )
    is_fresh = event_ts <= shift_time(col("usd_ts"), max_age)
    return (
        filled_df.filter("is_foreign")
        .select(
            *TICK_COLUMNS,
            *(
                when(is_fresh, col(name)).alias(name)
                for name in ("usd_ts", "usd_price")
            ),
        )
        .withColumn("exchange_rate", col("price") / col("usd_price"))
    )
