"""The two base price series for analytics: ticks from live quotes and daily prices from silver.

Deriving them dominates the cost, so a job that runs several analytics can materialize them once and reuse them.
Currencies are matched exactly, with null as a separate group. Prices in different currencies are never mixed.
"""

from __future__ import annotations

import operator
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, log

from troylake.functions.currency import is_currency_code
from troylake.functions.prices import is_usable_price
from troylake.functions.text import parse_instant
from troylake.operators.ordered import Series
from troylake.operators.relational import evaluate_once

TICK_COLUMNS = ("currency", "event_ts", "price")
TICK_SERIES = Series(keys=("currency",), order=("event_ts", "price"))


def with_event_time(quotes_df: DataFrame) -> DataFrame:
    """Add `event_ts`, the timestamp parsed from `updated_at`, or null if it cannot be parsed."""
    return evaluate_once(quotes_df, event_ts=parse_instant(col("updated_at")))


def filter_timestamped_quotes(quotes_df: DataFrame) -> DataFrame:
    """Keep quotes with an event time and a usable price, without deduplicating. Supports streaming input."""
    return with_event_time(quotes_df.filter(is_usable_price(col("price")))).filter(
        col("event_ts").isNotNull()
    )


def distinct_ticks(quotes_df: DataFrame) -> DataFrame:
    """Convert quotes to ticks, deduplicated by currency, event time and price."""
    return filter_timestamped_quotes(quotes_df).select(*TICK_COLUMNS).distinct()


def effective_prices(ticks_df: DataFrame) -> DataFrame:
    """Return one tick per currency and event time, keeping the highest price since it sorts last."""
    return ticks_df.groupBy("currency", "event_ts").agg(F.max("price").alias("price"))


def filter_usable_prices(silver_df: DataFrame) -> DataFrame:
    """Keep silver rows with a finite, positive price, without deduplicating."""
    return silver_df.filter(is_usable_price(col("gold_price")))


def filter_date_range(
    silver_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter by optional, inclusive `start` and `end` dates, pruning year partitions of the silver table."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound:
            silver_df = silver_df.filter(compare(col("event_date"), bound))
            if "year" in silver_df.columns:
                silver_df = silver_df.filter(compare(col("year"), bound.year))
    return silver_df


def daily_prices(silver_df: DataFrame) -> DataFrame:
    """Aggregate usable prices by currency and date into `avg_price`, `low_price`, `high_price` and `observations`.

    Each currency has at most one row per day regardless of input size, so `daily_window` partitions stay small.
    """
    return (
        filter_usable_prices(silver_df)
        .groupBy("currency", "event_date")
        .agg(
            avg("gold_price").alias("avg_price"),
            F.min("gold_price").alias("low_price"),
            F.max("gold_price").alias("high_price"),
            count("*").alias("observations"),
        )
    )


def daily_window() -> WindowSpec:
    """Return a window partitioned by currency and ordered by date. Use only on `daily_prices` output."""
    return Window.partitionBy("currency").orderBy("event_date")


def filter_valid_currency_codes(daily_df: DataFrame) -> DataFrame:
    """Keep rows with a valid currency code. The check runs once per daily row and is not pushed down to silver."""
    return (
        evaluate_once(daily_df, is_coded=is_currency_code(col("currency")))
        .filter("is_coded")
        .drop("is_coded")
    )


def daily_returns(daily_df: DataFrame) -> DataFrame:
    """Return daily averages with `previous_date`, `previous_price` and `log_return` (null on the first day)."""
    previous_price = lag("avg_price").over(daily_window())
    return daily_df.select(
        "currency",
        "event_date",
        "avg_price",
        lag("event_date").over(daily_window()).alias("previous_date"),
        previous_price.alias("previous_price"),
        log(col("avg_price") / previous_price).alias("log_return"),
    )
