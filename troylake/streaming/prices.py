"""Price tables updated incrementally from a quote stream. Each job returns its output table when the run ends."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from troylake.analytics.rates import join_base_price
from troylake.functions.clock import HOUR, MINUTE, floor_time, to_micros, shift_time
from troylake.functions.prices import weighted_mean
from troylake.operators.series import TICK_COLUMNS, filter_timestamped_quotes
from troylake.sources.table import Table
from troylake.streaming.runs import StreamRun
from troylake.streaming.upkeep import currency_table, daily_table, first_seen, fold_into

Transformation = Callable[[DataFrame], DataFrame]


def maintain_current_prices(quotes: DataFrame, path: str, run: StreamRun) -> Table:
    """Upsert each currency's latest tick and all-time price range. Min and max aggregates need no deduplication."""
    latest_tick = F.max(struct("event_ts", "price"))
    prices = (
        filter_timestamped_quotes(quotes)
        .groupBy("currency")
        .agg(
            latest_tick["event_ts"].alias("event_ts"),
            latest_tick["price"].alias("price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
    )
    table = currency_table(prices, path)

    def upsert_batch(updates: DataFrame, _revision: str) -> None:
        # Spark 4.1 cannot cache a batch that retains its aggregation's sort order, so repartition to clear it.
        table.upsert(updates.repartition("currency"), ["currency"])

    run.consume(prices, upsert_batch, aggregated=True)
    return table


def maintain_hourly_candles(quotes: DataFrame, path: str, run: StreamRun) -> Table:
    """Maintain hourly OHLC candles per currency, storing `open_ts` and `close_ts` so late ticks can correct them."""

    def to_candles(ticks: DataFrame) -> DataFrame:
        return ticks.select(
            "currency",
            floor_time(col("event_ts"), HOUR).alias("hour_start"),
            *(
                col("price").alias(f"{prefix}_price")
                for prefix in ("open", "high", "low", "close")
            ),
            lit(1).cast("long").alias("ticks"),
            *(col("event_ts").alias(f"{prefix}_ts") for prefix in ("open", "close")),
        )

    def merge_candles(candles: DataFrame) -> DataFrame:
        return candles.groupBy("currency", "hour_start").agg(
            F.min(struct("open_ts", "open_price"))["open_price"].alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max(struct("close_ts", "close_price"))["close_price"].alias(
                "close_price"
            ),
            F.sum("ticks").alias("ticks"),
            F.min("open_ts").alias("open_ts"),
            F.max("close_ts").alias("close_ts"),
        )

    return _summarize_ticks(quotes, path, run, to_candles, merge_candles, "hour_start")


def maintain_sliding_averages(
    quotes: DataFrame,
    path: str,
    run: StreamRun,
    length: timedelta = HOUR,
    step: timedelta = 15 * MINUTE,
) -> Table:
    """Maintain each currency's mean price over sliding windows with duration `length` and slide interval `step`."""
    window = F.window(
        "event_ts",
        f"{to_micros(length)} microseconds",
        f"{to_micros(step)} microseconds",
    )

    def to_windows(ticks: DataFrame) -> DataFrame:
        return ticks.withColumn("window", window).select(
            "currency",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            col("price").alias("avg_price"),
            lit(1).cast("long").alias("ticks"),
        )

    def merge_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy("currency", "window_start", "window_end").agg(
            weighted_mean("avg_price", "ticks").alias("avg_price"),
            F.sum("ticks").alias("ticks"),
        )

    return _summarize_ticks(
        quotes, path, run, to_windows, merge_windows, "window_start"
    )


def _summarize_ticks(
    quotes: DataFrame,
    path: str,
    run: StreamRun,
    to_partials: Transformation,
    combine: Transformation,
    time_col: str,
) -> Table:
    """Deduplicate ticks across micro-batches, convert them to partial aggregates and merge those into the table."""
    ticks = filter_timestamped_quotes(quotes).select(*TICK_COLUMNS)
    table = daily_table(to_partials(ticks), path, time_col)

    def merge_batch(batch: DataFrame, revision: str) -> None:
        with first_seen(batch, table.side_folder("ticks"), revision) as new_ticks:
            fold_into(table, to_partials(new_ticks), combine, revision)

    run.consume(ticks, merge_batch)
    return table


def maintain_closed_hours(
    quotes: DataFrame,
    path: str,
    late_path: str,
    run: StreamRun,
    grace_period: timedelta = HOUR,
) -> Table:
    """Maintain hourly means that are final `grace_period` after the hour ends, and route late quotes to `late_path`.

    Lateness is based on each quote's `received_at`, because a watermark would make it depend on processing order.
    """
    hour_start = floor_time(col("event_ts"), HOUR)
    is_late = col("received_at") >= shift_time(hour_start, HOUR + grace_period)

    def to_hourly_stats(df: DataFrame) -> DataFrame:
        return df.select(
            "currency",
            hour_start.alias("hour_start"),
            when(~is_late, col("price")).alias("avg_price"),
            (~is_late).cast("long").alias("on_time_quotes"),
            is_late.cast("long").alias("late_quotes"),
        )

    def merge_hourly_stats(hourly_stats: DataFrame) -> DataFrame:
        return hourly_stats.groupBy("currency", "hour_start").agg(
            weighted_mean("avg_price", "on_time_quotes").alias("avg_price"),
            F.sum("on_time_quotes").alias("on_time_quotes"),
            F.sum("late_quotes").alias("late_quotes"),
        )

    valid_quotes = filter_timestamped_quotes(quotes).select(
        "quote_id", "received_at", *TICK_COLUMNS
    )
    table = daily_table(to_hourly_stats(valid_quotes), path, "hour_start")
    late_quotes_table = daily_table(valid_quotes, late_path, "event_ts")

    def merge_batch(batch: DataFrame, revision: str) -> None:
        with first_seen(
            batch, table.side_folder("quotes"), revision, keys=["quote_id"]
        ) as new_quotes:
            late_quotes_table.insert_missing(new_quotes.filter(is_late), ["quote_id"])
            fold_into(table, to_hourly_stats(new_quotes), merge_hourly_stats, revision)

    run.consume(valid_quotes, merge_batch)
    return table


def maintain_minute_rates(quotes: DataFrame, path: str, run: StreamRun) -> Table:
    """Maintain the exchange rates implied by each minute's closing prices.

    Closing prices are stored in a side table, so a tick on either side of the join can match however late it arrives.
    """

    def get_latest_closes(closes: DataFrame) -> DataFrame:
        latest = closes.groupBy("currency", "minute_start").agg(
            F.max(struct("event_ts", "price")).alias("close")
        )
        return latest.select("currency", "minute_start", "close.*")

    def to_rates(closes: DataFrame) -> DataFrame:
        return join_base_price(closes, "minute_start", "price").withColumnsRenamed(
            {"price": "close_price", "usd_price": "usd_close_price"}
        )

    minute_start = floor_time(col("event_ts"), MINUTE).alias("minute_start")
    ticks = filter_timestamped_quotes(quotes.filter(isnotnull("currency"))).select(
        "currency", minute_start, "event_ts", "price"
    )
    table = daily_table(to_rates(ticks), path, "minute_start")
    closes_table = daily_table(ticks, table.side_folder("closes"), "minute_start")

    def merge_batch(batch: DataFrame, revision: str) -> None:
        affected_partitions = fold_into(
            closes_table, batch, get_latest_closes, revision
        )
        table.replace_partitions(to_rates(closes_table.read(affected_partitions)))

    run.consume(ticks, merge_batch)
    return table
