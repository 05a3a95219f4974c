"""Streaming monitors for feed health, feed sessions and price anomalies. Each job returns its output table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    octet_length,
    sequence,
)

from troylake.functions.clock import HOUR, MINUTE, floor_time, shift_time, utc_date
from troylake.functions.prices import exceeds_tolerance
from troylake.operators.cleaning import normalize_quotes, rejection_reason
from troylake.operators.documents import decode_quotes
from troylake.operators.relational import join_null_safe
from troylake.operators.series import (
    TICK_COLUMNS,
    daily_window,
    daily_prices,
    filter_timestamped_quotes,
)
from troylake.session import spool
from troylake.sources.table import Table
from troylake.streaming.runs import StreamRun
from troylake.streaming.upkeep import daily_table, first_seen, monthly_table


def monitor_feed_health(messages: DataFrame, path: str, run: StreamRun) -> Table:
    """Aggregate hourly payload bytes and counts of total, malformed, invalid and valid messages."""
    is_malformed = col("malformed")
    is_valid = rejection_reason().isNull()
    hourly_metrics = (
        normalize_quotes(decode_quotes(messages, "payload"))
        .groupBy(floor_time(col("received_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
            count_if(is_malformed).alias("malformed"),
            count_if(~is_malformed & ~is_valid).alias("invalid"),
            count_if(is_valid).alias("valid"),
        )
    )
    table = monthly_table(hourly_metrics, path, "hour_start")
    run.consume(
        hourly_metrics,
        lambda updates, _: table.upsert(updates, ["hour_start"]),
        aggregated=True,
    )
    return table


def track_feed_sessions(
    quotes: DataFrame, path: str, run: StreamRun, max_gap: timedelta = 30 * MINUTE
) -> Table:
    """Sessionize ticks per currency, splitting on gaps longer than `max_gap`. A late tick may merge two sessions.

    Ticks in the same time bucket of length `max_gap` always share a session, so they are pre-aggregated by bucket.
    Sessions are partitioned by end date. Each micro-batch prunes partitions dated before its earliest tick minus
    `max_gap`, and rewrites only the partitions for its ticks and the sessions they extend.
    """
    session_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("ticks").alias("ticks"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    ]

    def to_sessions(ticks: DataFrame) -> DataFrame:
        return ticks.select(
            "currency",
            *(col("event_ts").alias(name) for name in ("first_ts", "last_ts")),
            lit(1).cast("long").alias("ticks"),
            *(col("price").alias(name) for name in ("low_price", "high_price")),
        )

    def merge_sessions(stored_sessions: DataFrame, buckets: DataFrame) -> DataFrame:
        window = Window.partitionBy("currency").orderBy("first_ts")
        timeout_ts = shift_time(
            F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            max_gap,
        )
        return (
            stored_sessions.unionByName(buckets)
            .withColumn("after_silence", col("first_ts") > timeout_ts)
            .withColumn("session", count_if("after_silence").over(window))
            .groupBy("currency", "session")
            .agg(*session_aggs)
        )

    ticks = filter_timestamped_quotes(quotes).select(*TICK_COLUMNS)
    table = daily_table(to_sessions(ticks), path, "last_ts")
    begin = shift_time(col("first_ts"), -max_gap)
    end = shift_time(col("last_ts"), max_gap)

    def find_adjacent_sessions(buckets: DataFrame) -> DataFrame:
        bounds = buckets.select("currency", begin.alias("begin"), end.alias("end"))
        bounds = bounds.withColumn(
            "day", explode(sequence(utc_date(col("begin")), utc_date(col("end"))))
        )
        bounds = bounds.groupBy("currency", "day").agg(
            F.min("begin").alias("begin"), F.max("end").alias("end")
        )
        start_date = buckets.agg(utc_date(F.min(begin)).cast("string")).first()[0]
        stored_sessions = table.read_from(start_date) if start_date else buckets
        session_days = explode(
            sequence(utc_date(col("first_ts")), utc_date(col("last_ts")))
        )
        candidates = join_null_safe(
            stored_sessions.withColumn("day", session_days), bounds, ["currency", "day"]
        )
        return candidates.filter("first_ts <= end AND last_ts >= begin").select(
            *buckets.columns
        )

    def merge_batch(batch: DataFrame, revision: str) -> None:
        with first_seen(batch, table.side_folder("ticks"), revision) as new_ticks:
            buckets = to_sessions(new_ticks).groupBy(
                "currency", floor_time(col("first_ts"), max_gap).alias("slot")
            )
            table.merge(
                buckets.agg(*session_aggs),
                merge_sessions,
                revision,
                neighbours=find_adjacent_sessions,
            )

    run.consume(ticks, merge_batch)
    return table


def raise_price_alerts(
    quotes: DataFrame,
    silver: DataFrame,
    path: str,
    run: StreamRun,
    tolerance: float = 0.05,
    max_age_days: int = 7,
) -> Table:
    """Record one alert per tick that deviates by more than `tolerance` from its currency's latest prior daily mean.

    Silver is aggregated to one row per currency and day when the run starts and is not re-read for each micro-batch.
    """
    daily_means = spool(_latest_daily_means(silver, max_age_days), "daily-means")
    alerts = (
        filter_timestamped_quotes(quotes)
        .withColumn("tick_date", utc_date(col("event_ts")))
        .join(daily_means, ["currency", "tick_date"])
        .select(*TICK_COLUMNS, "reference_date", "reference_price")
        .withColumn("price_ratio", col("price") / col("reference_price"))
        .filter(exceeds_tolerance(col("price_ratio"), tolerance))
    )
    table = monthly_table(alerts, path, "event_ts")
    run.consume(
        alerts, lambda batch, _: table.insert_missing(batch.distinct(), TICK_COLUMNS)
    )
    return table


def _latest_daily_means(silver: DataFrame, max_age_days: int) -> DataFrame:
    """Return the latest prior daily mean, at most `max_age_days` old, for each currency and `tick_date`."""
    validity_days = least(
        datediff(lead("event_date").over(daily_window()), "event_date"),
        lit(max_age_days),
    )
    return (
        daily_prices(silver.filter(isnotnull("currency")))
        .withColumn("days_in_force", validity_days)
        .withColumn("age", explode(sequence(lit(1), "days_in_force")))
        .select(
            "currency",
            date_add("event_date", "age").alias("tick_date"),
            col("event_date").alias("reference_date"),
            col("avg_price").alias("reference_price"),
        )
    )
