"""Silver load audits: rejected rows, late-arriving data, completeness and freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lag,
    lit,
    when,
)

from troylake.functions.clock import timestamp_literal, utc_date, weekdays_between
from troylake.operators.cleaning import (
    REJECTION_REASONS,
    normalize_history,
    normalize_quotes,
    rejection_reason,
)
from troylake.operators.series import daily_window, daily_prices, filter_usable_prices
from troylake.schemas import DOUBLE, LONG, OBSERVATION, STRING, columns
from troylake.sources.table import Table

QUARANTINE = columns(
    input_name=STRING,
    quote_id=LONG,
    currency=STRING,
    date_text=STRING,
    price_text=STRING,
    price=DOUBLE,
    reason=STRING,
)


def rejected_rows(quotes: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail silver validation, each with its original text and first failed rule."""
    live = normalize_quotes(quotes).withColumns(
        {"input_name": lit("quotes"), "date_text": col("updated_at")}
    )
    null_columns = {
        name: lit(None).cast(QUARANTINE[name].dataType)
        for name in ("quote_id", "currency")
    }
    history = normalize_history(history_df).withColumns(
        {"input_name": lit("history"), **null_columns}
    )
    return (
        live.unionByName(history, allowMissingColumns=True)
        .withColumns({"price": col("gold_price"), "reason": rejection_reason()})
        .filter(isnotnull("reason"))
        .select(*QUARANTINE.names)
    )


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table for `rejected_rows`. Like silver, it is fully overwritten, so reruns add no duplicates."""
    return Table(spark, path, QUARANTINE)


def load_reconciliation(quotes: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count the rows read, rejected per rule, dropped as duplicates and retained for each rebuild input."""
    return _reconcile_input("quotes", normalize_quotes(quotes)).union(
        _reconcile_input("history", normalize_history(history_df))
    )


def _reconcile_input(input_name: str, observations: DataFrame) -> DataFrame:
    row_count = col("count")
    reason = rejection_reason()
    count_exprs = {
        "rows_read": row_count,
        **{name: when(reason == name, row_count) for name in REJECTION_REASONS},
        "duplicates": when(reason.isNull(), row_count - 1),
        "rows_kept": when(reason.isNull(), 1),
    }
    totals = [
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in count_exprs.items()
    ]
    return (
        observations.groupBy(*OBSERVATION.names)
        .count()
        .agg(lit(input_name).alias("input_name"), *totals)
    )


def restated_daily_prices(silver: DataFrame, reported_at: datetime) -> DataFrame:
    """Return dates before `reported_at` that received late data, with their as-reported and current average prices."""
    price = col("gold_price")
    reported_price = when(
        col("ingestion_timestamp") < timestamp_literal(reported_at), price
    )
    return (
        filter_usable_prices(silver)
        .filter(col("event_date") < utc_date(timestamp_literal(reported_at)))
        .groupBy("currency", "event_date")
        .agg(
            count(reported_price).alias("observations_then"),
            avg(reported_price).alias("avg_price_then"),
            count("*").alias("observations_now"),
            avg(price).alias("avg_price_now"),
        )
        .filter("observations_now > observations_then")
    )


def missing_weekdays(silver: DataFrame) -> DataFrame:
    """Find gaps in each currency's daily series that contain at least one weekday (Monday to Friday)."""
    last_seen = lag("event_date").over(daily_window()).alias("last_seen")
    return (
        daily_prices(silver)
        .select("currency", last_seen, col("event_date").alias("next_seen"))
        .withColumn(
            "missing_weekdays", weekdays_between(col("last_seen"), col("next_seen"))
        )
        .filter("missing_weekdays > 0")
    )


def load_audit(silver: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Report load, row and late-row counts and the event date range per UTC load date and source."""
    lag_days = datediff(utc_date(col("ingestion_timestamp")), "event_date")
    return silver.groupBy(
        utc_date(col("ingestion_timestamp")).alias("load_date"), "source"
    ).agg(
        count_distinct("ingestion_timestamp").alias("loads"),
        count("*").alias("rows_loaded"),
        count_if(lag_days > late_after_days).alias("late_rows"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def source_freshness(
    silver: DataFrame, as_of: datetime, max_weekdays: int = 2
) -> DataFrame:
    """Report how many weekdays the latest usable price lagged at `as_of`, per source and currency."""
    as_of_date = utc_date(timestamp_literal(as_of))
    is_available = (col("ingestion_timestamp") <= timestamp_literal(as_of)) & (
        col("event_date") <= as_of_date
    )
    lag_weekdays = greatest(weekdays_between(col("last_date"), as_of_date), lit(0))
    return (
        filter_usable_prices(silver.filter(is_available))
        .groupBy("source", "currency")
        .agg(
            F.max("event_date").alias("last_date"),
            F.max("ingestion_timestamp").alias("last_loaded_at"),
        )
        .withColumns(
            {"weekdays_behind": lag_weekdays, "stale": lag_weekdays > max_weekdays}
        )
    )
