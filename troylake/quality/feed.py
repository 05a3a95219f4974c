"""Quote feed monitoring: schema drift, arrival latency and currency code variants."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    trunc,
)

from troylake.functions.clock import HOUR, SECOND, to_micros, micros_between, utc_date
from troylake.functions.currency import canonical_code
from troylake.operators.documents import explode_fields
from troylake.operators.ordered import Series
from troylake.operators.relational import share_aggregation
from troylake.operators.series import with_event_time


def payload_field_drift(messages: DataFrame) -> DataFrame:
    """Report each month's top-level fields and JSON types, with the share of well-formed messages containing each."""
    month = trunc(utc_date(col("received_at")), "month").alias("received_month")
    # Every message has exactly one first row, even with no fields, so monthly totals need no second parse.
    is_first_row = coalesce("field_no", lit(0)) == 0
    field_stats = share_aggregation(
        explode_fields(messages, "payload")
        .groupBy(month, "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            count_if(is_first_row).alias("led"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    monthly_totals = field_stats.groupBy("received_month").agg(
        F.sum("led").alias("well_formed")
    )
    return (
        field_stats.filter(isnotnull("field_name"))
        .join(monthly_totals, "received_month")
        .withColumn("share", col("messages") / col("well_formed"))
        .select(
            "received_month",
            "field_name",
            "json_type",
            "messages",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def late_quote_report(quotes: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Count late, early and out-of-order quotes per currency and arrival date.

    Ties on arrival time are broken by event time, so quotes received together are in order relative to each other.
    """
    arrivals = Series(keys=("currency",), order=("received_at", "event_ts", "quote_id"))
    events = (
        with_event_time(quotes)
        .filter(isnotnull("event_ts"))
        .select(*arrivals.keys, *arrivals.order)
        .distinct()
    )
    delay = micros_between(col("event_ts"), col("received_at"))
    return (
        arrivals.running(
            events.withColumn("newest", col("event_ts")),
            forward={"newest": F.max("newest")},
        )
        .groupBy("currency", utc_date(col("received_at")).alias("received_date"))
        .agg(
            count("*").alias("quote_count"),
            count_if(delay > to_micros(late_after)).alias("late_count"),
            count_if(delay < 0).alias("early_count"),
            count_if(col("newest") > col("event_ts")).alias("out_of_order_count"),
            (F.max(delay) / to_micros(SECOND)).alias("max_delay_seconds"),
        )
    )


def currency_code_variants(quotes: DataFrame) -> DataFrame:
    """List each inconsistently spelled code's variants and the most frequent one. The UDF sees only distinct values."""
    variants = share_aggregation(
        quotes.filter(isnotnull("currency"))
        .groupBy(col("currency").alias("spelling"))
        .agg(count_distinct("quote_id").alias("quote_count"))
        .withColumn("code", canonical_code("spelling"))
    )
    most_frequent = min_by("spelling", struct(-col("quote_count"), "spelling")).alias(
        "main_spelling"
    )
    codes = (
        variants.groupBy("code")
        .agg(most_frequent, count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return variants.join(codes, "code").select(
        "spelling", "code", "quote_count", "main_spelling"
    )
