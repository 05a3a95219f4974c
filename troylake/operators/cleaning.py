"""Build silver rows from raw quotes and historical records: normalize, validate, deduplicate and union.

An observation consists of a date, a price, a currency and two lineage columns. The load timestamp and calendar
columns are added after deduplication to keep them out of the shuffle.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from troylake.functions.clock import calendar_parts, load_timestamp
from troylake.functions.text import (
    empty_to_null,
    parse_date,
    parse_instant,
    parse_price,
)
from troylake.operators.relational import evaluate_once
from troylake.schemas import BASE_CURRENCY, LIVE_INGESTION, LIVE_SOURCE, OBSERVATION

REJECTION_REASONS = ("no_price", "not_positive", "no_date")


def tag_lineage(df: DataFrame, source: str, ingestion_type: str) -> DataFrame:
    """Add the `source` and `ingestion_type` lineage columns."""
    return df.withColumns(
        {"source": lit(source), "ingestion_type": lit(ingestion_type)}
    )


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Add the observation columns to live quotes. The date is parsed as written, ignoring any UTC offset."""
    parsed = evaluate_once(quotes, event_date=parse_date(col("updated_at"))).withColumn(
        "gold_price", col("price")
    )
    return tag_lineage(parsed, LIVE_SOURCE, LIVE_INGESTION)


def normalize_history(history: DataFrame, currency: str = BASE_CURRENCY) -> DataFrame:
    """Parse prepared history into observations, keeping the raw values as `date_text` and `price_text`."""
    raw = history.withColumnsRenamed(
        {"event_date": "date_text", "gold_price": "price_text"}
    )
    parsed = evaluate_once(
        raw,
        event_date=parse_date(raw.date_text),
        gold_price=parse_price(raw.price_text),
    )
    lineage_columns = {
        name: empty_to_null(col(name)) for name in ("source", "ingestion_type")
    }
    return parsed.withColumns({"currency": lit(currency), **lineage_columns})


def timed_observations(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Union the unvalidated observations from both inputs, with the quote timestamp as `event_ts`."""
    live = normalize_quotes(quotes).withColumn(
        "event_ts", parse_instant(col("updated_at"))
    )
    combined = live.unionByName(normalize_history(history), allowMissingColumns=True)
    return combined.select(*OBSERVATION.names, "event_ts")


def rejection_reason() -> Column:
    """Return the first data quality rule that an observation violates, or null if it passes them all.

    NaN and positive infinity compare greater than zero, so they reach silver; the reports filter them out.
    """
    price = col("gold_price")
    violations = (price.isNull(), price <= 0, col("event_date").isNull())
    return coalesce(
        *(
            when(rule, reason)
            for rule, reason in zip(violations, REJECTION_REASONS, strict=True)
        )
    )


def is_valid_observation() -> Column:
    """Return a condition that is true exactly where `rejection_reason` is null and supports predicate pushdown."""
    return (col("gold_price") > 0) & col("event_date").isNotNull()


def filter_valid_prices(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null date and a positive price."""
    return observations.filter(is_valid_observation())


def dedupe_rows(observations: DataFrame) -> DataFrame:
    """Deduplicate observations, with partial aggregation before the shuffle. Null equals null and NaN equals NaN."""
    return observations.select(*OBSERVATION.names).distinct()


def clean(observations: DataFrame) -> DataFrame:
    """Drop invalid and duplicate observations from a single input."""
    return dedupe_rows(filter_valid_prices(observations))


def clean_with_event_time(quotes: DataFrame) -> DataFrame:
    """Return the distinct valid observations from live quotes, each with its latest quote timestamp as `event_ts`."""
    return (
        filter_valid_prices(normalize_quotes(quotes))
        .groupBy(*OBSERVATION.names)
        .agg(F.max(parse_instant(col("updated_at"))).alias("event_ts"))
    )


def union_sources(*inputs: DataFrame) -> DataFrame:
    """Union all inputs by column name. Rows are not deduplicated across inputs, so no source takes precedence."""
    return reduce(DataFrame.unionByName, inputs)


def add_calendar(observations: DataFrame) -> DataFrame:
    """Add the `year`, `month` and `quarter` of `event_date`."""
    parts = calendar_parts(col("event_date"))
    return observations.withColumns(
        {name: parts[name] for name in ("year", "month", "quarter")}
    )


def add_load_timestamp(
    observations: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Convert observations to silver rows by adding a shared `ingestion_timestamp` and the calendar columns."""
    return add_calendar(
        observations.withColumn("ingestion_timestamp", load_timestamp(loaded_at))
    )


def build_silver(
    quotes: DataFrame, history: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Build silver rows from live quotes and prepared history, cleaning each input independently."""
    return add_load_timestamp(
        union_sources(
            clean(normalize_quotes(quotes)), clean(normalize_history(history))
        ),
        loaded_at,
    )
