"""The star schema: a staging model over silver, three dimensions and the price fact table.

Only the time dimension has a broadcast hint, because it is capped at 86,400 rows, one per second of the day. The
other two grow with the data, so Spark broadcasts them while their size on disk allows it and otherwise uses a
shuffle join that splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from troylake import schemas
from troylake.functions.clock import (
    calendar_parts,
    clock_parts,
    date_key,
    second_of_day,
    time_key,
)
from troylake.functions.currency import currency_key, currency_symbol


def stage_prices(silver_df: DataFrame) -> DataFrame:
    """Select silver without its calendar columns. Despite the name `price_usd`, prices are never converted."""
    return silver_df.select(*schemas.LOADED_PRICES.names).withColumnRenamed(
        "gold_price", "price_usd"
    )


def build_dim_date(staging: DataFrame) -> DataFrame:
    """Build the date dimension with one row per date that has a price; gaps are not filled."""
    full_date = col("full_date")
    dates_df = (
        staging.select(col("event_date").alias("full_date"))
        .filter(full_date.isNotNull())
        .distinct()
    )
    return dates_df.withColumns(
        {"date_id": date_key(full_date), **calendar_parts(full_date)}
    ).select(*schemas.DIM_DATE.names)


def build_dim_time(staging: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct UTC second of day in `ingestion_timestamp`."""
    time_of_day = col("clock")
    seconds_df = staging.select(
        second_of_day(col("ingestion_timestamp")).alias("clock")
    ).distinct()
    dim_time_df = seconds_df.filter(time_of_day.isNotNull()).withColumns(
        {"time_id": time_key(time_of_day), **clock_parts(time_of_day)}
    )
    return dim_time_df.select(*schemas.DIM_TIME.names)


def build_dim_currency(staging: DataFrame) -> DataFrame:
    """Build the currency dimension with one row per exact name and a surrogate key derived only from that name."""
    name = col("currency_name")
    currencies_df = (
        staging.select(col("currency").alias("currency_name"))
        .filter(name.isNotNull())
        .distinct()
    )
    return currencies_df.select(
        currency_key(name).alias("currency_id"),
        name,
        currency_symbol(name).alias("symbol"),
    )


def lookup_date_key(staging: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the `date_id` for each row's event date."""
    return staging.join(
        dim_date.select("date_id", col("full_date").alias("event_date")),
        "event_date",
        "left",
    )


def lookup_time_key(staging: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add the `time_id` for the second of day at which each row was ingested."""
    lookup_df = dim_time.select(
        "time_id",
        (col("hour") * 3600 + col("minute") * 60 + col("second")).alias("clock"),
    )
    keyed_df = staging.withColumn("clock", second_of_day(col("ingestion_timestamp")))
    return keyed_df.join(broadcast(lookup_df), "clock", "left").drop("clock")


def lookup_currency_key(staging: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Add the `currency_id`. Rows with a null currency are kept, with a null key."""
    lookup_df = dim_currency.select(
        "currency_id", col("currency_name").alias("currency")
    )
    return staging.join(lookup_df, "currency", "left")


def build_fact(
    staging: DataFrame,
    dim_date: DataFrame,
    dim_time: DataFrame,
    dim_currency: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact per staging row, with its dimension keys and `keep` columns. The exchange rate is always 1.0."""
    keyed_df = lookup_currency_key(
        lookup_time_key(lookup_date_key(staging, dim_date), dim_time), dim_currency
    )
    rate = lit(1).cast(schemas.FACT["exchangeRate"].dataType)
    return keyed_df.withColumns(
        {"price": col("price_usd"), "exchangeRate": rate}
    ).select(*schemas.FACT.names, *keep)


def build_flat_fact(staging: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Build one fact per staging row, with a date key and denormalized currency and lineage columns."""
    return (
        lookup_date_key(staging, dim_date)
        .withColumnRenamed("price_usd", "price")
        .select(*schemas.FLAT_FACT.names)
    )


def join_star(
    fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_currency: DataFrame
) -> DataFrame:
    """Join the fact table to its dimensions. Dimension keys must be unique."""
    return (
        fact.join(dim_date, "date_id", "left")
        .join(broadcast(dim_time), "time_id", "left")
        .join(dim_currency, "currency_id", "left")
        .select(
            "full_date",
            "day",
            "month",
            "year",
            "full_time",
            "currency_name",
            "symbol",
            "price",
            "exchangeRate",
        )
    )


def as_observations(joined_df: DataFrame) -> DataFrame:
    """Map `join_star` output to silver column names so that the analytics can also run on the warehouse."""
    return joined_df.select("full_date", "price", "currency_name").toDF(
        "event_date", "gold_price", "currency"
    )
