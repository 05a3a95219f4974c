"""Dashboard metrics, mostly computed from `series.daily_prices`.

All metrics are per currency. Averages are weighted by each day's observation count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    date_sub,
    grouping,
    isnotnull,
    lag,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from troylake.functions.currency import currency_symbol
from troylake.functions.prices import percent_change, price_change, weighted_mean
from troylake.operators.cleaning import add_calendar
from troylake.operators.series import (
    filter_date_range,
    daily_window,
    daily_prices,
    daily_returns,
    filter_usable_prices,
)
from troylake.schemas import HISTORY_INGESTION, LIVE_INGESTION, MAIN_CURRENCIES


def _summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll price summaries up to a coarser grain."""
    return [
        weighted_mean("avg_price", "observations").alias("avg_price"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("observations").alias("observations"),
    ]


def _aggregate_by_period(daily: DataFrame, *period_cols: str) -> DataFrame:
    return (
        add_calendar(daily)
        .groupBy("currency", *period_cols)
        .agg(*_summary_aggregates())
    )


def current_price(observations: DataFrame) -> DataFrame:
    """Return the latest observation per currency, ordered by date, then `event_ts` if present, then price."""
    order_cols = [
        name for name in ("event_date", "event_ts") if name in observations.columns
    ]
    return (
        filter_usable_prices(observations)
        .filter(isnotnull("event_date"))
        .groupBy("currency")
        .agg(
            F.max(struct(*order_cols, col("gold_price").alias("price"))).alias("latest")
        )
        .select("currency", "latest.*")
    )


def price_trend(
    silver: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily prices from `start` to `end`, inclusive."""
    return daily_prices(filter_date_range(silver, start, end))


def daily_movement(daily: DataFrame) -> DataFrame:
    """Compute the change in mean price from the previous observed day, regardless of any gap between them."""
    prices = col("avg_price"), col("previous_price")
    return daily_returns(daily).select(
        "currency",
        "event_date",
        "avg_price",
        "previous_date",
        price_change(*prices).alias("price_change"),
        percent_change(*prices).alias("pct_change"),
    )


def monthly_average(daily: DataFrame) -> DataFrame:
    """Return the mean price and observation count per calendar month."""
    return _aggregate_by_period(daily, "year", "month").drop("low_price", "high_price")


def monthly_average_by_ingestion(silver: DataFrame) -> DataFrame:
    """Return the monthly mean price with observation counts by ingestion type (live stream or history files)."""
    counts = [
        count_if(col("ingestion_type") == ingestion_type).alias(
            f"{ingestion_type}_observations"
        )
        for ingestion_type in (LIVE_INGESTION, HISTORY_INGESTION)
    ]
    by_month = add_calendar(filter_usable_prices(silver)).groupBy(
        "currency", "year", "month"
    )
    return by_month.agg(avg("gold_price").alias("avg_price"), *counts)


def quarterly_analysis(daily: DataFrame) -> DataFrame:
    """Summarize prices per calendar quarter, with the percent change from the previous observed quarter."""
    previous_price = lag("avg_price").over(
        Window.partitionBy("currency").orderBy("year", "quarter")
    )
    return (
        _aggregate_by_period(daily, "year", "quarter")
        .withColumn("previous", previous_price)
        .withColumn("pct_change", percent_change(col("avg_price"), col("previous")))
        .drop("previous")
    )


def currency_analysis(daily: DataFrame) -> DataFrame:
    """Return each currency's symbol, price summary and date range."""
    date_bounds = F.min("event_date").alias("first_date"), F.max("event_date").alias(
        "last_date"
    )
    summary = daily.groupBy("currency").agg(*_summary_aggregates(), *date_bounds)
    symbol = currency_symbol(col("currency")).alias("symbol")
    return summary.select(
        "currency",
        symbol,
        "observations",
        "avg_price",
        "low_price",
        "high_price",
        "first_date",
        "last_date",
    )


def kpi_cards(daily: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs. Silver has no quote timestamp, so the current price is the latest day's high."""
    lagged = daily.withColumn("previous_price", lag("avg_price").over(daily_window()))
    latest = F.max(
        struct("event_date", "high_price", "avg_price", "previous_price")
    ).alias("latest")
    avg_prices = col("latest.avg_price"), col("latest.previous_price")
    return (
        lagged.groupBy("currency")
        .agg(latest, *_summary_aggregates())
        .select(
            "currency",
            col("latest.event_date").alias("latest_date"),
            col("latest.high_price").alias("current_price"),
            price_change(*avg_prices).alias("daily_change"),
            percent_change(*avg_prices).alias("daily_pct_change"),
            "high_price",
            "low_price",
            "avg_price",
            "observations",
        )
    )


def calendar_drilldown(daily: DataFrame) -> DataFrame:
    """Summarize prices at all-time, year, quarter and month grain. Rows are pre-aggregated by month before the rollup."""
    levels = ["currency", "year", "quarter", "month"]
    grain = coalesce(
        *(when(grouping(name) == 0, name) for name in ("month", "quarter", "year")),
        lit("all"),
    )
    return (
        _aggregate_by_period(daily, *levels[1:])
        .groupingSets([levels[:depth] for depth in range(1, len(levels) + 1)], *levels)
        .agg(grain.alias("grain"), *_summary_aggregates())
        .select(
            "currency",
            "grain",
            *levels[1:],
            "avg_price",
            "low_price",
            "high_price",
            "observations",
        )
    )


def monthly_currency_matrix(
    daily: DataFrame, currencies: Sequence[str] = MAIN_CURRENCIES
) -> DataFrame:
    """Pivot monthly mean prices to one column per currency, matching the layout of the history exports."""
    currency = col("currency")
    pivot_cols = [
        F.max(when(currency == code, col("avg_price"))).alias(code.lower())
        for code in currencies
    ]
    return (
        monthly_average(daily.filter(currency.isin(*currencies)))
        .groupBy("year", "month")
        .agg(*pivot_cols)
    )


def year_over_year(daily: DataFrame) -> DataFrame:
    """Compare each month's mean price with the same month of the prior year, and add the year-to-date mean."""
    prior_year_window = (
        Window.partitionBy("currency")
        .orderBy(col("year") * 12 + col("month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("currency", "year").orderBy("month")
    prior_year_price = F.max("avg_price").over(prior_year_window)
    ytd_total = F.sum(col("avg_price") * col("observations")).over(ytd_window)
    return monthly_average(daily).select(
        "currency",
        "year",
        "month",
        "avg_price",
        prior_year_price.alias("prior_year_price"),
        (col("avg_price") / prior_year_price).alias("yoy_ratio"),
        (ytd_total / F.sum("observations").over(ytd_window)).alias("ytd_avg_price"),
    )


def period_returns(daily: DataFrame) -> DataFrame:
    """Compute trailing week, month, quarter, year and year-to-date percent changes as of each currency's latest date.

    The base price is the last daily mean on or before the period start. The change is null if there is no such price.
    """
    latest_date = col("latest_date")
    period_starts = {
        "week": date_sub(latest_date, 7),
        "month": add_months(latest_date, -1),
        "quarter": add_months(latest_date, -3),
        "year": add_months(latest_date, -12),
        "ytd": date_sub(trunc(latest_date, "year"), 1),
    }

    def price_as_of(as_of_date: Column) -> Column:
        return max_by(
            "avg_price", when(col("event_date") <= as_of_date, col("event_date"))
        )

    pct_changes = [
        percent_change(price_as_of(latest_date), price_as_of(start_date)).alias(
            f"{period}_pct_change"
        )
        for period, start_date in period_starts.items()
    ]
    return (
        daily.withColumn(
            "latest_date", F.max("event_date").over(Window.partitionBy("currency"))
        )
        .groupBy("currency", "latest_date")
        .agg(price_as_of(latest_date).alias("latest_price"), *pct_changes)
    )
