"""Technical indicators over `series.daily_prices`. One row per currency and day keeps window partitions bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    dayofyear,
    exp,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sequence,
    stddev_samp,
    struct,
    unix_date,
    when,
    year,
)

from troylake.functions.prices import TOLERANCE
from troylake.operators.series import daily_window, daily_returns
from troylake.schemas import DOUBLE, columns

TRADING_DAYS_PER_YEAR = 252


def _daily_means(daily: DataFrame) -> DataFrame:
    return daily.select("currency", "event_date", "avg_price")


def filled_daily_prices(daily: DataFrame) -> DataFrame:
    """Return forward-filled and linearly interpolated prices for every calendar day in each currency's date range."""
    price = col("avg_price")
    gap_days = coalesce(
        datediff(lead("event_date").over(daily_window()), "event_date"), lit(1)
    )
    next_price = coalesce(lead(price).over(daily_window()), price)
    return (
        daily.withColumns({"gap": gap_days, "following": next_price})
        .withColumn("days_stale", explode(sequence(lit(0), col("gap") - 1)))
        .select(
            "currency",
            date_add("event_date", "days_stale").alias("price_date"),
            price.alias("carried_price"),
            (price + (col("following") - price) * col("days_stale") / col("gap")).alias(
                "interpolated_price"
            ),
            "days_stale",
        )
    )


def moving_averages(daily: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Compute simple moving averages over the last `fast` and `slow` observed days, and flag their crossovers."""

    def moving_average(days: int) -> Column:
        mean = avg("avg_price").over(
            daily_window().rowsBetween(1 - days, Window.currentRow)
        )
        return when(row_number().over(daily_window()) >= days, mean)

    is_above = col(f"ma_{fast}") > col(f"ma_{slow}") * (1 + TOLERANCE)
    crossover = when(
        is_above != lag(is_above).over(daily_window()),
        when(is_above, "up").otherwise("down"),
    )
    ma_cols = {f"ma_{days}": moving_average(days) for days in (fast, slow)}
    return _daily_means(daily).withColumns(ma_cols).withColumn("crossing", crossover)


def exponential_moving_averages(
    daily: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute EMAs over each currency's full history in pandas, since window functions cannot express the recursion."""

    def add_ema_columns(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("event_date")
        return pdf.assign(
            **{
                f"ema_{span}": pdf["avg_price"].ewm(span=span, adjust=False).mean()
                for span in spans
            }
        )

    avg_prices = _daily_means(daily)
    schema = columns(avg_prices.schema, **{f"ema_{span}": DOUBLE for span in spans})
    return avg_prices.groupBy("currency").applyInPandas(add_ema_columns, schema)


def rolling_volatility(daily: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the annualized standard deviation of the last `window_size` daily log returns."""
    stddev = stddev_samp("log_return").over(
        daily_window().rowsBetween(1 - window_size, Window.currentRow)
    )
    volatility = col("deviation") * math.sqrt(TRADING_DAYS_PER_YEAR)
    return (
        daily_returns(daily)
        .where(isnotnull("previous_date"))
        .withColumns(
            {
                "window_start": lag("event_date", window_size - 1).over(daily_window()),
                "deviation": stddev,
            }
        )
        .where(isnotnull("window_start"))
        .select(
            "currency",
            "event_date",
            "window_start",
            when(volatility < TOLERANCE, 0.0).otherwise(volatility).alias("volatility"),
        )
    )


def _with_previous_peak(daily: DataFrame) -> DataFrame:
    """Add `peak_price`, the highest price over all preceding days, and `peak_date`, the first day it was reached."""
    tiebreaker = (-unix_date("event_date")).alias("earliness")
    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    peaks = daily.withColumn(
        "peak", F.max(struct("high_price", tiebreaker)).over(preceding_window)
    )
    peak_date = date_from_unix_date(-col("peak.earliness"))
    return peaks.withColumns(
        {"peak_price": col("peak.high_price"), "peak_date": peak_date}
    )


def record_highs(daily: DataFrame) -> DataFrame:
    """Return the days that set a new all-time high, excluding ties with the previous record."""
    return (
        _with_previous_peak(daily)
        .where(isnull("peak_price") | (col("high_price") > col("peak_price")))
        .select(
            "currency",
            "event_date",
            "high_price",
            col("peak_price").alias("previous_record"),
            datediff("event_date", "peak_date").alias("days_since_record"),
        )
    )


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Return the maximum drawdown from a daily high to a later day's low, and the first date of recovery to that high."""
    drawdown = struct(
        (col("low_price") / col("peak_price")).alias("remaining_share"),
        col("event_date").alias("trough_date"),
        col("low_price").alias("trough_price"),
        "peak_date",
        "peak_price",
    )
    is_recovered = (col("event_date") > col("worst.trough_date")) & (
        col("high_price") >= col("worst.peak_price")
    )
    drawdown_fields = (
        "peak_date",
        "peak_price",
        "trough_date",
        "trough_price",
        "remaining_share",
    )
    return (
        _with_previous_peak(daily)
        .where(isnotnull("peak_price"))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("currency")))
        .where("worst.remaining_share < 1")
        .groupBy(
            "currency", *(col("worst")[name].alias(name) for name in drawdown_fields)
        )
        .agg(F.min(when(is_recovered, col("event_date"))).alias("recovery_date"))
    )


def yearly_trend_fit(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a least-squares line to each year's log prices and return the fitted January 1 price and annual growth factor."""
    y = log("avg_price")
    x = dayofyear("event_date") - 1
    return (
        daily.groupBy("currency", year("event_date").alias("year"))
        .agg(
            count("*").alias("days"),
            exp(regr_intercept(y, x)).alias("start_price"),
            exp(365 * regr_slope(y, x)).alias("yearly_factor"),
            when(F.max(y) - F.min(y) > TOLERANCE, regr_r2(y, x)).alias("r_squared"),
        )
        .where(col("days") >= min_days)
    )
