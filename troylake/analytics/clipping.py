"""Outlier-resistant daily mean prices using iterative sigma clipping.

Ticks are pre-aggregated into counts per price level. Each iteration is an aggregation that passes only a price range
per day to the next, so no task has to collect a full day of ticks. Levels for converged days are pruned along the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, sqrt, when

from troylake.functions.clock import utc_date
from troylake.functions.prices import TOLERANCE, weighted_mean
from troylake.operators.relational import join_null_safe
from troylake.session import Workspace, spool

_DAY_KEYS = ("currency", "tick_date")

# Minimum ratio of price to an iteration's scale, to prevent underflow when squaring.
_MIN_SCALE_RATIO = 1e-100


def sigma_clipped_daily_price(ticks: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Return the mean price per currency and UTC day after iteratively clipping at `sigmas` standard deviations."""
    if sigmas < 1:
        raise ValueError("less than one deviation could remove all ticks of a day")
    tick_date = utc_date(col("event_ts")).alias("tick_date")
    with Workspace("clipping") as workspace:
        levels = workspace.spool(ticks.groupBy("currency", tick_date, "price").count())
        stored_count = levels.count()
        days = levels.groupBy(*_DAY_KEYS).agg(
            F.sum("count").alias("ticks"), F.min("price"), F.max("price")
        )
        days = days.toDF(*_DAY_KEYS, "ticks", "low", "high").withColumns(
            {"centre": col("low"), "rounds": lit(0)}
        )
        converged = []
        while True:
            result = workspace.spool(_clip_once(levels, days, sigmas))
            converged.append(
                result.filter("settled").select(
                    *_DAY_KEYS, "ticks", "kept_ticks", "clipped_price", "rounds"
                )
            )
            days = result.filter("NOT settled")
            active_count = days.agg(F.sum("levels")).first()[0]
            if not active_count:
                return spool(reduce(DataFrame.union, converged), "clipped-prices")
            if 4 * active_count < stored_count:
                levels, stored_count = (
                    workspace.spool(
                        join_null_safe(levels, days, _DAY_KEYS, "left_semi")
                    ),
                    active_count,
                )


def _clip_once(levels: DataFrame, days: DataFrame, sigmas: float) -> DataFrame:
    """Run one clipping iteration, narrowing each day's `low`/`high` bounds and marking it `settled` if nothing is removed.

    Prices are centred on `centre` and scaled by `high` to preserve precision and avoid overflow when squaring.
    If an outlier has left either value far from the remaining prices, the iteration only resets them and does not
    increment `rounds`.
    """
    min_price = col("lowest")
    max_price = col("highest")
    scale = col("high")
    offset = (col("price") - col("centre")) / scale
    mean = col("centre") + col("mean_offset") * scale
    stddev = (
        sqrt(greatest(col("mean_square") - col("mean_offset") ** 2, lit(0.0))) * scale
    )
    threshold = sigmas * stddev + TOLERANCE * mean
    is_precise = col("centre").between(min_price, max_price) & (
        max_price / scale > _MIN_SCALE_RATIO
    )
    has_outliers = is_precise & (
        (min_price < mean - threshold) | (max_price > mean + threshold)
    )
    updated_cols = {
        "clipped_price": mean,
        "settled": is_precise & ~has_outliers,
        "rounds": col("rounds") + has_outliers.cast("int"),
        "centre": when(is_precise, mean).otherwise(min_price),
        "low": greatest(min_price, when(is_precise, mean - threshold)),
        "high": least(max_price, when(is_precise, mean + threshold)),
    }
    return (
        join_null_safe(
            levels,
            days.select(*_DAY_KEYS, "ticks", "rounds", "centre", "low", "high"),
            _DAY_KEYS,
        )
        .filter("price BETWEEN low AND high")
        .withColumns({"offset": offset, "square": offset * offset})
        .groupBy(*_DAY_KEYS, "ticks", "rounds", "centre", "high")
        .agg(
            count("*").alias("levels"),
            F.sum("count").alias("kept_ticks"),
            weighted_mean("offset", "count").alias("mean_offset"),
            weighted_mean("square", "count").alias("mean_square"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .withColumns(updated_cols)
    )
