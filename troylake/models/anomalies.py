"""Unsupervised anomaly scoring for quotes.

The model is one histogram for each of three features. A quote's score is the sum of the surprisals (negative log tail
probabilities) of its three bins, following Goldstein and Dengel, "Histogram-based Outlier Score" (2012). A surprisal
of `s` means that one in `e ** s` quotes is at least as extreme in the same tail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asinh,
    avg,
    broadcast,
    coalesce,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    median,
    percentile_approx,
    struct,
    trunc,
    when,
)

from troylake.analytics.intraday import with_local_median
from troylake.functions.clock import SECOND, to_micros, micros_between, utc_date
from troylake.functions.prices import is_usable_price
from troylake.operators.ordered import Series
from troylake.operators.relational import join_null_safe, share_aggregation
from troylake.operators.series import with_event_time
from troylake.schemas import DOUBLE, INT, STRING, columns
from troylake.session import spool
from troylake.sources.table import Table

# Per-feature scale below which differences are negligible. Above it, bin width grows in proportion to the value.
FEATURE_UNITS = {"move": 0.001, "disagreement": 0.001, "delay_seconds": 1.0}

_MODEL_SCHEMA = columns(feature=STRING, bin=INT, surprise=DOUBLE)
_LAST_BIN = 60
_MISSING_BIN = _LAST_BIN + 1


def build_quote_features(quotes: DataFrame, radius: int = 5) -> DataFrame:
    """Return one row of features per quote. Features are null where the price, currency or timestamp is invalid.

    `move` is the log ratio of the price to the rolling median, `disagreement` is the log ratio of the price to the
    price implied by all currencies for that day, and `delay_seconds` is the arrival latency.
    """
    deduped = (
        with_event_time(quotes)
        .select("quote_id", "currency", "event_ts", "received_at", "price")
        .distinct()
    )
    # Quotes with a missing currency could be in any currency, so their prices are not comparable.
    is_complete = (
        isnotnull("event_ts")
        & is_usable_price(F.col("price"))
        & (F.col("currency") != "")
    )
    is_valid = coalesce(is_complete, lit(False))
    ticks = with_local_median(
        deduped.filter(is_valid),
        Series(keys=("currency",), order=("event_ts", "quote_id")),
        radius,
    )
    with_medians = spool(
        ticks.unionByName(deduped.filter(~is_valid), allowMissingColumns=True),
        "local-medians",
    )
    with_dates = with_medians.withColumn("tick_date", utc_date(F.col("event_ts")))
    implied_prices = spool(
        _implied_log_prices(with_dates.filter(is_valid)), "implied-prices"
    )
    return join_null_safe(
        with_dates, implied_prices, ["currency", "tick_date"], "left"
    ).select(
        *deduped.columns,
        log(F.col("price") / F.col("median_price")).alias("move"),
        when(is_valid, log("price") - F.col("implied")).alias("disagreement"),
        (
            micros_between(F.col("event_ts"), F.col("received_at")) / to_micros(SECOND)
        ).alias("delay_seconds"),
    )


def _implied_log_prices(ticks: DataFrame) -> DataFrame:
    """Estimate each currency's daily log price as its monthly median plus that day's market-wide deviation."""
    level = median("typical").over(
        Window.partitionBy("currency", trunc("tick_date", "month"))
    )
    log_prices = ticks.groupBy("currency", "tick_date").agg(
        avg(log("median_price")).alias("typical")
    )
    daily = share_aggregation(log_prices.withColumn("level", level))
    market = daily.groupBy("tick_date").agg(
        percentile_approx(F.col("typical") - F.col("level"), 0.5).alias("market")
    )
    implied = (F.col("level") + F.col("market")).alias("implied")
    return daily.join(market, "tick_date").select("currency", "tick_date", implied)


def _bin_feature(feature: str) -> Column:
    bin_index = F.round(2 * asinh(F.col(feature) / FEATURE_UNITS[feature]))
    clamped = least(greatest(bin_index, lit(-_LAST_BIN)), lit(_LAST_BIN))
    return when(isnull(feature), _MISSING_BIN).otherwise(clamped).cast("int")


def model_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `fit_anomaly_model`."""
    return Table(spark, path, _MODEL_SCHEMA)


def fit_anomaly_model(features: DataFrame) -> DataFrame:
    """Compute the surprisal (`surprise`) for each `feature` and `bin`, including empty bins."""
    binned = array(
        *(
            struct(lit(name).alias("feature"), _bin_feature(name).alias("bin"))
            for name in FEATURE_UNITS
        )
    )
    all_bins = features.sparkSession.range(
        -_LAST_BIN, _MISSING_BIN + 1, numPartitions=1
    ).select(explode(lit(list(FEATURE_UNITS))), F.col("id").cast("int"), lit(0))
    tail_window = Window.partitionBy("feature", F.col("bin") == _MISSING_BIN)
    tail_count = least(
        *(
            F.sum("quotes").over(tail_window.orderBy(order("bin")))
            for order in (asc, desc)
        )
    )
    total = F.sum("quotes").over(Window.partitionBy("feature"))
    return (
        features.select(inline(binned), lit(1).alias("quotes"))
        .union(all_bins)
        .groupBy("feature", "bin")
        .agg(F.sum("quotes").alias("quotes"))
        .select("feature", "bin", log((total + 1) / (tail_count + 1)).alias("surprise"))
    )


def score_quotes(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `anomaly_score` and `main_reason` columns. The model has a fixed row count, so it is broadcast."""
    scored = features
    for name in FEATURE_UNITS:
        lookup = model.filter(F.col("feature") == name).select(
            "bin", F.col("surprise").alias(f"{name}_surprise")
        )
        scored = (
            scored.withColumn("bin", _bin_feature(name))
            .join(broadcast(lookup), "bin", "left")
            .drop("bin")
        )
    surprisals = {name: F.col(f"{name}_surprise") for name in FEATURE_UNITS}
    largest = greatest(
        *(
            struct(col.alias("size"), lit(name).alias("name"))
            for name, col in surprisals.items()
        )
    )
    score = sum(surprisals.values()).alias("anomaly_score")
    return scored.select(*features.columns, score, largest["name"].alias("main_reason"))
