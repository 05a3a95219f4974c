"""Named queries that run the models on a lake snapshot. Fitted models are saved to the shared scratch folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troylake.models import anomalies, next_day, regimes, volatility
from troylake.operators.series import daily_prices
from troylake.session import scratch_folder
from troylake.sources.snapshot import read_input

# Default start date of the backtest holdout period.
TEST_FROM = date(2024, 1, 1)


def _read_daily_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    return daily_prices(read_input(spark, snapshot, "loaded_prices"))


def next_day_price_forecast(
    spark: SparkSession, snapshot: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast each day's price from the preceding days and return it with the actual price."""
    daily = _read_daily_prices(spark, snapshot)
    return next_day.forecast_prices(
        daily, test_from, scratch_folder(spark, "price-model")
    ).predictions


def price_direction_classifier(
    spark: SparkSession, snapshot: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each day's probability of a price increase and return it with the actual outcome."""
    daily = _read_daily_prices(spark, snapshot)
    return next_day.classify_direction(
        daily, test_from, scratch_folder(spark, "direction-model")
    ).predictions


def market_regime_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster currency-months into three regimes by growth and volatility."""
    return regimes.market_regimes(_read_daily_prices(spark, snapshot))


def volatility_forecast(spark: SparkSession, snapshot: str) -> DataFrame:
    """Fit GARCH(1,1) and forecast next-day volatility for each currency."""
    return volatility.volatility_forecast(_read_daily_prices(spark, snapshot))


def quote_anomaly_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute each quote's anomaly score from its price move, arrival latency and deviation from the market."""
    features = anomalies.build_quote_features(read_input(spark, snapshot, "quotes"))
    model = anomalies.model_table(spark, scratch_folder(spark, "anomaly-model"))
    model.replace(anomalies.fit_anomaly_model(features))
    return anomalies.score_quotes(features, model.read())
