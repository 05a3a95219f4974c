"""Test the ML models against held-out data, brute-force search and injected anomalies."""

import math
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, desc, when

from tests.brute_force import evaluate_garch, select
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    concurrent_test,
    utc,
)
from troylake.models import anomalies, next_day, queries, regimes
from troylake.models.volatility import fit_garch
from troylake.operators.series import daily_prices
from troylake.schemas import LOADED_PRICES, QUOTES
from troylake.session import scratch_folder
from troylake.sources.snapshot import read_input

VALID_CURRENCY_DAYS = "daily WHERE regexp_full_match(currency, '[A-Z]{3}')"
FROM_SIXTH_DAY = f"{VALID_CURRENCY_DAYS} QUALIFY row_number() OVER (PARTITION BY currency ORDER BY event_date) > 5"
TRAIN_TEST_SPLIT = "if(event_date < DATE '2024-01-01', 'train', 'test')"


def read_daily_prices(spark, snapshot):
    return daily_prices(read_input(spark, snapshot, "loaded_prices"))


@concurrent_test("sample")
def test_price_forecast_generalizes_to_test_split(spark, snapshot):
    daily_df = read_daily_prices(spark, snapshot)
    model_path = scratch_folder(spark, "model")
    backtest = next_day.forecast_prices(daily_df, queries.TEST_FROM, model_path)
    expected_sql = f"SELECT currency, event_date, {TRAIN_TEST_SPLIT}, previous_price, avg_price FROM {FROM_SIXTH_DAY}"
    assert_rows_equal(
        backtest.predictions.drop("forecast_price"), select(snapshot, expected_sql)
    )

    for split, split_pdf in backtest.predictions.toPandas().groupby("split"):
        model_rmse, baseline_rmse = (
            math.sqrt((np.log(predicted / split_pdf.actual_price) ** 2).mean())
            for predicted in (split_pdf.forecast_price, split_pdf.previous_price)
        )
        assert backtest.errors[split] == pytest.approx(
            {"model": model_rmse, "baseline": baseline_rmse}
        )
        assert model_rmse < baseline_rmse * {"train": 1, "test": 1.15}[split]
    assert (
        LinearRegressionModel.load(model_path).coefficients
        == backtest.model.coefficients
    )


@concurrent_test("sample")
def test_direction_classifier_generalizes_to_test_split(spark, snapshot):
    daily_df = read_daily_prices(spark, snapshot)
    model_path = scratch_folder(spark, "model")
    backtest = next_day.classify_direction(daily_df, queries.TEST_FROM, model_path)
    expected_sql = f"SELECT currency, event_date, {TRAIN_TEST_SPLIT}, avg_price > previous_price * (1 + 1e-9) FROM {FROM_SIXTH_DAY}"
    assert_rows_equal(
        backtest.predictions.drop("rise_probability"), select(snapshot, expected_sql)
    )

    predictions_pdf = backtest.predictions.toPandas()
    base_rate = predictions_pdf[predictions_pdf.split == "train"].rose.mean()
    assert predictions_pdf.rise_probability.between(0, 1).all()
    for split, split_pdf in predictions_pdf.groupby("split"):
        model_brier, baseline_brier = (
            ((prob - split_pdf.rose) ** 2).mean()
            for prob in (split_pdf.rise_probability, base_rate)
        )
        assert backtest.errors[split] == pytest.approx(
            {"model": model_brier, "baseline": baseline_brier}
        )
        assert model_brier < baseline_brier * {"train": 1, "test": 1.05}[split]
    assert (
        LogisticRegressionModel.load(model_path).coefficients
        == backtest.model.coefficients
    )


@concurrent_test("sample")
def test_forecasts_do_not_leak_same_day_or_future_prices(spark, snapshot):
    daily_df = read_daily_prices(spark, snapshot)
    cutoff_date = date(2024, 2, 1)
    doubled_df = daily_df.withColumn(
        "avg_price",
        col("avg_price") * when(col("event_date") >= cutoff_date, 2).otherwise(1),
    )
    forecasts = [
        next_day.forecast_prices(
            df, queries.TEST_FROM, scratch_folder(spark, name)
        ).predictions
        for name, df in (("true", daily_df), ("doubled", doubled_df))
    ]
    assert_rows_equal(
        *(
            df.where(col("event_date") <= cutoff_date).drop("actual_price")
            for df in forecasts
        )
    )


@pytest.mark.parametrize(
    "test_from",
    [date(2020, 1, 1), date(2024, 1, 20)],
    ids=["no train rows", "no movement"],
)
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, test_from):
    constant_df = daily_prices(
        create_df(
            spark,
            LOADED_PRICES,
            [(date(2024, 1, day), 5.0, "USD") for day in range(1, 31)],
        )
    )
    forecast_df = next_day.forecast_prices(
        constant_df, test_from, str(tmp_path / "price")
    ).predictions
    assert_rows_equal(forecast_df.select("forecast_price"), [(5.0,)] * 25)
    direction_df = next_day.classify_direction(
        constant_df, test_from, str(tmp_path / "direction")
    ).predictions
    assert direction_df.where("rise_probability BETWEEN 0 AND 0.5").count() == 25
    assert_rows_equal(
        regimes.market_regimes(constant_df), [("USD", 2024, 1, 1.0, 0.0, 0)]
    )


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def best_kmeans_cost(points, restarts=200):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = [rng.choice(points)]
        while len(centroids) < 3:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(30):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@concurrent_test("sample", "awkward")
def test_regime_clusters_are_compact_and_ordered_by_volatility(spark, snapshot):
    regimes_df = queries.market_regime_clusters(spark, snapshot)
    monthly_sql = f"""
        SELECT currency, year(event_date), month(event_date), exp(avg(move)), stddev_samp(move)
        FROM (SELECT *, ln(avg_price / previous_price) AS move FROM {VALID_CURRENCY_DAYS} AND event_date - previous_date <= 7)
        GROUP BY ALL HAVING count(*) >= 5"""
    assert_rows_equal(regimes_df.drop("regime"), select(snapshot, monthly_sql))

    regimes_pdf = regimes_df.toPandas()
    points = regimes_pdf[["growth", "volatility"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = [
        points[regimes_pdf.regime == regime].mean(axis=0) for regime in range(3)
    ]
    distances = squared_distances(points, centroids)
    assert centroids[0][1] < centroids[1][1] < centroids[2][1]
    assert (distances.argmin(axis=1) == regimes_pdf.regime).mean() >= 0.98
    assert distances[
        np.arange(len(regimes_pdf)), regimes_pdf.regime
    ].sum() <= 1.3 * best_kmeans_cost(points)


def grid_search_likelihood(returns):
    grid = [0, 0.003, 0.01, 0.03, *(step / 12 for step in range(1, 12)), 0.96, 0.99, 1]
    return max(
        evaluate_garch(
            returns,
            0.999 * persistence * alpha_share,
            0.999 * persistence * (1 - alpha_share),
        )[0]
        for persistence in grid
        for alpha_share in grid
    )


@concurrent_test("sample", "awkward")
def test_volatility_forecast(spark, snapshot):
    returns_sql = """
        SELECT currency, list(move ORDER BY event_date)
        FROM (SELECT *, ln(avg_price / previous_price) AS move FROM daily WHERE previous_price IS NOT NULL)
        GROUP BY currency HAVING count(*) >= 30 AND avg(move * move) > 1e-18"""
    returns_by_currency = dict(select(snapshot, returns_sql))
    for currency, count, base_variance, alpha, beta, *fit_outputs in collect_rows(
        queries.volatility_forecast(spark, snapshot)
    ):
        returns = returns_by_currency.pop(currency)
        assert (count, base_variance) == (
            len(returns),
            pytest.approx(statistics.fmean(value**2 for value in returns)),
        )
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert fit_outputs == pytest.approx(
            evaluate_garch(returns, alpha, beta), rel=1e-9
        )
        assert fit_outputs[0] >= grid_search_likelihood(returns) - 0.1
    assert not returns_by_currency


def test_garch_recovers_parameters_from_simulated_returns():
    rng, variance, returns = random.Random(0), 1.0, []
    for _ in range(10_000):
        returns.append(rng.gauss(0, math.sqrt(variance)))
        variance = 0.05 + 0.1 * returns[-1] ** 2 + 0.85 * variance
    alpha, beta, likelihood, _ = fit_garch(np.array(returns))
    assert (alpha, beta) == pytest.approx((0.1, 0.85), abs=0.03)
    offsets = [-0.01, -0.003, 0, 0.003, 0.01]
    assert (
        likelihood
        >= max(
            evaluate_garch(returns, alpha + a, beta + b)[0]
            for a in offsets
            for b in offsets
        )
        - 0.1
    )


@concurrent_test("sample", "awkward")
def test_every_quote_has_an_anomaly_score(spark, snapshot):
    scored_df = queries.quote_anomaly_scores(spark, snapshot).where(
        "anomaly_score BETWEEN 0 AND 100"
    )
    assert_rows_equal(
        scored_df.select("quote_id"),
        select(snapshot, "SELECT DISTINCT quote_id FROM quotes"),
    )


def test_injected_anomalies_score_highest(spark):
    rng, rows = random.Random(0), []
    outlier_multipliers = {500: 10.0, 2101: 0.5, 4002: 1.2}
    delayed_ids = {3003}
    for quote_id in range(6000):
        event_ts = utc("2024-01-01") + timedelta(minutes=5 * quote_id)
        currency, base_price = [
            ("USD", 2000),
            ("EUR", 1800),
            ("EGP", 96_000),
            ("JPY", 300_000),
        ][quote_id % 4]
        price = (
            base_price
            * (1 + quote_id / 200_000)
            * rng.gauss(1, 0.0002)
            * outlier_multipliers.get(quote_id, 1)
        )
        delay = (
            timedelta(days=9)
            if quote_id in delayed_ids
            else timedelta(seconds=rng.uniform(2, 8))
        )
        rows.append((quote_id, event_ts + delay, price, currency, event_ts.isoformat()))

    features_df = anomalies.build_quote_features(create_df(spark, QUOTES, rows))
    scored_df = anomalies.score_quotes(
        features_df, anomalies.fit_anomaly_model(features_df)
    )
    reasons = {
        row.quote_id: row.main_reason
        for row in scored_df.orderBy(desc("anomaly_score")).take(60)
    }
    assert set(list(reasons)[:3]) == set(outlier_multipliers)
    assert reasons[3003] == "delay_seconds"
