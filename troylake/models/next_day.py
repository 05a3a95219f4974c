"""Next-day price and direction forecasts per currency, backtested on a time-based holdout.

One linear model is shared by all currencies. Its features are ratios of lagged prices, so it is scale-invariant,
and it mostly learns mean reversion after a one-day jump.
"""

from __future__ import annotations

import logging
from calendar import MONDAY, SATURDAY, SUNDAY
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    exp,
    isnotnull,
    lit,
    sqrt,
    tanh,
    when,
)

from troylake.functions.prices import TOLERANCE
from troylake.operators.series import daily_window, filter_valid_currency_codes
from troylake.session import spool

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 5

# Log ratios are soft-clipped with tanh at these scales, so one bad price cannot dominate a fit or a forecast.
_PRICE_SCALE = 0.1
_DIRECTION_SCALE = 0.01


@dataclass(frozen=True)
class Backtest:
    """A fitted model, its predictions, and the `model` and `baseline` errors for each split.

    If the training set is empty, the model is None and the predictions fall back to the baseline.
    """

    model: Model | None
    predictions: DataFrame
    errors: dict[str, dict[str, float]]


def forecast_prices(daily: DataFrame, test_from: date, model_path: str) -> Backtest:
    """Fit a ridge regression of the log return on the days before `test_from` and save it to a new `model_path`.

    The error metric is the RMSE of the log price. The baseline predicts the previous price.
    """
    log_return = F.log(col("actual_price") / col("previous_price"))
    examples = _build_examples(daily, test_from, _PRICE_SCALE).withColumn(
        "label", log_return
    )
    model, _ = _fit(
        LinearRegression(regParam=0.001, solver="normal"), examples, model_path
    )
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", lit(0.0))
    )

    forecast = (col("previous_price") * exp("prediction")).alias("forecast_price")
    predictions = scored.select(
        "currency", "event_date", "split", "previous_price", "actual_price", forecast
    )
    return Backtest(
        model, predictions, _compute_errors(scored, col("prediction"), 0.0, sqrt)
    )


def classify_direction(daily: DataFrame, test_from: date, model_path: str) -> Backtest:
    """Fit a logistic regression for price increases on the days before `test_from` and save it to a new `model_path`.

    The error metric is the Brier score (MSE of the probability). The baseline is the training set's positive rate.
    """
    is_rise = col("actual_price") > col("previous_price") * (1 + TOLERANCE)
    examples = _build_examples(daily, test_from, _DIRECTION_SCALE).withColumns(
        {"rose": is_rise, "label": is_rise.cast("double")}
    )
    estimator = LogisticRegression(regParam=0.05, tol=1e-4, family="binomial")
    model, positive_rate = _fit(estimator, examples, model_path)
    if model:
        scored = model.transform(examples).withColumn(
            "rise_probability", vector_to_array("probability")[1]
        )
    else:
        positive_rate = 0.5
        scored = examples.withColumn("rise_probability", lit(positive_rate))

    predictions = scored.select(
        "currency", "event_date", "split", "rose", "rise_probability"
    )
    return Backtest(
        model,
        predictions,
        _compute_errors(
            scored, col("rise_probability"), positive_rate, lambda mse: mse
        ),
    )


def _build_examples(daily: DataFrame, test_from: date, scale: float) -> DataFrame:
    """Build one row per currency and day with `LOOKBACK_DAYS` of history. Features never use that day's price."""
    previous, *older = (
        F.lag("avg_price", lag).over(daily_window())
        for lag in range(1, LOOKBACK_DAYS + 1)
    )
    features = [
        *(tanh(F.log(price / previous) / scale) for price in older),
        F.log(datediff("event_date", F.lag("event_date").over(daily_window()))),
        *(
            (F.weekday("event_date") == int(weekday)).cast("double")
            for weekday in (MONDAY, SATURDAY, SUNDAY)
        ),
    ]
    examples = filter_valid_currency_codes(daily).select(
        "currency",
        "event_date",
        when(col("event_date") < test_from, "train").otherwise("test").alias("split"),
        previous.alias("previous_price"),
        col("avg_price").alias("actual_price"),
        when(older[-1].isNotNull(), array(*features)).alias("features"),
    )
    complete_examples = spool(examples.filter(isnotnull("features")), "examples")
    return complete_examples.withColumn("features", array_to_vector("features"))


def _fit(
    estimator: Estimator, examples: DataFrame, model_path: str
) -> tuple[Model | None, float | None]:
    """Fit and save the model. Return it with the mean training label, or `(None, None)` without training rows."""
    train = examples.filter(col("split") == "train")
    mean_label = train.agg(avg("label")).first()[0]
    if mean_label is None:
        log.warning("no train rows; predicting the baseline")
        return None, None
    model = estimator.fit(train)
    model.write().save(model_path)
    return model, mean_label


def _compute_errors(
    scored: DataFrame,
    prediction: Column,
    baseline: float,
    mse_to_metric: Callable[[Column], Column],
) -> dict[str, dict[str, float]]:
    metrics = [
        mse_to_metric(avg((estimate - col("label")) ** 2))
        for estimate in (prediction, baseline)
    ]
    by_split = scored.groupBy("split").agg(*metrics)
    errors = {
        split: {"model": model_err, "baseline": base_err}
        for split, model_err, base_err in by_split.collect()
    }
    for split, error in errors.items():
        log.info(
            "%s error: model %.6f, baseline %.6f",
            split,
            error["model"],
            error["baseline"],
        )
    return errors
