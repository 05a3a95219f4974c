"""GARCH(1,1) with variance targeting, fitted per currency.

Spark aggregates the silver table to one return per currency and day, so the size of each series is bounded by the
number of calendar days. The series are then fitted in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    isnotnull,
    pandas_udf,
    sort_array,
    struct,
)

from troylake.functions.prices import TOLERANCE
from troylake.operators.series import daily_returns

MAX_PERSISTENCE = 0.999

_FIT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_volatility")

# Initial search grid on [0, 1], denser at both ends, where the likelihood changes fastest.
_GRID = np.concatenate([[0.0], 1 / (1 + np.exp(np.linspace(8, -8, 25))), [1.0]])
_REFINEMENTS = 4


def volatility_forecast(daily: DataFrame, min_returns: int = 30) -> DataFrame:
    """Return maximum likelihood `alpha` and `beta` and next-day volatility per currency, skipping constant series."""

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_garch, series), columns=_FIT_COLUMNS)

    return (
        daily_returns(daily)
        .where(isnotnull("log_return"))
        .groupBy("currency")
        .agg(
            count("*").alias("return_count"),
            avg(col("log_return") ** 2).alias("base_variance"),
            sort_array(collect_list(struct("event_date", "log_return")))[
                "log_return"
            ].alias("returns"),
        )
        .where(
            (col("return_count") >= min_returns) & (col("base_variance") > TOLERANCE**2)
        )
        # The series are small but expensive to fit, so they must not be coalesced into one task.
        .repartition(daily.sparkSession.sparkContext.defaultParallelism)
        .withColumn("fit", fit("returns"))
        .select("currency", "return_count", "base_variance", "fit.*")
    )


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit GARCH(1,1) and return alpha, beta, the log-likelihood and the one-step-ahead volatility.

    Relative to the base variance, the conditional variance is `1 + alpha * shock_sums`. The exponentially weighted
    sums of past shocks depend only on beta, so each beta needs one recursion and the search over alpha is vectorized.
    """
    base_variance = np.mean(returns**2)
    scaled_squares = returns**2 / base_variance
    shocks = pd.Series(np.append(0.0, scaled_squares - 1))

    def optimize_alpha(beta: float) -> tuple[float, float, float]:
        shock_sums = shocks.ewm(alpha=1 - beta, adjust=False).mean().to_numpy() / (
            1 - beta
        )

        def compute_log_likelihoods(alphas: np.ndarray) -> np.ndarray:
            variances = 1 + np.outer(alphas, shock_sums[:-1])
            return (
                -(np.log(variances * base_variance) + scaled_squares / variances).sum(
                    axis=1
                )
                / 2
            )

        alpha, log_likelihood = _maximize(
            compute_log_likelihoods, max(MAX_PERSISTENCE - beta - TOLERANCE, 0.0)
        )
        return (
            alpha,
            log_likelihood,
            np.sqrt(base_variance * (1 + alpha * shock_sums[-1])),
        )

    beta, _ = _maximize(
        lambda betas: np.array([optimize_alpha(beta)[1] for beta in betas]),
        MAX_PERSISTENCE,
    )
    alpha, log_likelihood, volatility = optimize_alpha(beta)
    return alpha, beta, log_likelihood, volatility


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray], upper: float
) -> tuple[float, float]:
    """Maximize `objective` on `[0, upper]` by coarse-to-fine grid search and return the best point and its value."""
    grid = _GRID * upper
    for _ in range(_REFINEMENTS):
        values = objective(grid)
        best_index = int(np.argmax(values))
        optimum = grid[best_index], values[best_index]
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, len(grid) - 1)]
        grid = np.union1d(
            np.linspace(low, grid[best_index], 4),
            np.linspace(grid[best_index], high, 4),
        )
    return optimum
