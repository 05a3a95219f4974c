"""Detect market regimes by clustering currency-months on price growth and volatility."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    exp,
    lit,
    month,
    stddev_pop,
    stddev_samp,
    year,
)

from troylake.operators.series import filter_valid_currency_codes, daily_returns
from troylake.session import spool

FEATURES = ("growth", "volatility")


def build_monthly_features(
    daily: DataFrame, max_gap_days: int = 7, min_returns: int = 5
) -> DataFrame:
    """Compute the geometric mean daily growth factor and the standard deviation of log returns per currency-month."""
    return (
        daily_returns(filter_valid_currency_codes(daily))
        .filter(datediff("event_date", "previous_date") <= max_gap_days)
        .groupBy(
            "currency",
            year("event_date").alias("year"),
            month("event_date").alias("month"),
        )
        .agg(
            exp(avg("log_return")).alias("growth"),
            stddev_samp("log_return").alias("volatility"),
            count("*").alias("returns"),
        )
        .filter(col("returns") >= min_returns)
        .drop("returns")
    )


def market_regimes(
    daily: DataFrame, num_regimes: int = 3, num_restarts: int = 4
) -> DataFrame:
    """Assign each currency-month a `regime`, numbered from 0 in order of increasing volatility.

    k-means can converge to a poor local minimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    monthly = spool(build_monthly_features(daily), "currency-months")
    moments = monthly.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return monthly.withColumn("regime", lit(0))

    standardized = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in moments.asDict().items()
    ]
    points = monthly.withColumn("features", array_to_vector(array(*standardized)))

    @inheritable_thread_target(daily.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_regimes, seed=seed, maxIter=100, tol=1e-3).fit(points)

    with ThreadPoolExecutor(num_restarts) as pool:
        model = min(
            pool.map(fit_kmeans, range(num_restarts)),
            key=lambda candidate: candidate.summary.trainingCost,
        )

    centroids = model.clusterCenters()
    by_volatility = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][FEATURES.index("volatility")],
    )
    regime = (array_position(lit(by_volatility), col("prediction")) - 1).cast("int")
    return model.transform(points).select(*monthly.columns, regime.alias("regime"))
