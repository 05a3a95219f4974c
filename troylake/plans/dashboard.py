"""Batch job that builds the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from troylake.analytics import dashboard
from troylake.operators.series import daily_prices
from troylake.operators.star import as_observations
from troylake.plans.star import extract_for_dashboard
from troylake.sources.storage import require_replaceable
from troylake.sources.warehouse import Warehouse


def store_dashboard(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the seven dashboard tables in `folder`.

    The fact table is scanned once, for the price trend. The other six measures are derived from that small table.
    """
    trend_path = f"{folder}/price_trend"
    _overwrite_parquet(
        daily_prices(as_observations(extract_for_dashboard(warehouse))), trend_path
    )
    daily_df = warehouse.spark.read.parquet(trend_path)
    measures = {
        "current_price": dashboard.current_price(
            daily_df.withColumnRenamed("high_price", "gold_price")
        ),
        "daily_movement": dashboard.daily_movement(daily_df),
        "monthly_average": dashboard.monthly_average(daily_df),
        "quarterly_analysis": dashboard.quarterly_analysis(daily_df),
        "currency_analysis": dashboard.currency_analysis(daily_df),
        "kpi_cards": dashboard.kpi_cards(daily_df),
    }
    for name, measure_df in measures.items():
        _overwrite_parquet(measure_df, f"{folder}/{name}")


def _overwrite_parquet(df: DataFrame, path: str) -> None:
    require_replaceable(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
