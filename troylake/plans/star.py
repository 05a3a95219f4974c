"""Full-refresh jobs that build the warehouse from silver. See `star_updates` for incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame

from troylake.errors import KeyCollisionError
from troylake.operators import star
from troylake.plans.steps import run_steps
from troylake.quality.star import duplicate_dimension_keys
from troylake.sources.table import Table
from troylake.sources.warehouse import (
    DIM_CURRENCY,
    DIM_DATE,
    DIM_TIME,
    FACT,
    FLAT_FACT,
    SILVER,
    STAGING,
    Warehouse,
)

DIMENSION_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    DIM_DATE: star.build_dim_date,
    DIM_TIME: star.build_dim_time,
    DIM_CURRENCY: star.build_dim_currency,
}
STAR_MODELS = (*DIMENSION_BUILDERS, FACT)
FLAT_MODELS = (DIM_DATE, FLAT_FACT)


def build_star(
    silver: Table | DataFrame, warehouse: Warehouse, models: Sequence[str] = STAR_MODELS
) -> dict[str, float]:
    """Publish the staging view, then create or replace `models` from it in order. Return step durations in seconds."""
    get_staging = cache(partial(warehouse.publish_staging, silver))
    model_steps = {
        name: lambda name=name: _materialize(name, get_staging(), warehouse)
        for name in models
    }
    return run_steps({STAGING: get_staging, **model_steps})


def _materialize(model: str, staging: DataFrame, warehouse: Warehouse) -> None:
    if model == FACT:
        model_df = star.build_fact(staging, *warehouse.dimensions())
    elif model == FLAT_FACT:
        model_df = star.build_flat_fact(staging, warehouse.read(DIM_DATE))
    else:
        model_df = DIMENSION_BUILDERS[model](staging)
    warehouse.materialize_table(model, model_df)


def extract_for_dashboard(warehouse: Warehouse) -> DataFrame:
    """Join the fact table to its dimensions. Raise on duplicate dimension keys to prevent join fan-out."""
    collisions = [
        row.table_name
        for row in duplicate_dimension_keys(warehouse).filter("failures > 0").collect()
    ]
    if collisions:
        raise KeyCollisionError(f"members share a key in {', '.join(collisions)}")
    return star.join_star(warehouse.read(FACT), *warehouse.dimensions())


def publish_catalog(silver: Table, warehouse: Warehouse) -> DataFrame:
    """Publish silver, staging and the star schema to the warehouse database, and return their columns and sizes."""
    build_star(silver, warehouse)
    return warehouse.describe([SILVER, STAGING, *STAR_MODELS])
