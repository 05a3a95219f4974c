"""Price validation and calculation expressions shared across jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, try_divide, when

# Floating-point means depend on summation order. Smaller relative differences are treated as rounding error.
TOLERANCE = 1e-9


def is_usable_price(price: Column) -> Column:
    """Check whether a price is finite and positive. This also rejects NaN, which Spark orders above infinity."""
    return (price > 0) & (price < math.inf)


def price_change(price: Column, previous: Column) -> Column:
    """Return `price` minus `previous`, or exactly zero if their relative difference is within `TOLERANCE`."""
    change = price - previous
    return when(F.abs(change) <= TOLERANCE * greatest(price, previous), 0.0).otherwise(
        change
    )


def percent_change(price: Column, previous: Column) -> Column:
    """Return the percent change from `previous` to `price`."""
    return 100 * price_change(price, previous) / previous


def exceeds_tolerance(ratio: Column, tolerance: float) -> Column:
    """Check whether a price ratio deviates from 1 by more than `tolerance`."""
    return (ratio > 1 + tolerance) | (ratio < 1 - tolerance)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate `value_col` into a mean weighted by `weight_col`, or null if the total weight is zero or null."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))
