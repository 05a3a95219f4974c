"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, inline, struct

# With a few numeric columns, a hash table of this many rows takes about 150 MB.
MAX_BROADCAST_ROWS = 1_000_000


def evaluate_once(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter on it, which would parse the same text
    several times. A generator acts as an optimization barrier, so the values come from a one-element `inline`.
    """
    values = struct(
        *(expression.alias(name) for name, expression in expressions.items())
    )
    return df.select("*", inline(array(values)))


def share_aggregation(aggregated_df: DataFrame) -> DataFrame:
    """Let several branches of a query plan reuse one aggregation, e.g. for detail rows and their totals.

    Predicate pushdown and column pruning would otherwise cause a separate input scan for each branch. Adding a
    generator keeps the subplans identical, so Spark reuses their shuffle.
    """
    return aggregated_df.select(inline(array(struct("*"))))


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping the key columns from `left_df`."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table within the row limit; otherwise its join shuffles."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks, as CSV headers can."""
    return col("`" + name.replace("`", "``") + "`")
