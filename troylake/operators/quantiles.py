"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    lit,
    row_number,
    shiftright,
    when,
)

from troylake.operators.ordered import Series
from troylake.operators.relational import join_null_safe


def exact_quantiles(
    df: DataFrame, series: Series, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the row count (`size`) and named quantiles of the first `order` column for each key of `series`.

    Each quantile is linearly interpolated at position `probability * (size - 1)`. The built-in `percentile` holds
    an entire group in memory. This function instead uses per-block row counts to find the blocks containing the
    target positions, and sorts only those.
    """
    positions = {
        name: probability * (col("size") - 1)
        for name, probability in probabilities.items()
    }
    blocks_df = series.in_blocks(df).drop("before_block")

    contains_target_rank = lit(False)
    for position in positions.values():
        contains_target_rank |= (position > col("start") - 1) & (
            position < col("start") + col("count")
        )
    target_blocks_df = (
        blocks_df.groupBy(*series.keys, "block")
        .count()
        .withColumn(
            "start", coalesce(F.sum("count").over(series.earlier_blocks()), lit(0))
        )
        .withColumn("size", F.sum("count").over(Window.partitionBy(*series.keys)))
        .filter(contains_target_rank)
    )

    def interpolate_quantile(position: Column) -> Column:
        lower, upper = (
            F.max(when(col("rank") == rank, col(series.order[0])))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * (position - floor(position))

    return (
        join_null_safe(blocks_df, target_blocks_df, [*series.keys, "block"])
        .withColumn("rank", col("start") + row_number().over(series.within_block()) - 1)
        .groupBy(*series.keys, "size")
        .agg(
            *(
                interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array that contains no nulls."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
