"""Basic data profiling for DataFrames with any schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from troylake.functions.text import infer_narrowest_type
from troylake.operators.relational import quoted_col


def describe_columns(df: DataFrame) -> str:
    """Return the column names and types as a single line, as reported by `profile_shape`."""
    return profile_shape(df).first()["columns"]


def profile_shape(df: DataFrame) -> DataFrame:
    """Return one row with `row_count`, `column_count` and `columns`. Types are inferred for string columns."""
    column_descriptions = (
        concat(
            lit(f"{name} "),
            infer_narrowest_type(quoted_col(name)) if dtype == "string" else lit(dtype),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        concat_ws(", ", *column_descriptions).alias("columns"),
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and the table's row and column counts, in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            count_if(quoted_col(name).isNull()).alias("null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    stats_df = df.agg(
        array(*column_stats).alias("profile"), count("*").alias("row_count")
    )
    return stats_df.select(
        inline("profile"), "row_count", lit(len(column_stats)).alias("column_count")
    )


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `num_rows` rows with the total `row_count`. Nondeterministic without `order_by`."""
    preview_df = (df.orderBy(*order_by) if order_by else df).limit(num_rows)
    return preview_df.withColumn("row_count", df.select(count("*")).scalar())
