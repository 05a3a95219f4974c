"""Integrity checks for a materialized star schema."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from troylake.functions.prices import is_usable_price
from troylake.sources.warehouse import DIMENSION_KEYS, FACT, Warehouse


def duplicate_dimension_keys(warehouse: Warehouse) -> DataFrame:
    """Return `table_name` and `failures` (row count minus distinct key count) for each non-empty dimension."""
    key_dfs = [
        warehouse.read(name).select(lit(name), key)
        for name, key in DIMENSION_KEYS.items()
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("table_name", "key")
        .groupBy("table_name")
        .agg((count("*") - count_distinct("key")).alias("failures"))
    )


def stored_rows(warehouse: Warehouse) -> DataFrame:
    """Union the fact table's keys and prices with each dimension's keys, tagged by `table_name`."""
    combined_df = warehouse.read(FACT).select(
        lit(FACT).alias("table_name"), *DIMENSION_KEYS.values(), "price"
    )
    for name, key in DIMENSION_KEYS.items():
        members = warehouse.read(name).select(lit(name).alias("table_name"), key)
        combined_df = combined_df.unionByName(members, allowMissingColumns=True)
    return combined_df


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames, with `rows_before` and `rows_after`."""
    combined_df = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    count_exprs = [
        count_if(~col("is_after")).alias("rows_before"),
        count_if("is_after").alias("rows_after"),
    ]
    return (
        combined_df.groupBy(*before.columns)
        .agg(*count_exprs)
        .filter("rows_before != rows_after")
    )


def integrity_checks(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Return one row per star schema check with its `failures` count. A failed check does not stop the others."""
    check_dfs = [
        _fact_checks(warehouse),
        # Negate the silver count so that summing it with the fact table's `row_count` gives the difference.
        silver.agg(lit("row_count"), -count("*")),
        duplicate_dimension_keys(warehouse).agg(
            lit("repeated_dimension_key"), F.sum("failures")
        ),
    ]
    failures = F.abs(coalesce(F.sum("failures"), lit(0)))
    checks = reduce(DataFrame.union, check_dfs).groupBy("check_name")
    return checks.agg(failures.alias("failures"), (failures == 0).alias("passed"))


def _fact_checks(warehouse: Warehouse) -> DataFrame:
    """Compute the counts for all fact table checks in a single scan."""
    facts = (
        warehouse.read(FACT)
        .groupBy(*DIMENSION_KEYS.values(), "price")
        .agg(count("*").alias("copies"))
    )
    orphan_conditions = []
    for name, key in DIMENSION_KEYS.items():
        facts = facts.join(
            warehouse.read(name).select(key, lit(True).alias(name)).distinct(),
            key,
            "left",
        )
        orphan_conditions.append(isnotnull(key) & isnull(name))

    row_count = col("copies")
    count_exprs = {
        "row_count": row_count,
        "unresolved_key": when(reduce(or_, orphan_conditions), row_count),
        "null_currency_key": when(isnull("currency_id"), row_count),
        "unusable_price": when(~is_usable_price(col("price")), row_count),
        "repeated_fact": row_count - 1,
    }
    totals = facts.agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
    return totals.unpivot([], list(count_exprs), "check_name", "failures")
