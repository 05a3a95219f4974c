"""Pairwise correlation of weekly returns between currencies.

A self-join on week would produce one row per currency pair per week. Instead, each currency's returns, at most one
per calendar week, are collected into a single row. Currencies are hash-partitioned into tiles, and each task
correlates two tiles as matrices, emitting only the final correlation for each pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from troylake.functions.clock import week_number
from troylake.functions.prices import TOLERANCE, weighted_mean
from troylake.operators.components import component_roots
from troylake.session import spool

CURRENCIES_PER_TILE = 128

_CORRELATIONS_SCHEMA = (
    "currency_a string, currency_b string, weeks long, correlation double"
)


def weekly_returns(daily: DataFrame) -> DataFrame:
    """Return one row per non-null currency with log `returns` for the `weeks` whose preceding week has a price."""
    window = Window.partitionBy("currency").orderBy("week")
    is_consecutive = lag("week").over(window) == col("week") - 1
    log_return = log(col("price") / lag("price").over(window)).alias("value")
    return (
        daily.where(isnotnull("currency"))
        .groupBy("currency", week_number(col("event_date")).alias("week"))
        .agg(weighted_mean("avg_price", "observations").alias("price"))
        .withColumn("move", when(is_consecutive, struct("week", log_return)))
        .groupBy("currency")
        .agg(collect_list("move").alias("moves"))
        .select(
            "currency",
            col("moves.week").alias("weeks"),
            col("moves.value").alias("returns"),
        )
    )


def return_correlations(
    daily: DataFrame, min_weeks: int = 3, tile_size: int = CURRENCIES_PER_TILE
) -> DataFrame:
    """Compute each currency pair's Pearson correlation over shared weeks, or null if either has constant returns."""
    return _correlate(
        spool(weekly_returns(daily), "weekly-returns"), min_weeks, tile_size
    )


def currency_blocs(
    daily: DataFrame, min_weeks: int = 26, min_correlation: float = 0.95
) -> DataFrame:
    """Group highly correlated currencies into blocs (connected components), labelled by their smallest currency code."""
    returns = spool(weekly_returns(daily), "weekly-returns")
    edges = _correlate(returns, min_weeks, CURRENCIES_PER_TILE, min_correlation)
    roots = component_roots(edges.select("currency_a", "currency_b")).withColumnRenamed(
        "node", "currency"
    )
    members = returns.join(roots, "currency", "left").select(
        "currency", coalesce("root", "currency").alias("bloc")
    )
    non_root_counts = roots.groupBy(col("root").alias("bloc")).count()
    bloc_size = (coalesce("count", lit(0)) + 1).alias("bloc_size")
    return members.join(non_root_counts, "bloc", "left").select(
        "currency", "bloc", bloc_size
    )


def _correlate(
    returns: DataFrame,
    min_weeks: int,
    tile_size: int,
    min_correlation: float | None = None,
) -> DataFrame:
    def correlate_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tiles(pdf, min_weeks)
        return (
            pairs
            if min_correlation is None
            else pairs[pairs["correlation"] >= min_correlation]
        )

    eligible = returns.where(size("weeks") >= min_weeks)
    num_tiles = max(1, math.ceil(eligible.count() / tile_size))
    return (
        eligible.withColumn("tile", pmod(F.hash("currency"), lit(num_tiles)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .groupBy(least("tile", "partner"), greatest("tile", "partner"))
        .applyInPandas(correlate_group, _CORRELATIONS_SCHEMA)
    )


def _correlate_tiles(pdf: pd.DataFrame, min_weeks: int) -> pd.DataFrame:
    """Compute correlations for the currency pairs within one tile or across two tiles."""
    pdf = pdf.sort_values("currency", ignore_index=True)
    codes, tiles, partners = (
        pdf[name].to_numpy() for name in ("currency", "tile", "partner")
    )
    all_weeks = np.unique(np.concatenate(pdf["weeks"]))
    matrix = np.full((len(codes), len(all_weeks)), np.nan)
    for i, row in enumerate(pdf.itertuples()):
        matrix[i, np.searchsorted(all_weeks, row.weeks)] = row.returns
    has_return = ~np.isnan(matrix)

    pairs = []
    for i, code in enumerate(codes):
        shared_weeks = has_return[:, has_return[i]].sum(axis=1)
        other_indices = np.flatnonzero(
            (np.arange(len(codes)) > i)
            & (tiles == partners[i])
            & (shared_weeks >= min_weeks)
        )
        correlations = _pearson(
            matrix[i, has_return[i]], matrix[other_indices][:, has_return[i]]
        )
        pairs += [
            (code, *pair)
            for pair in zip(
                codes[other_indices],
                shared_weeks[other_indices],
                correlations,
                strict=True,
            )
        ]
    return pd.DataFrame(
        pairs, columns=["currency_a", "currency_b", "weeks", "correlation"]
    )


def _pearson(vector: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute the Pearson correlation of `vector` with each row of `matrix`, ignoring positions where the row is NaN."""
    arrays = np.where(np.isnan(matrix), np.nan, vector), matrix
    x, y = (arr - np.nanmean(arr, axis=1, keepdims=True) for arr in arrays)
    has_variance = (
        np.minimum(*(np.nanmax(arr, axis=1) - np.nanmin(arr, axis=1) for arr in arrays))
        > TOLERANCE
    )
    denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.clip(
        np.nansum(x * y, axis=1) / np.where(has_variance, denominator, np.nan), -1, 1
    )
