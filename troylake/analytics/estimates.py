"""Sketches and samples of the raw quotes. Sketches are built map-side, so individual quotes are not shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    instr,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    substr,
    substring_index,
    when,
    xxhash64,
    year,
)

from troylake.functions.clock import month_label
from troylake.functions.prices import is_usable_price
from troylake.operators.cleaning import normalize_quotes
from troylake.operators.relational import join_null_safe
from troylake.schemas import BINARY, LONG, STRING, columns
from troylake.sources.table import Table

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2 ** 14 registers take 8 KB and give a standard error of 0.8%.
SKETCH_BITS = 14

_SKETCHES_SCHEMA = columns(
    currency=STRING, period=STRING, quote_count=LONG, sketch=BINARY
)


def _dated_quotes(quotes: DataFrame) -> DataFrame:
    return normalize_quotes(quotes.filter(is_usable_price(col("price")))).filter(
        isnotnull("event_date")
    )


def price_quantiles(quotes: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate price quantiles per currency and year, with a relative rank error of at most `1 / accuracy`."""
    estimates = percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        _dated_quotes(quotes)
        .groupBy("currency", year("event_date").alias("year"))
        .agg(
            count("*").alias("quote_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `monthly_price_sketches`."""
    return Table(spark, path, _SKETCHES_SCHEMA)


def monthly_price_sketches(quotes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of prices per currency and month."""
    return (
        _dated_quotes(quotes)
        .groupBy("currency", month_label(col("event_date")).alias("period"))
        .agg(
            count("*").alias("quote_count"),
            hll_sketch_agg(xxhash64("price"), SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_prices(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct price count per month, and for period `all` by merging the monthly sketches."""
    overall = sketches.groupBy("currency", lit("all").alias("period")).agg(
        F.sum("quote_count").alias("quote_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        sketches.unionByName(overall)
        .withColumn("distinct_prices", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def stuck_quotes(quotes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find every (currency, price) pair that accounts for at least `min_share` of the usable quotes.

    The result is approximate, but never includes pairs below half of `min_share`. A frequent-items sketch with `k`
    counters has an error below `3 / k` of all quotes, which is less than a fifth of `min_share` at the size used here.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    item_key = concat_ws("|", col("price").cast("string"), "currency")
    frequent_items = call_function(
        "approx_top_k", item_key, lit(top_k), lit(max_items_tracked)
    )
    separator_pos = instr("item", "|")
    return (
        quotes.filter(is_usable_price(col("price")))
        .agg(frequent_items.alias("frequent"), count("*").alias("total_quotes"))
        .select(inline("frequent"), "total_quotes")
        .filter(col("count") >= 0.75 * min_share * col("total_quotes"))
        .select(
            when(separator_pos > 0, substr("item", separator_pos + 1)).alias(
                "currency"
            ),
            substring_index("item", "|", 1).cast("double").alias("price"),
            col("count").alias("estimated_count"),
            "total_quotes",
        )
    )


def sample_by_currency(
    quotes: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` quotes per currency by a seeded hash of `quote_id`, and add the `population` count.

    Spark applies the rank limit within each task before the shuffle, so no task receives all rows of a skewed currency.
    """
    deduplicated = quotes.select(
        "quote_id", "currency", "price", "updated_at"
    ).distinct()
    window = Window.partitionBy("currency").orderBy(
        xxhash64(lit(seed), "quote_id"), "quote_id"
    )
    sampled = (
        deduplicated.withColumn("draw", row_number().over(window))
        .filter(col("draw") <= sample_size)
        .drop("draw")
    )
    return join_null_safe(
        sampled,
        deduplicated.groupBy("currency").agg(count("*").alias("population")),
        ["currency"],
    )
