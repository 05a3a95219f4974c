"""Storage layout of the silver table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from troylake.schemas import LIVE_SOURCE, SILVER
from troylake.sources import storage
from troylake.sources.table import Table


def silver_table(
    spark: SparkSession, path: str, file_format: str = "parquet", by_feed: bool = True
) -> Table:
    """Return the silver table at `path`, partitioned by year and sorted by date.

    Each year is subpartitioned by feed (live or history). Correcting history therefore never rewrites the live rows,
    which are the bulk of the table, and merging quotes never reads history. If `by_feed` is false, a new table is
    partitioned by year only. A non-empty table keeps its existing partitioning either way.
    """
    is_live = col("source") == LIVE_SOURCE
    partitions = {"year": col("year")}
    feed_paths = storage.glob_paths(spark, f"{path}/year=*/feed=*")
    if feed_paths or (
        by_feed and not storage.glob_paths(spark, f"{path}/year=*/part-*")
    ):
        partitions["feed"] = when(is_live, "live").otherwise("history")
    return Table(
        spark,
        path,
        SILVER,
        partitions,
        sorted_by="event_date",
        clustered_by=when(is_live, col("event_date")),
        file_format=file_format,
    )
