"""Hourly full or incremental refresh from the topic to the warehouse. Safe to run and retry from any scheduler."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from troylake.operators.documents import decode_quotes
from troylake.plans.lake import LakePaths
from troylake.plans.silver import (
    document_quarantine_table,
    merge_quotes,
    rebuild_silver,
)
from troylake.plans.star import build_star
from troylake.plans.star_updates import load_star_incrementally
from troylake.plans.steps import run_steps
from troylake.sources.raw_quotes import RAW_FORMATS, stream_landed
from troylake.sources.silver import silver_table
from troylake.sources.topic import Topic
from troylake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from troylake.streaming.landing import land_messages
from troylake.streaming.runs import StreamRun


def refresh(
    spark: SparkSession,
    topic: Topic,
    lake: LakePaths,
    loaded_at: datetime | None = None,
    database: str | None = DEFAULT_DATABASE,
    table_format: str = "parquet",
    raw_formats: Sequence[str] = tuple(RAW_FORMATS),
) -> dict[str, float]:
    """Land new messages, rebuild silver from the raw zone, and rebuild the star schema from the silver table.

    Landing resumes from its checkpoint and the other two steps overwrite their output, so a retry after a failure
    at any point produces the same tables. The raw zone is listed once per format in `raw_formats`; landed messages
    are `parquet`. Returns the duration of each step in seconds.
    """
    silver = silver_table(spark, lake.silver, table_format)
    quarantine = document_quarantine_table(spark, lake.quarantined_quotes)
    warehouse = Warehouse(spark, lake.warehouse, database, table_format)
    messages_df = topic.subscribe(spark)
    landing_run = StreamRun(lake.landing_progress)
    return run_steps(
        {
            "land quotes": lambda: land_messages(
                messages_df, lake.raw_quotes, lake.rejected_quotes, landing_run
            ),
            "rebuild silver": lambda: rebuild_silver(
                silver,
                lake.raw_quotes,
                lake.prepared_history,
                loaded_at,
                raw_formats,
                quarantine,
            ),
            "rebuild star": lambda: build_star(silver, warehouse),
        }
    )


def refresh_incrementally(
    spark: SparkSession,
    topic: Topic,
    lake: LakePaths,
    loaded_at: datetime | None = None,
    database: str | None = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> dict[str, float]:
    """Land new messages, merge only those into silver, and load the star schema incrementally.

    Use this as the hourly job when the lake is too large for `refresh`: existing data is not reparsed or rewritten.
    Existing rows keep their ingestion timestamps, and history is loaded by separate jobs. Returns the duration of
    each step in seconds.
    """
    silver = silver_table(spark, lake.silver, table_format).create()
    warehouse = Warehouse(spark, lake.warehouse, database, table_format)
    messages_df = topic.subscribe(spark)
    landing_run = StreamRun(lake.landing_progress)

    def merge_landed_quotes() -> None:
        quotes_df = decode_quotes(
            stream_landed(spark, lake.raw_quotes), "document"
        ).drop("document")
        StreamRun(lake.merge_progress).consume(
            quotes_df, lambda batch_df, _: merge_quotes(silver, batch_df, loaded_at)
        )

    return run_steps(
        {
            "land quotes": lambda: land_messages(
                messages_df, lake.raw_quotes, lake.rejected_quotes, landing_run
            ),
            "merge into silver": merge_landed_quotes,
            "update star": lambda: load_star_incrementally(silver, warehouse),
        }
    )
