"""Batch jobs exposed as named queries over a snapshot of the lake.

Jobs write their output to a new path in the shared scratch directory, and each query reads that output back.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from troylake.operators.cleaning import clean_with_event_time, add_load_timestamp
from troylake.operators.documents import decode_quotes, is_quote_file
from troylake.operators.profile import describe_columns, preview
from troylake.plans import history, raw_zone, star
from troylake.plans import silver as silver_jobs
from troylake.quality.raw_zone import trace_file_outcomes
from troylake.schemas import HISTORY_PREPARED, LOADED_PRICES
from troylake.session import scratch_folder
from troylake.sources.raw_quotes import drop_blank_documents
from troylake.sources.silver import silver_table
from troylake.sources.snapshot import REPLAY_TIME, read_input
from troylake.sources.storage import empty_dataframe
from troylake.sources.topic import FolderTopic
from troylake.sources.warehouse import (
    DIM_CURRENCY,
    DIM_DATE,
    DIM_TIME,
    FACT,
    FLAT_FACT,
    Warehouse,
)

log = logging.getLogger(__name__)


def _build_warehouse(spark: SparkSession, snapshot: str, *models: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    star.build_star(read_input(spark, snapshot, "loaded_prices"), warehouse, models)
    return warehouse


def publish_quotes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish all quotes to a new topic and read the messages back with their decoded fields."""
    topic = FolderTopic(scratch_folder(spark, "topic"))
    raw_zone.publish_quotes(read_input(spark, snapshot, "quotes"), topic)
    messages_df = decode_quotes(topic.read(spark), "payload", extra_fields=["note"])
    return messages_df.selectExpr(
        "CAST(payload AS STRING) AS message", "price", "currency", "updated_at", "note"
    )


def decode_quote_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decode the topic's payloads into typed quote columns and flag malformed messages."""
    decoded_df = decode_quotes(read_input(spark, snapshot, "quote_messages"), "payload")
    return decoded_df.select(
        "msg_offset", "malformed", "price", "currency", "updated_at"
    )


def read_quote_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse each well-formed file in the raw zone into typed quote columns."""
    return raw_zone.read_well_formed_files(read_input(spark, snapshot, "quote_files"))


def compact_quote_files(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact the raw zone's single-quote files by landing month and return the compacted table."""
    compacted_table = raw_zone.compacted_files_table(
        spark, scratch_folder(spark, "packed-files")
    )
    raw_zone.pack_quote_files(
        read_input(spark, snapshot, "quote_files"), compacted_table
    )
    return compacted_table.read()


def recover_raw_zone(
    spark: SparkSession, snapshot: str, loaded_at: datetime = REPLAY_TIME
) -> DataFrame:
    """Quarantine the raw zone's corrupt files, load the rest into silver, and report each file's outcome."""
    files_df = read_input(spark, snapshot, "quote_files")
    documents_df = drop_blank_documents(
        files_df.filter(is_quote_file(files_df.file_path)).selectExpr(
            "file_path", "body AS document"
        )
    )
    silver = silver_table(spark, scratch_folder(spark, "silver"))
    quarantine = silver_jobs.document_quarantine_table(
        spark, scratch_folder(spark, "quarantine")
    )
    silver_jobs.recover_raw_zone(
        silver,
        documents_df,
        empty_dataframe(spark, HISTORY_PREPARED),
        quarantine,
        loaded_at,
    )
    return trace_file_outcomes(files_df, quarantine.read())


def silver_with_quote_time(
    spark: SparkSession, snapshot: str, loaded_at: datetime = REPLAY_TIME
) -> DataFrame:
    """Convert live quotes to silver rows, keeping the event time so that intraday prices can be ordered."""
    observations_df = clean_with_event_time(read_input(spark, snapshot, "quotes"))
    return add_load_timestamp(observations_df, loaded_at).select(
        *LOADED_PRICES.names, "event_ts"
    )


def build_dim_date(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the date dimension from the dates present in silver."""
    return _build_warehouse(spark, snapshot, DIM_DATE).read(DIM_DATE)


def build_dim_time(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the time-of-day dimension from silver's ingestion timestamps."""
    return _build_warehouse(spark, snapshot, DIM_TIME).read(DIM_TIME)


def build_dim_currency(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the currency dimension, with a stable surrogate key and a display symbol."""
    return _build_warehouse(spark, snapshot, DIM_CURRENCY).read(DIM_CURRENCY)


def build_star_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the full star schema from silver and return its fact table."""
    return _build_warehouse(spark, snapshot, *star.STAR_MODELS).read(FACT)


def build_flat_fact(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the flat fact table, with a date key and denormalized currency and lineage columns."""
    return _build_warehouse(spark, snapshot, *star.FLAT_MODELS).read(FLAT_FACT)


def dashboard_extract(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the star schema and denormalize it into the dataset that the dashboard reads."""
    return star.extract_for_dashboard(
        _build_warehouse(spark, snapshot, *star.STAR_MODELS)
    )
