"""Streaming ingestion from the topic into the raw zone or directly into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from troylake.operators.documents import decode_quotes, mark_malformed
from troylake.plans.silver import merge_quotes
from troylake.schemas import LANDED_MESSAGES, REJECTED_MESSAGES
from troylake.session import cached
from troylake.sources import storage
from troylake.sources.table import Table
from troylake.streaming.runs import StreamRun


def land_messages(
    messages: DataFrame, raw_folder: str, rejected_folder: str, run: StreamRun
) -> None:
    """Write well-formed messages unchanged to `raw_folder` and quarantine malformed ones with their raw payloads.

    Each micro-batch overwrites its own subfolder in both locations, so retries are idempotent.
    """

    def write_batch(batch: DataFrame, revision: str) -> None:
        with cached(batch):
            documents = batch.filter(~col("malformed")).withColumn(
                "document", col("payload").cast("string")
            )
            documents.select(*LANDED_MESSAGES.names).write.parquet(
                f"{raw_folder}/{revision}", mode="overwrite"
            )
            _set_aside(batch, f"{rejected_folder}/{revision}")

    for folder in (raw_folder, rejected_folder):
        storage.make_folder(messages.sparkSession, folder)
    run.consume(mark_malformed(messages, "payload"), write_batch)


def ingest_into_silver(
    messages: DataFrame, silver: Table, rejected_folder: str, run: StreamRun
) -> None:
    """Merge valid quotes into silver, deduplicating against the rows already in the table."""

    def merge_batch(batch: DataFrame, revision: str) -> None:
        with cached(batch):
            _set_aside(batch, f"{rejected_folder}/{revision}")
            merge_quotes(silver, batch)

    silver.create()
    storage.make_folder(messages.sparkSession, rejected_folder)
    decoded = decode_quotes(messages, "payload")
    run.consume(
        decoded.withColumn("payload", when(col("malformed"), col("payload"))),
        merge_batch,
    )


def _set_aside(batch: DataFrame, folder: str) -> None:
    batch.filter("malformed").select(*REJECTED_MESSAGES.names).hint(
        "rebalance"
    ).write.parquet(folder, mode="overwrite")
