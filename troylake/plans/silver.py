"""Jobs that write the silver table. Each job is safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from troylake.operators.cleaning import (
    build_silver,
    clean,
    union_sources,
    normalize_history,
    normalize_quotes,
    add_load_timestamp,
)
from troylake.operators.documents import mark_malformed
from troylake.operators.history import latest_delivered_prices
from troylake.quality.raw_zone import validated_observations
from troylake.schemas import OBSERVATION, STRING, columns
from troylake.session import Workspace
from troylake.sources import storage
from troylake.sources.history_csv import read_prepared_history
from troylake.sources.raw_quotes import RAW_FORMATS, read_quote_documents
from troylake.sources.table import Table


def document_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table of malformed documents that loads skip, stored verbatim with their file paths."""
    return Table(spark, path, columns(file_path=STRING, document=STRING))


def rebuild_silver(
    silver: Table,
    quote_folder: str,
    history_folder: str,
    loaded_at: datetime | None = None,
    raw_formats: Sequence[str] = tuple(RAW_FORMATS),
    quarantine: Table | None = None,
) -> None:
    """Run a full refresh of silver from the raw zone, excluding the documents in `quarantine`.

    Fails before modifying silver on a missing directory, a history schema mismatch or a malformed quote.
    """
    history = read_prepared_history(silver.spark, history_folder)
    documents = read_quote_documents(silver.spark, quote_folder, raw_formats)
    _replace_silver(silver, documents, history, quarantine, loaded_at)


def recover_raw_zone(
    silver: Table,
    documents: DataFrame,
    history_df: DataFrame,
    quarantine: Table,
    loaded_at: datetime | None = None,
) -> None:
    """Recover a failed rebuild: copy the distinct malformed `documents` to `quarantine` and load the rest.

    Raw files are left in place. Loads that use the quarantine skip only exact matches on path and content, so
    a file that is repaired later is picked up again.
    """
    malformed = (
        mark_malformed(documents, "document").filter("malformed").drop("malformed")
    )
    quarantine.create().insert_missing(malformed.distinct(), quarantine.schema.names)
    _replace_silver(silver, documents, history_df, quarantine, loaded_at)


def _replace_silver(
    silver: Table,
    documents: DataFrame,
    history_df: DataFrame,
    quarantine: Table | None,
    loaded_at: datetime | None,
) -> None:
    if quarantine and storage.exists(quarantine.spark, quarantine.path):
        documents = documents.join(
            quarantine.read(), quarantine.schema.names, "left_anti"
        )
    with Workspace("observations") as workspace:
        live = validated_observations(documents, workspace)
        history = workspace.spool(clean(normalize_history(history_df)))
        silver.replace(add_load_timestamp(union_sources(live, history), loaded_at))


def reload_year(
    silver: Table,
    year: int,
    quotes: DataFrame,
    history_df: DataFrame,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite one year partition of silver after materializing its new rows. Other partitions are unchanged."""
    with Workspace("observations") as workspace:
        silver_df = build_silver(quotes, history_df, loaded_at)
        silver.replace_partition(
            year, workspace.spool(silver_df.filter(silver_df["year"] == year))
        )


def merge_quotes(
    silver: Table, quotes: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Insert valid observations from `quotes` that are not already in silver. Existing rows are never updated."""
    silver.insert_missing(
        add_load_timestamp(clean(normalize_quotes(quotes)), loaded_at),
        OBSERVATION.names,
    )


def apply_history_corrections(
    silver: Table, deliveries: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Upsert the latest usable USD price for each date in `deliveries`. Invalid lines never delete existing rows."""
    silver.upsert(
        add_load_timestamp(latest_delivered_prices(deliveries), loaded_at),
        ("event_date", "currency", "source"),
    )
