"""Jobs that load the wide-format historical exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from troylake.operators.cleaning import clean, add_load_timestamp, tag_lineage
from troylake.operators.history import (
    cast_if_present,
    currency_columns,
    prepare_history,
    unpivot_history,
)
from troylake.plans.lake import LakePaths
from troylake.plans.silver import rebuild_silver
from troylake.plans.steps import run_steps
from troylake.schemas import HISTORY_INGESTION, HISTORY_SOURCE, OBSERVATION
from troylake.sources import storage
from troylake.sources.history_csv import (
    read_wide_history,
    write_history_archive,
    write_prepared_history,
)
from troylake.sources.silver import silver_table
from troylake.sources.table import Table


def prepare_history_files(spark: SparkSession, exports: str, prepared: str) -> None:
    """Overwrite the raw zone's four-column CSV with the USD prices from the CSV files in `exports`."""
    write_prepared_history(prepare_history(read_wide_history(spark, exports)), prepared)


def archive_history_files(spark: SparkSession, exports: str, archive: str) -> None:
    """Overwrite the Parquet archive with all rows and columns from the CSV files in `exports`."""
    write_history_archive(cast_if_present(read_wide_history(spark, exports)), archive)


def backfill_history(
    spark: SparkSession,
    exports: str,
    lake: LakePaths,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> dict[str, float]:
    """Bootstrap a lake from history alone: prepared CSV, archive and silver. Each step overwrites its output."""
    wide_df = read_wide_history(spark, exports)
    storage.make_folder(spark, lake.raw_quotes)
    silver = silver_table(spark, lake.silver, table_format)
    return run_steps(
        {
            "prepare history": lambda: write_prepared_history(
                prepare_history(wide_df), lake.prepared_history
            ),
            "archive history": lambda: write_history_archive(
                cast_if_present(wide_df), lake.history_archive
            ),
            "rebuild silver": lambda: rebuild_silver(
                silver, lake.raw_quotes, lake.prepared_history, loaded_at
            ),
        }
    )


def load_all_currencies(
    silver: Table, wide_df: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Unpivot all currency columns of an export and insert the prices that are not already in silver."""
    unpivoted_df = tag_lineage(
        unpivot_history(wide_df, currency_columns(wide_df)),
        HISTORY_SOURCE,
        HISTORY_INGESTION,
    )
    silver.insert_missing(
        add_load_timestamp(clean(unpivoted_df), loaded_at), OBSERVATION.names
    )
