"""Readers for a lake snapshot: a directory with one `<name>.parquet` file or subdirectory per input."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from troylake import schemas
from troylake.sources.storage import stream_files

INPUTS = {
    "quotes": schemas.QUOTES,
    "quote_messages": schemas.QUOTE_MESSAGES,
    "quote_files": schemas.QUOTE_FILES,
    "history_wide": schemas.HISTORY_WIDE,
    "history_files": schemas.HISTORY_FILES,
    "history_prepared": schemas.HISTORY_PREPARED,
    "loaded_prices": schemas.LOADED_PRICES,
}

# Default load timestamp for snapshot replays, fixed so that two replays can be compared.
REPLAY_TIME = datetime(2024, 4, 2, 0, 5, 7, tzinfo=timezone.utc)


def input_path(snapshot_dir: str, name: str) -> str:
    """Return the path of the input `name` in a snapshot."""
    return f"{snapshot_dir}/{name}.parquet"


def read_input(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read a snapshot input with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(input_path(snapshot_dir, name))


def stream_input(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read a snapshot input as a stream."""
    return stream_files(spark, input_path(snapshot_dir, name), INPUTS[name])
