"""Named streaming queries. Each replays a snapshot, writes to the shared folder and returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.session import scratch_folder
from troylake.sources.raw_quotes import read_landed, read_rejected
from troylake.sources.silver import silver_table
from troylake.sources.snapshot import input_path, read_input, stream_input
from troylake.sources.topic import FolderTopic
from troylake.streaming import landing, monitors, prices


def _stream_messages(spark: SparkSession, snapshot: str) -> DataFrame:
    return FolderTopic(input_path(snapshot, "quote_messages")).subscribe(spark)
