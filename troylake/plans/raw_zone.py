"""Raw zone jobs: publish quotes, read well-formed files and compact small files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from troylake.errors import DataError
from troylake.functions.clock import month_label, utc_date
from troylake.operators.documents import (
    decode_quote_files,
    encode_quotes,
    is_quote_file,
)
from troylake.schemas import COMPACTED_FILES
from troylake.session import spool
from troylake.sources.table import Table
from troylake.sources.topic import Topic

log = logging.getLogger(__name__)


def publish_quotes(quotes_df: DataFrame, topic: Topic) -> None:
    """Append every quote to the topic, valid or not, excluding the feed's metadata columns."""
    topic.append(encode_quotes(quotes_df.drop("quote_id", "received_at")))


def read_well_formed_files(files_df: DataFrame) -> DataFrame:
    """Return the quote from each well-formed quote file, skipping malformed and empty files.

    The files are parsed once, eagerly, so that the skipped file counts are logged before the result is used.
    """
    decoded_df = decode_quote_files(files_df.filter(is_quote_file(col("file_path"))))
    quotes_df = spool(
        decoded_df.select("file_path", "price", "currency", "updated_at", "status"),
        "quote-files",
    )
    status = col("status")
    malformed_count, empty_count = quotes_df.agg(
        count_if(status == "malformed"), count_if(status == "empty")
    ).first()
    level = logging.WARNING if malformed_count else logging.INFO
    log.log(
        level,
        "left out %d malformed and %d empty quote file(s)",
        malformed_count,
        empty_count,
    )
    return quotes_df.filter(status == "ok").drop("status")


def compacted_files_table(spark: SparkSession, path: str) -> Table:
    """Return the table of compacted quote files. A silver rebuild can use it as its raw quote directory."""
    partition_cols = {"landed_month": col("landed_month")}
    return Table(
        spark,
        path,
        COMPACTED_FILES,
        partition_cols,
        clustered_by=utc_date(col("landed_at")),
    )


def pack_quote_files(files_df: DataFrame, target_table: Table) -> int:
    """Copy quote files, including malformed ones, unchanged into `target_table` and return their count.

    Already compacted files are not copied again, and the originals are kept. Raises `DataError` unless each file
    is stored exactly once.
    """
    landed_month = month_label(utc_date(col("landed_at")))
    quote_files_df = files_df.filter(is_quote_file(col("file_path"))).withColumn(
        "landed_month", landed_month
    )
    key_cols = ["landed_month", "file_path"]
    extent = target_table.insert_missing(quote_files_df, key_cols)
    stored_count = (
        target_table.read(extent).join(quote_files_df, key_cols, "left_semi").count()
    )
    if stored_count != extent.rows:
        raise DataError(
            f"took {extent.rows} quote files but {target_table.path} holds {stored_count} of them"
        )
    log.info("%d quote files are packed in %s", stored_count, target_table.path)
    return stored_count
