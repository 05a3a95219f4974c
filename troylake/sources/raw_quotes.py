"""Readers for quote documents in the raw zone, with recursive file lookup."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from troylake.functions.text import trim_ascii
from troylake.schemas import (
    LANDED_MESSAGES,
    QUOTE_FILES,
    REJECTED_MESSAGES,
    STRING,
    columns,
)
from troylake.sources.listing import list_files
from troylake.sources.storage import stream_files

_FILE_PATH = "_metadata.file_path"


def _reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def _read_nonempty_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    files = _reader(spark, "*.json").text(folder, wholetext=True)
    return files.select(_FILE_PATH, "_metadata.file_modification_time", "value").toDF(
        *QUOTE_FILES.names
    )


def list_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `.json` file, with its `file_path`, modification time (`landed_at`) and contents (`body`)."""
    nonempty_files = _read_nonempty_quote_files(spark, folder)
    empty_files = list_files(spark, folder).filter(
        (col("length") == 0) & col("file_path").endswith(".json")
    )
    return nonempty_files.union(empty_files.select("file_path", "landed_at", lit("")))


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the well-formed messages landed from the topic, each with its topic position and `document`."""
    return _reader(spark, "*.parquet").schema(LANDED_MESSAGES).parquet(folder)


def stream_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed messages as a stream, for jobs that process each file once."""
    return stream_files(
        spark,
        folder,
        LANDED_MESSAGES,
        recursiveFileLookup="true",
        pathGlobFilter="*.parquet",
    )


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages quarantined as malformed, each with its topic position and `payload`."""
    return _reader(spark, "*.parquet").schema(REJECTED_MESSAGES).parquet(folder)


def _read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _read_nonempty_quote_files(spark, folder).select("file_path", "body")


def _read_jsonl_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _reader(spark, "*.jsonl").text(folder).select(_FILE_PATH, "value")


def _read_parquet_documents(spark: SparkSession, folder: str) -> DataFrame:
    df = (
        _reader(spark, "*.parquet")
        .schema(columns(document=STRING, body=STRING))
        .parquet(folder)
    )
    return df.select(_FILE_PATH, coalesce("document", "body"))


RAW_FORMATS = {
    "json": _read_json_documents,
    "jsonl": _read_jsonl_documents,
    "parquet": _read_parquet_documents,
}


def read_quote_documents(
    spark: SparkSession, folder: str, formats: Sequence[str] = tuple(RAW_FORMATS)
) -> DataFrame:
    """Read every non-blank quote `document` under `folder`, with its source `file_path`.

    A `.json` file contains one document with any indentation, a `.jsonl` file one per line, and a `.parquet` file
    landed messages or packed files. Each format costs one listing, so for large directories pass only those in use.
    """
    dfs = [
        RAW_FORMATS[name](spark, folder).toDF("file_path", "document")
        for name in formats
    ]
    return drop_blank_documents(reduce(DataFrame.union, dfs))


def drop_blank_documents(documents: DataFrame) -> DataFrame:
    """Drop rows whose `document` is null, empty or only ASCII whitespace."""
    return documents.filter(trim_ascii(col("document")) != "")
