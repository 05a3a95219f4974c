"""Recursive file listing that includes the empty files Spark's readers skip."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, timestamp_micros

from troylake.session import spool
from troylake.sources.storage import resolve_arrow_path, qualify_path

_ENTRY_SCHEMA = "file_path string, modified long, length long"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's `file_path`, modification time (`landed_at`) and `length`, skipping hidden paths as Spark does.

    The directory tree is traversed breadth-first, and each level is listed in parallel on the executors.
    """
    levels = []
    folders = spark.range(1).select(
        lit(quote(qualify_path(spark, folder), safe="/:@=")).alias("file_path")
    )
    while folder_count := folders.count():
        repartitioned = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism)
        )
        levels.append(
            spool(repartitioned.mapInArrow(_list_entries, _ENTRY_SCHEMA), "listing")
        )
        folders = levels[-1].filter(isnull("length")).select("file_path")
    files = reduce(DataFrame.union, levels).filter(isnotnull("length"))
    return files.select(
        "file_path", timestamp_micros("modified").alias("landed_at"), "length"
    )


def _list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each directory. Subdirectories have a null `length`."""
    schema = pa.schema(
        {"file_path": pa.string(), "modified": pa.int64(), "length": pa.int64()}
    )
    for folder in (
        folder for batch in batches for folder in batch["file_path"].to_pylist()
    ):
        file_system, path = resolve_arrow_path(unquote(folder))
        entries = [
            {
                "file_path": f"{folder}/{quote(entry.base_name, safe='=')}",
                "modified": (entry.mtime_ns or 0) // 1000,
                "length": entry.size,
            }
            for entry in file_system.get_file_info(FileSelector(path))
            if entry.type in (FileType.File, FileType.Directory)
            and not entry.base_name.startswith(("_", "."))
        ]
        yield pa.RecordBatch.from_pylist(entries, schema)
