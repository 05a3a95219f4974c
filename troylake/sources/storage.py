"""File system helpers for operations that Spark's readers do not provide."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from troylake.errors import DataError

# Default micro-batch limit in bytes per cluster core, so that a backlog is processed in bounded batches.
BATCH_BYTES_PER_CORE = 64 << 20


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `qualify_path` result, as Python workers cannot call Hadoop."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, as Spark's readers and writers resolve it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the `paths` that exist. All must be on the same file system."""
    if not paths:
        return []
    file_system = resolve_hadoop_path(spark, paths[0])[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if file_system.exists(path_class(path))]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def require_replaceable(
    spark: SparkSession, path: str, partitions: Iterable[str] = ()
) -> None:
    """Raise if `path` contains anything other than Spark output, to prevent data loss from a mistyped path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    spark_output_prefixes = ("_", ".", "part-", *(f"{name}=" for name in partitions))
    for entry in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        name = entry.getPath().getName()
        if not name.startswith(spark_output_prefixes):
            raise DataError(f"refusing to replace {path}, which also holds {name}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet data from a growing directory or a single file in micro-batches of bounded size."""
    if not any(name.lower().endswith("pertrigger") for name in options):
        options["maxBytesPerTrigger"] = str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    if is_file(spark, path):
        # The file source only accepts directories and glob patterns, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**options).parquet(path)
