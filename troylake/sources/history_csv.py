"""Readers and writers for history files: wide CSV exports, prepared CSV in the raw zone and the Parquet archive.

Values are read and written as strings, preserving whitespace. They never span lines, so large files are splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from troylake.errors import DataError
from troylake.functions.delimited import cell_text, csv_cells
from troylake.operators.history import DATE_COLUMN
from troylake.operators.relational import evaluate_once
from troylake.schemas import HISTORY_PREPARED
from troylake.session import spool
from troylake.sources.storage import require_replaceable

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_wide_history(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with varying headers into one DataFrame, naming an unnamed first column `Date`.

    Spark's reader applies the first file's header to all files, which would mislabel currencies as soon as an
    export changes its columns. Here each file is parsed with its own header, and missing columns are null.
    The files are read once. Only the distinct column names, which form the schema, are collected to the driver.
    """
    lines = spool(_read_numbered_lines(spark, path), "history-lines")
    first_lines = (
        lines.filter("in_first_split")
        .groupBy("file")
        .agg(F.min("position"), min_by("line", "position"))
    )
    headers = first_lines.toDF("file", "header_position", "line").withColumn(
        "names", _column_names(col("line"))
    )
    headers = spool(headers.drop("line"), "history-headers")

    exploded = headers.select("file", posexplode("names").alias("index", "name"))
    fields = exploded.groupBy(lower("name").alias("key")).agg(
        F.min(struct("file", "index", "name")).alias("first")
    )
    fields = sorted(fields.collect(), key=lambda row: row.first)
    if not fields:
        raise DataError(f"found no CSV header in {path}")

    keys = transform("names", lambda name: lower(name))
    indices = array(
        *(array_position("keys", row.key).cast("int") - 1 for row in fields)
    )
    column_mappings = headers.withColumn("keys", keys).select(
        "file", "header_position", indices.alias("slots")
    )
    df = lines.join(column_mappings, "file").filter("position != header_position")
    df = evaluate_once(df, cells=csv_cells(col("line")))
    cols = (
        cell_text(get("cells", col("slots")[index])).alias(row.first.name)
        for index, row in enumerate(fields)
    )
    return df.select(*cols)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of all files. `position` is unique and increases within each file split."""
    lines = spark.read.text(path, recursiveFileLookup=True, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        monotonically_increasing_id().alias("position"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines.filter("line != ''")


def _column_names(header: Column) -> Column:
    """Parse a header into unique column names, using the column index to disambiguate empty and duplicate names."""

    def append_unique_name(names: Column, cell: Column) -> Column:
        index = size(names).cast("string")

        def is_duplicate(name: Column) -> Column:
            return exists(names, lambda existing: lower(existing) == lower(name))

        def add_suffix_if_duplicate(name: Column, _: Column) -> Column:
            return when(is_duplicate(name), concat(name, index)).otherwise(name)

        name = coalesce(
            cell_text(cell), when(index == "0", DATE_COLUMN), concat(lit("_c"), index)
        )
        suffixed_name = aggregate(names, name, add_suffix_if_duplicate)
        return array_append(
            names, when(is_duplicate(name), suffixed_name).otherwise(name)
        )

    return aggregate(
        csv_cells(header), array().cast("array<string>"), append_unique_name
    )


def read_prepared_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all prepared CSV files under `path`. A header that does not match the schema fails the job."""
    return spark.read.schema(HISTORY_PREPARED).csv(
        path, recursiveFileLookup=True, enforceSchema=False, **CSV_DIALECT
    )


def write_prepared_history(prepared_df: DataFrame, path: str) -> None:
    """Overwrite the prepared CSV at `path`."""
    require_replaceable(prepared_df.sparkSession, path)
    prepared_df.select(*HISTORY_PREPARED.names).write.csv(
        path, mode="overwrite", **CSV_DIALECT
    )


def write_history_archive(wide_df: DataFrame, path: str) -> None:
    """Overwrite the wide-format Parquet archive at `path`."""
    require_replaceable(wide_df.sparkSession, path)
    wide_df.write.parquet(path, mode="overwrite")
