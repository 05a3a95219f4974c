"""The warehouse: star schema tables stored under one directory and registered in a catalog database."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, lit, struct

from troylake import schemas
from troylake.operators.star import stage_prices
from troylake.session import scratch_folder, setting
from troylake.sources import storage
from troylake.sources.table import Table

DEFAULT_DATABASE = "gold"

SILVER = "silver"
STAGING = "staging"
DIM_DATE = "dim_date"
DIM_TIME = "dim_time"
DIM_CURRENCY = "dim_currency"
FACT = "fact"
FLAT_FACT = "flat_fact"

DIMENSION_KEYS = {DIM_DATE: "date_id", DIM_TIME: "time_id", DIM_CURRENCY: "currency_id"}

_SCHEMAS = {
    DIM_DATE: schemas.DIM_DATE,
    DIM_TIME: schemas.DIM_TIME,
    DIM_CURRENCY: schemas.DIM_CURRENCY,
    FACT: schemas.FACT,
    FLAT_FACT: schemas.FLAT_FACT,
}


@dataclass(frozen=True)
class Warehouse:
    """The star schema under `location`. The files are the source of truth, so reads need no persistent catalog.

    Tables are registered in `database`, or as temporary views if it is None.
    """

    spark: SparkSession
    location: str
    database: str | None = DEFAULT_DATABASE
    file_format: str = "parquet"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in shared scratch storage, to test a build without changing live tables or the catalog."""
        return cls(spark, scratch_folder(spark, "warehouse"), database=None)

    def path(self, name: str) -> str:
        """Return a table's directory."""
        return f"{self.location}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from its files."""
        reader = self.spark.read.format(self.file_format).schema(_SCHEMAS[name])
        return reader.load(self.path(name), recursiveFileLookup=True)

    def dimensions(self) -> list[DataFrame]:
        """Read the date, time and currency dimensions, in that order."""
        return [self.read(name) for name in DIMENSION_KEYS]

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the row count of each table, or 0 if it does not exist."""
        counts = dict.fromkeys(names, 0)
        existing_tables = [
            name for name in counts if storage.exists(self.spark, self.path(name))
        ]
        if existing_tables:
            count_dfs = [
                self.read(name).agg(lit(name), count("*")) for name in existing_tables
            ]
            counts.update(map(tuple, reduce(DataFrame.union, count_dfs).collect()))
        return counts

    def materialize_view(self, name: str, df: DataFrame) -> None:
        """Register `df` as a temporary view."""
        df.createOrReplaceTempView(name)

    def publish_staging(self, silver: Table | DataFrame) -> DataFrame:
        """Publish and return the staging view. Given a `Table` and a database, add both table and view to it."""
        if not (self.database and isinstance(silver, Table)):
            staging = stage_prices(
                silver.read() if isinstance(silver, Table) else silver
            )
            self.materialize_view(STAGING, staging)
            return staging
        self._create_database()
        table = f"{self.database}.{SILVER}"
        view = f"{self.database}.{STAGING}"
        schema_df = storage.empty_dataframe(self.spark, silver.schema).withColumns(
            dict(silver.partitions)
        )
        schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema_df.dtypes)
        location = (
            storage.qualify_path(self.spark, silver.path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        # Let readers discover partitions from the file system, so new years need not be registered in the catalog.
        with setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            partition_cols = ", ".join(silver.partitions)
            self.spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING {silver.file_format} "
                f"PARTITIONED BY ({partition_cols}) LOCATION '{location}'"
            )
        view_cols = ", ".join(stage_prices(schema_df).columns)
        source_cols = ", ".join(schemas.LOADED_PRICES.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} ({view_cols}) AS SELECT {source_cols} FROM {table}"
        )
        return self.spark.table(view)

    def describe(self, names: Iterable[str]) -> DataFrame:
        """Return one row per column of the named catalog relations, with type, format and size metadata."""
        return reduce(DataFrame.union, map(self._describe, names))

    def require_own(self, name: str) -> None:
        """Raise if a table's directory contains anything other than warehouse output."""
        storage.require_replaceable(self.spark, self.path(name), ["part"])

    def materialize_table(self, name: str, df: DataFrame) -> None:
        """Create or replace a table. Raise if its directory contains anything other than Spark output."""
        self.require_own(name)
        writer = df.write.format(self.file_format).mode("overwrite")
        if self.database:
            self._create_database()
            # The catalog would resolve a relative path against its own directory.
            path = storage.qualify_path(self.spark, self.path(name))
            writer.saveAsTable(
                f"{self.database}.{name}", path=path, recursiveFileLookup=True
            )
        else:
            writer.save(self.path(name))
            self._refresh(name)

    def clear(self, name: str) -> None:
        """Create or replace a table with no rows."""
        self.materialize_table(
            name, storage.empty_dataframe(self.spark, _SCHEMAS[name])
        )

    def parts(self, name: str) -> list[str]:
        """Return the `part` values of a table's non-empty partitions. Each can be overwritten independently."""
        data_paths = storage.glob_paths(
            self.spark, f"{self.path(name)}/part=*/{{part-,increment=}}*"
        )
        return sorted(
            {path.split("/")[-2].removeprefix("part=") for path in data_paths}
        )

    def add_to_parts(self, name: str, df: DataFrame, increment: int) -> None:
        """Add `df` to the partitions in its `part` column. Rewriting the same `increment` overwrites those rows."""
        self._overwrite_folders(
            name, df.withColumn("increment", lit(increment)), "part", "increment"
        )

    def replace_parts(
        self, name: str, df: DataFrame, parts_to_clear: Iterable[str]
    ) -> None:
        """Truncate `parts_to_clear` and overwrite the partitions given by the `part` column of `df`."""
        for part in parts_to_clear:
            empty_writer = (
                df.limit(0)
                .write.format(self.file_format)
                .partitionBy("part")
                .mode("overwrite")
            )
            empty_writer.save(
                f"{self.path(name)}/part={part}", partitionOverwriteMode="static"
            )
        self._overwrite_folders(name, df, "part")

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table."""
        df.select(*_SCHEMAS[name].names).write.format(self.file_format).mode(
            "append"
        ).save(self.path(name))
        self._refresh(name)

    def _create_database(self) -> None:
        location = storage.qualify_path(self.spark, self.location)
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, location],
        )

    def _describe(self, name: str) -> DataFrame:
        df = self.spark.table(f"{self.database}.{name}")
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.database}.{name} AS JSON").first()[
                0
            ]
        )
        size_bytes = lit(None).cast("long")
        if "location" in metadata:
            files = self.spark.read.format("binaryFile").load(
                metadata["location"], recursiveFileLookup=True
            )
            size_bytes = files.agg(coalesce(F.sum("length"), lit(0))).scalar()
        fields = (struct(lit(column), lit(dtype)) for column, dtype in df.dtypes)
        stats = df.agg(count("*").alias("row_count")).withColumn(
            "size_bytes", size_bytes
        )
        return stats.select(
            lit(name).alias("relation_name"),
            inline(array(*fields)).alias("column_name", "data_type"),
            lit("view" if metadata["type"] == "VIEW" else "table").alias(
                "relation_type"
            ),
            lit(metadata.get("provider")).cast("string").alias("table_format"),
            "row_count",
            "size_bytes",
        )

    def _overwrite_folders(
        self, name: str, df: DataFrame, *partition_cols: str
    ) -> None:
        writer = (
            df.write.format(self.file_format)
            .partitionBy(*partition_cols)
            .mode("overwrite")
        )
        writer.save(self.path(name), partitionOverwriteMode="dynamic")
        self._refresh(name)

    def _refresh(self, name: str) -> None:
        if not self.database:
            self.materialize_view(name, self.read(name))
        elif self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
