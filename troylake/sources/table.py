"""A partitioned, file-based table whose writes can be retried after a failure. Concurrent writers are unsupported."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from troylake.errors import DataError
from troylake.operators.relational import join_null_safe
from troylake.session import Workspace
from troylake.sources import storage

# Maximum number of 8-byte key hashes broadcast to pre-filter existing rows before the shuffle.
MAX_BROADCAST_FINGERPRINTS = 4_000_000

_TASKS_PER_CLUSTER = 4
_STAGED_REVISION = "staged_revision"
# All files from one write share the same UUID in their names.
_WRITE_ID_PATTERN = r"/part-\d+-([0-9a-f-]{36})[^/]*$"


def _date_literal(days_since_epoch: int) -> Column:
    return date_from_unix_date(lit(days_since_epoch))


@dataclass(frozen=True)
class Extent:
    """The partition directories that a set of rows maps to, and its row counts keyed by days since the epoch."""

    folders: list[str]
    rows_by_day: Counter[int]

    @property
    def rows(self) -> int:
        """The total row count."""
        return self.rows_by_day.total()

    def day_beyond(self, limit: int) -> int | None:
        """Return the first day on which the cumulative row count exceeds `limit`, or None if it never does."""
        days = sorted(self.rows_by_day)
        running_totals = accumulate(self.rows_by_day[day] for day in days)
        return next(
            (
                day
                for day, total in zip(days, running_totals, strict=True)
                if total > limit
            ),
            None,
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table with the given `schema`, stored at `path`.

    `partitions` maps each partition column to the expression that computes it. Values must be simple and of low
    cardinality, such as years, months or bucket numbers. Within a partition, rows are distributed across files by
    `clustered_by` and sorted by the date column `sorted_by`, so writes run in parallel and date filters skip files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Mapping[str, Column] = field(default_factory=dict)
    sorted_by: str | None = None
    clustered_by: Column | None = None
    file_format: str = "parquet"

    def create(self) -> Table:
        """Create the table directory if needed, so that a new table can be read as empty."""
        storage.make_folder(self.spark, self.path)
        return self

    def read(self, extent: Extent | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in `extent` without listing other directories."""
        if extent is None:
            return self.read_paths([self.path])
        return self.read_paths(
            storage.filter_existing_paths(self.spark, extent.folders)
        )

    def read_paths(self, paths: list[str]) -> DataFrame:
        """Read the given files or directories of the table."""
        if not paths:
            return storage.empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.load(paths, basePath=self.path).select(*self.schema.names)

    def read_partitions(self, labels: Sequence[str]) -> DataFrame:
        """Read the partitions whose `partition_label` is in `labels`."""
        return self.read(
            Extent([self._folder(label.split("_")) for label in labels], Counter())
        )

    def read_from(self, min_value: str) -> DataFrame:
        """Read the top-level partitions whose value is at least `min_value`, compared as strings."""
        folders = storage.glob_paths(self.spark, self._folder(["*"]))
        return self.read_paths(
            [folder for folder in folders if folder.rpartition("=")[2] >= min_value]
        )

    @property
    def partition_label(self) -> Column:
        """A row's partition values joined into one string, such as `2024_live`."""
        return concat_ws("_", *self.partitions.values())

    def files(self) -> DataFrame:
        """List each data `file` with its `partition_label` as `part`, without opening any files."""
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        values = (
            regexp_extract("path", f".*/{name}=([^/]*)/", 1) for name in self.partitions
        )
        return files_df.select(
            concat_ws("_", *values).alias("part"), col("path").alias("file")
        )

    def settled(self) -> Table:
        """Publish any pending staged write, including one interrupted by a failure."""
        if self._has_marker("_STAGED") and not self._has_marker("_PUBLISHED"):
            self.replace_partitions(self._staged_rows())
            for marker in storage.glob_paths(self.spark, f"{self._staging}/_VACATED-*"):
                folder = self._folder(marker.rpartition("_VACATED-")[2].split("_"))
                storage.empty_dataframe(self.spark, self.schema).write.save(
                    folder, self.file_format, "overwrite"
                )
            self._mark("_PUBLISHED")
        return self

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition and clustering keys, so that it is written as a few large files."""
        shuffle_keys = dict(self.partitions)
        if self.clustered_by is not None:
            salt = pmod(F.hash(*self.schema.names), lit(_TASKS_PER_CLUSTER))
            shuffle_keys["_cluster"] = when(
                self.clustered_by.isNotNull(), struct(self.clustered_by, salt)
            )
        # Unlike `repartition`, the rebalance hint splits skewed partitions and coalesces small ones.
        rebalanced = (
            df.select(*self.schema.names)
            .withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
        )
        return rebalanced.select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append `df` without a shuffle."""
        self._writer(df).mode("append").save(self.path)

    def append_and_read(self, df: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Append `df`, then read back only the new files in the partitions given by `labels`."""
        existing_files = set(self.read_partitions(labels).inputFiles())
        self.append(df)
        new_files = set(self.read_partitions(labels).inputFiles()) - existing_files
        return self.read_paths(sorted(map(unquote, new_files)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, dropping partitions absent from `df`. Materialize `df` first if reading it can fail."""
        storage.require_replaceable(self.spark, self.path, self.partitions)
        self._overwrite(self.arranged(df), "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` and leave the others untouched."""
        self._overwrite(self.arranged(df), "dynamic")

    def replace_partition(self, value: int | str, df: DataFrame) -> None:
        """Overwrite one top-level partition with the matching rows of `df`, emptying it if none match."""
        self.settled()
        (name, expression), *subpartitions = self.partitions.items()
        schema = StructType([column for column in self.schema if column.name != name])
        subtable = replace(
            self,
            path=f"{self.path}/{name}={value}",
            schema=schema,
            partitions=dict(subpartitions),
        )
        subtable.replace(df.filter(expression == value))

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> Extent:
        """Insert the rows of `df` whose `keys` are not yet in the table. This is idempotent.

        `df` must be unique on `keys`, and the keys must determine a row's partition and sort value.
        """
        self.settled()
        with Workspace("candidates") as workspace:
            df = workspace.spool(df.select(*self.schema.names))
            extent = self.extent(df)
            self.append(self.arranged(self.missing(df, keys, extent)))
        return extent

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> Extent:
        """Upsert `df`, replacing all existing rows with the same `keys`. The keys must determine a row's partition."""

        def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
            return join_null_safe(
                existing, changes.select(*keys), keys, "left_anti"
            ).unionByName(changes)

        return self.merge(df, apply_changes, revision=f"upsert-{uuid.uuid4().hex}")

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        revision: str,
        neighbours: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Extent:
        """Rewrite the partitions present in `df` with the result of `merge_fn(existing, df)`.

        If the merge crosses partition boundaries, `neighbours(df)` must return the existing rows involved. Their
        partitions are rewritten too, and may end up empty.

        The result is fully staged before it overwrites its input, so a failure at any point loses no data: the
        next write publishes what was staged. Retrying the latest `revision` does not merge its rows again.
        """
        self.settled()
        with Workspace("changes") as workspace:
            changes = workspace.spool(df.select(*self.schema.names))
            extent = self.extent(
                changes.unionByName(neighbours(changes)) if neighbours else changes
            )
            if extent.rows and not self._is_staged(revision):
                self._stage(merge_fn(self.read(extent), changes), revision)
                if neighbours:
                    existing_labels = self.read(extent).select(self.partition_label)
                    staged_labels = self._staged_rows().select(self.partition_label)
                    for (label,) in existing_labels.subtract(staged_labels).collect():
                        self._mark(f"_VACATED-{label}")
                self._mark("_STAGED")
                self.settled()
        return extent

    def compact(self, value: int | str, rows_per_file: int = 1_000_000) -> None:
        """Compact one top-level partition into files of about `rows_per_file` rows, if that reduces the file count.

        The old files are replaced only after the staged row count is verified against the original.
        """
        df = self.settled().read(Extent([self._folder([value])], Counter()))
        extent = self.extent(df)
        num_tasks = math.ceil(extent.rows / rows_per_file)
        # A task writes one extra file for each subpartition boundary it crosses.
        if not extent.rows or len(df.inputFiles()) < num_tasks + len(extent.folders):
            return
        self._stage(df, revision=f"compact-{uuid.uuid4().hex}")
        if (staged_count := self._staged_rows().count()) != extent.rows:
            raise DataError(
                f"staged {staged_count} of the {extent.rows} rows of {self._folder([value])}"
            )
        self._mark("_STAGED")
        range_keys = [*self.partitions.values(), self._day, F.hash(*self.schema.names)]
        self._overwrite(
            self._staged_rows().repartitionByRange(num_tasks, *range_keys), "dynamic"
        )
        self._mark("_PUBLISHED")

    def compact_fragmented(self, extent: Extent, max_writes: int) -> None:
        """Compact the top-level partitions of `extent` whose files come from more than `max_writes` writes."""
        pattern = re.compile(
            f".*/{next(iter(self.partitions))}=([^/]*).*{_WRITE_ID_PATTERN}"
        )
        writes = {
            write
            for file in self.settled().read(extent).inputFiles()
            for write in pattern.findall(file)
        }
        for value, count in Counter(value for value, _ in writes).items():
            if count > max_writes:
                self.compact(value)

    def side_folder(self, name: str) -> str:
        """Return the path of a working directory that shares the table's lifecycle and is hidden from its readers."""
        return f"{self.path}/_work/{name}"

    @property
    def _staging(self) -> str:
        return self.side_folder("staged")

    def _has_marker(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self._staging}/{name}")

    def _is_staged(self, revision: str) -> bool:
        return self._has_marker("_STAGED") and self._has_marker(
            f"{_STAGED_REVISION}={revision}"
        )

    def _mark(self, name: str) -> None:
        storage.touch(self.spark, f"{self._staging}/{name}")

    def _stage(self, df: DataFrame, revision: str) -> None:
        writer = df.select(
            *self.schema.names, lit(revision).alias(_STAGED_REVISION)
        ).write.mode("overwrite")
        writer.partitionBy(_STAGED_REVISION).option(
            "partitionOverwriteMode", "static"
        ).parquet(self._staging)

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._staging)

    def _folder(self, values: Sequence[int | str]) -> str:
        return "/".join([self.path, *map("{}={}".format, self.partitions, values)])

    @property
    def _day(self) -> Column:
        return col(self.sorted_by) if self.sorted_by else _date_literal(0)

    def extent(self, df: DataFrame) -> Extent:
        """Compute the target partition directories and daily row counts of `df`."""
        folders, rows_by_day = set(), Counter()
        for *values, day, count in (
            df.groupBy(*self.partitions.values(), unix_date(self._day))
            .count()
            .collect()
        ):
            folders.add(self._folder(values))
            rows_by_day[day] += count
        return Extent(sorted(folders), rows_by_day)

    def stored_and_new(self, extent: Extent) -> tuple[list[str], list[str]]:
        """Return the `partition_label` values of `extent`, split into existing and new partitions."""

        def to_labels(folders: set[str]) -> list[str]:
            return sorted(
                "_".join(re.findall("=([^/]*)", folder.removeprefix(self.path)))
                for folder in folders
            )

        existing_folders = set(
            storage.filter_existing_paths(self.spark, extent.folders)
        )
        return to_labels(existing_folders), to_labels(
            set(extent.folders) - existing_folders
        )

    def missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        extent: Extent,
        condition: Column | None = None,
    ) -> DataFrame:
        """Anti-join `df` on `keys` against the table, optionally filtered by `condition`. `extent` must cover `df`.

        A batch mostly contains the latest day, plus a small tail of late rows. For the tail's dates, the table scan is
        pre-filtered by a broadcast semi-join on key hashes, so that a few late rows do not shuffle weeks of data.
        """
        days = extent.rows_by_day or [0]
        target = self.read(extent).filter(
            self._day.between(_date_literal(min(days)), _date_literal(max(days)))
        )
        target = target if condition is None else target.filter(condition)
        cutoff_day = extent.day_beyond(MAX_BROADCAST_FINGERPRINTS)
        in_tail = (
            lit(True) if cutoff_day is None else self._day < _date_literal(cutoff_day)
        )
        key_hashes = broadcast(
            df.filter(in_tail).select(xxhash64(*keys).alias("_fingerprint"))
        )
        prefiltered = target.filter(in_tail).join(
            key_hashes, xxhash64(*keys) == col("_fingerprint"), "left_semi"
        )
        return join_null_safe(
            df,
            prefiltered.union(target.filter(~in_tail)).select(*keys).distinct(),
            keys,
            "left_anti",
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        self._writer(df).mode("overwrite").save(
            self.path, partitionOverwriteMode=overwrite_mode
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names).withColumns(dict(self.partitions))
        if self.sorted_by:
            df = df.sortWithinPartitions(*self.partitions, self.sorted_by)
        return df.write.format(self.file_format).partitionBy(*self.partitions)
