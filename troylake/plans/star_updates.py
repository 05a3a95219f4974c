"""Incremental star schema loads that process only changes in silver and give the same result as a full refresh.

Silver files are immutable: they are only added or deleted. Progress is therefore tracked as a list of processed files,
and changes are detected from a file listing without scanning data. Each silver partition maps to one fact partition.
New files append to it; a deleted file (e.g. after a correction) triggers an overwrite. Other partitions are unchanged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnull, lit, when

from troylake.operators import star
from troylake.plans.star import DIMENSION_BUILDERS, STAR_MODELS
from troylake.schemas import DATE, LONG, STRING, TIMESTAMP, columns
from troylake.session import Workspace
from troylake.sources import storage
from troylake.sources.table import Table
from troylake.sources.warehouse import FACT, Warehouse

log = logging.getLogger(__name__)

_JOURNAL_SCHEMAS = {
    "files": columns(part=STRING, file=STRING),
    "members": columns(
        part=STRING,
        event_date=DATE,
        currency=STRING,
        ingestion_timestamp=TIMESTAMP,
        facts=LONG,
    ),
}


class TableUpdateStats(NamedTuple):
    """Net rows added and total row count for one table after an incremental run."""

    table_name: str
    added_rows: int
    total_rows: int


def load_star_incrementally(
    silver: Table, warehouse: Warehouse
) -> list[TableUpdateStats]:
    """Incrementally sync the star schema with silver, including late-arriving data.

    Starts from scratch if the star schema is missing or came from a full refresh. Safe to rerun after an interruption.
    """
    warehouse.require_own(FACT)
    journal = _Journal(warehouse)
    counts_before = _get_row_counts(warehouse, journal)
    if not journal.runs():
        log.info("starting the star afresh")
        warehouse.publish_staging(silver.create())
        for name in STAR_MODELS:
            warehouse.clear(name)

    with Workspace("star-update") as workspace:
        files = workspace.spool(silver.files())
        stale_partitions, added_files = _detect_changes(files, journal)
        if stale_partitions or added_files:
            append_df, overwrite_df = (
                df.withColumn("part", silver.partition_label).withColumnRenamed(
                    "gold_price", "price_usd"
                )
                for df in (
                    silver.read_paths(added_files),
                    silver.read_partitions(stale_partitions),
                )
            )
            retained_members = journal.read("members").filter(
                ~col("part").isin(stale_partitions)
            )
            members = workspace.spool(
                retained_members.unionByName(
                    _extract_dimension_members(append_df.union(overwrite_df))
                )
            )
            _add_members(members, warehouse)
            if added_files:
                facts = star.build_fact(
                    append_df, *warehouse.dimensions(), keep=["part"]
                )
                warehouse.add_to_parts(FACT, facts, increment=journal.runs() + 1)
            if stale_partitions:
                empty_partitions = set(stale_partitions) - {
                    row.part for row in members.select("part").distinct().collect()
                }
                warehouse.replace_parts(
                    FACT,
                    star.build_fact(
                        overwrite_df, *warehouse.dimensions(), keep=["part"]
                    ),
                    empty_partitions,
                )
                _drop_unused_members(members, warehouse)
            journal.record(files=files, members=members)
            log.info(
                "took %d new file(s) and renewed %d partition(s) of silver",
                len(added_files),
                len(stale_partitions),
            )
    counts_after = _get_row_counts(warehouse, journal)
    return [
        TableUpdateStats(
            name, counts_after[name] - counts_before[name], counts_after[name]
        )
        for name in STAR_MODELS
    ]


@dataclass(frozen=True)
class _Journal:
    """Incremental load state: the processed silver `files` and the dimension `members` each partition references.

    Stored under the fact table's directory, so replacing the table deletes it. Runs alternate between two
    directories so that the last committed state survives an interruption.
    """

    warehouse: Warehouse

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.path(FACT)}/_journal"

    def runs(self) -> int:
        """Return the number of committed runs. Runs with no changes are not counted."""
        markers = storage.glob_paths(
            self.warehouse.spark, f"{self._folder}/*/files/_RUN-*"
        )
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def read(self, name: str) -> DataFrame:
        """Read a journal table as of the last committed run."""
        spark = self.warehouse.spark
        run_count = self.runs()
        if not run_count:
            return storage.empty_dataframe(spark, _JOURNAL_SCHEMAS[name])
        return spark.read.schema(_JOURNAL_SCHEMAS[name]).parquet(
            f"{self._folder}/{run_count % 2}/{name}"
        )

    def record(self, **tables: DataFrame) -> None:
        """Write the journal tables, then commit the current run with a marker file."""
        run_number = self.runs() + 1
        for name, df in tables.items():
            df.hint("rebalance").write.parquet(
                f"{self._folder}/{run_number % 2}/{name}", mode="overwrite"
            )
        storage.touch(
            self.warehouse.spark,
            f"{self._folder}/{run_number % 2}/files/_RUN-{run_number}",
        )


def _get_row_counts(warehouse: Warehouse, journal: _Journal) -> dict[str, int]:
    if not journal.runs():
        return warehouse.row_counts(STAR_MODELS)
    fact_count = journal.read("members").agg(F.sum("facts")).first()[0] or 0
    return {**warehouse.row_counts(DIMENSION_BUILDERS), FACT: fact_count}


def _detect_changes(files: DataFrame, journal: _Journal) -> tuple[list[str], list[str]]:
    """Return the partitions to overwrite (new or with deleted files) and the files added to other partitions."""
    file_diff = files.withColumn("present", lit(True))
    file_diff = file_diff.join(
        journal.read("files").withColumn("taken", lit(True)), ["part", "file"], "full"
    )
    is_stale = (count("taken") == 0) | (count("present") < count("*"))
    stale_flags = dict(file_diff.groupBy("part").agg(is_stale).collect())
    # An interrupted run may have written facts for a partition that no longer exists in silver.
    orphaned_partitions = set(journal.warehouse.parts(FACT)) - set(stale_flags)
    stale_partitions = sorted(
        orphaned_partitions.union(
            partition for partition in stale_flags if stale_flags[partition]
        )
    )
    added_files = file_diff.filter(
        isnull("taken") & ~col("part").isin(stale_partitions)
    )
    return stale_partitions, [row.file for row in added_files.select("file").collect()]


def _extract_dimension_members(staging: DataFrame) -> DataFrame:
    """Return the distinct dates, currencies and load timestamps per partition. Date rows include the fact count."""
    attributes = ("event_date", "currency", "ingestion_timestamp")
    grouped = staging.groupingSets(
        [("part", name) for name in attributes], "part", *attributes
    )
    return grouped.agg(when(grouping("event_date") == 0, count("*")).alias("facts"))


def _add_members(members: DataFrame, warehouse: Warehouse) -> None:
    for name, build_dimension in DIMENSION_BUILDERS.items():
        storage.make_folder(warehouse.spark, warehouse.path(name))
        new_members = build_dimension(members).subtract(warehouse.read(name))
        if not new_members.isEmpty():
            warehouse.append(name, new_members)


def _drop_unused_members(members: DataFrame, warehouse: Warehouse) -> None:
    for name, build_dimension in DIMENSION_BUILDERS.items():
        if not warehouse.read(name).subtract(build_dimension(members)).isEmpty():
            warehouse.materialize_table(name, build_dimension(members))
