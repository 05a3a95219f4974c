"""SparkSession defaults and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from troylake.sources.storage import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings affect performance and timestamp display, but not results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks build sketches for hundreds of currency/month groups; avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Reuse generated code across streaming micro-batches and across jobs in the same run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Cap partition discovery, which would otherwise launch one task per daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_SETTING_LOCK = threading.RLock()
_ACTIVE_SPOOL_WRITES: Counter[SparkSession] = Counter()


def build_session(
    app_name: str = "troylake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults; master and resources come from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Holds a lock to restore it thread-safely, so keep the block short."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without one gets a temporary folder for the life of the process. On a cluster the
    setting is required, because a folder on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors of {master} can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="troylake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def spool(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read the result back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, prefix))


class Workspace(AbstractContextManager):
    """Manage a job's intermediate tables, deleting them when the `with` block exits or earlier via `discard`."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._folders: dict[DataFrame, str] = {}

    def spool(self, rows: DataFrame) -> DataFrame:
        """Like the module-level `spool`, but tracked for cleanup, so the job's result must not depend on it."""
        path = scratch_folder(rows.sparkSession, self._purpose)
        table = _write_and_read(rows, path)
        self._folders[table] = path
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude `table` from cleanup so it remains readable after the workspace exits."""
        del self._folders[table]
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete intermediate tables created by this workspace."""
        for table in tables:
            file_system, path = resolve_hadoop_path(
                table.sparkSession, self._folders.pop(table)
            )
            file_system.delete(path, True)

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._folders)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write completes instead of waiting for garbage collection.

    Writes are long-running and may be concurrent, so they are reference-counted rather than serialized as in `setting`.
    """
    with _SETTING_LOCK:
        is_managed = (
            spark in _ACTIVE_SPOOL_WRITES
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        )
        if is_managed:
            _ACTIVE_SPOOL_WRITES[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if is_managed:
                _ACTIVE_SPOOL_WRITES[spark] -= 1
                if not _ACTIVE_SPOOL_WRITES[spark]:
                    del _ACTIVE_SPOOL_WRITES[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lineage is preserved, so lost cache blocks are recomputed."""
    # Let AQE coalesce partitions; otherwise a small result would be cached with the full shuffle partition count.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
