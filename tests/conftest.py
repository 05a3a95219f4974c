"""Shared SparkSession and snapshot fixtures."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import write_parquet
from troylake.operators.ordered import BLOCK_ROWS_SETTING
from troylake.session import build_session
from troylake.sources.snapshot import INPUTS

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "4",
    # Use a zone with a half-hour UTC offset and DST to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "3g",
    # The tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC -Xmn512m"
    ),
    "spark.buffer.pageSize": "1m",
    # Without Hadoop's native library, every checksum file and every checked rename spawns a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("troylake tests", {**SPARK_CONF, **dir_conf})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def finely_cut(spark) -> SparkSession:
    """Return a session that splits ordered series into tiny blocks, so most rows are near a block boundary."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "9")
    return session


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    for name, schema in INPUTS.items():
        write_parquet(
            snapshot_dir / f"{name}.parquet", schema, getattr(awkward_data, name)()
        )
    return str(snapshot_dir)


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for name, schema in INPUTS.items():
        write_parquet(snapshot_dir / f"{name}.parquet", schema, [])
    return str(snapshot_dir)


@pytest.fixture(scope="package")
def outcomes(
    request, spark, finely_cut, sample_snapshot, awkward_snapshot, empty_snapshot
) -> dict[tuple, Future]:
    """Run the package's selected `concurrent_test` cases in a thread pool and return their completed futures."""
    inputs = {
        "sample": (spark, sample_snapshot),
        "awkward": (finely_cut, awkward_snapshot),
        "empty": (spark, empty_snapshot),
    }
    tests = [item for item in request.session.items if request.node in item.listchain()]
    cases = [
        item.callspec.params["case"]
        for item in tests
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (check, name, args): pool.submit(check, *inputs[name], *args)
            for check, name, args in cases
        }
