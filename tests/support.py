"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troylake.sources.snapshot import INPUTS, input_path

NAN, INF = math.nan, math.inf


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing trailing values with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def run_sql(snapshot: str, query: str) -> pa.Table:
    """Run a DuckDB query against a snapshot's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(snapshot, name)}'"
            )
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result into a list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    non_floats = [
        (index, str(value))
        for index, value in enumerate(row)
        if not isinstance(value, float)
    ]
    floats = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-8
        )
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, snapshot: str, query: str) -> None:
    """Assert that `df` matches the column names, types and rows returned by a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(snapshot, query)
    assert (
        actual.column_names == expected.column_names
    ), f"got {actual.column_names}, expected {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"got {actual.schema.types}, expected {expected.schema.types}"
    assert_rows_equal(actual, expected)


def concurrent_test(
    *snapshots: str, each: Iterable[str] | None = None
) -> Callable[[Callable], Callable]:
    """Parametrize `test_fn(spark, snapshot)` by snapshot, or `test_fn(spark, snapshot, name)` also by the names in `each`.

    Small queries spend most of their time in single-threaded planning, so the `outcomes` fixture runs all cases
    in threads and each test reports one result. Decorated tests must not patch anything or modify the session.
    """
    arg_sets = [()] if each is None else [(name,) for name in each]

    def decorator(test_fn: Callable) -> Callable:
        cases = [
            (test_fn, snapshot, extra_args)
            for extra_args in arg_sets
            for snapshot in snapshots
        ]

        @pytest.mark.parametrize(
            "case", cases, ids=lambda case: "-".join([*case[2], case[1]])
        )
        def test(outcomes, case):
            outcomes[case].result()

        return test

    return decorator


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def stopping_at(owner: object, name: str, call_no: int = 1) -> Iterator[None]:
    """Patch `owner.name` to crash on its `call_no`-th call, and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, crash_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return the relative paths of a table's Parquet files, excluding underscore-prefixed internal paths."""
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {
        path for path in files if not any(part.startswith("_") for part in path.parts)
    }
