"""Test warehouse builds, integrity checks, incremental loads and the hourly refresh job."""

import json
import logging
import os
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, collect_list, md5

from tests.brute_force import murmur3_key, select
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    list_data_files,
    create_df,
    collect_rows,
    concurrent_test,
    stopping_at,
    utc,
    write_parquet,
    write_text,
)
from troylake import schemas
from troylake.errors import CorruptInputError, DataError, KeyCollisionError
from troylake.functions.currency import currency_key
from troylake.operators.cleaning import add_calendar
from troylake.plans import queries, refresh, star
from troylake.plans.dashboard import store_dashboard
from troylake.plans.lake import LakePaths
from troylake.plans.silver import apply_history_corrections
from troylake.plans.star_updates import load_star_incrementally
from troylake.quality.queries import star_integrity_checks
from troylake.quality.star import integrity_checks
from troylake.sources import storage
from troylake.sources.silver import silver_table
from troylake.sources.topic import FolderTopic
from troylake.sources.warehouse import DIM_DATE, DIM_TIME, FACT, STAGING, Warehouse
from troylake.streaming import landing

LIVE = ("gold_api", "stream")
FIRST_LOAD = [
    (date(2024, 3, 1), 1.0, "USD", *LIVE, utc("2024-03-02T10:00:00")),
    (date(2024, 3, 1), 1.0, "USD", *LIVE, utc("2024-03-02T10:00:00")),
    (date(2024, 3, 1), NAN, None, *LIVE, utc("2024-03-02T10:00:00")),
]
LATER_LOADS = [
    (date(2020, 1, 1), 2.0, "EGP", *LIVE, utc("2024-03-03T10:00:00.5")),
    (date(2024, 3, 1), 3.0, "USD", *LIVE, utc("2024-03-01T09:00:00")),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_silver_df(spark, rows):
    return create_df(spark, schemas.LOADED_PRICES, rows)


def expected_facts(rows):
    return [
        (
            int(f"{event_date:%Y%m%d}"),
            int(f"{ingestion_ts:%H%M%S}"),
            None if currency is None else murmur3_key(currency),
            price,
            Decimal("1.0"),
        )
        for event_date, price, currency, _, _, ingestion_ts in rows
    ]


def get_failed_checks(warehouse, silver_df):
    return {
        name: count
        for name, count, _ in collect_rows(integrity_checks(warehouse, silver_df))
        if count
    }


@concurrent_test("sample", "awkward")
def test_fact_has_one_keyed_row_per_silver_row(spark, snapshot):
    assert_rows_equal(
        queries.build_star_schema(spark, snapshot),
        expected_facts(select(snapshot, "FROM loaded_prices")),
    )


@concurrent_test("sample", "awkward")
def test_currency_dimension(spark, snapshot):
    currencies = select(
        snapshot,
        "SELECT DISTINCT currency FROM loaded_prices WHERE currency IS NOT NULL",
    )
    expected = [
        (murmur3_key(code), code, {"USD": "$", "EGP": "E£"}.get(code, "Symbol"))
        for (code,) in currencies
    ]
    assert_rows_equal(queries.build_dim_currency(spark, snapshot), expected)


@concurrent_test("sample", "awkward")
def test_integrity_checks_on_valid_star_schema(spark, snapshot):
    facts = expected_facts(select(snapshot, "FROM loaded_prices"))
    expected_counts = {
        **dict.fromkeys(["row_count", "unresolved_key", "repeated_dimension_key"], 0),
        "null_currency_key": sum(fact[2] is None for fact in facts),
        "unusable_price": sum(not 0 < fact[3] < INF for fact in facts),
        "repeated_fact": len(facts) - len(Counter(map(repr, facts))),
    }
    assert_rows_equal(
        star_integrity_checks(spark, snapshot),
        [(name, count, count == 0) for name, count in expected_counts.items()],
    )


def test_integrity_checks_detect_violations(spark, warehouse):
    star.build_star(make_silver_df(spark, FIRST_LOAD + LATER_LOADS), warehouse)
    star.build_star(make_silver_df(spark, FIRST_LOAD), warehouse, [DIM_DATE])
    failed_checks = get_failed_checks(warehouse, make_silver_df(spark, FIRST_LOAD))
    assert failed_checks == dict(
        row_count=2,
        unresolved_key=1,
        null_currency_key=1,
        unusable_price=1,
        repeated_fact=1,
    )


def test_currency_key_collision_fails_dashboard_extract(spark, warehouse):
    currency = md5(col("id").cast("string"))
    key_groups_df = (
        spark.range(200_000)
        .groupBy(currency_key(currency))
        .agg(collect_list(currency).alias("names"))
    )
    colliding_codes = key_groups_df.filter("size(names) = 2").first().names
    rows = [
        (date(2024, 1, day), 1.0, currency, *LIVE, utc("2024-02-01"))
        for day, currency in enumerate(colliding_codes, start=1)
    ]
    silver_df = make_silver_df(spark, rows)
    star.build_star(silver_df, warehouse)
    assert get_failed_checks(warehouse, silver_df) == {"repeated_dimension_key": 1}
    with pytest.raises(KeyCollisionError, match="dim_currency"):
        star.extract_for_dashboard(warehouse)


def test_rebuild_replaces_catalog_tables(spark, warehouse):
    for rows in (LATER_LOADS, FIRST_LOAD):
        assert list(star.build_star(make_silver_df(spark, rows), warehouse)) == [
            STAGING,
            *star.STAR_MODELS,
        ]
    assert_rows_equal(
        spark.table(f"{warehouse.database}.{FACT}"), expected_facts(FIRST_LOAD)
    )
    assert spark.table(STAGING).columns[:3] == ["event_date", "price_usd", "currency"]


def test_warehouse_supports_relative_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path), database="relative")
    star.build_star(make_silver_df(spark, FIRST_LOAD), warehouse, [DIM_DATE])
    assert_rows_equal(
        spark.table("relative.dim_date"), spark.read.parquet(str(tmp_path / DIM_DATE))
    )


def test_build_skips_remaining_models_after_failure(spark, warehouse, caplog):
    with caplog.at_level(logging.INFO, "troylake"), stopping_at(
        Warehouse, "materialize_table", call_no=2
    ):
        star.build_star(make_silver_df(spark, FIRST_LOAD), warehouse)
    statuses = [message.split()[1] for message in caplog.messages]
    assert statuses == ["succeeded", "succeeded", "failed", "skipped", "skipped"]
    assert not storage.exists(spark, warehouse.path(FACT))


@pytest.fixture
def stored_silver(spark, tmp_path):
    table = silver_table(spark, str(tmp_path / "silver"))
    table.append(add_calendar(make_silver_df(spark, FIRST_LOAD)))
    return table


def test_incremental_load_is_idempotent_after_interruption(
    spark, stored_silver, warehouse
):
    load_star_incrementally(stored_silver, warehouse)
    initial_files = list_data_files(warehouse.location)
    assert spark.table(f"{warehouse.database}.{FACT}").count() == len(FIRST_LOAD)

    stored_silver.append(add_calendar(make_silver_df(spark, LATER_LOADS)))
    with stopping_at(storage, "touch"):
        load_star_incrementally(stored_silver, warehouse)
    load_star_incrementally(stored_silver, warehouse)
    assert_rows_equal(
        spark.table(f"{warehouse.database}.{FACT}"),
        expected_facts(FIRST_LOAD + LATER_LOADS),
    )
    assert initial_files < list_data_files(warehouse.location)

    # Corrupt the data files to verify that a run with no new loads never reads them.
    for table_dir in (stored_silver.path, warehouse.path(FACT)):
        for path in list_data_files(table_dir):
            (table_dir / path).write_bytes(b"made-up junk")
    row_counts = dict(zip(star.STAR_MODELS, (2, 2, 2, 5)))
    assert load_star_incrementally(stored_silver, warehouse) == [
        (name, 0, total) for name, total in row_counts.items()
    ]


def test_incremental_load_handles_silver_overwrites_after_full_build(
    spark, stored_silver, warehouse
):
    star.build_star(stored_silver, warehouse)
    for rows in (
        FIRST_LOAD + LATER_LOADS,
        FIRST_LOAD[1:] + LATER_LOADS[:1],
        LATER_LOADS[:1],
    ):
        stored_silver.replace(add_calendar(make_silver_df(spark, rows)))
        row_counts = {
            name: total
            for name, _, total in load_star_incrementally(stored_silver, warehouse)
        }
        assert_rows_equal(warehouse.read(FACT), expected_facts(rows))
    assert row_counts == dict.fromkeys(star.STAR_MODELS, 1)


def test_silver_and_staging_persist_in_catalog_across_sessions(
    spark, stored_silver, warehouse
):
    star.build_star(stored_silver, warehouse, [DIM_DATE])
    stored_silver.append(add_calendar(make_silver_df(spark, LATER_LOADS)))
    new_session = spark.newSession()
    assert_rows_equal(
        new_session.table(f"{warehouse.database}.{STAGING}"), FIRST_LOAD + LATER_LOADS
    )
    assert (
        new_session.table(f"{warehouse.database}.silver").filter("year = 2020").count()
        == 1
    )


def test_directories_with_unmanaged_files_are_not_overwritten(
    spark, stored_silver, warehouse, tmp_path
):
    star.build_star(stored_silver, warehouse)
    jobs = [
        (
            tmp_path / "dashboard" / "price_trend",
            partial(store_dashboard, warehouse, str(tmp_path / "dashboard")),
        ),
        (
            Path(warehouse.path(FACT)),
            partial(star.build_star, stored_silver, warehouse, [FACT]),
        ),
        (
            Path(warehouse.path(FACT)),
            partial(load_star_incrementally, stored_silver, warehouse),
        ),
    ]
    for output_dir, job in jobs:
        write_text(output_dir / "notes.txt", "keep me")
        with pytest.raises(DataError, match="also holds notes.txt"):
            job()
        assert (output_dir / "notes.txt").exists()


class TestRefresh:
    @pytest.fixture
    def lake(self, tmp_path):
        lake = LakePaths.under(str(tmp_path))
        write_text(
            Path(lake.prepared_history) / "a.csv",
            "event_date,gold_price,source,ingestion_type\n2020,9,,\n",
        )
        return lake

    @staticmethod
    def send(base_dir, price):
        """Publish one valid quote and one synthetic malformed message, and return the topic."""
        payloads = [
            json.dumps(
                {"price": price, "currency": "EGP", "updatedAt": "2024-04-01"}, indent=2
            ).encode(),
            b"{",
        ]
        records = [
            (2 * price + index, utc("2024-04-01"), payload)
            for index, payload in enumerate(payloads)
        ]
        write_parquet(
            base_dir / "topic" / f"{price}.parquet", schemas.QUOTE_MESSAGES, records
        )
        return FolderTopic(str(base_dir / "topic"))

    def test_recovers_from_interruption_at_each_step(self, spark, lake, tmp_path):
        failure_points = [
            (landing, "_set_aside"),
            (refresh, "rebuild_silver"),
            (Warehouse, "materialize_table", 3),
        ]
        for price, failure_point in enumerate(failure_points, start=1):
            with stopping_at(*failure_point):
                refresh.refresh(spark, self.send(tmp_path, price), lake)
        refresh.refresh(spark, self.send(tmp_path, 4), lake, utc("2024-04-02T00:05:07"))

        facts_df = star.extract_for_dashboard(Warehouse(spark, lake.warehouse))
        expected = [("00:05:07", "E£", float(price)) for price in range(1, 5)] + [
            ("00:05:07", "$", 9.0)
        ]
        assert_rows_equal(facts_df.select("full_time", "symbol", "price"), expected)

    def test_incremental_refresh_resumes_after_full_refresh(
        self, spark, lake, tmp_path
    ):
        refresh.refresh(spark, self.send(tmp_path, 1), lake, utc("2024-04-02T01:00:00"))
        refresh.refresh_incrementally(
            spark, self.send(tmp_path, 2), lake, utc("2024-04-02T02:00:00")
        )
        files_before = list_data_files(tmp_path)
        with stopping_at(refresh, "merge_quotes"):
            refresh.refresh_incrementally(spark, self.send(tmp_path, 3), lake)
        refresh.refresh_incrementally(
            spark, self.send(tmp_path, 4), lake, utc("2024-04-02T04:00:00")
        )

        facts_df = star.extract_for_dashboard(Warehouse(spark, lake.warehouse))
        expected = [
            ("01:00:00", 9.0),
            ("01:00:00", 1.0),
            ("02:00:00", 2.0),
            ("04:00:00", 3.0),
            ("04:00:00", 4.0),
        ]
        assert_rows_equal(facts_df.select("full_time", "price"), expected)
        assert files_before < list_data_files(tmp_path)

    def test_corrupt_raw_zone_skips_silver_and_warehouse_builds(
        self, spark, lake, tmp_path
    ):
        write_text(
            Path(lake.raw_quotes) / "cut.json", '{"price": '
        )  # Simulate a truncated upload.
        with pytest.raises(CorruptInputError):
            refresh.refresh(spark, self.send(tmp_path, 1), lake)
        assert not Path(lake.silver).exists() and not Path(lake.warehouse).exists()
