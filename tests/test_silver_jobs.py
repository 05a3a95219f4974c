"""Test the jobs that populate the raw zone and write the silver table. The malformed documents are synthetic."""

import json
import logging
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_distinct, raise_error, when

from tests.brute_force import select
from tests.support import (
    NAN,
    assert_rows_equal,
    list_data_files,
    create_df,
    collect_rows,
    concurrent_test,
    stopping_at,
    utc,
    write_text,
)
from troylake import schemas
from troylake.errors import CorruptInputError, DataError
from troylake.operators.cleaning import add_calendar
from troylake.plans import queries, raw_zone
from troylake.plans import silver as jobs
from troylake.plans.lake import LakePaths
from troylake.quality.raw_zone import (
    folder_status_report,
    validated_observations,
    validated_quotes,
)
from troylake.session import Workspace, setting
from troylake.sources.history_csv import read_prepared_history
from troylake.sources.raw_quotes import list_quote_files, read_quote_documents
from troylake.sources.silver import silver_table
from troylake.sources.table import Table
from troylake.sources.topic import FolderTopic, KafkaTopic, open_topic

EARLIER = utc("2024-01-01")
NOW = utc("2024-04-02T00:05:07")
LIVE = ("gold_api", "stream")
HISTORY = ("historical_csv", "batch")
HEADER = "event_date,gold_price,source,ingestion_type\n"

QUOTES = [
    (2000.5, "USD", "2024-03-31T10:00:00Z"),
    (2000.5, "USD", "2024-03-31T11:00:00Z"),
    ("2001", "USD", "2024-03-31T12:00:00Z"),
    (1850.0, "EUR", "2024-04-01T23:30:00-05:00"),
    ("NaN", None, "2024-04-01T09:00:00Z"),
    (None, "USD", "2024-04-01T09:00:00Z"),
    ("x", "USD", "2024-04-01T09:00:00Z"),
    (0.0, "USD", "2024-04-01T09:00:00Z"),
    (2003.0, "USD", "n/a"),
]
REBUILT_ROWS = [
    (date(2024, 3, 31), 2000.5, "USD", *LIVE, NOW),
    (date(2024, 3, 31), 2001.0, "USD", *LIVE, NOW),
    (date(2024, 4, 1), 1850.0, "EUR", *LIVE, NOW),
    (date(2024, 4, 1), NAN, None, *LIVE, NOW),
    (date(2023, 12, 29), 1990.0, "USD", *HISTORY, NOW),
    (date(2024, 3, 31), 2000.5, "USD", *HISTORY, NOW),
]
EXISTING_ROWS = [
    (date(2022, 5, 5), 1.0, "USD", *HISTORY, EARLIER),
    (date(2023, 5, 5), 2.0, "USD", *HISTORY, EARLIER),
    (date(2023, 5, 5), 2.0, "USD", *HISTORY, EARLIER),
    (date(2023, 5, 5), 3.0, "USD", None, "", EARLIER),
    (date(2023, 5, 5), NAN, None, *LIVE, EARLIER),
]


@pytest.fixture
def lake(tmp_path):
    lake = LakePaths.under(str(tmp_path))
    raw_dir = Path(lake.raw_quotes)
    for index, quote in enumerate(QUOTES):
        document = json.dumps(
            dict(zip(("price", "currency", "updatedAt"), quote)), indent=4
        )
        write_text(
            raw_dir / ("2024/03" if index % 2 else "") / f"quote_{index}.json", document
        )
    write_text(raw_dir / "unfinished.json.tmp", '{"price": ')
    write_text(raw_dir / "blank.json", " \n")
    lines = (
        "2023-12-29,1990.0,historical_csv,batch\n" * 2
        + "2024-03-31,2000.5,historical_csv,batch\n"
    )
    write_text(Path(lake.prepared_history) / "history.csv", HEADER + lines)
    return lake


@pytest.fixture
def silver(spark, lake):
    table = silver_table(spark, lake.silver)
    table.replace(add_calendar(create_df(spark, schemas.LOADED_PRICES, EXISTING_ROWS)))
    return table


def read_loaded_prices(table):
    return table.read().select(*schemas.LOADED_PRICES.names)


def make_quotes_df(spark, quotes):
    return create_df(
        spark,
        schemas.QUOTES,
        [(quote_id, NOW, *quote) for quote_id, quote in enumerate(quotes)],
    )


def test_rebuild_overwrites_entire_silver_table(silver, lake):
    jobs.rebuild_silver(silver, lake.raw_quotes, lake.prepared_history, NOW)
    assert_rows_equal(read_loaded_prices(silver), REBUILT_ROWS)
    assert {path.parts[0] for path in list_data_files(lake.silver)} == {
        "year=2023",
        "year=2024",
    }


def test_rebuild_uses_single_ingestion_timestamp_across_file_formats(spark, lake):
    write_text(
        Path(lake.raw_quotes) / "more.jsonl",
        '{"price": 5, "updatedAt": "2020"}\n\n{"price": 6}\n',
    )
    table = silver_table(spark, lake.silver, "orc")
    jobs.rebuild_silver(table, lake.raw_quotes, lake.prepared_history)
    assert_rows_equal(
        table.read().agg(count("*"), count_distinct("ingestion_timestamp")),
        [(len(REBUILT_ROWS) + 1, 1)],
    )


@pytest.mark.parametrize(
    ("name", "body"),
    [("cut.json", '{"price": '), ("two.json", "{}\n{}"), ("a.jsonl", "{}\n[")],
)
def test_malformed_document_fails_rebuild_before_any_write(silver, lake, name, body):
    write_text(Path(lake.raw_quotes) / "deep" / name, body)
    with pytest.raises(CorruptInputError, match=name):
        jobs.rebuild_silver(silver, lake.raw_quotes, lake.prepared_history, NOW)
    assert_rows_equal(read_loaded_prices(silver), EXISTING_ROWS)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_history_header_mismatch_fails_load_before_any_write(
    spark, silver, lake, adaptive
):
    write_text(
        Path(lake.prepared_history) / "swapped.csv",
        "gold_price,event_date,source,ingestion_type\n2001,2002,,",
    )
    with setting(spark, "spark.sql.adaptive.enabled", adaptive):
        with pytest.raises(Exception, match="swapped.csv"):
            jobs.rebuild_silver(silver, lake.raw_quotes, lake.prepared_history, NOW)
        with pytest.raises(Exception, match="swapped.csv"):
            jobs.reload_year(
                silver,
                2023,
                make_quotes_df(spark, []),
                read_prepared_history(spark, lake.prepared_history),
            )
    assert_rows_equal(read_loaded_prices(silver), EXISTING_ROWS)


def test_status_report_matches_validation_outcome(spark, lake):
    def build_report():
        return folder_status_report(spark, lake.raw_quotes).drop("first_path")

    write_text(Path(lake.raw_quotes) / "a b+c%20=é" / "nothing.json", "")
    write_text(Path(lake.raw_quotes) / "a b+c%20=é" / "two.jsonl", "{}\n{}\n")
    status_counts = {"ok": len(QUOTES) + 1, "malformed": 0, "empty": 2, "ignored": 1}
    assert_rows_equal(build_report(), [(*item, True) for item in status_counts.items()])
    assert (
        validated_quotes(read_quote_documents(spark, lake.raw_quotes)).count()
        == len(QUOTES) + 2
    )

    write_text(Path(lake.raw_quotes) / "cut.jsonl", '{}\n{"price": ')
    assert_rows_equal(
        build_report(),
        [(*item, False) for item in {**status_counts, "malformed": 1}.items()],
    )
    with pytest.raises(CorruptInputError):
        validated_quotes(read_quote_documents(spark, lake.raw_quotes))


def test_validation_materializes_only_distinct_observations(spark, lake):
    with Workspace("gate") as workspace:
        observations_df = validated_observations(
            read_quote_documents(spark, lake.raw_quotes), workspace
        )
        assert spark.read.parquet(*observations_df.inputFiles()).count() == 4


def test_recovery_quarantines_once_and_loads_repaired_file(spark, silver, lake):
    truncated_file = Path(lake.raw_quotes) / "cut.json"
    quarantine = jobs.document_quarantine_table(spark, lake.quarantined_quotes)
    write_text(truncated_file, '{"price": ')
    inputs = read_quote_documents(spark, lake.raw_quotes), read_prepared_history(
        spark, lake.prepared_history
    )
    with stopping_at(Table, "replace"):
        jobs.recover_raw_zone(silver, *inputs, quarantine, NOW)
    jobs.recover_raw_zone(silver, *inputs, quarantine, NOW)
    assert_rows_equal(read_loaded_prices(silver), REBUILT_ROWS)
    assert_rows_equal(
        quarantine.read().select("document"), [(truncated_file.read_text(),)]
    )

    write_text(truncated_file, '{"price": 7, "updatedAt": "2020"}')
    jobs.rebuild_silver(
        silver, lake.raw_quotes, lake.prepared_history, NOW, quarantine=quarantine
    )
    assert_rows_equal(
        read_loaded_prices(silver),
        [*REBUILT_ROWS, (date(2020, 1, 1), 7.0, None, *LIVE, NOW)],
    )


def test_lenient_reader_logs_skipped_file_counts(spark, lake, caplog):
    write_text(Path(lake.raw_quotes) / "cut.json", '{"price": ')
    with caplog.at_level(logging.WARNING):
        assert raw_zone.read_well_formed_files(
            list_quote_files(spark, lake.raw_quotes)
        ).count() == len(QUOTES)
    assert "left out 1 malformed and 1 empty" in caplog.text


@pytest.mark.parametrize(
    "broadcast_limit", [0, 3, 1000], ids=["no day", "the earlier day", "all days"]
)
def test_merge_inserts_each_new_observation_once(
    spark, silver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "troylake.sources.table.MAX_BROADCAST_FINGERPRINTS", broadcast_limit
    )
    quotes = [
        (NAN, None, "2023-05-05"),
        (NAN, "", "2023-05-05"),
        (2.0, "USD", "2023-05-05"),
        (4.0, "USD", "2025"),
    ] * 2
    jobs.merge_quotes(silver, make_quotes_df(spark, quotes[:2]), NOW)
    for _ in range(2):
        jobs.merge_quotes(silver, make_quotes_df(spark, quotes), NOW)
    inserted = [
        (date(2023, 5, 5), NAN, ""),
        (date(2023, 5, 5), 2.0, "USD"),
        (date(2025, 1, 1), 4.0, "USD"),
    ]
    assert_rows_equal(
        read_loaded_prices(silver),
        EXISTING_ROWS + [(*row, *LIVE, NOW) for row in inserted],
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, silver):
    jobs.merge_quotes(silver, make_quotes_df(spark, [(4.0, "USD", "2023-05-05")]), NOW)
    rows_before = collect_rows(silver.read())
    files_before = list_data_files(silver.path)
    with stopping_at(Table, "_overwrite"):
        silver.compact(2023)
    silver.compact(2023)
    assert_rows_equal(silver.read(), rows_before)
    assert len(files_after := list_data_files(silver.path)) == len(files_before) - 1
    for year in (2023, 1999):
        silver.compact(year)
    assert list_data_files(silver.path) == files_after


def test_reload_year_leaves_other_partitions_unchanged(spark, silver):
    other_year_files = {
        path for path in list_data_files(silver.path) if path.parts[0] != "year=2023"
    }
    empty_history_df = create_df(spark, schemas.HISTORY_PREPARED, [])

    jobs.reload_year(
        silver,
        2023,
        make_quotes_df(spark, [(5.0, "EUR", "2023"), (6.0, "EUR", "2022")]),
        empty_history_df,
        NOW,
    )
    assert_rows_equal(
        read_loaded_prices(silver),
        [EXISTING_ROWS[0], (date(2023, 1, 1), 5.0, "EUR", *LIVE, NOW)],
    )
    jobs.reload_year(silver, 2023, make_quotes_df(spark, []), empty_history_df, NOW)
    assert_rows_equal(read_loaded_prices(silver), EXISTING_ROWS[:1])
    jobs.merge_quotes(silver, make_quotes_df(spark, [(7.0, "EUR", "2023")]), NOW)
    assert_rows_equal(
        read_loaded_prices(silver),
        [EXISTING_ROWS[0], (date(2023, 1, 1), 7.0, "EUR", *LIVE, NOW)],
    )
    assert other_year_files <= list_data_files(silver.path)


def test_compacted_files_can_replace_raw_files_as_input(spark, silver, lake, tmp_path):
    write_text(Path(lake.raw_quotes) / "deep" / "nothing.json", "")
    original_paths = set(Path(lake.raw_quotes).rglob("*"))
    compacted_table = raw_zone.compacted_files_table(spark, str(tmp_path / "packed"))
    for _ in range(2):
        assert (
            raw_zone.pack_quote_files(
                list_quote_files(spark, lake.raw_quotes), compacted_table
            )
            == len(QUOTES) + 2
        )
    assert compacted_table.read().filter("body = ''").count() == 1
    assert len(list_data_files(compacted_table.path)) == 1
    assert set(Path(lake.raw_quotes).rglob("*")) == original_paths

    jobs.rebuild_silver(
        silver,
        compacted_table.path,
        lake.prepared_history,
        NOW,
        raw_formats=["parquet"],
    )
    assert_rows_equal(read_loaded_prices(silver), REBUILT_ROWS)


def test_raw_file_compaction_detects_missing_documents(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "append", lambda table, df: None)
    with pytest.raises(DataError, match="holds 0"):
        raw_zone.pack_quote_files(
            list_quote_files(spark, lake.raw_quotes),
            raw_zone.compacted_files_table(spark, str(tmp_path)),
        )


@concurrent_test("sample", "awkward")
def test_published_quotes_round_trip(spark, snapshot):
    messages = collect_rows(queries.publish_quotes(spark, snapshot))
    assert_rows_equal(
        [row[1:] for row in messages],
        select(snapshot, "SELECT price, currency, updated_at, note FROM quotes"),
    )
    for message, price, *string_values in messages:
        fields = json.loads(message, parse_constant=pytest.fail)
        assert list(fields) == ["price", "currency", "updatedAt", "note"]
        assert list(fields.values())[1:] == string_values
        assert repr(price) == repr(
            None if fields["price"] is None else float(fields["price"])
        )


def test_publishing_appends_at_new_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        raw_zone.publish_quotes(
            make_quotes_df(spark, [(1.0, "USD"), (1.0, "USD")]), topic
        )
    assert topic.read(spark).select("msg_offset").distinct().count() == 4


def test_failed_publish_raises_and_leaves_topic_unchanged(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    quotes_df = make_quotes_df(spark, [(1.0, "USD"), (2.0, "USD")])
    raw_zone.publish_quotes(quotes_df, topic)
    failing_df = quotes_df.withColumn(
        "note", when(col("price") > 1, raise_error("cannot write")).otherwise("fine")
    )
    with pytest.raises(Exception, match="cannot write"):
        raw_zone.publish_quotes(failing_df, topic)
    assert topic.read(spark).count() == 2


def test_topic_uri_parsing_and_kafka_record_mapping(spark):
    topic = open_topic("kafka://a:9092,b:9092/quotes?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic("a:9092,b:9092", "quotes", {"maxOffsetsPerTrigger": "5"})
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")

    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    record = topic.as_records(
        create_df(spark, kafka_schema, [(None, b"{}", 2, 7)])
    ).first()
    assert record.asDict() == {
        "msg_partition": 2,
        "msg_offset": 7,
        "received_at": None,
        "payload": b"{}",
    }
