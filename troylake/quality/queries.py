"""Data quality checks and audits exposed as named queries over a data lake snapshot."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from troylake.plans.star import build_star
from troylake.quality import feed, loads, raw_zone, star
from troylake.session import scratch_folder
from troylake.sources.snapshot import REPLAY_TIME, read_input
from troylake.sources.warehouse import Warehouse

# Quarter close used as the default reporting cutoff for restatements.
LAST_CLOSE = datetime(2023, 10, 1, tzinfo=timezone.utc)


def _raw_inputs(spark: SparkSession, snapshot: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, snapshot, "quotes"), read_input(
        spark, snapshot, "history_prepared"
    )


def corrupt_file_gate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count raw files by status and report whether the silver load can proceed."""
    return raw_zone.file_status_report(read_input(spark, snapshot, "quote_files"))


def missed_landing_hours(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find ranges of consecutive hours in which no usable quote file landed."""
    return raw_zone.missed_landing_hours(read_input(spark, snapshot, "quote_files"))


def payload_field_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the JSON fields and types seen in the feed each month."""
    return feed.payload_field_drift(read_input(spark, snapshot, "quote_messages"))


def late_quote_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report late and out-of-order quotes per currency and arrival date."""
    return feed.late_quote_report(read_input(spark, snapshot, "quotes"))


def currency_code_variants(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find currency codes with spelling variants that would create separate dimension members."""
    return feed.currency_code_variants(read_input(spark, snapshot, "quotes"))


def quarantine_invalid_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write raw rows that fail silver validation to a quarantine table and return them with rejection reasons."""
    quarantine = loads.quarantine_table(spark, scratch_folder(spark, "quarantine"))
    quarantine.replace(loads.rejected_rows(*_raw_inputs(spark, snapshot)))
    return quarantine.read()


def load_reconciliation(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile a rebuild's raw row counts: rejected per rule, dropped as duplicates or retained."""
    return loads.load_reconciliation(*_raw_inputs(spark, snapshot))


def restated_daily_prices(
    spark: SparkSession, snapshot: str, reported_at: datetime = LAST_CLOSE
) -> DataFrame:
    """Report how late-arriving data has changed daily average prices since `reported_at`."""
    return loads.restated_daily_prices(
        read_input(spark, snapshot, "loaded_prices"), reported_at
    )


def missing_weekdays(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find gaps in each currency's daily series that contain at least one weekday."""
    return loads.missing_weekdays(read_input(spark, snapshot, "loaded_prices"))


def load_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize total and late rows loaded into silver per load date and source."""
    return loads.load_audit(read_input(spark, snapshot, "loaded_prices"))


def source_freshness(
    spark: SparkSession, snapshot: str, as_of: datetime = REPLAY_TIME
) -> DataFrame:
    """Report price freshness per source and currency, and flag stale data."""
    return loads.source_freshness(read_input(spark, snapshot, "loaded_prices"), as_of)


def star_integrity_checks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build the star schema from silver and run six integrity checks on row counts, keys, duplicates and prices."""
    silver = read_input(spark, snapshot, "loaded_prices")
    warehouse = Warehouse.temporary(spark)
    build_star(silver, warehouse)
    return star.integrity_checks(warehouse, silver)
