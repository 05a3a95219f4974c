"""CLI command handlers. Each function's name and parameters define its subcommand and options."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from troylake.catalog import QUERIES
from troylake.errors import DataError
from troylake.operators.documents import quotes_from_messages
from troylake.operators.history import as_exported
from troylake.operators.profile import preview, profile_nulls, profile_shape
from troylake.plans import history as history_jobs
from troylake.plans import raw_zone, star
from troylake.plans import refresh as refresh_job
from troylake.plans import silver as silver_jobs
from troylake.plans.dashboard import store_dashboard
from troylake.plans.lake import LakePaths
from troylake.plans.star_updates import load_star_incrementally
from troylake.quality.loads import quarantine_table, rejected_rows
from troylake.quality.raw_zone import folder_status_report, validated_quotes
from troylake.quality.star import integrity_checks
from troylake.schemas import HISTORY_FILES, HISTORY_WIDE
from troylake.session import cached
from troylake.sources.history_csv import read_prepared_history, read_wide_history
from troylake.sources.raw_quotes import list_quote_files, read_quote_documents
from troylake.sources.silver import silver_table
from troylake.sources.storage import require_replaceable, stream_files
from troylake.sources.topic import Topic
from troylake.sources.warehouse import DEFAULT_DATABASE, Warehouse
from troylake.streaming import landing, monitors, prices
from troylake.streaming.deliveries import ingest_history_deliveries
from troylake.streaming.runs import StreamRun

COMMANDS: dict[str, Callable[..., None]] = {}

LIVE_TABLES = {
    "current-prices": prices.maintain_current_prices,
    "hourly-candles": prices.maintain_hourly_candles,
    "sliding-averages": prices.maintain_sliding_averages,
    "minute-rates": prices.maintain_minute_rates,
    "feed-sessions": monitors.track_feed_sessions,
}

_MAX_DISPLAY_ROWS = 50


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register `function` as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        require_replaceable(df.sparkSession, output)
        df.write.parquet(output, mode="overwrite")
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _require_checks_pass(report_df: DataFrame, passed_col: str) -> None:
    with cached(report_df):
        _write_or_show(report_df)
        if not report_df.filter(~report_df[passed_col]).isEmpty():
            raise DataError("the check failed; see the report")


@command
def publish(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish quotes from a Parquet table to the topic."""
    raw_zone.publish_quotes(spark.read.parquet(source), topic)


@command
def land(
    spark: SparkSession,
    topic: Topic,
    raw: str,
    rejected: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Ingest each message from the topic into the raw zone exactly once."""
    landing.land_messages(
        topic.subscribe(spark), raw, rejected, StreamRun(progress, every)
    )


@command
def check_raw(spark: SparkSession, raw: str) -> None:
    """Report the status of all raw zone files, and fail if any would block a load."""
    _require_checks_pass(folder_status_report(spark, raw), "load_allowed")


@command
def pack(spark: SparkSession, raw: str, output: str) -> None:
    """Compact the raw zone's single-quote files into a few large files by ingestion month."""
    raw_zone.pack_quote_files(
        list_quote_files(spark, raw), raw_zone.compacted_files_table(spark, output)
    )


@command
def explore_history(spark: SparkSession, exports: str) -> None:
    """Show row counts and null counts for the history exports."""
    _write_or_show(profile_nulls(read_wide_history(spark, exports)))


@command
def preview_history(spark: SparkSession, exports: str) -> None:
    """Show the size, columns and ten sample rows of the history exports."""
    history_df = read_wide_history(spark, exports)
    _write_or_show(profile_shape(history_df))
    _write_or_show(preview(history_df).drop("row_count"))


@command
def prepare_history(spark: SparkSession, exports: str, history: str) -> None:
    """Convert the history exports to the raw zone's four-column CSV format."""
    history_jobs.prepare_history_files(spark, exports, history)


@command
def archive_history(spark: SparkSession, exports: str, output: str) -> None:
    """Archive the history exports as Parquet, preserving all columns."""
    history_jobs.archive_history_files(spark, exports, output)


@command
def backfill(
    spark: SparkSession,
    exports: str,
    lake: LakePaths,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Initialize a lake using only the history exports."""
    history_jobs.backfill_history(spark, exports, lake, loaded_at, table_format)


@command
def load_currencies(
    spark: SparkSession,
    exports: str,
    silver: str,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Load every currency column of the history exports into the silver table."""
    table = silver_table(spark, silver, table_format)
    history_jobs.load_all_currencies(
        table, read_wide_history(spark, exports), loaded_at
    )


@command
def rebuild_silver(
    spark: SparkSession,
    raw: str,
    history: str,
    silver: str,
    quarantine: str | None = None,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Rebuild the silver table from the raw quotes and the prepared history."""
    document_quarantine = (
        silver_jobs.document_quarantine_table(spark, quarantine) if quarantine else None
    )
    silver_jobs.rebuild_silver(
        silver_table(spark, silver, table_format),
        raw,
        history,
        loaded_at,
        quarantine=document_quarantine,
    )


@command
def recover_raw(
    spark: SparkSession,
    raw: str,
    history: str,
    quarantine: str,
    silver: str,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Quarantine malformed raw quotes, and rebuild the silver table from the rest and the prepared history."""
    documents_df = read_quote_documents(spark, raw)
    history_df = read_prepared_history(spark, history)
    document_quarantine = silver_jobs.document_quarantine_table(spark, quarantine)
    silver_jobs.recover_raw_zone(
        silver_table(spark, silver, table_format),
        documents_df,
        history_df,
        document_quarantine,
        loaded_at,
    )


@command
def reload_year(
    spark: SparkSession,
    year: int,
    raw: str,
    history: str,
    silver: str,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Overwrite one year of the silver table, leaving other years unchanged."""
    history_df = read_prepared_history(spark, history)
    quotes_df = validated_quotes(read_quote_documents(spark, raw))
    silver_jobs.reload_year(
        silver_table(spark, silver, table_format),
        year,
        quotes_df,
        history_df,
        loaded_at,
    )


@command
def merge_quotes(
    spark: SparkSession,
    raw: str,
    silver: str,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Insert raw quotes that are not already in the silver table."""
    quotes_df = validated_quotes(read_quote_documents(spark, raw))
    silver_jobs.merge_quotes(
        silver_table(spark, silver, table_format), quotes_df, loaded_at
    )


@command
def correct_history(
    spark: SparkSession,
    source: str,
    silver: str,
    loaded_at: datetime | None = None,
    table_format: str = "parquet",
) -> None:
    """Apply a Parquet log of history deliveries to the silver table, keeping the latest price for each day."""
    deliveries_df = as_exported(spark.read.schema(HISTORY_WIDE).parquet(source))
    silver_jobs.apply_history_corrections(
        silver_table(spark, silver, table_format), deliveries_df, loaded_at
    )


@command
def compact_silver(
    spark: SparkSession, year: int, silver: str, table_format: str = "parquet"
) -> None:
    """Compact one year of the silver table into a few large files."""
    silver_table(spark, silver, table_format).compact(year)


@command
def quarantine(spark: SparkSession, raw: str, history: str, output: str) -> None:
    """Quarantine raw rows that fail silver validation, along with their rejection reasons."""
    quotes_df = validated_quotes(read_quote_documents(spark, raw))
    quarantine_table(spark, output).replace(
        rejected_rows(quotes_df, read_prepared_history(spark, history))
    )


@command
def build_star(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    database: str = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> None:
    """Rebuild the three dimensions and the fact table from the silver table."""
    star.build_star(
        silver_table(spark, silver, table_format),
        Warehouse(spark, warehouse, database, table_format),
    )


@command
def build_flat_fact(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    database: str = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> None:
    """Rebuild the date dimension and the flat fact table from the silver table."""
    table = silver_table(spark, silver, table_format)
    star.build_star(
        table, Warehouse(spark, warehouse, database, table_format), star.FLAT_MODELS
    )


@command
def update_star(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    database: str = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> None:
    """Incrementally load new and corrected silver rows into the star schema."""
    table = silver_table(spark, silver, table_format)
    load_star_incrementally(table, Warehouse(spark, warehouse, database, table_format))


@command
def publish_catalog(
    spark: SparkSession,
    silver: str,
    warehouse: str,
    database: str = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> None:
    """Register silver, staging and the star schema in the catalog, and show their columns and sizes."""
    target = Warehouse(spark, warehouse, database, table_format)
    _write_or_show(
        star.publish_catalog(silver_table(spark, silver, table_format), target)
    )


@command
def check_star(
    spark: SparkSession, silver: str, warehouse: str, table_format: str = "parquet"
) -> None:
    """Run all star schema integrity checks, and fail on any violation."""
    table = silver_table(spark, silver, table_format)
    _require_checks_pass(
        integrity_checks(
            Warehouse(spark, warehouse, file_format=table_format), table.read()
        ),
        "passed",
    )


@command
def extract(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Join the fact table to its dimensions to produce a denormalized extract."""
    _write_or_show(
        star.extract_for_dashboard(
            Warehouse(spark, warehouse, file_format=table_format)
        ),
        output,
    )


@command
def refresh(
    spark: SparkSession,
    topic: Topic,
    lake: LakePaths,
    loaded_at: datetime | None = None,
    database: str = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> None:
    """Run the hourly full refresh: ingest new quotes, then rebuild the silver table and star schema."""
    refresh_job.refresh(spark, topic, lake, loaded_at, database, table_format)


@command
def refresh_incrementally(
    spark: SparkSession,
    topic: Topic,
    lake: LakePaths,
    loaded_at: datetime | None = None,
    database: str = DEFAULT_DATABASE,
    table_format: str = "parquet",
) -> None:
    """Run the hourly refresh for a large lake: ingest and load only new quotes into silver and the star schema."""
    refresh_job.refresh_incrementally(
        spark, topic, lake, loaded_at, database, table_format
    )


@command
def dashboard(
    spark: SparkSession, warehouse: str, output: str, table_format: str = "parquet"
) -> None:
    """Write each dashboard measure to a subdirectory of the output path."""
    store_dashboard(Warehouse(spark, warehouse, file_format=table_format), output)


@command
def stream_silver(
    spark: SparkSession,
    topic: Topic,
    silver: str,
    rejected: str,
    progress: str,
    every: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Stream quotes from the topic directly into the silver table."""
    table = silver_table(spark, silver, table_format)
    landing.ingest_into_silver(
        topic.subscribe(spark), table, rejected, StreamRun(progress, every)
    )


@command
def stream_history(
    spark: SparkSession,
    source: str,
    silver: str,
    output: str,
    progress: str,
    every: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Stream history files into silver, writing their ingestion log, column types and rejects to the output path."""
    files_df = stream_files(spark, source, HISTORY_FILES)
    ingest_history_deliveries(
        files_df,
        silver_table(spark, silver, table_format),
        output,
        StreamRun(progress, every),
    )


@command
def stream_table(
    spark: SparkSession,
    table: str,
    topic: Topic,
    output: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Keep one of the live price tables up to date from the topic."""
    LIVE_TABLES[table](
        quotes_from_messages(topic.subscribe(spark)), output, StreamRun(progress, every)
    )


@command
def stream_closed_hours(
    spark: SparkSession,
    topic: Topic,
    output: str,
    late: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Finalize hourly means as their windows close, and route late-arriving quotes to a separate output."""
    prices.maintain_closed_hours(
        quotes_from_messages(topic.subscribe(spark)),
        output,
        late,
        StreamRun(progress, every),
    )


@command
def stream_alerts(
    spark: SparkSession,
    topic: Topic,
    silver: str,
    output: str,
    progress: str,
    every: str | None = None,
    table_format: str = "parquet",
) -> None:
    """Log alerts for quotes that deviate from the latest daily mean in the silver table."""
    quotes_df = quotes_from_messages(topic.subscribe(spark))
    silver_df = silver_table(spark, silver, table_format).read()
    monitors.raise_price_alerts(
        quotes_df, silver_df, output, StreamRun(progress, every)
    )


@command
def stream_health(
    spark: SparkSession,
    topic: Topic,
    output: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Track hourly message and error counts for the topic."""
    monitors.monitor_feed_health(
        topic.subscribe(spark), output, StreamRun(progress, every)
    )


@command
def query(
    spark: SparkSession, name: str, snapshot: str, output: str | None = None
) -> None:
    """Run one of the named queries over a snapshot."""
    _write_or_show(QUERIES[name](spark, snapshot), output)
