"""Raw zone checks for file validity and hourly completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from troylake.errors import CorruptInputError
from troylake.functions.clock import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    shift_time,
    utc_date,
)
from troylake.operators.cleaning import is_valid_observation, normalize_quotes
from troylake.operators.documents import (
    decode_quote_files,
    decode_quotes,
    mark_malformed,
)
from troylake.operators.relational import join_null_safe, share_aggregation
from troylake.schemas import OBSERVATION
from troylake.session import Workspace, spool
from troylake.sources.listing import list_files
from troylake.sources.raw_quotes import RAW_FORMATS, read_quote_documents

FILE_STATUSES = ("ok", "malformed", "empty", "ignored")


def file_status_report(files: DataFrame) -> DataFrame:
    """Report the count and first path of single-quote files per status, and whether a load can proceed."""
    return _status_report(decode_quote_files(files))


def folder_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the file status report for a raw zone directory, using the same reader as a load and all raw formats."""
    path = url_decode(
        replace(regexp_replace("file_path", "^file:/+", "/"), lit("+"), lit("%2B"))
    )
    documents = mark_malformed(read_quote_documents(spark, folder), "document")
    parse_results = documents.groupBy("file_path").agg(
        bool_or("malformed").alias("malformed")
    )
    status = (
        when(col("malformed"), "malformed")
        .when(~col("malformed"), "ok")
        .when(substring_index("file_path", ".", -1).isin(*RAW_FORMATS), "empty")
        .otherwise("ignored")
    )
    files, parse_results = (
        df.withColumn("file_path", path)
        for df in (list_files(spark, folder), parse_results)
    )
    return _status_report(
        files.join(parse_results, "file_path", "full").withColumn("status", status)
    )


def _status_report(files: DataFrame) -> DataFrame:
    status_conditions = {status: col("status") == status for status in FILE_STATUSES}
    status_summaries = [
        struct(
            lit(status).alias("status"),
            count_if(condition).alias("file_count"),
            F.min(when(condition, col("file_path"))).alias("first_path"),
        )
        for status, condition in status_conditions.items()
    ]
    load_allowed = (count_if(status_conditions["malformed"]) == 0).alias("load_allowed")
    totals = files.agg(array(*status_summaries).alias("lines"), load_allowed)
    return totals.select(inline("lines"), "load_allowed")


def validated_quotes(documents: DataFrame) -> DataFrame:
    """Parse raw documents into quotes, keeping invalid and duplicate rows. Fail fast on malformed documents."""
    _raise_if_malformed(
        mark_malformed(documents, "document")
        .filter("malformed")
        .select("file_path", lit(1).alias("count"))
    )
    return decode_quotes(documents, "document").select(
        "price", "currency", "updated_at"
    )


def validated_observations(documents: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse raw documents into valid, deduplicated observations. Fail fast on malformed documents.

    A single pass deduplicates observations and counts malformed documents; only that aggregate is materialized.
    """
    quotes = normalize_quotes(decode_quotes(documents, "document")).filter(
        col("malformed") | is_valid_observation()
    )
    malformed_path = when(col("malformed"), col("file_path")).alias("file_path")
    aggregated_df = workspace.spool(
        quotes.groupBy(*OBSERVATION.names, malformed_path).count()
    )
    _raise_if_malformed(aggregated_df.filter(isnotnull("file_path")))
    return aggregated_df.select(*OBSERVATION.names)


def _raise_if_malformed(malformed_df: DataFrame) -> None:
    count, first_path = malformed_df.agg(F.sum("count"), F.min("file_path")).first()
    if count:
        raise CorruptInputError(
            f"{count} malformed quote document(s) in the raw zone, the first in {first_path}"
        )


def trace_file_outcomes(files: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Label each single-quote file `ignored`, `empty`, `quarantined`, `malformed`, `invalid`, `loaded` or `duplicate`.

    Each observation is attributed to the first file that contains it, ordered by landing time and then path.
    """
    quotes = normalize_quotes(decode_quote_files(files))
    dedup_keys = ("event_date", "gold_price", "currency")
    is_valid = (col("status") == "ok") & is_valid_observation()
    key_columns = (when(is_valid, col(name)).alias(name) for name in dedup_keys)
    quotes = spool(
        quotes.select("file_path", "landed_at", "status", *key_columns), "traced-files"
    )
    first_path = F.min(struct("landed_at", "file_path"))["file_path"].alias(
        "loaded_from"
    )
    first_files = spool(
        quotes.filter(isnotnull("event_date")).groupBy(*dedup_keys).agg(first_path),
        "first-files",
    )
    outcome = (
        when(col("status").isin("ignored", "empty"), col("status"))
        .when(
            col("status") == "malformed",
            when(col("set_aside"), "quarantined").otherwise("malformed"),
        )
        .when(isnull("loaded_from"), "invalid")
        .when(col("loaded_from") == col("file_path"), "loaded")
        .otherwise("duplicate")
    )
    quarantined_paths = quarantined.select(
        "file_path", lit(True).alias("set_aside")
    ).distinct()
    joined_df = join_null_safe(quotes, first_files, dedup_keys, "left").join(
        quarantined_paths, "file_path", "left"
    )
    return joined_df.select(
        "file_path", outcome.alias("outcome"), *dedup_keys, "loaded_from"
    )


def missed_landing_hours(files: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours in which no usable file landed, and count the unusable files in each.

    Files are aggregated by hour first, and the window over those hours is partitioned by year. A gap that crosses
    a year boundary starts after the earlier year's last covered hour.
    """
    hour = col("hour")
    year = F.year(utc_date(col("hour")))
    hourly_stats = share_aggregation(
        decode_quote_files(files)
        .groupBy(floor_time(col("landed_at"), HOUR).alias("hour"))
        .agg(
            bool_or(col("status") == "ok").alias("covered"), F.count("*").alias("files")
        )
    )
    covered_hour = when(col("covered"), hour)
    year_ends = (
        hourly_stats.groupBy(year)
        .agg(F.max(covered_hour).alias("last"))
        .select(collect_list("last"))
        .scalar()
    )
    preceding_window = (
        Window.partitionBy(year)
        .orderBy(hour)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_covered = coalesce(
        F.max(covered_hour).over(preceding_window),
        array_max(F.filter("year_ends", lambda end: end < hour)),
    )
    missed_hours = (
        micros_between(col("gap_start"), F.max(covered_hour)) / to_micros(HOUR)
    ).cast("long")
    return (
        hourly_stats.withColumn("year_ends", year_ends)
        .withColumn("gap_start", shift_time(last_covered, HOUR))
        .groupBy("gap_start")
        .agg(
            F.max(covered_hour).alias("gap_end"),
            missed_hours.alias("missed_hours"),
            F.sum(when(col("covered"), 0).otherwise(col("files"))).alias(
                "unusable_files"
            ),
        )
        .filter("missed_hours > 0")
    )
