"""Test the physical plan properties that determine whether the jobs scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, sin, spark_partition_id, timestamp_seconds

from tests.support import assert_rows_equal, concurrent_test
from troylake.analytics.dashboard import price_trend
from troylake.analytics.intraday import trailing_range
from troylake.analytics.rates import implied_exchange_rates
from troylake.catalog import QUERIES
from troylake.operators.cleaning import add_calendar
from troylake.operators.star import build_fact, stage_prices
from troylake.plans.star import build_star
from troylake.session import setting
from troylake.sources.silver import silver_table
from troylake.sources.snapshot import read_input
from troylake.sources.warehouse import FACT, Warehouse

BLOCKWISE_QUERIES = [
    "implied_exchange_rates",
    "largest_tick_moves",
    "late_quote_report",
    "monthly_price_quartiles",
    "price_spikes",
    "price_validity_periods",
    "significant_price_moves",
    "time_weighted_daily_price",
    "trailing_day_range",
]


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_shuffle_metric(df, metric):
    """Execute `df` and sum `metric` over the shuffle exchanges in its plan."""

    def sum_subtree(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.toArrow()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def ticks(spark):
    """Generate one tick every ten seconds, cycling through four currencies."""
    return spark.range(40_000).select(
        lit(["USD", "EUR", "GBP", "JPY"])[col("id") % 4].alias("currency"),
        timestamp_seconds(col("id") * 10).alias("event_ts"),
        (100 + sin("id")).alias("price"),
    )


def test_trailing_range_shuffles_about_two_records_per_tick(ticks):
    shuffle_records = sum_shuffle_metric(trailing_range(ticks), "shuffleRecordsWritten")
    assert shuffle_records < 2.1 * ticks.count()
    assert sum_shuffle_metric(trailing_range(ticks), "dataSize") < 80 * shuffle_records


def test_trailing_range_distributes_skewed_timestamp_across_partitions(spark, ticks):
    skewed_df = ticks.withColumns(
        {"currency": lit("USD"), "event_ts": timestamp_seconds(col("price") * 0)}
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_counts = (
            trailing_range(skewed_df)
            .groupBy(spark_partition_id(), "ticks")
            .count()
            .collect()
        )
    assert {row["ticks"] for row in partition_counts} == {skewed_df.count()}
    assert max(row["count"] for row in partition_counts) < 0.6 * skewed_df.count()


def test_implied_rates_do_not_shuffle_redundant_prices_or_timestamps(ticks):
    baseline_bytes = sum_shuffle_metric(ticks.distinct(), "shuffleBytesWritten")
    assert (
        sum_shuffle_metric(implied_exchange_rates(ticks), "shuffleBytesWritten")
        < 2.4 * baseline_bytes
    )
    assert (
        sum_shuffle_metric(implied_exchange_rates(ticks), "dataSize")
        < 128 * ticks.count()
    )


@concurrent_test("awkward", each=BLOCKWISE_QUERIES)
def test_blockwise_queries_scan_quotes_once(spark, snapshot, name):
    plan = get_final_plan(QUERIES[name](spark, snapshot))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "note#|CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )


@concurrent_test(
    "awkward",
    each=["currency_code_variants", "daily_exchange_rates", "payload_field_drift"],
)
def test_detail_rows_and_aggregates_share_one_scan(spark, snapshot, name):
    assert get_final_plan(QUERIES[name](spark, snapshot)).count("FileScan") == 1


@concurrent_test("awkward", each=["largest_tick_moves", "sample_quotes_by_currency"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, snapshot, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(QUERIES[name](spark, snapshot))
    )


def test_kpi_cards_use_one_scan_and_no_join(spark, awkward_snapshot):
    plan = get_final_plan(QUERIES["kpi_cards"](spark, awkward_snapshot))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert (
        "ReadSchema: struct<event_date:date,gold_price:double,currency:string>" in plan
    )
    assert "GreaterThan(gold_price,0.0)" in plan


def test_price_filter_is_pushed_down_to_quotes_scan(spark, awkward_snapshot):
    assert "GreaterThan(price,0.0)" in get_final_plan(
        QUERIES["current_price"](spark, awkward_snapshot)
    )


def test_price_trend_prunes_year_partitions(spark, awkward_snapshot, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    silver.replace(add_calendar(read_input(spark, awkward_snapshot, "loaded_prices")))
    plan = get_final_plan(price_trend(silver.read(), start=date(2024, 1, 5)))
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ >= 2024", plan)


def test_facts_are_shuffled_only_when_dimension_exceeds_broadcast_threshold(
    spark, awkward_snapshot
):
    silver_df = read_input(spark, awkward_snapshot, "loaded_prices")
    warehouse = Warehouse.temporary(spark)
    build_star(silver_df, warehouse)
    assert "hashpartitioning" not in get_final_plan(
        build_fact(stage_prices(silver_df), *warehouse.dimensions())
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        facts_df = build_fact(stage_prices(silver_df), *warehouse.dimensions())
        assert get_final_plan(facts_df).count("BroadcastHashJoin") == 1
        assert_rows_equal(facts_df, warehouse.read(FACT))
