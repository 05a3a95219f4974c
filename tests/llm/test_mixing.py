"""Tests for source mixing: per-source targets, block packing and schedule balance."""

from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    concurrent,
    edge_case_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm.mixing import MixtureConfig, cyclic_weights, plan_mixture

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, documents_per_source):
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, generate_text(doc_id, 10), source)
            for doc_id, source in enumerate(sources)
        ],
    )


@concurrent
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(spark, {"B": 10, "a": 125, "é": 30, None: 35})
    weights = cyclic_weights(docs, [3, 1, 2])
    assert_rows_equal(weights, [("B", 3.0), ("a", 1.0), ("é", 2.0), (None, 3.0)])

    # "B" is capped at 200 of 1,700 words, raising the null source from 567 to 750. Capping it at 700 leaves 800.
    mixture = plan_mixture(docs, weights, MixtureConfig(budget=0.85, block_words=64))
    totals_df = (
        mixture.taken()
        .groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("taken"))
    )
    expected = [
        ("B", 100, 200.0, 200, 20),
        ("a", 1250, 800 / 3, 267, 10),
        ("é", 300, 1600 / 3, 533, 20),
        (None, 350, 700.0, 700, 20),
    ]
    assert_rows_equal(totals_df, expected)
    assert_rows_equal(
        mixture.apply(docs).groupBy("source").count(),
        [("B", 20), ("a", 27), ("é", 53), (None, 70)],
    )


@concurrent
def test_schedule_is_balanced_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 210, "b": 140, "c": 70})
    config = MixtureConfig(budget=1.0, block_words=7, bucket_rows=8)
    shares = {"a": 1 / 6, "b": 3 / 6, "c": 2 / 6}
    weights = create_df(spark, WEIGHTS_SCHEMA, [*shares.items(), ("absent", 5.0)])
    schedule = plan_mixture(docs, weights, config).schedule.collect()

    positions_by_slot = defaultdict(list)
    word_usage = Counter()
    source_by_slot = {}
    for row in schedule:
        positions_by_slot[row.slot] += range(row.position, row.position + row.length)
        word_usage.update(
            (row.doc_id, row.epoch, offset)
            for offset in range(row.start, row.start + row.length)
        )
        assert source_by_slot.setdefault(row.slot, row.source) == row.source
    assert {
        slot: sorted(positions) for slot, positions in positions_by_slot.items()
    } == dict.fromkeys(range(600), list(range(7)))
    assert (
        set(word_usage.values()) == {1}
        and max(offset for _, _, offset in word_usage) == 9
    )

    running_counts = Counter()
    for slot in range(600):
        running_counts[source_by_slot[slot]] += 1
        assert all(
            abs(running_counts[source] - share * (slot + 1)) < 3
            for source, share in shares.items()
        )

    assert_rows_equal(
        plan_mixture(
            docs.repartition(5), weights, replace(config, bucket_rows=1000)
        ).schedule,
        schedule,
    )
    assert set(
        plan_mixture(docs, weights, replace(config, seed=1)).schedule.collect()
    ) != set(schedule)


@concurrent
def test_handles_edge_case_rows(spark):
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, edge_case_documents()
    )
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", None), ("c", 1.0), (None, 1.0)]
    )
    mixture = plan_mixture(docs, weights, MixtureConfig(budget=9))
    sizes = [70, 70, 0, 0, 0, 1, 60, 60, 200_070, 71, 0]
    expected = [
        (doc_id, size, 2 * size * (source != "b"))
        for (doc_id, _, source), size in zip(edge_case_documents(), sizes)
    ]
    assert_rows_equal(mixture.taken().select("doc_id", "size", "taken"), expected)
    sampled_df = docs.filter("length(text) > 99 AND NOT source <=> 'b'")
    assert_rows_equal(mixture.apply(docs), sampled_df.union(sampled_df))


@concurrent
def test_empty_corpus_produces_empty_mixture(spark):
    for rows in ([], [(1, "", "a")]):
        docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
        mixture = plan_mixture(docs, cyclic_weights(docs, [1]))
        assert_rows_equal(
            mixture.taken().select("target", "taken"), [(0.0, 0)] * len(rows)
        )
        assert mixture.apply(docs).isEmpty()
