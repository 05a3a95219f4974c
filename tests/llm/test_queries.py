"""Test the queries against reference SQL or labels on the sample snapshot, and the pipeline on synthetic cases."""

import hashlib
import os
from collections import Counter
from itertools import cycle
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import avg, col
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    concurrent,
    build_reference_encoder,
    edge_case_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, write_parquet
from troylake.llm import quality_rules, queries, statements
from troylake.session import scratch_folder, spool


def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_texts():
    return collect_rows(
        pq.read_table(f"{sample()}/documents.parquet", columns=["doc_id", "text"])
    )


def make_sql_comparison_test(query, statement):
    def assert_matches_sql(spark):
        with duckdb.connect() as connection:
            for name in ("documents", "pages"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{sample()}/{name}.parquet'"
                )
            expected = pa.table(connection.sql(statement))
        actual = query(spark, sample()).select(*expected.column_names).toArrow()
        assert actual.schema.types == expected.schema.types
        assert_rows_equal(actual, expected)

    return concurrent(assert_matches_sql)


test_substring_dedup = make_sql_comparison_test(
    queries.substring_dedup, statements.SUBSTRING_DEDUP
)
test_passage_dedup = make_sql_comparison_test(
    queries.passage_dedup, statements.PASSAGE_DEDUP_COUNTS
)
test_url_verdicts = make_sql_comparison_test(
    queries.url_verdicts, statements.URL_RULE_MATCHES
)
test_warc_round_trip = make_sql_comparison_test(
    queries.warc_round_trip, statements.WARC_ROUND_TRIP
)
test_near_duplicates = make_sql_comparison_test(
    queries.near_duplicates, statements.NEAR_DUPLICATES
)
test_quality_verdicts = make_sql_comparison_test(
    queries.quality_verdicts, statements.QUALITY_BASE_COUNTS
)


@concurrent
def test_toxicity_scores_held_out_recall(spark):
    scored_df = queries.toxicity_scores(spark, sample()).join(
        queries.read_labels(spark, sample(), "toxic"), "doc_id"
    )
    accuracy = avg((col("predicted") == col("label")).cast("int"))
    recall = dict(scored_df.filter("held_out").groupBy("label").agg(accuracy).collect())
    assert recall[0] >= 0.95 and recall[1] >= 0.6


@concurrent
def test_quality_rules_held_out_accuracy(spark):
    docs = queries.read_table(spark, sample(), "documents")
    labels = queries.read_labels(spark, sample(), "quality")
    rules = quality_rules.learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    quality_df = quality_rules.evaluate_quality(docs, rules).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        quality_df.filter("n_words >= 50")
        .groupBy("label")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


@concurrent
def test_source_mix_matches_iterative_redistribution(spark):
    rows = queries.source_mix(spark, sample()).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, len(text.encode().split())) for doc_id, text in read_sample_texts()],
    )
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    weights, capped = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped
        )
        targets = {
            name: words_per_weight * weight for name, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                name: 2.0 * sizes[name]
                for name in targets
                if targets[name] > 2 * sizes[name]
            }
        ):
            break
        capped |= newly_capped
    expected = [(name, sizes[name], targets[name]) for name in sizes]
    assert_rows_equal(
        {(row.source, row.source_size, row.target) for row in rows}, expected
    )
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 for name in sizes)
    assert all(row.taken <= 2 * row.size for row in rows)


@concurrent
def test_bpe_round_trip(spark):
    reference_encode = build_reference_encoder(queries.load_vocabulary())
    expected = []
    for doc_id, text in read_sample_texts():
        ids = np.array(reference_encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample()), expected)


def make_snapshot_with_labels(spark, labels):
    snapshot_dir = scratch_folder(spark, "snapshot")
    write_parquet(
        Path(snapshot_dir, "labels.parquet"),
        StructType.fromDDL("doc_id long, quality int"),
        labels,
    )
    write_parquet(
        Path(snapshot_dir, "documents.parquet"),
        StructType.fromDDL(f"{DOCUMENTS_SCHEMA}, n_chars long"),
        [],
    )
    return snapshot_dir


@concurrent
def test_each_stage_transforms_previous_stage_output(spark):
    first, second, third = (
        generate_text(name, 100) for name in ("first", "second", "third")
    )
    dedup_texts = [
        first,
        f"{first} more",
        f"{second} {generate_text('first', 30)}",
        generate_text("second", 60),
        third,
    ]
    uppercase_rows = [
        (doc_id, generate_text(doc_id, 80).upper(), "a") for doc_id in range(20, 26)
    ]
    rows = (
        edge_case_documents()
        + uppercase_rows
        + [(doc_id, text, "d") for doc_id, text in enumerate(dedup_texts, start=10)]
    )
    snapshot_dir = make_snapshot_with_labels(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(24)]
    )
    results = [
        create_df_with_conflicting_columns(
            spark, f"{DOCUMENTS_SCHEMA}, n_chars long", rows
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(spool(stage(spark, results[-1], snapshot_dir), "stage"))
    docs, filtered_df, near_deduped_df, substring_deduped_df, mixed_df, tokens_df = (
        results
    )

    assert (
        filtered_df.dtypes
        == near_deduped_df.dtypes
        == substring_deduped_df.dtypes
        == mixed_df.dtypes
        == docs.dtypes
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), zip([1, 1, 6, 6, 7, None, 10, 11, 12, 13, 14])
    )
    assert_rows_equal(
        near_deduped_df.select("doc_id"), zip([1, 6, 6, 7, 10, 12, 13, 14])
    )
    expected_texts = [(text, len(text)) for text in (first, f"{second} ", third)]
    assert_rows_equal(
        substring_deduped_df.filter("source = 'd'").select("text", "n_chars"),
        expected_texts,
    )
    assert_rows_equal(
        mixed_df, substring_deduped_df.union(substring_deduped_df.filter("doc_id != 7"))
    )
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed_df.collect()
    ]
    assert_rows_equal(tokens_df.select("doc_id", "decoded_sha256"), digests)


@concurrent
def test_pipeline_handles_empty_snapshot(spark):
    assert corpus_pipeline.run(spark, make_snapshot_with_labels(spark, [])).isEmpty()
