"""Tests for both substring deduplication algorithms against a brute-force sliding window."""

import random
import re

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    concurrent,
    edge_case_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm import relative_lz, sparse_suffixes
from troylake.llm.corpus import WORD_PATTERN
from troylake.llm.passages import remove_spans


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def brute_force_dedup(rows, window_size):
    """Remove previously seen windows and return (doc id, word count, removed count, retained words) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(words[start : start + window_size]))
            if window_hash in seen:
                removed.update(range(start, start + window_size))
            seen.add(window_hash)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results[doc_id, text] = (doc_id, len(words), len(removed), retained_words)
    return [results[row[:2]] for row in rows]


def summarize_results(rows):
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    ]


def make_overlapping_documents():
    """Generate texts with tiny vocabularies or periodic runs. About a third share one line in varying contexts."""
    rng = random.Random(0)
    shared_line = generate_text("line", 7)
    texts = [
        " ".join(rng.choices("abc"[: rng.randint(2, 3)], k=rng.randint(0, 90)))
        for _ in range(60)
    ]
    texts += ["x " * 2500, "y z " * 40, "x " * 11 + "y z " * 4]
    texts += [
        f"{generate_text(i % 7, i % 9)} {shared_line} {generate_text(i % 5, 9)}"
        for i in range(40)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def assert_exact_matches_with_valid_sources(spark, match_fn):
    rows = make_overlapping_documents()
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    words = [split_words(text) for _, text in rows]
    for shard_blocks in (2, 1000):
        matches_df = match_fn(docs, 10, shard_blocks)
        assert_rows_equal(
            summarize_results(remove_spans(docs, matches_df).collect()),
            brute_force_dedup(rows, 10),
        )
        for doc_id, _, start, length, source_id, source_start in matches_df.collect():
            assert (source_id, source_start) < (doc_id, start) and length >= 10
            assert (
                words[doc_id][start:][:length]
                == words[source_id][source_start:][:length]
            )


@concurrent
def test_lz_factors_match_brute_force(spark):
    assert_exact_matches_with_valid_sources(spark, relative_lz.long_factors)


@concurrent
def test_sparse_suffixes_match_brute_force(spark):
    assert_exact_matches_with_valid_sources(spark, sparse_suffixes.repeated_passages)


@concurrent
def test_finds_duplicate_spanning_factor_boundary(spark):
    words = generate_text("boundary", 105).split()
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        enumerate(map(" ".join, [words[:100], words[85:], words])),
    )
    assert_rows_equal(
        relative_lz.long_factors(docs).drop("doc_key"),
        [(2, 0, 100, 0, 0), (2, 85, 20, 1, 0)],
    )


@concurrent
def test_removes_passage_at_minimum_length_and_preserves_whitespace(spark):
    passage = generate_text("passage", 50)
    short_passage = passage.rpartition(" ")[0]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        enumerate(
            [passage, f" Title\n\n{passage}\tThe  end.\n", f"{short_passage} other"]
        ),
    )
    deduped_df = sparse_suffixes.remove_repeated_passages(docs).selectExpr(
        "text", "removed_spans.start", "n_removed"
    )
    assert_rows_equal(
        deduped_df,
        [
            (passage, [], 0),
            (" Title\n\nThe  end.\n", [1], 50),
            (f"{short_passage} other", [], 0),
        ],
    )


def assert_handles_edge_cases(spark, dedup_fn, window_size):
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, edge_case_documents()
    )
    deduped_df = dedup_fn(docs)
    assert deduped_df.columns == [*docs.columns, "removed_spans"]
    rows = deduped_df.withColumnRenamed("N_REMOVED", "n_removed").collect()
    assert_rows_equal(
        summarize_results(rows), brute_force_dedup(edge_case_documents(), window_size)
    )
    assert sum(row.text is None for row in rows) == 2
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if not name.lower().startswith("n_")
    } == {"mine"}
    assert dedup_fn(docs.limit(0)).isEmpty()


@concurrent
def test_substring_dedup_handles_edge_case_rows(spark):
    assert_handles_edge_cases(spark, relative_lz.remove_repeated_substrings, 20)


@concurrent
def test_passage_dedup_handles_edge_case_rows(spark):
    assert_handles_edge_cases(spark, sparse_suffixes.remove_repeated_passages, 50)
