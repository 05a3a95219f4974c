"""Tests for HyperMinHash, MinHash and LSH banding against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    concurrent,
    edge_case_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm import hyperminhash, minhash
from troylake.llm.words import ShingleSets


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(texts, shingle_size, threshold_pct):
    shingle_sets, roots = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def make_near_duplicate_texts():
    """Generate chains of slightly mutated copies, so LSH buckets span several clusters and many pairs are similar."""
    rng = random.Random(1)
    texts = ["Two words", "two WORDS", "two", "ÄB c", "äb c", "a b c d"]
    for seed, n_variants in enumerate((120, 25, 8)):
        variants = [generate_text(seed, 150).split()]
        while len(variants) < n_variants:
            words = list(rng.choice(variants[-6:] + variants[:1]))
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(0, 150, 6)] = rng.choice("xy")
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@concurrent
def test_hyperminhash_clusters_match_brute_force_for_any_tile_size(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, enumerate(make_near_duplicate_texts()))
    expected = brute_force_clusters(make_near_duplicate_texts(), 3, 85)
    assert 20 < len({root for _, _, root in expected}) < 100
    for tile_sets in (5, 256):
        assert_rows_equal(
            hyperminhash.near_duplicate_classes(docs, 3, 0.85, tile_sets).drop("kept"),
            expected,
        )


@concurrent
def test_minhash_clusters_match_brute_force(spark):
    clusters_df = minhash.matching_documents(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(make_near_duplicate_texts())),
        tile_sets=16,
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "n_shingles", "component_id"),
        brute_force_clusters(make_near_duplicate_texts(), 5, 80),
    )


@concurrent
def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_text("at", 102),
        generate_text("at", 87),
        generate_text("below", 102),
        generate_text("below", 86),
    ]
    clusters_df = hyperminhash.near_duplicate_classes(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), 3, 0.85
    )
    assert_rows_equal(
        clusters_df,
        [(0, 100, 0, True), (1, 85, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


EDGE_CASE_CLUSTERS = [
    (1, 1),
    (1, 1),
    (2, 2),
    (3, 3),
    (4, 4),
    (5, 5),
    (6, 6),
    (6, 6),
    (7, 7),
    (None, 1),
    (None, None),
]


@concurrent
def test_clustering_handles_edge_case_rows(spark):
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, edge_case_documents()
    )
    for cluster_fn in (hyperminhash.near_duplicate_classes, minhash.matching_documents):
        assert_rows_equal(
            cluster_fn(docs).select("doc_id", "component_id"), EDGE_CASE_CLUSTERS
        )
        assert cluster_fn(docs.limit(0)).isEmpty()


@concurrent
def test_dedup_keeps_one_unmodified_row_per_cluster(spark):
    deduped_df = hyperminhash.drop_near_duplicates(
        create_df_with_conflicting_columns(
            spark, DOCUMENTS_SCHEMA, edge_case_documents()
        )
    )
    assert_rows_equal(
        deduped_df,
        create_df_with_conflicting_columns(
            spark,
            DOCUMENTS_SCHEMA,
            [*edge_case_documents()[1:9], edge_case_documents()[10]],
        ),
    )


def mean_similarity_estimate(sketcher, n_shared, n_unique):
    texts = [
        " ".join(
            f"{pair}-{side if n >= n_shared else ''}-{n}"
            for n in range(n_shared + n_unique)
        )
        for pair in range(40)
        for side in "ab"
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    sketches = sketcher.sketch(shingle_sets)
    return sketcher.estimate(
        sketches[::2], sketches[1::2], shingle_sets.sizes[::2], shingle_sets.sizes[1::2]
    ).mean()


@pytest.mark.parametrize(
    "sketcher",
    [hyperminhash.HyperMinHash(), minhash.MinHash()],
    ids=["hyperminhash", "minhash"],
)
@pytest.mark.parametrize(("shared", "own"), [(8, 1), (100, 50), (1000, 1500), (0, 500)])
def test_estimates_are_unbiased(sketcher, shared, own):
    assert mean_similarity_estimate(sketcher, shared, own) == pytest.approx(
        shared / (shared + 2 * own), abs=0.025
    )


def test_estimate_corrects_for_collisions_in_short_registers():
    sketcher = hyperminhash.HyperMinHash(mantissa_bits=0)
    sizes = np.array([3000])
    assert sketcher.expected_collisions(sizes, sizes)[0] / sketcher.size > 0.15
    assert mean_similarity_estimate(sketcher, 0, 3000) == pytest.approx(0, abs=0.025)


@concurrent
def test_fingerprints_estimate_jaccard_over_full_text(spark):
    long_text = generate_text("whole", 60_000)
    pairs = [
        (long_text, other)
        for other in (
            long_text.replace("a", "A"),
            generate_text("whole", 30_000),
            generate_text("other", 99),
        )
    ]
    pairs += [(None, " "), ("a", "")]
    pairs_df = create_df(
        spark,
        "number int, one string, other string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.select(
        "number",
        *(minhash.fingerprint(col(name)).alias(name) for name in ("one", "other")),
    )
    estimates = sorted(
        fingerprints_df.select(
            "number", minhash.estimate_jaccard(col("one"), col("other"))
        ).collect()
    )
    assert [similarity for _, similarity in estimates] == [
        1.0,
        pytest.approx(0.5, abs=0.15),
        0.0,
        1.0,
        0.0,
    ]
