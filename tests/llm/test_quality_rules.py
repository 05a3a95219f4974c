"""Tests for text statistics and decision list learning. The low-quality texts are synthetic."""

import numpy as np

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    concurrent,
    edge_case_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm.decision_list import Condition, DecisionList, learn_decision_list
from troylake.llm.quality_rules import (
    evaluate_quality,
    keep_good_documents,
    learn_quality_rules,
)


@concurrent
def test_text_statistics_match_hand_computed_values(spark):
    cases = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "x\n \nx\n \nx \nx": (4, 4, 0, 2, 4),
        "🙂é\u00a0<b> #1 | 5%!": (4, 12, 5, 0, 0),
    }
    quality_df = evaluate_quality(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(cases)), DecisionList()
    )
    assert_rows_equal(
        quality_df,
        [
            (doc_id, *counts, True, False, None)
            for doc_id, counts in enumerate(cases.values())
        ],
    )


@concurrent
def test_applies_fixed_rule_thresholds_and_reports_first_matching_learned_rule(spark):
    numbers = [str(number) for number in range(50)]
    texts = [
        numbers[:49],
        numbers,
        ["a"] * 25 + numbers[:25],
        ["a"] * 26 + numbers[:24],
    ]
    texts += [["#", *numbers], ["A#", *numbers]]
    has_symbols = Condition("symbols_per_word", ">", 0)
    has_capitals = Condition("capital_share", ">", 0)
    rules = DecisionList(((has_symbols, has_capitals), (has_symbols,)))
    results = (
        evaluate_quality(
            create_df(spark, DOCUMENTS_SCHEMA, enumerate(map(" ".join, texts))), rules
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [False, True, True, False, False, False]
    assert [row.rule for row in results[4:]] == [
        "symbols_per_word > 0",
        "symbols_per_word > 0 and capital_share > 0",
    ]


def test_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] < 0.5) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(4000) < 0.03)
    rules = learn_decision_list(
        {name: values[:3000] for name, values in features.items()}, noisy_labels[:3000]
    ).rules
    predictions = np.any(
        [
            np.all(
                [condition.holds(features[condition.statistic]) for condition in rule],
                axis=0,
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels)[3000:].mean() > 0.98
    assert sum(map(len, rules)) <= 12


@concurrent
def test_learned_rules_generalize_to_unlabelled_documents(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "\n"),
    ]
    texts = [generate_text(doc_id, 60 + doc_id) for doc_id in range(200)]
    texts = [
        corruptions[doc_id % 10](text) if doc_id % 10 < 3 else text
        for doc_id, text in enumerate(texts)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    labels = [(doc_id, int(doc_id % 10 >= 3)) for doc_id in range(100)] + [
        (5, 0),
        (6, 1),
        (105, None),
        (None, 0),
    ]
    filtered_df = keep_good_documents(
        docs, learn_quality_rules(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(200) if doc_id % 10 >= 3],
    )


@concurrent
def test_handles_edge_case_rows(spark):
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, edge_case_documents()
    )
    for labels in ([], [(1, 1), (6, 1), (2, 0)], [(1, 0)]):
        assert (
            learn_quality_rules(docs, create_df(spark, LABELS_SCHEMA, labels))
            == DecisionList()
        )
    word_counts = [70, 70, 0, 0, 0, 1, 60, 60, 200_070, 71, 0]
    expected = [
        (row[0], n_words, n_words >= 50)
        for row, n_words in zip(edge_case_documents(), word_counts)
    ]
    assert_rows_equal(
        evaluate_quality(docs, DecisionList()).select("doc_id", "n_words", "kept"),
        expected,
    )
    assert_rows_equal(
        keep_good_documents(docs, DecisionList()), docs.filter("length(text) > 99")
    )
    assert evaluate_quality(docs.limit(0), DecisionList()).isEmpty()
