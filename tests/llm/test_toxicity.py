"""Test the string kernel against a reference implementation and the classifier on held-out data. All text is synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    concurrent,
    edge_case_documents,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm.string_kernel import Landmarks, SubsequenceKernel
from troylake.llm.toxicity import (
    TrainingConfig,
    choose_threshold,
    score_toxicity,
    train_toxicity_model,
)

INSULTS = ("blockhead", "nincompoop", "dimwitted", "scoundrel")


def reference_kernel(kernel, left, right):
    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gaps
                )
        return {
            feature: weight / math.hypot(*weights.values())
            for feature, weight in weights.items()
        }

    return (
        sum(
            weight * vectorize(right).get(feature, 0)
            for feature, weight in vectorize(left).items()
        )
        ** kernel.degree
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(2, 0.5, 4, 1)],
    ids=["default", "pairs"],
)
def test_kernel_matches_reference_implementation(kernel):
    words = ["", "a", "cat", "cart", "caaat", "bananas", "größe", "grüße"]
    expected = [
        [reference_kernel(kernel, word, landmark) for landmark in words[1:]]
        for word in words
    ]
    assert np.allclose(
        np.concatenate(list(Landmarks(kernel, words[1:]).compare(words))), expected
    )


def sentence(seed, insult=""):
    return f"{generate_text(seed, 5)} {insult} {generate_text((seed, 'end'), 4)}."


def predictions(spark, model, texts):
    return [
        row.predicted
        for row in sorted(
            score_toxicity(
                create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model
            ).collect()
        )
    ]


@concurrent
def test_detects_obfuscated_insults_after_training_on_plain_text(spark):
    texts = [
        sentence(doc_id, INSULTS[doc_id % 4] if doc_id < 60 else "")
        for doc_id in range(600)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 60)) for doc_id in range(600)]
    )
    model = train_toxicity_model(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), labels_df
    )

    obfuscated = ["BLOCKHEAD!", "b.l.o.c.k.h.e.a.d", "b l o c k h e a d"]
    obfuscated += ["blocxkhead", "nincommpoop", "dimwited", "sc0undrel"]
    assert predictions(
        spark, model, [sentence("new", word) for word in obfuscated]
    ) == [1] * len(obfuscated)
    non_toxic = [sentence(("new", i)) for i in range(200)] + [
        sentence("new", "block ahead")
    ]
    assert predictions(spark, model, non_toxic) == [0] * len(non_toxic)


@concurrent
def test_trains_on_document_level_labels_and_scores_last_sentence(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        toxic_indices = rng.sample(range(12), 2) if doc_id % 5 == 0 else ()
        texts.append(
            "\n".join(
                sentence((doc_id, i), rng.choice(INSULTS) if i in toxic_indices else "")
                for i in range(12)
            )
        )
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    )
    model = train_toxicity_model(
        docs_df, labels_df, TrainingConfig(examples_per_class=100)
    )
    assert model == train_toxicity_model(
        docs_df.repartition(5), labels_df, TrainingConfig(examples_per_class=100)
    )
    assert predictions(spark, model, texts[200:]) == [1, 0, 0, 0, 0] * 20

    long_text = " ".join(texts[201:205] * 500)
    assert predictions(spark, model, [long_text, f"{long_text} You scoundrel"]) == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("clean", "toxic", "allowance"),
    [
        ([-1.0] * 50, [2.0] * 20, 0.0),
        ([-1.0] * 50 + [3.0], [9.0] * 20, 0.0),
        ([-1.0] * 50 + [3.0] * 10, [9.0] * 20, 3.25),
        ([-1.0] * 50 + [3.0] * 10, [2.0] * 20, 0.0),
        ([], [], 0.0),
    ],
    ids=[
        "separable",
        "one outlier",
        "stray alarms",
        "costs more than it saves",
        "no examples",
    ],
)
def test_chooses_lowest_threshold_that_fits_labels(clean, toxic, allowance):
    assert (
        choose_threshold(
            np.array(clean + toxic), np.arange(len(clean + toxic)) >= len(clean)
        )
        == allowance
    )


@concurrent
def test_sentence_scores_are_summed_before_thresholding(spark):
    texts = [
        sentence(doc_id, "blockhead" if doc_id < 20 else "") for doc_id in range(200)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    )
    model = train_toxicity_model(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), labels_df
    )
    (word_score,) = Landmarks(model.kernel, model.landmarks).weigh(
        ["blockhead"], np.array(model.coefficients)
    )
    cases = ["", "Blockhead.", "Blockhead. Blockhead."]
    assert predictions(spark, model, cases) == [0, 1, 1]
    assert predictions(
        spark, replace(model, allowance=1.5 * float(model.bias + word_score)), cases
    ) == [0, 0, 1]


@concurrent
def test_handles_edge_case_documents_and_labels(spark):
    docs_df = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, edge_case_documents()
    )
    for labels, expected in (
        ([], 0),
        ([(1, 0), (2, 1), (5, 0), (5, 1), (6, None), (None, 1)], 0),
        ([(1, 1)], 1),
    ):
        scored_df = score_toxicity(
            docs_df,
            train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
        )
        assert scored_df.columns == [*docs_df.columns, "predicted"]
        assert_rows_equal(
            scored_df.selectExpr("predicted", "score BETWEEN 0 AND 1"),
            [(expected, True)] * 11,
        )

    model = train_toxicity_model(
        docs_df,
        create_df(spark, LABELS_SCHEMA, [(1, 0), (1, 0), (3, 1), (5, 1), (6, 0)]),
    )
    assert_rows_equal(
        score_toxicity(docs_df, model).filter("predicted = 1").select("doc_id"), [(5,)]
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()
