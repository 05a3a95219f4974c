"""Helpers for building synthetic documents and pages and for running small Spark tests concurrently."""

from __future__ import annotations

import random
from collections.abc import Callable

import pytest
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from troylake.llm.bpe import SPLIT_PATTERN, Vocabulary

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "key",
        "count",
        "spans",
        "cut",
        "n_words",
        "N_REMOVED",
        "words",
        "kept",
        "rule",
        "label",
    ),
    *(
        "component_id",
        "firsts",
        "score",
        "size",
        "taken",
        "host",
        "path",
        "verdict",
        "digest",
        "payload",
    ),
)


def concurrent(check: Callable[[SparkSession], None]) -> Callable:
    """Wrap `check(spark)` as a test that runs in a shared thread pool. It must not patch anything or change config."""

    @pytest.mark.parametrize("check", [check], ids=[""])
    def test(finished, check):
        finished[check].result()

    return test


def generate_text(seed: object, n_words: int) -> str:
    """Generate `n_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouä"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, an exact duplicate and an id with two texts."""
    shared_text = generate_text("common", 70)
    return [
        (1, shared_text, "a"),
        (1, shared_text, "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n\x0b\x0c\r", "b"),
        (5, "one\u00a0word", "b"),
        (6, generate_text("first six", 60), "b"),
        (6, generate_text("second six", 60), None),
        (7, f"{generate_text('long', 200_000)}\n{shared_text}", "c"),
        (None, f"{shared_text} tail", "a"),
        (None, None, None),
    ]


def create_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from `rows` with an extra string column for each name in `CONFLICTING_COLUMNS`."""
    return create_df(spark, schema, rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


def build_reference_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Return a tiktoken encode function that uses the same merge ranks as `vocabulary`."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary
