"""Quality filtering with two fixed rules and a learned decision list over text statistics.

Statistics and rules are row-level built-in Spark expressions, so evaluating a corpus takes one scan and no shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from troylake.llm.corpus import (
    WORD_PATTERN,
    sample_labelled_documents,
    unnest_columns,
    text_or_empty,
    split_words,
    nest_columns,
)
from troylake.llm.decision_list import DecisionList, learn_decision_list
from troylake.operators.relational import evaluate_once
from troylake.session import Workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features for rule learning, as (numerator, denominator) count columns. A ratio is 0 when its denominator is 0.
STATISTICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 5000
) -> DecisionList:
    """Learn document rejection rules. `labels` has a `doc_id` and a `label`: 1 for good and 0 for bad.

    Collects statistics to the driver for at most `examples_per_class` labelled documents per class. Documents that fail
    the fixed rules and null or conflicting labels are excluded. The decision list is empty if either class is missing.
    """
    with Workspace("quality-examples") as workspace:
        examples = _with_statistics(
            workspace.spool(sample_labelled_documents(docs, labels, examples_per_class))
        )
        rows = sorted(
            examples.filter(~col("base_failed"))
            .select("draw", "label", *STATISTICS)
            .collect()
        )
    features = {name: np.array([row[name] for row in rows]) for name in STATISTICS}
    return learn_decision_list(
        features, np.array([not row.label for row in rows], bool)
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, `BASE_COUNTS`, `base_failed`, `kept` and first matching learned `rule`, if any.

    - `word_chars`: code points in words; `n_symbols`: characters in the set `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that repeats within the text, including its first occurrence.
    - `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT` percent repeated words.

    A document is kept if it passes the fixed rules and matches no learned rule. Null or empty texts have zero counts
    and fail. Rows are evaluated independently, so null ids and duplicates need no special handling. Other input
    columns are ignored.
    """
    evaluated = _apply_rules(
        docs.select("doc_id", text_or_empty().alias("text")), rules
    )
    return evaluated.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "rule")


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all columns unchanged."""
    return unnest_columns(
        _apply_rules(nest_columns(docs, text_or_empty().alias("text")), rules).filter(
            "kept"
        )
    )


def _apply_rules(texts: DataFrame, rules: DecisionList) -> DataFrame:
    evaluated = _with_statistics(texts).withColumn("rule", rules.first_fit())
    return evaluated.withColumn("kept", ~col("base_failed") & isnull("rule"))


def _with_statistics(texts: DataFrame) -> DataFrame:
    """Add the count columns, the `STATISTICS` ratios and the `base_failed` flag."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = evaluate_once(texts, words=split_words(text), lines=non_blank_lines)
    tokenized = evaluate_once(tokenized, hashed=_hash_trigrams(words))
    tokenized = evaluate_once(
        tokenized, triples=_candidate_duplicate_trigrams(words, col("hashed"))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("triples")),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": length(regexp_replace(text, r"[\p{L}\p{M}\s]+", "")),
    }
    with_counts = evaluate_once(
        tokenized, **{name: count.cast("long") for name, count in counts.items()}
    )
    features = {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in STATISTICS.items()
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return with_counts.withColumns(
        {**features, "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive}
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _hash_trigrams(words: Column) -> Column:
    """Return sorted trigram keys, each with a hash in the high 32 bits and the start position in the low 32 bits."""

    def pack_key(first_word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(first_word, words[start + 1], words[start + 2]), 32
        ).bitwiseOR(start)

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), pack_key)
    )


def _candidate_duplicate_trigrams(words: Column, trigram_keys: Column) -> Column:
    """Return sorted (`words`, `start`) structs for trigrams with a duplicate hash.

    Trigrams are filtered by hash first because sorting all of them as strings is too slow.
    """

    def has_duplicate_hash(key: Column, idx: Column) -> Column:
        hash_diffs = (
            shiftrightunsigned(key.bitwiseXOR(get(trigram_keys, idx + step)), 32)
            for step in (-1, 1)
        )
        return least(*hash_diffs) == 0

    def build_trigram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start + 1, 3)).alias("words"),
            start.alias("start"),
        )

    starts = transform(
        F.filter(trigram_keys, has_duplicate_hash),
        lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    return sort_array(transform(starts, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, idx: Column) -> Column:
        return trigram["words"].isin(
            get(trigrams, idx - 1)["words"], get(trigrams, idx + 1)["words"]
        )

    starts = F.filter(trigrams, is_duplicate)["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )
