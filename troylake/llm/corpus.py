"""Column expressions and helper transformations shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    lit,
    replace,
    split,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when ids are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "doc_key")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Return an array of the `WORD_PATTERN` matches in `text`. Splitting on one character is much faster than the regex."""
    for space in "\t\n\v\f\r":
        text = replace(text, lit(space), lit(" "))
    return array_remove(split(text, " "), "")


def identity_columns() -> list[Column]:
    """Return expressions that compute `IDENTITY_COLUMNS` from a document's id and text."""
    doc_id = col("doc_id").cast("long")
    return [doc_id.alias("doc_id"), xxhash64(doc_id, text_or_empty()).alias("doc_key")]


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select `IDENTITY_COLUMNS` and `text`, replacing null text with an empty string."""
    return docs.select(*identity_columns(), text_or_empty().alias("text"))


def nest_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def unnest_columns(nested_df: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and append `outputs`. An output replaces a same-named column in place."""
    row_columns = [
        outputs.pop(name.lower(), col("row")[name]).alias(name)
        for name in nested_df.schema["row"].dataType.names
    ]
    return nested_df.select(
        *row_columns, *(column.alias(name) for name, column in outputs.items())
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` documents per class: `text`, boolean `label` and a deterministic pseudo-random `draw`.

    `labels` has a `doc_id` and a `label` of 0 or 1. Ids with missing or conflicting labels are excluded.
    If several texts share an id, only the lexicographically smallest is kept.
    """
    label = col("label").cast("boolean")
    label_bounds = labels.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    valid_labels = label_bounds.filter("label = highest").select(
        "doc_id", "label", xxhash64("doc_id").alias("draw")
    )
    positives, negatives = (
        valid_labels.filter(col("label") == value).orderBy("draw").limit(max_per_class)
        for value in (True, False)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(positives.unionByName(negatives)), "doc_id"
    )
    return texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
