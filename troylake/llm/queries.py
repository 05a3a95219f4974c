"""Queries that run each operator with production settings on a snapshot's `documents`, `labels` and `pages` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    substring_index,
    when,
)

from troylake.llm import (
    bpe,
    hyperminhash,
    mixing,
    quality_rules,
    relative_lz,
    sparse_suffixes,
    toxicity,
    url_filter,
    warc,
)
from troylake.llm.batches import configure_arrow_batch_size
from troylake.llm.corpus import text_or_empty, split_words
from troylake.session import scratch_folder
from troylake.sources.snapshot import REPLAY_TIME, input_path

URL_RULES = (
    (url_filter.ALLOW, "org", "/"),
    (url_filter.BLOCK, "example.org", "/es/"),
    (url_filter.BLOCK, "example.org", "/en/1"),
    (url_filter.ALLOW, "com", "/fr/"),
    (url_filter.BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a snapshot."""
    return spark.read.parquet(input_path(snapshot, table_name))


def read_labels(spark: SparkSession, snapshot: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the snapshot's `labels` table."""
    return read_table(spark, snapshot, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score every document for toxicity. A 20% split (`held_out`) is excluded from training to measure accuracy."""
    docs = read_table(spark, snapshot, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, snapshot, "toxic").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus, and return per-document word counts and digests."""
    deduped = relative_lz.remove_repeated_substrings(
        read_table(spark, snapshot, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_words", "n_removed", _kept_digest())


def url_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to its host's link graph reputation."""
    return url_filter.classify_urls(
        read_table(spark, snapshot, "pages"),
        url_filter.build_rule_table(spark, URL_RULES),
    )


def warc_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the pages to WARC, using revisit records for duplicate payloads, and read back each record's metadata."""
    warc_dir = scratch_folder(spark, "warc")
    warc.write_warc(read_table(spark, snapshot, "pages"), warc_dir, REPLAY_TIME)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_warc(spark, warc_dir).select(
        headers[warc.PAGE_ID.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        headers[warc.REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's sampled word count for a mixture 1.5x the corpus size, weighted by `SOURCE_WEIGHTS`."""
    docs = read_table(spark, snapshot, "documents")
    sampled_counts = mixing.plan_mixture(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).taken()
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    docs = read_table(spark, snapshot, "documents")
    return hyperminhash.near_duplicate_classes(docs, shingle_words=3, threshold=0.85)


def bpe_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return token_report(
        read_table(spark, snapshot, "documents"), load_vocabulary()
    ).drop("token_ids")


def token_report(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `token_ids` for each row.

    Rows are encoded independently and without truncation. Null texts have no tokens, and other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        "doc_id", bpe.round_trip(col("text"), vocabulary).alias("trip")
    ).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2("trip.packed", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        col("trip.ids").alias("token_ids"),
    )


def quality_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from the labels."""
    docs = read_table(spark, snapshot, "documents")
    rules = quality_rules.learn_quality_rules(
        docs, read_labels(spark, snapshot, "quality")
    )
    return quality_rules.evaluate_quality(docs, rules)


def passage_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, and return per-document word counts, digests and removed spans."""
    deduped = sparse_suffixes.remove_repeated_passages(
        read_table(spark, snapshot, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _kept_digest(), "removed_spans"
    )


def _kept_digest() -> Column:
    return sha2(concat_ws(" ", split_words(text_or_empty())), 256).alias("kept_sha256")
