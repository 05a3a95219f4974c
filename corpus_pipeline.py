"""Training corpus pipeline: quality filtering, near-duplicate and substring deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the snapshot directory. All stages but the last
preserve the input schema. See the operators' docstrings for how nulls and duplicate rows are handled;
empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from troylake.llm import hyperminhash, mixing, quality_rules, queries, relative_lz
from troylake.llm.corpus import unnest_columns, nest_columns
from troylake.session import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or by rules learned from the snapshot's quality labels."""
    rules = quality_rules.learn_quality_rules(
        docs, queries.read_labels(spark, sf_dir, "quality")
    )
    return quality_rules.keep_good_documents(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return hyperminhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of 20 or more words and update `n_chars`. Drop documents that lose all words."""
    nested_df = nest_columns(docs, col("doc_id"), col("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = relative_lz.remove_repeated_substrings(nested_df, min_words=20)
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return unnest_columns(
        retained_df, text=col("text"), n_chars=length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, targeting 1.5x the input word count."""
    return mixing.plan_mixture(
        docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    ).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to token ids, then decode and hash them so the round trip can be verified against the text."""
    return queries.token_report(docs, queries.load_vocabulary())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_substrings),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the snapshot's `documents` table, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace("corpus") as workspace:
        for _, stage in STAGES:
            docs = workspace.spool(stage(spark, docs, sf_dir))
            workspace.discard(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(docs)
