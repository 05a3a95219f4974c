"""Weighted mixing of data sources with a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count. The
mixture is a sequence of slots. Slot n is assigned to the source whose cumulative weight interval contains the n-th van
der Corput point, and a source's k-th slot holds its k-th block. Unlike random sampling, this keeps every source within
a few blocks of its target proportion over any contiguous range of slots.

Only built-in Spark expressions are used. No task processes an entire source; only the per-source summary table is
processed in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    conv,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    min_by,
    reverse,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from troylake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity_columns,
    unnest_columns,
    text_or_empty,
    split_words,
    nest_columns,
)
from troylake.operators.relational import join_null_safe
from troylake.session import Workspace, spool

_ROW_KEYS = (*IDENTITY_COLUMNS, "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of `budget` times the corpus word count, capped at `max_epochs` passes over each source.

    `seed` controls the document order. `bucket_rows` is the number of rows ranked per task and does not affect results.
    """

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.bucket_rows) < 1
        ):
            raise ValueError(
                f"the budget cannot be negative, and the counts must be positive: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a mixture.

    `documents` holds each document's word count (`size`), its number of identical rows (`copies`), and its source's
    `source_size` and `target`. Each `schedule` row places a span at `position` within a zero-based `slot`: `length`
    words from offset `start` of a given document `copy` and `epoch`. Only a source's last block can be partial.
    """

    documents: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The output columns are `IDENTITY_COLUMNS`, `source`, `size`, `source_size`, `target` and the count, `taken`.
        """
        sampled_counts = self.schedule.groupBy(*_ROW_KEYS, "copy").agg(
            F.sum("length").alias("taken")
        )
        joined = join_null_safe(
            _explode_copies(self.documents),
            sampled_counts,
            [*_ROW_KEYS, "copy"],
            "left",
        )
        return joined.select(
            *_ROW_KEYS,
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` unchanged, repeated once for each time they are sampled.

        The document that crosses a source's target is included if at least half of it is sampled. Rows with the same
        id, text and source share a single representative row.
        """
        join_key = struct(*_ROW_KEYS).alias("key")
        n_repeats = F.round(col("taken") / col("size")).cast("int")
        samples = (
            self.taken()
            .filter("taken > 0")
            .select(join_key, explode(array_repeat(lit(True), n_repeats)))
        )
        docs_by_key = nest_columns(docs, *identity_columns(), col("source")).groupBy(
            join_key
        )
        docs_by_key = docs_by_key.agg(
            min_by("row", to_json(col("row").dropFields("text"))).alias("row")
        )
        return unnest_columns(docs_by_key.join(samples, "key"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, with sources sorted by code point and nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[source_idx % len(cycle)])
    )


def plan_mixture(
    docs: DataFrame, weights: DataFrame, config: MixtureConfig = MixtureConfig()
) -> Mixture:
    """Plan a weighted mixture. `docs` needs a `source` column, and `weights` needs `source` and `weight` columns.

    The budget is allocated by weight, and any source's shortfall is redistributed to the others, also by weight. Each
    source contributes its target rounded to whole words, and no document is sampled more than `max_epochs` times.

    Null is a valid source. Sources without a positive weight and null or empty texts contribute nothing. Duplicate rows
    count separately, null ids are allowed, other columns are ignored, and empty input produces an empty mixture.
    """
    sizes = docs.select(
        *identity_columns(),
        "source",
        size(split_words(text_or_empty())).cast("long").alias("size"),
    )
    with Workspace("mixing") as workspace:
        sizes = workspace.spool(
            sizes.groupBy(*_ROW_KEYS, "size").agg(count("*").alias("copies"))
        )
        sources = workspace.spool(_compute_source_targets(sizes, weights, config))
        documents = spool(join_null_safe(sizes, sources, ["source"]), "mix-documents")
        slot_spans = join_null_safe(
            _assign_slots(sources, config, workspace),
            _build_blocks(documents, config, workspace),
            ["source", "block"],
        )
        schedule = slot_spans.select(
            "slot", "position", *_ROW_KEYS, "copy", "epoch", "start", "length"
        )
        return Mixture(documents, spool(schedule, "mix-schedule"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's row count, `source_size`, `target` and `quota` (the target rounded to whole words)."""
    total_words = F.sum(col("size") * col("copies"))
    sources = sizes.groupBy("source").agg(
        total_words.alias("source_size"), F.sum("copies").alias("source_rows")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weight = col("weight")
    capacity = col("source_size") * float(config.max_epochs)

    # Water-filling: sort sources by when they reach capacity. For each one, assume all earlier sources are exhausted
    # and split the remaining budget by weight. The maximum level is the one iterative redistribution converges to.
    capacity_window = Window.orderBy((capacity / weight).asc_nulls_last(), "source")
    full_window = capacity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = (
        F.sum(capacity).over(capacity_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_budget = (
        config.budget * F.sum("source_size").over(full_window) - allocated
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy((capacity / weight).desc_nulls_first(), desc("source"))
    )
    return (
        join_null_safe(sources, weights, ["source"], "left")
        .withColumn("level", remaining_budget / remaining_weight)
        .withColumn(
            "target",
            least(
                capacity, coalesce(weight * F.max("level").over(full_window), lit(0.0))
            ),
        )
        .select(
            "source",
            "source_rows",
            "source_size",
            "target",
            F.round("target").cast("long").alias("quota"),
        )
    )


def _assign_slots(
    sources: DataFrame, config: MixtureConfig, workspace: Workspace
) -> DataFrame:
    """Assign each `slot` a `source` and a `block`, which is the slot's rank within that source.

    The first 2^b van der Corput points are the multiples of 2^-b in bit-reversed order. Cumulative weights are measured
    in blocks on that grid, so each source gets exactly one point per block. Out-of-range points are skipped.
    """
    n_blocks = expr(f"(quota + {config.block_words - 1}) div {config.block_words}")
    end = F.sum(n_blocks).over(Window.orderBy("source"))
    intervals = sources.filter("quota > 0").select(
        "source", (end - n_blocks).alias("low"), (end - 1).alias("high")
    )
    total_blocks = sources.agg(F.sum(n_blocks)).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    stride = max(config.bucket_rows, 1 << n_bits // 2)

    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(1 << n_bits).withColumn("point", point)
    cells = intervals.withColumn(
        "cell", explode(expr(f"sequence(low div {stride}, high div {stride})"))
    )
    points = points.withColumn("cell", expr(f"point div {stride}"))
    slots = points.join(cells, "cell").filter("point BETWEEN low AND high")
    slots = workspace.spool(
        slots.select(
            "id",
            "source",
            expr(f"id div {stride}").alias("bucket"),
            lit(0).alias("mix"),
        )
    )
    ranked = _with_offset(slots, "block", lit(1), "source", ["id"], workspace)
    return ranked.join(
        _with_offset(slots, "slot", lit(1), "mix", ["id"], workspace).select(
            "id", "slot"
        ),
        "id",
    )


def _build_blocks(
    documents: DataFrame, config: MixtureConfig, workspace: Workspace
) -> DataFrame:
    """Return the document spans in each `block` of each `source`, up to the source's quota."""
    last_epoch = expr("(quota - 1) div source_size")
    df = _explode_copies(documents.filter("size > 0 AND quota > 0"))
    df = df.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    df = df.withColumn(
        "draw",
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_key", "copy", "epoch"), 32),
    )
    n_buckets = ceil(
        col("source_rows") / greatest(lit(config.bucket_rows), sqrt("source_rows"))
    )
    df = df.withColumn(
        "bucket", col("epoch") * n_buckets + shiftright(col("draw") * n_buckets, 32)
    )
    with_offsets = _with_offset(
        df,
        "offset",
        col("size"),
        "source",
        ["draw", *IDENTITY_COLUMNS, "copy"],
        workspace,
    )

    width = config.block_words
    in_quota = with_offsets.filter("offset < quota").withColumn(
        "stop", least(col("offset") + col("size"), "quota")
    )
    spans = in_quota.withColumn(
        "block", explode(expr(f"sequence(offset div {width}, (stop - 1) div {width})"))
    )
    block_start = col("block") * width
    begin = greatest("offset", block_start)
    end = least("stop", block_start + width)
    span_cols = {
        "position": begin - block_start,
        "start": begin - col("offset"),
        "length": end - begin,
    }
    return spans.withColumns(span_cols).select(
        *_ROW_KEYS, "copy", "epoch", "block", *span_cols
    )


def _explode_copies(documents: DataFrame) -> DataFrame:
    return documents.withColumn("copy", explode(sequence(lit(1), "copies")))


def _with_offset(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    order_cols: list[str],
    workspace: Workspace,
) -> DataFrame:
    """Add the exclusive prefix sum of `value`, partitioned by `group_col` and ordered by `bucket` and `order_cols`."""
    bucket_totals = df.groupBy(group_col, "bucket").agg(F.sum(value).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("bucket")
    ) - col("total")
    bucket_offsets = workspace.spool(
        bucket_totals.select(group_col, "bucket", preceding_total.alias("base"))
    )
    window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_null_safe(df, bucket_offsets, [group_col, "bucket"])
    return joined.withColumn(
        output_col, col("base") + F.sum(value).over(window) - value
    ).drop("base")
