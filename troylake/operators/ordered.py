"""Exact window operations on series that are too large for a single task.

`Window.partitionBy("currency")` sends all rows of a currency to one task, and fixed time buckets are similarly
skewed when quotes arrive in bursts. This module range-partitions each series into blocks at split points sampled
from the data, so blocks have similar row counts regardless of data density. Windows are evaluated within blocks,
and only a few rows per block are exchanged between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    desc_nulls_first,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from troylake.operators.relational import (
    evaluate_once,
    join_null_safe,
    share_aggregation,
)

BLOCK_ROWS_SETTING = "spark.troylake.blockRows"

# Split points are broadcast, so their number is capped. Beyond the cap, blocks grow; no rows are dropped.
MAX_SPLIT_POINTS = 2**20 - 1
_SPLIT_POINTS_PER_PARTITION = 64
_BLOCK_ROWS_PER_PARTITION = 256


def _block_sizing(spark: SparkSession) -> tuple[int, int]:
    """Return mean rows per block and max split points, based on shuffle partitions as a proxy for data size."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = int(
        spark.conf.get(
            BLOCK_ROWS_SETTING, str(num_partitions * _BLOCK_ROWS_PER_PARTITION)
        )
    )
    return rows_per_block, min(
        num_partitions * _SPLIT_POINTS_PER_PARTITION - 1, MAX_SPLIT_POINTS
    )


def _apply_window(
    aggregates: dict[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {name: expr.over(window) for name, expr in aggregates.items()}


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`. The `order` columns must be non-null and unique per key."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    def within_block(self) -> WindowSpec:
        """Return an ordered window over the rows of each block."""
        return Window.partitionBy(*self.keys, "block").orderBy(*self.order)

    def earlier_blocks(self) -> WindowSpec:
        """Return a window over all preceding blocks, for a DataFrame with one row per block."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def later_blocks(self) -> WindowSpec:
        """Return a window over all following blocks, for a DataFrame with one row per block."""
        return (
            Window.partitionBy(*self.keys)
            .orderBy(desc("block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def in_blocks(self, df: DataFrame, cut_only: bool = False) -> DataFrame:
        """Add `block`, an index increasing in series order, and `before_block`, the previous block's last sort key.

        Split points are sampled by hashing entire rows, so they reuse the same shuffle as the data and a retried
        task produces the same blocks. All columns must be deterministic, which rules out sums of doubles.
        With `cut_only`, series that consist of a single block are excluded.
        """
        rows_per_block, max_split_points = _block_sizing(df.sparkSession)
        sort_key = struct(*self.order)
        split_points_df = (
            evaluate_once(df, _draw=xxhash64(*df.columns))
            .filter(col("_draw") % rows_per_block == 0)
            .orderBy("_draw", *self.keys, *self.order)
            .limit(max_split_points)
            .groupBy(*self.keys)
            .agg(sort_array(collect_set(sort_key)).alias("_cuts"))
        )
        blocks_df = join_null_safe(
            df, broadcast(split_points_df), self.keys, "inner" if cut_only else "left"
        )
        blocks_df = blocks_df.withColumns({"_position": sort_key, "_below": lit(0)})
        # Binary search for the number of split points below the row, unrolled so that it stays in generated code.
        for step in (
            1 << bit for bit in reversed(range(max_split_points.bit_length()))
        ):
            probe = f"get(_cuts, _below + {step - 1}) < _position"
            blocks_df = blocks_df.withColumn(
                "_below", F.expr(f"_below + if({probe}, {step}, 0)")
            )
        blocks_df = evaluate_once(
            blocks_df, block=col("_below"), before_block=get("_cuts", col("_below") - 1)
        )
        return blocks_df.drop("_cuts", "_position", "_below")

    def with_previous(self, df: DataFrame) -> DataFrame:
        """Add `previous`, a struct of the previous row's `order` columns; null for the first row of a series."""
        previous = coalesce(
            lag(struct(*self.order)).over(self.within_block()), "before_block"
        )
        return (
            self.in_blocks(df)
            .withColumn("previous", previous)
            .drop("block", "before_block")
        )

    def running(
        self,
        df: DataFrame,
        forward: dict[str, Column],
        backward: dict[str, Column] | None = None,
        *,
        derived: dict[str, Column] | None = None,
        ties: tuple[str, ...] = (),
        backward_only: Column | None = None,
    ) -> DataFrame:
        """Replace columns with their running aggregates, up to and including the current row.

        `forward` aggregates run from the start of the series and `backward` aggregates from the end. Each must
        reference only the columns replaced in its direction and be able to merge its own partial results, like
        `sum`, `min`, `max` and `max_by`. Partial aggregates from other blocks are added to a block as a carry row.

        Replaced columns that can be computed from the rest of the row can be passed in `derived` instead of `df`,
        which keeps them out of the shuffle and sort. If `ties` is set to a prefix of `order`, forward aggregates also
        include later rows with equal values in those columns. Rows matching `backward_only` must not contribute to
        the forward aggregates; they are excluded from the forward sort and from the result.
        """
        backward, derived = backward or {}, derived or {}
        block_keys = (*self.keys, "block")
        is_carry_row = isnotnull("_carried")

        def accumulate(
            blocks_df: DataFrame,
            aggregates: dict[str, Column],
            order: list[Column],
            with_ties: bool,
        ) -> DataFrame:
            window = Window.partitionBy(*block_keys).orderBy(*order)
            frame = window.rangeBetween if with_ties else window.rowsBetween
            input_cols = {
                name: when(is_carry_row, col("_carried")[name]).otherwise(
                    derived.get(name, col(name))
                )
                for name in aggregates
            }
            running_aggs = _apply_window(
                aggregates, frame(Window.unboundedPreceding, Window.currentRow)
            )
            return (
                blocks_df.sortWithinPartitions(*block_keys, *order)
                .withColumns(input_cols)
                .withColumns(running_aggs)
            )

        carry_df = self._extra_rows(
            self.in_blocks(df, cut_only=True).withColumns(derived),
            forward,
            backward,
            ties,
        )
        blocks_df = (
            self.in_blocks(df)
            .drop("before_block")
            .unionByName(carry_df, allowMissingColumns=True)
        )
        # Repartition explicitly; otherwise the windows would shuffle and sort after the derived columns are added.
        blocks_df = blocks_df.repartition(*block_keys)
        if backward:
            blocks_df = accumulate(
                blocks_df,
                backward,
                [desc_nulls_first(name) for name in self.order],
                with_ties=False,
            )
        if backward_only is not None:
            blocks_df = blocks_df.filter(is_carry_row | ~backward_only)
        blocks_df = accumulate(
            blocks_df,
            forward,
            [asc_nulls_first(name) for name in ties or self.order],
            with_ties=bool(ties),
        )
        return blocks_df.filter(~is_carry_row).drop("block", "_carried")

    def _extra_rows(
        self,
        blocks_df: DataFrame,
        forward: dict[str, Column],
        backward: dict[str, Column],
        ties: tuple[str, ...],
    ) -> DataFrame:
        """Build each block's carry rows, which hold partial aggregates from the other blocks in `_carried`.

        One row aggregates the preceding and following blocks; its sort key is null, so it sorts first either way.
        If tied rows span the end of the block, a second row with that tie key aggregates the remaining tied rows.
        """
        aggregates = forward | backward
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        if ties:
            tie_key = struct(*ties)
            boundary_key = struct(*(f"before_block.{name}" for name in ties))
            blocks_df = share_aggregation(
                blocks_df.groupBy(
                    *self.keys,
                    "block",
                    when(tie_key == boundary_key, tie_key).alias("_tie"),
                ).agg(*agg_exprs)
            )
        carry_df = (
            blocks_df.groupBy(*self.keys, "block")
            .agg(*agg_exprs)
            .withColumns(
                _apply_window(forward, self.earlier_blocks())
                | _apply_window(backward, self.later_blocks())
            )
        )
        if ties:
            tie_carry_df = (
                blocks_df.filter(isnotnull("_tie"))
                .withColumns(
                    _apply_window(
                        forward,
                        Window.partitionBy(*self.keys, "_tie").orderBy(desc("block")),
                    )
                )
                .select(
                    *self.keys, (col("block") - 1).alias("block"), "_tie.*", *forward
                )
            )
            carry_df = carry_df.unionByName(tie_carry_df, allowMissingColumns=True)
        return carry_df.select(
            *self.keys, "block", *ties, struct(*aggregates).alias("_carried")
        )

    def with_nearby(
        self,
        df: DataFrame,
        output_col: str,
        max_offset: int,
        window_fn: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Add `output_col` as `window_fn(window)`, which may read at most `max_offset` preceding or following rows.

        Rows within `max_offset` of a block boundary may depend on other blocks. They are recomputed using only the
        first and last `2 * max_offset` rows of every block, which cover their entire window frames.
        """
        window = self.within_block()

        def is_near_boundary(offset: int) -> Column:
            order_col = self.order[0]
            return (
                lag(order_col, offset).over(window).isNull()
                | lead(order_col, offset).over(window).isNull()
            )

        blocks_df = self.in_blocks(df).drop("before_block")
        interior_df = blocks_df.withColumns(
            {output_col: window_fn(window), "_at_edge": is_near_boundary(max_offset)}
        ).filter(~col("_at_edge"))
        boundary_df = (
            blocks_df.withColumns(
                {
                    "_at_edge": is_near_boundary(max_offset),
                    "_visible": is_near_boundary(2 * max_offset),
                }
            )
            .filter("_visible")
            .withColumn(
                output_col,
                window_fn(Window.partitionBy(*self.keys).orderBy(*self.order)),
            )
            .filter("_at_edge")
        )
        return interior_df.select(*df.columns, output_col).unionByName(
            boundary_df.select(*df.columns, output_col)
        )
