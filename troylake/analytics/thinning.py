"""Downsample ticks with a deadband filter, retaining those that moved far enough from the last retained tick.

Whether a tick is retained depends on the last retained price (the anchor), and therefore on the currency's entire
history. The exact result is still computed in parallel, over fixed-size chunks of ticks:

1. For any initial anchor, a chunk's first retained tick is a running high or low of the chunk, set before its price
   range exceeds the band. Precompute the chunk's final state for each such candidate entry point.
2. In a burst of ticks with one timestamp, every tick is an entry point. A first pass per currency therefore reads
   only the bounds of a limited number of entry groups per chunk, and tracks the possible ranges of the anchor.
3. A second pass reads the groups that were not pruned and computes the initial anchor of each chunk.
4. Replay each chunk's ticks from its initial anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, row_number, timestamp_micros, unix_micros

from troylake.functions.prices import TOLERANCE
from troylake.operators.relational import join_null_safe, share_aggregation
from troylake.operators.series import TICK_SERIES

_CHUNK_KEYS = ["currency", "block", "part"]
_GROUP_COLUMNS = ("lows", "highs", "least_anchors", "most_anchors")
_ENTRY_COLUMNS = ("entries", "anchors", "kept", "skipped")
_MAX_ENTRY_GROUPS = 128

_KEY_SCHEMA = "currency string, block int, part long"
_SUMMARIES_SCHEMA = (
    f"{_KEY_SCHEMA}, size long, entries array<double>, anchors array<double>, kept array<long>, skipped array<long>, "
    f"group_size int, {', '.join(f'{name} array<double>' for name in _GROUP_COLUMNS)}"
)
_STATES_SCHEMA = f"{_KEY_SCHEMA}, anchor double, kept long, skipped long"
_MOVES_SCHEMA = "currency string, move_no long, event_ts long, price double, previous_price double, skipped_ticks long"


def significant_price_moves(
    ticks_df: DataFrame, threshold: float = 0.01, piece_rows: int = 1 << 16
) -> DataFrame:
    """Return each currency's first tick and every tick at least `threshold` above or below the last retained one.

    `piece_rows` limits the number of ticks per pandas DataFrame and does not affect the result.
    """
    band = ThresholdBand(1 - threshold, 1 + threshold)
    chunks = _group_into_chunks(ticks_df, piece_rows)
    states = _scan_by_currency(
        _prune_unreachable_entries(chunks, band),
        partial(_compute_initial_states, band),
        _STATES_SCHEMA,
    ).groupBy(*_CHUNK_KEYS)
    moves_df = chunks.cogroup(states).applyInPandas(
        lambda chunk_pdf, state_pdf: _replay_chunk(chunk_pdf, state_pdf, band),
        _MOVES_SCHEMA,
    )
    return moves_df.withColumn("event_ts", timestamp_micros("event_ts"))


def _group_into_chunks(ticks_df: DataFrame, piece_rows: int) -> GroupedData:
    chunk_index = floor(
        (row_number().over(TICK_SERIES.within_block()) - 1) / piece_rows
    )
    chunked_df = TICK_SERIES.in_blocks(ticks_df).withColumn("part", chunk_index)
    return chunked_df.select(
        *_CHUNK_KEYS, unix_micros("event_ts").alias("event_ts"), "price"
    ).groupBy(*_CHUNK_KEYS)


def _scan_by_currency(
    chunks_df: DataFrame, scan_fn: Callable, schema: str
) -> DataFrame:
    return (
        chunks_df.repartition("currency")
        .sortWithinPartitions(*_CHUNK_KEYS)
        .mapInPandas(scan_fn, schema)
    )


def _prune_unreachable_entries(chunks: GroupedData, band: ThresholdBand) -> DataFrame:
    """Summarize each chunk and prune the entry groups that no possible anchor can reach."""
    summaries_df = share_aggregation(
        chunks.applyInPandas(
            lambda chunk_pdf: _summarize_chunk(chunk_pdf, band), _SUMMARIES_SCHEMA
        ).repartition(*_CHUNK_KEYS)
    )
    bounds_df = summaries_df.select(*_CHUNK_KEYS, *_GROUP_COLUMNS)
    candidates_df = _scan_by_currency(
        bounds_df,
        partial(_find_candidate_groups, band),
        f"{_KEY_SCHEMA}, reachable array<boolean>",
    )

    def is_reachable(_: Column, entry_index: Column) -> Column:
        return col("reachable")[floor(entry_index / col("group_size")).cast("int")]

    pruned_arrays = (
        F.filter(name, is_reachable).alias(name) for name in _ENTRY_COLUMNS
    )
    return join_null_safe(summaries_df, candidates_df, _CHUNK_KEYS, "left").select(
        *_CHUNK_KEYS, "size", *pruned_arrays
    )


@dataclass(frozen=True)
class ThresholdBand:
    """Open interval of price-to-anchor ratios within which a tick is skipped."""

    low: float
    high: float

    def holds(
        self, min_price: np.ndarray, max_price: np.ndarray, anchor: np.ndarray | float
    ) -> np.ndarray:
        """Check whether the range `min_price` to `max_price` is inside the band. Always false for a NaN anchor."""
        return (min_price / anchor > self.low) & (max_price / anchor < self.high)

    def first_outside(self, prices: np.ndarray, anchor: float) -> int:
        """Return the index of the first price outside the band, or `len(prices)` if there is none."""
        return int(np.argmin(np.append(self.holds(prices, prices, anchor), False)))

    def next_outside(self, prices: np.ndarray) -> np.ndarray:
        """Return the index of the next price outside the band (or `len(prices)`), using each price as the anchor.

        Uses a vectorized exponential search that skips aligned segments of 1, 2, 4, ... prices, then shorter ones.
        """
        levels = len(prices).bit_length()
        padded = np.pad(prices, (0, 2**levels - len(prices)), constant_values=np.inf)
        segment_tree = [(padded, padded)]
        while len(segment_tree) < levels:
            lows, highs = segment_tree[-1]
            segment_tree.append(
                (np.minimum(lows[::2], lows[1::2]), np.maximum(highs[::2], highs[1::2]))
            )

        next_indices = np.arange(1, len(prices) + 1)
        up_sweep = [(level, 2 ** (level + 1) - 1, 2**level) for level in range(levels)]
        down_sweep = [(level, 2**level - 1, 0) for level in reversed(range(levels))]
        for level, mask, alignment in up_sweep + down_sweep:
            lows, highs = segment_tree[level]
            segment = next_indices >> level
            next_indices += (
                (next_indices & mask == alignment)
                & self.holds(lows[segment], highs[segment], prices)
            ) * 2**level
        return next_indices


def _sort_chunk(chunk_pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    timestamps = chunk_pdf["event_ts"].to_numpy()
    prices = chunk_pdf["price"].to_numpy()
    order = np.lexsort((prices, timestamps))
    return timestamps[order], prices[order]


def _summarize_chunk(chunk_pdf: pd.DataFrame, band: ThresholdBand) -> pd.DataFrame:
    """Compute each entry point's price, final anchor, retained tick count and trailing skipped tick count."""
    _, prices = _sort_chunk(chunk_pdf)
    lows = np.minimum.accumulate(prices)[:-1]
    highs = np.maximum.accumulate(prices)[:-1]
    fits_band = highs / lows < band.high / band.low * (1 + TOLERANCE)
    entries = np.flatnonzero(
        np.append(True, fits_band & ((prices[1:] < lows) | (prices[1:] > highs)))
    )

    next_indices = band.next_outside(prices)
    has_next = next_indices < len(prices)
    last_indices = np.where(has_next, next_indices, np.arange(len(prices)))
    hops = has_next.astype(np.int64)
    while has_next[last_indices[entries]].any():
        last_indices, hops = last_indices[last_indices], hops + hops[last_indices]

    group_size = -(-len(entries) // _MAX_ENTRY_GROUPS)
    group_starts = np.arange(0, len(entries), group_size)
    summary = {
        **{name: chunk_pdf[name].iloc[0] for name in _CHUNK_KEYS},
        "size": len(prices),
        "entries": prices[entries],
        "anchors": prices[last_indices[entries]],
        "kept": hops[entries] + 1,
        "skipped": len(prices) - 1 - last_indices[entries],
        "group_size": group_size,
        "lows": np.minimum.accumulate(
            np.minimum.reduceat(prices[entries], group_starts)
        ),
        "highs": np.maximum.accumulate(
            np.maximum.reduceat(prices[entries], group_starts)
        ),
        "least_anchors": np.minimum.reduceat(
            prices[last_indices[entries]], group_starts
        ),
        "most_anchors": np.maximum.reduceat(
            prices[last_indices[entries]], group_starts
        ),
    }
    return pd.DataFrame([summary])


def _find_candidate_groups(
    band: ThresholdBand, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Flag the groups that may contain each chunk's entry point, including those within rounding tolerance."""
    lower_factor = 1 - TOLERANCE
    upper_factor = 1 + TOLERANCE
    for bounds_pdf in batches:
        reachable = []
        for chunk in bounds_pdf.itertuples():
            if chunk.block == chunk.part == 0:
                min_anchors = max_anchors = np.array([np.inf])
            # An anchor between these bounds is unchanged after the group.
            lower_bounds = chunk.highs / band.high
            upper_bounds = chunk.lows / band.low
            min_anchors = np.maximum(
                min_anchors[:, None], np.append(0, lower_bounds * lower_factor)
            )
            max_anchors = np.minimum(
                max_anchors[:, None], np.append(np.inf, upper_bounds * upper_factor)
            )
            is_nonempty = min_anchors <= max_anchors
            may_exit_band = is_nonempty[:, :-1] & (
                (min_anchors[:, :-1] <= lower_bounds * upper_factor)
                | (max_anchors[:, :-1] >= upper_bounds * lower_factor)
            )
            reachable.append(may_exit_band.any(axis=0))
            min_anchors, max_anchors = _coalesce_ranges(
                np.append(
                    min_anchors[is_nonempty[:, -1], -1],
                    chunk.least_anchors[reachable[-1]],
                ),
                np.append(
                    max_anchors[is_nonempty[:, -1], -1],
                    chunk.most_anchors[reachable[-1]],
                ),
            )
        yield bounds_pdf[_CHUNK_KEYS].assign(reachable=reachable)


def _coalesce_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges into a bounded number of covering ranges, preserving only the widest gaps."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] - ends[:-1]
    split_indices = np.sort(
        np.argsort(-gaps)[: min(_MAX_ENTRY_GROUPS, np.count_nonzero(gaps > 0))]
    )
    return np.append(starts[0], starts[split_indices + 1]), np.append(
        ends[split_indices], ends[-1]
    )


def _compute_initial_states(
    band: ThresholdBand, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Compute each chunk's initial state: the anchor, ticks retained so far, and ticks skipped since the anchor."""
    for summaries_pdf in batches:
        states = []
        for summary in summaries_pdf.itertuples():
            if summary.block == summary.part == 0:
                anchor = np.nan
                retained_count = 0
                skipped_count = 0
            states.append(
                (
                    summary.currency,
                    summary.block,
                    summary.part,
                    anchor,
                    retained_count,
                    skipped_count,
                )
            )
            entry_index = band.first_outside(summary.entries, anchor)
            if entry_index < len(summary.entries):
                anchor = summary.anchors[entry_index]
                retained_count = retained_count + summary.kept[entry_index]
                skipped_count = summary.skipped[entry_index]
            else:
                skipped_count += summary.size
        yield pd.DataFrame(states, columns=[*_CHUNK_KEYS, "anchor", "kept", "skipped"])


def _replay_chunk(
    chunk_pdf: pd.DataFrame, state_pdf: pd.DataFrame, band: ThresholdBand
) -> pd.DataFrame:
    (state,) = state_pdf.itertuples()
    timestamps, prices = _sort_chunk(chunk_pdf)
    next_indices = band.next_outside(prices)
    visited_indices = [band.first_outside(prices, state.anchor)]
    while visited_indices[-1] < len(prices):
        visited_indices.append(next_indices[visited_indices[-1]])
    retained_indices = np.array(visited_indices[:-1], dtype=np.int64)
    return pd.DataFrame(
        {
            "currency": state.currency,
            "move_no": state.kept + 1 + np.arange(len(retained_indices)),
            "event_ts": timestamps[retained_indices],
            "price": prices[retained_indices],
            "previous_price": np.append(state.anchor, prices[retained_indices])[:-1],
            "skipped_ticks": np.diff(retained_indices, prepend=-1 - state.skipped) - 1,
        }
    )
