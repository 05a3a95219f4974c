"""Near-duplicate removal with HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space", 2017).

Each shingle is hashed once. The leading bits select one of 256 registers, and each register stores its minimum hash in
16 bits: six for the leading-zero count and ten for the mantissa. LSH banding uses the register values directly.
Different hashes can compress to the same register value, so the expected collision count is subtracted when
estimating a pair's similarity. The remaining candidate pairs are verified on their full shingle sets (see `banding`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from troylake.llm.banding import (
    SearchConfig,
    deduplicate_by_cluster,
    cluster_by_similarity,
)
from troylake.llm.batches import run_starts
from troylake.llm.words import ShingleSets, combine

_DOUBLE_BITS = 53
_MISS_RATE = 1e-5


class HyperMinHash:
    """Builds and compares sketches of `2 ** index_bits` registers. Zero marks an empty register."""

    dtype = "<u2"

    def __init__(self, index_bits: int = 8, mantissa_bits: int = 10) -> None:
        if not 1 <= index_bits <= 64 - _DOUBLE_BITS or not 0 <= mantissa_bits <= 10:
            raise ValueError(
                "a sketch has 1 to 11 index bits and up to 10 mantissa bits"
            )
        self.index_bits = index_bits
        self.mantissa_bits = mantissa_bits
        self.size = 1 << index_bits

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """Compute one row of registers per shingle set."""
        register_idx = sets.hashes >> np.uint64(64 - self.index_bits)
        min_idx = run_starts(sets.owner, register_idx)
        remaining_bits = (
            sets.hashes[min_idx]
            << np.uint64(self.index_bits)
            >> np.uint64(64 - _DOUBLE_BITS)
        )
        fraction, exponent = np.frexp(np.maximum(remaining_bits, 1).astype(np.float64))
        leading_zeros = _DOUBLE_BITS - exponent
        mantissa = ((2 * fraction - 1) * (1 << self.mantissa_bits)).astype(np.int32)
        registers = np.zeros((len(sets.sizes), self.size), self.dtype)
        registers[sets.owner[min_idx], register_idx[min_idx]] = (
            leading_zeros + 1
        ) << self.mantissa_bits | mantissa
        return registers

    def samples(self, sketches: np.ndarray) -> np.ndarray:
        """Densify sketches by filling each empty register from the first non-empty one in its probe sequence.

        Each register has its own fixed pseudorandom probe sequence. Without densification, short texts would collide
        in LSH bands just because the same registers are empty in both.
        """
        seeds = np.arange(self.size**2, dtype=np.uint64).reshape(self.size, self.size)
        densified = sketches.copy()
        rows, empty_cols = np.nonzero(sketches == 0)
        for probe_cols in np.argsort(combine(combine(seeds, seeds), seeds), axis=0):
            densified[rows, empty_cols] = fill_values = sketches[
                rows, probe_cols[empty_cols]
            ]
            rows = rows[fill_values == 0]
            empty_cols = empty_cols[fill_values == 0]
        return densified

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        """Estimate Jaccard similarity as the fraction of non-empty registers that match, corrected for collisions."""
        non_empty = (left | right) != 0
        matches = np.count_nonzero(
            (left == right) & non_empty, axis=1
        ) - self.expected_collisions(left_sizes, right_sizes)
        return matches / np.maximum(np.count_nonzero(non_empty, axis=1), 1)

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of matching registers for disjoint sets of the given sizes.

        A register's minimum is exponentially distributed. Two minima collide if they fall into the same mantissa
        quantisation interval, and the interval width halves with each additional leading zero.
        """
        left_rate = left_sizes / self.size
        right_rate = right_sizes / self.size
        rate = np.maximum(left_rate + right_rate, 1 / self.size)
        bounds = 0.5 ** np.arange(np.log2(rate.max(initial=1)) + 8)
        interval_probs = np.diff(np.exp(-rate[:, None] * bounds), axis=1)
        return (
            self.size
            * left_rate
            * right_rate
            / rate
            * (interval_probs @ bounds[1:])
            / (1 << self.mantissa_bits)
        )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two texts match if their shingle sets, after ASCII lowercasing, have a Jaccard similarity of at least `threshold`.
    `component_id` is the minimum id in the connected component, and `kept` is true for rows with that id.
    A text shorter than `shingle_words` forms a single shingle; null or empty texts never match. Null ids sort last.
    Duplicate rows get the same result, other input columns are ignored, and empty input returns an empty DataFrame.
    """
    clusters = cluster_by_similarity(
        docs,
        SearchConfig(HyperMinHash(), shingle_words, threshold, _MISS_RATE, tile_sets),
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 256,
) -> DataFrame:
    """Return the row with the minimum id from each cluster of `near_duplicate_classes`, unchanged.

    Ties are broken by row content, so exactly one row per cluster remains even if the input has duplicate rows.
    """
    config = SearchConfig(
        HyperMinHash(), shingle_words, threshold, _MISS_RATE, tile_sets
    )
    return deduplicate_by_cluster(docs, cluster_by_similarity(docs, config))
