"""Document fingerprinting with MinHash (Broder, 1997).

A fingerprint stores the minimum hash of a text's shingles under each of 128 hash functions. The functions come from
the strongly universal multiply-add-shift family (Dietzfelbinger, 1996) and are fixed, so fingerprints can be persisted
and compared across runs. The probability that two fingerprints match at a position is the texts' Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, length, lit, sequence

from troylake.llm.banding import SearchConfig, cluster_by_similarity
from troylake.llm.batches import to_list_array, pack_rows, run_starts, iter_text_slices
from troylake.llm.words import ShingleSets

_VALUE_BYTES = 4
_SHINGLE_BATCH_SIZE = 1 << 15
_MISS_RATE = 1e-4


class MinHash:
    """Builds and compares signatures of `size` 32-bit minima. An empty set has the maximum value at every position."""

    dtype = f"<u{_VALUE_BYTES}"

    def __init__(self, size: int = 128) -> None:
        self.size = size
        self.coefficients = np.frombuffer(
            hashlib.shake_128(b"minhash").digest(16 * size), "<u8"
        ).reshape(size, 2)

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """Compute one signature per shingle set."""
        minima = np.full(
            (len(sets.sizes), self.size), np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(sets.hashes), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            keys, offsets = sets.hashes[batch] >> np.uint64(32), run_starts(
                sets.owner[batch]
            )
            batch_minima = np.column_stack(
                [
                    np.minimum.reduceat(a * keys + b, offsets)
                    for a, b in self.coefficients
                ]
            )
            set_idx = sets.owner[batch][offsets]
            minima[set_idx] = np.minimum(minima[set_idx], batch_minima)
        return (minima >> np.uint64(32)).astype(self.dtype)

    def samples(self, sketches: np.ndarray) -> np.ndarray:
        """Return the signatures unchanged for LSH banding."""
        return sketches

    def estimate(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        """Estimate Jaccard similarity as the fraction of matching minima. No set-size correction is needed."""
        return np.count_nonzero(left == right, axis=1) / self.size


def fingerprint(
    text: Column, shingle_words: int = 5, permutations: int = 128
) -> Column:
    """Return the MinHash signature of the full text as `4 * permutations` bytes.

    The signature depends only on the set of word shingles after ASCII lowercasing. A text shorter than `shingle_words`
    forms a single shingle. Null, empty and whitespace-only texts all have the same fingerprint.
    """
    return fingerprints([text], shingle_words, permutations)[0]


def fingerprints(
    text_cols: Sequence[Column], shingle_words: int = 5, permutations: int = 128
) -> Column:
    """Return an array with one `fingerprint` per text column. Duplicate texts within a batch are hashed once."""
    minhash = MinHash(permutations)

    @arrow_udf("array<binary>")
    def compute_signatures(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        shingle_batches = (
            ShingleSets.of(batch, shingle_words)
            for batch in iter_text_slices(encoded.dictionary)
        )
        signatures = pa.concat_arrays(
            [pack_rows(minhash.sketch(batch)) for batch in shingle_batches]
        )
        indices_by_row = encoded.indices.to_numpy().reshape(len(columns), -1).T
        return to_list_array(
            signatures.take(indices_by_row.ravel()),
            np.full(len(indices_by_row), len(columns)),
        )

    return compute_signatures(*(coalesce(text, lit("")) for text in text_cols))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprint columns. Returns null if either is null."""
    starts = sequence(lit(1), length(left), lit(_VALUE_BYTES))
    width = lit(_VALUE_BYTES)
    n_matches = F.size(
        F.filter(
            starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
        )
    )
    return n_matches * width / length(left)


def matching_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    permutations: int = 128,
    tile_sets: int = 256,
) -> DataFrame:
    """Cluster documents by joining on the LSH bands of their fingerprints and verifying Jaccard similarity.

    Returns the columns of `banding.cluster_by_similarity` for each row; other input columns are ignored. Null or empty
    texts never match, null ids sort last, duplicate rows get the same result, and empty input returns no rows.
    """
    return cluster_by_similarity(
        docs,
        SearchConfig(
            MinHash(permutations), shingle_words, threshold, _MISS_RATE, tile_sets
        ),
    )
