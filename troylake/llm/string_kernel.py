"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text Classification using String Kernels", 2002).

Two words are similar if they share short character subsequences, which need not be contiguous. Each skipped
character lowers the weight of a subsequence, and words are padded with a boundary character at both ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np

from troylake.llm.batches import (
    counts_to_offsets,
    split_by_size,
    concat_ranges,
    run_starts,
)
from troylake.llm.words import combine

# Number of hash bits in a subsequence's feature id.
_FEATURE_BITS = 20
_GAP_BITS = 4
_CHARACTERS_PER_BATCH = 4096


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of `length` characters with at most `max_gaps` gaps, each scaling the weight by `decay`.

    The kernel is normalised and raised to `degree`, so it is 1 for identical words and near 0 for incidental overlap.
    """

    length: int = 4
    decay: float = 0.9
    max_gaps: int = 2
    degree: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.decay <= 1
            or not 0 <= self.max_gaps < 1 << _GAP_BITS
            or self.degree < 1
            or self.length < 2
        ):
            raise ValueError(f"not a subsequence kernel: {self}")

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode `words` as sparse unit vectors in COO format: (word ids, subsequence feature ids, weights)."""
        characters = np.frombuffer(
            f" {'  '.join(words)} ".encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        char_to_word = np.repeat(
            np.arange(len(words)), [len(word) + 2 for word in words]
        )
        entries = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_to_word[: -offsets[-1]] == char_to_word[offsets[-1] :]
            )
            hashes = reduce(
                combine,
                (characters[starts + offset] for offset in offsets),
                characters[starts],
            )
            feature_ids = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            entries.append(
                (char_to_word[starts] << _FEATURE_BITS | feature_ids) << _GAP_BITS
                | offsets[-1] - len(offsets)
            )
        entries = np.sort(np.concatenate(entries))
        group_starts = run_starts(entries >> _GAP_BITS)
        gap_weights = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.add.reduceat(
            gap_weights[entries & (1 << _GAP_BITS) - 1], group_starts
        )
        flat_idx = entries[group_starts] >> _GAP_BITS
        word_ids = flat_idx >> _FEATURE_BITS
        return (
            word_ids,
            flat_idx & (1 << _FEATURE_BITS) - 1,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Inverted index from subsequences to a few hundred landmark words, for fast kernel evaluation."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]) -> None:
        self.kernel, self.count = kernel, len(words)
        landmark_ids, feature_ids, weights = kernel.features(words)
        order = np.argsort(feature_ids)
        self.landmark = landmark_ids[order]
        self.weights = weights[order]
        self.offsets = counts_to_offsets(
            np.bincount(feature_ids, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)

    def compare(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks in batches of rows."""
        for batch in split_by_size(
            np.fromiter(map(len, words), np.int64, len(words)) + 2,
            _CHARACTERS_PER_BATCH,
        ):
            word_ids, feature_ids, weights = self.kernel.features(words[batch])
            starts = self.offsets[feature_ids]
            counts = self.offsets[feature_ids + 1] - starts
            postings = concat_ranges(starts, counts)
            n_rows = batch.stop - batch.start
            flat_idx = (
                np.repeat(word_ids * self.count, counts) + self.landmark[postings]
            )
            cosines = np.bincount(
                flat_idx,
                np.repeat(weights, counts) * self.weights[postings],
                n_rows * self.count,
            )
            values = cosines.astype(np.float64)
            for _ in range(self.kernel.degree - 1):
                values *= cosines
            yield values.reshape(n_rows, self.count)

    def weigh(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's kernel values with the landmark `coefficients`."""
        return np.concatenate(
            [np.empty(0), *(rows @ coefficients for rows in self.compare(words))]
        )
