"""The words and shingles of a batch of texts as flat arrays, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from troylake.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

# The multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """The words of several texts, one text after the other. A *position* is an index into that sequence.

    `codes` gives each position's entry in `vocabulary` and `owner` its text; `counts` and `offsets` are per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten()
        owner = pc.list_parent_indices(split)
        present = pc.not_equal(words, "")
        if present.false_count:
            words = words.filter(present)
            owner = owner.filter(present)
        encoded = words.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owner: np.ndarray = owner.to_numpy()
        self.offsets: np.ndarray = np.searchsorted(
            self.owner, np.arange(len(texts) + 1)
        )
        self.counts: np.ndarray = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of the word at each position, the same in every batch."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which the same text has at least `width` words."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def before(self, positions: np.ndarray) -> np.ndarray:
        """The number of words of the same text before each position."""
        return positions - self.offsets[self.owner[positions]]

    def remaining(self, positions: np.ndarray) -> np.ndarray:
        """The number of words from each position to the end of its text."""
        return self.offsets[self.owner[positions] + 1] - positions

    def join(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Stretches of words as texts, with one space between words."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(to_list_array(words, lengths), " ")


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each ordered pair of unsigned integers."""
    mixed = left * _SPREAD
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _SCRAMBLE
    return mixed


def reduce_sliding_windows(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Merge every `width` consecutive values, by doubling. The two halves of the last step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of several texts as 64-bit hashes, in ascending order within each text."""

    hashes: np.ndarray
    owner: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Shingles are `width` consecutive words with A-Z in lower case; a shorter text is a single shingle."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts = counts_to_offsets(words.counts + width - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = reduce_sliding_windows(padded, width)[
            concat_ranges(starts[:-1], counts)
        ]
        for of_one_text in np.split(hashes, np.cumsum(counts)):
            of_one_text.sort()
        owner = np.repeat(np.arange(len(texts)), counts)
        distinct = run_starts(owner, hashes)
        return cls(
            hashes[distinct],
            owner[distinct],
            np.searchsorted(owner[distinct], np.arange(len(texts) + 1)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]
