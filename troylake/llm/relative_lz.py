"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each document is factorized from left to right against all preceding text. That text is split into reference blocks
and indexed by anchor (see `passages`), so a document span is compared with exactly the reference blocks that can
share a long factor with it. Hashes only generate candidates; factors are verified word by word.

A plain greedy parse would miss a duplicate that starts inside one factor and ends after it, so the parser backtracks
at every factor boundary and checks the windows that cross it. Factors may therefore overlap, and they cover exactly
the words of the windows that have an earlier occurrence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from troylake.llm.passages import AnchorConfig, Matches, remove_spans, find_matches
from troylake.llm.words import TokenizedTexts, combine, reduce_sliding_windows

_WORDS_PER_COMPARISON = 32


def long_factors(
    docs: DataFrame, min_words: int = 20, shard_blocks: int = 1024
) -> DataFrame:
    """Return the factors of at least `min_words` words, with the output schema of `passages.find_matches`.

    A factor's source is a document with a smaller id, or an earlier position in the same document. `shard_blocks` is
    the number of reference blocks that are indexed together; it does not change which words are covered.
    """
    return find_matches(
        docs,
        AnchorConfig(min_words, max(1, min_words // 3), shard_blocks),
        _factorize_blocks,
    )


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 20, shard_blocks: int = 1024
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs at an earlier position in the corpus.

    Returns each row of `docs` with deduplicated `text`, plus `n_words`, `n_removed` and `removed_spans`, overwriting
    columns of those names. Matching uses the original input, so the first occurrence is kept unless it overlaps a
    duplicate. Null, empty and short texts are unchanged, and empty input gives empty output. Exact duplicate rows are
    not matched against each other. Null ids sort last; texts with the same id are ordered by a hash.
    """
    return remove_spans(docs, long_factors(docs, min_words, shard_blocks))


def _factorize_blocks(
    words: TokenizedTexts, buckets: np.ndarray, anchoring: AnchorConfig
) -> Matches:
    """Factorize each block against the earlier text in its bucket, advancing all blocks by one factor per iteration."""
    window_size = anchoring.window
    candidate_starts, candidate_sources = _find_factor_candidates(
        words, buckets, window_size
    )
    factors = [np.empty((3, 0), np.int64)]
    cursors = words.offsets[:-1]
    ends = words.offsets[1:]
    while len(cursors):
        next_idx = np.searchsorted(candidate_starts, cursors)
        active = candidate_starts[next_idx] < ends
        starts = candidate_starts[next_idx[active]]
        sources = candidate_sources[next_idx[active]]
        ends = ends[active]
        lengths = _common_prefix_lengths(words, starts, sources)
        factors.append(np.stack([starts, sources, lengths])[:, lengths >= window_size])
        # Resume at the first window that crosses the factor boundary.
        cursors = starts + np.maximum(lengths - window_size, 0) + 1
    return Matches(*np.concatenate(factors, axis=1))


def _find_factor_candidates(
    words: TokenizedTexts, buckets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate factor starts, followed by a past-the-end sentinel, and each candidate's earliest source."""
    windows = words.window_starts(window_size)
    keys = combine(
        reduce_sliding_windows(words.hashes(), window_size)[windows],
        buckets.view(np.uint64)[words.owner[windows]],
    )
    _, first_idx, key_idx = np.unique(keys, return_index=True, return_inverse=True)
    sources = windows[first_idx[key_idx]]
    seen_before = sources < windows
    return np.append(windows[seen_before], len(words.codes)), sources[seen_before]


def _common_prefix_lengths(
    words: TokenizedTexts, starts: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in words, for each pair of start and source positions."""
    max_lengths = np.minimum(words.remaining(starts), words.remaining(sources))
    lengths, active = np.zeros_like(starts), np.arange(len(starts))
    while len(active):
        offsets = lengths[active, None] + np.arange(_WORDS_PER_COMPARISON)
        codes, source_codes = (
            words.codes.take(pos[active, None] + offsets, mode="clip")
            for pos in (starts, sources)
        )
        in_prefix = np.logical_and.accumulate(
            (codes == source_codes) & (offsets < max_lengths[active, None]), axis=1
        )
        lengths[active] += in_prefix.sum(axis=1)
        active = active[in_prefix[:, -1]]
    return lengths
