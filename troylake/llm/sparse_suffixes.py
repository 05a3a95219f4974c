"""Deduplication of long passages with a sparse suffix array (Grabowski and Raniszewski, 2015).

Only suffixes that start at a minimiser are sampled, about one in fifteen. Sampling is content-defined, so all copies
of a long passage yield the same suffixes. Spark buckets the suffixes by their leading words (see `passages`), and
each task sorts within its buckets.

Comparing adjacent suffixes in sorted order gives each match's right extension. Sorting the reversed preceding words
in the same way gives its left extension. A passage is a duplicate if the two extensions add up to the minimum length.
Matching uses whole runs of adjacent suffixes with a common prefix, so a duplicate is found even if other suffixes
sort between its two copies. The result is the same as with a full suffix array.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from troylake.llm.batches import run_starts
from troylake.llm.passages import AnchorConfig, Matches, remove_spans, find_matches
from troylake.llm.words import TokenizedTexts


def repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_blocks: int = 1024
) -> DataFrame:
    """Return matches of at least `min_words` words against earlier text, with the schema of `passages.find_matches`.

    `shard_blocks` is the number of suffixes above which a bucket is split; it does not change which words are covered.
    """
    return find_matches(
        docs,
        AnchorConfig(min_words, max(1, min_words * 2 // 5), shard_blocks),
        _match_suffixes,
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_blocks: int = 1024
) -> DataFrame:
    """Remove all but the first occurrence of each passage of at least `min_words` words.

    Returns each row of `docs` with deduplicated `text`, plus `n_words`, `n_removed` and `removed_spans`, overwriting
    columns of those names. Null, empty and short texts are unchanged, and empty input gives empty output. Exact
    duplicate rows are not matched against each other. Null ids sort last; texts with the same id are ordered by a hash.
    """
    return remove_spans(docs, repeated_passages(docs, min_words, shard_blocks))


def _match_suffixes(
    words: TokenizedTexts, buckets: np.ndarray, anchoring: AnchorConfig
) -> Matches:
    """Match each window to the latest earlier window with the same left and right context around its anchor."""
    window_size = anchoring.window
    windows, anchors, _ = anchoring.minimisers(words)
    suffixes, suffix_idx = np.unique(anchors, return_inverse=True)
    bucket_ids = np.unique(buckets, return_inverse=True)[1][words.owner[suffixes]]
    right_contexts = _contexts(
        words, suffixes, np.arange(window_size), words.remaining(suffixes)
    )
    left_contexts = _contexts(
        words,
        suffixes,
        -1 - np.arange(window_size - anchoring.anchor_words),
        words.before(suffixes),
    )

    anchor_offsets = anchors - windows
    right_run = _neighbour_runs(bucket_ids, right_contexts)[
        suffix_idx, window_size - anchor_offsets
    ]
    left_run = _neighbour_runs(bucket_ids, left_contexts)[suffix_idx, anchor_offsets]

    order = np.lexsort([anchor_offsets, left_run, right_run])
    sources = np.empty_like(windows)
    sources[order] = np.roll(windows[order], 1)
    sources[
        order[run_starts(right_run[order], left_run[order], anchor_offsets[order])]
    ] = -1
    return _extend_matches(
        windows[sources >= 0], sources[sources >= 0], words, window_size
    )


def _contexts(
    words: TokenizedTexts,
    suffixes: np.ndarray,
    offsets: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return one row per suffix with the word codes at `offsets` from it, padded with -1 beyond `max_lengths`."""
    codes = words.codes.take(suffixes[:, None] + offsets, mode="clip")
    return np.where(np.arange(len(offsets)) < max_lengths[:, None], codes, -1)


def _neighbour_runs(buckets: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Assign run ids by sorting the contexts. Rows with the same bucket and first n words share an id in column n."""
    rows = np.ascontiguousarray(np.column_stack([buckets, contexts]), np.int32)
    order = np.argsort(rows.view(f"S{rows.strides[0]}").ravel())
    prefix_differs = np.logical_or.accumulate(
        rows[order[1:]] != rows[order[:-1]], axis=1
    )
    run_ids = np.zeros_like(rows)
    run_ids[order[1:]] = np.cumsum(prefix_differs, axis=0, dtype=np.int32)
    return run_ids


def _extend_matches(
    windows: np.ndarray, sources: np.ndarray, words: TokenizedTexts, window_size: int
) -> Matches:
    """Merge consecutive windows with consecutive sources into a single match."""
    indices = np.arange(len(windows))
    first_idx = run_starts(
        windows - indices, sources - indices, words.owner[windows], words.owner[sources]
    )
    return Matches(
        windows[first_idx],
        sources[first_idx],
        np.diff(first_idx, append=len(windows)) + window_size - 1,
    )
