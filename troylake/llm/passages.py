"""Co-locate candidate duplicate passages for matching, and remove duplicate spans.

A *window* is a fixed number of consecutive words. Its *anchor* is its minimiser: the n-gram within the window that has
the smallest hash. Identical windows have the same anchor, and adjacent windows usually do too. A *block* is the text
covered by consecutive windows with the same anchor, so every window belongs to exactly one block, and all its
duplicates belong to blocks with the same anchor.

The anchor index stores no text. A block is shuffled only if its anchor occurs elsewhere or it may contain internal
repeats. Each operator supplies its own algorithm for matching the blocks that share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
)

from troylake.llm.batches import map_groups, map_slices, concat_ranges, run_starts
from troylake.llm.corpus import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    identity_columns,
    unnest_columns,
    nest_columns,
)
from troylake.llm.words import TokenizedTexts, combine, reduce_sliding_windows
from troylake.operators.relational import evaluate_once, join_null_safe
from troylake.session import Workspace, spool

_MAX_BLOCK_WINDOWS = 1024
_BLOCKS_SCHEMA = (
    "bucket long, doc_id long, doc_key long, start long, text string, sharded boolean"
)
_MATCH_RESULTS_SCHEMA = (
    "bucket long, doc_id long, doc_key long, start long, text string, "
    "length long, source_id long, source_key long, source_start long"
)
_SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


class Matches(NamedTuple):
    """Duplicate spans of `lengths` words at positions `starts`, with earlier occurrences at positions `sources`."""

    starts: np.ndarray
    sources: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class AnchorConfig:
    """Window and anchor sizes in words, and the block count above which an anchor is sharded."""

    window: int
    anchor_words: int
    shard_blocks: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window or self.shard_blocks < 1:
            raise ValueError(
                f"an anchor must fit into a window, and a shard must hold a block: {self}"
            )

    def minimisers(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start position, anchor position (leftmost on ties) and anchor hash."""
        ngram_hashes = reduce_sliding_windows(words.hashes(), self.anchor_words)
        position_mask = np.uint64(0xFFFFFFFF)
        sort_keys = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_starts = words.window_starts(self.window)
        min_keys = reduce_sliding_windows(
            sort_keys, self.window - self.anchor_words + 1, np.minimum
        )[window_starts]
        anchor_starts = (min_keys & position_mask).view(np.int64)
        return window_starts, anchor_starts, ngram_hashes[anchor_starts].view(np.int64)


# Takes the tokenized blocks and each block's bucket. Blocks in a bucket are contiguous and sorted in corpus order.
# Every window with an earlier occurrence in its bucket must be contained in one of the returned matches.
Matcher = Callable[[TokenizedTexts, np.ndarray, AnchorConfig], Matches]


def find_matches(
    docs: DataFrame, anchoring: AnchorConfig, matcher: Matcher
) -> DataFrame:
    """Find duplicate spans that together cover exactly the windows with an earlier occurrence in the corpus.

    Each match has the document's `IDENTITY_COLUMNS`, a `start` (zero-based word offset) and `length`, and the
    `source_id` and `source_start` of an earlier occurrence of the same words.

    To limit skew, the blocks of a hot anchor are salted across shards. Windows with no match in their shard are
    compared in a second pass, keyed by all their words. For an anchor that occurs n times, groups in either pass are
    limited to roughly `max(shard_blocks, sqrt(n))` rows.
    """
    texts = select_identity_and_text(docs)
    corpus_order = [asc_nulls_last("doc_id"), "doc_key", "start"]

    def match_buckets(blocks: DataFrame) -> DataFrame:
        return map_groups(
            blocks,
            "bucket",
            corpus_order,
            partial(_match_blocks, anchoring, matcher),
            _MATCH_RESULTS_SCHEMA,
        )

    with Workspace("passages") as workspace:
        index = workspace.spool(
            map_slices(
                texts,
                partial(_index, anchoring),
                "doc_key long, anchor long, places long",
            )
        )
        counts = workspace.spool(
            index.groupBy("anchor")
            .agg(F.sum("places").alias("count"))
            .filter("count > 1")
        )
        dup_anchors = index.join(counts, "anchor").groupBy("doc_key")
        dup_anchors = workspace.spool(
            dup_anchors.agg(collect_set(struct("anchor", "count")).alias("repeated"))
        )
        workspace.discard(index, counts)

        blocks = map_slices(
            texts.join(dup_anchors, "doc_key"),
            partial(_repeated_blocks, anchoring),
            _BLOCKS_SCHEMA,
        )
        first_pass = workspace.spool(match_buckets(blocks))
        unmatched = first_pass.filter("length IS NULL").select(
            "bucket", *IDENTITY_COLUMNS, "start", "text"
        )
        second_pass = match_buckets(unmatched.withColumn("sharded", lit(False)))
        return spool(
            _merge_adjacent_matches(
                first_pass.filter("length IS NOT NULL").unionByName(second_pass)
            ),
            "matches",
        )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words covered by `spans` from `docs`, and add `n_words`, `n_removed` and the merged `removed_spans`.

    Each word is removed along with its trailing whitespace. All other text is preserved, and null texts remain null.
    """
    doc_spans = spans.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_set(struct("start", "length"))).alias("spans")
    )
    joined = join_null_safe(
        nest_columns(docs, *identity_columns()), doc_spans, IDENTITY_COLUMNS, "left"
    )
    cleaned = evaluate_once(
        joined,
        cut=arrow_udf(_remove_spans_from_texts, _SPAN_REMOVAL_SCHEMA)(
            col("row.text").cast("binary"), "spans"
        ),
    )
    return unnest_columns(
        cleaned,
        **{name: col("cut")[name] for name in cleaned.schema["cut"].dataType.names},
    )


def _split_into_blocks(
    anchoring: AnchorConfig, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's start position, length and anchor hash, and whether the anchor repeats within the block."""
    starts, anchor_starts, anchors = anchoring.minimisers(words)
    first_idx = run_starts(
        anchors, words.owner[starts], words.before(starts) // _MAX_BLOCK_WINDOWS
    )
    sizes = np.diff(first_idx, append=len(starts))
    return (
        starts[first_idx],
        sizes + anchoring.window - 1,
        anchors[first_idx],
        anchor_starts[first_idx] != anchor_starts[first_idx + sizes - 1],
    )


def _index(anchoring: AnchorConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"])
    starts, _, anchors, has_repeated_anchor = _split_into_blocks(anchoring, words)
    doc_keys = docs["doc_key"].take(words.owner[starts])
    return pa.record_batch(
        {"doc_key": doc_keys, "anchor": anchors, "places": 1 + has_repeated_anchor}
    )


def _repeated_blocks(anchoring: AnchorConfig, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Return the blocks whose anchors appear in the `repeated` column, bucketed by anchor and shard."""
    words = TokenizedTexts(docs["text"])
    starts, lengths, anchors, _ = _split_into_blocks(anchoring, words)
    dup_anchors, counts = (
        field.to_numpy() for field in docs["repeated"].flatten().flatten()
    )
    dup_anchors, first_idx = np.unique(dup_anchors, return_index=True)
    lookup_idx = np.minimum(np.searchsorted(dup_anchors, anchors), len(dup_anchors) - 1)
    mask = dup_anchors[lookup_idx] == anchors
    starts = starts[mask]
    lengths = lengths[mask]
    anchors = anchors[mask]
    counts = counts[first_idx[lookup_idx[mask]]]

    identities = docs.select(IDENTITY_COLUMNS).take(words.owner[starts])
    offsets = words.before(starts)
    n_shards = np.ceil(
        counts / np.maximum(anchoring.shard_blocks, np.sqrt(counts))
    ).astype(np.uint64)
    shard_ids = (
        combine(
            identities["doc_key"].to_numpy().view(np.uint64), offsets.view(np.uint64)
        )
        % n_shards
    )
    buckets = combine(anchors.view(np.uint64), shard_ids).view(np.int64)
    columns = [
        buckets,
        *identities.columns,
        offsets,
        words.join(starts, lengths),
        n_shards > 1,
    ]
    return pa.record_batch(
        columns, ["bucket", *IDENTITY_COLUMNS, "start", "text", "sharded"]
    )


def _match_blocks(
    anchoring: AnchorConfig, matcher: Matcher, blocks: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the matches within each bucket, plus each unmatched window of a sharded block as a separate block."""
    blocks = blocks.take(
        run_starts(
            *(blocks[name].to_numpy() for name in ("bucket", "doc_key", "start"))
        )
    )
    words = TokenizedTexts(blocks["text"])
    window_size = anchoring.window
    matches = matcher(words, blocks["bucket"].to_numpy(), anchoring)

    def get_locations(positions: np.ndarray, *names: str) -> dict:
        block_keys = blocks.select([*IDENTITY_COLUMNS, "start"]).take(
            words.owner[positions]
        )
        return dict(
            zip(
                names,
                [
                    *block_keys.columns[:2],
                    block_keys["start"].to_numpy() + words.before(positions),
                ],
            )
        )

    is_sharded = blocks["sharded"].to_numpy(zero_copy_only=False)
    needs_second_pass = np.zeros(len(words.codes), bool)
    needs_second_pass[
        concat_ranges(words.offsets[:-1], (words.counts - window_size + 1) * is_sharded)
    ] = True
    needs_second_pass[
        concat_ranges(matches.starts, matches.lengths - window_size + 1)
    ] = False
    window_starts = np.flatnonzero(needs_second_pass)
    texts = words.join(window_starts, np.full(len(window_starts), window_size))
    buckets = reduce_sliding_windows(TokenizedTexts(texts).hashes(), window_size)[
        ::window_size
    ].view(np.int64)

    unmatched = pa.table(
        {
            "bucket": buckets,
            **get_locations(window_starts, *IDENTITY_COLUMNS, "start"),
            "text": texts,
        }
    )
    sources = get_locations(matches.sources, "source_id", "source_key", "source_start")
    matched = pa.table(
        {
            **get_locations(matches.starts, *IDENTITY_COLUMNS, "start"),
            "length": matches.lengths,
            **sources,
        }
    )
    combined = pa.concat_tables([unmatched, matched], promote_options="default")
    return pa.record_batch(
        [column.combine_chunks() for column in combined.columns], combined.column_names
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge matches across block boundaries when they overlap or are adjacent in both the document and the source."""
    alignment_keys = [*IDENTITY_COLUMNS, "source_id", "source_key", "shift"]
    end = col("start") + col("length")
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("start")
    prev_max_end = F.max(end).over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("shift", col("source_start") - col("start"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(alignment_window))
        .groupBy(*alignment_keys, "run")
        .agg(
            F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("length")
        )
        .select(
            *IDENTITY_COLUMNS,
            "start",
            "length",
            "source_id",
            (col("start") + col("shift")).alias("source_start"),
        )
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int64(), "length": pa.int64()})
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(span_type),
    }
    results = (
        _remove_spans_from_text(text.as_py(), doc_spans.as_py() or ())
        for text, doc_spans in zip(texts, spans)
    )
    return pa.array(results, pa.struct(fields), size=len(texts))


def _remove_spans_from_text(text: bytes | None, spans: list[dict]) -> tuple:
    """Remove `spans` from a single text. Spans must be sorted by start position and may overlap."""
    data = np.frombuffer(b" " + (text or b""), np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    bounds: list[int] = []
    for span in spans:
        start, end = span["start"], span["start"] + span["length"]
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    if bounds:
        byte_offsets = [0, *np.append(word_starts, len(text))[bounds], len(text)]
        text = b"".join(
            text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
        )
    removed_spans = [
        (start, end - start) for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return (
        text,
        len(word_starts),
        sum(length for _, length in removed_spans),
        removed_spans,
    )
