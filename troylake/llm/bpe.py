"""Byte-level BPE encoding and decoding with a given vocabulary.

Encoding is vectorized across words. Each task collects the distinct pieces (pre-tokens) of its partition, concatenates
their bytes, and applies the vocabulary's merges to all of them at once. An inverted index maps each mergeable pair
to its positions, so a merge visits only the positions where it applies and re-indexes only their two neighbours.
A piece's tokens depend only on that piece, so no shuffle is needed and partitioning does not affect the result.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from troylake.llm.batches import (
    to_list_array,
    counts_to_offsets,
    split_by_size,
    run_starts,
    iter_text_slices,
)

# Pre-tokenize into separately encoded pieces: contractions, and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each encoding pass has a fixed cost per vocabulary merge, so use large slices to amortize it.
_REPLAY_BYTES = 10 << 20
_REMEMBERED_WORDS = 1_000_000
_CELLS_PER_BATCH = 1 << 18
_MAX_WHITESPACE_CODE_POINT = ord("\N{IDEOGRAPHIC SPACE}")
_NONE = -1


@cache
def _unassigned_characters() -> frozenset[str]:
    """Return the letters and digits that `regex` recognizes but are too new for `tiktoken`'s Unicode tables."""
    alnum_pattern = r"[\p{L}\p{N}]"
    characters = "".join(
        regex.findall(f"{alnum_pattern}+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(characters).difference(
        bytes(probe.encode_ordinary(characters)).decode()
    )


class Vocabulary:
    """A BPE vocabulary. Token ids are also merge ranks: the merge that produces the smaller id is applied first."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.unassigned = _unassigned_characters()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local `.tiktoken` file with one Base64 token and its rank per line. Executors do not need the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids. Null or empty text gives an empty array; special tokens are treated as plain text."""

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(vocabulary).encode, batches)

    return encode_udf(coalesce(text, lit("")))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    decoder = _Decoder(vocabulary)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return decode_udf(ids)


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode in a single UDF, returning a struct with the token `ids` and their `decoded` bytes.

    `packed` holds the ids as little-endian unsigned 32-bit integers, the format used in training shards.
    """

    @arrow_udf("ids array<int>, packed binary, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        decoder = _Decoder(vocabulary)
        for ids in map(encoder.encode, batches):
            packed = pa.array(
                [id_list.values.to_numpy().astype("<u4").tobytes() for id_list in ids],
                pa.binary(),
            )
            yield pa.StructArray.from_arrays(
                [ids, packed, decoder.decode(ids)], ["ids", "packed", "decoded"]
            )

    return round_trip_udf(coalesce(text, lit("")))


class _Decoder:
    """Decodes token ids to bytes with a lookup table. Unknown ids map to a trailing null entry."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        self.unknown = max(token_by_id) + 1
        self.tokens = pa.array(
            [token_by_id.get(rank) for rank in range(self.unknown + 1)], pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._spell(id_lists[chunk])
                for chunk in split_by_size(_list_lengths(id_lists), _CELLS_PER_BATCH)
            ]
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        lookup_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.unknown)),
            ids,
            self.unknown,
        )
        decoded = pc.binary_join(
            to_list_array(self.tokens.take(lookup_ids), _list_lengths(id_lists)),
            pa.scalar(b""),
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def _list_lengths(arrays: pa.Array) -> np.ndarray:
    return pc.list_value_length(arrays).fill_null(0).to_numpy()


class _Encoder:
    """Encodes the texts of one task, caching the tokens of a bounded number of words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.words = pa.array([], pa.string())
        self.tokens = pa.array([], pa.list_(pa.int32()))
        self.may_end_space = np.zeros(256, bool)
        spaces = regex.findall(
            r"\s", "".join(map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)))
        )
        self.may_end_space[[space.encode()[-1] for space in spaces]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._encode_slice(chunk)
                for chunk in iter_text_slices(texts, _REPLAY_BYTES)
            ]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._words(texts)
        num_cached = min(len(self.words), _REMEMBERED_WORDS)
        dict_encoded = pa.concat_arrays(
            [self.words[:num_cached], words]
        ).dictionary_encode()
        self.words = dict_encoded.dictionary
        self.tokens = pa.concat_arrays(
            [self.tokens[:num_cached], self._encode_words(self.words[num_cached:])]
        )
        return _concat_lists(
            self.tokens.take(dict_encoded.indices[num_cached:]), offsets
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before spaces that follow non-whitespace (always a piece boundary). Return the words and per-text offsets."""
        data = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = (data[1:] == ord(" ")) & ~self.may_end_space[data[:-1]]
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, boundaries.searchsorted(text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        id_by_piece = defaultdict(count().__next__)
        piece_ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            piece_ids.extend(map(id_by_piece.__getitem__, self._split(word)))
            offsets.append(len(piece_ids))
        tokens = _LinkedTokenList(
            self.vocabulary, [piece.encode() for piece in id_by_piece]
        ).run()
        return _concat_lists(tokens.take(np.array(piece_ids, np.int32)), offsets)

    def _split(self, word: str) -> list[str]:
        """Split `word` with `SPLIT_PATTERN`, treating characters unknown to `tiktoken` as symbols."""
        unassigned = self.vocabulary.unassigned
        if word.isascii() or unassigned.isdisjoint(word):
            return self.matches(word)
        masked = "".join(
            "?" if character in unassigned else character for character in word
        )
        return [
            word[start:stop]
            for start, stop in pairwise(
                counts_to_offsets(list(map(len, self.matches(masked))))
            )
        ]


def _concat_lists(lists: pa.ListArray, offsets: Sequence[int]) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class _LinkedTokenList:
    """A doubly linked list of the tokens of many pieces, with a sentinel cell before and after each piece."""

    def __init__(self, vocabulary: Vocabulary, pieces: Sequence[bytes]) -> None:
        self.vocabulary = vocabulary
        self.borders = counts_to_offsets([len(piece) + 1 for piece in pieces])
        self.tokens = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *pieces, b""]), np.uint8)
        ]
        # A piece found in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        piece_ranks = np.array(
            [vocabulary.ranks.get(piece, _NONE) for piece in pieces], np.int32
        )
        self.tokens[1:][np.repeat(piece_ranks != _NONE, np.diff(self.borders))] = _NONE
        self.tokens[self.borders[:-1][piece_ranks != _NONE] + 1] = piece_ranks[
            piece_ranks != _NONE
        ]
        self.tokens[self.borders] = _NONE

        cells = np.arange(len(self.tokens), dtype=np.int32)
        self.previous, self.next = cells - 1, cells + 1
        # The token produced by merging each cell with the next. Index entries that do not match it are stale.
        self.merges = np.full_like(cells, _NONE)
        self.index: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []
        for start in range(0, len(cells), _CELLS_PER_BATCH):
            self._index(cells[:-1][start : start + _CELLS_PER_BATCH])

    def run(self) -> pa.ListArray:
        """Apply all merges in rank order and return the tokens of each piece."""
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            cells = np.concatenate(self.index.pop(rank))
            cells = np.sort(cells[self.merges[cells] == rank])
            if len(cells):
                self._merge(rank, cells)
        has_token = self.tokens != _NONE
        return to_list_array(
            self.tokens[has_token],
            np.add.reduceat(has_token, self.borders[:-1], dtype=np.int64),
        )

    def _merge(self, rank: int, cells: np.ndarray) -> None:
        """Merge the pairs starting at `cells`, equivalent to merging left to right within each piece."""
        leftmost = run_starts(self.borders.searchsorted(cells))
        if len(leftmost) < len(cells):
            self._enqueue(rank, cells)
            non_overlapping = self._without_overlaps(cells[run_starts(cells)])
            cells = (
                cells[leftmost]
                if self._opens_earlier_merge(rank, non_overlapping)
                else non_overlapping
            )
        right_cells = self.next[cells]
        self.tokens[cells] = rank
        self.tokens[right_cells] = self.merges[right_cells] = _NONE
        self.next[cells] = self.next[right_cells]
        self.previous[self.next[cells]] = cells
        self._index(np.concatenate([self.previous[cells], cells]))

    def _without_overlaps(self, cells: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, such as in `aaaa`."""
        indices = np.arange(len(cells))
        is_run_start = np.append(True, self.next[cells[:-1]] != cells[1:])
        return cells[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    def _opens_earlier_merge(self, rank: int, cells: np.ndarray) -> bool:
        """Check whether a new token could enable a lower-rank merge, which must precede the other merges in its piece."""
        new_ids = np.full_like(cells, rank)
        prev_ids = self.tokens[self.previous[cells]]
        next_ids = self.tokens[self.next[self.next[cells]]]
        ranks = self.vocabulary.merged(
            np.concatenate([prev_ids, new_ids, new_ids]),
            np.concatenate([new_ids, next_ids, new_ids]),
        )
        return bool(((ranks != _NONE) & (ranks < rank)).any())

    def _index(self, cells: np.ndarray) -> None:
        """Look up the pairs starting at `cells` and index the cells by merge rank."""
        self.merges[cells] = ranks = self.vocabulary.merged(
            self.tokens[cells], self.tokens[self.next[cells]]
        )
        order = ranks.argsort()[np.count_nonzero(ranks == _NONE) :]
        cells, ranks = cells[order], ranks[order]
        starts = run_starts(ranks).tolist()
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(cells)])
        ):
            self._enqueue(rank, cells[start:stop])

    def _enqueue(self, rank: int, cells: np.ndarray) -> None:
        if rank not in self.index:
            self.index[rank] = []
            heapq.heappush(self.waiting, rank)
        self.index[rank].append(cells)
