"""Helpers for processing size-bounded Arrow batches and indexing ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

# Arrays derived from a slice use about 20x the memory of its text. A fixed overhead accounts for per-row state.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 128
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB unless already configured. Each step keeps several batches in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def map_slices(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply `transform` to `df` in non-empty slices of about `SLICE_BYTES`. Oversized rows are never split."""
    return df.mapInArrow(
        lambda batches: map(transform, _split_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Iterable[Column | str],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    """Apply `transform` to batches of complete groups, sorted by the integer `key` and by `order_by` within each group.

    Unlike `applyInArrow`, this processes many small groups per call. The caller must bound the group size.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order_by)
    return sorted_df.mapInArrow(
        lambda batches: map(transform, _rebatch_by_group(_split_batches(batches), key)),
        schema,
    )


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over `texts` in slices of about `limit` bytes."""
    return (
        texts[chunk]
        for chunk in split_by_size(_byte_lengths(texts) + _ROW_BYTES, limit)
    )


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Partition `sizes` into non-empty slices, each summing to less than `limit` plus its first element."""
    starts = run_starts(np.cumsum(sizes, dtype=np.int64) // limit)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `counts` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `counts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_rows(values: pa.Array, dtype: str) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a matrix. Requires at least one row."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    varlen_types = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())
    for batch in batches:
        sizes = sum(
            (_byte_lengths(c) for c in batch.columns if c.type in varlen_types),
            np.full(batch.num_rows, _ROW_BYTES),
        )
        yield from (batch[chunk] for chunk in split_by_size(sizes, SLICE_BYTES))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and keys[-1] != buffered_key):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)
