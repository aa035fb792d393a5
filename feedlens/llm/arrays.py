"""NumPy helpers for ragged arrays, stored as a flat array plus segment ``offsets``."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CACHED_ELEMENTS = 1 << 14


def in_chunks(compute: Callable[..., np.ndarray]) -> Callable[..., np.ndarray]:
    """Decorate a multi-step element-wise function to run on chunks that fit in the CPU cache."""

    @wraps(compute)
    def wrapper(*columns: np.ndarray) -> np.ndarray:
        if len(columns[0]) <= _CACHED_ELEMENTS:
            return compute(*columns)
        split_points = range(_CACHED_ELEMENTS, len(columns[0]), _CACHED_ELEMENTS)
        return np.concatenate(
            list(map(compute, *(np.split(column, split_points) for column in columns)))
        )

    return wrapper


@in_chunks
def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@in_chunks
def combined(hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into an order-sensitive hash."""
    return mixed(hashes * GOLDEN_RATIO_64 + others.astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_padded_batches(
    offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket non-empty segments by length into padded batches of about ``batch_size`` elements.

    Yields the segment IDs, an index matrix with one column per segment, and a mask of non-padding
    entries. Padding repeats the segment's last index. Reducing whole rows is much faster than
    reducing many short segments.
    """
    order = np.argsort(np.diff(offsets))
    sizes = np.diff(offsets)[order]
    for start, end in pairwise(
        find_run_offsets(np.cumsum(sizes) // batch_size, np.frexp(sizes)[1] // 2)
    ):
        segment_ids = order[start:end]
        last_positions = sizes[start:end] - 1
        positions = np.arange(sizes[end - 1])[:, None]
        yield segment_ids, offsets[segment_ids] + np.minimum(
            positions, last_positions
        ), positions <= last_positions


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct value, and each element's dictionary code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array containing the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
