"""NumPy and Arrow helpers for ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large integers."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each row's zero-based dense rank, for non-negative integers.

    Row indices are packed into the low bits when they fit, since sort is much faster than argsort.
    """
    index_bits = len(values).bit_length()
    if values.max(initial=0) >> 63 - index_bits:
        return np.unique(values, return_inverse=True)
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    starts, sizes = find_runs(packed >> index_bits)
    ranks = np.empty_like(packed)
    ranks[packed & (1 << index_bits) - 1] = np.repeat(np.arange(len(starts)), sizes)
    return packed[starts] >> index_bits, ranks


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Return first-occurrence indices and per-row codes."""
    codes = pc.dictionary_encode(pa.array(values)).indices.to_numpy()
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes))), codes


def sum_by_code(codes: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Sum the integer ``weights`` for each code in ``range(size)``."""
    return np.bincount(codes, weights, size).astype(np.int64)


def positions_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if absent."""
    value_set = value_set if isinstance(value_set, pa.Array) else pa.array(value_set)
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge those that overlap."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` selecting positions covered by any of the half-open intervals."""
    boundaries = np.stack(merge_spans(starts, ends), axis=1).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`binary_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
