"""NumPy helpers for runs, ragged arrays and 64-bit keys."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def row_keys(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Hash each row of the integer columns to a 64-bit key."""
    keys = mix64(first)
    for column in others:
        keys = mix64(keys ^ column.astype(np.uint64, copy=False))
    return keys


def is_run_start(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(first), bool)
    is_start[1:] = first[1:] != first[:-1]
    for column in others:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def count_by_key(
    *columns: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct rows of the integer columns, unordered, with counts or summed weights."""
    order = np.argsort(row_keys(*columns))
    sorted_columns = [column[order] for column in columns]
    starts = np.flatnonzero(is_run_start(*sorted_columns))
    if weights is None:
        totals = np.diff(starts, append=len(order))
    else:
        totals = np.add.reduceat(weights[order], starts)
    return *(column[starts] for column in sorted_columns), totals


def count_index_pairs(
    row_indices: np.ndarray, col_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Like ``count_by_key`` for two index columns, but sorted by the first, then the second."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | col_indices)
    starts = np.flatnonzero(is_run_start(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by each column's sum per key."""
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]


def reduce_over_groups(
    ufunc: np.ufunc, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Reduce values by key and return each row's group result, like a window aggregate."""
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    aggregates = np.empty_like(values)
    counts = np.diff(starts, append=len(keys))
    aggregates[order] = np.repeat(ufunc.reduceat(values[order], starts), counts)
    return aggregates


def argsort_groups(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of low-cardinality keys, several times faster than NumPy's."""
    ranks, _ = pd.factorize(keys, sort=True)
    return np.sort(ranks << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in the unique ``keys``, or -1 if it is missing."""
    return pd.Index(keys).get_indexer(lookup_keys)


def is_in(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Test whether each lookup key is in ``keys``, by hashing rather than sorting."""
    return pd.Index(lookup_keys).isin(keys)


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence, in ascending order."""
    return np.flatnonzero(~pd.Index(keys).duplicated())


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Take the values at indices from ``find_indices``, using ``default`` for missing keys."""
    return np.append(values, default)[indices]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric Arrow list array."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], lists.flatten().to_numpy()


def byte_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow string or binary array without nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def byte_array(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from offsets and bytes, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
