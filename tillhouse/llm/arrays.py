"""Small NumPy helpers for hashes, ranges and Arrow list arrays."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the True runs in `mask`, splitting before each item set in `breaks`."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1] & ~breaks[1:]
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the items that differ from their predecessor. The first item is always True."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_prior_occurrences(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each 64-bit hash within its group."""
    keys = values + groups.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    counts = np.empty(len(keys), np.uint64)
    counts[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(keys[order])
    )
    return counts


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), width)
