"""Array helpers for executor-side code. A ragged array with n rows is stored as flat values plus n + 1 offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_offsets(offset_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the offsets of several ragged arrays into the offsets of their concatenation."""
    return lengths_to_offsets(
        np.concatenate([np.diff(offsets) for offsets in offset_arrays])
    )


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to a ragged array. The column must not contain nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


class HashIndex:
    """A static set of 64-bit hashes, optimized for bulk lookups with a low hit rate."""

    _SHIFT = np.uint64(44)

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.hashes >> self._SHIFT] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values found in the set, and their corresponding indices in ``hashes``."""
        candidate_indices = np.flatnonzero(
            self._maybe[(values >> self._SHIFT).view(np.int64)]
        )
        hash_indices = np.searchsorted(self.hashes, values[candidate_indices]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[hash_indices] == values[candidate_indices]
        return candidate_indices[is_match], hash_indices[is_match]
