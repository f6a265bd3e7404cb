"""Vectorised NumPy utilities for batches of variable-length rows."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, column: pa.ChunkedArray, dtype: type) -> Self:
        """Deserialize a column written by :meth:`to_binary`."""
        array = column.cast(pa.large_binary()).combine_chunks()
        _, byte_offsets, data = array.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64)[array.offset :][
            : len(array) + 1
        ]
        values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index array or boolean mask."""
        lengths = self.lengths[rows]
        return self.from_lengths(
            self.values[concat_ranges(self.offsets[:-1][rows], lengths)], lengths
        )

    def to_list(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row to raw bytes, which Spark transfers without per-element overhead."""
        byte_offsets = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, byte_offsets, data]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the last run's end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; an oversized item gets its own slice."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in sorted ``keys`` and return the matching query and key indices."""
    indices = np.searchsorted(keys, queries)
    found = (
        np.flatnonzero(keys.take(indices, mode="clip") == queries)
        if len(keys)
        else indices[:0]
    )
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``num_partitions`` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(num_partitions) >> 32).view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their stable ``argsort``.

    Sorting values is several times faster than sorting indices, so each index is packed into the
    low bits of its hash. The result is nearly sorted, which makes the final exact sort cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    presorted = hashes[order]
    if (presorted[1:] >= presorted[:-1]).all():
        return presorted, order
    exact_order = np.argsort(presorted, kind="stable")
    return presorted[exact_order], order[exact_order]
