"""Ragged arrays backed by a flat NumPy array, used in tasks for texts, words and shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield row slices whose total weight, excluding the last row, is at most ``target_weight``."""
    if len(weights):
        split_indices = (
            np.flatnonzero(np.diff(sizes_to_offsets(weights)[:-1] // target_weight)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_indices.tolist(), len(weights)])
        )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Self:
        """Create a view of a string or binary column, reading its bytes as ``dtype`` values."""
        array = to_contiguous_array(column).cast(pa.large_binary())
        if not len(array):
            return cls(np.empty(0, dtype), sizes_to_offsets([]))
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a ragged array from a list column, which must not contain nulls."""
        array = to_contiguous_array(column)
        return cls(
            array.flatten().to_numpy(),
            sizes_to_offsets(array.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values in each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return type(self)(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def heads(self, sizes: np.ndarray) -> Self:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return type(self)(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def reduce(self, ufunc: np.ufunc, dtype=None) -> np.ndarray:
        """Reduce each row with a ufunc such as ``np.add`` or ``np.maximum``. Empty rows yield 0."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def sorted(self) -> Self:
        """Return a copy with each row sorted in ascending order."""
        result = self.holding(self.values.copy())
        for row in result:
            row.sort()
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return is_run_start[:-1]

    def distinct(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Pack each row into a binary value, which Spark transfers much faster than a list."""
        offsets_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )
