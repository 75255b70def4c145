"""NumPy utilities for ragged arrays and 64-bit keys in Arrow batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash uint64 keys with the SplitMix64 finalizer, a bijection with full avalanche."""
    keys = (keys ^ (keys >> 30)) * _MIX_MULTIPLIERS[0]
    keys ^= keys >> 27
    keys *= _MIX_MULTIPLIERS[1]
    keys ^= keys >> 31
    return keys


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(keys: np.ndarray, *extra_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    for key_column in extra_keys:
        is_start[1:] |= key_column[1:] != key_column[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts``."""
    return np.diff(starts, append=total)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    sorted_keys = np.sort(keys)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts], run_lengths(starts, len(keys))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total weight exceeds ``limit`` by at most one row."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Ragged(NamedTuple):
    """An array of variable-length rows; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list column, treating nulls as empty rows."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build from values and their ``row_indices``, which must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def stacked(cls, parts: list["Ragged"]) -> "Ragged":
        """Stack integer-valued ragged arrays vertically."""
        empty = np.empty(0, np.int64)
        values = np.concatenate([empty, *(part.values for part in parts)])
        return cls(
            values,
            lengths_to_offsets(
                np.concatenate([empty, *(part.lengths for part in parts)])
            ),
        )

    @classmethod
    def side_by_side(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate the corresponding rows of ``parts``, which must have the same row count."""
        offsets = sum(part.offsets for part in parts)
        values = np.empty(offsets[-1], parts[0].values.dtype)
        write_offsets = offsets[:-1]
        for part in parts:
            values[concat_ranges(write_offsets, part.lengths)] = part.values
            write_offsets = write_offsets + part.lengths
        return cls(values, offsets)

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the row count."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc`` (sum by default), returning zero for empty rows."""
        nonempty_rows = np.flatnonzero(self.lengths)
        reduced = ufunc.reduceat(self.values, self.offsets[nonempty_rows])
        result = np.zeros(self.rows, reduced.dtype)
        result[nonempty_rows] = reduced
        return result

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class SparseRows(NamedTuple):
    """Sparse row vectors, stored as each row's distinct term ids and their weights."""

    terms: Ragged
    weights: np.ndarray

    @classmethod
    def counting(cls, *parts: Ragged) -> "SparseRows":
        """Compute per-row term frequencies across all ``parts``. Term ids must be below 2**32."""
        pairs, counts = tally(
            np.concatenate([part.owners << 32 | part.values for part in parts])
        )
        return cls(
            Ragged.from_owners(pairs & 0xFFFFFFFF, pairs >> 32, parts[0].rows), counts
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.terms.take(row_indices),
            self.terms.holding(self.weights).take(row_indices).values,
        )

    def unit_length(self) -> "SparseRows":
        norms = np.sqrt(self.terms.holding(self.weights**2).reduce())
        return SparseRows(
            self.terms, self.weights / np.repeat(norms, self.terms.lengths)
        )


class KeyIndex:
    """A linear-probing hash table for vectorized lookups of 64-bit keys.

    Keys must be distinct. Earlier keys need fewer probes, so frequent keys should come first.
    """

    def __init__(self, keys: np.ndarray):
        bits = max((3 * len(keys)).bit_length(), 16)
        self._shift = np.uint64(64 - bits)
        # Append a sentinel key so that the -1 stored in empty slots is a valid index.
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._slots = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(keys))[::-1]
        slots = self._home(self._keys[pending])
        while len(pending):
            is_empty = self._slots[slots] < 0
            self._slots[slots[is_empty]] = pending[is_empty]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = self._after(slots[is_collision])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position among the indexed keys, or -1 if it is missing."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        indices = self._slots.take(slots)
        pending = np.flatnonzero((self._keys.take(indices) != keys) & (indices >= 0))
        slots = slots[pending]
        while len(pending):
            slots = self._after(slots)
            indices[pending] = candidates = self._slots[slots]
            is_collision = (self._keys[candidates] != keys[pending]) & (candidates >= 0)
            pending = pending[is_collision]
            slots = slots[is_collision]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
