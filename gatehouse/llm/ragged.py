"""Ragged arrays: variable-length lists in one flat array, so each NumPy call covers thousands of documents."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.append(0, np.cumsum(lengths, dtype=np.int64)))

    @classmethod
    def of_rows(cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int) -> "Ragged":
        """Group values by row index, preserving their order within each row."""
        return cls.of_lengths(
            values[np.argsort(row_ids, kind="stable")],
            np.bincount(row_ids, minlength=n_rows),
        )

    @classmethod
    def of_arrow(cls, lists: pa.ChunkedArray) -> "Ragged":
        lists = lists.combine_chunks()
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_ids: np.ndarray) -> "Ragged":
        indices = ranges(self.offsets[row_ids], self.offsets[row_ids + 1])
        return indices.holding(self.values[indices.values])

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with `ufunc` (sum by default). Empty rows yield 0."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        results = np.zeros(len(self), reduced.dtype)
        results[non_empty] = reduced
        return results

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        return self.holding(values).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def to_arrow(self, values: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, optionally substituting `values` for the stored values."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values if values is None else values
        )


def ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each half-open range [start, end)."""
    lengths = np.maximum(ends - starts, 0)
    values = np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )
    return Ragged.of_lengths(values, lengths)


def ngram_hashes(hashes: Ragged, n: int) -> Ragged:
    """Hash every n-gram in each row. Non-empty rows shorter than `n` are zero-padded to a single n-gram."""
    lengths = hashes.lengths
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    padded = Ragged.of_lengths(
        np.insert(hashes.values, np.repeat(hashes.offsets[1:], padding), 0),
        lengths + padding,
    )
    ngrams = np.zeros(max(len(padded.values) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngrams += padded.values[offset : offset + len(ngrams)]
        ngrams *= HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    starts = ranges(padded.offsets[:-1], padded.offsets[1:] - n + 1)
    return starts.holding(ngrams[starts.values])


def find_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
