"""Wu-Manber (1994) multi-pattern matching over word tokens instead of characters.

A pattern-length window slides over the text. The block of tokens at the end of the window is looked up in a shift
table to determine how far to advance. When the shift is zero, the window is compared with the patterns in that
suffix's hash bucket. To vectorise with numpy, the text is split into lanes whose windows advance together.
"""

from dataclasses import dataclass

import numpy as np

from gatehouse.llm.ragged import HASH_MULTIPLIER, ranges

_BLOCK_LETTERS = 3
_LANE_LETTERS = 256


@dataclass(frozen=True)
class Patterns:
    """A compiled set of equal-length patterns. Pattern p is `letters[starts[p]:starts[p] + length]`.

    `keys` holds the sorted (suffix, prefix) hashes of the patterns, and `order` holds the pattern index for each
    key. Each suffix bucket is therefore a contiguous range of keys, which the prefix hash narrows further.
    """

    letters: np.ndarray
    starts: np.ndarray
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @classmethod
    def compile(cls, tokens: np.ndarray, starts: np.ndarray, length: int) -> "Patterns":
        block_size = _block_size(length)
        max_shift = length - block_size + 1
        table_size = 1 << (8 * min(len(starts) * max_shift, len(tokens))).bit_length()
        shifts = np.full(table_size, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            shifts[_block_hashes(tokens, starts + offset, block_size) % table_size] = (
                length - block_size - offset
            )
        keys = _hash_keys(tokens, starts, length)
        order = np.argsort(keys)
        return cls(
            tokens,
            starts.astype(np.int32),
            length,
            shifts,
            keys[order],
            order.astype(np.int32),
        )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        candidates = self.stops(text)
        keys = _hash_keys(text, candidates, self.length)
        buckets = ranges(
            np.searchsorted(self.keys, keys, "left"),
            np.searchsorted(self.keys, keys, "right"),
        )
        positions = candidates[buckets.rows]
        pattern_ids = self.order[buckets.values]
        for offset in range(self.length):
            is_match = (
                text[positions + offset]
                == self.letters[self.starts[pattern_ids] + offset]
            )
            positions = positions[is_match]
            pattern_ids = pattern_ids[is_match]
        return positions, pattern_ids

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot rule out."""
        block_size = _block_size(self.length)
        n_windows = len(text) - self.length + 1
        starts = np.arange(0, n_windows, _LANE_LETTERS)
        lane_ends = np.minimum(starts + _LANE_LETTERS, n_windows)
        candidates = [starts[:0]]
        while len(starts):
            shifts = self.shifts[
                _block_hashes(text, starts + self.length - block_size, block_size)
                % len(self.shifts)
            ]
            candidates.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            in_lane = starts < lane_ends
            starts = starts[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidates)


def _block_size(length: int) -> int:
    return min(_BLOCK_LETTERS, (length + 1) // 2)


def _block_hashes(
    tokens: np.ndarray, starts: np.ndarray, block_size: int
) -> np.ndarray:
    """Return a 32-bit hash of the block at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(block_size):
        hashes = (hashes + tokens[starts + offset].astype(np.uint64)) * HASH_MULTIPLIER
    return hashes >> np.uint64(32)


def _hash_keys(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    block_size = _block_size(length)
    suffix_hashes = _block_hashes(tokens, starts + length - block_size, block_size)
    return suffix_hashes << np.uint64(32) | _block_hashes(
        tokens, starts, length - block_size
    )
