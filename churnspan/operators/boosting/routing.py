"""Vectorised decision tree traversal for a batch of rows."""

from collections.abc import Callable, Hashable, Sequence

import numpy as np


class LeafRouter:
    """Assigns a batch of rows to leaves. ``goes_right`` returns a mask of the rows that satisfy a split condition.

    Row sets are stored as bitsets, and results are cached so a condition shared by several trees is evaluated once.
    """

    def __init__(self, n_rows: int, goes_right: Callable[[Hashable], np.ndarray]):
        self._n_rows = n_rows
        self._goes_right = goes_right
        self._meeting = {}

    def leaves(self, splits: Sequence[tuple[int, Hashable]]) -> np.ndarray:
        """Return each row's leaf. Rows start in leaf 0; the k-th (leaf, condition) moves that leaf's matches to k."""
        return self._numbers(self._members(splits))

    def places(
        self, splits: Sequence[tuple[int, Hashable]], leaves: Sequence[int]
    ) -> np.ndarray:
        """Return the 1-based position of each row's leaf in ``leaves``, or 0 for rows in other leaves."""
        bitsets = self._members(splits)
        selected = self._empty_sets(len(leaves))
        selected[1 : len(leaves) + 1] = bitsets[leaves]
        return self._numbers(selected)

    def taking(self, path: Sequence[tuple[Hashable, bool]]) -> np.ndarray:
        """Return a 0/1 mask of the rows that follow a decision path, given as (condition, is_right) pairs."""
        branch_masks = [
            self._rows_meeting(condition) ^ np.uint8(0 if is_right else 0xFF)
            for condition, is_right in path
        ]
        return np.unpackbits(np.bitwise_and.reduce(branch_masks), count=self._n_rows)

    def _empty_sets(self, max_index: int) -> np.ndarray:
        return np.zeros(
            (1 << max_index.bit_length(), (self._n_rows + 7) // 8), np.uint8
        )

    def _members(self, splits: Sequence[tuple[int, Hashable]]) -> np.ndarray:
        bitsets = self._empty_sets(len(splits))
        bitsets[0] = 0xFF
        for (leaf, condition), right_rows in zip(splits, bitsets[1:]):
            left_rows = bitsets[leaf]
            left_rows ^= np.bitwise_and(
                left_rows, self._rows_meeting(condition), out=right_rows
            )
        return bitsets

    def _numbers(self, bitsets: np.ndarray) -> np.ndarray:
        # Decode each row's bitset index, most significant bit first, by ORing the upper half into the lower half.
        indices = np.zeros(self._n_rows, np.min_scalar_type(len(bitsets) - 1))
        while half := len(bitsets) // 2:
            indices += indices + np.unpackbits(
                np.bitwise_or.reduce(bitsets[half:]), count=self._n_rows
            )
            bitsets = np.bitwise_or(bitsets[:half], bitsets[half:], out=bitsets[:half])
        return indices

    def _rows_meeting(self, condition: Hashable) -> np.ndarray:
        if condition not in self._meeting:
            self._meeting[condition] = np.packbits(self._goes_right(condition))
        return self._meeting[condition]
