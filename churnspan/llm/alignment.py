"""Pairwise alignment of sequences of 64-bit items."""

import numpy as np

from churnspan.llm.words import mix64

_STRIPE = 4096


def label_occurrences(items: np.ndarray) -> np.ndarray:
    """Make duplicate items distinct by adding a hash of each item's occurrence index."""
    order = np.argsort(items, kind="stable")
    ordered = items[order]
    repeats = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if not len(repeats):
        return items
    labelled = items.copy()
    labelled[order[repeats]] += mix64(
        (repeats - np.searchsorted(ordered, ordered[repeats])).astype(np.uint64)
    )
    return labelled


def aligned_items(first: np.ndarray, second: np.ndarray, max_gaps: int) -> int:
    """Return the length of the longest common subsequence (LCS), if it leaves at most ``max_gaps`` items unmatched.

    Otherwise the result is a lower bound, as only the diagonal band reachable within ``max_gaps`` is searched.
    Each row of the DP table is a bit vector (Crochemore et al. 2001), processed in stripes to bound memory use.
    """
    rows, columns = first.tolist(), second.tolist()
    max_row_gaps = (max_gaps + len(rows) - len(columns)) // 2
    max_column_gaps = (max_gaps - len(rows) + len(columns)) // 2
    carries = bytearray(len(rows))
    lcs_length = 0
    for start in range(0, len(columns), _STRIPE):
        stripe = columns[start : start + _STRIPE]
        width = len(stripe)
        match_masks: dict[int, int] = {}
        for position, item in enumerate(stripe):
            match_masks[item] = match_masks.get(item, 0) | 1 << position
        unmatched = full_mask = (1 << width) - 1
        for row in range(
            max(0, start - max_column_gaps),
            min(len(rows), start + width + max_row_gaps),
        ):
            matches = unmatched & match_masks.get(rows[row], 0)
            if matches or carries[row]:
                total = unmatched + matches + carries[row]
                carries[row] = total >> width
                unmatched = (total | unmatched - matches) & full_mask
        lcs_length += width - unmatched.bit_count()
    return lcs_length
