"""Banded alignment, based on Ukkonen, "Algorithms for approximate string matching" (1985)."""

import numpy as np

_MAX_BATCH_CELLS = 1 << 20


def is_within_edit_distance(source: np.ndarray, target: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Elements are 64-bit hashes. For each edit count, track the furthest row reached on each
    diagonal of the alignment matrix, restricted to the band that can still reach the final cell.
    The cost is quadratic in the edit distance rather than in the sequence lengths.
    """
    num_rows, num_cols = len(source), len(target)
    final_diagonal = num_cols - num_rows
    if abs(final_diagonal) > limit:
        return False
    # Make all elements even, so that two distinct odd sentinels terminate every run of matches.
    source = np.append(source << np.uint64(1), np.uint64(1))
    target = np.append(target << np.uint64(1), np.uint64(3))
    furthest_rows = np.full(2 * limit + 3, -num_rows - 2)
    furthest_rows[0] = -1
    for edits in range(limit + 1):
        remaining_edits = limit - edits
        band = np.arange(
            max(-edits, final_diagonal - remaining_edits, -num_rows),
            min(edits, final_diagonal + remaining_edits, num_cols) + 1,
        )
        rows = np.maximum(
            np.maximum(furthest_rows[band], furthest_rows[band + 1]) + 1,
            furthest_rows[band - 1],
        )
        rows = np.minimum(rows, np.minimum(num_rows, num_cols - band))
        furthest_rows[band] = rows = _extend_diagonal_matches(
            source, target, rows, band
        )
        if (np.maximum(num_rows, num_cols - band) - rows).min() <= remaining_edits:
            return True
    return False


def _extend_diagonal_matches(
    source: np.ndarray, target: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    active = np.flatnonzero(source[rows] == target[rows + diagonals])
    window_size = 16
    while len(active):
        window_size = min(4 * window_size, _MAX_BATCH_CELLS // len(active) + 1)
        source_indices = rows[active, None] + np.arange(window_size)
        target_indices = source_indices + diagonals[active, None]
        matches = source.take(source_indices, mode="clip") == target.take(
            target_indices, mode="clip"
        )
        all_match = matches.all(axis=1)
        rows[active] += np.where(all_match, window_size, matches.argmin(axis=1))
        active = active[all_match]
    return rows
