"""Banded edit distance and local alignment for sequences of word hashes."""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 12
_MAX_CELLS_PER_BATCH = 1 << 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`.

    Near-duplicates align close to the main diagonal, so a narrow band is tried first. It is widened until it covers
    every alignment within `max_edits`, so the result is exact.
    """
    shorter, longer = sorted((left, right), key=len)
    max_margin = (max_edits - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    margin = min(_INITIAL_BAND_MARGIN, max_margin)
    while not _aligns_in_band(shorter, longer, margin, max_edits):
        if margin == max_margin:
            return False
        margin = min(16 * margin, max_margin)
    return True


def _aligns_in_band(
    shorter: np.ndarray, longer: np.ndarray, margin: int, max_edits: int
) -> bool:
    """Run Myers' bit-vector edit distance on a sliding band (Hyyrö, 2003). Each bit represents one diagonal."""
    edits = len(longer) - len(shorter)
    width = edits + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (edits + margin)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _iter_match_bitmasks(shorter, longer, margin, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            edits += 1
            if edits > max_edits:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        diag_shifted = diag_zero >> 1
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_shifted | horiz_pos))
        vert_neg = diag_shifted & horiz_pos
    return True


def _iter_match_bitmasks(
    shorter: np.ndarray, longer: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask for each item of `shorter`, marking the band diagonals on which `longer` has the same item."""
    windows = sliding_window_view(np.pad(longer, (margin, margin + 1)), width)
    in_bounds = sliding_window_view(
        np.pad(np.ones(len(longer), bool), (margin, margin + 1)), width
    )
    batch_size = max(1, _MAX_CELLS_PER_BATCH // width)
    for start in range(0, len(shorter), batch_size):
        batch = slice(start, min(start + batch_size, len(shorter)))
        bits = np.packbits(
            (windows[batch] == shorter[batch, None]) & in_bounds[batch],
            axis=1,
            bitorder="little",
        )
        for row in np.frombuffer(bits.tobytes(), f"V{bits.shape[1]}").tolist():
            yield int.from_bytes(row, "little")


def find_best_local_alignment(
    pattern: Sequence[int], text: Sequence[int], low: int, high: int
) -> list[tuple[int, int]]:
    """Run Smith-Waterman on diagonals `low` to `high`, where a diagonal is text position minus pattern position.

    Returns the matched (pattern position, text position) pairs of the best alignment, in order.
    """
    empty_cell = (0, None)
    best = empty_cell
    previous_row: dict[int, tuple] = {}
    for row, item in enumerate(pattern):
        current_row = {}
        for column in range(max(0, row + low), min(len(text), row + high + 1)):
            score, path = previous_row.get(column - 1, empty_cell)
            cell = (
                (score + _MATCH, (row, column, path))
                if item == text[column]
                else (score + _MISMATCH, path)
            )
            for score, path in (
                previous_row.get(column, empty_cell),
                current_row.get(column - 1, empty_cell),
            ):
                if score + _GAP > cell[0]:
                    cell = (score + _GAP, path)
            if cell[0] > 0:
                current_row[column] = cell
                if cell[0] > best[0]:
                    best = cell
        previous_row = current_row
    matched, path = [], best[1]
    while path:
        row, column, path = path
        matched.append((row, column))
    return matched[::-1]
