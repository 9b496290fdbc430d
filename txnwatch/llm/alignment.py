"""Banded edit distance for sequences that are expected to be similar."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def banded_edit_distance(
    first: Sequence[Hashable], second: Sequence[Hashable], band: int
) -> int:
    """Return the edit distance if it is at most `band`, and otherwise an upper bound.

    Only diagonals reachable by a path of cost `band` are computed. Each column of the DP matrix is
    encoded as two bit vectors, its positive and negative vertical deltas, following Myers, "A Fast
    Bit-Vector Algorithm for Approximate String Matching" (1999). Both shift down with the band.
    """
    rows, columns = sorted((first, second), key=len)
    length_diff = len(columns) - len(rows)
    slack = max(band - length_diff, 0) // 2
    height = min(length_diff + 2 * slack + 1, len(rows))
    if not height:
        return length_diff
    band_mask = (1 << height) - 1
    bottom_row_bit = 1 << (height - 1)
    vert_pos, vert_neg = band_mask, 0
    top = cost_above = 0

    # Map each symbol to a start row and a bitmask of its occurrences, relative to that row.
    match_masks: dict[Hashable, tuple[int, int]] = {}

    def add_row(row: int) -> None:
        start, bits = match_masks.get(rows[row], (row, 0))
        if start < top:
            bits >>= top - start
            start = top if bits else row
        match_masks[rows[row]] = start, bits | 1 << (row - start)

    for row in range(height):
        add_row(row)
    max_top = len(rows) - height
    for column, symbol in enumerate(columns):
        if column > length_diff + slack and top < max_top:
            cost_above += (vert_pos & 1) - (vert_neg & 1)
            vert_pos, vert_neg, top = (
                vert_pos >> 1 | bottom_row_bit,
                vert_neg >> 1,
                top + 1,
            )
            add_row(top + height - 1)
        start, bits = match_masks.get(symbol, (top, 0))
        match_or_neg = (
            bits << (start - top) if start >= top else bits >> (top - start)
        ) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = (vert_neg | band_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_neg = horiz_pos & diag_zero & band_mask
        vert_pos = (horiz_neg | band_mask ^ (horiz_pos | diag_zero)) & band_mask
        cost_above += 1
    return cost_above + vert_pos.bit_count() - vert_neg.bit_count()
