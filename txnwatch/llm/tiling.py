"""Greedy string tiling with running Karp-Rabin matching.

Based on Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from __future__ import annotations

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from txnwatch.llm.words import rolling_hashes


class Tile(NamedTuple):
    """A span of `length` words shared by a pattern and a text, with its start offset in each."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Greedily tile the longest common unmarked spans of at least `min_match` words.

    Tiles never overlap and may appear in any order in the text. Ties in length are broken by the
    earliest position in the pattern, then the earliest position in the text.
    """
    sequences = _MarkedSequence(pattern), _MarkedSequence(text)
    tiles: list[Tile] = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match_length(*sequences, min_match, max_length):
        tiles += _mark_matches(*sequences, length)
        max_length = length - 1
    return tiles


class _MarkedSequence:
    """The words of a pattern or text, with a mask of those already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of `length` unmarked words."""
        marked_cumsum = np.concatenate(([0], np.cumsum(self.marked)))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, rolling_hashes(self.words, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the span is unmarked.

        No existing tile is shorter than the span, so checking its endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def _longest_match_length(
    pattern: _MarkedSequence, text: _MarkedSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the longest length at which unmarked windows share a hash, or return 0."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        pattern_hashes = set(pattern.windows(length)[1].tolist())
        if pattern_hashes.isdisjoint(text.windows(length)[1].tolist()):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return best_length


def _mark_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, length: int
) -> list[Tile]:
    text_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(
        *(values.tolist() for values in text.windows(length))
    ):
        text_starts_by_hash[window_hash].append(start)
    tiles = []
    for start, window_hash in zip(
        *(values.tolist() for values in pattern.windows(length))
    ):
        pattern_span = slice(start, start + length)
        while text_starts_by_hash[window_hash] and pattern.is_free(start, length):
            text_start = text_starts_by_hash[window_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if (
                text.is_free(text_start, length)
                and (pattern.words[pattern_span] == text.words[text_span]).all()
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
