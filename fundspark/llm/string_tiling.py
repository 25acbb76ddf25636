"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), on token hashes."""

from typing import NamedTuple

import numpy as np

from fundspark.llm.text import rolling_hashes


class Tile(NamedTuple):
    """A contiguous token span shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are marked (already covered by a tile)."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.marked = np.zeros(len(hashes), bool)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and rolling hashes of all unmarked spans of `length` tokens."""
        marked_counts = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts, rolling_hashes(self.hashes, length)[starts]

    def is_free(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()


def _find_longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, low: int, high: int
) -> int:
    """Binary search for the longest unmarked hash match's length; below `low` if there is none."""
    while low <= high:
        length = (low + high) // 2
        if np.isin(text.free_runs(length)[1], pattern.free_runs(length)[1]).any():
            low = length + 1
        else:
            high = length - 1
    return high


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    """Mark and return matches of `length` tokens that overlap no existing tile, left to right."""
    pattern_starts, pattern_hashes = pattern.free_runs(length)
    text_starts, text_hashes = text.free_runs(length)
    tiles = []
    for start, target_hash in zip(pattern_starts.tolist(), pattern_hashes):
        if not pattern.is_free(start, length):
            continue
        span = pattern.hashes[start : start + length]
        for text_start in text_starts[text_hashes == target_hash].tolist():
            if text.is_free(text_start, length) and np.array_equal(
                text.hashes[text_start : text_start + length], span
            ):
                pattern.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles


def greedy_string_tiling(
    pattern_hashes: np.ndarray, text_hashes: np.ndarray, min_match: int
) -> list[Tile]:
    """Cover the pattern with matches of at least `min_match` tokens, longest first.

    Tiles never overlap in either sequence. Ties are broken by earliest position in the pattern,
    then by earliest position in the text.
    """
    pattern = _TokenSequence(pattern_hashes)
    text = _TokenSequence(text_hashes)
    tiles = []
    max_length = min(len(pattern_hashes), len(text_hashes))
    while (
        length := _find_longest_match_length(pattern, text, min_match, max_length)
    ) >= min_match:
        tiles += _mark_tiles(pattern, text, length)
        max_length = min(length - 1, int(np.count_nonzero(~pattern.marked)))
    return tiles
