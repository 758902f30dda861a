"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ticketrail.llm.words import span_hashes


class Tile(NamedTuple):
    """A contiguous span of tokens shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """The tokens of the pattern or text, with a ``marked`` mask for those already covered by a tile."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = np.asarray(tokens, np.uint64)
        self.marked = np.zeros(len(tokens), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and Karp-Rabin hash of every window of unmarked tokens."""
        marked_cumsum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, span_hashes(self.tokens, starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked.

        No existing tile is shorter than the window, so any overlapping tile must cover one of its endpoints.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Repeatedly tile the longest common span of unmarked tokens until no match of ``min_length`` remains.

    Ties are broken by earliest position in the pattern, then in the text. Tiles never overlap and may appear in
    any order, so reordered passages still match.

    Each scan compares the hashes of all windows of one length, and binary search finds the longest matching length.
    Matching pairs are never enumerated, so two runs of one repeated token cost the sum of their lengths rather
    than the product.
    """
    max_length = min(len(pattern), len(text))
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    while length := _find_longest_match_length(
        *sequences, range(max_length, min_length - 1, -1)
    ):
        tiles += _mark_tiles(*sequences, length)
        max_length = min(length - 1, np.count_nonzero(~sequences[0].marked))
    return tiles


def _find_longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, lengths: range
) -> int:
    """Return the first of the descending ``lengths`` at which two unmarked windows share a hash, or 0."""

    def has_match(length: int) -> bool:
        return bool(np.isin(pattern.windows(length)[1], text.windows(length)[1]).any())

    # Most leaked passages match in full, so try the maximum length before the binary search.
    index = (
        0
        if not lengths or has_match(lengths[0])
        else bisect_left(lengths, True, 1, key=has_match)
    )
    return lengths[index] if index < len(lengths) else 0


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Tile]:
    """Match each unmarked pattern window to the first equal unmarked text window, mark both and yield the tile."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    order = np.argsort(text_hashes, kind="stable")
    lows, highs = (
        np.searchsorted(text_hashes, pattern_hashes, side, order)
        for side in ("left", "right")
    )
    text_starts, cursors = text_starts[order], {}
    for pattern_start, low, high in np.column_stack([pattern_starts, lows, highs])[
        lows < highs
    ].tolist():
        if not pattern.is_free(pattern_start, length):
            continue
        while cursors.setdefault(low, low) < high and not text.is_free(
            text_starts[cursors[low]], length
        ):
            cursors[low] += 1
        window = pattern.tokens[pattern_start : pattern_start + length]
        for text_start in text_starts[cursors[low] : high]:
            if text.is_free(text_start, length) and np.array_equal(
                window, text.tokens[text_start : text_start + length]
            ):
                pattern.marked[pattern_start : pattern_start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                yield Tile(pattern_start, int(text_start), length)
                break
