"""Blockwise suffix sorting with a difference cover, after Kärkkäinen, "Fast BWT in Small Space" (2007).

Only the suffixes in the cover sample, 5 positions in every 21, are ranked against each other. For any two
suffixes there is a shift of less than 21 bytes that moves both to sampled positions. Suffixes with the same
first 21 bytes can therefore be ordered by comparing two ranks, however long their common prefix is, and each
bucket of the suffix array can be sorted independently and then discarded.
"""

from collections.abc import Callable, Iterator

import numpy as np

from ticketrail.llm.arrays import concat_ranges, find_runs

# A perfect difference set: every non-zero residue is the difference of exactly one pair of its members.
PERIOD = 21
COVER = np.array([0, 1, 4, 14, 16])

BUCKET_SUFFIXES = 2**17
_WORD = 8


class _SuffixOrder:
    """A suffix ordering that is refined one sort key at a time and tracks the runs that are still tied."""

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self._starts_run = np.zeros(len(suffixes) + 1, bool)
        self._starts_run[[0, -1]] = True

    def ties(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that are tied with a neighbour, and the start index of each one's run."""
        indices = np.flatnonzero(~(self._starts_run[:-1] & self._starts_run[1:]))
        return indices, self.run_of(indices)

    def run_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the run start for each of ``indices``, which must cover complete runs."""
        return np.maximum.accumulate(np.where(self._starts_run[indices], indices, 0))

    def refine(self, key_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sort the tied runs by another key and return the indices that were sorted."""
        indices, run_starts = self.ties()
        keys = key_fn(self.suffixes[indices])
        permutation = np.lexsort((keys, run_starts))
        keys = keys[permutation]
        self.suffixes[indices] = self.suffixes[indices[permutation]]
        self._starts_run[indices[1:]] |= keys[1:] != keys[:-1]
        return indices


class SuffixSorter:
    """Sorts the suffixes of a text using the precomputed ranks of its difference cover sample."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        padded = np.concatenate([text, np.zeros(PERIOD + _WORD, np.uint8)])
        self._words = np.ndarray(self._size + PERIOD, ">u8", padded, strides=(1,))
        self._slots = np.searchsorted(COVER, np.arange(PERIOD))
        self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions, one bucket at a time.

        Splitters are the leading words of evenly spaced suffixes, so suffixes with the same first 8 bytes share a bucket.
        """
        leading_words = self._word(suffixes)
        step = max(1, bucket_suffixes // 64)
        splitters = np.unique(
            np.sort(leading_words[::step])[:: bucket_suffixes // step]
        )
        bucket_ids = np.searchsorted(splitters, leading_words, "right")
        for bucket in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._resolve_ties(self._by_prefix(suffixes[bucket_ids == bucket]))

    def continues(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix shares its first ``length`` bytes (at least 8) with the previous suffix."""
        matches_previous = np.arange(len(suffixes)) > 0
        for offset in [*range(0, length - _WORD, _WORD), length - _WORD]:
            words = self._word(suffixes + offset)
            matches_previous[1:] &= words[1:] == words[:-1]
        return matches_previous

    def _word(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)

    def _by_prefix(self, suffixes: np.ndarray) -> _SuffixOrder:
        order = _SuffixOrder(suffixes)
        for offset in range(0, PERIOD, _WORD):
            order.refine(
                lambda tied_suffixes, offset=offset: self._word(tied_suffixes + offset)
            )
        return order

    def _slot(self, sample_positions: np.ndarray) -> np.ndarray:
        period, residue = np.divmod(sample_positions, PERIOD)
        return period * len(COVER) + self._slots[residue]

    def _rank(self, sample_positions: np.ndarray) -> np.ndarray:
        """Look up ranks. Past the end of the text they are negative and decreasing, so shorter suffixes sort first."""
        stored_ranks = self._ranks.take(self._slot(sample_positions), mode="clip")
        return np.where(
            sample_positions < self._size,
            stored_ranks,
            self._size - 1 - sample_positions,
        )

    def _rank_sample(self) -> None:
        """Rank the sample by prefix doubling. Steps are multiples of the period, so lookups stay within the sample."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + COVER).ravel()
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        order = self._by_prefix(sample[sample < self._size])
        changed, step = np.arange(len(order.suffixes)), PERIOD
        while len(changed):
            self._ranks[self._slot(order.suffixes[changed])] = order.run_of(changed)
            changed = order.refine(
                lambda tied_suffixes, step=step: self._rank(tied_suffixes + step)
            )
            step *= 2

    def _resolve_ties(self, order: _SuffixOrder) -> np.ndarray:
        """Move each tied suffix to its final index by counting the smaller suffixes in its run.

        A suffix reaches a sampled position at five shifts. It shares exactly one of them with a suffix of a different
        residue, and all five with a suffix of the same residue, so the four extra counts are subtracted.
        """
        indices, run_starts = order.ties()
        tied_suffixes = order.suffixes[indices]
        shifts = (COVER[:, None] - tied_suffixes) % PERIOD
        group_ids = run_starts * PERIOD + shifts
        ranks = self._rank(tied_suffixes + shifts)
        smaller_counts = (
            _count_smaller(group_ids.ravel(), ranks.ravel())
            .reshape(shifts.shape)
            .sum(axis=0)
        )
        smaller_counts -= (len(COVER) - 1) * _count_smaller(group_ids[0], ranks[0])
        order.suffixes[run_starts + smaller_counts] = tied_suffixes
        return order.suffixes


def _count_smaller(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    order = np.argsort((group_ids << 32) + ranks)
    smaller_counts = np.empty_like(order)
    smaller_counts[order] = concat_ranges(0, find_runs(group_ids[order])[1])
    return smaller_counts
