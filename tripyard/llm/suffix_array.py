"""Suffix arrays over one shard of words, built and searched with vectorised operations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """The pattern suffixes at ``starts`` match at ``order[low:high]`` for ``length`` symbols."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``symbols``, with the sorted suffixes' start positions in ``order``.

    Symbols must be integers in ``[0, len(symbols))``, and the last must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        rank = symbols.astype(np.int64)
        tied = np.arange(size)
        prefix_length = 1
        while len(tied):
            suffixes = self.order[tied]
            keys = rank[suffixes] * size + rank.take(
                suffixes + prefix_length, mode="clip"
            )
            sort_order = np.argsort(keys)
            suffixes = suffixes[sort_order]
            keys = keys[sort_order]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            self.order[tied] = suffixes
            rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_length *= 2

    def search(self, pattern: np.ndarray, prune_after: int) -> Iterator[Matches]:
        """Binary-search every suffix of ``pattern``, one symbol at a time, until none match.

        A negative symbol matches nothing, and the pattern must end with one. Beyond ``prune_after``
        symbols, a suffix is pruned if it occurs only inside the previous suffix's matches, so a
        long match is extended once instead of from each of its words.
        """
        starts = np.arange(len(pattern))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            targets = pattern[starts + length]
            occurrences = high - low
            low = self._first_at_least(targets, low, high, length)
            high = self._first_at_least(targets + 1, low, high, length)
            found = low < high
            if length >= prune_after:
                found[1:] &= (np.diff(starts) > 1) | (
                    (high - low)[:-1] < occurrences[1:]
                )
            starts = starts[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield Matches(length, starts, low, high)

    def _first_at_least(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            below_target = self.symbols[self.order[middle] + offset] < targets[pending]
            low[pending[below_target]] = middle[below_target] + 1
            high[pending[~below_target]] = middle[~below_target]
            pending = pending[low[pending] < high[pending]]
        return low
