"""A bidirectional FM-index over word ids for enumerating and counting short phrases (n-grams).

A phrase maps to an interval in the text's suffix array and an equally sized interval in that of the
reversed text. The forward Burrows-Wheeler transform (BWT) extends it to the left and the reverse
BWT to the right, and each step keeps both intervals in sync (Lam et al., 2009). The text itself is
not stored. All phrases of the same length are extended in a single pass over the BWT.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from dialgraph.llm.suffixes import sort_suffixes

BREAK = 0
LEFT, RIGHT = 0, 1


class Phrases(NamedTuple):
    """Distinct phrases of the same length, one per column.

    ``words`` has one row per position. ``lows`` has one row per side, holding the lower bound of
    the phrase's interval in the BWT that extends it to that side.
    """

    words: np.ndarray
    lows: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> "Phrases":
        return Phrases(*(array.take(indices, axis=-1) for array in self))


class BidirectionalIndex:
    """An index of phrases of up to ``depth`` word ids. Phrases never span a ``BREAK``."""

    def __init__(self, symbols: np.ndarray, depth: int):
        symbols = np.pad(symbols.astype(np.int32), 1, constant_values=BREAK)
        self._depth = depth
        self._totals = np.bincount(symbols).astype(np.int32)
        self._first_column = np.repeat(
            np.arange(len(self._totals), dtype=np.int32), self._totals
        )
        transforms = [
            _burrows_wheeler_transform(text, depth) for text in (symbols, symbols[::-1])
        ]
        # The inverse of the last-to-first mapping: the row that each row extends by one symbol.
        self._sources = [_stable_argsort(transform) for transform in transforms]
        self._words_before = [
            _prefix_sum(transform != BREAK) for transform in transforms
        ]

    def phrases(self) -> Iterator[Phrases]:
        """Yield all phrases of 1, 2, ... ``depth`` words, extending left and right alternately."""
        words = np.flatnonzero(self._totals[1:]).astype(np.int32) + 1
        lows = _prefix_sum(self._totals)[words]
        current = Phrases(words[None], np.array([lows, lows]), self._totals[words])
        yield current
        for length in range(1, self._depth):
            yield (current := self.extended(current, LEFT if length % 2 else RIGHT))

    def extended(self, phrases: Phrases, side: int) -> Phrases:
        """Return all one-word extensions of ``phrases`` on ``side`` that occur in the text."""
        deltas = np.zeros(len(self._first_column) + 1, np.int32)
        phrase_ids = np.arange(1, len(phrases.counts) + 1, dtype=np.int32)
        deltas[phrases.lows[side]] = phrase_ids
        deltas[phrases.lows[side] + phrases.counts] -= phrase_ids
        source_ids = np.cumsum(deltas, dtype=np.int32).take(self._sources[side])
        source_ids[: self._totals[BREAK]] = 0

        is_boundary = (np.diff(source_ids) != 0) | (np.diff(self._first_column) != 0)
        starts = np.flatnonzero(is_boundary).astype(np.int32) + 1
        sizes = np.diff(starts, append=np.int32(len(source_ids)))
        parents = source_ids.take(starts) - 1
        order = _stable_argsort(parents)[np.count_nonzero(parents < 0) :]
        starts, sizes, parents = (
            array.take(order) for array in (starts, sizes, parents)
        )

        # On the opposite side, a phrase's extensions occupy the end of its interval, sorted by the
        # added word; occurrences adjacent to a break come first.
        offsets = _prefix_sum(sizes)
        group_ends = offsets[np.cumsum(np.bincount(parents, minlength=len(phrase_ids)))]
        shifts = phrases.lows[1 - side] + phrases.counts - group_ends
        lows = [starts, shifts.take(parents) + offsets[:-1]]
        words = [self._first_column.take(starts), phrases.words.take(parents, axis=1)]
        direction = 1 if side == LEFT else -1
        return Phrases(
            np.vstack(words[::direction]), np.array(lows[::direction]), sizes
        )

    def extensions(self, phrases: Phrases, side: int) -> np.ndarray:
        """Count the occurrences of each phrase that have an adjacent word on ``side``."""
        prefix_counts = self._words_before[side]
        lows = phrases.lows[side]
        return prefix_counts[lows + phrases.counts] - prefix_counts[lows]


def _burrows_wheeler_transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the symbol before each sorted suffix. Only the first ``depth`` symbols need sorting."""
    *_, (order, _) = islice(sort_suffixes(symbols), (depth - 1).bit_length() + 1)
    return symbols[order - 1]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of 32-bit values using a plain sort, which is several times faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))).astype(
        np.int32
    )


def _prefix_sum(values: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, dtype=np.int32, out=totals[1:])
    return totals
