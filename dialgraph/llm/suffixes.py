"""Suffix arrays over integer sequences, with the queries needed for pattern matching.

All query methods are vectorised over arrays of queries.
"""

from collections.abc import Iterator

import numpy as np

# Store ranks for prefix lengths 1, 16, 256, ..., so extending a match takes at most 15 steps each.
_RANK_CHECKPOINT_INTERVAL = 4


def sort_suffixes(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort suffixes by prefix doubling (first 1, 2, 4, ... symbols) until no ties remain.

    Each step yields the current order, which the next step refines in place, and each suffix's
    rank: the position of the first suffix tied with it. A trailing rank of -1 represents the empty
    suffix. Only tied suffixes are re-sorted (Larsson and Sadakane, 2007).
    """
    count = len(symbols)
    order = np.arange(count)
    ranks = np.full(count + 1, -1, np.int32)
    positions = np.arange(count)
    tied = np.arange(count)
    keys = symbols
    width = 1
    while True:
        key_order = np.argsort(keys)
        tied, keys = tied[key_order], keys[key_order]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        order[positions], ranks = tied, ranks.copy()
        ranks[tied] = np.maximum.accumulate(positions * is_group_start[:-1])
        yield order, ranks
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if not len(still_tied):
            return
        positions = positions[still_tied]
        tied = tied[still_tied]
        keys = ranks[tied] * np.int64(count + 1) + ranks[tied + width]
        width *= 2


class RankBitVector:
    """A bit vector supporting rank queries (set bits before a position), using two bits per bit.

    Each cell stores 32 bits in its lower half and the count of preceding set bits in its upper half.
    """

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 32 + 1, "<u4")
        packed.view(np.uint8)[: (len(bits) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        popcounts = np.bitwise_count(packed)
        totals = np.cumsum(popcounts, dtype=np.int64)
        self._cells = (totals - popcounts) << 32 | packed
        self.zeros = len(bits) - int(totals[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        cells = self._cells.take(positions >> 5)
        lower_bits = cells.astype(np.int32) & ~(
            np.int32(-1) << (positions & 31).astype(np.int32)
        )
        return (cells >> 32).astype(np.int32) + np.bitwise_count(lower_bits)


class WaveletTree:
    """Range successor queries on a permutation, in the level-wise layout of a wavelet matrix.

    Each level partitions the values by one bit, most significant first, and stores only those bits
    (Claude et al., 2015).
    """

    def __init__(self, values: np.ndarray):
        self._size, self._levels = len(values), []
        values = values.astype(np.int32)
        for bit in reversed(range(self._size.bit_length())):
            is_one = (values & (1 << bit)) != 0
            self._levels.append((bit, RankBitVector(is_one)))
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    def successors(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= ``min_value`` in ``values[low:high]``, else the tree size."""
        smaller_count = self._count_below(
            low, high, np.minimum(min_value, self._size).astype(np.int32)
        )
        result = np.full(len(low), self._size)
        with_successor = np.flatnonzero(smaller_count < high - low)
        result[with_successor] = self._select(
            low[with_successor], high[with_successor], smaller_count[with_successor]
        )
        return result

    def _count_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        smaller_count = np.zeros(len(low), np.int32)
        for bit, bits in self._levels:
            low_rank = bits.ones_before(low)
            high_rank = bits.ones_before(high)
            branch = (bound >> bit) & 1
            smaller_count += branch * (high - low - high_rank + low_rank)
            low = self._down(bits, low, low_rank, branch)
            high = self._down(bits, high, high_rank, branch)
        return smaller_count

    def _select(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        values = np.zeros(len(low), np.int32)
        for bit, bits in self._levels:
            low_rank = bits.ones_before(low)
            high_rank = bits.ones_before(high)
            zeros = high - low - high_rank + low_rank
            branch = (k >= zeros).astype(np.int32)
            k = k - branch * zeros
            values = values | (branch << bit)
            low = self._down(bits, low, low_rank, branch)
            high = self._down(bits, high, high_rank, branch)
        return values

    def _down(
        self,
        bits: RankBitVector,
        position: np.ndarray,
        rank: np.ndarray,
        branch: np.ndarray,
    ) -> np.ndarray:
        """Map a position to the next level's ones partition if ``branch`` is 1, else its zeros."""
        zero_position = position - rank
        return zero_position + branch * (bits.zeros + rank - zero_position)


class SuffixIndex:
    """Internal pattern matching index for finding repeats of a sequence's dyadic blocks."""

    def __init__(self, symbols: np.ndarray):
        self._ranks_by_width, blocks = {}, []
        for level, (order, ranks) in enumerate(sort_suffixes(symbols)):
            blocks.append(_find_repeated_blocks(ranks, 1 << level))
            if level % _RANK_CHECKPOINT_INTERVAL == 0:
                self._ranks_by_width[1 << level] = ranks
        self._tree = WaveletTree(order)
        self._blocks = np.hstack(blocks)

    def repeated_blocks(self) -> np.ndarray:
        """Return the aligned blocks of 1, 2, 4, ... symbols that occur more than once, as columns.

        The four rows are the start, the length, and the two bounds of the suffix array range.
        """
        return self._blocks

    def next_occurrences(self, blocks: np.ndarray, min_start: np.ndarray) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_start``, else the sequence length."""
        return self._tree.successors(blocks[2], blocks[3], min_start)

    def stretches(
        self, positions: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each ``[position, position + period)`` to the maximal run with that period.

        Returns the start and end of each run.
        """
        start, end = positions.copy(), positions.copy()
        for width, ranks in reversed(self._ranks_by_width.items()):
            active = np.arange(len(positions))
            while len(
                active := _filter_periodic_queries(ranks, active, end[active], periods)
            ):
                end[active] += width
            active = np.flatnonzero(start >= width)
            while len(
                active := _filter_periodic_queries(
                    ranks, active, start[active] - width, periods
                )
            ):
                start[active] -= width
                active = active[start[active] >= width]
        return start, end + periods


def _find_repeated_blocks(ranks: np.ndarray, width: int) -> np.ndarray:
    low = ranks[:-1:width]
    counts = np.bincount(ranks[:-1]).astype(np.int32)[low]
    block_indices = np.flatnonzero(counts > 1).astype(np.int32)
    low = low[block_indices]
    counts = counts[block_indices]
    return np.array(
        [block_indices * width, np.full_like(low, width), low, low + counts]
    )


def _filter_periodic_queries(
    ranks: np.ndarray, queries: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the queries whose position has the same rank as the position one period later."""
    return queries[ranks.take(positions) == ranks.take(positions + periods[queries])]
