"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step
emits the current symbol, and a random bit determined by the step and symbol decides whether the
pointer advances. Two walks misaligned by an edit soon resynchronise, so a small edit distance maps
to a small Hamming distance. Sampling a few coordinates then gives a locality-sensitive hash, as in
Zhang and Zhang, "EmbedJoin" (2017). Strings are rows of 64-bit symbols, right-padded with 0.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

MAX_LENGTH = 64
MAX_WALKS = 2048

_TABLES_PER_WALK = 4
_WALKS_PER_STEP = 4
_NUM_TRIALS = 2000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashTableParams:
    """Random parameters for a set of LSH tables.

    ``multipliers`` generates the random bits and is indexed by walk and step. ``sampled`` lists the
    steps whose symbols form a hash key and is indexed by walk and table within that walk.
    """

    multipliers: np.ndarray
    sampled: np.ndarray

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings: the emitted symbols, indexed by step, walk and string."""
        (num_walks, num_steps), (num_strings, length) = (
            self.multipliers.shape,
            strings.shape,
        )
        # The padding symbol 0 never advances a pointer, so a walk cannot overrun its row.
        symbols = np.pad(strings, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(np.arange(num_strings) * (length + 1), (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, num_strings), np.uint64)
        for step in range(num_steps):
            current = symbols.take(pointers, out=embeddings[step], mode="clip")
            pointers += (current * self.multipliers[:, step, None]).view(np.int64) < 0
        return embeddings

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return hash keys indexed by table and string, seeded so that they differ across tables."""
        embeddings, (num_walks, tables_per_walk, _) = (
            self.embed(strings),
            self.sampled.shape,
        )
        keys = np.arange(num_walks * tables_per_walk, dtype=np.uint64).reshape(
            num_walks, tables_per_walk, 1
        )
        for steps in np.moveaxis(self.sampled, 2, 0):
            keys = (
                keys + embeddings[steps, np.arange(num_walks)[:, None]]
            ) * _HASH_MULTIPLIER
        return keys.reshape(num_walks * tables_per_walk, len(strings))


@cache
def tables_for(
    length: int, edits: int, recall: float, key_symbols: int
) -> HashTableParams:
    """Generate enough hash tables to reach ``recall`` for strings that are ``edits`` edits apart.

    The embedding's theoretical bounds are far too loose for sizing the index. Instead, walks are
    added until the measured recall on randomly edited strings is two standard errors above target.
    """
    rng = np.random.default_rng([length, edits])
    originals = _random_symbols(rng, (_NUM_TRIALS, length + edits))
    edited = apply_random_edits(originals, edits, length, rng)[:, :length]
    target_recall = min(1.0, recall + 2 * np.sqrt(recall * (1 - recall) / _NUM_TRIALS))
    table_batches = []
    is_found = np.zeros(_NUM_TRIALS, bool)
    while is_found.mean() < target_recall or not table_batches:
        if len(table_batches) * _WALKS_PER_STEP >= MAX_WALKS:
            raise ValueError(
                f"no recall of {recall} at {edits} edits in {length} symbols"
            )
        table_batches.append(new_tables := _random_tables(rng, length, key_symbols))
        is_found |= (
            new_tables.keys(originals[:, :length]) == new_tables.keys(edited)
        ).any(axis=0)
    multipliers = np.vstack([tables.multipliers for tables in table_batches])
    return HashTableParams(
        multipliers, np.vstack([tables.sampled for tables in table_batches])
    )


def apply_random_edits(
    strings: np.ndarray, edits: int, prefix_length: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``edits`` random insertions, deletions or substitutions within each row's prefix."""
    num_strings, length = strings.shape
    columns = np.arange(length)
    for _ in range(edits):
        positions = rng.integers(prefix_length, size=(num_strings, 1))
        shift = rng.integers(-1, 2, (num_strings, 1))
        source_indices = np.where(columns >= positions, columns + shift, columns).clip(
            0, length - 1
        )
        shifted = np.take_along_axis(strings, source_indices, axis=1)
        is_new = (columns == positions) & (shift < 1)
        strings = np.where(is_new, _random_symbols(rng, (num_strings, 1)), shifted)
    return strings


def find_best_alignments(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> np.ndarray:
    """Find the substring of each region with the minimum exact edit distance to its pattern.

    Uses the dynamic programming algorithm of Sellers (1980), vectorised over all rows. Each cell is
    packed as ``edits * edit_cost + start``. Returns three rows: edit distances, starts and ends.
    """
    edit_cost = regions.shape[1] + 1
    columns = np.arange(edit_cost, dtype=np.int32 if edit_cost < 2**15 else np.int64)
    cells = np.tile(columns, (len(regions), 1))
    final_cells = np.empty_like(cells)
    for row in range(lengths.max()):
        diagonal = cells[:, :-1] + np.int32(edit_cost) * (
            regions != patterns[:, row, None]
        )
        cells += edit_cost
        np.minimum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = (
            np.minimum.accumulate(cells - columns * edit_cost, axis=1)
            + columns * edit_cost
        )
        final_cells[lengths == row + 1] = cells[lengths == row + 1]
    return np.array(
        [*np.divmod(final_cells.min(axis=1), edit_cost), final_cells.argmin(axis=1)]
    )


def _random_tables(
    rng: np.random.Generator, length: int, key_symbols: int
) -> HashTableParams:
    # A walk averages two steps per symbol. Stop slightly earlier to avoid reaching the padding.
    num_steps = max(key_symbols, length * 7 // 4)
    # Use stratified sampling along the walk so that a key rarely includes the same symbol twice.
    shape = _WALKS_PER_STEP, _TABLES_PER_WALK, key_symbols
    positions = rng.random(shape) + np.arange(key_symbols)
    sampled = (positions * num_steps / key_symbols).astype(np.int64)
    return HashTableParams(_random_symbols(rng, (_WALKS_PER_STEP, num_steps)), sampled)


def _random_symbols(rng: np.random.Generator, shape: tuple[int, int]) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)
