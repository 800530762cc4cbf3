"""Tokenize texts into 64-bit word hashes, ignoring case and punctuation."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from dialgraph.llm.slabs import FIRST_IDEOGRAPH, TextChunk, bounded_pieces, iter_chunks

_WORD_CATEGORIES = "LMN"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MIXER = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Parallel arrays of each word's hash (never 0), text index and offsets within that text.

    ``heads`` and ``tails`` hold each word's first two and last two letters.
    """

    symbols: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    def windows(
        self, indices: np.ndarray, length: int, lookback: int = 0
    ) -> np.ndarray:
        """Return ``length`` hashes starting ``lookback`` before each index; 0 outside its text."""
        positions = indices[:, None] + np.arange(-lookback, length - lookback)
        clipped = positions.clip(0, len(self.symbols) - 1)
        in_bounds = (clipped == positions) & (
            self.rows[clipped] == self.rows[indices, None]
        )
        return self.symbols[clipped] * in_bounds


class HashFilter:
    """An approximate membership filter for hashes. Uses at most 4 MB; may give false positives."""

    def __init__(self, hashes: np.ndarray):
        bits = min(22, (64 * len(hashes) + 1).bit_length())
        self._shift = np.uint64(64 - bits)
        self._is_set = np.zeros(1 << bits, bool)
        self._is_set[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._is_set.take((hashes >> self._shift).view(np.int64))


def iter_word_chunks(texts: Iterable[str], overlap: int = 0) -> Iterator[Words]:
    """Yield words in chunks. A chunk that continues a text repeats the last ``overlap`` words.

    A word is a run of letters, marks and digits, or a single ideograph.
    """
    previous = None
    for chunk in iter_chunks(texts, cut=bounded_pieces):
        words = _words(chunk)
        if previous is not None and overlap and chunk.offsets[0]:
            words = Words(
                *(np.concatenate([a[-overlap:], b]) for a, b in zip(previous, words))
            )
        yield (previous := words)


def extract_words(texts: Iterable[str]) -> Words:
    """Concatenate all chunks from ``iter_word_chunks``. Only for inputs of bounded size."""
    return Words(*map(np.concatenate, zip(*iter_word_chunks([*texts, ""]))))


def extract_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's lowercase letters and their offsets, with one 0 per gap and at each end."""
    codes = TextChunk((text,), *np.zeros((2, 1), np.int64)).folded(_WORD_CATEGORIES)
    positions = np.flatnonzero((codes != 0) | np.append(True, codes[:-1] != 0))
    return codes[positions], positions - 1


def hash_ranges(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each ``symbols[start:end]`` using prefix sums, in constant time per range."""
    powers, inverse_powers = _compute_base_powers(len(symbols).bit_length())
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts] * _HASH_MIXER
    )
    return (hashes ^ (hashes >> np.uint64(31))) * _HASH_MIXER | np.uint64(1)


def _words(chunk: TextChunk) -> Words:
    codes = chunk.folded(_WORD_CATEGORIES)
    in_word = codes != 0
    breaks_word = ~in_word | (codes >= FIRST_IDEOGRAPH)
    is_boundary = breaks_word[1:] | breaks_word[:-1]
    starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
    ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1
    piece_starts = chunk.starts()
    counts = np.diff(np.searchsorted(starts, piece_starts), append=len(starts))
    shift = np.repeat(chunk.offsets - piece_starts, counts)
    rows = np.repeat(chunk.rows, counts)
    is_multichar = ends - starts > 1
    heads = codes[starts].astype(np.uint64) << 32 | codes[starts + is_multichar]
    tails = codes[ends - 1].astype(np.uint64) << 32 | codes[ends - 1 - is_multichar]
    return Words(
        hash_ranges(codes, starts, ends),
        rows,
        starts + shift,
        ends + shift,
        heads,
        tails,
    )


@lru_cache(maxsize=4)
def _compute_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
