"""Match misspelt quotations using spelling correction and character-level edit distance.

A 5% character error rate corrupts about one word in four, far more than word-level search
tolerates. However, a misspelt word nearly always keeps its two-letter prefix or suffix, which
together with the adjacent words identifies the intended word in a reference text. Corrections are
used only to generate candidates; the exact edit distance determines whether they match.
"""

from collections.abc import Iterator

import numpy as np

from dialgraph.llm import cgk
from dialgraph.llm.hashing import combine_hashes
from dialgraph.llm.words import HashFilter, Words, extract_letters


class SpellingCorrector:
    """Corrects words using an index of reference words, keyed by context and prefix or suffix."""

    def __init__(self, reference: Words):
        before, after = _get_adjacent_symbols(reference)
        self._pairs = HashFilter(combine_hashes(reference.symbols, after)[after != 0])
        key_arrays = list(
            _iter_lookup_keys(before, reference.heads, reference.tails, after)
        )
        keys = np.concatenate(key_arrays)
        corrections = np.tile(reference.symbols, len(key_arrays))
        order = np.argsort(keys)
        keys, group_starts = np.unique(keys[order], return_index=True)
        min_symbols, max_symbols = (
            op.reduceat(corrections[order], group_starts)
            for op in (np.minimum, np.maximum)
        )
        is_unambiguous = (min_symbols == max_symbols) & (keys != 0)
        self._keys = keys[is_unambiguous]
        self._meant = min_symbols[is_unambiguous]
        self._key_filter = HashFilter(self._keys)

    def respelt(self, words: Words) -> Words:
        """Correct each word that is in no known bigram, using its most specific matching key."""
        (before, after), symbols = _get_adjacent_symbols(words), words.symbols.copy()
        has_left_bigram = self._pairs.may_hold(combine_hashes(before, symbols))
        unmatched = np.flatnonzero(
            ~(has_left_bigram | self._pairs.may_hold(combine_hashes(symbols, after)))
        )
        for keys in _iter_lookup_keys(
            before[unmatched],
            words.heads[unmatched],
            words.tails[unmatched],
            after[unmatched],
        ):
            candidates = np.flatnonzero(self._key_filter.may_hold(keys))
            key_indices = self._keys.searchsorted(keys[candidates])
            is_known = self._keys.take(key_indices, mode="clip") == keys[candidates]
            symbols[unmatched[candidates[is_known]]] = self._meant[
                key_indices[is_known]
            ]
        return words._replace(symbols=symbols)


def find_fuzzy_span(
    passage: str, text: str, low: int, high: int, max_error: float
) -> tuple[int, int] | None:
    """Return the span within ``text[low:high]`` that best matches ``passage``.

    Returns None if the match needs more than ``max_error`` edits per character. Matching is
    case-insensitive, and each run of separators between words counts as one character.
    """
    (pattern, _), (letters, offsets) = extract_letters(passage), extract_letters(
        text[low:high]
    )
    # The slice may split a word, so do not treat its cut edges as word boundaries.
    interior = slice(int(low > 0), len(letters) - (high < len(text)))
    letters = letters[interior]
    offsets = offsets[interior] + low
    alignments = cgk.find_best_alignments(
        pattern[None], np.array([len(pattern)]), letters[None]
    )
    edit_distance, start, end = alignments[:, 0]
    match_offsets = offsets[start:end][letters[start:end] != 0]
    if edit_distance > max_error * (len(pattern) - 2) + 1e-9:
        return None
    return int(match_offsets[0]), int(match_offsets[-1]) + 1


def _get_adjacent_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols before and after each word, using 0 at text boundaries."""
    is_same_row = words.rows[1:] == words.rows[:-1]
    before, after = np.zeros((2, len(words.symbols)), np.uint64)
    before[1:], after[:-1] = (
        words.symbols[:-1] * is_same_row,
        words.symbols[1:] * is_same_row,
    )
    return before, after


def _iter_lookup_keys(
    before: np.ndarray, prefixes: np.ndarray, suffixes: np.ndarray, after: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the lookup keys for each word, most specific last. A key with no context is 0."""
    right_context = after * np.uint64(3)
    for context in (before, right_context, before + right_context):
        for affix in (prefixes, ~suffixes):
            yield combine_hashes(context, affix) * (context != 0)
