"""Encode whole texts to token IDs using a ``tokenizers`` library vocabulary file."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dialgraph.llm.slabs import iter_chunks
from dialgraph.llm.tasks import worker_cache

MAX_KNOWN_BYTES = 48 * 2**20

_SLAB_CHARS = 1 << 22
_LATIN = "".join(
    char for char in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if char.isalpha()
)
_STOPS = ".,:;!?)"
_LATIN_WORD = f"^([{_LATIN}]+)([{_STOPS}]*)$"

# Covers every kind of whitespace, and every letter and punctuation mark in each word position.
_PROBE = " One  two\nthree,\t4\x0b5\x0c it's\r\n(é) .\n\n" + " ".join(
    f"{letter} {letter}a{letter}b{letter}{punct} to{punct}{punct}."
    for letter, punct in zip(_LATIN, _STOPS * len(_LATIN))
)


class Encoder:
    """Produce the same token IDs as the library, without special tokens, truncation or padding.

    A word-level tokenizer, which lowercases, drops whitespace and splits off punctuation, encodes
    a word the same way in any context. Each word can then be tokenized once and cached, which is
    several times faster. A probe text detects whether the tokenizer is word-level; if it is not,
    texts are passed to it unchanged.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._spelling = {ord(letter): self._spelled(letter) for letter in _LATIN}
        self._forget()
        self.is_word_level = next(self._encode_pieces([_PROBE]))[
            1
        ].tolist() == self._ids(_PROBE)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Return the token IDs of each text, in input order."""
        if not self.is_word_level:
            return (np.array(self._ids(text), np.uint32) for text in texts)
        by_text = groupby(self._encode_pieces(texts), key=itemgetter(0))
        return (np.concatenate([ids for _, ids in parts]) for _, parts in by_text)

    def _encode_pieces(self, texts: Iterable[str]) -> Iterator[tuple[int, np.ndarray]]:
        for chunk in iter_chunks(texts, _SLAB_CHARS):
            split = pc.ascii_split_whitespace(pa.array(chunk.pieces, pa.string()))
            words = split.values.dictionary_encode()
            ids = _concat_ids_by_group(
                self._encode_words(words.dictionary).take(words.indices), split
            )
            yield from zip(
                chunk.rows,
                np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1]),
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Look up "Word," as "word" and ",", so that its variants share one cache entry."""
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(words, _LATIN_WORD, r"\1 \2")
        )
        is_latin = pc.greater(pc.binary_length(normalized), pc.binary_length(words))
        split = pc.ascii_split_whitespace(pc.if_else(is_latin, normalized, words))
        parts = split.values.dictionary_encode()
        return _concat_ids_by_group(
            self._look_up(parts.dictionary).take(parts.indices), split
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words, caching new ones up to ``MAX_KNOWN_BYTES``."""
        if self._words.nbytes + self._word_ids.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        new_ids = map(self._word_to_ids, new_words.to_numpy(zero_copy_only=False))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, pa.array(new_ids, self._word_ids.type)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)

    def _word_to_ids(self, word: str) -> list[int]:
        if word.strip(_LATIN):
            return self._ids(word)
        # All-letter words need no pre-tokenization, and calling the model directly is 4x faster.
        tokens = self._tokenizer.model.tokenize(word.translate(self._spelling))
        return [token.id for token in tokens]

    def _spelled(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        if pre_tokenizer is None:
            return letter
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return this Python worker's cached encoder, so its word cache is reused across tasks."""
    if tokenizer_json not in worker_cache:
        worker_cache[tokenizer_json] = Encoder(tokenizer_json)
    return worker_cache[tokenizer_json]


def _concat_ids_by_group(ids: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate per-element token IDs into one list per group."""
    return pa.ListArray.from_arrays(ids.offsets.take(groups.offsets), ids.values)
