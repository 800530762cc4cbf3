"""Split a task's texts into bounded-size shards, each with its own vocabulary and FM-index.

Long texts are split even where there is no delimiter. Adjacent chunks then overlap by the maximum
phrase length, so every phrase appears in at least one chunk together with the word that extends it.
Phrases inside the overlap are counted twice, so a separate overlap shard subtracts them once.
"""

import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dialgraph.llm.fm_index import BREAK, BidirectionalIndex, Phrases
from dialgraph.llm.hashing import combine_hashes
from dialgraph.llm.tasks import Batches

# Delimiters that a phrase cannot cross.
BREAKS = b".,;:!?\n\v\f\r"

Texts = dict[str, list[bytes]]

_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + BREAKS,
    string.ascii_lowercase.encode() + b"." * len(BREAKS),
)


class Shard:
    """An indexed batch of texts, grouped by language. Word ids are distinct across languages.

    ``sign`` determines whether its counts are added to or subtracted from the corpus totals.
    """

    def __init__(self, texts: Texts, depth: int, sign: int = 1):
        self.sign = sign
        symbols = []
        vocabs = [pa.array([""])]
        id_offset = 0
        for lang_texts in texts.values():
            normalized = (
                b".".join([b"", *lang_texts, b""])
                .translate(_NORMALIZATION_TABLE)
                .replace(b".", b" . ")
            )
            tokens = pc.ascii_split_whitespace(
                pa.array([normalized.strip()], pa.string())
            )
            # The first token is always a delimiter, so dictionary encoding assigns it id 0.
            encoded = tokens.values.dictionary_encode()
            ids = encoded.indices.to_numpy()
            symbols.append(np.where(ids == 0, BREAK, ids + id_offset))
            vocabs.append(encoded.dictionary[1:])
            id_offset += len(vocabs[-1])
        self.languages = pa.array(list(texts), pa.string())
        self.word_counts = np.array(
            [np.count_nonzero(lang_symbols != BREAK) for lang_symbols in symbols],
            np.int32,
        )
        self.index = BidirectionalIndex(np.concatenate(symbols), depth)
        self._words = pa.concat_arrays(vocabs)
        self._language_of = np.repeat(
            [0, *range(len(texts))], [len(vocab) for vocab in vocabs]
        )
        self._hashes = combine_hashes(
            _hash_texts(self.languages)[self._language_of], _hash_texts(self._words)
        )

    def hashes(self, phrases: Phrases) -> np.ndarray:
        """Return a hash of each phrase and its language that is stable across shards."""
        hashes = self._hashes.take(phrases.words[0])
        for word_ids in phrases.words[1:]:
            hashes = combine_hashes(hashes, self._hashes.take(word_ids))
        return hashes

    def spelled(self, phrases: Phrases) -> tuple[pa.Array, pa.Array]:
        """Decode each phrase into its language and space-separated text."""
        words = (self._words.take(word_ids) for word_ids in phrases.words)
        languages = self.languages.take(self._language_of[phrases.words[0]])
        return languages, pc.binary_join_element_wise(*words, " ")


def iter_shards(batches: Batches, depth: int, shard_bytes: int) -> Iterator[Shard]:
    """Yield ``lang`` and ``text`` rows as shards of about ``shard_bytes``, plus overlap shards."""
    chunks, overlaps, buffered_bytes = {}, {}, 0
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())
        ):
            for chunk, overlap in _split_with_overlap(
                text.as_py(), 1 + shard_bytes // 4, depth
            ):
                chunks.setdefault(lang, []).append(chunk)
                if overlap:
                    overlaps.setdefault(lang, []).append(overlap)
                buffered_bytes += len(chunk) + 1
                if buffered_bytes >= shard_bytes:
                    yield from _build_shards(chunks, overlaps, depth)
                    chunks, overlaps, buffered_bytes = {}, {}, 0
    yield from _build_shards(chunks, overlaps, depth)


def _build_shards(chunks: Texts, overlaps: Texts, depth: int) -> Iterator[Shard]:
    return (
        Shard(texts, depth, sign)
        for texts, sign in ((chunks, 1), (overlaps, -1))
        if texts
    )


def _split_with_overlap(
    text: bytes, chunk_bytes: int, depth: int
) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield chunks of about ``chunk_bytes``, each paired with its overlap with the next, if any."""
    start = 0
    while match := _compile_split_pattern(depth).search(text, start + chunk_bytes):
        yield text[start : match.end()], match[1]
        start = match.start()
    yield text[start:], None


@cache
def _compile_split_pattern(depth: int) -> re.Pattern:
    word = rb"[^\x20\t%s]+" % re.escape(BREAKS)
    overlap = rb"(?<=[\x20\t])(%s(?:[\x20\t]+%s){0,%d})" % (word, word, depth - 1)
    return re.compile(b"[%s]|%s" % (re.escape(BREAKS), overlap))


def _hash_texts(texts: pa.Array) -> np.ndarray:
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
