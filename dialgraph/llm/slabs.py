"""Chunk texts into bounded NumPy arrays, joining short texts and splitting long ones between words."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

CHUNK_CHARS = 1 << 18

# From this code point on, scripts use one character per word or syllable and may omit spaces.
FIRST_IDEOGRAPH = 0x2E80

_WHITE_SPACE = re.compile(r"[\x20\x09-\x0d]")
# Characters that end the preceding word: whitespace, ASCII and general punctuation, and ideographs.
_WORD_BOUNDARY = re.compile(r"[\s!-/:-@\[-`{-~\u2000-\u206f\u2e80-\U0010ffff]")
_LETTER_PLANES_END = 0x40000

TextSplitter = Callable[[str, int], Iterator[tuple[int, str]]]


@dataclass(frozen=True)
class TextChunk:
    """A batch of text pieces, each with the row index of its source text and its offset in it."""

    pieces: tuple[str, ...]
    rows: np.ndarray
    offsets: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the start offset of each piece in ``folded``."""
        spans = np.fromiter(map(len, self.pieces), np.int64, len(self.pieces)) + 1
        return np.cumsum(spans) - spans + 1

    def folded(self, categories: str) -> np.ndarray:
        """Return the lowercased code points, with a 0 separator around each piece.

        Characters outside the given major Unicode categories also map to 0.
        """
        joined = " ".join(("", *self.pieces, ""))
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return _build_case_fold_table(categories).take(code_points, mode="clip")


def pieces(text: str, size: int = CHUNK_CHARS) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, piece)``, splitting at the first whitespace after every ``size`` characters."""
    start = 0
    while whitespace := _WHITE_SPACE.search(text, start + size):
        yield start, text[start : whitespace.start()]
        start = whitespace.start()
    yield start, text[start:]


def bounded_pieces(text: str, size: int = CHUNK_CHARS) -> Iterator[tuple[int, str]]:
    """Like ``pieces``, but cap each piece at ``2 * size`` characters, even without whitespace.

    Splits at any word boundary, and inside a word only if the piece would otherwise exceed the cap.
    """
    start = 0
    while len(text) - start > size:
        boundary = _WORD_BOUNDARY.search(text, start + size, start + 2 * size)
        end = boundary.start() if boundary else min(start + 2 * size, len(text))
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def iter_chunks(
    texts: Iterable[str], size: int = CHUNK_CHARS, cut: TextSplitter = pieces
) -> Iterator[TextChunk]:
    """Yield all texts, in order, as chunks of about ``size`` characters."""
    buffer, char_count = [], 0
    for row, text in enumerate(texts):
        for offset, piece in cut(text, size):
            buffer.append((piece, row, offset))
            char_count += len(piece) + 1
            if char_count >= size:
                yield _build_chunk(buffer)
                buffer, char_count = [], 0
    if buffer:
        yield _build_chunk(buffer)


def _build_chunk(buffer: list[tuple[str, int, int]]) -> TextChunk:
    texts, rows, offsets = zip(*buffer)
    return TextChunk(texts, np.array(rows), np.array(offsets))


@cache
def _build_case_fold_table(categories: str) -> np.ndarray:
    chars = map(chr, range(_LETTER_PLANES_END))
    code_points = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
        for c in chars
    )
    return np.fromiter(code_points, np.uint32, _LETTER_PLANES_END)
