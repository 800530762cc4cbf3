"""Detect benchmark items in a corpus, allowing substituted, inserted, deleted or misspelt words.

Items are grouped by length. Text windows of each size are embedded with CGK random walks and looked
up in multiple coordinate-sampling LSH tables, and every collision is verified by exact edit
distance. Long items are looked up in chunks and then verified in full, since at least one chunk
must match the text as closely as the whole item does.

The index is sent to the executors, so the corpus is scanned once and never shuffled. A benchmark
too large to broadcast is indexed by the executors in blocks, which each task loads in turn.

As a prefilter, a window is embedded only if enough of its word bigrams occur in the benchmark. An
edit changes at most two bigrams, so this introduces no false negatives.

Misspelt occurrences are looked up in the same tables after spelling correction (see ``spelling``),
and are verified by exact character-level edit distance.
"""

import math
import pickle
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, octet_length, pmod, xxhash64

from dialgraph.llm import cgk
from dialgraph.llm.rows import pack_row, text_or_empty, unpack_row
from dialgraph.llm.spelling import SpellingCorrector, find_fuzzy_span
from dialgraph.llm.tasks import make_batch_udf
from dialgraph.llm.words import (
    HashFilter,
    Words,
    extract_words,
    hash_ranges,
    iter_word_chunks,
)
from dialgraph.shipping import ship_package
from dialgraph.sources.files import Files
from dialgraph.sources.workspace import new_folder

LEAKS_SCHEMA = (
    "ARRAY<STRUCT<item_id BIGINT, start BIGINT, end BIGINT, edits INT, words INT>>"
)

_WINDOW_SIZES = (1, 2, 3, 4, 5, 7, 10, 15, 20, 25, 30, 40, 50)
_WINDOWS_PER_BATCH = 256
_PAIRS_PER_BATCH = 2048
# Spelling correction misses some words, so scale the allowed edits for corrected windows by this.
_RESPELLING_TOLERANCE = 1.5


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search parameters for leak detection.

    An item of any length is a leak if a span of text is within ``max_error`` edits per word of it,
    so short items must match exactly. Exact matches are always found, and matches at the threshold
    are found with probability ``recall``. Increasing ``key_symbols`` means more tables and fewer
    false collisions. A task holds the index for about ``block_bytes`` of the benchmark at a time.

    A span within ``max_letter_error`` edits per character is also a leak, however many words are
    affected. Its detection rate depends on spelling correction, not on ``recall``. Set
    ``max_letter_error`` to 0 to disable this search.

    Set ``passage_words`` to detect partial matches too. Items are then split evenly into passages
    of at most that many words, each matched independently. Any excerpt of twice that length
    contains a complete passage.
    """

    max_error: float = 0.15
    recall: float = 0.95
    key_symbols: int = 4
    block_bytes: int = 4 * 2**20
    passage_words: int | None = None
    max_letter_error: float = 0.08

    def __post_init__(self):
        if not (0 <= self.max_error < 0.5 and 0 < self.recall < 1):
            raise ValueError("max_error must be below 0.5 and recall below 1")
        if not 0 <= self.max_letter_error < 0.5:
            raise ValueError("max_letter_error must be below 0.5")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("passage_words must be positive")

    def allowed_edits(self, word_count: np.ndarray | int) -> np.ndarray:
        return np.floor(word_count * self.max_error + 1e-9).astype(np.int64)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``: each matched item's ID, best span in code points, edit count and word count.

    ``benchmark`` must have ``item_id`` and ``text``. Case, punctuation and spacing do not count as
    edits. Items of one or two words often match by chance; use ``words`` to identify them.
    ``edits`` is a word-level distance, even for character-level matches.

    Null and empty texts have no leaks, and null and empty items match nothing. Long texts are
    searched in full. Duplicate rows each get their leaks, and items with identical text are each
    reported. Ties go to the earliest span. All columns are preserved, except that an existing
    ``leaks`` column is replaced. Either input may be empty.
    """
    return unpack_row(_with_leaks(docs, benchmark, config), leaks=col("leaks"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    min_words: int = 1,
) -> DataFrame:
    """Drop rows with a ``find_leaks`` match of at least ``min_words``; keep the rest unchanged."""
    is_contaminated = exists("leaks", lambda leak: leak["words"] >= min_words)
    return unpack_row(_with_leaks(docs, benchmark, config).filter(~is_contaminated))


class _Passage(NamedTuple):
    """A benchmark item, or a section of one, that is matched independently."""

    item_id: int | None
    symbols: np.ndarray
    text: str


class _PassageChunk(NamedTuple):
    """A chunk short enough to embed, with its passage index and word offset in that passage."""

    passage: int
    offset: int
    symbols: np.ndarray


class BenchmarkIndex:
    """An in-memory search index over ``(item_id, text)`` benchmark items."""

    def __init__(
        self, items: list[tuple[int | None, str]], config: MatchConfig = MatchConfig()
    ):
        words = extract_words(text for _, text in items)
        self._matching = config
        self._passages = list(_passages(items, words, config))
        self._speller = SpellingCorrector(words) if config.max_letter_error else None
        parts = (
            _PassageChunk(passage_idx, int(word_indices[0]), symbols[word_indices])
            for passage_idx, (_, symbols, _) in enumerate(self._passages)
            for word_indices in _split_evenly(np.arange(len(symbols)), cgk.MAX_LENGTH)
        )
        parts_by_size = groupby(sorted(parts, key=_window_size), key=_window_size)
        self._classes = [
            _WindowIndex(size, list(group), config) for size, group in parts_by_size
        ]
        self._longest = max(
            (len(passage.symbols) for passage in self._passages), default=0
        )

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's ``(item_id, start, end, edits, words)`` matches, sorted by position."""
        best_matches: dict[tuple, list] = {}
        for words in iter_word_chunks(texts, overlap=4 * self._longest):
            matches = chain(
                self._matches(words), self._misspelt(words, texts, settled=best_matches)
            )
            for row, passage_idx, *match in matches:
                best_matches[row, passage_idx] = min(
                    best_matches.get((row, passage_idx), match), match
                )
        leaks = [[] for _ in texts]
        for (row, passage_idx), (edits, start, end) in best_matches.items():
            item_id, symbols, _ = self._passages[passage_idx]
            leaks[row].append((item_id, start, end, edits, len(symbols)))
        return [sorted(text_leaks, key=_leak_sort_key) for text_leaks in leaks]

    def _matches(self, words: Words) -> Iterator[tuple]:
        """Yield ``(row, passage_idx, edits, start, end)`` for word-level matches of full passages."""
        bigram_hashes = _pair_hashes(words.symbols)
        seen = set()
        for window_index in self._classes:
            for position, part_idx, *match in window_index.matches(
                words, bigram_hashes
            ):
                row = int(words.rows[position])
                part = window_index.parts[part_idx]
                passage_symbols = self._passages[part.passage].symbols
                if len(passage_symbols) == len(part.symbols):
                    yield row, part.passage, *match
                    continue
                # Chunks of one occurrence imply roughly the same start, so deduplicate on it.
                max_edits = int(self._matching.allowed_edits(len(passage_symbols)))
                margin = 3 * max_edits + 1
                if (
                    candidate_key := (
                        row,
                        part.passage,
                        (position - part.offset) // margin,
                    )
                ) in seen:
                    continue
                seen.add(candidate_key)
                region = len(passage_symbols) + 5 * margin, part.offset + 2 * margin
                (match,) = _align_candidates(
                    words, np.array([position]), passage_symbols[None], *region
                ).tolist()
                if match[0] <= max_edits:
                    yield row, part.passage, *match

    def _misspelt(
        self, words: Words, texts: list[str], settled: Container
    ) -> Iterator[tuple]:
        """Like ``_matches`` at character level, skipping any ``(row, passage_idx)`` in ``settled``."""
        if not self._speller:
            return
        corrected = self._speller.respelt(words)
        bigram_hashes = _pair_hashes(corrected.symbols)
        seen = set()
        for window_index in self._classes:
            for position, part_idx, _, start, _ in window_index.matches(
                corrected, bigram_hashes, _RESPELLING_TOLERANCE
            ):
                row = int(words.rows[position])
                passage_idx = window_index.parts[part_idx].passage
                _, passage_symbols, passage_text = self._passages[passage_idx]
                bucket = start // len(passage_text)
                if (row, passage_idx) in settled or (row, passage_idx, bucket) in seen:
                    continue
                seen.add((row, passage_idx, bucket))
                search_range = max(0, bucket - 2) * len(passage_text), (
                    bucket + 3
                ) * len(passage_text)
                span = find_fuzzy_span(
                    passage_text,
                    texts[row],
                    *search_range,
                    self._matching.max_letter_error,
                )
                if span:
                    yield row, passage_idx, _word_edit_distance(
                        passage_symbols, texts[row][slice(*span)]
                    ), *span


@dataclass(frozen=True)
class StoredIndex:
    """A file-backed index with one ``BenchmarkIndex`` file per block, loaded one at a time."""

    urls: Sequence[str]

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        leaks = [[] for _ in texts]
        for url in self.urls:
            file_system, path = FileSystem.from_uri(url)
            for pickled_index in pq.read_table(path, filesystem=file_system)["index"]:
                for text_leaks, block_leaks in zip(
                    leaks, pickle.loads(pickled_index.as_buffer()).leaks(texts)
                ):
                    text_leaks += block_leaks
        return [sorted(text_leaks, key=_leak_sort_key) for text_leaks in leaks]


class _WindowIndex:
    """LSH tables for the passage chunks that share a window size."""

    def __init__(self, size: int, parts: list[_PassageChunk], config: MatchConfig):
        self.parts = parts
        symbols = [part.symbols for part in parts]
        self._size = size
        self._lengths = np.array([len(part_symbols) for part_symbols in symbols])
        self._allowed = config.allowed_edits(self._lengths)
        self._reach = int((self._lengths + self._allowed).max())
        self._symbols = np.zeros((len(symbols), self._lengths.max()), np.uint64)
        for row, part_symbols in zip(self._symbols, symbols):
            row[: len(part_symbols)] = part_symbols
        self._pairs = HashFilter(
            np.concatenate([_pair_hashes(part_symbols) for part_symbols in symbols])
        )

        max_edits = int(self._allowed.max())
        self._tables = cgk.tables_for(
            size, max_edits, config.recall, config.key_symbols
        )
        batches = _iter_batches(self._symbols[:, :size], _WINDOWS_PER_BATCH)
        keys = np.hstack([self._tables.keys(batch) for batch in batches]).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_passages = (order % len(symbols)).astype(np.int32)
        self._key_filter = HashFilter(keys)

    def matches(
        self, words: Words, bigram_hashes: np.ndarray, tolerance: float = 1
    ) -> Iterator[list[int]]:
        """Yield ``[position, part_idx, edits, start, end]`` for each verified match in ``words``."""
        max_edits = (self._allowed * tolerance).astype(np.int64)
        candidate_starts = self._possible_starts(
            words, bigram_hashes, int((self._lengths - 1 - 2 * max_edits).min())
        )
        # A colliding window may start slightly before or after the passage.
        lookback = 2 * int(self._allowed.max())
        length = self._reach + 2 * lookback
        starts = _deduplicate_windows(words, candidate_starts, length, lookback)
        for batch in _iter_batches(starts, _WINDOWS_PER_BATCH):
            for collisions in _iter_batches(
                self._collisions(words, batch), _PAIRS_PER_BATCH
            ):
                positions, part_indices = np.divmod(collisions, len(self._lengths))
                alignments = _align_candidates(
                    words, positions, self._symbols[part_indices], length, lookback
                )
                is_match = alignments[:, 0] <= max_edits[part_indices]
                yield from np.column_stack([positions, part_indices, alignments])[
                    is_match
                ].tolist()

    def _possible_starts(
        self, words: Words, bigram_hashes: np.ndarray, min_bigrams: int
    ) -> np.ndarray:
        if self._size == 1:
            return np.flatnonzero(np.isin(words.symbols, self._symbols))
        word_count = len(words.symbols)
        span = self._reach - 1
        cum_hits = np.cumsum(
            np.pad(self._pairs.may_hold(bigram_hashes), (1, span)), dtype=np.int32
        )
        positions = np.flatnonzero(
            cum_hits[span : span + word_count] - cum_hits[:word_count] >= min_bigrams
        )
        last_positions = np.minimum(
            positions + span, _text_bounds(words, positions)[1] - 1
        )
        return positions[cum_hits[last_positions] - cum_hits[positions] >= min_bigrams]

    def _collisions(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """Return distinct colliding window-chunk pairs as ``position * num_parts + part_idx``."""
        keys = self._tables.keys(words.windows(positions, self._size))
        tables, windows = np.nonzero(self._key_filter.may_hold(keys))
        query_keys = keys[tables, windows]
        low, high = (
            self._keys.searchsorted(query_keys, side) for side in ("left", "right")
        )
        counts = high - low
        entries = np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum())
        collision_positions = np.repeat(positions[windows], counts)
        return np.unique(
            collision_positions * len(self._lengths) + self._key_passages[entries]
        )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 8)).first()
    if (num_blocks := math.ceil((total_bytes or 1) / config.block_bytes)) == 1:
        index = BenchmarkIndex([*map(tuple, items.collect())], config)
    else:
        index = _build_stored_index(items, num_blocks, config)
    return pack_row(
        docs,
        leaks=make_batch_udf(docs.sparkSession, index.leaks, LEAKS_SCHEMA)(
            text_or_empty()
        ),
    )


def _build_stored_index(
    items: DataFrame, num_blocks: int, config: MatchConfig
) -> StoredIndex:
    def build_block_index(block: pa.Table) -> pa.Table:
        block_items = list(zip(block["item_id"].to_pylist(), block["text"].to_pylist()))
        return pa.table({"index": [pickle.dumps(BenchmarkIndex(block_items, config))]})

    spark = items.sparkSession
    ship_package(spark)
    index_dir = new_folder(spark, "benchmark-index")
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    partitioned = items.withColumn("block", block_id).repartition(num_blocks, "block")
    indexes = partitioned.groupBy("block").applyInArrow(
        build_block_index, "index BINARY"
    )
    indexes.write.option("maxRecordsPerFile", 1).parquet(index_dir)
    files = Files(spark, index_dir)
    return StoredIndex(
        [files.resolved_url(f"{index_dir}/{name}") for name in files.names(index_dir)]
    )


def _align_candidates(
    words: Words, positions: np.ndarray, patterns: np.ndarray, size: int, lookback: int
) -> np.ndarray:
    """Return the best ``[edits, start, end]`` alignment of each pattern near its position."""
    lengths = np.count_nonzero(patterns, axis=1)
    edits, start_offsets, end_offsets = cgk.find_best_alignments(
        patterns, lengths, words.windows(positions, size, lookback)
    )
    text_starts, text_ends = _text_bounds(words, positions)
    start = words.starts[
        (positions - lookback + start_offsets).clip(text_starts, text_ends - 1)
    ]
    end = words.ends[
        (positions - lookback + end_offsets - 1).clip(text_starts, text_ends - 1)
    ]
    return np.column_stack([edits, start, end])


def _word_edit_distance(symbols: np.ndarray, matched_text: str) -> int:
    matched_symbols = extract_words([matched_text]).symbols
    return int(
        cgk.find_best_alignments(
            symbols[None], np.array([len(symbols)]), matched_symbols[None]
        )[0, 0]
    )


def _leak_sort_key(leak: tuple) -> tuple:
    item_id, *match = leak
    return (*match, item_id is not None, item_id)


def _passages(
    items: list[tuple], words: Words, config: MatchConfig
) -> Iterator[_Passage]:
    indices_by_item = np.split(
        np.arange(len(words.rows)), words.rows.searchsorted(range(1, len(items)))
    )
    for (item_id, text), indices in zip(items, indices_by_item):
        for passage_indices in (
            _split_evenly(indices, config.passage_words or len(indices))
            if len(indices)
            else ()
        ):
            passage_text = text[
                words.starts[passage_indices[0]] : words.ends[passage_indices[-1]]
            ]
            yield _Passage(item_id, words.symbols[passage_indices], passage_text)


def _split_evenly(values: np.ndarray, max_length: int) -> list[np.ndarray]:
    return np.array_split(values, math.ceil(len(values) / max_length))


def _window_size(part: _PassageChunk) -> int:
    return max(size for size in _WINDOW_SIZES if size <= len(part.symbols))


def _pair_hashes(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1] * np.uint64(0x100000001B3) + symbols[1:]


def _text_bounds(words: Words, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start and exclusive end word indices of the text containing each position."""
    return tuple(
        words.rows.searchsorted(words.rows[positions], side)
        for side in ("left", "right")
    )


def _deduplicate_windows(
    words: Words, positions: np.ndarray, length: int, lookback: int
) -> np.ndarray:
    """Deduplicate windows with identical content and context within a text, keeping the first."""
    text_starts, text_ends = _text_bounds(words, positions)
    ranges = np.maximum(positions - lookback, text_starts), np.minimum(
        positions - lookback + length, text_ends
    )
    salts = (text_starts * length + positions - ranges[0]).astype(np.uint64)
    return positions[
        np.unique(hash_ranges(words.symbols, *ranges) + salts, return_index=True)[1]
    ]


def _iter_batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))
