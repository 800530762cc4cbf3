"""Detect and collapse periodic runs: spans of text that repeat the same word sequence.

Runs come from looping generators, templates and keyword spam, with periods from one word to
thousands. A run of period q spanning three periods contains an aligned block of 2^k words, where
2^k <= q < 2^(k+1), that recurs q words later, i.e. within the adjacent window of 2^k positions. A
suffix index is therefore queried for each dyadic block's occurrences in that window. These form an
arithmetic progression (Kociumaka et al., "Internal pattern matching queries", 2015), leaving at
most four candidate periods, each of which is extended by exact matching in both directions.

A run of m periods contains each of its bigrams at least m - 1 times. Each text is therefore first
split at bigrams that occur less often in it. This loses no runs and allows a long text to be
indexed a few segments at a time.

Texts are processed independently, in a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dialgraph.llm.hashing import combine_hashes
from dialgraph.llm.rows import pack_row, text_or_empty, unpack_row
from dialgraph.llm.suffixes import SuffixIndex
from dialgraph.llm.tasks import make_batch_udf

RUNS = "ARRAY<STRUCT<start BIGINT, length BIGINT, period BIGINT>>"

_CHARS_PER_STEP = 1 << 18
_WORDS_PER_INDEX = 1 << 16
_BLOCKS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class RepetitionConfig:
    """Run thresholds: a run must span at least ``min_words`` words and ``min_periods`` periods."""

    min_words: int = 6
    min_periods: float = 4

    def __post_init__(self):
        if self.min_periods < 3:
            raise ValueError("min_periods must be 3 or more")


def find_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Add ``runs`` (each with ``start``, ``length`` and ``period`` in words) and ``collapsed``.

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and is reported
    with its smallest period. Runs may overlap or nest, and are sorted by start, then period.
    ``collapsed`` drops the words after each run's first period and joins the rest by single spaces.

    Null or blank texts have no runs and collapse to an empty string. Long texts are not truncated;
    only a fully repetitive segment has to fit in a single index, at about 150 bytes per word.
    Duplicate rows each get a result. Input columns are preserved unless an output column has the
    same name. Empty input produces empty output.
    """
    results = _with_run_results(docs, repetition)
    return unpack_row(results, runs=col("found.runs"), collapsed=col("found.collapsed"))


def collapse_runs(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Replace ``text`` with ``collapsed`` from ``find_runs``; texts without runs are unchanged."""
    text = when(F.size("found.runs") > 0, col("found.collapsed")).otherwise(
        col("row.text")
    )
    return unpack_row(_with_run_results(docs, repetition), text=text)


def find_sequence_runs(
    symbols: np.ndarray, repetition: RepetitionConfig = RepetitionConfig()
) -> np.ndarray:
    """Return a sequence's runs as (start, length, period) rows, sorted by start, then period."""
    segment_ids = _assign_segment_ids(symbols, math.ceil(repetition.min_periods) - 1)
    sizes = np.bincount(segment_ids)
    run_batches = [np.empty((0, 3), np.int64)]
    sizes[sizes < repetition.min_words] = 0
    positions = np.flatnonzero(sizes[segment_ids])
    ends = np.cumsum(sizes[sizes > 0])
    split_points = ends[:-1][np.diff(ends // _WORDS_PER_INDEX) > 0]
    for batch in filter(len, np.split(positions, split_points)):
        # Give each segment a disjoint symbol range so runs cannot cross segment boundaries.
        _, ids = np.unique(symbols[batch], return_inverse=True)
        run_batches.append(
            runs := _find_runs_with_index(
                segment_ids[batch] * len(batch) + ids, repetition
            )
        )
        runs[:, 0] = batch[runs[:, 0]]
    return np.vstack(run_batches)


def _assign_segment_ids(symbols: np.ndarray, min_pair_count: int) -> np.ndarray:
    """Assign segment ids by splitting at rare bigrams. Hash collisions only lengthen segments."""
    unsigned = symbols.astype(np.uint64)
    pair_hashes = combine_hashes(unsigned[:-1], unsigned[1:])
    _, pair_ids, counts = np.unique(
        pair_hashes, return_inverse=True, return_counts=True
    )
    is_segment_start = np.ones(len(symbols), bool)
    is_segment_start[1:] = (counts < min_pair_count)[pair_ids]
    return np.cumsum(is_segment_start)


def _find_runs_with_index(
    symbols: np.ndarray, repetition: RepetitionConfig
) -> np.ndarray:
    index = SuffixIndex(symbols)
    run_batches = [np.empty((0, 3), np.int64)]
    blocks = index.repeated_blocks()
    for offset in range(0, blocks.shape[1], _BLOCKS_PER_STEP):
        block_starts, periods = _find_candidate_periods(
            index, blocks[:, offset : offset + _BLOCKS_PER_STEP], len(symbols)
        )
        start, end = index.stretches(block_starts, periods)
        is_long_enough = end - start >= np.maximum(
            repetition.min_words, repetition.min_periods * periods
        )
        run_batches.append(
            np.unique(
                np.column_stack([start, end - start, periods])[is_long_enough], axis=0
            )
        )
    runs = np.unique(np.vstack(run_batches), axis=0)
    # A run also matches multiples of its period. Keep the smallest period, which sorts first.
    runs = runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_candidate_periods(
    index: SuffixIndex, blocks: np.ndarray, size: int
) -> np.ndarray:
    """Return block starts (row 0) and candidate periods (row 1) from matches in the next window."""
    first = index.next_occurrences(blocks, blocks[0] + blocks[1])
    window_end = np.minimum(blocks[0] + 2 * blocks[1], size)
    has_match = first < window_end
    blocks, first, window_end = (
        blocks[:, has_match],
        first[has_match],
        window_end[has_match],
    )
    starts, second = blocks[0].astype(np.int64), index.next_occurrences(
        blocks, first + 1
    )
    candidates = [(starts, first - starts)]

    has_second_match = second < window_end
    starts, first, second, window_end = (
        arr[has_second_match] for arr in (starts, first, second, window_end)
    )
    candidates.append((starts, second - starts))
    # In a longer progression, the step is a period of the block itself. A later occurrence is only
    # a candidate if the shift aligns the boundaries where this shorter periodicity ends.
    step = second - first
    for block_boundary, match_boundary in zip(
        index.stretches(starts, step), index.stretches(first, step)
    ):
        match_start = starts + match_boundary - block_boundary
        is_later = (second < match_start) & (match_start < window_end)
        candidates.append((starts[is_later], (match_start - starts)[is_later]))
    return np.hstack(candidates)


def _with_run_results(docs: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    result_type = f"STRUCT<runs {RUNS}, collapsed STRING>"
    find_runs_udf = make_batch_udf(
        docs.sparkSession, partial(_analyze_texts, repetition=repetition), result_type
    )
    return pack_row(docs, found=find_runs_udf(text_or_empty()))


def _analyze_texts(texts: list[str], repetition: RepetitionConfig) -> list[tuple]:
    batch_ids = np.cumsum([len(text) for text in texts]) // _CHARS_PER_STEP
    boundaries = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
    batches = (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))
    return [
        result for batch in batches for result in _analyze_text_batch(batch, repetition)
    ]


def _analyze_text_batch(
    texts: list[str], repetition: RepetitionConfig
) -> Iterator[tuple]:
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word)
    row_ids = tokens.value_parent_indices().filter(is_word)
    row_ids = row_ids.to_numpy()
    # Give each text a disjoint symbol range so runs cannot cross text boundaries.
    runs = find_sequence_runs(
        row_ids * len(words) + words.dictionary_encode().indices.to_numpy(), repetition
    )

    row_range = np.arange(len(texts) + 1)
    keep_mask = ~_is_repeat(runs, len(words))
    collapsed_words = pa.ListArray.from_arrays(
        row_ids[keep_mask].searchsorted(row_range), words.filter(keep_mask)
    )
    offsets = row_ids.searchsorted(row_range).tolist()
    runs_by_text = [[] for _ in texts]
    for row_id, (start, length, period) in zip(
        row_ids[runs[:, 0]].tolist(), runs.tolist()
    ):
        runs_by_text[row_id].append((start - offsets[row_id], length, period))
    return zip(runs_by_text, pc.binary_join(collapsed_words, " ").to_pylist())


def _is_repeat(runs: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the words that lie in any run after that run's first period."""
    start, length, period = runs.T
    start_counts, end_counts = (
        np.bincount(start + offset, minlength=size + 1) for offset in (period, length)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0
