"""Compute exact corpus-wide counts of all frequent phrases from per-shard FM-indexes.

A phrase can be frequent in the corpus yet occur only once per shard, so shards cannot prune phrases
locally. However, most phrases are rare, and emitting them all as strings would shuffle many times
the corpus size. Counting therefore takes two passes. The first emits five bytes per phrase: a short
hash and a count. Hash collisions can only inflate the totals, so filtering on them never drops a
frequent phrase. The second emits the remaining candidates as strings, and Spark sums their exact
counts.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, octet_length

from dialgraph.llm.fm_index import LEFT, RIGHT
from dialgraph.llm.hashing import combine_hashes
from dialgraph.llm.phrase_shards import iter_shards
from dialgraph.llm.rows import text_or_empty
from dialgraph.llm.tasks import Batches, map_batches
from dialgraph.sources.workspace import materialize, scratch_space

NO_LANGUAGE = "und"
# Maximum Bloom filter size in 64-bit cells (64 MB). The filter saturates beyond roughly 100 million
# frequent phrases, so more rare phrases pass as false positives and are aggregated unnecessarily.
MAX_FILTER_CELLS = 1 << 23

_COUNTS = ("count", "left_extensions", "right_extensions")
_MAX_TALLY = 255


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for finding phrases of up to ``max_words`` words seen at least ``min_count`` times.

    The other settings limit memory use and do not affect results: each index covers ``shard_bytes``
    of text, and hash counts are aggregated in one group per ``group_bytes`` of the corpus.
    """

    max_words: int = 4
    min_count: int = 30
    shard_bytes: int = 4 * 2**20
    group_bytes: int = 16 * 2**20

    def __post_init__(self):
        if min(self.max_words, self.min_count, self.shard_bytes, self.group_bytes) < 1:
            raise ValueError("all settings of a counting must be positive")


def find_frequent_phrases(
    docs: DataFrame, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return a materialized table of frequent phrases with ``lang``, ``phrase`` and ``count``.

    Counts include overlapping occurrences. ``left_extensions`` and ``right_extensions`` count the
    occurrences with an adjacent word on that side. Each language also has a row for the empty
    phrase, which holds its total word count.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never cross a
    delimiter in ``phrase_shards.BREAKS``. A null language becomes ``NO_LANGUAGE`` and a null text
    is treated as empty. Long texts are counted in full and split across bounded-size indexes, even
    if they have no delimiters. Duplicate rows are each counted and other columns are ignored.
    Empty input produces empty output.
    """
    lang = coalesce(col("lang").cast("string"), lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    groups = math.ceil((total_bytes or 1) / counting.group_bytes)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(texts, counting, groups)
    )
    schema = ", ".join(
        ["lang STRING, phrase STRING", *(f"{name} INT" for name in _COUNTS)]
    )
    totals = (
        map_batches(
            texts,
            partial(_emit_candidate_phrases, counting, groups, bloom_filter),
            schema,
        )
        .groupBy("lang", "phrase")
        .agg(*(F.sum(name).alias(name) for name in _COUNTS))
    )
    is_frequent_or_empty = (col("count") >= counting.min_count) | (col("phrase") == "")
    return materialize(totals.filter(is_frequent_or_empty), "phrases")


def _build_bloom_filter(
    texts: DataFrame, counting: PhraseCountConfig, groups: int
) -> np.ndarray:
    """Return the cells of a blocked Bloom filter containing the key of every frequent phrase."""

    def aggregate_group(shard_counts: pa.Table) -> pa.Table:
        return _find_frequent_keys(shard_counts, counting.min_count)

    count_keys = partial(_count_shard_keys, counting, groups)
    shard_counts = map_batches(
        texts, count_keys, "group BIGINT, hashes BINARY, counts BINARY"
    )
    keys = shard_counts.groupBy("group").applyInArrow(aggregate_group, "key BIGINT")
    with scratch_space(texts.sparkSession, "phrases") as scratch:
        keys, key_count = scratch.save_counted(keys)
        cells = np.zeros(min(MAX_FILTER_CELLS, 1 + key_count // 2), np.int64)
        key_masks = map_batches(
            keys, partial(_emit_bloom_bits, len(cells)), "cell BIGINT, bits BIGINT"
        )
        cell_masks = (
            key_masks.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _keys(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Return phrase keys with the group id in the high bits and the hash in the low 32 bits."""
    return (hashes % np.uint64(groups << 32)).view(np.int64)


def _count_shard_keys(
    counting: PhraseCountConfig, groups: int, batches: Batches
) -> Batches:
    for shard in iter_shards(batches, counting.max_words, counting.shard_bytes):
        # Overcounting cannot drop a frequent phrase, so this pass need not subtract overlaps.
        if shard.sign < 0:
            continue
        entries = [
            _keys(shard.hashes(phrases), groups) << 8
            | np.minimum(phrases.counts, _MAX_TALLY)
            for phrases in shard.index.phrases()
        ]
        entries = np.sort(np.concatenate(entries))
        starts = np.flatnonzero(np.diff(entries >> 40, prepend=-1))
        boundaries = np.append(starts, len(entries))
        yield pa.record_batch(
            {
                "group": entries[starts] >> 40,
                "hashes": _slice_to_binary((entries >> 8).astype("<u4"), boundaries),
                "counts": _slice_to_binary(entries.astype("u1"), boundaries),
            }
        )


def _slice_to_binary(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return a binary array with the bytes of ``values`` between consecutive boundaries."""
    offsets = pa.py_buffer((boundaries * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _find_frequent_keys(shard_counts: pa.Table, min_count: int) -> pa.Table:
    hashes = np.frombuffer(b"".join(shard_counts["hashes"].to_pylist()), "<u4").astype(
        np.int64
    )
    entries = np.sort(
        hashes << 8 | np.frombuffer(b"".join(shard_counts["counts"].to_pylist()), "u1")
    )
    starts = np.flatnonzero(np.diff(entries >> 8, prepend=-1))
    counts = entries & _MAX_TALLY
    # A saturated counter may represent any larger count, so treat it as frequent.
    counts[counts == _MAX_TALLY] = min_count
    frequent_hashes = entries[starts[np.add.reduceat(counts, starts) >= min_count]] >> 8
    return pa.table({"key": shard_counts["group"][0].as_py() << 32 | frequent_hashes})


def _bloom_positions(
    keys: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter cell index and a mask of its three bits in that cell."""
    hashes = (combine_hashes(keys.view(np.uint64), np.uint64(1)) >> 1).view(np.int64)
    bits = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return (hashes >> 18) % cell_count, bits


def _emit_bloom_bits(cell_count: int, batches: Batches) -> Batches:
    for batch in batches:
        cell, bits = _bloom_positions(batch["key"].to_numpy(), cell_count)
        yield pa.record_batch({"cell": cell, "bits": bits})


def _emit_candidate_phrases(
    counting: PhraseCountConfig, groups: int, cells: Broadcast, batches: Batches
) -> Batches:
    column_names = ["lang", "phrase", *_COUNTS]
    for shard in iter_shards(batches, counting.max_words, counting.shard_bytes):
        empty_phrases = pa.repeat("", len(shard.languages))
        totals = shard.sign * shard.word_counts
        yield pa.record_batch(
            [shard.languages, empty_phrases, *[totals] * 3], column_names
        )
        for phrases in shard.index.phrases():
            cell, bits = _bloom_positions(
                _keys(shard.hashes(phrases), groups), len(cells.value)
            )
            phrases = phrases.take(
                np.flatnonzero(cells.value.take(cell) & bits == bits)
            )
            extensions = (
                shard.index.extensions(phrases, side) for side in (LEFT, RIGHT)
            )
            signed_counts = (
                shard.sign * counts for counts in (phrases.counts, *extensions)
            )
            yield pa.record_batch(
                [*shard.spelled(phrases), *signed_counts], column_names
            )
