"""Test periodic run detection against a brute-force reference. Repetitive texts are synthetic."""

import random
import tracemalloc
from itertools import product

import numpy as np
import pytest

from dialgraph.llm import periodic_runs
from dialgraph.llm.periodic_runs import (
    RepetitionConfig,
    collapse_runs,
    find_runs,
    find_sequence_runs,
)
from dialgraph.llm.suffixes import (
    RankBitVector,
    SuffixIndex,
    WaveletTree,
    sort_suffixes,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows, get_physical_plan


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def reference_runs(words, min_words: int = 6, min_periods: float = 4) -> list[tuple]:
    word_ids, period_by_span = {}, {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    for period in range(1, int(len(words) / min_periods) + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2) + [0, period]
        is_long_enough = spans[:, 1] - spans[:, 0] >= max(
            min_words, min_periods * period
        )
        for start, end in spans[is_long_enough].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words: list[str], runs: list[tuple]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def assert_matches_reference(result_df, rows) -> None:
    def make_expected_row(doc_id, text, *_):
        runs = reference_runs(split_words(text))
        return doc_id, runs, reference_collapse_runs(split_words(text), runs)

    actual = [
        (row.doc_id, [*map(tuple, row.runs)], row.collapsed)
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (make_expected_row(*row) for row in rows), key=repr
    )


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 2))
    unit = sum((make_nested_repeats(rng, rng.randrange(depth)) for _ in range(2)), [])
    repeated = unit * rng.randint(1, 9)
    return repeated[rng.randrange(len(unit)) :] + unit[: rng.randrange(len(unit))]


def test_suffix_array_and_range_successors_match_brute_force():
    rng = np.random.default_rng(0)
    for size in (1, 2, 63, 64, 200):
        symbols = rng.integers(2, size=size)
        *_, (suffix_array, _) = sort_suffixes(symbols)
        assert suffix_array.tolist() == sorted(
            range(size), key=lambda i: symbols[i:].tolist()
        )
        low, high = np.sort(rng.integers(size + 1, size=(2, 500)), axis=0)
        min_values = rng.integers(2 * size, size=500)
        expected = [
            min(
                (value for value in suffix_array[start:end] if value >= bound),
                default=size,
            )
            for start, end, bound in zip(low, high, min_values)
        ]
        assert (
            WaveletTree(suffix_array).successors(low, high, min_values).tolist()
            == expected
        )


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_bit_vector_rank_matches_prefix_sums(share):
    for size in (0, 1, 31, 32, 33, 64, 1000):
        bits = np.random.default_rng(size).random(size) < share
        bit_vector = RankBitVector(bits)
        assert bit_vector.ones_before(np.arange(size + 1)).tolist() == [
            0,
            *np.cumsum(bits),
        ]
        assert bit_vector.zeros == size - bits.sum()


def test_periodic_span_boundaries_are_exact_for_any_length():
    lengths = np.array(
        [*range(1, 40), 255, 256, 257, 511, 4095, 4096, 4097, 4369, 70_000]
    )
    ends = np.cumsum(lengths)
    starts = ends - lengths
    index = SuffixIndex(np.repeat(np.arange(len(lengths)) % 2, lengths))
    for positions in (starts, (starts + ends) // 2, ends - 1):
        assert np.array_equal(
            index.stretches(positions, np.ones_like(positions)), [starts, ends]
        )


def test_index_memory_is_bounded_for_long_periodic_sequence():
    symbols = np.arange(200_000) % 7
    tracemalloc.start()
    index = SuffixIndex(symbols)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert index.repeated_blocks().shape[1] > len(
        symbols
    ) and allocated_bytes < 64 * len(symbols)


def test_all_short_binary_sequences_match_reference():
    sequences = list(product((0, 1), repeat=12))
    disjoint_sequences = np.array(sequences) + 2 * np.arange(len(sequences))[:, None]
    expected = [
        [12 * i + start, length, period]
        for i, sequence in enumerate(sequences)
        for start, length, period in reference_runs(sequence, 1, 3)
    ]
    assert (
        find_sequence_runs(disjoint_sequences.ravel(), RepetitionConfig(1, 3)).tolist()
        == expected
    )


@pytest.mark.parametrize("min_periods", [3, 4, 5.5])
def test_nested_repeats_match_reference(min_periods):
    rng = random.Random(min_periods)
    sequences = [make_nested_repeats(rng, 4)[:2000] for _ in range(150)]
    # In these sequences, every block is either periodic itself or contains the one differing word.
    sequences += [
        [2] * prefix_len + ([0] * gap + [1]) * 6
        for prefix_len in range(5)
        for gap in range(1, 40)
    ]
    for sequence in sequences:
        actual = find_sequence_runs(
            np.array(sequence), RepetitionConfig(6, min_periods)
        )
        assert [*map(tuple, actual.tolist())] == reference_runs(
            sequence, 6, min_periods
        )


def test_long_sequence_is_indexed_in_chunks_without_splitting_runs(monkeypatch):
    def record_size_and_build_index(symbols: np.ndarray) -> SuffixIndex:
        chunk_sizes.append(len(symbols))
        return SuffixIndex(symbols)

    rng = random.Random(0)
    chunk_sizes = []
    sequence = []
    for _ in range(100):
        unit = rng.choices(range(200), k=rng.randint(1, 30))
        sequence += unit * rng.randint(1, 6) + unit[: rng.randrange(len(unit))]
    monkeypatch.setattr(periodic_runs, "SuffixIndex", record_size_and_build_index)
    monkeypatch.setattr(periodic_runs, "_WORDS_PER_INDEX", 100)
    assert [
        *map(tuple, find_sequence_runs(np.array(sequence)).tolist())
    ] == reference_runs(sequence)
    assert max(chunk_sizes) < len(sequence) / 10


def test_skips_indexing_passages_with_too_few_repeats(monkeypatch):
    passage = np.arange(5000)
    assert find_sequence_runs(np.tile(passage, 4)).tolist() == [[0, 20_000, 5000]]
    assert find_sequence_runs(np.tile(passage, 4)[1:]).tolist() == []
    monkeypatch.delattr(periodic_runs, "SuffixIndex")
    assert find_sequence_runs(np.tile(passage, 2)).tolist() == []


def test_processes_documents_in_single_pass_without_shuffle(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows("documents")]
    result_df = find_runs(make_documents(spark, rows))
    assert_matches_reference(result_df, rows)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_runs_stop_at_document_boundaries_and_are_case_sensitive(spark):
    rows = [
        (1, "a a a a"),
        (2, "a a a a"),
        (3, "a A\ta\nA a A a A"),
        (4, "a\xa0a " * 6),
    ]
    assert_matches_reference(find_runs(make_documents(spark, rows).coalesce(1)), rows)


def test_detects_run_spanning_entire_long_document(spark):
    passage = generate_text("loop", 30_000)
    result_df = find_runs(
        make_documents(spark, [(1, "ha " * 300_000), (2, f"{passage} " * 5)])
    )
    expected = [(1, 0, 300_000, 1, "ha"), (2, 0, 150_000, 30_000, passage)]
    assert_rows(result_df.selectExpr("doc_id", "inline(runs)", "collapsed"), expected)


def test_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result_df = find_runs(docs.withColumn("runs", docs.lang))
    assert result_df.columns == [*docs.columns, "runs", "collapsed"]
    assert_matches_reference(result_df, odd_rows())
    assert find_runs(docs.limit(0)).count() == 0


def test_collapse_only_rewrites_texts_with_runs(spark):
    rows = [(1, None), (2, " clean\n text "), (3, "so  " + "buy now " * 5 + "please")]
    collapsed_df = collapse_runs(make_documents(spark, rows)).select("doc_id", "text")
    assert_rows(collapsed_df, [*rows[:2], (3, "so buy now please")])
    with pytest.raises(ValueError, match="min_periods"):
        RepetitionConfig(min_periods=2)
