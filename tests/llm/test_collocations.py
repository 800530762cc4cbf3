"""Test phrase counts and collocations against Python and SQL reference implementations."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from dialgraph.llm import phrase_counts, queries
from dialgraph.llm.collocations import score_phrases, find_top_collocations
from dialgraph.llm.fm_index import BREAK, LEFT, RIGHT, BidirectionalIndex
from dialgraph.llm.phrase_counts import PhraseCountConfig, find_frequent_phrases
from dialgraph.llm.phrase_shards import iter_shards
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
)
from tests.support import assert_rows, assert_same_table, data_dir, make_df


def reference_phrases(rows, config: PhraseCountConfig) -> list[tuple]:
    counts = Counter()
    left_counts = Counter()
    right_counts = Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for counter in (counts, left_counts, right_counts):
                counter[lang, ""] += len(words)
            for start in range(len(words)):
                for end in range(
                    start + 1, min(start + config.max_words, len(words)) + 1
                ):
                    key = lang, " ".join(words[start:end])
                    counts[key] += 1
                    left_counts[key] += start > 0
                    right_counts[key] += end < len(words)
    frequent = (
        key for key, count in counts.items() if count >= config.min_count or not key[1]
    )
    return [
        (*key, counts[key], left_counts[key], right_counts[key]) for key in frequent
    ]


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 2), (1, 2), (50, 2), (3000, 4), (3000, 300)]
)
def test_left_and_right_extension_yield_same_phrases_and_ranges(size, alphabet):
    def to_dict(phrases) -> dict:
        stats = zip(phrases.counts.tolist(), *phrases.lows.tolist())
        return dict(zip(map(tuple, phrases.words.T.tolist()), stats))

    symbols = np.random.default_rng(size).integers(alphabet, size=size)
    index = BidirectionalIndex(symbols, 6)
    levels = list(index.phrases())
    for length, level in enumerate(levels, 1):
        windows = zip(*(symbols[start:].tolist() for start in range(length)))
        expected = Counter(window for window in windows if BREAK not in window)
        assert {words: stats[0] for words, stats in to_dict(level).items()} == expected
    for shorter, longer in zip(levels, levels[1:]):
        for side in (LEFT, RIGHT):
            assert to_dict(index.extended(shorter, side)) == to_dict(longer)


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows > 100
    assert_same_table(
        queries.collocations(spark, data_dir("sf0.01")).toArrow(), expected
    )


@pytest.mark.parametrize("filter_cells", [phrase_counts.MAX_FILTER_CELLS, 1])
def test_finds_frequent_phrase_that_is_rare_in_each_shard(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(phrase_counts, "MAX_FILTER_CELLS", filter_cells)
    rows = [
        (n, f"{generate_text(n)} Once In Each shard {generate_text(-n)}", "ab"[n % 2])
        for n in range(59)
    ]
    config = PhraseCountConfig(shard_bytes=200, group_bytes=5000)
    expected = reference_phrases(rows, config)
    assert [row[0] for row in expected if row[1] == "once in each shard"] == ["a"]
    assert_rows(find_frequent_phrases(make_documents(spark, rows), config), expected)


def test_handles_counts_above_255_and_overlapping_phrases(spark):
    rows = [(1, "la " * 1001, "en"), (2, "do re, " * 999, "en")]
    config = PhraseCountConfig(min_count=1000)
    assert_rows(
        find_frequent_phrases(make_documents(spark, rows), config),
        reference_phrases(rows, config),
    )


@pytest.mark.parametrize(
    "text", [generate_text(0, 20_000), "la " * 50_000, "." * 150_000], ids=len
)
def test_long_text_is_split_into_bounded_shards(text):
    shards = list(
        iter_shards([pa.record_batch({"lang": ["en"], "text": [text]})], 4, 10_000)
    )
    assert len(shards) > 10 and max(shard.word_counts[0] for shard in shards) < 5000
    assert sum(shard.sign * shard.word_counts[0] for shard in shards) == len(
        text.strip(".").split()
    )


@pytest.mark.parametrize(
    ("max_words", "shard_bytes"), [(1, 40), (3, 1), (4, 30), (4, 300)]
)
def test_phrases_and_extensions_spanning_shards_are_counted_once(
    spark, max_words, shard_bytes
):
    doc_chars = np.random.default_rng(0).choice([*"aab   \t" * 4, "."], (4, 300))
    rows = [
        (doc_id, "".join(chars), "ab"[doc_id % 2])
        for doc_id, chars in enumerate(doc_chars)
    ]
    config = PhraseCountConfig(max_words, min_count=2, shard_bytes=shard_bytes)
    assert_rows(
        find_frequent_phrases(make_documents(spark, rows), config),
        reference_phrases(rows, config),
    )


def test_edge_case_rows_and_empty_input(spark):
    extra_rows = [
        (9, "É é\xa0x\ty;Z\x0bz\x1c z?!" * 300, "und", "web"),
        (10, "...", "", "web"),
    ]
    docs = make_edge_case_documents(spark).unionByName(
        make_documents(spark, extra_rows), allowMissingColumns=True
    )
    config = PhraseCountConfig(max_words=5, min_count=2, shard_bytes=1000)
    assert_rows(
        find_frequent_phrases(docs, config),
        reference_phrases(odd_rows() + extra_rows, config),
    )
    assert find_top_collocations(docs.limit(0)).count() == 0
    assert find_top_collocations(docs.filter("text IS NULL")).count() == 0


def test_drops_nested_phrases_and_breaks_ties_by_count_and_byte_order(spark):
    counts = {"a b c": 8, "a b": 2, "b c": 3, "😀 x": 5, "￮ y": 5, "p q": 6}
    text = ".".join(phrase for phrase, count in counts.items() for _ in range(count))
    result = find_top_collocations(
        make_documents(spark, [(1, text)]), PhraseCountConfig(min_count=5), top=5
    )
    top_phrases = [("p q", 1_000_000), ("￮ y", 1_000_000), ("😀 x", 1_000_000)]
    top_phrases += [("b c", 916_666), ("a b c", 761_904)]
    expected = [(rank, *row, 1) for rank, row in enumerate(top_phrases, 1)]
    assert_rows(result.select("rank", "phrase", "score", "cut"), expected)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = {"": 2**63 - 1, "a": 2**62 + 1, "b": 2**62, "a b": 2**62}
    rows = [("en", *entry) for entry in counts.items()]
    phrases = make_df(spark, "lang STRING, phrase STRING, count BIGINT", rows)
    assert_rows(score_phrases(phrases).select("phrase", "score"), [("a b", 999_999)])
