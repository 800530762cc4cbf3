import random
import string
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from dialgraph.llm import cgk, queries
from dialgraph.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    decontaminate,
    find_leaks,
)
from dialgraph.llm.slabs import CHUNK_CHARS, bounded_pieces
from dialgraph.llm.tables import TABLES
from dialgraph.sources.workspace import shared_folder
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import (
    assert_rows,
    data_dir,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def substring_edit_distance(pattern, text) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        words[i : i + 1] = rng.choice([[], [f"new{i}"], [f"new{i}", words[i]]])
    return " ".join(words)


def add_typos(text: str, typo_rate: float, rng: random.Random) -> str:
    """Randomly delete, replace or duplicate a ``typo_rate`` fraction of the letters."""
    chars = list(text)
    letter_positions = [i for i, char in enumerate(text) if char.isalpha()]
    for i in rng.sample(letter_positions, round(typo_rate * len(letter_positions))):
        chars[i] = rng.choice(["", rng.choice(string.ascii_lowercase), chars[i] * 2])
    return "".join(chars)


def test_alignments_match_reference_edit_distance():
    rng = np.random.default_rng(1)
    patterns = rng.integers(1, 4, (200, 9))
    regions = rng.integers(1, 4, (200, 14))
    lengths = rng.integers(1, 10, 200)
    actual = cgk.find_best_alignments(patterns, lengths, regions).T
    for pattern, length, region, (edits, start, end) in zip(
        patterns, lengths, regions, actual
    ):
        assert edits == substring_edit_distance(pattern[:length], region)
        assert edits == substring_edit_distance(pattern[:length], region[start:end])


def test_cgk_walks_resynchronize_after_insertion():
    symbols = np.random.default_rng(2).integers(1, 2**64, (100, 51), np.uint64)
    tables = cgk.tables_for(50, 3, 0.9, 4)
    assert (tables.embed(symbols[:, 1:]) == tables.embed(symbols[:, :-1])).mean() > 0.7


@pytest.mark.parametrize("words", [7, 14, 20, 34, 47, 64, 65, 140])
def test_recall_meets_target_at_max_edit_distance(words):
    rng = random.Random(words)
    max_edits = int(words * 0.15)
    items = [(item_id, generate_text(item_id, words)) for item_id in range(200)]
    quotes = {
        item_id: apply_random_edits(item, max_edits, rng) for item_id, item in items
    }
    texts = [
        f"{generate_text(-n, 9)} {quote} {generate_text(n / 2, 9)}"
        for n, quote in quotes.items()
    ]
    leaks = BenchmarkIndex(items).leaks(texts)
    assert sum(map(bool, leaks)) >= 0.95 * len(items)
    for (item_id, item), text, doc_leaks in zip(items, texts, leaks):
        expected = [(item_id, substring_edit_distance(item.split(), text.split()))]
        assert not doc_leaks or [(leak[0], leak[3]) for leak in doc_leaks] == expected


@pytest.mark.parametrize("share", [0.02, 0.03, 0.05])
def test_detects_stored_benchmark_items_with_typos(share):
    rng = random.Random(share)
    items = [tuple(row.values()) for row in read_parquet_rows("benchmark")]
    texts = [
        f"{generate_text(-n, 9)} {add_typos(item, share, rng)} {generate_text(n, 9)}"
        for n, item in items
    ]
    leaks = BenchmarkIndex(items).leaks(texts)
    detected = [
        [leak[0] for leak in doc_leaks] == [item_id]
        for (item_id, _), doc_leaks in zip(items, leaks)
    ]
    assert sum(detected) >= 0.95 * len(items)


def test_leaks_with_typos_match_reference_character_edit_distance():
    rng = random.Random(0)
    items = [generate_text(size, size) for size in (4, 12, 30, 70)]
    quotes = [
        (item, add_typos(item, n / 100, rng)) for item in items for n in range(1, 16)
    ]
    leaks = BenchmarkIndex([*enumerate(items)]).leaks(
        [f"so {quote} on" for _, quote in quotes]
    )
    expected_count = 0
    for (item, quote), doc_leaks in zip(quotes, leaks):
        edits = substring_edit_distance(item.split(), quote.split())
        is_char_match = substring_edit_distance(
            f" {item} ", f" so {quote} on "
        ) <= 0.08 * len(item)
        expected_count += (
            is_leak := is_char_match or edits <= 0.15 * len(item.split())
        )
        assert [leak[::3] for leak in doc_leaks] in (
            [],
            [(items.index(item), edits)] * is_leak,
        )
    assert len(quotes) > expected_count >= sum(map(bool, leaks)) >= 0.9 * expected_count


def test_span_includes_misspelt_end_words_and_can_cross_chunk_boundary():
    item = "Which planet lies closest to the sun, and how long does a single year last there?"
    quote = "Wich planit lies closest to the SUN and how lonng does a single year last therr"
    filler = generate_text("filler", 40_000)[: CHUNK_CHARS - 30] + " "
    texts = [quote, f"😀 “{quote}!”", f"{filler}{quote} {filler}", f"{quote} {item}"]
    expected = [(start, start + len(quote), 4) for start in (0, 3, len(filler))]
    expected.append((len(quote) + 1, len(quote) + len(item), 0))
    assert BenchmarkIndex([(1, item)]).leaks(texts) == [
        [(1, *span, 16)] for span in expected
    ]
    assert BenchmarkIndex([(1, item)], MatchConfig(max_letter_error=0)).leaks(
        [quote]
    ) == [[]]
    with pytest.raises(ValueError, match="max_letter_error"):
        MatchConfig(max_letter_error=0.5)


def test_fuzzy_word_match_alone_is_not_a_leak():
    index = BenchmarkIndex([(1, "one plan fits"), (2, "plan")])
    assert index.leaks(["one planetarium fits", "", "?"]) == [[], [], []]


def test_texts_beyond_max_edit_distance_are_not_flagged():
    words = generate_text("item", 40).split()
    edited = [f"new{i}" if i % 5 == 2 else word for i, word in enumerate(words)]
    halves = [" ".join(words[:20]), " ".join(words[20:])]
    texts = [
        " ".join(edited),
        *halves,
        " ".join(reversed(words)),
        f"{words[0]} {words[1]} " * 999,
    ]
    assert BenchmarkIndex([(1, " ".join(words))]).leaks(texts) == [[]] * 5


def test_detects_all_partial_quotes_of_twice_the_passage_length():
    words = generate_text("item", 57).split()
    index = BenchmarkIndex([(1, " ".join(words))], MatchConfig(passage_words=12))

    def make_partial_quotes(length: int) -> list[str]:
        windows = (words[i : i + length] for i in range(len(words) - length + 1))
        return [
            " ".join([generate_text("before", 9), *window, generate_text("after", 9)])
            for window in windows
        ]

    assert all(index.leaks(make_partial_quotes(24)))
    assert not any(index.leaks(make_partial_quotes(8)))


def test_rejects_zero_passage_words():
    with pytest.raises(ValueError, match="passage_words"):
        MatchConfig(passage_words=0)


@pytest.mark.parametrize("length", [1, 2, 4, 6, 64, 65, 1000])
def test_same_edit_rate_threshold_applies_to_all_item_lengths(length):
    words = generate_text("item", length).split()
    max_edits = int(length * 0.15)
    quote_lengths = length, length - max_edits, length - max_edits - 1, length * 5 // 8
    texts = [" ".join(["before", *words[:count], "after"]) for count in quote_lengths]
    leaks = BenchmarkIndex([(1, " ".join(words))]).leaks(texts)
    expected = [[(0, length)], [(max_edits, length)], [], []]
    assert [[leak[3:] for leak in doc_leaks] for doc_leaks in leaks] == expected


def test_long_text_without_spaces_is_searched_in_chunks():
    item = "天地玄黄宇宙洪荒日月盈昃"
    filler = "寒来暑往" * (CHUNK_CHARS // 4 - 1)
    for text in (filler + item + filler * 3, "x" * (5 * CHUNK_CHARS)):
        chunks = [chunk for _, chunk in bounded_pieces(text)]
        assert "".join(chunks) == text and max(map(len, chunks)) <= 2 * CHUNK_CHARS
    leaks = BenchmarkIndex([(1, item)]).leaks([filler + item + filler * 3])
    assert leaks == [[(1, len(filler), len(filler) + 12, 0, 12)]]


def test_spans_ignore_case_and_punctuation_and_can_cross_chunk_boundary():
    item = generate_text("item", 30)
    long_item = generate_text("long item", 150)
    ideographs = "天地玄黄宇宙洪荒"
    reformatted = item.upper().replace(" ", " —\n“")
    filler = generate_text("filler", 40_000)[: CHUNK_CHARS - 100] + " "
    index = BenchmarkIndex([(1, item), (2, long_item), (3, ideographs)])
    texts = [
        f"😀 {reformatted}!",
        f"{filler}{item} {item}",
        filler + long_item,
        f"曰{ideographs}也",
    ]
    assert index.leaks(texts) == [
        [(1, 2, 2 + len(reformatted), 0, 30)],
        [(1, len(filler), len(filler) + len(item), 0, 30)],
        [(2, len(filler), len(filler) + len(long_item), 0, 150)],
        [(3, 1, 9, 0, 8)],
    ]


def test_query_matches_reference_edit_distance_on_edited_quotes(spark, tmp_path):
    rng = random.Random(0)
    items = [generate_text(n, size) for n, size in enumerate((3, 20, 45, 90))]
    quotes = [
        apply_random_edits(item, len(item.split()) * n // 40, rng)
        for item in items
        for n in range(12)
    ]
    texts = [
        f"{generate_text(-n, 5)} {quote} {generate_text(n / 2, 5)}"
        for n, quote in enumerate(quotes, 9)
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = make_df(spark, TABLES["benchmark"], enumerate(items))
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(map(str.split, items))
        if (edits := substring_edit_distance(words, text.split())) <= 0.15 * len(words)
    }
    leaks = queries.benchmark_leaks(spark, str(tmp_path)).selectExpr(
        "doc_id", "inline(leaks)"
    )
    actual = set(collect_sorted_rows(leaks.select("doc_id", "item_id", "edits")))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 20
    short_quote_df = make_documents(spark, [(0, texts[0])])
    assert [
        decontaminate(short_quote_df, benchmark, min_words=n).count() for n in (3, 4)
    ] == [0, 1]


def test_query_flags_exactly_the_documents_quoting_benchmark_items(spark):
    items = [row["text"] for row in read_parquet_rows("benchmark")]
    docs = read_parquet_rows("documents")
    result = queries.benchmark_leaks(spark, data_dir("sf0.01"))
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items)) for row in docs
    ]
    assert any(has_leak for _, has_leak in expected)
    assert_rows(result.drop("leaks"), expected)


def test_handles_edge_case_documents_and_benchmark_in_blocks(spark):
    last_words = " ".join(odd_rows()[10][1].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "th"),
        (4, last_words),
        (4, last_words),
        (5, last_words),
    ]
    benchmark = make_df(
        spark, TABLES["benchmark"], [*items, (None, generate_text("repeated"))]
    )
    docs = make_edge_case_documents(spark)
    config = MatchConfig(block_bytes=400)
    result = find_leaks(docs, benchmark, config).selectExpr(
        "doc_id", "sort_array(leaks.item_id)"
    )
    assert_rows(
        result,
        [(row[0], {4: (None,), 8: (4, 5)}.get(row[0], ())) for row in odd_rows()],
    )
    clean_df = decontaminate(docs, benchmark)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(odd_rows()) - 3)
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_index_blocks_find_same_leaks_in_one_scan_without_materializing_corpus(spark):
    items = [
        *((item_id, generate_text(item_id, 20)) for item_id in range(12)),
        (None, generate_text(3, 20)),
    ]
    benchmark = make_df(spark, TABLES["benchmark"], items)
    all_items_text = " ".join(text for _, text in reversed(items))
    docs = make_documents(
        spark,
        [
            (1, all_items_text),
            (1, all_items_text),
            (1, generate_text("clean")),
            (2, None),
        ],
    )
    shared_dir = Path(shared_folder(spark))
    existing_files = set(shared_dir.rglob("*.parquet"))
    result = find_leaks(docs, benchmark, MatchConfig(block_bytes=800))
    multi_block_rows = collect_sorted_rows(result)
    written_schemas = {
        tuple(pq.read_schema(file).names)
        for file in set(shared_dir.rglob("*.parquet")) - existing_files
    }
    assert written_schemas == {("index",)}
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert sorted(len(row[-1]) for row in multi_block_rows) == [0, 0, 13, 13]
    assert multi_block_rows == collect_sorted_rows(find_leaks(docs, benchmark))


def test_empty_benchmark_or_documents(spark):
    empty_df, one_item_df = (
        make_df(spark, TABLES["benchmark"], rows)
        for rows in ([], [(1, generate_text(1))])
    )
    assert (
        decontaminate(make_documents(spark, [(1, generate_text(1))]), empty_df).count()
        == 1
    )
    assert find_leaks(make_documents(spark, []), one_item_df).collect() == []
