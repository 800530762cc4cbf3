"""Test MinHash components against a brute-force all-pairs reference. Near-duplicates are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from dialgraph.llm import minhash, queries
from dialgraph.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicates,
    star_edges,
)
from dialgraph.llm.minhash_sketch import shingle_set, compute_signatures
from dialgraph.llm.set_links import find_cross_group_candidates
from dialgraph.sources.workspace import scratch_space
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows, data_dir, make_df

SHINGLE_SETS_SCHEMA = "set_id BIGINT, group BIGINT, size BIGINT, shingles ARRAY<BIGINT>"


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def reference_components(
    rows, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets, labels = [
        reference_shingles(row[1], shingle_size) for row in rows
    ], list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            old_label, new_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
    sizes, min_doc_ids = Counter(labels), {}
    for row, label in zip(rows, labels):
        if row[0] is not None:
            min_doc_ids[label] = min(row[0], min_doc_ids.get(label, row[0]))
    return [
        (row[0], len(shingles), min_doc_ids.get(label), sizes[label])
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicates(num_docs: int, num_words: int) -> list[tuple]:
    """Generate texts by changing 1-2 words of an earlier one, so many pairs are near the threshold."""
    rng = random.Random(0)
    texts = [generate_text("origin", num_words).split()]
    while len(texts) < num_docs:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            variant[rng.randrange(num_words)] = rng.choice(["one", "two", "three"])
        texts.append(variant)
    return list(zip(rng.sample(range(num_docs), num_docs), map(" ".join, texts)))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    def make_text(trial: int, start: int) -> str:
        return " ".join(f"{trial}-{word}" for word in range(start, start + size))

    shingle_sets = [
        shingle_set(make_text(trial, start), 1)
        for trial in range(200)
        for start in (0, size // 4)
    ]
    signatures = compute_signatures(shingle_sets, 256)
    assert all(
        np.isin(signature, shingles).all()
        for signature, shingles in zip(signatures, shingle_sets)
    )
    similarities = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert (
        similarities.mean() == pytest.approx(0.6, abs=0.015)
        and similarities.std() < 0.05
    )


def test_query_matches_brute_force_components(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows("documents")]
    expected = [
        (*row[:3], row[0] == row[2], row[3])
        for row in reference_components(rows, 3, 85)
    ]
    assert len({row[2] for row in expected}) < len({text for _, text in rows})
    assert_rows(queries.minhash_components(spark, data_dir("sf0.01")), expected)


def test_components_match_reference_near_similarity_threshold(spark):
    rows = make_near_duplicates(300, 70)
    expected = reference_components(rows)
    assert 20 < len({row[2] for row in expected}) < 200
    assert_rows(near_duplicates(make_documents(spark, rows)), expected)


def test_finds_matches_between_star_graph_leaves(spark, monkeypatch):
    def single_bucket_star_edges(sketches):
        return star_edges(sketches.withColumn("buckets", array(lit(0))))

    monkeypatch.setattr(minhash, "star_edges", single_bucket_star_edges)
    rows = make_near_duplicates(120, 70)
    assert_rows(
        near_duplicates(make_documents(spark, rows)), reference_components(rows)
    )


def test_edge_count_is_linear_in_bucket_size(spark):
    sketches = spark.range(5000).selectExpr("id AS set_id", "array(-1, id) AS buckets")
    assert_rows(star_edges(sketches).groupBy("bucket", "dst").count(), [(-1, 0, 4999)])


def test_shared_boilerplate_below_threshold_yields_no_candidates(spark):
    def make_set_row(set_id: int, num_unique: int) -> tuple:
        return (
            set_id,
            set_id,
            100 + num_unique,
            [*range(-100, 0), *range(50 * set_id, 50 * set_id + num_unique)],
        )

    # Only the last two sets have few enough unique shingles to reach a Jaccard similarity of 4/5.
    sets_df = make_df(
        spark,
        SHINGLE_SETS_SCHEMA,
        [make_set_row(n, 20 if n < 2000 else 12) for n in range(2002)],
    )
    with scratch_space(spark, "test") as scratch:
        assert_rows(
            find_cross_group_candidates(sets_df, Fraction(4, 5), scratch),
            [(2001, 2000)],
        )


def test_cross_group_candidates_only_include_variants_edited_at_same_positions(spark):
    def make_variant(set_id: int, group: int, edit_positions: range) -> tuple:
        return (
            set_id,
            group,
            100,
            [-200 * set_id - i if i in edit_positions else i for i in range(100)],
        )

    variants = [make_variant(n, 0, range(n % 90, n % 90 + 4)) for n in range(1, 3001)]
    sets_df = make_df(
        spark, SHINGLE_SETS_SCHEMA, [*variants, make_variant(4000, 4000, range(20, 31))]
    )
    with scratch_space(spark, "test") as scratch:
        candidates_df = find_cross_group_candidates(sets_df, Fraction(4, 5), scratch)
        assert_rows(candidates_df, [(4000, set_id) for set_id in range(20, 28)])


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{word}" for word in range(num_shingles + 2))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 20),
        make_text("b", 16),
    ]
    texts += ["Two words", "two\tWORDS", "two", "É", "é", "", ""]
    result_df = near_duplicates(
        make_documents(spark, enumerate(texts)), MinHashConfig(3, 0.85)
    )
    expected = enumerate([0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10])
    assert_rows(result_df.select("doc_id", "component_id"), expected)


def test_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_rows(near_duplicates(docs), reference_components(odd_rows()))
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id = 2")))
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), zip([1, 2, 2, 3, 4, 5, 5, None, -7, 8, 2**62])
    )
    assert near_duplicates(docs.limit(0)).count() == 0
