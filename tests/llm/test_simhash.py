import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, shiftleft
from xxhash import xxh64_intdigest

from dialgraph.llm import queries, simhash
from dialgraph.llm.gray_index import gray_rank, find_spanning_links
from dialgraph.sources.workspace import scratch_space
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_linked_codes(codes, links) -> dict[int, frozenset]:
    components = {code: frozenset([code]) for code in codes}
    for a, b in links:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_groups(codes, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(codes), 2)
    links = [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    return group_linked_codes(codes, links)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É é x\x1cy z",
        generate_text(1, 70_000),
    ]
    + ["a" + " " * 600_000 + "b", "a b" + " " * 600_000 + "c d"],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.compute_fingerprint(text) & ALL_BITS == reference_fingerprint(text)


def test_adjacent_codes_in_gray_order_differ_by_one_bit(spark):
    codes_df = spark.range(-8, 8).select(shiftleft("id", 60).alias("code"))
    ordered = [row.code for row in codes_df.orderBy(gray_rank(col("code"))).collect()]
    assert ordered[0] == 0
    assert {((a ^ b) & ALL_BITS).bit_count() for a, b in zip(ordered, ordered[1:])} == {
        1
    }


@pytest.mark.parametrize(("page_size", "distance"), [(24, 2), (4096, 3)])
def test_index_components_match_brute_force(spark, page_size, distance):
    rng = random.Random(page_size)
    codes = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        codes.append(rng.choice(codes[:1] if rng.random() < 0.4 else codes) ^ flip_mask)
    signed_codes = {code - 2**64 * (code >> 63) for code in codes}
    with scratch_space(spark, "test") as scratch:
        codes_df = make_df(spark, "code BIGINT", zip(signed_codes))
        links = collect_sorted_rows(
            find_spanning_links(codes_df, distance, scratch, page_size)
        )
    assert group_linked_codes(signed_codes, links) == reference_groups(
        signed_codes, distance
    )


def test_dense_component_yields_only_spanning_tree_links(spark):
    with scratch_space(spark, "test") as scratch:
        assert (
            find_spanning_links(spark.range(4096).toDF("code"), 2, scratch).count()
            == 4095
        )


def test_query_matches_brute_force(spark, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows("documents", "sf0.001")
    ]
    rows += [
        (9000 - n_words, generate_text("growing", n_words))
        for n_words in range(400, 520, 2)
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_groups(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{code:016x}",
            min(d for d, fp in fingerprints.items() if fp in components[code]),
        )
        for doc_id, code in fingerprints.items()
    ]
    assert any(len(component) > 3 for component in components.values())
    assert_rows(
        queries.simhash_components(spark, str(tmp_path)).drop("component_size"),
        expected,
    )


def test_assigns_component_to_every_edge_case_row(spark):
    actual_df = simhash.find_near_duplicates(make_edge_case_documents(spark)).drop(
        "fingerprint"
    )
    components = (
        [(1, 3)] * 3 + [(4, 2)] * 2 + [(5, 1)] * 2 + [(None, 1)] + [(-7, 2)] * 2
    )
    components += [(8, 1), (2**62, 1)]
    assert_rows(
        actual_df, [(row[0], *c) for row, c in zip(odd_rows(), components, strict=True)]
    )


def test_deduplication_keeps_one_row_per_component(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), zip([1, 4, 5, 5, None, -7, 8, 2**62]))
    assert set(collect_sorted_rows(deduplicated_df)) <= set(collect_sorted_rows(docs))


def test_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).count() == 0
