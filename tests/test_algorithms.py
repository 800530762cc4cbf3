"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from itertools import combinations
from math import log1p
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from dialgraph import schemas
from dialgraph.algorithms import (
    communities,
    components,
    cores,
    pagerank,
    paths,
    triangles,
)
from dialgraph.algorithms.contact_books import (
    generate_candidate_pairs,
    compute_contact_popularity,
    find_similar_contact_books,
)
from dialgraph.algorithms.network import HUB_DEGREE, laid_out
from dialgraph.operators.graph import (
    get_contact_pairs,
    symmetrise,
    compute_transition_weights,
)
from dialgraph.queries import inputs
from dialgraph.sources.store import Store
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import scratch_space
from tests import brute_force, samples
from tests.support import assert_rows, data_dir, make_df, collect_sorted_rows


class GraphCase(NamedTuple):
    graph: brute_force.Graph
    listed: set[str]
    pairs: DataFrame
    watchlist: DataFrame
    hub_degree: int


def make_case(spark, edges, listed, hub_degree=HUB_DEGREE) -> GraphCase:
    pairs = get_contact_pairs(make_df(spark, schemas.EDGES, edges)).checkpoint()
    watchlist = samples.watchlist(spark, *listed)
    return GraphCase(
        brute_force.build_adjacency(edges), listed, pairs, watchlist, hub_degree
    )


@pytest.fixture(scope="module")
def shapes(spark) -> GraphCase:
    """A hub with a clique and chain, a ring, isolated pairs with unusual IDs, and ignored edges."""
    pairs = [("hub", f"leaf{n}") for n in range(40)]
    pairs += combinations([f"leaf{n}" for n in range(7)], 2)
    pairs += [("hub", "chain0"), *((f"chain{n}", f"chain{n + 1}") for n in range(12))]
    pairs += [(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)]
    pairs += [("", " "), (" ", ""), ("\uffff", "𠮷")]
    edges = [(src, dst, 60, 1 + index % 4) for index, (src, dst) in enumerate(pairs)]
    edges += [("self", "self", 60, 1), ("hub", "ring0", 60, 0)]
    return make_case(spark, edges, {"leaf3", "leaf20", "𠮷", "absent"}, hub_degree=6)


@pytest.fixture(scope="module")
def delivered(spark) -> GraphCase:
    input_dir = data_dir("sf0.01")
    listed = {
        row[0]
        for row in collect_sorted_rows(inputs.load_overdue_watchlist(spark, input_dir))
    }
    return make_case(
        spark, collect_sorted_rows(read_table(spark, input_dir, "call_edges")), listed
    )


@pytest.fixture(params=["shapes", "delivered"])
def case(request) -> GraphCase:
    return request.getfixturevalue(request.param)


def test_components(case):
    groups = brute_force.connected_components(case.graph)
    assert_rows(
        components.connected_components(case.pairs),
        [
            (number, min_id, len(g))
            for g, min_id in zip(groups, map(min, groups))
            for number in g
        ],
    )


def test_long_chain_is_single_component(spark):
    chain = spark.range(1000, 3000).selectExpr(
        "string(id + 1) AS src", "string(id) AS dst"
    )
    actual = (
        components.connected_components(chain)
        .groupBy("component", "component_size")
        .count()
    )
    assert_rows(actual, [("1000", 2001, 2001)])


def test_hops_to_watchlist(case):
    expected = brute_force.nearest_listed(case.graph, case.listed)
    actual = paths.compute_hops_to_watchlist(
        symmetrise(case.pairs), case.watchlist, case.hub_degree
    )
    assert_rows(actual, [(number, *nearest) for number, nearest in expected.items()])


def test_core_numbers(case):
    expected = brute_force.core_numbers(case.graph)
    actual = cores.compute_core_numbers(symmetrise(case.pairs), case.hub_degree)
    assert_rows(
        actual, [(number, len(case.graph[number]), k) for number, k in expected.items()]
    )


def test_triangles(case):
    expected = []
    for number, neighbours in case.graph.items():
        closed = [b in case.graph[a] for a, b in combinations(neighbours, 2)]
        expected.append(
            (number, len(neighbours), sum(closed), sum(closed) / max(len(closed), 1))
        )
    assert_rows(triangles.count_triangles(case.pairs), expected)


def test_communities_are_connected_and_have_correct_stats(case):
    rows = collect_sorted_rows(communities.communities(case.pairs, case.watchlist))
    labels = {number: community for number, _, community, *_ in rows}
    intra_community_graph = {
        number: {
            neighbour for neighbour in neighbours if labels[neighbour] == labels[number]
        }
        for number, neighbours in case.graph.items()
    }
    expected = [
        (number, number in case.listed, min(g), len(g), len(g & case.listed) / len(g))
        for g in brute_force.connected_components(intra_community_graph)
        for number in g
    ]
    assert sorted(rows) == sorted(expected)
    assert brute_force.modularity(case.graph, labels) > (
        0.85 if len(rows) > 1000 else 0.4
    )


def test_increasing_weight_chain_reaches_local_optimum_in_few_levels(
    spark, monkeypatch
):
    case = make_case(
        spark, [(f"{n:03d}", f"{n + 1:03d}", 60, n + 1) for n in range(400)], set()
    )
    levels, original = [], communities.final_groups
    monkeypatch.setattr(
        communities, "final_groups", lambda ms: levels.extend(ms) or original(ms)
    )
    labels = dict(collect_sorted_rows(communities.detect_communities(case.pairs)))
    modularity = brute_force.modularity(case.graph, labels)
    assert modularity > 0.85 and len(levels) <= 15
    for a, b in {
        (labels[src], labels[dst]) for src in labels for dst in case.graph[src]
    }:
        merged = {
            number: a if label == b else label for number, label in labels.items()
        }
        assert brute_force.modularity(case.graph, merged) <= modularity + 1e-12


def test_communities_do_not_depend_on_partitioning(shapes):
    baseline, repartitioned = (
        communities.detect_communities(shapes.pairs.repartition(n)) for n in (1, 5)
    )
    assert_rows(baseline, collect_sorted_rows(repartitioned))


def test_pagerank_resumes_from_last_commit(spark, shapes, store):
    restart = {number: (number in shapes.listed) / 3 for number in shapes.graph}
    scores = restart
    for _ in range(5):
        previous = scores
        scores = {number: 0.15 * prob for number, prob in restart.items()}
        for number, neighbours in shapes.graph.items():
            total = sum(map(log1p, neighbours.values()))
            for neighbour, call_count in neighbours.items():
                scores[neighbour] += 0.85 * previous[number] * log1p(call_count) / total

    def run_pagerank(**options):
        weights = compute_transition_weights(symmetrise(shapes.pairs))
        reopened = Store(spark, store.root)
        return pagerank.pagerank(
            weights, reopened, "w1", shapes.watchlist, hub_degree=6, **options
        )

    run_pagerank(iterations=2)
    assert_rows(run_pagerank(iterations=5), scores.items())
    assert_rows(run_pagerank(iterations=5), scores.items())
    assert Store(spark, store.root).version == 2
    with pytest.raises(ValueError, match="another run"):
        run_pagerank(iterations=9, damping=0.5)


def test_pagerank_recomputes_when_graph_or_weights_change(spark, store):
    def compute_scores(*edges) -> dict:
        weights = compute_transition_weights(
            symmetrise(make_df(spark, schemas.EDGES, edges))
        )
        return dict(
            collect_sorted_rows(pagerank.pagerank(weights, store, iterations=1))
        )

    assert compute_scores(("a", "b", 1, 1)).keys() == {"a", "b"}
    uniform = compute_scores(("x", "y", 1, 1), ("x", "z", 1, 1))
    skewed = compute_scores(("x", "y", 1, 9), ("x", "z", 1, 1))
    assert skewed["z"] < uniform["z"] == uniform["y"] < skewed["y"]


def test_network_preserves_session_config_and_unpersists_links(spark, shapes):
    original_conf = spark.conf.getAll
    with laid_out(symmetrise(shapes.pairs), hub_degree=20) as network:
        assert network.hubs == ["hub"]
        assert spark.conf.getAll == original_conf
    assert spark.conf.getAll == original_conf
    assert not network.links.is_cached


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(0.4, 4), (0.1, 1), (0.75, 2), (1.0, 3)]
)
def test_similar_contact_books_match_brute_force(spark, min_jaccard, min_shared):
    rng = random.Random(1)
    numbers = [f"137000000{n:02d}" for n in range(80)]
    popularity = [1 / (rank + 1) ** 1.5 for rank in range(80)]
    callees = {
        owner: rng.choices(numbers, popularity, k=rng.randint(1, 25))
        for owner in numbers
    }
    callees[numbers[-1]] = callees[numbers[-2]] = numbers[:2] + numbers[40:43]
    records = [
        record
        for owner in numbers
        for record in make_call_records(owner, callees[owner])
    ]
    books = {owner: set(peers) - {owner} for owner, peers in callees.items()}
    overlaps = [
        (
            a,
            b,
            len(books[a] & books[b]),
            len(books[a] & books[b]) / len(books[a] | books[b]),
        )
        for a, b in combinations(numbers, 2)
        if books[a] & books[b]
    ]
    expected = [
        row for row in overlaps if row[2] >= min_shared and row[3] >= min_jaccard
    ]
    assert expected
    calls = make_df(spark, schemas.CALLS, records)
    assert_rows(find_similar_contact_books(calls, min_jaccard, min_shared), expected)


def test_small_books_of_popular_contacts_yield_few_candidate_pairs(spark):
    rng = random.Random(2)
    popular_numbers = [f"1380000{n:04d}" for n in range(200)]
    records = [
        row
        for n in range(2000)
        for row in make_call_records(f"137{n:08d}", rng.sample(popular_numbers, 6))
    ]
    contacts = compute_contact_popularity(make_df(spark, schemas.CALLS, records))
    with scratch_space(spark, "test") as scratch:
        # Using a single contact as the join key would yield over 130,000 candidate pairs.
        assert generate_candidate_pairs(contacts, 0.4, 4, scratch).count() < 1000


def make_call_records(owner: str, peers: list[str]) -> list[tuple]:
    peers_with_noise = [*peers, samples.MASKED, "95533", None]
    return [
        samples.make_call_record(int(owner), n, owner, peer, "t")
        for n, peer in enumerate(peers_with_noise)
    ]
