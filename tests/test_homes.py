"""Tests for shuffle volume and correctness of vector propagation across graph partitions."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import format_string, lit, signum, xxhash64

from dialgraph import schemas
from dialgraph.algorithms.homes import partition_graph
from dialgraph.algorithms.network import laid_out
from dialgraph.learning.embeddings import embed_numbers
from dialgraph.operators.graph import get_contact_links
from tests import samples
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def make_community_chain(count: int, size: int = 6) -> list[tuple[int, int]]:
    starts = range(0, count * size, size)
    clique_edges = [
        pair for start in starts for pair in combinations(range(start, start + size), 2)
    ]
    return clique_edges + [(start - 1, start) for start in starts[1:]]


def test_only_cross_partition_vectors_are_shuffled(spark):
    edges = {
        (str(a), str(b), 1.0)
        for pair in make_community_chain(800)
        for a in pair
        for b in pair
    }
    with laid_out(
        make_df(spark, "src STRING, dst STRING, weight DOUBLE", edges)
    ) as network:
        partitioned = partition_graph(network)
        assert partitioned.links.filter("home != dst_home").count() < len(edges) / 10
        assert (
            partitioned.numbers.select("home").distinct().count()
            > partitioned.partitions
        )
        # The first step needs only the partitioned links, and Spark adds no exchange to the next.
        vectors = partitioned.spread_derived(["double(src)"])
        assert get_physical_plan(vectors).count("Exchange") == 1
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            partitioned.spread(vectors, 1)
        )


@pytest.mark.parametrize(("steps", "hub_degree"), [(0, 100), (2, 10), (6, 100)])
def test_embeddings_match_dense_matrix_powers(spark, steps, hub_degree):
    pairs = [
        *make_community_chain(5),
        (30, 31),
        *((node, 30 + node % 2) for node in range(30)),
    ]
    edges = [(f"{a:02}", f"{b:02}", 60, 1 + a * b % 7) for a, b in pairs]
    adjacency = np.zeros((32, 32))
    for (a, b), (*_, call_count) in zip(pairs, edges):
        adjacency[a, b] = adjacency[b, a] = np.log1p(call_count)
    walk_matrix = 0.25 * np.eye(32) + 0.75 * adjacency / np.sqrt(
        np.outer(*[adjacency.sum(0)] * 2)
    )
    signs = (
        signum(xxhash64(format_string("%02d", "id"), lit(dim))) for dim in (1, 2, 3)
    )
    vectors = (
        np.linalg.matrix_power(walk_matrix, steps)
        @ spark.range(32).select(*signs).collect()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = (walk_matrix @ walk_matrix) * (vectors @ vectors.T) * (1 - np.eye(32))

    links = get_contact_links(make_df(spark, schemas.EDGES, edges))
    listed = ["03", "04", "31"]
    embeddings = embed_numbers(
        links, samples.watchlist(spark, *listed), 3, steps, hub_degree
    )
    _, actual_vectors, _, scores = zip(*sorted(collect_sorted_rows(embeddings)))
    assert np.allclose(actual_vectors, vectors, atol=1e-7)
    assert np.allclose(scores, similarity[:, [3, 4, 31]].sum(1), atol=1e-8)
