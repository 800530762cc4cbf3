"""Tests for random-walk weights and watchlist exposure."""

from math import log

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from dialgraph import schemas
from dialgraph.operators import exposure, graph
from dialgraph.operators.watchlist import from_files, find_unreadable_files
from dialgraph.queries import inputs
from tests import samples
from tests.samples import MASKED, A, B, C, E
from tests.support import assert_rows, data_dir, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def links(spark):
    ignored = [(A, A, 5, 1), (A, E, 5, 0)]
    return graph.get_contact_links(
        make_df(spark, schemas.EDGES, samples.EDGES + ignored)
    ).checkpoint()


@pytest.fixture(scope="module")
def listed(spark):
    return samples.watchlist(spark, B, C, E)


def test_malformed_watchlist_file_yields_no_numbers(spark):
    # The malformed files are synthetic.
    bodies = [
        samples.WATCHLIST_FILE,
        f'{{"a":"{C}","b":null,"c":"","d":{A},"e":["{A}"]}}',
        "{}",
    ]
    bodies += [f'{{"a":"{A}",', f'{{"a":"{A}"}}{{}}', f'["{A}"]', ""]
    files = make_df(spark, schemas.WATCHLIST_FILES, enumerate(bodies))
    assert_rows(from_files(files), [(B, 1, 1), (C, 3, 2), (E, 1, 1)])
    assert_rows(
        find_unreadable_files(files).select("file_id"), [(3,), (4,), (5,), (6,)]
    )


def test_weights_are_biased_towards_watchlisted_neighbours(links, listed):
    b_to_a, c_to_a = log(4) / log(12), log(2) / log(6)
    assert_rows(
        graph.biased_weights(links, listed),
        [
            (A, B, 0.5, 7 / 12),
            (A, C, 0.25, 7 / 24),
            (A, MASKED, 0.25, 0.125),
            (B, A, b_to_a, b_to_a / 2),
            (B, C, 1 - b_to_a, 1 - b_to_a / 2),
            (C, A, c_to_a, c_to_a / 2),
            (C, B, 1 - c_to_a, 1 - c_to_a / 2),
            (MASKED, A, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize("scale", ["log", "linear"])
def test_biased_weights_equal_transition_weights_without_shrinkage(
    links, listed, scale
):
    unbiased = graph.biased_weights(links, listed, shrink=1, scale=scale).drop("w1")
    assert_rows(
        unbiased, collect_sorted_rows(graph.compute_transition_weights(links, scale))
    )


def test_invalid_parameters_raise_value_error(links, listed):
    with pytest.raises(ValueError, match="shrink"):
        graph.biased_weights(links, listed, shrink=1.5)
    with pytest.raises(ValueError, match="scale"):
        graph.compute_transition_weights(links, "cubic")
    with pytest.raises(ValueError, match="means_over"):
        exposure.exposure(links, listed, "some")


def test_exposure_averages_over_all_neighbours_by_default(links, listed):
    assert_rows(exposure.exposure(links, listed), samples.EXPOSURE)
    assert_rows(
        exposure.exposure(links, listed, means_over="listed"),
        [
            (A, 2, 115.5, 2.0),
            (B, 1, 100.0, 2.0),
            (C, 1, 100.0, 2.0),
            (MASKED, 0, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize("k", [1, 2, 3, 4, 5])
def test_cohort_is_limited_to_top_k_even_with_ties(spark, k):
    cohort = exposure.get_exposed_cohort(
        make_df(spark, schemas.EXPOSURE, samples.EXPOSURE), k, tail=2
    )
    ranked = list(enumerate(samples.EXPOSURE[:k], 1))
    assert_rows(
        cohort, [(rank, *row[:2], rank > len(ranked) - 2) for rank, row in ranked]
    )


def test_two_step_exposure_excludes_walks_returning_to_source(spark):
    chain = graph.get_contact_links(
        make_df(spark, schemas.EDGES, [(A, B, 1, 1), (B, C, 1, 1)])
    )
    assert_rows(
        exposure.two_step_exposure(chain, samples.watchlist(spark, A)),
        [(A, 0.0, 0.0), (B, 0.5, 0.0), (C, 0.0, 0.5)],
    )


@pytest.mark.parametrize("page_size", [1, 2, 1000])
def test_paged_adjacency_lists_round_trip_for_any_page_size(spark, page_size):
    links = graph.get_contact_links(
        make_df(spark, schemas.EDGES, samples.make_edge_case_tables()["call_edges"])
    )
    pages = graph.build_paged_adjacency_lists(links, page_size)
    assert_rows(pages.select("src", inline("neighbours")), collect_sorted_rows(links))


def test_hub_adjacency_list_is_split_into_small_pages(spark):
    links = inputs.load_contact_links(spark, data_dir("sf0.01"))
    pages = graph.build_paged_adjacency_lists(links, page_size=50).checkpoint()
    assert_rows(pages.select("src", inline("neighbours")), collect_sorted_rows(links))
    max_degree, max_page_size = pages.agg(
        F.max("degree"), F.max(size("neighbours"))
    ).first()
    assert max_page_size < 100 < max_degree
