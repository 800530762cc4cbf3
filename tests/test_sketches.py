"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dialgraph.operators import sketches
from dialgraph.queries import estimates
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.tables import read_table
from tests import brute_force
from tests.samples import make_edge_case_tables, write_tables
from tests.support import data_dir, connect_duckdb, collect_sorted_rows

EXACT_REACH_SQL = f"""
count(DISTINCT user_mobile), count(DISTINCT call_other_number),
count(DISTINCT (user_mobile, call_other_number))
FROM (SELECT *, strftime({sql.parse_timestamp_sql("call_start_time")}, '%Y-%m') AS period FROM call_records)
WHERE period IS NOT NULL AND call_other_number IS NOT NULL
"""


@pytest.fixture(scope="module", params=["delivered", "awkward"])
def folder(request, spark, tmp_path_factory) -> str:
    if request.param == "delivered":
        return data_dir("sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


def exact(folder: str, query: str) -> list[tuple]:
    return connect_duckdb(folder).sql(query).fetchall()


def test_monthly_reach(spark, folder):
    expected = exact(
        folder,
        f"SELECT coalesce(period, 'all'), {EXACT_REACH_SQL} GROUP BY ROLLUP (period)",
    )
    actual = collect_sorted_rows(estimates.approx_monthly_reach(spark, folder))
    for (month, *estimated), (period, *counts) in zip(
        actual, sorted(expected), strict=True
    ):
        assert month == period
        assert estimated == pytest.approx(counts, rel=0.05, abs=2)


def test_merges_sketches_from_overlapping_batches(spark, folder):
    calls = read_table(spark, folder, "call_records")
    early, late = (
        sketches.build_monthly_sketches(calls.filter(f"call_pos {p}"))
        for p in ("< 9", "> 3")
    )
    actual = sketches.estimate_reach_between(
        early.union(late), "2024-01", "2024-03"
    ).first()
    [expected] = exact(
        folder, f"SELECT {EXACT_REACH_SQL} AND period BETWEEN '2024-01' AND '2024-03'"
    )
    assert tuple(actual) == pytest.approx(expected, rel=0.05, abs=2)


def test_duration_quantiles(spark, folder):
    groups = exact(
        folder,
        f"""WITH {sql.UNIQUE_CALLS}
        SELECT coalesce(call_address, '未知'), if(call_type_name = '主叫', 'outgoing', 'incoming'),
               list(call_time ORDER BY call_time)
        FROM unique_calls WHERE call_time > 0 GROUP BY ALL""",
    )
    rows = collect_sorted_rows(estimates.approx_duration_quantiles(spark, folder))
    actual = {row[:2]: row[2:] for row in rows}
    assert len(actual) == len(groups)
    for address, direction, durations in groups:
        count, *quantiles = actual[address, direction]
        assert count == len(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert bisect_left(durations, value) / count <= probability + 0.005
            assert bisect_right(durations, value) / count >= probability - 0.005


def test_frequent_peers(spark, folder):
    counts = dict(
        exact(folder, "SELECT call_other_number, count(*) FROM call_records GROUP BY 1")
    )
    del counts[None]
    total = sum(counts.values())
    actual = dict(collect_sorted_rows(estimates.approx_frequent_peers(spark, folder)))
    assert actual.keys() >= {
        peer for peer, count in counts.items() if count >= 0.004 * total
    }
    for peer, estimate in actual.items():
        assert counts[peer] >= 0.002 * total >= abs(estimate - counts[peer])


def test_overdue_within_two_hops(spark, folder):
    graph = brute_force.build_adjacency(exact(folder, "FROM call_edges"))
    watchlist = {
        number for number, _ in exact(folder, f"WITH {sql.OVERDUE} FROM overdue")
    }
    overdue_peers = {
        number: watchlist.intersection(peers) for number, peers in graph.items()
    }
    actual = collect_sorted_rows(estimates.approx_two_hop_overdue(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(graph)
    outlier_count = 0
    for number, over_num, estimate in actual:
        count = len(
            overdue_peers[number].union(
                *(overdue_peers[peer] for peer in graph[number])
            )
            - {number}
        )
        assert over_num == len(overdue_peers[number])
        assert estimate > 0 if count else estimate == 0
        outlier_count += abs(estimate - count) > max(1, 0.1 * count)
    assert outlier_count <= 0.01 * len(actual)
