"""Check queries against plain Python reference implementations independent of the Spark code and SQL."""

import re
import unicodedata
from collections import Counter, defaultdict, namedtuple
from datetime import datetime
from math import log1p

import pytest

from dialgraph import schemas
from dialgraph.operators.vertices import find_graph_inconsistencies
from dialgraph.queries.catalog import QUERIES
from tests import brute_force
from tests.samples import IN, OUT, make_edge_case_tables, write_tables
from tests.support import assert_rows, make_df

Call = namedtuple("Call", "dump pos owner created peer start address seconds kind")
Profile = namedtuple(
    "Profile", "dump owner name code carrier province created type channel"
)


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_timestamp(text: str | None) -> datetime | None:
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


def is_mobile_number(number: str | None) -> bool:
    return len(number or "") == 11 and number[0] == "1"


TABLES = make_edge_case_tables(seed=2)
TABLES["overdue_numbers"] += [
    (90 + n, f"137000000{n:02d}", None) for n in (2, 3, 7, 10)
]
TABLES["overdue_numbers"] += [(80, "+8613700000004", None), (81, "19900000000", None)]

CALLS = {Call(*row) for row in TABLES["call_records"]}
PROFILES = {Profile(*row) for row in TABLES["dump_profiles"]}
VALID_SMS_RECORDS = [row for row in TABLES["sms_records"] if len(row[3] or "") == 11]
OVERDUE_NUMBERS = {number for _, number, _ in TABLES["overdue_numbers"] if number}
GRAPH = brute_force.build_adjacency(TABLES["call_edges"])
DEDUPLICATED_CALLS = {
    max(duplicates, key=lambda c: (c.created is not None, c.created, c.dump, c.pos))
    for duplicates in group_by(CALLS, lambda c: (c.owner, c.peer, c.start)).values()
}
MERGED_CALLS = DEDUPLICATED_CALLS.union(
    *(
        calls
        for calls in group_by(CALLS, lambda c: c.owner).values()
        if len({c.dump for c in calls}) == 1
    )
)

REFERENCE_IMPLEMENTATIONS = {}


def plain(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def compute_overdue_stats(numbers: list[str]) -> tuple:
    overdue_count = len(OVERDUE_NUMBERS.intersection(numbers))
    return len(numbers), overdue_count, overdue_count / len(numbers)


def compute_transition_probability(src: str, dst: str) -> float:
    return log1p(GRAPH[src][dst]) / sum(map(log1p, GRAPH[src].values()))


@plain
def self_calls():
    return {
        (c.owner, c.start, c.address, c.seconds, c.kind)
        for c in MERGED_CALLS
        if c.peer == c.owner
    }


@plain
def odd_number_calls():
    for c in MERGED_CALLS:
        if not is_mobile_number(c.peer):
            invalid_flags = (c.peer or "")[:1] != "1", len(c.peer or "") != 11
            yield c.dump, c.pos, c.owner, c.peer, c.seconds, c.kind, *invalid_flags


@plain
def odd_call_types():
    calls_by_type = group_by(
        (c for c in MERGED_CALLS if c.kind not in (OUT, IN)), lambda c: c.kind
    )
    for call_type, calls in calls_by_type.items():
        yield call_type, len(calls), len({c.owner for c in calls}), len(calls_by_type)


@plain
def prefix_histogram():
    counts = Counter(c.peer[:3] for c in MERGED_CALLS if len(c.peer or "") == 11)
    return [(prefix, 11, count) for prefix, count in sorted(counts.items())]


@plain
def mobile_number_shapes():
    return [(c.peer[:3], 11) for c in MERGED_CALLS if is_mobile_number(c.peer)]


@plain
def mobile_messages():
    return VALID_SMS_RECORDS


@plain
def sms_summary():
    by_owner = group_by(VALID_SMS_RECORDS, lambda row: row[2]).items()
    return [
        (owner, len(messages), len({row[3] for row in messages}))
        for owner, messages in by_owner
    ]


@plain
def adjacency_lists():
    def build_entry(src: str, dst: str) -> tuple:
        edges = [e for e in TABLES["call_edges"] if {*e[:2]} == {src, dst} and e[3] > 0]
        seconds = sum(e[2] for e in edges)
        call_count = sum(e[3] for e in edges)
        return ("calltime_cnt", call_count), ("calltime_sum", seconds), ("dst", dst)

    return [
        (n, len(peers), tuple(build_entry(n, dst) for dst in sorted(peers)))
        for n, peers in GRAPH.items()
    ]


@plain
def graph_snapshot_diff():
    rows = [line.split(",") for _, _, line in TABLES["edge_lines"]]
    valid_rows = [
        r for r in rows if len(r) == 4 and all(r) and all(x.isdigit() for x in r[2:])
    ]
    old_graph = brute_force.build_adjacency(
        (*r[:2], 1, int(r[3])) for r in valid_rows if int(r[2])
    )
    for number in old_graph.keys() | GRAPH.keys():
        before = set(old_graph.get(number, ()))
        after = set(GRAPH.get(number, ()))
        yield number, len(before & after), len(after - before), len(before - after)


@plain
def top_contacts():
    valid_calls = [
        c
        for c in MERGED_CALLS
        if is_mobile_number(c.peer) and c.peer != c.owner and c.seconds > 0
    ]
    for owner, calls in group_by(valid_calls, lambda c: c.owner).items():
        by_peer = group_by(calls, lambda c: c.peer).items()
        totals = sorted(
            (-len(group), -sum(c.seconds for c in group), peer)
            for peer, group in by_peer
        )
        for rank, (neg_count, neg_seconds, peer) in enumerate(totals[:5], 1):
            yield owner, rank, peer, -neg_count, -neg_seconds, peer in OVERDUE_NUMBERS


@plain
def identity_holders():
    holders = {((p.code or "").strip(" ").upper(), p.owner) for p in PROFILES}
    return [
        (code, n, n in OVERDUE_NUMBERS)
        for code, n in holders
        if re.fullmatch("[0-9]{17}[0-9X]", code)
    ]


@plain
def shared_identities():
    for code, holders in group_by(identity_holders(), lambda row: row[0]).items():
        if len(holders) > 1:
            yield code, tuple(sorted(row[1] for row in holders)), len(holders), sum(
                row[2] for row in holders
            )


@plain
def subscriber_risk_features():
    edges = {(c.owner, c.peer) for c in CALLS} | {
        row[2:4] for row in TABLES["sms_records"]
    }
    edges = {
        (src, dst)
        for src, dst in edges
        if src != dst and re.fullmatch("1[0-9]{10}", dst or "")
    }
    for owner, calls in group_by(DEDUPLICATED_CALLS, lambda c: c.owner).items():
        contacts = {dst for src, dst in edges if src == owner}
        start_times = filter(None, (parse_timestamp(c.start) for c in calls))
        counts = sum(c.kind == OUT for c in calls), sum(
            time.hour < 6 for time in start_times
        )
        mutual_count, overdue = (
            sum((dst, owner) in edges for dst in contacts),
            contacts & OVERDUE_NUMBERS,
        )
        seconds = sum(max(c.seconds, 0) for c in calls if c.peer in overdue)
        ratios = (count / len(calls) for count in counts)
        yield owner, len(calls), *ratios, len(contacts), mutual_count, len(
            overdue
        ), seconds, owner in OVERDUE_NUMBERS


@plain
def exposure_at_dump_time():
    listings = group_by(
        (row for row in TABLES["overdue_numbers"] if row[2]), lambda row: row[1]
    )
    for p in PROFILES:
        if dump_time := parse_timestamp(p.created):
            already_listed = {
                number
                for number, rows in listings.items()
                if min(r[2] for r in rows) <= dump_time
            }
            peers = {c.peer for c in CALLS if c.dump == p.dump} - {None, "", p.owner}
            fallback_status = "listed_later" if p.owner in listings else "not_listed"
            status = "listed_before" if p.owner in already_listed else fallback_status
            yield p.dump, p.owner, len(peers), len(peers & already_listed), status


@plain
def channel_overdue_rates():
    rollup = defaultdict(list)
    for profiles in group_by(PROFILES, lambda p: p.owner).values():
        p = min(profiles, key=lambda p: (p.created is None, p.created, p.dump))
        for group_key in (
            (0, None, None),
            (1, p.carrier, None),
            (2, p.carrier, p.province),
        ):
            rollup[group_key].append(p.owner)
    return [
        (*group_key, *compute_overdue_stats(owners))
        for group_key, owners in rollup.items()
    ]


@plain
def overdue_rate_by_exposure():
    subscribers = [*{p.owner for p in PROFILES} & GRAPH.keys()]
    for band, group in group_by(
        subscribers, lambda n: min(5, len(OVERDUE_NUMBERS & GRAPH[n].keys()))
    ).items():
        yield band, *compute_overdue_stats(group), compute_overdue_stats(group)[
            2
        ] / compute_overdue_stats(subscribers)[2]


@plain
def overdue_rings():
    subgraph = brute_force.build_adjacency(
        e for e in TABLES["call_edges"] if OVERDUE_NUMBERS.issuperset(e[:2])
    )
    for ring in brute_force.connected_components(subgraph):
        if len(ring) >= 3:
            call_counts = [
                count for number in ring for count in subgraph[number].values()
            ]
            yield min(ring), len(ring), len(call_counts) // 2, sum(call_counts) // 2


@plain
def risk_propagation():
    risk = {number: float(number in OVERDUE_NUMBERS) for number in GRAPH}
    for _ in range(10):
        neighbour_risk = {
            n: sum(
                compute_transition_probability(n, dst) * risk[dst] for dst in GRAPH[n]
            )
            for n in GRAPH
        }
        risk = {
            number: 1.0 if number in OVERDUE_NUMBERS else 0.85 * neighbour_risk[number]
            for number in GRAPH
        }
    return risk.items()


@plain
def pagerank_from_overdue():
    scores = restart = {
        n: (n in OVERDUE_NUMBERS) / len(OVERDUE_NUMBERS & GRAPH.keys()) for n in GRAPH
    }
    for _ in range(20):
        inflow = {
            n: sum(
                compute_transition_probability(src, n) * scores[src] for src in GRAPH[n]
            )
            for n in GRAPH
        }
        scores = {
            number: 0.15 * restart[number] + 0.85 * inflow[number] for number in GRAPH
        }
    return scores.items()


@plain
def watchlist_match_audit():
    vertices = {number for edge in TABLES["call_edges"] for number in edge[:2]}
    for number in OVERDUE_NUMBERS:
        normalised = unicodedata.normalize("NFKC", number).strip().removeprefix("+86")
        normalised = normalised if re.fullmatch("1[0-9]{10}", normalised) else number
        status = (
            "matched"
            if number in vertices
            else "misspelt" if normalised in vertices else "absent"
        )
        yield number, normalised, status


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("plain"), TABLES)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(spark, folder, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name]())
    assert expected
    assert_rows(QUERIES[name](spark, folder), expected)


def test_prefix_histogram_is_sorted_and_registers_views(spark, folder):
    assert QUERIES["prefix_histogram"](spark, folder).collect() == prefix_histogram()
    shapes = [
        (None, None) if c.peer is None else (c.peer[:3], len(c.peer))
        for c in MERGED_CALLS
    ]
    assert_rows(spark.table("merged_calls"), map(tuple, MERGED_CALLS))
    assert_rows(spark.table("peer_shapes"), shapes)
    assert_rows(spark.table("mobile_shapes"), mobile_number_shapes())


def test_reports_each_graph_inconsistency_type(spark):
    edges = [
        ("fine", "missing", 10, 1),
        ("fine", "twice", 20, 2),
        ("wrong", "fine", 30, 3),
    ]
    vertex_rows = [
        ("fine", 60, 6),
        ("twice", 20, 2),
        ("twice", 20, 2),
        ("wrong", 30, 4),
        ("idle", 0, 0),
    ]
    vertices = make_df(
        spark, "user_mobile STRING, calltime_sum BIGINT, call_cnt BIGINT", vertex_rows
    )
    assert_rows(
        find_graph_inconsistencies(make_df(spark, schemas.EDGES, edges), vertices),
        [
            ("missing", "no_vertex", 0, 10, 1),
            ("twice", "repeated_vertex", 2, 20, 2),
            ("wrong", "totals_differ", 1, 30, 3),
            ("idle", "no_edges", 1, 0, 0),
        ],
    )
