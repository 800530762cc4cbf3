"""Tests for merging, filtering and auditing calls, and for building edges and vertices."""

import pytest
from pyspark.sql.functions import col

from dialgraph import schemas
from dialgraph.functions.phone import (
    STRICT_MOBILE,
    MobileRule,
    classify_number,
    normalize_number,
)
from dialgraph.functions.times import to_epoch_seconds, format_epoch_seconds
from dialgraph.operators import (
    call_audits,
    calls,
    dumps,
    edges,
    owners,
    profiles,
    vertices,
)
from tests import samples
from tests.samples import IN, MASKED, OUT, A, B, C, make_call_record
from tests.support import assert_rows, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def parsed(spark):
    return dumps.parse_dumps(samples.make_lines(spark, samples.DUMP_LINES)).checkpoint()


@pytest.fixture(scope="module")
def merged(parsed):
    return calls.merge_calls(
        dumps.extract_calls(parsed), dumps.extract_profiles(parsed)
    ).checkpoint()


def make_calls_df(spark, *records):
    return make_df(spark, schemas.CALLS, records)


def test_edges_do_not_double_count_calls(merged):
    assert merged.count() == 12
    assert_rows(edges.build_edges(merged), samples.EDGES)
    reports = edges.build_edge_reports(merged)
    assert reports.count() == 7
    assert_rows(
        edges.find_double_reported_edges(reports),
        [(A, B, 100, 2, 60, 1), (B, A, 31, 1, 30, 1)],
    )


def test_vertices_have_nulls_for_missing_direction_or_dump(spark, parsed):
    edges_df = make_df(spark, schemas.EDGES, samples.EDGES)
    vertices_df = vertices.build_vertices(
        edges_df, profiles.get_most_complete_profiles(dumps.extract_profiles(parsed))
    )
    assert_rows(
        vertices_df.select(
            "user_mobile", *schemas.VERTEX_TOTALS, "created_time", "channel_code"
        ),
        [
            (A, 241, 5, 200, 3, 41, 2, "2017-05-20 00:00:00", "c2"),
            (B, 231, 5, 131, 3, 100, 2, "2017-05-21 00:00:00", None),
            (C, 200, 3, None, None, 200, 3, None, None),
            (MASKED, 10, 1, 10, 1, None, None, None, None),
        ],
    )
    assert_rows(
        vertices.vertex_ids(vertices.filter_subscriber_vertices(vertices_df)),
        [(A,), (B,)],
    )
    assert_rows(
        vertices.outgoing_totals(edges_df), [(A, 200, 3), (B, 131, 3), (MASKED, 10, 1)]
    )
    assert_rows(
        vertices.incoming_totals(edges_df), [(A, 41, 2), (B, 100, 2), (C, 200, 3)]
    )
    assert_rows(
        vertices.call_totals(edges_df),
        [row[:3] for row in collect_sorted_rows(vertices_df)],
    )


def test_owner_stats_include_calls_excluded_from_graph(merged):
    assert_rows(owners.call_stats(merged), [(A, 8, 265, 33.125), (B, 4, 191, 47.75)])
    assert_rows(
        owners.call_stats_with_addresses(merged),
        [
            (A, 8, 265, 33.125, (("上海", 1), ("北京", 5), ("未知", 2))),
            (B, 4, 191, 47.75, (("杭州", 4),)),
        ],
    )


def test_anomaly_rates_have_one_row_per_rule_even_for_empty_input(merged):
    rules = call_audits.anomaly_rules()
    assert_rows(
        call_audits.compute_anomaly_rates(merged), [(rule, 1, 1 / 12) for rule in rules]
    )
    assert_rows(
        call_audits.compute_anomaly_rates(merged.limit(0)),
        [(rule, 0, None) for rule in rules],
    )


@pytest.mark.parametrize("heavy_rows", [0, 40, calls.HEAVY_ROWS])
def test_deduplication_does_not_depend_on_skew_threshold(
    spark, heavy_rows, monkeypatch
):
    monkeypatch.setattr(calls, "GIANT_ROWS", 50 + heavy_rows)
    rows = samples.make_edge_case_tables()["call_records"]
    dump_ids, latest_by_key = {}, {}
    for row in sorted(
        rows, key=lambda row: (row[3] is not None, row[3], row[0], row[1])
    ):
        dump_ids.setdefault(row[2], set()).add(row[0])
        latest_by_key[row[2], row[4], row[5]] = row
    single_dump_rows = {row for row in rows if len(dump_ids[row[2]]) == 1}
    calls_df = make_calls_df(spark, *rows)
    assert_rows(calls.unique_calls(calls_df, heavy_rows), latest_by_key.values())
    assert_rows(
        calls.merge_calls(calls_df, heavy_rows=heavy_rows),
        {*latest_by_key.values(), *single_dump_rows},
    )


def test_empty_second_dump_triggers_deduplication(spark):
    duplicates_df = make_calls_df(
        spark, make_call_record(1, 0, A, B, "t"), make_call_record(1, 1, A, B, "t")
    )
    dumps_df = make_df(
        spark, "user_mobile STRING, dump_id INT, record_cnt INT", [(A, 1, 2), (A, 2, 0)]
    )
    assert calls.merge_calls(duplicates_df).count() == 2
    assert_rows(
        calls.merge_calls(duplicates_df, dumps_df), [make_call_record(1, 1, A, B, "t")]
    )


def test_latest_duplicate_determines_whether_call_was_connected(spark):
    duplicates_df = make_calls_df(
        spark,
        make_call_record(2, 0, A, B, "t"),
        make_call_record(1, 0, A, B, "t", 0, created="2024"),
    )
    assert calls.filter_person_calls(calls.merge_calls(duplicates_df)).count() == 0


def test_mobile_rule_is_configurable(spark):
    peers = [B, MASKED, f"{B[:10]}\n", "07700900123", A, "", None]
    calls_df = make_calls_df(
        spark,
        *(make_call_record(1, pos, A, peer, "t") for pos, peer in enumerate(peers)),
    )

    def collect_valid_peers(*rule):
        return {
            row.call_other_number
            for row in calls.filter_person_calls(calls_df, *rule).collect()
        }

    assert collect_valid_peers() == set(peers[:3])
    assert collect_valid_peers(STRICT_MOBILE) == {B}
    assert collect_valid_peers(MobileRule(prefix="07")) == {"07700900123"}


def test_reconciliation_prefers_higher_count_then_duration_then_caller(spark):
    paired_reports = make_df(
        spark,
        "src STRING, dst STRING, src_sum BIGINT, src_cnt BIGINT, dst_sum BIGINT, dst_cnt BIGINT",
        [
            (A, B, 99, 1, 5, 2),
            (A, C, 7, 1, 8, 1),
            (B, A, 7, 1, 7, 1),
            (C, A, None, 0, 3, 1),
        ],
    )
    assert_rows(
        edges.reconcile_reports(paired_reports),
        [(A, B, 5, 2, B), (A, C, 8, 1, C), (B, A, 7, 1, B), (C, A, 3, 1, A)],
    )


def test_unknown_call_type_is_incoming_in_graph_and_outgoing_in_trace(spark):
    calls_df = make_calls_df(
        spark,
        make_call_record(1, 0, A, B, "2", kind=None),
        make_call_record(2, 0, B, A, "1", kind=IN),
        make_call_record(2, 1, B, A, "1", kind=IN),
        make_call_record(2, 2, B, C, "0"),
    )
    assert_rows(
        calls.orient_calls(calls_df.filter("dump_id = 1")).select("src", "dst"),
        [(B, A)],
    )
    expected = [(B, A, B, "1", None, 60, IN), (A, A, B, "2", None, 60, None)]
    assert call_audits.trace_pair_calls(calls_df, (B, A)).collect() == expected
    assert call_audits.trace_pair_calls(calls_df).collect() == expected
    assert call_audits.trace_pair_calls(calls_df.filter("dump_id = 2")).count() == 0


def test_profile_attributes_come_from_single_dump(spark):
    profiles_df = make_df(
        spark,
        schemas.DUMP_PROFILES,
        [
            (1, A, "undated", "x", "x", None, None, None, None),
            (2, A, "late", "", None, None, "2024-03", None, None),
            (3, A, "twin", "", None, None, "2024-03", None, None),
            (4, A, None, None, None, None, "2024-01", "early", None),
        ],
    )
    earliest = profiles.get_earliest_profiles(profiles_df)
    most_complete = profiles.get_most_complete_profiles(profiles_df)
    assert_rows(earliest, [(A, None, None, None, None, "2024-01", "early", None, True)])
    assert_rows(
        most_complete, [(A, "late", "", None, None, "2024-01", None, None, True)]
    )


def test_number_classification(spark):
    examples = {
        "unknown": [None, "", "未知"],
        "masked": [MASKED, "\n*"],
        "mobile": [A, "12500000000"],
        "prefixed": ["125000000000", f"125831{A}"],
        "toll": ["4000000000"],
        "landline": ["0100000000", "051200000000"],
        "service": ["95533", "9500000000", "10086"],
        "short": ["662", "100860", "9553"],
        "other": [f" {A}", f"{A}\n", f"+86{A}", "１" * 11, "12"],
    }
    expected = [
        (number, kind) for kind, numbers in examples.items() for number in numbers
    ]
    df = make_df(spark, "number STRING, kind STRING", expected)
    assert_rows(df.select("number", classify_number(col("number"))), expected)


def test_only_mobile_numbers_are_normalized(spark):
    variants = [
        A,
        f" {A}\u3000",
        f"+86{A}",
        f"0086{A}",
        f"125831{A}",
        "１３７０００００００１",
    ]
    unchanged = [
        None,
        "",
        " 95533",
        "９５５３３",
        "125000000000",
        f"+44{A}",
        f"{A}0",
        MASKED,
    ]
    expected = [(text, A) for text in variants] + [(text, text) for text in unchanged]
    df = make_df(spark, "text STRING, plain STRING", expected)
    assert_rows(df.select("text", normalize_number(col("text"))), expected)


def test_only_valid_timestamps_in_exact_format_are_parsed(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
    ]
    invalid += [
        "2024/01/01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        None,
    ]
    expected = [("1970-01-01 00:01:01", 61), ("2024-03-10 02:30:00", 1_710_037_800)]
    expected += [(text, None) for text in invalid]
    df = make_df(spark, "text STRING, second BIGINT", expected)
    assert_rows(df.select("text", to_epoch_seconds(col("text"))), expected)


def test_epoch_seconds_round_trip(spark):
    times = ["0001-01-01 00:00:00", "1582-10-10 23:59:59", "2024-03-10 02:30:00"]
    expected = [(time,) for time in [*times, "9999-12-31 23:59:59"]]
    df = make_df(spark, "text STRING", expected)
    assert_rows(
        df.select(format_epoch_seconds(to_epoch_seconds(col("text")))), expected
    )


def test_matches_nearest_callee_record_and_prefers_earlier_on_tie(spark):
    def make_time(second: int) -> str:
        return f"2024-01-01 00:00:{second:02d}"

    outgoing = [
        make_call_record(1, second, A, B, make_time(second), kind=OUT)
        for second in (10, 12, 18, 19)
    ]
    incoming = [
        make_call_record(2, second, B, A, make_time(second), second, IN)
        for second in (7, 13)
    ]
    calls_df = make_calls_df(
        spark, *outgoing, *incoming, make_call_record(1, 0, A, C, make_time(10))
    )
    assert_rows(
        call_audits.match_caller_callee_records(calls_df).select(
            schemas.START, "clock_gap", "mirror_call_time"
        ),
        [
            (make_time(10), -3, 7),
            (make_time(12), 1, 13),
            (make_time(18), -5, 13),
            (make_time(19), None, None),
        ],
    )


def test_conflicting_duplicates_count_null_as_distinct_value(spark):
    calls_df = make_calls_df(
        spark,
        *[make_call_record(1, 0, A, None, None, kind="x", address=None)] * 2,
        make_call_record(1, 1, A, None, None, kind=None, address="x"),
        make_call_record(1, 2, A, B, "t"),
        make_call_record(2, 0, A, B, "t"),
    )
    assert_rows(
        call_audits.find_conflicting_duplicates(calls_df),
        [(A, None, None, 2, 1, 60, 60, 2, 2)],
    )
