"""Hand-computed tests for start time parsing, dump overlaps, location transitions and cascades."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, expr

from dialgraph import schemas
from dialgraph.algorithms.cascades import compute_overdue_cascades
from dialgraph.functions.times import parse_call_start
from dialgraph.operators import histories
from dialgraph.operators.graph import get_contact_links
from dialgraph.operators.keyed import with_previous
from tests.samples import A, B, C, D, make_call_record
from tests.support import assert_rows, make_df


def test_call_start_is_parsed_in_all_supported_formats(spark):
    created = "2024-02-10 08:00:00"
    cases = [
        ("2024-03-10 02:30:00", None, "2024-03-10 02:30:00"),
        ("2024/01/05 10:00:00", created, "2024-01-05 10:00:00"),
        ("02-29 10:00:00", created, "2024-02-29 10:00:00"),
        ("03-01 10:00:00", created, "2023-03-01 10:00:00"),
        ("02-29 10:00:00", "2024-01-10 08:00:00", None),
        ("01-05 10:00:00", "2024/02/10 08:00:00", None),
        ("2024/01-05 10:00:00", created, None),
        ("01/05 10:00:00", created, None),
        (None, created, None),
    ]
    df = make_df(spark, "start STRING, created STRING", [case[:2] for case in cases])
    parsed_start = parse_call_start(col("start"), col("created")).cast("string")
    assert_rows(df.select("*", parsed_start), cases)


def test_with_previous_lags_across_period_boundaries(spark):
    rng = random.Random(0)
    items = {
        key: sorted(rng.choices(range(200), k=size))
        for key, size in enumerate([1, 9, 300])
    }
    df = make_df(
        spark, "k INT, item INT", [(key, item) for key in items for item in items[key]]
    )
    expected = [
        (key, *pair)
        for key, values in items.items()
        for pair in zip(values, [None, *values])
    ]
    assert_rows(with_previous(df, "k", expr("item div 10")), expected)


def test_dumps_are_compared_only_within_overlapping_time_range(spark):
    created = {
        1: "2024-03-15 00:00:00",
        2: "2024-06-01 00:00:00",
        3: "2025-06-01 00:00:00",
        4: "?",
    }
    profiles = [(dump_id, A, time) for dump_id, time in created.items()] * 2
    calls_by_dump = {
        1: [
            (B, "2023-12-31 23:59:59"),
            (None, "2024-01-01 00:00:00"),
            (C, "2024-02-01 00:00:00"),
        ],
        2: [
            (None, "01-01 00:00:00"),
            (D, "2024/03/14 23:59:59"),
            (D, "03-14 23:59:59"),
        ],
    }
    calls_by_dump[2] += [
        (B, "2024-02-01 00:00:00"),
        (B, "2024-03-15 00:00:00"),
        (B, "undated"),
    ]
    calls = [
        make_call_record(d, pos, A, *call)
        for d in calls_by_dump
        for pos, call in enumerate(calls_by_dump[d])
    ]
    actual = histories.compare_overlapping_dumps(
        make_df(
            spark, "dump_id BIGINT, user_mobile STRING, created_time STRING", profiles
        ),
        make_df(spark, schemas.CALLS, calls),
    )
    assert_rows(actual, [(A, 2, 1, 1, 1, 2), (A, 3, 2, 0, 0, 0)])


def test_transitions_skip_unknown_locations_and_use_arrival_month(spark):
    observations = [
        (A, "01-30 12:00:00", "x"),
        (A, "01-31 23:59:00", " x "),
        (A, "01-31 23:59:30", "未知"),
        (A, "02-01 00:01:00", "y"),
        (B, "02-05 10:00:00", "y"),
        (B, "02-05 10:00:00", "x"),
    ]
    calls = [
        make_call_record(1, pos, owner, str(pos), f"2024-{time}", address=location)
        for pos, (owner, time, location) in enumerate(observations)
    ]
    locations = histories.extract_call_locations(
        make_df(spark, schemas.CALLS, calls * 2)
    )
    assert_rows(
        histories.count_location_transitions(locations),
        [("2024-02", "x", "y", 2, 2, 60.0)],
    )


def test_cascades_follow_strongest_earlier_contact_to_any_depth(spark):
    chain = [f"c{n:02d}" for n in range(18)]
    edges = [(a, b, 1, 2) for a, b in zip(chain, chain[1:])]
    edges += [("twig", "c03", 1, 5), ("c04", "twig", 1, 5), ("twig", "c00", 1, 1)]
    edges += [("?", "c01", 1, 9)]
    days = {**{number: day for day, number in enumerate(chain)}, "twig": 9, "alone": 0}
    listed = [(n, datetime(2024, 1, 1) + timedelta(day)) for n, day in days.items()] + [
        ("?", None)
    ]
    actual = compute_overdue_cascades(
        get_contact_links(make_df(spark, schemas.EDGES, edges)),
        make_df(spark, "user_mobile STRING, listed_at TIMESTAMP_NTZ", listed),
    )
    expected = [
        (c, [None, *chain][n], "c00", n, 17 - n + (n <= 3)) for n, c in enumerate(chain)
    ]
    assert_rows(
        actual,
        [*expected, ("twig", "c03", "c00", 4, 0), ("alone", None, "alone", 0, 0)],
    )
