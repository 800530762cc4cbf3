"""Test account history against a pure-Python reference, using synthetic dumps."""

import random
from datetime import datetime, timedelta
from itertools import groupby

from dialgraph.plans.account_history import build_history, read_accounts_as_of
from tests import samples
from tests.samples import A, B, dump
from tests.support import assert_rows


def make_account_dump(owner: str, ts, **account) -> str:
    return dump(owner, sections={"account_info": account}, created_time=ts and str(ts))


def test_merges_consecutive_equal_values_within_and_across_days(spark, output):
    rng, snapshots, lines = random.Random(0), {}, []
    for _ in range(600):
        ts = datetime(2024, 3, 1) + timedelta(hours=3 * rng.randrange(200))
        owner, value = rng.choice([A, B]), rng.choice([None, 7, "7", "7", 7, "7 "])
        lines.append(make_account_dump(owner, ts, plan=value))
        snapshots[owner, ts] = value and str(value)
    expected = []
    for owner in (A, B):
        history = sorted(
            (ts, value) for (user, ts), value in snapshots.items() if user == owner
        )
        runs = [
            (value, [t for t, _ in run])
            for value, run in groupby(history, lambda x: x[1])
        ]
        end_times = [*(times[0] for _, times in runs[1:]), None]
        for (value, times), end_time in zip(runs, end_times):
            expected.append(
                (owner, "plan", value, times[0], end_time, times[-1], len(times))
            )
    assert_rows(build_history(samples.make_lines(spark, lines), output), expected)


def test_missing_key_keeps_current_value_and_invalid_lines_are_quarantined(
    spark, output
):
    first, second, third = (datetime(2024, month, 10, 2, 30) for month in (1, 2, 3))
    lines = [
        make_account_dump(A, third, plan="gold"),
        make_account_dump(A, first, plan="basic", status="open"),
    ]
    lines += [
        make_account_dump(A, second, status=None),
        " ",
        "{",
        make_account_dump("", first, plan="x"),
    ]
    lines += [
        make_account_dump(A, None, plan="x"),
        make_account_dump(A, "2023-02-29 00:00:00", plan="x"),
    ]
    build_history(samples.make_lines(spark, lines), output)

    def read_as_of(ts: datetime):
        return read_accounts_as_of(spark, output, ts).drop("user_mobile")

    assert_rows(read_as_of(first - timedelta(seconds=1)), [])
    assert_rows(
        read_as_of(first), [("plan", "basic", first), ("status", "open", first)]
    )
    assert_rows(
        read_as_of(second), [("plan", "basic", first), ("status", None, second)]
    )
    assert_rows(read_as_of(third), [("plan", "gold", third), ("status", None, second)])
    quarantined_df = spark.read.parquet(f"{output}/quarantine/lines").select(
        "line_id", "reason", "line"
    )
    reasons = enumerate(["bad_json", "no_owner", "undated", "undated"], 5)
    assert_rows(
        quarantined_df,
        [(line_id, reason, lines[line_id - 1]) for line_id, reason in reasons],
    )
