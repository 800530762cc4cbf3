"""Check the scorecard against a plain Python reference implementation."""

import random
from bisect import bisect_left
from collections import Counter
from math import log

from dialgraph.learning import scorecard
from tests.support import assert_rows, make_df

FEATURES_SCHEMA = "user_mobile STRING, level DOUBLE, is_overdue BOOLEAN"


def test_bins_woe_drift_and_points_match_reference(spark, output):
    rng = random.Random(0)
    levels = sorted(
        rng.choice([0.0, 0.0, 1e-5, 2e-5, rng.gauss(0, 1e6)]) for _ in range(997)
    )
    train_rows = [
        (str(i), level, rng.random() < i / 1500) for i, level in enumerate(levels)
    ]
    applicants = [
        (str(i), level, None) for i, level in enumerate([-1e9, 0.0, 1.5e-5, 1e9, 1e9])
    ]

    binned = [
        (10 * bisect_left(levels, level) // 997, level, label)
        for _, level, label in train_rows
    ]
    bounds = {bin_id: level for bin_id, level, _ in reversed(binned)}
    applicant_bins = [
        max((n for n in bounds if bounds[n] <= row[1]), default=0) for row in applicants
    ]
    counts = [
        Counter(row[0] for row in binned if row[2] in labels)
        for labels in ({0, 1}, {1}, {0})
    ]
    counts.append(Counter(applicant_bins))
    train_dist, bad_dist, good_dist, applicant_dist = (
        {
            n: (bin_counts[n] + 0.5) / (bin_counts.total() + len(bounds) / 2)
            for n in bounds
        }
        for bin_counts in counts
    )
    woe = {n: log(good_dist[n] / bad_dist[n]) for n in bounds}
    information_value = sum((good_dist[n] - bad_dist[n]) * woe[n] for n in bounds)
    psi = sum(
        (applicant_dist[n] - train_dist[n]) * log(applicant_dist[n] / train_dist[n])
        for n in bounds
    )
    assert len(bounds) < 10

    scorecard.fit_bins(
        make_df(spark, FEATURES_SCHEMA, train_rows), output, indicators=["level"]
    )
    bins_df = spark.read.parquet(output)
    applicants_df = make_df(spark, FEATURES_SCHEMA, applicants)
    expected = [
        (
            "level",
            n,
            bounds[n],
            counts[0][n],
            counts[1][n],
            counts[3][n],
            woe[n],
            information_value,
            psi,
        )
        for n in bounds
    ]
    assert_rows(scorecard.applicant_drift(bins_df, applicants_df), expected)
    expected_points = [
        (str(i), woe[bin_id], "level") for i, bin_id in enumerate(applicant_bins)
    ]
    assert_rows(scorecard.applicant_points(bins_df, applicants_df), expected_points)
