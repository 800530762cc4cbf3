"""Tests for the ML models, using held-out metrics and injected synthetic cases."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from dialgraph import schemas
from dialgraph.learning import anomalies, embeddings, overdue_model, segments
from dialgraph.operators.graph import get_contact_links
from dialgraph.queries import inputs, models
from dialgraph.sources.tables import read_table
from tests import brute_force, samples
from tests.samples import IN, OUT, A, B, make_call_record
from tests.support import assert_rows, data_dir, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def calls(spark):
    return read_table(spark, data_dir("sf0.01"), "call_records")


@pytest.fixture(scope="module")
def listed(spark) -> set[str]:
    return {
        row[0]
        for row in collect_sorted_rows(
            inputs.load_overdue_watchlist(spark, data_dir("sf0.01"))
        )
    }


@pytest.fixture(scope="module")
def two_bare_calls(spark):
    rows = [
        make_call_record(1, 0, "", None, None, -1, None),
        make_call_record(2, 0, "1𠮷", None, None, -1, None),
    ]
    return make_df(spark, schemas.CALLS, rows)


@pytest.fixture(scope="module")
def trained(spark, calls, listed, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model") / "trained")
    return model_dir, overdue_model.train(
        calls, samples.watchlist(spark, *listed), model_dir
    )


def test_held_out_scores_rank_overdue_subscribers_higher(trained, calls, listed):
    _, result = trained
    rows = collect_sorted_rows(result.scores)
    owners = [
        owner
        for (owner,) in collect_sorted_rows(calls.select("user_mobile").distinct())
    ]
    assert [row[:3] for row in rows] == [
        (o, ord(o[-1]) % 5, o in listed) for o in owners
    ]
    auc = brute_force.auc([(score, is_overdue) for *_, is_overdue, score in rows])
    assert auc > 0.7
    assert result.quality.filter("fold IS NULL").first().auc == pytest.approx(
        auc, abs=1e-3
    )


def test_fold_labels_do_not_leak_into_held_out_scores(
    spark, trained, calls, listed, output
):
    baseline_scores = dict(
        collect_sorted_rows(trained[1].scores.select("user_mobile", "score"))
    )
    peers = {
        peer
        for (peer,) in collect_sorted_rows(calls.select("call_other_number").distinct())
        if peer
    }
    fold_numbers = {
        number for number in peers.union(baseline_scores) if ord(number[-1]) % 5 == 2
    }
    flipped_result = overdue_model.train(
        calls, samples.watchlist(spark, *(listed ^ fold_numbers)), output
    )
    new_scores = dict(
        collect_sorted_rows(flipped_result.scores.select("user_mobile", "score"))
    )
    unchanged_owners = {
        owner
        for owner in baseline_scores
        if abs(baseline_scores[owner] - new_scores[owner]) < 1e-7
    }
    assert unchanged_owners == fold_numbers.intersection(baseline_scores)


def test_saved_models_reproduce_training_scores(spark, trained, calls, listed):
    model_dir, result = trained
    rescored_df = overdue_model.score(
        calls, samples.watchlist(spark, *listed), model_dir
    )
    assert_rows(rescored_df, collect_sorted_rows(result.scores))


def test_training_handles_missing_classes_and_folds(spark, two_bare_calls, output):
    rows = collect_sorted_rows(
        overdue_model.train(two_bare_calls, samples.watchlist(spark), output).scores
    )
    assert [row[:3] for row in rows] == [("", 0, False), ("1𠮷", ord("𠮷") % 5, False)]
    assert all(0 <= row[3] <= 1 for row in rows)


def test_segments_meet_explained_variance_threshold(calls, output):
    result = segments.segment_subscribers(calls, output)
    matrix = np.array([row[1:] for row in collect_sorted_rows(result.subscribers)])
    features, labels = (
        np.column_stack([np.log1p(matrix[:, :3]), matrix[:, 3]]),
        matrix[:, 4],
    )
    features = (features - features.mean(0)) / features.std(0)
    within_cluster_sse = sum(
        features[labels == s].var(0).sum() * (labels == s).sum() for s in range(5)
    )
    assert within_cluster_sse / (features**2).sum() <= 0.55
    segment_sizes = Counter(map(int, labels))
    assert_rows(
        result.centres.select("segment", "subscriber_cnt"), segment_sizes.items()
    )


def test_identical_subscribers_share_a_segment(two_bare_calls, output):
    subscribers_df = segments.segment_subscribers(two_bare_calls, output).subscribers
    assert_rows(subscribers_df, [("", 1, 0, 0.0, 0.0, 0), ("1𠮷", 1, 0, 0.0, 0.0, 0)])


def test_flags_injected_dialler_and_staged_history_as_anomalies(spark, calls):
    # Both call histories are synthetic.
    def make_start_time(n: int, days: int) -> str:
        return f"2024-03-{1 + n % days:02d} {9 + n % 11:02d}:{n % 59:02d}:00"

    dialler_calls = [
        make_call_record(1, n, A, f"1990000{n:04d}", make_start_time(n, 28), 3 + n % 20)
        for n in range(900)
    ]
    staged_calls = [
        make_call_record(
            2,
            n,
            B,
            f"1980000000{n % 3}",
            make_start_time(n, 2),
            180 + n % 5,
            OUT if n % 2 else IN,
        )
        for n in range(60)
    ]
    scored_rows = anomalies.score_caller_anomalies(
        calls.union(make_df(spark, schemas.CALLS, dialler_calls + staged_calls)),
        read_table(spark, data_dir("sf0.01"), "sms_records"),
    ).collect()
    patterns = {row.user_mobile: row.pattern for row in scored_rows if row.is_unusual}
    assert (patterns[A], patterns[B]) == ("dialler", "staged")
    assert len(patterns) < 0.01 * len(scored_rows)


def test_applicant_anomaly_scores_agree_with_fraud_review_labels(spark):
    scored_rows = models.unusual_applicants(spark, data_dir("sf0.01")).collect()
    for pattern in anomalies.PATTERNS:
        reviewed_rows = [
            row for row in scored_rows if row.verdict in (pattern, "genuine")
        ]
        assert (
            brute_force.auc(
                [(r[f"{pattern}_score"], r.verdict == pattern) for r in reviewed_rows]
            )
            > 0.85
        )


def test_identical_subscribers_are_not_flagged_as_anomalies(spark, two_bare_calls):
    scored_df = anomalies.score_caller_anomalies(
        two_bare_calls, make_df(spark, schemas.MESSAGES, [])
    )
    assert_rows(scored_df.select("is_unusual", "pattern"), [(False, None)] * 2)


@pytest.fixture(scope="module")
def embedded(spark, listed):
    """Build embeddings with half of the watchlist held out."""
    train_numbers = random.Random(0).sample(sorted(listed), len(listed) // 2)
    links_df = inputs.load_contact_links(spark, data_dir("sf0.01"))
    return embeddings.embed_numbers(
        links_df, samples.watchlist(spark, *train_numbers), hub_degree=100
    )


def test_lookalike_scores_rank_held_out_listings_higher(embedded, calls, listed):
    subscribers_df = embedded.join(calls, "user_mobile", "left_semi").filter(
        ~col("is_overdue")
    )
    scores = collect_sorted_rows(
        subscribers_df.select("user_mobile", "lookalike_score")
    )
    assert (
        brute_force.auc([(score, number in listed) for number, score in scores]) > 0.65
    )


def test_lookalike_score_excludes_self_similarity(spark):
    edges_df = make_df(spark, schemas.EDGES, [*samples.EDGES, ("", "𠮷", 1, 1)])
    embeddings_df = embeddings.embed_numbers(
        get_contact_links(edges_df), samples.watchlist(spark, A), steps=2
    )
    scores = dict(
        collect_sorted_rows(embeddings_df.select("user_mobile", "lookalike_score"))
    )
    assert scores[A] == scores[""] == 0 < scores[B]


def test_close_contacts_have_similar_embeddings(spark, embedded):
    vectors = {
        n: np.array(v)
        for n, v in collect_sorted_rows(embedded.select("user_mobile", "embedding"))
    }
    contact_pairs = collect_sorted_rows(
        inputs.load_contact_pairs(spark, data_dir("sf0.01")).select("src", "dst")
    )
    random_pairs = zip(vectors, random.Random(0).sample(list(vectors), len(vectors)))
    assert np.allclose([vector @ vector for vector in vectors.values()], 1)
    assert np.mean([vectors[a] @ vectors[b] for a, b in contact_pairs]) > 0.7
    assert np.mean([vectors[a] @ vectors[b] for a, b in random_pairs]) < 0.1

    number = contact_pairs[0][0]
    nearest_neighbours = sorted(
        vectors.keys() - {number}, key=lambda n: -vectors[n] @ vectors[number]
    )
    assert [
        row[0] for row in embeddings.find_most_similar(embedded, number, 3).collect()
    ] == nearest_neighbours[:3]
