"""Anomaly detection for diallers and call histories staged for a loan application.

The baseline is unsupervised: the mean and covariance of the behaviour features of typical
subscribers. It is refitted with outliers excluded so that they cannot mask one another
(the concentration steps of Rousseeuw and Van Driessen, 1999).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    sqrt,
    when,
)

from dialgraph.functions.phone import normalize_number
from dialgraph.learning.habits import (
    HABIT_FEATURES,
    TIMING_FEATURES,
    build_habit_features,
    build_timing_features,
    aggregate_peer_totals,
)
from dialgraph.schemas import OWNER
from dialgraph.sources.workspace import materialize

FEATURES = (*HABIT_FEATURES, *TIMING_FEATURES, "message_share")

# For each pattern, the expected sign of each feature's deviation from the baseline.
PATTERNS = {
    "dialler": {
        "log_calls": 1,
        "log_calls_per_peer": -1,
        "log_seconds": -1,
        "outgoing_share": 1,
        "two_way_share": -1,
    },
    "staged": {
        "log_calls_per_peer": 1,
        "log_calls_per_day": 1,
        "log_seconds_spread": -1,
        "non_mobile_share": -1,
        "message_share": -1,
        "repeated_time_share": 1,
        "follow_up_share": -1,
        "like_duration_share": 1,
    },
}

# If the features were Gaussian, one subscriber in a million would exceed this distance.
ANOMALY_DISTANCE_THRESHOLD = 7.0
# Minimum pattern score, in standard deviations, to label an anomalous subscriber with that pattern.
PATTERN_SCORE_THRESHOLD = 3.0

# Cap each feature's contribution to a pattern score so that a label reflects several features.
_MAX_Z_SCORE = 8.0
_SHRINKAGE_PRIOR_CALLS = 15
_MAX_INLIER_DISTANCE = 5.0
_REFITS = 2
# Variance floor for every feature, which keeps the covariance matrix invertible.
_MIN_VARIANCE = 1e-4
_STANDARD_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class BehaviourBaseline:
    """The mean and covariance of ``FEATURES`` among typical subscribers."""

    mean: np.ndarray
    covariance: np.ndarray

    def deviation(self, feature: str) -> Column:
        """Return a feature's z-score relative to the baseline."""
        index = FEATURES.index(feature)
        return (col(feature) - float(self.mean[index])) / float(
            np.sqrt(self.covariance[index, index])
        )

    def distance(self) -> Column:
        """Return a row's Mahalanobis distance from the baseline."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        components = [
            sum(col(name) * weight for name, weight in zip(FEATURES, weights) if weight)
            - offset
            for weights, offset in zip(
                whitening.tolist(), (whitening @ self.mean).tolist()
            )
        ]
        return sqrt(sum(component**2 for component in components))


def score_caller_anomalies(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Score every owner by distance from the baseline and similarity to each of the ``PATTERNS``.

    ``main_reason`` is the feature with the largest absolute z-score. ``pattern`` is null for typical
    subscribers and ``other`` for anomalous ones that match neither pattern. Scores are shrunk for
    owners with few calls, whose features can be extreme by chance.
    """
    owner_features = materialize(build_behaviour_features(calls, messages), "behaviour")
    baseline = fit_baseline(owner_features)
    shrinkage_factor = sqrt(
        col("call_cnt") / (col("call_cnt") + _SHRINKAGE_PRIOR_CALLS)
    )
    scores = {"anomaly_score": shrinkage_factor * baseline.distance()}
    for pattern, signs in PATTERNS.items():
        signed_z_sum = sum(
            sign * _clip_z_score(baseline.deviation(name))
            for name, sign in signs.items()
        )
        scores[f"{pattern}_score"] = shrinkage_factor * signed_z_sum / len(signs) ** 0.5
    abs_z_scores = {name: F.abs(baseline.deviation(name)) for name in FEATURES}
    pattern_scores = {pattern: col(f"{pattern}_score") for pattern in PATTERNS}
    is_anomalous = col("anomaly_score") > ANOMALY_DISTANCE_THRESHOLD
    return owner_features.withColumns(scores).select(
        OWNER,
        "call_cnt",
        "peer_cnt",
        "sms_cnt",
        *scores,
        is_anomalous.alias("is_unusual"),
        when(
            is_anomalous,
            _argmax({**pattern_scores, "other": lit(PATTERN_SCORE_THRESHOLD)}),
        ).alias("pattern"),
        _argmax(abs_z_scores).alias("main_reason"),
    )


def with_verdicts(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the fraud team's latest ``verdict``, joined on the normalized number; null if none."""
    closed_reviews = reviews.filter(col("verdict").isNotNull())
    reviews_by_number = closed_reviews.groupBy(
        normalize_number(col(OWNER)).alias(OWNER)
    )
    latest_verdicts = reviews_by_number.agg(
        max_by("verdict", "review_id").alias("verdict")
    )
    return scores.join(latest_verdicts, OWNER, "left")


def build_behaviour_features(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every owner with a call, after deduplicating calls and messages."""
    sms_counts = (
        messages.select(OWNER, "msg_other_num", "msg_start_time")
        .distinct()
        .groupBy(OWNER)
        .agg(count("*").alias("sms_cnt"))
    )
    return (
        build_habit_features(aggregate_peer_totals(calls))
        .join(sms_counts, OWNER, "left")
        .join(build_timing_features(calls), OWNER, "left")
        .fillna(0, ["sms_cnt", *TIMING_FEATURES])
        .withColumn(
            "message_share", col("sms_cnt") / (col("sms_cnt") + col("call_cnt"))
        )
    )


def fit_baseline(owner_features: DataFrame) -> BehaviourBaseline:
    """Fit a baseline to ``build_behaviour_features`` output, starting from medians and quartiles."""
    num_features = len(FEATURES)
    variance_floor = _MIN_VARIANCE * np.eye(num_features)
    quartile_row = owner_features.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]) for name in FEATURES)
    ).first()
    q1, median, q3 = np.array([quartiles or [0.0] * 3 for quartiles in quartile_row]).T
    robust_std = (q3 - q1) / _STANDARD_NORMAL_IQR
    baseline = BehaviourBaseline(median, np.diag(robust_std**2) + variance_floor)
    for _ in range(_REFITS):
        moments = (
            owner_features.filter(baseline.distance() <= _MAX_INLIER_DISTANCE)
            .select(*FEATURES, posexplode(array(*FEATURES)).alias("position", "value"))
            .groupBy("position")
            .agg(avg("value"), *(covar_pop("value", name) for name in FEATURES))
            .collect()
        )
        if not moments:
            break
        moment_matrix = np.array(sorted(moments))
        baseline = BehaviourBaseline(
            moment_matrix[:, 1], moment_matrix[:, 2:] + variance_floor
        )
    return baseline


def _clip_z_score(z_score: Column) -> Column:
    return greatest(least(z_score, lit(_MAX_Z_SCORE)), lit(-_MAX_Z_SCORE))


def _argmax(values: dict[str, Column]) -> Column:
    """Return the key with the largest value."""
    candidates = array(*values.values())
    position = array_position(candidates, array_max(candidates))
    return lit(list(values))[position - 1]
