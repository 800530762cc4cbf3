"""Predict the probability that a subscriber is overdue from calling habits and contacts.

Contact features depend on other subscribers' labels, so ordinary cross-validation would cause
label leakage. Phone numbers are split into five folds by their last character. Each fold is scored
by its own model, which excludes that fold's watchlist entries from both labels and all features.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log1p,
    right,
    try_divide,
    when,
)

from dialgraph.functions.phone import STRICT_MOBILE
from dialgraph.functions.vectors import dot
from dialgraph.learning.habits import (
    HABIT_FEATURES,
    build_habit_features,
    aggregate_peer_totals,
)
from dialgraph.operators.calls import has_person_peer
from dialgraph.operators.graph import symmetrise
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER, PEER
from dialgraph.session import together
from dialgraph.sources.files import Files
from dialgraph.sources.workspace import (
    ScratchSpace,
    materialize,
    save_table,
    scratch_space,
)

FOLDS = range(5)

_CONTACT_FEATURES = ("listed", "near", "far")
_SCORE_DIGITS = 8
_SCORE_BINS = 10_000


class OverdueScores(NamedTuple):
    """Out-of-fold scores for all subscribers and their evaluation metrics."""

    scores: DataFrame
    quality: DataFrame


def fold_of(phone_number: Column) -> Column:
    """Return the last character's code point modulo the fold count, or 0 for an empty string."""
    return F.ascii(right(phone_number, lit(1))) % len(FOLDS)


def train(calls: DataFrame, watchlist: DataFrame, output: str) -> OverdueScores:
    """Fit and score, writing ``models/fold-<n>``, ``scores`` and ``quality`` to a new directory."""
    spark = calls.sparkSession
    Files(spark, output).require_absent(output)
    with scratch_space(spark, "overdue-model") as scratch:
        features = _build_features(calls, watchlist, scratch)
        models = together(
            spark, *(partial(_fit_fold_model, features, fold, output) for fold in FOLDS)
        )
        scores = save_table(_score_out_of_fold(features, models), f"{output}/scores")
    return OverdueScores(scores, save_table(compute_auc(scores), f"{output}/quality"))


def score(calls: DataFrame, watchlist: DataFrame, model_dir: str) -> DataFrame:
    """Score the owners in ``calls`` using the models that ``train`` saved to ``model_dir``."""
    models = [
        LogisticRegressionModel.load(_model_path(model_dir, fold)) for fold in FOLDS
    ]
    with scratch_space(calls.sparkSession, "overdue-model") as scratch:
        return materialize(
            _score_out_of_fold(_build_features(calls, watchlist, scratch), models),
            "overdue-scores",
        )


def compute_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per fold, plus an overall row where ``fold`` is null.

    AUC is approximated from a fine-grained score histogram to avoid a global sort.
    """
    histogram = (
        scores.withColumn("fold", explode(array("fold", lit(None))))
        .groupBy("fold", floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            count_if("is_overdue").alias("bad"),
            count_if(~col("is_overdue")).alias("good"),
        )
    )
    negatives_below = (
        F.sum("good").over(Window.partitionBy("fold").orderBy("bin")) - col("good") / 2
    )
    return (
        histogram.withColumn("wins", col("bad") * negatives_below)
        .groupBy("fold")
        .agg(
            (F.sum("bad") + F.sum("good")).alias("subscriber_cnt"),
            F.sum("bad").alias("overdue_cnt"),
            try_divide(
                F.sum("wins"), F.sum("bad").cast("double") * F.sum("good")
            ).alias("auc"),
        )
    )


def _build_features(
    calls: DataFrame, watchlist: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build one row per owner, with the features for fold ``n``'s model in ``without_<n>``."""
    peer_totals = scratch.save(aggregate_peer_totals(calls))
    contact_features = _build_contact_features(
        scratch.save(_build_labelled_links(peer_totals, watchlist))
    )
    owner_features = (
        build_habit_features(peer_totals)
        .join(contact_features, OWNER, "left")
        .fillna(0.0)
    )
    feature_arrays = [
        array(*HABIT_FEATURES, *(f"{name}_{fold}" for name in _CONTACT_FEATURES)).alias(
            f"without_{fold}"
        )
        for fold in FOLDS
    ]
    labelled = flag_listed(owner_features, watchlist, OWNER, "is_overdue")
    return scratch.save(
        labelled.select(
            OWNER, fold_of(col(OWNER)).alias("fold"), "is_overdue", *feature_arrays
        )
    )


def _build_labelled_links(peer_totals: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build mobile contact edges, with a watchlisted node's fold in ``<endpoint>_listed_in``."""
    directed_edges = peer_totals.filter(has_person_peer(STRICT_MOBILE)).select(
        OWNER, PEER, "calls"
    )
    edges = (
        symmetrise(directed_edges.toDF("src", "dst", "calls"))
        .groupBy("src", "dst")
        .agg(log1p(F.sum("calls")).alias("strength"))
    )
    watchlist_folds = watchlist.select(OWNER, fold_of(col(OWNER)))
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges, watchlist_folds.toDF(endpoint, f"{endpoint}_listed_in"), endpoint
        )
    return edges


def _build_contact_features(edges: DataFrame) -> DataFrame:
    """Compute watchlisted contact counts and one- and two-hop shares per owner and held-out fold."""

    def masked_label(endpoint: str, held_out_fold: int) -> Column:
        return when(col(f"{endpoint}_listed_in") != held_out_fold, 1).otherwise(0)

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("strength") * value) / F.sum("strength")

    neighbour_stats = edges.groupBy(col("src").alias("dst")).agg(
        count("*").alias("degree"),
        *(F.sum(masked_label("dst", fold)).alias(f"around_{fold}") for fold in FOLDS),
    )
    features = []
    for fold in FOLDS:
        # Every node is its own two-hop neighbour, so subtract its label to prevent leakage.
        two_hop_share = (col(f"around_{fold}") - masked_label("src", fold)) / col(
            "degree"
        )
        features += [
            log1p(F.sum(masked_label("dst", fold))).alias(f"listed_{fold}"),
            weighted_mean(masked_label("dst", fold)).alias(f"near_{fold}"),
            weighted_mean(two_hop_share).alias(f"far_{fold}"),
        ]
    return (
        skew_safe_join(edges, neighbour_stats, "dst", "inner")
        .groupBy(col("src").alias(OWNER))
        .agg(*features)
    )


def _fit_fold_model(
    features: DataFrame, fold: int, output: str
) -> LogisticRegressionModel:
    examples = features.filter(col("fold") != fold).select(
        col("is_overdue").cast("double"), f"without_{fold}", lit(1.0)
    )
    # Add one near-zero-weight example per class so the fit is defined even if a class is missing.
    zero_features = array_repeat(lit(0.0), len(HABIT_FEATURES) + len(_CONTACT_FEATURES))
    prior = features.sparkSession.range(2, numPartitions=1).select(
        "id", zero_features, lit(1e-3)
    )
    training = examples.union(prior).toDF("label", "features", "weight")
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    model = estimator.fit(
        training.withColumn("features", array_to_vector(col("features")))
    )
    model.save(_model_path(output, fold))
    return model


def _score_out_of_fold(
    features: DataFrame, models: Sequence[LogisticRegressionModel]
) -> DataFrame:
    """Score each owner with the model that held out its fold, applying all five in one scan."""
    feature_array = array(*(f"without_{fold}" for fold in FOLDS))[col("fold")]
    weights = lit([model.coefficients.toArray().tolist() for model in models])[
        col("fold")
    ]
    intercept = lit([model.intercept for model in models])[col("fold")]
    # Round off floating-point noise caused by task completion order during training.
    probability = F.round(
        1 / (1 + exp(-intercept - dot(feature_array, weights))), _SCORE_DIGITS
    )
    return features.select(OWNER, "fold", "is_overdue", probability.alias("score"))


def _model_path(model_dir: str, fold: int) -> str:
    return f"{model_dir}/models/fold-{fold}"
