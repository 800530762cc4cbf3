"""Queries that train a model and return its output for each number."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.learning import anomalies, embeddings, overdue_model, segments
from dialgraph.queries import inputs
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import new_folder


def overdue_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's out-of-fold predicted probability of being overdue."""
    calls = read_table(spark, data_dir, "call_records")
    overdue = inputs.load_overdue_watchlist(spark, data_dir)
    return overdue_model.train(
        calls, overdue, new_folder(spark, "overdue-model")
    ).scores


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into five segments and return their call features and segment."""
    calls = read_table(spark, data_dir, "call_records")
    return segments.segment_subscribers(
        calls, new_folder(spark, "segments")
    ).subscribers


def unusual_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score subscribers for anomalies and flag likely autodiallers or fabricated call histories."""
    calls = read_table(spark, data_dir, "call_records")
    return anomalies.score_caller_anomalies(
        calls, read_table(spark, data_dir, "sms_records")
    )


def unusual_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new loan applicants as in ``unusual_callers`` and join any fraud review verdicts.

    The verdicts are not used in scoring, so they can serve as evaluation labels.
    """
    calls, messages, reviews = (
        read_table(spark, data_dir, f"applicant_{name}")
        for name in ("calls", "sms", "reviews")
    )
    return anomalies.with_verdicts(
        anomalies.score_caller_anomalies(calls, messages), reviews
    )


def number_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each number's graph embedding and its similarity to overdue borrowers."""
    links = inputs.load_contact_links(spark, data_dir)
    return embeddings.embed_numbers(
        links, inputs.load_overdue_watchlist(spark, data_dir)
    )
