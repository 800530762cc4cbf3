"""Segment subscribers by calling behaviour."""

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expm1,
    greatest,
    lit,
    log1p,
)

from dialgraph.functions.phone import is_outgoing
from dialgraph.operators.calls import unique_calls
from dialgraph.schemas import OWNER, PEER
from dialgraph.sources.files import Files
from dialgraph.sources.workspace import save_table, scratch_space

# These features are heavy-tailed, so they are log-transformed before clustering.
_MAGNITUDE_FEATURES = ("call_cnt", "peer_cnt", "mean_seconds")


class Segmentation(NamedTuple):
    """Subscriber segment assignments, and each segment's size and centroid in the original units."""

    subscribers: DataFrame
    centres: DataFrame


def segment_subscribers(
    calls: DataFrame, output: str, k: int = 5, seed: int = 1
) -> Segmentation:
    """Cluster owners with k-means, writing ``subscribers`` and ``centres`` to a new directory."""
    Files(calls.sparkSession, output).require_absent(output)
    with scratch_space(calls.sparkSession, "segments") as scratch:
        usage, owner_count = scratch.save_counted(_build_usage_features(calls))
        if owner_count:
            segmented = _assign_clusters(usage, k, seed)
        else:
            segmented = usage.withColumn("segment", lit(0))
        subscribers = save_table(segmented, f"{output}/subscribers")
    centres = subscribers.groupBy("segment").agg(
        count("*").alias("subscriber_cnt"),
        *(expm1(avg(log1p(name))).alias(name) for name in _MAGNITUDE_FEATURES),
        avg("outgoing_share").alias("outgoing_share"),
    )
    return Segmentation(subscribers, save_table(centres, f"{output}/centres"))


def _build_usage_features(calls: DataFrame) -> DataFrame:
    return (
        unique_calls(calls)
        .groupBy(OWNER)
        .agg(
            count("*").alias("call_cnt"),
            count_distinct(PEER).alias("peer_cnt"),
            avg(greatest("call_time", lit(0))).alias("mean_seconds"),
            avg(is_outgoing(col("call_type_name")).cast("int")).alias("outgoing_share"),
        )
    )


def _assign_clusters(usage: DataFrame, k: int, seed: int) -> DataFrame:
    raw_features = array(
        *(log1p(name) for name in _MAGNITUDE_FEATURES), "outgoing_share"
    )
    vectors = usage.withColumn("raw", array_to_vector(raw_features))
    stages = [
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        # The default solver fails when there are fewer distinct points than clusters.
        KMeans(k=k, seed=seed, predictionCol="segment", tol=0.02, solver="row"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(vectors)
        .transform(vectors)
        .select(*usage.columns, "segment")
    )
