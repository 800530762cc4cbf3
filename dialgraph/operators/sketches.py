"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from dialgraph.functions.phone import is_outgoing, address_or_unknown
from dialgraph.functions.times import parse_timestamp, month_of
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER, PEER, START

# Base-2 logarithm of the HyperLogLog bucket count; the standard errors are 0.8% and 2.3%.
REACH_PRECISION = 14
NEIGHBOURHOOD_PRECISION = 11


def build_monthly_sketches(calls: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of owners, peers and owner-peer pairs for each call month.

    Duplicates do not affect the sketches, so calls need not be deduplicated, and sketches from
    later batches can simply be appended.
    """
    # Hash the inputs, since sketches ignore empty strings and accept only one column.
    columns_by_kind = {"owner": [OWNER], "peer": [PEER], "pair": [OWNER, PEER]}
    sketches = [
        hll_sketch_agg(xxhash64(*columns), REACH_PRECISION).alias(f"{kind}_sketch")
        for kind, columns in columns_by_kind.items()
    ]
    return (
        calls.filter(col(PEER).isNotNull() & parse_timestamp(col(START)).isNotNull())
        .groupBy(month_of(col(START)).alias("call_month"))
        .agg(*sketches)
    )


def estimate_monthly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct owner, peer and pair counts per month, plus an overall ``all`` row."""
    periods = sketches.withColumn(
        "call_month", explode(array("call_month", lit("all")))
    )
    return periods.groupBy("call_month").agg(*_reach())


def estimate_reach_between(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Estimate distinct owner, peer and pair counts over an inclusive ``yyyy-MM`` month range."""
    return sketches.filter(col("call_month").between(first_month, last_month)).agg(
        *_reach()
    )


def estimate_duration_quantiles(
    unique_calls: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of connected calls by location and direction.

    The relative rank error within each group is at most ``1 / accuracy``.
    """
    direction = when(is_outgoing(col("call_type_name")), "outgoing").otherwise(
        "incoming"
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("call_time", list(probabilities.values()), accuracy)
    return (
        unique_calls.filter(col("call_time") > 0)
        .groupBy(
            address_or_unknown(col("call_address")).alias("call_address"),
            direction.alias("direction"),
        )
        .agg(
            count("*").alias("call_cnt"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_peers(calls: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find peers that appear in roughly ``min_share`` or more of the records before deduplication.

    The count error is at most a quarter of that share. Each task emits one frequent-items sketch,
    whereas an exact count would shuffle every distinct peer.
    """
    # The sketch's error is below 3.5 * record count / number of counters.
    num_counters = math.ceil(14 / min_share)
    max_candidates = math.ceil(1 / (0.75 * min_share))
    top_peers = call_function(
        "approx_top_k", col(PEER), lit(max_candidates), lit(num_counters)
    )
    return (
        calls.filter(col(PEER).isNotNull())
        .agg(top_peers.alias("leaders"), count("*").alias("records"))
        .select("records", inline("leaders").alias(PEER, "record_cnt"))
        .filter(col("record_cnt") >= min_share * col("records"))
        .drop("records")
    )


def two_hop_overdue(links: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count each number's overdue neighbours and estimate the overdue count within two hops.

    Each number's overdue contacts are aggregated into one sketch that is joined to its neighbours,
    so paths through a hub are never enumerated. Low-cardinality sketches store their items
    individually and are effectively exact.
    """
    flagged = flag_listed(links.select("src", "dst"), watchlist, "dst", "listed")
    one_hop_sketch = hll_sketch_agg(
        when(col("listed"), col("dst")), NEIGHBOURHOOD_PRECISION
    )
    neighbour_sketches = (
        flagged.filter("listed")
        .groupBy("src")
        .agg(one_hop_sketch)
        .toDF("dst", "beyond")
    )
    two_hop_estimate = hll_sketch_estimate(
        hll_union(one_hop_sketch, hll_union_agg("beyond"), True)
    )
    overdue_counts = (
        skew_safe_join(flagged, neighbour_sketches, "dst")
        .groupBy(col("src").alias(OWNER))
        .agg(count_if("listed").alias("over_num"), two_hop_estimate.alias("within_two"))
    )
    # An overdue number always appears in its neighbours' sketches, so exclude it from its own count.
    count_excluding_self = col("within_two") - col("listed").cast("bigint")
    return flag_listed(overdue_counts, watchlist, OWNER, "listed").select(
        OWNER,
        "over_num",
        greatest(count_excluding_self, "over_num").alias("two_hop_overdue"),
    )


def _reach() -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(f"{kind}_sketch")).alias(f"{kind}_cnt")
        for kind in ("owner", "peer", "pair")
    ]
