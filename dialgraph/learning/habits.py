"""Numeric model features that describe calling habits. None of them depends on the watchlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    sqrt,
    when,
    zeroifnull,
)

from dialgraph.functions.phone import MOBILE, is_outgoing
from dialgraph.functions.times import SECONDS_PER_DAY, to_epoch_seconds, is_night
from dialgraph.operators.calls import unique_calls
from dialgraph.operators.histories import with_started_at
from dialgraph.schemas import OWNER, PEER, START

HABIT_FEATURES = (
    "log_calls",
    "log_calls_per_peer",
    "log_calls_per_day",
    "log_seconds",
    "log_seconds_spread",
    "outgoing_share",
    "night_share",
    "short_share",
    "non_mobile_share",
    "two_way_share",
)

TIMING_FEATURES = ("repeated_time_share", "follow_up_share", "like_duration_share")

SHORT_CALL_SECONDS = 10
FOLLOW_UP_SECONDS = 1200

# A dump covers six months; used as a fallback when none of an owner's start times can be parsed.
_DUMP_DAYS = 180


def aggregate_peer_totals(calls: DataFrame) -> DataFrame:
    """Aggregate deduplicated calls by owner and peer, as input to ``build_habit_features``."""
    log_seconds = log1p(greatest("call_time", lit(0)))
    return (
        unique_calls(calls)
        .withColumn("second", to_epoch_seconds(col(START)))
        .groupBy(OWNER, PEER)
        .agg(
            count("*").alias("calls"),
            count_if(is_outgoing(col("call_type_name"))).alias("outgoing"),
            count_if(is_night(col("second"))).alias("night"),
            count_if(col("call_time") <= SHORT_CALL_SECONDS).alias("short"),
            F.sum(log_seconds).alias("log_sum"),
            F.sum(log_seconds * log_seconds).alias("log_squares"),
            F.min("second").alias("first"),
            F.max("second").alias("last"),
        )
    )


def build_habit_features(peer_totals: DataFrame) -> DataFrame:
    """Compute ``call_cnt``, ``peer_cnt`` and ``HABIT_FEATURES`` per owner; all are non-null."""
    call_count = F.sum("calls")
    peer_count = count("*")

    def average_per_call(column: str | Column) -> Column:
        return zeroifnull(F.sum(column)) / call_count

    span_days = coalesce(
        (F.max("last") - F.min("first")) / SECONDS_PER_DAY + 1, lit(_DUMP_DAYS)
    )
    variance = average_per_call("log_squares") - average_per_call("log_sum") ** 2
    is_two_way = col("outgoing").between(1, col("calls") - 1)
    return peer_totals.groupBy(OWNER).agg(
        call_count.alias("call_cnt"),
        count(PEER).alias("peer_cnt"),
        log(call_count).alias("log_calls"),
        log(call_count / peer_count).alias("log_calls_per_peer"),
        log(call_count / span_days).alias("log_calls_per_day"),
        average_per_call("log_sum").alias("log_seconds"),
        sqrt(greatest(variance, lit(0.0))).alias("log_seconds_spread"),
        average_per_call("outgoing").alias("outgoing_share"),
        average_per_call("night").alias("night_share"),
        average_per_call("short").alias("short_share"),
        average_per_call(when(~MOBILE.matches(col(PEER)), col("calls"))).alias(
            "non_mobile_share"
        ),
        (count_if(is_two_way) / peer_count).alias("two_way_share"),
    )


def build_timing_features(calls: DataFrame) -> DataFrame:
    """Compute ``TIMING_FEATURES`` for each owner with at least one valid call start time.

    These are hard to reproduce in fabricated records: the share of calls that repeat another's
    time of day to the second, the share that follow another in the same ``FOLLOW_UP_SECONDS``
    window, and the probability that two calls have a similar duration.
    """
    epoch_seconds = to_epoch_seconds(col("started_at").cast("string")).alias("second")
    dated_calls = with_started_at(calls).filter("started_at IS NOT NULL")
    deduplicated_calls = dated_calls.groupBy(OWNER, PEER, epoch_seconds).agg(
        F.max("call_time").alias("call_time")
    )
    bins = array(
        pmod("second", lit(SECONDS_PER_DAY)),
        floor(col("second") / FOLLOW_UP_SECONDS),
        floor(4 * log(greatest("call_time", lit(1)))),
    )

    def sum_over_bins(feature_index: int, value: Column) -> Column:
        return F.sum(when(col("pos") == feature_index, value))

    bin_size = col("count")
    call_count = sum_over_bins(0, bin_size)
    shares = (
        sum_over_bins(0, bin_size - 1) / call_count,
        sum_over_bins(1, bin_size - 1) / call_count,
        sum_over_bins(2, bin_size * (bin_size - 1.0)) / call_count**2,
    )
    bin_counts = (
        deduplicated_calls.select(OWNER, posexplode(bins))
        .groupBy(OWNER, "pos", "col")
        .count()
    )
    return bin_counts.groupBy(OWNER).agg(
        *(share.alias(name) for share, name in zip(shares, TIMING_FEATURES))
    )
