"""Data-quality audits of calls, to be run before any call is filtered out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from dialgraph.functions.phone import (
    MOBILE,
    is_incoming,
    is_unknown_call_type,
    is_outgoing,
)
from dialgraph.functions.times import to_epoch_seconds
from dialgraph.operators.calls import is_person_call, get_latest_calls
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import CALL_KEY, OWNER, PEER, START


def anomaly_rules() -> dict[str, Column]:
    """Return the data-quality rules by name. A call may violate several; none evaluates to null."""
    return {
        "self_call": col(PEER).eqNullSafe(col(OWNER)),
        "odd_prefix": ~MOBILE.has_prefix(col(PEER)),
        "odd_length": ~MOBILE.has_length(col(PEER)),
        "odd_type": is_unknown_call_type(col("call_type_name")),
    }


def find_self_calls(merged_calls: DataFrame) -> DataFrame:
    """Return the distinct calls whose peer is the owner's own number."""
    return (
        merged_calls.filter(anomaly_rules()["self_call"])
        .select(OWNER, START, "call_address", "call_time", "call_type_name")
        .distinct()
    )


def find_invalid_number_calls(merged_calls: DataFrame) -> DataFrame:
    """Return calls whose peer has an invalid prefix or length for a mobile number."""
    flags = [anomaly_rules()[rule].alias(rule) for rule in ("odd_prefix", "odd_length")]
    return merged_calls.select(
        "dump_id", "call_pos", OWNER, PEER, "call_time", "call_type_name", *flags
    ).filter("odd_prefix OR odd_length")


def find_invalid_type_calls(merged_calls: DataFrame) -> DataFrame:
    """Return calls that are marked neither outgoing nor incoming."""
    return merged_calls.filter(anomaly_rules()["odd_type"])


def count_invalid_call_types(merged_calls: DataFrame) -> DataFrame:
    """Count calls and distinct owners per invalid call type, including null."""
    return (
        find_invalid_type_calls(merged_calls)
        .groupBy("call_type_name")
        .agg(F.count("*").alias("call_cnt"), count_distinct(OWNER).alias("owner_cnt"))
    )


def compute_anomaly_rates(merged_calls: DataFrame) -> DataFrame:
    """Return the count and share of calls that violate each rule, one row per rule."""
    rules = anomaly_rules()
    counts = [count_if(is_violated).alias(name) for name, is_violated in rules.items()]
    return (
        merged_calls.agg(F.count("*").alias("total"), *counts)
        .unpivot("total", list(rules), "rule_name", "cnt")
        .select("rule_name", "cnt", try_divide("cnt", "total").alias("call_share"))
    )


def summarise_quality(merged_calls: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count calls, violations of each rule, usable calls and distinct invalid types per group."""
    rules = anomaly_rules()
    counts = {
        "call_cnt": F.count("*"),
        "self_cnt": count_if(rules["self_call"]),
        "odd_prefix_cnt": count_if(rules["odd_prefix"]),
        "odd_length_cnt": count_if(rules["odd_length"]),
        "person_cnt": count_if(is_person_call()),
        "odd_type_cnt": count_if(rules["odd_type"]),
    }
    return (
        merged_calls.groupBy(*group_cols, "call_type_name")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            count_if(rules["odd_type"]).alias("n_types"),
        )
    )


def extract_number_formats(
    merged_calls: DataFrame, mobile_only: bool = False
) -> DataFrame:
    """Return the three-character prefix and the length of each call's peer number."""
    calls = (
        merged_calls.filter(MOBILE.matches(col(PEER))) if mobile_only else merged_calls
    )
    return calls.select(
        substring(PEER, 1, 3).alias("otherphone_3"), length(PEER).alias("len")
    )


def prefix_histogram(merged_calls: DataFrame) -> DataFrame:
    """Count calls per three-character prefix for mobile-length peer numbers, sorted by prefix."""
    return merged_calls.sparkSession.sql(
        """
        SELECT otherphone_3, len, count(*) AS cnt FROM {shapes} WHERE len = {length}
        GROUP BY otherphone_3, len ORDER BY otherphone_3
        """,
        shapes=extract_number_formats(merged_calls),
        length=MOBILE.length,
    )


def trace_pair_calls(
    merged_calls: DataFrame, pair: tuple[str, str] | None = None
) -> DataFrame:
    """Return the distinct calls between two numbers as each reports them, sorted by start time.

    Defaults to the busiest pair in which both numbers report each other. ``phone1`` is the caller;
    unlike in the graph, a call with an invalid type is treated as outgoing from its owner.
    """
    # Collect the pair first so that the filter can be pushed down to the scan.
    phone_a, phone_b = (
        pair or _find_busiest_mutual_pair(merged_calls).first() or (None, None)
    )
    calls = merged_calls.filter(
        ((col(OWNER) == phone_a) & (col(PEER) == phone_b))
        | ((col(OWNER) == phone_b) & (col(PEER) == phone_a))
    )
    incoming = is_incoming(col("call_type_name"))
    return (
        calls.select(
            col(OWNER).alias("file_phone"),
            when(incoming, col(PEER)).otherwise(col(OWNER)).alias("phone1"),
            when(incoming, col(OWNER)).otherwise(col(PEER)).alias("phone2"),
            col(START).alias("dt"),
            col("call_address").alias("area"),
            col("call_time").alias("times"),
            col("call_type_name").alias("type"),
        )
        .distinct()
        .orderBy("dt", "file_phone")
    )


def find_conflicting_duplicates(calls: DataFrame) -> DataFrame:
    """Find unmerged calls whose duplicates differ in duration, address or type; null is a value.

    Distinct counts multiply the rows, so a first pass over few columns finds the few candidates.
    Duplicates are salted 64 ways for the join back. The first pass records each call's salts in a
    bitmask, so only heavily duplicated calls are replicated many times.
    """
    value_hash = _null_aware_hash(("call_time", "call_address", "call_type_name"))
    salted_calls = calls.withColumns(
        {
            "call": _null_aware_hash(CALL_KEY),
            "salt": pmod(F.hash("dump_id", "call_pos"), lit(64)),
        }
    )
    used_salts = F.filter(
        sequence(lit(0), lit(63)), lambda bit: getbit("salts", bit) == 1
    )
    candidates = (
        salted_calls.groupBy("call")
        .agg(
            (F.min(value_hash) != F.max(value_hash)).alias("differ"),
            expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        )
        .filter("differ")
        .select("call", explode(used_salts).alias("salt"))
    )
    return (
        salted_calls.join(
            candidates.hint("shuffle_hash"), ["call", "salt"], "left_semi"
        )
        .groupBy(*CALL_KEY)
        .agg(
            count_distinct("dump_id", "call_pos").alias("copy_cnt"),
            count_distinct("dump_id").alias("dump_cnt"),
            F.min("call_time").alias("min_call_time"),
            F.max("call_time").alias("max_call_time"),
            count_distinct(struct("call_address")).alias("address_cnt"),
            count_distinct(struct("call_type_name")).alias("type_cnt"),
        )
        .filter("min_call_time < max_call_time OR address_cnt > 1 OR type_cnt > 1")
    )


def match_caller_callee_records(calls: DataFrame, tolerance: int = 5) -> DataFrame:
    """Match each outgoing call to a subscriber with the callee's nearest incoming record.

    ``clock_gap`` is the callee's start minus the caller's, at most ``tolerance`` seconds either
    way; ties go to the earlier record. Records are joined on time buckets twice that wide. A pair
    has at most one unique call per second, so buckets stay small however busy the pair is.
    """
    owners = calls.select(col(OWNER).alias(PEER)).distinct()
    subscriber_calls = skew_safe_join(
        calls.filter(col(PEER) != col(OWNER)), owners, PEER, "left_semi"
    )
    timestamped_calls = (
        get_latest_calls(subscriber_calls)
        .withColumn("second", to_epoch_seconds(col(START)))
        .filter(col("second").isNotNull())
    )

    def time_bucket(offset: int) -> Column:
        return floor((col("second") + offset) / (2 * tolerance + 1))

    outgoing = timestamped_calls.filter(is_outgoing(col("call_type_name"))).select(
        col(OWNER).alias("src"),
        col(PEER).alias("dst"),
        time_bucket(0).alias("slot"),
        START,
        "call_time",
        "second",
    )
    incoming = timestamped_calls.filter(is_incoming(col("call_type_name"))).select(
        col(PEER).alias("src"),
        col(OWNER).alias("dst"),
        explode(sequence(time_bucket(-tolerance), time_bucket(tolerance))).alias(
            "slot"
        ),
        col("call_time").alias("mirror_call_time"),
        col("second").alias("mirror_second"),
    )
    gap = col("mirror_second") - col("second")
    distance = when(F.abs(gap) <= tolerance, 2 * F.abs(gap) + (gap > 0).cast("int"))
    return (
        outgoing.join(incoming, ["src", "dst", "slot"], "left")
        .groupBy("src", "dst", "slot", START, "call_time")
        .agg(
            min_by(gap, distance).alias("clock_gap"),
            min_by("mirror_call_time", distance).alias("mirror_call_time"),
        )
        .drop("slot")
    )


def _null_aware_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return xxhash64(*columns, *(col(name).isNull() for name in columns))


def _find_busiest_mutual_pair(merged_calls: DataFrame) -> DataFrame:
    return (
        merged_calls.filter(col(PEER) != col(OWNER))
        .groupBy(least(OWNER, PEER).alias("low"), greatest(OWNER, PEER).alias("high"))
        .agg(
            F.count("*").alias("calls"),
            count_if(col(OWNER) < col(PEER)).alias("of_low"),
        )
        .filter(col("of_low").between(1, col("calls") - 1))
        .orderBy(desc("calls"), "low", "high")
        .select("low", "high")
    )
