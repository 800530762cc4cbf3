"""Per-subscriber statistics. Unless noted, they cover all merged calls regardless of peer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    map_from_entries,
    sort_array,
    struct,
)

from dialgraph.functions.phone import (
    MOBILE,
    MobileRule,
    address_or_unknown,
    classify_number,
)
from dialgraph.operators.calls import filter_person_calls
from dialgraph.operators.keyed import skew_safe_join, top_n_per_key
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER, PEER, PROFILE_FIELDS


def call_stats(merged_calls: DataFrame) -> DataFrame:
    """Compute call count, total duration and mean duration per owner."""
    return merged_calls.groupBy(OWNER).agg(
        count("*").alias("call_count"),
        F.sum("call_time").alias("calltime_sum"),
        (F.sum("call_time") / count("*")).alias("calltime_mean"),
    )


def address_histogram(merged_calls: DataFrame) -> DataFrame:
    """Count calls per owner and address; a null address counts as unknown."""
    return _aggregate_by_address(merged_calls, ()).drop("seconds")


def call_stats_with_addresses(
    merged_calls: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``call_stats`` plus ``address_dict``, a map from address to call count."""
    entries = sort_array(collect_list(struct("call_address", "call_cnt")))
    return (
        _aggregate_by_address(merged_calls, within)
        .groupBy(*within, OWNER)
        .agg(
            F.sum("call_cnt").alias("call_count"),
            F.sum("seconds").alias("calltime_sum"),
            (F.sum("seconds") / F.sum("call_cnt")).alias("calltime_mean"),
            map_from_entries(entries).alias("address_dict"),
        )
    )


def subscribers(
    profiles: DataFrame, stats: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join profiles, merged or not, to their owner's statistics, dropping owners that have none."""
    profile_attributes = profiles.select(*within, OWNER, *PROFILE_FIELDS)
    return skew_safe_join(profile_attributes, stats, [*within, OWNER], "inner")


def count_calls_by_number_class(merged_calls: DataFrame) -> DataFrame:
    """Count each owner's calls with non-mobile peers by number class."""
    return (
        merged_calls.groupBy(OWNER, classify_number(col(PEER)).alias("number_class"))
        .agg(count("*").alias("cnt"))
        .filter(col("number_class") != "mobile")
    )


def filter_mobile_messages(messages: DataFrame, rule: MobileRule = MOBILE) -> DataFrame:
    """Keep messages whose peer number has the length of a mobile number."""
    return messages.filter(rule.has_length(col("msg_other_num")))


def summarise_sms(messages: DataFrame) -> DataFrame:
    """Count each owner's mobile messages, without deduplication, and their distinct peers."""
    return (
        filter_mobile_messages(messages)
        .groupBy(OWNER)
        .agg(
            count("*").alias("sms_cnt"),
            count_distinct("msg_other_num").alias("peer_cnt"),
        )
    )


def get_top_contacts(
    merged_calls: DataFrame, watchlist: DataFrame, n: int = 5
) -> DataFrame:
    """Return each owner's top ``n`` contacts by call count, flagging those who are overdue."""
    contacts = (
        filter_person_calls(merged_calls)
        .groupBy(OWNER, col(PEER).alias("peer"))
        .agg(count("*").alias("call_cnt"), F.sum("call_time").alias("calltime_sum"))
    )
    rank_order = [desc("call_cnt"), desc("calltime_sum"), asc("peer")]
    top_contacts = top_n_per_key(contacts, [OWNER], rank_order, n, "contact_rank")
    return flag_listed(top_contacts, watchlist, "peer", "peer_overdue").select(
        OWNER, "contact_rank", "peer", "call_cnt", "calltime_sum", "peer_overdue"
    )


def _aggregate_by_address(merged_calls: DataFrame, within: Sequence[str]) -> DataFrame:
    address = address_or_unknown(col("call_address")).alias("call_address")
    return merged_calls.groupBy(*within, OWNER, address).agg(
        count("*").alias("call_cnt"), F.sum("call_time").alias("seconds")
    )
