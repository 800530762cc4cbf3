"""Credit-risk reports that relate subscribers to the watchlist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    greatest,
    grouping,
    least,
    lit,
    sort_array,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from dialgraph.functions.phone import STRICT_MOBILE, is_outgoing
from dialgraph.functions.text import is_non_empty, is_full_match
from dialgraph.functions.times import to_epoch_seconds, parse_timestamp, is_night
from dialgraph.operators.calls import has_person_peer, unique_calls
from dialgraph.operators.keyed import (
    MAX_LIST_LENGTH,
    skew_safe_join,
    validate_list_lengths,
)
from dialgraph.operators.profiles import get_earliest_profiles
from dialgraph.operators.vertices import filter_subscriber_vertices
from dialgraph.operators.watchlist import flag_listed, filter_listed
from dialgraph.schemas import OWNER, PEER, START

IDENTITY_CODE = "[0-9]{17}[0-9X]"


def filter_overdue_subscribers(vertices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the vertices that are on the watchlist and have their own dump."""
    return filter_listed(filter_subscriber_vertices(vertices), watchlist).select(
        OWNER, "real_name", "file_people"
    )


def overdue_rate_by_exposure(
    exposure_df: DataFrame, profiles: DataFrame, watchlist: DataFrame, max_band: int = 5
) -> DataFrame:
    """Compute the subscriber overdue rate, grouped by number of overdue neighbours.

    Counts are capped at ``max_band``. ``lift`` is a band's rate divided by the overall rate.
    """
    subscribers = exposure_df.join(
        profiles.select(OWNER).distinct(), OWNER, "left_semi"
    )
    band = least("over_num", lit(max_band)).cast("int").alias("exposure_band")
    global_window = Window.partitionBy()
    overall_rate = F.sum("overdue_cnt").over(global_window) / F.sum(
        "subscriber_cnt"
    ).over(global_window)
    return (
        flag_listed(subscribers, watchlist, OWNER, "is_overdue")
        .groupBy(band)
        .agg(*_overdue_rate_aggregates())
        .withColumn("lift", try_divide("overdue_rate", overall_rate))
    )


def channel_overdue_rates(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Roll up the overdue rate by the carrier and province of each subscriber's earliest dump.

    ``detail`` is 2 for carrier-province rows, 1 for carrier subtotals and 0 for the grand total.
    """
    detail_level = (2 - grouping("channel_src") - grouping("channel_attr")).cast("int")
    rates = (
        flag_listed(get_earliest_profiles(profiles), watchlist, OWNER, "is_overdue")
        .rollup("channel_src", "channel_attr")
        .agg(*_overdue_rate_aggregates(), detail_level.alias("detail"))
    )
    return rates.select("detail", *rates.columns[:-1])


def exposure_at_dump_time(
    profiles: DataFrame, calls: DataFrame, listings: DataFrame
) -> DataFrame:
    """Count each timestamped dump's peers, and those overdue as of the dump time, for back-testing.

    ``owner_status`` indicates whether the owner was listed before the dump, later or never.
    """
    first_listings = listings.groupBy(OWNER).agg(F.min("listed_at").alias("listed_at"))
    dumps = (
        profiles.select(
            "dump_id", OWNER, parse_timestamp(col("created_time")).alias("taken_at")
        )
        .filter(col("taken_at").isNotNull())
        .distinct()
    )
    already_listed = col("listed_at") <= col("taken_at")
    peers = calls.filter(is_non_empty(col(PEER))).select("dump_id", PEER).distinct()
    peers_with_listings = skew_safe_join(
        peers, first_listings.withColumnRenamed(OWNER, PEER), PEER
    )
    peer_counts = (
        skew_safe_join(peers_with_listings, dumps, "dump_id", "inner")
        .filter(col(PEER) != col(OWNER))
        .groupBy("dump_id")
        .agg(
            count("*").alias("peer_cnt"),
            count_if(already_listed).alias("overdue_peer_cnt"),
        )
    )
    status = (
        when(col("listed_at").isNull(), "not_listed")
        .when(already_listed, "listed_before")
        .otherwise("listed_later")
    )
    return skew_safe_join(
        dumps.join(peer_counts, "dump_id", "left"), first_listings, OWNER
    ).select(
        "dump_id",
        OWNER,
        zeroifnull("peer_cnt").alias("peer_cnt"),
        zeroifnull("overdue_peer_cnt").alias("overdue_peer_cnt"),
        status.alias("owner_status"),
    )


def build_risk_features(
    calls: DataFrame, messages: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Build one row of risk features for each owner with at least one call.

    Contacts are the valid mobile numbers that an owner exchanges calls or messages with. A contact
    is mutual if the owner also appears in that contact's dumps.
    """
    call_events = unique_calls(calls).select(
        OWNER,
        PEER,
        lit(True).alias("is_call"),
        is_outgoing(col("call_type_name")).alias("outgoing"),
        is_night(to_epoch_seconds(col(START))).alias("night"),
        greatest("call_time", lit(0)).alias("seconds"),
    )
    message_events = messages.select(OWNER, col("msg_other_num").alias(PEER))
    is_contact = has_person_peer(STRICT_MOBILE)
    peer_stats = (
        call_events.unionByName(
            message_events.filter(is_contact), allowMissingColumns=True
        )
        .groupBy(OWNER, PEER)
        .agg(
            *(count_if(name).alias(name) for name in ("is_call", "outgoing", "night")),
            zeroifnull(F.sum("seconds")).alias("seconds"),
        )
    )
    reverse_contacts = (
        calls.select(OWNER, PEER)
        .unionByName(message_events)
        .filter(is_contact)
        .distinct()
        .select(
            col(PEER).alias(OWNER), col(OWNER).alias(PEER), lit(True).alias("mutual")
        )
    )
    is_overdue_contact = is_contact & col("listed")
    features = (
        flag_listed(
            peer_stats.join(reverse_contacts, [OWNER, PEER], "left"),
            watchlist,
            PEER,
            "listed",
        )
        .groupBy(OWNER)
        .agg(
            F.sum("is_call").alias("call_cnt"),
            try_divide(F.sum("outgoing"), F.sum("is_call")).alias("outgoing_share"),
            try_divide(F.sum("night"), F.sum("is_call")).alias("night_share"),
            count_if(is_contact).alias("contact_cnt"),
            count_if(is_contact & col("mutual")).alias("mutual_cnt"),
            count_if(is_overdue_contact).alias("overdue_contact_cnt"),
            F.sum(when(is_overdue_contact, col("seconds")).otherwise(0)).alias(
                "overdue_seconds"
            ),
        )
        .filter(col("call_cnt") > 0)
    )
    return flag_listed(features, watchlist, OWNER, "is_overdue")


def get_identity_holders(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the distinct pairs of well-formed identity code and number, with an overdue flag."""
    normalized_code = upper(trim("identity_code")).alias("identity_code")
    holders = (
        profiles.select(normalized_code, OWNER)
        .filter(is_full_match(col("identity_code"), IDENTITY_CODE))
        .distinct()
    )
    return flag_listed(holders, watchlist, OWNER, "is_overdue")


def find_shared_identities(
    profiles: DataFrame, watchlist: DataFrame, max_numbers: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Find identity codes shared by multiple numbers, and count the overdue numbers for each.

    A code's numbers are collected into one row, so they are counted eagerly first: exceeding
    ``max_numbers`` raises ``ListTooLong`` before any list is built. Use
    ``get_identity_holders`` to get one row per number instead.
    """
    holders = get_identity_holders(profiles, watchlist)
    validate_list_lengths(holders, "identity_code", max_numbers, "identity_holders")
    return (
        holders.groupBy("identity_code")
        .agg(
            sort_array(collect_list(OWNER)).alias("numbers"),
            count("*").alias("number_cnt"),
            count_if("is_overdue").alias("overdue_cnt"),
        )
        .filter(col("number_cnt") >= 2)
    )


def _overdue_rate_aggregates() -> list[Column]:
    return [
        count("*").alias("subscriber_cnt"),
        count_if("is_overdue").alias("overdue_cnt"),
        (count_if("is_overdue") / count("*")).alias("overdue_rate"),
    ]
