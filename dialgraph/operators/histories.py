"""Track subscriber history: differences between consecutive dumps, and location changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    struct,
    substring,
    trim,
    trunc,
    zeroifnull,
)

from dialgraph.functions.phone import UNKNOWN
from dialgraph.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    format_epoch_seconds,
    parse_call_start,
    parse_timestamp,
    month_of,
)
from dialgraph.operators.calls import get_latest_calls
from dialgraph.operators.keyed import skew_safe_join, with_previous
from dialgraph.schemas import OWNER, PEER, START

# A dump covers the month it was created in plus this many preceding months.
EARLIER_MONTHS = 5


def with_started_at(calls: DataFrame) -> DataFrame:
    """Add ``started_at``, the call's parsed start timestamp, or null if it cannot be resolved."""
    # A generator stops Catalyst from inlining the parse into every downstream filter.
    started_at = parse_call_start(col(START), col("created_time"))
    return calls.withColumn("started_at", explode(array(started_at)))


def deduplicate_dated_calls(calls: DataFrame) -> DataFrame:
    """Return the latest record per owner, peer and parsed start time, with the number of copies.

    Unlike ``merge_calls``, this also merges duplicates whose start times are formatted differently.
    """
    detail_cols = ("call_address", "call_time", "call_type_name")
    latest_record = F.max(struct("created_time", "dump_id", "call_pos", *detail_cols))
    month = month_of(col("started_at").cast("string")).alias("call_month")
    return (
        with_started_at(calls)
        .filter("started_at IS NOT NULL")
        .groupBy(OWNER, PEER, "started_at")
        .agg(
            *(latest_record[name].alias(name) for name in detail_cols),
            count("*").alias("copy_cnt")
        )
        .select(month, "*")
    )


def compare_overlapping_dumps(profiles: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare each dated dump with its owner's previous dump over their overlapping time range.

    An unmodified call history is identical in both. Missing or added calls suggest tampering.
    """
    dumps = profiles.select(OWNER, "created_time", "dump_id").distinct()
    dumps = dumps.filter(parse_timestamp(col("created_time")).isNotNull())
    items = dumps.select(OWNER, struct("created_time", "dump_id").alias("item"))
    day = substring("item.created_time", 1, 10)
    dump_pairs = with_previous(items, OWNER, day).filter("previous IS NOT NULL")

    later_month = trunc(parse_timestamp(col("item.created_time")).cast("date"), "month")
    overlap_ranges = dump_pairs.select(
        col("item.dump_id").alias("later_id"),
        add_months(later_month, -EARLIER_MONTHS).cast("timestamp_ntz").alias("since"),
        parse_timestamp(col("previous.created_time")).alias("until"),
        inline(array("item", "previous")),
    )
    is_later = col("dump_id") == col("later_id")
    diff_counts = (
        with_started_at(
            skew_safe_join(
                calls.select("dump_id", PEER, START), overlap_ranges, "dump_id", "inner"
            )
        )
        .filter("started_at >= since AND started_at < until")
        .groupBy("later_id", PEER, "started_at")
        .agg(bool_or(~is_later).alias("before"), bool_or(is_later).alias("after"))
        .groupBy(col("later_id").alias("dump_id"))
        .agg(
            count_if(col("before") & col("after")).alias("kept_cnt"),
            count_if(~col("after")).alias("vanished_cnt"),
            count_if(~col("before")).alias("added_cnt"),
        )
    )
    pair_ids = dump_pairs.select(
        OWNER, "item.dump_id", col("previous.dump_id").alias("earlier_dump_id")
    )
    zero_filled_cols = (
        zeroifnull(name).alias(name) for name in diff_counts.columns[1:]
    )
    return pair_ids.join(diff_counts, "dump_id", "left").select(
        *pair_ids.columns, *zero_filled_cols
    )


def extract_call_locations(calls: DataFrame) -> DataFrame:
    """Return the epoch ``second`` and ``place`` of each deduplicated call where both are known."""
    epoch_seconds = to_epoch_seconds(col(START))
    location = trim("call_address")
    call_locations = get_latest_calls(calls).select(
        OWNER, epoch_seconds.alias("second"), location.alias("place")
    )
    return call_locations.filter(
        col("second").isNotNull() & ~col("place").isin("", UNKNOWN)
    )


def count_location_transitions(call_locations: DataFrame) -> DataFrame:
    """Count transitions in ``extract_call_locations`` output by month, origin and destination."""
    items = call_locations.select(OWNER, struct("second", "place").alias("item"))
    location_pairs = with_previous(
        items, OWNER, floor(col("item.second") / SECONDS_PER_DAY)
    )
    return (
        location_pairs.filter("previous.place != item.place")
        .groupBy(
            month_of(format_epoch_seconds(col("item.second"))).alias("move_month"),
            col("previous.place").alias("from_place"),
            col("item.place").alias("to_place"),
        )
        .agg(
            count("*").alias("move_cnt"),
            count_distinct(OWNER).alias("subscriber_cnt"),
            avg(col("item.second") - col("previous.second")).alias("mean_gap_seconds"),
        )
    )
