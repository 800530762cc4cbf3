"""Streaming jobs over call records, which are heavily duplicated and arrive months late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dialgraph.functions.times import parse_timestamp
from dialgraph.schemas import CALL_KEY, OWNER, PEER, START
from dialgraph.sources.store import Store, Table
from dialgraph.sources.workspace import scratch_space
from dialgraph.streaming.runner import deduplicate_stream, aggregate_by_key, start

NEW_CALLS = Table(
    "new_calls",
    "user_mobile STRING, call_other_number STRING, call_start_time STRING, "
    "dump_id BIGINT, call_pos BIGINT, call_time BIGINT",
)
DAYS = Table(
    "days", "call_date DATE, call_cnt BIGINT, owner_cnt BIGINT", key=("call_date",)
)
UNUSABLE_STARTS = Table("unusable_starts", "row_cnt BIGINT")


def start_new_calls(
    calls: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each call to ``NEW_CALLS`` when first seen, never updating it."""
    # None of these columns is ever null, so all three values come from the same row.
    first_value_aggs = [
        first(name).alias(name) for name in ("dump_id", "call_pos", "call_time")
    ]

    def process_batch(batch_df: DataFrame, store: Store, name: str) -> None:
        with store.batch(name) as batch:
            batch.append(NEW_CALLS, batch_df)

    return start(
        deduplicate_stream(calls, CALL_KEY, *first_value_aggs),
        root,
        process_batch,
        every,
    )


def start_daily_volume(
    calls: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily counts of distinct calls and owners in ``DAYS``.

    ``UNUSABLE_STARTS`` holds the running count of rows whose start time could not be parsed.
    """
    # Each row with a valid date emits two keys: its call key and an owner-day key, which is the
    # call key with a null peer and start time. Rows without a date share a single all-null key.
    null_string = lit(None).cast("string")
    call_key = struct(*CALL_KEY)
    owner_day_key = call_key.withField(PEER, null_string).withField(START, null_string)
    null_keys = array(owner_day_key.withField(OWNER, null_string))
    keys = when(col("call_date").isNull(), null_keys).otherwise(
        array(call_key, owner_day_key)
    )
    dated_df = calls.withColumn("call_date", parse_timestamp(col(START)).cast("date"))
    key_counts_df = aggregate_by_key(
        dated_df.select("call_date", inline(keys)),
        ["call_date", *CALL_KEY],
        count("*").alias("row_cnt"),
    )
    return start(key_counts_df, root, _update_daily_volume, every)


def _update_daily_volume(seen: DataFrame, store: Store, name: str) -> None:
    is_call = col(START).isNotNull()
    daily_df = seen.groupBy("call_date").agg(
        count_if(col("is_new") & is_call).alias("call_cnt"),
        count_if(col("is_new") & ~is_call).alias("owner_cnt"),
        F.max("row_cnt").alias("row_cnt"),
    )
    with scratch_space(store.spark, "daily-volume") as scratch, store.batch(
        name
    ) as batch:
        is_null_date = col("call_date").isNull()
        daily_df, has_null_dates = scratch.save_measured(
            daily_df, bool_or(is_null_date)
        )
        if has_null_dates:
            batch.replace(UNUSABLE_STARTS, daily_df.filter(is_null_date))
        increments_df = daily_df.filter(col("call_cnt") > 0).drop("row_cnt")
        totals_df = (
            increments_df.unionByName(
                store.read(DAYS, increments_df.select("call_date"))
            )
            .groupBy("call_date")
            .agg(
                F.sum("call_cnt").alias("call_cnt"),
                F.sum("owner_cnt").alias("owner_cnt"),
            )
        )
        batch.upsert(DAYS, totals_df)
