"""Incremental monthly upserts into the tables of deduplicated calls and most complete profiles.

Rows are batched by the month of their dump. Batches are idempotent and may arrive in any order.
The store records a content digest per batch, so a month is skipped only if its rows are identical
to those last applied.

The calls table is bucketed, so joining a batch to it does not shuffle the stored rows. Profiles
and processed dump IDs are sorted and have Bloom filters, so a small batch skips most rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from dialgraph import schemas
from dialgraph.functions.digests import combined_digest, content_digest
from dialgraph.functions.times import NO_MONTH, month_of
from dialgraph.operators.profiles import most_complete_dump
from dialgraph.schemas import CALL_KEY, OWNER, PROFILE_FIELDS, START
from dialgraph.session import together
from dialgraph.sources.skipping import Keys
from dialgraph.sources.store import BY_CALL_QUARTER, START_MONTH, Batch, Store, Table
from dialgraph.sources.workspace import scratch_space

CALLS = Table(
    "unique_calls",
    f"{schemas.CALLS}, first_batch STRING",
    key=CALL_KEY,
    partition=BY_CALL_QUARTER,
    order=CALL_KEY,
    is_bucketed=True,
)

# ``created_time`` comes from the selected dump and is used for comparison with later dumps.
PROFILES = Table(
    "best_profiles",
    f"{schemas.DUMP_PROFILES}, earliest_time STRING, dump_cnt BIGINT",
    key=(OWNER,),
    order=(OWNER,),
)
SEEN_DUMPS = Table("seen_dumps", schemas.DUMP_PROFILES, order=("dump_id",))

_CALL_VERSION_COLUMNS = (
    "created_time",
    "dump_id",
    "call_pos",
    "call_address",
    "call_time",
    "call_type_name",
)


def upsert_calls(calls: DataFrame, store: Store) -> DataFrame:
    """Upsert each new or changed monthly batch of calls and return the stored calls.

    One pass computes the digests and summarizes the new months, so each needs only one more scan.
    """
    batched_calls = calls.withColumn("first_batch", month_of(col("created_time")))
    applied_batches = list(store.batches())
    with scratch_space(store.spark, "upsert-calls") as scratch:
        summaries = scratch.save_partitioned(
            _summarize_batches(batched_calls, applied_batches), "month"
        )

        def apply_batch(batch_df: DataFrame, batch: Batch) -> None:
            summary = summaries.filter(col("month") == batch.name)
            apply_calls(
                batch_df, batch, None if batch.name in applied_batches else summary
            )

        digests = summaries.groupBy("month").agg(combined_digest("digest"))
        _apply_pending_batches(batched_calls, digests, store, apply_batch)
    return read_stored_calls(store)


def upsert_profiles(profiles: DataFrame, store: Store) -> DataFrame:
    """Upsert each new or changed monthly batch of profiles and return the stored profiles."""
    digests = profiles.groupBy(_batch_month()).agg(content_digest(*profiles.columns))
    _apply_pending_batches(profiles, digests, store, apply_profiles)
    return read_stored_profiles(store)


def apply_calls(
    calls: DataFrame, batch: Batch, summary: DataFrame | None = None
) -> None:
    """Insert a batch's new calls and update stored calls for which it has a newer version.

    Only stored calls for the batch's owners and quarters are joined, and only changes are written.
    If the ``first_batch`` column is missing, it defaults to the batch name. ``summary`` holds the
    batch's ``row_cnt`` per owner and start month; when provided, ``calls`` is scanned only once.
    """
    has_first_batch = "first_batch" in calls.columns
    incoming_calls = (
        calls if has_first_batch else calls.withColumn("first_batch", lit(batch.name))
    )
    summary = calls.withColumn("row_cnt", lit(1)) if summary is None else summary
    owners, (quarters, row_count) = together(
        calls.sparkSession,
        lambda: Keys.of(summary, OWNER),
        lambda: summary.agg(
            CALLS.partitions_met(), zeroifnull(F.sum("row_cnt"))
        ).first(),
    )
    latest_calls = incoming_calls.groupBy(*CALL_KEY).agg(
        F.max(struct(*_CALL_VERSION_COLUMNS)).alias("copy"),
        F.min("first_batch").alias("first_batch"),
    )
    batch.upsert(
        CALLS,
        _find_changed_calls(
            batch.with_stored(CALLS, latest_calls, owners, quarters, row_count)
        ),
    )


def apply_profiles(profiles: DataFrame, batch: Batch) -> None:
    """Upsert profiles from a batch's new dumps, keeping the most complete one per subscriber."""
    dump_ids, owners = together(
        profiles.sparkSession,
        lambda: Keys.of(profiles, "dump_id"),
        lambda: Keys.of(profiles, OWNER),
    )
    dumps = profiles.distinct()
    seen_dumps = batch.store.read(SEEN_DUMPS, dump_ids)
    incoming_profiles = batch.append(
        SEEN_DUMPS, dumps.join(seen_dumps, "dump_id", "left_anti")
    ).withColumns({"earliest_time": col("created_time"), "dump_cnt": lit(1)})
    stored_profiles = batch.store.read(PROFILES, owners)
    merged_profiles = (
        incoming_profiles.withColumn("is_new", lit(True))
        .unionByName(stored_profiles, allowMissingColumns=True)
        .groupBy(OWNER)
        .agg(
            most_complete_dump().alias("best"),
            F.min("earliest_time").alias("earliest_time"),
            F.sum("dump_cnt").alias("dump_cnt"),
            bool_or("is_new").alias("has_changed"),
        )
    )
    batch.upsert(PROFILES, merged_profiles.filter("has_changed").select("*", "best.*"))


def read_stored_calls(store: Store) -> DataFrame:
    """Return the latest version of each call and the earliest batch that contained it."""
    detail_columns = (
        "call_address",
        "call_time",
        "call_type_name",
        "created_time",
        "dump_id",
    )
    return store.read(CALLS).select(*CALL_KEY, *detail_columns, "first_batch")


def read_stored_profiles(store: Store) -> DataFrame:
    """Return each subscriber's most complete profile, earliest dump timestamp and dump count."""
    return (
        store.read(PROFILES)
        .withColumn("created_time", col("earliest_time"))
        .select(OWNER, *PROFILE_FIELDS, "dump_id", "dump_cnt")
    )


def _batch_month() -> Column:
    """Return a row's batch month, or ``NO_MONTH`` if not in 2000-2099 (at most 1,201 batches)."""
    created_month = month_of(col("created_time"))
    return when(
        created_month.rlike("^20[0-9]{2}-(0[1-9]|1[0-2])"), created_month
    ).otherwise(NO_MONTH)


def _summarize_batches(calls: DataFrame, applied_batches: list[str]) -> DataFrame:
    """Compute the row count and digest per batch, owner and start month.

    Batches in ``applied_batches`` rarely need reprocessing, so each is aggregated to one row.
    """
    is_new = ~_batch_month().isin(applied_batches)
    owner = when(is_new, col(OWNER))
    start_month = when(is_new, expr(START_MONTH))
    return calls.groupBy(
        _batch_month().alias("month"), owner.alias(OWNER), start_month.alias(START)
    ).agg(count("*").alias("row_cnt"), content_digest(*calls.columns).alias("digest"))


def _apply_pending_batches(
    df: DataFrame,
    digests: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Batch], None],
) -> None:
    applied_digests = store.batches()
    for month, digest in sorted(digests.collect()):
        if applied_digests.get(month) == digest:
            continue
        # Unlike the equality check, the prefix filter is pushed down and skips other months' files.
        pushdown_filter = col("created_time").startswith(month) | lit(month == NO_MONTH)
        with store.batch(month, note=digest) as batch:
            apply_batch(df.filter(pushdown_filter & (_batch_month() == month)), batch)


def _find_changed_calls(joined_df: DataFrame) -> DataFrame:
    """Return calls that are new or have a newer version or earlier first batch; ignore ties."""
    stored = col("stored")
    stored_version = when(
        stored.isNotNull(),
        struct(*(stored[name].alias(name) for name in _CALL_VERSION_COLUMNS)),
    )
    needs_update = (col("copy") > stored_version) | (
        col("first_batch") < stored["first_batch"]
    )
    merged_columns = {
        "copy": greatest("copy", stored_version),
        "first_batch": least("first_batch", stored["first_batch"]),
    }
    return (
        joined_df.filter(stored.isNull() | needs_update)
        .withColumns(merged_columns)
        .select("*", "copy.*")
    )
