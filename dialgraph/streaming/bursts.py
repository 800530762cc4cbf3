"""Detect bursts of calls in quick succession, typical of autodiallers and debt collectors.

A run is a session of one owner's calls with no gap longer than ``gap`` seconds, and a burst is a
run of at least ``min_calls`` calls. A late-arriving call can extend a run or merge two runs, which
replaces their stored rows. Both tables are partitioned by time period, and a micro-batch reads only
the partitions spanned by the runs it affects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    floor,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dialgraph.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    format_epoch_seconds,
)
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import OWNER, PEER, START
from dialgraph.sources.store import Store, Table
from dialgraph.sources.workspace import ScratchSpace, scratch_space
from dialgraph.streaming.runner import deduplicate_stream, start

_PERIOD_SECONDS = 30 * SECONDS_PER_DAY


def _period_sql(epoch_expr: str) -> str:
    """Build a SQL expression that maps epoch seconds to a time partition.

    Times before 1970 are clamped to the first partition, and times after 2100 to the last.
    """
    return f"int(least(greatest(({epoch_expr}) div {_PERIOD_SECONDS}, 0), 1600))"


BURSTS = Table(
    "bursts",
    "user_mobile STRING, burst_start STRING, burst_end STRING, call_cnt BIGINT, peer_cnt BIGINT",
    key=(OWNER, "burst_start"),
    partition=_period_sql(
        f"unix_date(date(left(burst_start, 10))) * {SECONDS_PER_DAY}L"
    ),
)
TIMED_CALLS = Table(
    "timed_calls",
    "user_mobile STRING, call_other_number STRING, second BIGINT",
    partition=_period_sql("second"),
)


def start_bursts(
    calls: DataFrame,
    root: str,
    every: str | None = None,
    gap: int = 600,
    min_calls: int = 3,
) -> StreamingQuery:
    """Start a query that updates ``BURSTS``, rewriting only the bursts that have new calls."""
    timed_df = calls.select(OWNER, PEER, to_epoch_seconds(col(START)).alias("second"))
    timed_df = timed_df.filter(col("second").isNotNull())

    def process_batch(batch_df: DataFrame, store: Store, name: str) -> None:
        with scratch_space(store.spark, "bursts") as scratch, store.batch(
            name
        ) as batch:
            new_df = batch.append(TIMED_CALLS, batch_df)
            calls_df, slots_df, partitions = _find_changed_bursts(
                new_df, store, scratch, gap, min_calls
            )
            stored_start = to_epoch_seconds(col("burst_start"))
            superseded_df = (
                store.read(BURSTS, new_df.select(OWNER).distinct(), partitions)
                .withColumn("slot", floor(stored_start / gap))
                .join(slots_df, [OWNER, "slot"])
                .filter(stored_start != col("run_start"))
                .select(OWNER, "burst_start")
            )
            changes_df = _aggregate_bursts(calls_df, slots_df).unionByName(
                superseded_df, allowMissingColumns=True
            )
            batch.upsert(BURSTS, changes_df, delete=col("call_cnt").isNull())

    return start(
        deduplicate_stream(timed_df, timed_df.columns), root, process_batch, every
    )


def _find_changed_bursts(
    new_df: DataFrame, store: Store, scratch: ScratchSpace, gap: int, min_calls: int
) -> tuple[DataFrame, DataFrame, set[int]]:
    """Return the scanned calls, the time slots of bursts with new calls, and the partitions read.

    A run within ``gap`` seconds of an unread partition may continue into it, so the scan expands
    until every changed run is fully covered.
    """

    def collect_partitions_sql(start_col: str, end_col: str) -> str:
        range_expr = f"sequence({_period_sql(f'{start_col} - {gap}')}, {_period_sql(f'{end_col} + {gap}')})"
        return f"flatten(collect_set({range_expr}))"

    owners_df = new_df.select(OWNER).distinct()
    partitions = set(
        new_df.selectExpr(collect_partitions_sql("second", "second")).first()[0]
    )
    while True:
        stored_df = store.read(TIMED_CALLS, owners_df, partitions)
        calls_df = (
            new_df.withColumn("is_new", lit(True))
            .unionByName(stored_df.withColumn("is_new", lit(False)))
            .withColumn("slot", floor(col("second") / gap))
        )
        metric = expr(collect_partitions_sql("`first`", "`last`"))
        slots_df, required_partitions = scratch.save_measured(
            _find_changed_run_slots(calls_df, gap), metric
        )
        if partitions.issuperset(required_partitions):
            burst_slots_df = slots_df.filter(col("run_calls") >= min_calls)
            return (
                calls_df,
                burst_slots_df.select(OWNER, "slot", "run_start"),
                partitions,
            )
        partitions.update(required_partitions)


def _find_changed_run_slots(calls: DataFrame, gap: int) -> DataFrame:
    """Return the time slots of runs with new calls, each with its run's start time and call count.

    A slot is ``gap`` seconds long, so all its calls belong to the same run. Sessionizing slots
    instead of calls limits skew: an owner's slot count is bounded by time span, not call volume.
    """
    slots_df = calls.groupBy(OWNER, "slot").agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        count("*").alias("calls"),
        bool_or("is_new").alias("is_new"),
    )
    owner_window = Window.partitionBy(OWNER).orderBy("slot")
    continues_run = col("first") - lag("last").over(owner_window) <= gap
    run_window = Window.partitionBy(OWNER, "run_start")
    return (
        slots_df.withColumn(
            "opens_at", when(continues_run, None).otherwise(col("first"))
        )
        .withColumn("run_start", F.max("opens_at").over(owner_window))
        .withColumn("changed", bool_or("is_new").over(run_window))
        .withColumn("run_calls", F.sum("calls").over(run_window))
        .filter("changed")
        .select(OWNER, "slot", "first", "last", "run_start", "run_calls")
    )


def _aggregate_bursts(calls: DataFrame, slots_df: DataFrame) -> DataFrame:
    return (
        skew_safe_join(calls, slots_df, [OWNER, "slot"], "inner")
        .groupBy(OWNER, "run_start")
        .agg(
            format_epoch_seconds(col("run_start")).alias("burst_start"),
            format_epoch_seconds(F.max("second")).alias("burst_end"),
            count("*").alias("call_cnt"),
            count_distinct(PEER).alias("peer_cnt"),
        )
    )
