"""Streaming watchlist jobs: raise alerts on calls and update exposure as listings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from dialgraph.functions.text import is_non_empty
from dialgraph.functions.times import parse_timestamp
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import CALL_KEY, OWNER, PEER, START
from dialgraph.sources.link_index import LinkIndex, index_links
from dialgraph.sources.skipping import Keys
from dialgraph.sources.store import BY_CALL_MONTH, Store, Table
from dialgraph.sources.workspace import scratch_space
from dialgraph.streaming.runner import aggregate_by_key, start

ALERTS = Table(
    "alerts",
    "user_mobile STRING, call_other_number STRING, call_start_time STRING, listed_at TIMESTAMP_NTZ",
    partition=BY_CALL_MONTH,
)
EXPOSURE = Table(
    "exposure",
    "user_mobile STRING, over_num BIGINT, over_callcnt_sum BIGINT, first_exposed_at TIMESTAMP_NTZ",
    key=(OWNER,),
    order=(OWNER,),
)


def start_alerts(
    calls: DataFrame, watchlist: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append calls with a borrower who was overdue at call time to ``ALERTS``, deduplicated."""
    listed_peers = watchlist.select(col(OWNER).alias(PEER), "listed_at").dropna()

    def process_batch(batch_df: DataFrame, store: Store, batch_name: str) -> None:
        non_self_calls = batch_df.select(*CALL_KEY).filter(col(PEER) != col(OWNER))
        alerts = (
            skew_safe_join(non_self_calls, listed_peers, PEER, "inner")
            .filter(parse_timestamp(col(START)) >= col("listed_at"))
            .distinct()
        )
        with scratch_space(store.spark, "alerts") as scratch, store.batch(
            batch_name
        ) as batch:
            alerts, months = scratch.save_measured(alerts, ALERTS.partitions_met())
            existing_alerts = store.read(ALERTS, alerts.select(*CALL_KEY), months)
            batch.append(
                ALERTS, alerts.join(existing_alerts, list(CALL_KEY), "left_anti")
            )

    return start(calls, root, process_batch, every)


def start_exposure(
    listings: DataFrame, edges: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Update ``EXPOSURE`` for a static graph, upserting only the neighbours of each listing.

    Relisting a number leaves the counts unchanged, but may move ``first_exposed_at`` earlier.
    The graph is indexed once in ``<root>/graph``, and each micro-batch reads only the partitions
    that contain its numbers. Restarting the job with a different graph fails.
    """
    index_root = index_links(
        edges, Store(edges.sparkSession, f"{root}/graph")
    ).store.root
    listed_numbers = aggregate_by_key(
        listings.filter(is_non_empty(col(OWNER))),
        [OWNER],
        F.min("listed_at").alias("listed_at"),
    )

    def process_batch(batch_df: DataFrame, store: Store, batch_name: str) -> None:
        with scratch_space(store.spark, "exposure") as scratch, store.batch(
            batch_name
        ) as batch:
            listed = scratch.save(batch_df)
            links = LinkIndex(Store(store.spark, index_root)).links_of(listed)
            links = skew_safe_join(
                links, listed.withColumnRenamed(OWNER, "src"), "src", "inner"
            )
            deltas = scratch.save(_compute_exposure_deltas(links))
            totals = (
                deltas.unionByName(store.read(EXPOSURE, Keys.of(deltas, OWNER)))
                .groupBy(OWNER)
                .agg(
                    F.sum("over_num").alias("over_num"),
                    F.sum("over_callcnt_sum").alias("over_callcnt_sum"),
                    F.min("first_exposed_at").alias("first_exposed_at"),
                )
            )
            batch.upsert(EXPOSURE, totals)

    return start(listed_numbers, root, process_batch, every)


def _compute_exposure_deltas(listed_links: DataFrame) -> DataFrame:
    is_new = col("is_new")
    return listed_links.groupBy(col("dst").alias(OWNER)).agg(
        count_if(is_new).alias("over_num"),
        F.sum(when(is_new, col("calltime_cnt")).otherwise(0)).alias("over_callcnt_sum"),
        F.min("listed_at").alias("first_exposed_at"),
    )
