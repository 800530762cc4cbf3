"""Shared streaming utilities: exactly-once micro-batches and stateful deduplication.

Dumps arrive late and repeat calls for months, so no job uses a watermark or drops late rows.
Each job keeps its checkpoint inside its store, so restarting it on the same store resumes from
that checkpoint.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from dialgraph.session import configured
from dialgraph.sources.files import Files
from dialgraph.sources.store import Store

# State never expires, so keep it in RocksDB with changelog checkpointing. Session settings
# take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, Store, str], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, store, batch_name)`` once per micro-batch.

    The callback must commit exactly one store batch named ``batch_name``. ``every`` is the trigger
    interval, such as ``"1 minute"``. Without it, the query processes the available data and stops.
    """
    spark, checkpoint = stream.sparkSession, f"{root}/checkpoint"
    if Store(spark, root).version and not Files(spark, root).exists(checkpoint):
        raise RuntimeError(
            f"{root} has tables but no checkpoint, so input would be repeated"
        )
    store: Store | None = None

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store or Store(batch_df.sparkSession, root)
        batch_name = f"micro-batch-{batch_id}"
        if store.last_batch == batch_name:
            # The job stopped between the store's commit and Spark's. Replay to a no-op sink so
            # that only Spark's state is updated.
            batch_df.write.format("noop").mode("append").save()
            return
        # Stateful streams disable adaptive query execution, but the joins in the batch need it.
        with configured(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(batch_df, store, batch_name)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    state_conf = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    with configured(spark, state_conf):
        return writer.start()


def aggregate_by_key(
    stream: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Emit one row per key in each micro-batch, with its running ``aggs`` and an ``is_new`` flag.

    Uses an aggregation instead of ``dropDuplicates`` because partial aggregation combines duplicate
    keys before the shuffle. The current timestamp is fixed per micro-batch, including on replay, so
    a key is new if all of its rows have the same timestamp.
    """
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    return (
        stream.withColumn("seen_at", current_timestamp())
        .groupBy(*keys)
        .agg(*aggs, is_new)
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears."""
    return aggregate_by_key(stream, keys, *aggs).filter("is_new").drop("is_new")
