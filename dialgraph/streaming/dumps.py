"""Streaming jobs that consume raw dump lines from ``stream_lines`` or a table of lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from dialgraph.plans.edge_refresh import apply_lines
from dialgraph.plans.ingest import CALLS, PROFILES, load_dumps
from dialgraph.schemas import OWNER
from dialgraph.sources.store import Store
from dialgraph.sources.text_files import assign_batch_line_ids
from dialgraph.streaming.runner import start


def start_ingest(
    lines: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Load each line exactly once into the profile, call and reject tables of ``plans.ingest``."""

    def process_batch(batch_df: DataFrame, store: Store, batch_name: str) -> None:
        with store.batch(batch_name) as batch:
            load_dumps(assign_batch_line_ids(batch_df), batch)

    return start(lines, root, process_batch, every)


def start_graph(
    lines: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the edge table of ``plans.edge_refresh``, including deletes."""

    def process_batch(batch_df: DataFrame, store: Store, batch_name: str) -> None:
        apply_lines(assign_batch_line_ids(batch_df), store, batch_name)

    return start(lines, root, process_batch, every)


def summarize_loaded_dumps(store: Store) -> DataFrame:
    """Return one row per loaded dump with the count and total duration of its stored calls."""
    call_totals = (
        store.read(CALLS)
        .groupBy("dump_id")
        .agg(count("*").alias("call_cnt"), F.sum("call_time").alias("calltime_sum"))
    )
    return (
        store.read(PROFILES)
        .join(call_totals, "dump_id", "left")
        .select(
            col("dump_id").alias("line_id"),
            "file_name",
            OWNER,
            "call_cnt",
            "calltime_sum",
        )
        .fillna(0, ["call_cnt", "calltime_sum"])
    )
