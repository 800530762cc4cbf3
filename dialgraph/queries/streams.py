"""Queries that run a streaming job over all files of a table and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialgraph.plans import edge_refresh
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.store import Store
from dialgraph.sources.tables import read_table, stream_table
from dialgraph.sources.workspace import new_folder
from dialgraph.streaming import bursts, calls, dumps, overdue


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into profile, call and quarantine tables; return call totals per dump."""
    lines = stream_table(spark, data_dir, "dump_lines")
    return dumps.summarize_loaded_dumps(_run_stream_to_store(dumps.start_ingest, lines))


STREAM_DUMP_INGEST_SQL = f"""
WITH {sql.DUMPS}
SELECT line_id, d.file_name, d.user_mobile, count(call_pos) AS call_cnt,
       CAST(coalesce(sum(call_time), 0) AS BIGINT) AS calltime_sum
FROM dumps d LEFT JOIN raw_calls USING (dump_id) GROUP BY ALL
"""


def stream_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the call graph's edges as raw lines arrive."""
    lines = stream_table(spark, data_dir, "dump_lines")
    return _run_stream_to_store(dumps.start_graph, lines).read(edge_refresh.EDGES)


STREAM_GRAPH_EDGES_SQL = f"WITH {sql.DUMP_EDGES} SELECT * EXCLUDE (reporter) FROM edges"


def stream_new_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls across dumps, keeping the first record seen for each call."""
    records = stream_table(spark, data_dir, "call_records")
    return _run_stream_to_store(calls.start_new_calls, records).read(calls.NEW_CALLS)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct calls and subscribers per call date, including all late-arriving records."""
    records = stream_table(spark, data_dir, "call_records")
    return _run_stream_to_store(calls.start_daily_volume, records).read(calls.DAYS)


_TIMED_CALLS = f"""
timed AS (
  SELECT DISTINCT user_mobile, call_other_number, call_start_time,
         {sql.parse_timestamp_sql("call_start_time")} AS started
  FROM call_records WHERE started IS NOT NULL
)"""

STREAM_DAILY_VOLUME_SQL = f"""
WITH {_TIMED_CALLS}
SELECT CAST(started AS DATE) AS call_date, count(*) AS call_cnt,
       count(DISTINCT user_mobile) AS owner_cnt
FROM timed GROUP BY 1
"""


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per call with a borrower who was already overdue at call time."""
    records = stream_table(spark, data_dir, "call_records")
    store = _run_stream_to_store(
        overdue.start_alerts, records, inputs.load_overdue_watchlist(spark, data_dir)
    )
    return store.read(overdue.ALERTS)


STREAM_OVERDUE_ALERTS_SQL = f"""
WITH {_TIMED_CALLS}, {sql.OVERDUE}
SELECT user_mobile, call_other_number, call_start_time, listed_at
FROM timed JOIN overdue ON number = call_other_number
WHERE call_other_number <> user_mobile AND started >= listed_at
"""


def stream_exposure_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exposure of numbers with overdue contacts as watchlist entries arrive."""
    listings = stream_table(spark, data_dir, "overdue_numbers")
    store = _run_stream_to_store(
        overdue.start_exposure, listings, read_table(spark, data_dir, "call_edges")
    )
    return store.read(overdue.EXPOSURE)


STREAM_EXPOSURE_UPDATES_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}
SELECT src AS user_mobile, count(*) AS over_num, CAST(sum(calls) AS BIGINT) AS over_callcnt_sum,
       min(listed_at) AS first_exposed_at
FROM links JOIN overdue ON number = dst GROUP BY src
"""


def stream_call_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally detect bursts of three or more calls with gaps of at most ten minutes."""
    records = stream_table(spark, data_dir, "call_records")
    return _run_stream_to_store(bursts.start_bursts, records).read(bursts.BURSTS)


STREAM_CALL_BURSTS_SQL = f"""
WITH {_TIMED_CALLS}, gaps AS (
  SELECT *, epoch(started) - epoch(lag(started) OVER (PARTITION BY user_mobile ORDER BY started))
              AS gap
  FROM timed
), runs AS (
  SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY user_mobile ORDER BY started) AS run
  FROM gaps
)
SELECT user_mobile, min(call_start_time) AS burst_start, max(call_start_time) AS burst_end,
       count(*) AS call_cnt, count(DISTINCT call_other_number) AS peer_cnt
FROM runs GROUP BY user_mobile, run HAVING call_cnt >= 3
"""


def _run_stream_to_store(
    start: Callable[..., StreamingQuery], stream_df: DataFrame, *static_dfs: DataFrame
) -> Store:
    root = new_folder(stream_df.sparkSession, "stream")
    start(stream_df, *static_dfs, root).awaitTermination()
    return Store(stream_df.sparkSession, root)
