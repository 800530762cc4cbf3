"""Queries on CSV exports and uploaded watchlist files."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.operators.calls import get_latest_calls
from dialgraph.plans import cohort_graph, overdue, saved_graph
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.exports import (
    DEFAULT_PARTS,
    copy_to_single_file,
    export_csv,
    read_csv,
)
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import new_folder


def load_edge_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edge export into a typed table, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "edge_lines")
    return saved_graph.load_edges(lines, new_folder(spark, "edges"))


LOAD_EDGE_CSV_SQL = f"WITH {sql.SAVED_EDGES} SELECT * FROM saved_edges"


def load_subscriber_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vertex export into typed rows, keeping numbers that have their own dump."""
    return saved_graph.load_subscribers(read_table(spark, data_dir, "vertex_lines"))


LOAD_SUBSCRIBER_VERTICES_SQL = f"""
WITH {sql.SAVED_VERTICES} SELECT * FROM saved_vertices WHERE file_people
"""


def load_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct numbers from the uploaded watchlist files."""
    files = read_table(spark, data_dir, "overdue_files")
    return overdue.load_watchlist(files, new_folder(spark, "watchlist"))


LOAD_WATCHLIST_SQL = f"""
WITH {sql.UPLOADED_OVERDUE}
SELECT number AS user_mobile, count(*) AS entry_cnt, count(DISTINCT file_id) AS file_cnt
FROM entries GROUP BY number
"""


def profile_csv_round_trip(
    spark: SparkSession, data_dir: str, parts: int = DEFAULT_PARTS
) -> DataFrame:
    """Export all profiles to headerless CSV and read them back."""
    profiles = read_table(spark, data_dir, "dump_profiles")
    return export_csv(profiles, new_folder(spark, "profiles"), parts)


PROFILE_CSV_ROUND_TRIP_SQL = "SELECT * FROM dump_profiles"


def unique_calls_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated calls to a single CSV file and read it back.

    The single file is for tools that cannot read a directory of part files.
    """
    calls = read_table(spark, data_dir, "call_records")
    output_dir = new_folder(spark, "unique-calls")
    copy_to_single_file(
        export_csv(get_latest_calls(calls), output_dir), output_dir, f"{output_dir}.csv"
    )
    return read_csv(spark, f"{output_dir}.csv", calls.schema)


UNIQUE_CALLS_FILE_SQL = f"WITH {sql.UNIQUE_CALLS} SELECT * FROM unique_calls"


def compact_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the edge and vertex exports into one file each and return their lines."""
    return saved_graph.compact(
        *_read_exports(spark, data_dir), new_folder(spark, "compacted")
    )


COMPACT_EXPORTS_SQL = """
SELECT 'edges' AS export_name, line, count(*) AS copies FROM edge_lines GROUP BY line
UNION ALL
SELECT 'vertices', line, count(*) FROM vertex_lines GROUP BY line
"""


def saved_graph_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the edge and vertex exports and return the numbers with mismatches."""
    return saved_graph.check_graph(
        *_read_exports(spark, data_dir), new_folder(spark, "check")
    ).problems


SAVED_GRAPH_CHECK_SQL = f"""
WITH {sql.SAVED_EDGES}, {sql.SAVED_VERTICES}, {sql.totals("saved_edges")}, stated AS (
  SELECT user_mobile, count(*) AS copies, max(calltime_sum) AS seconds, max(call_cnt) AS calls
  FROM saved_vertices WHERE user_mobile IS NOT NULL GROUP BY ALL
)
SELECT user_mobile,
       CASE WHEN copies IS NULL THEN 'no_vertex' WHEN copies > 1 THEN 'repeated_vertex'
            WHEN call_cnt IS NULL THEN 'no_edges'
            WHEN seconds IS DISTINCT FROM calltime_sum OR calls IS DISTINCT FROM call_cnt
            THEN 'totals_differ' END AS problem,
       coalesce(copies, 0) AS vertex_cnt, coalesce(calltime_sum, 0) AS edge_seconds,
       coalesce(call_cnt, 0) AS edge_calls
FROM totals FULL JOIN stated USING (user_mobile) WHERE problem IS NOT NULL
"""


def overdue_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, save and rank exposure to the uploaded watchlist for numbers in the edge export."""
    lines = read_table(spark, data_dir, "edge_lines")
    files = read_table(spark, data_dir, "overdue_files")
    return overdue.exposure_report(lines, files, new_folder(spark, "exposure")).exposure


OVERDUE_EXPOSURE_REPORT_SQL = f"""
WITH {sql.SAVED_EDGES}, {sql.links("saved_edges")}, {sql.UPLOADED_OVERDUE}, {sql.EXPOSURE}
SELECT * FROM exposure
"""


def overdue_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unbiased and watchlist-biased random-walk weights from the edge export."""
    lines = read_table(spark, data_dir, "edge_lines")
    files = read_table(spark, data_dir, "overdue_files")
    return overdue.transition_weights(lines, files, new_folder(spark, "weights"))


OVERDUE_TRANSITION_WEIGHTS_SQL = f"""
WITH {sql.SAVED_EDGES}, {sql.links("saved_edges")}, {sql.UPLOADED_OVERDUE}, {sql.WEIGHTS}
SELECT src, dst, w1, w2 FROM weights
"""


def overdue_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borrowers on the uploaded watchlist who have a dump according to the vertex export."""
    lines = read_table(spark, data_dir, "vertex_lines")
    files = read_table(spark, data_dir, "overdue_files")
    return overdue.overdue_subscribers(
        lines, files, new_folder(spark, "overdue-subscribers")
    )


OVERDUE_SUBSCRIBERS_SQL = f"""
WITH {sql.SAVED_VERTICES}, {sql.UPLOADED_OVERDUE}
SELECT user_mobile, real_name, file_people FROM saved_vertices
WHERE file_people AND user_mobile IN (SELECT number FROM overdue)
"""


def cohort_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the subgraph induced by overdue borrowers and their most exposed contacts."""
    files = read_table(spark, data_dir, "overdue_files")
    output_dir = new_folder(spark, "cohort-graph")
    return cohort_graph.export_cohort_graph(
        *_read_exports(spark, data_dir), files, output_dir
    )


COHORT_GRAPH_EXPORT_SQL = f"""
WITH {sql.SAVED_EDGES}, {sql.SAVED_VERTICES}, {sql.links("saved_edges")}, {sql.UPLOADED_OVERDUE},
{sql.EXPOSURE}, members AS (
  SELECT user_mobile, over_num, name, user_mobile IN (SELECT number FROM overdue) AS listed
  FROM exposure LEFT JOIN (SELECT f[1] AS user_mobile, first(f[8] ORDER BY line_id) AS name
                           FROM vertex_fields WHERE len(f) = 15 GROUP BY 1) USING (user_mobile)
  QUALIFY listed OR over_num > 0
                    AND row_number() OVER (ORDER BY over_num DESC, user_mobile) <= 100000
)
SELECT src, dst, CAST(sum(calltime_sum) AS BIGINT) AS calltime_sum,
       CAST(sum(calltime_cnt) AS BIGINT) AS calltime_cnt,
       a.listed AS src_overdue, b.listed AS dst_overdue, a.over_num AS src_over_num,
       b.over_num AS dst_over_num, a.name AS src_name, b.name AS dst_name
FROM saved_edges JOIN members a ON a.user_mobile = src JOIN members b ON b.user_mobile = dst
GROUP BY ALL
"""


def _read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "edge_lines"), read_table(
        spark, data_dir, "vertex_lines"
    )
