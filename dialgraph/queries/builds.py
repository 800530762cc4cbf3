"""Queries that build and publish the call graph from ``dump_lines``.

The monthly queries process all files, or a single file if ``file_name`` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.plans import edge_refresh, graph_build, monthly, risk_ranking
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import new_folder


def graph_build_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the directed call graph of all dumps to CSV and read its edges back."""
    lines = inputs.dump_lines(spark, data_dir)
    return graph_build.build_graph(lines, new_folder(spark, "graph"), ["edges"])[
        "edges"
    ]


GRAPH_BUILD_EDGES_SQL = f"WITH {sql.DUMP_EDGES} SELECT * EXCLUDE (reporter) FROM edges"


def graph_build_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each number's call totals and most complete profile to CSV and read them back."""
    lines = inputs.dump_lines(spark, data_dir)
    return graph_build.build_graph(lines, new_folder(spark, "graph"), ["vertices"])[
        "vertices"
    ]


GRAPH_BUILD_VERTICES_SQL = f"""
WITH {sql.DUMP_EDGES}, {sql.totals("edges")}, {sql.best_profiles_sql("dumps")}
SELECT * EXCLUDE (dump_id) FROM totals LEFT JOIN best_profiles USING (user_mobile)
"""


def monthly_edge_export(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Export a separate call graph for each monthly file."""
    lines = inputs.dump_lines(spark, data_dir, file_name)
    return monthly.export_edges(lines, new_folder(spark, "monthly-edges"))


MONTHLY_EDGE_EXPORT_SQL = f"""
WITH {sql.MONTHLY_CALLS}, {sql.edges_sql(scope="file_name,")}
SELECT * EXCLUDE (reporter) FROM edges
"""


def monthly_vertex_export(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Export each monthly file's vertices with the subscriber's earliest profile in that file."""
    lines = inputs.dump_lines(spark, data_dir, file_name)
    return monthly.export_vertices(lines, new_folder(spark, "monthly-vertices"))


MONTHLY_VERTEX_EXPORT_SQL = f"""
WITH {sql.MONTHLY_CALLS}, {sql.edges_sql(scope="file_name,")}, {sql.totals("edges", "file_name,")},
     {sql.first_profiles_sql("dumps", "file_name,")}
SELECT * FROM totals LEFT JOIN first_profiles USING (file_name, user_mobile)
"""


def monthly_subscriber_export(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Export each dump's profile with its owner's call and location statistics per monthly file."""
    lines = inputs.dump_lines(spark, data_dir, file_name)
    return monthly.export_subscribers(lines, new_folder(spark, "monthly-subscribers"))


MONTHLY_SUBSCRIBER_EXPORT_SQL = f"""
WITH {sql.MONTHLY_CALLS}, stats AS (
  SELECT file_name, user_mobile, count(*) AS call_count,
         CAST(sum(call_time) AS BIGINT) AS calltime_sum, avg(call_time) AS calltime_mean,
         CAST(histogram(coalesce(call_address, '未知')) AS MAP(VARCHAR, BIGINT)) AS address_dict
  FROM merged GROUP BY ALL
)
SELECT file_name, user_mobile, {sql.PROFILE_COLUMNS},
       call_count, calltime_sum, calltime_mean, address_dict
FROM dumps JOIN stats USING (file_name, user_mobile)
"""


def monthly_call_audit(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Count the anomalous calls and the calls usable for the graph in each monthly file."""
    return monthly.audit_calls(inputs.dump_lines(spark, data_dir, file_name))


MONTHLY_CALL_AUDIT_SQL = f"""
WITH {sql.MONTHLY_CALLS}
SELECT file_name, count(*) AS call_cnt,
       count(*) FILTER (call_other_number = user_mobile) AS self_cnt,
       count(*) FILTER ({sql.IS_ODD_PREFIX}) AS odd_prefix_cnt,
       count(*) FILTER ({sql.IS_ODD_LENGTH}) AS odd_length_cnt,
       count(*) FILTER ({sql.IS_PERSON_CALL}) AS person_cnt,
       count(*) FILTER ({sql.IS_ODD_TYPE}) AS odd_type_cnt,
       count(DISTINCT [call_type_name]) FILTER ({sql.IS_ODD_TYPE}) AS n_types
FROM merged GROUP BY file_name
"""


def dumps_to_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph, then return the 200 numbers most exposed to ``overdue_files``."""
    watchlist_files = read_table(spark, data_dir, "overdue_files")
    store = inputs.create_store(spark, "risk-ranking")
    return risk_ranking.rank_from_dumps(
        inputs.dump_lines(spark, data_dir), watchlist_files, store
    )


DUMPS_TO_RISK_RANKING_SQL = f"""
WITH {sql.DUMP_EDGES}, {sql.links("edges")}, {sql.UPLOADED_OVERDUE}, {sql.EXPOSURE}
SELECT row_number() OVER (ORDER BY over_num DESC, user_mobile) AS exposure_rank, *
FROM exposure QUALIFY exposure_rank <= 200
"""


def incremental_edge_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the monthly files to the stored graph in order and return the edge changes per file."""
    store = inputs.create_store(spark, "edge-refresh")
    return edge_refresh.refresh_from_lines(inputs.dump_lines(spark, data_dir), store)


INCREMENTAL_EDGE_REFRESH_SQL = f"""
WITH {sql.DUMPS}, files AS (
  SELECT file_name, lead(file_name) OVER (ORDER BY file_name) AS next_file
  FROM (SELECT DISTINCT file_name FROM dump_lines)
), calls_so_far AS (
  SELECT f.file_name, c.* EXCLUDE (file_name)
  FROM files f JOIN raw_calls c ON c.file_name <= f.file_name
), dumps_so_far AS (
  SELECT f.file_name, d.user_mobile, d.dump_id
  FROM files f JOIN dumps d ON d.file_name <= f.file_name
), {sql.merged_calls_sql("calls_so_far", "dumps_so_far", "file_name,")}, {sql.edges_sql(scope="file_name,")},
earlier AS (
  SELECT next_file AS file_name, src, dst, calltime_sum AS old_sum, calltime_cnt AS old_cnt
  FROM edges JOIN files USING (file_name) WHERE next_file IS NOT NULL
)
SELECT file_name, src, dst,
       CASE WHEN old_cnt IS NULL THEN 'insert' WHEN calltime_cnt IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       calltime_sum, calltime_cnt
FROM edges FULL JOIN earlier USING (file_name, src, dst)
WHERE old_sum IS DISTINCT FROM calltime_sum OR old_cnt IS DISTINCT FROM calltime_cnt
"""


def overdue_edge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both endpoints' reports for each stored edge that involves an overdue borrower."""
    store = inputs.create_store(spark, "edge-reports")
    edge_refresh.apply_lines(inputs.dump_lines(spark, data_dir), store, "all files")
    return edge_refresh.read_stored_reports(
        store, inputs.load_overdue_watchlist(spark, data_dir)
    )


OVERDUE_EDGE_REPORTS_SQL = f"""
WITH {sql.DUMP_EDGES}, {sql.OVERDUE}
SELECT src, dst,
       coalesce(max(calltime_sum) FILTER (reporter = src), 0) AS src_sum,
       coalesce(max(calltime_cnt) FILTER (reporter = src), 0) AS src_cnt,
       coalesce(max(calltime_sum) FILTER (reporter = dst), 0) AS dst_sum,
       coalesce(max(calltime_cnt) FILTER (reporter = dst), 0) AS dst_cnt
FROM reports
WHERE src IN (SELECT number FROM overdue) OR dst IN (SELECT number FROM overdue) GROUP BY ALL
"""
