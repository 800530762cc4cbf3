"""Data-quality queries, most of them on ``call_records``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dialgraph.operators import call_audits, edges
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.tables import TABLES, read_table, register_views, table_counts
from dialgraph.sources.workspace import materialize, new_folder, save_counted


def self_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls whose peer number is the subscriber's own number."""
    return call_audits.find_self_calls(inputs.merged_calls(spark, data_dir))


SELF_CALLS_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT DISTINCT user_mobile, call_start_time, call_address, call_time, call_type_name
FROM merged WHERE call_other_number = user_mobile
"""


def odd_number_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls whose peer number has an invalid prefix or length for a mobile number."""
    return call_audits.find_invalid_number_calls(inputs.merged_calls(spark, data_dir))


ODD_NUMBER_CALLS_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT dump_id, call_pos, user_mobile, call_other_number, call_time, call_type_name,
       {sql.IS_ODD_PREFIX} AS odd_prefix, {sql.IS_ODD_LENGTH} AS odd_length
FROM merged WHERE odd_prefix OR odd_length
"""


def odd_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts per invalid call type, along with the number of distinct invalid types."""
    invalid_types = call_audits.count_invalid_call_types(
        inputs.merged_calls(spark, data_dir)
    )
    invalid_types, type_count = save_counted(
        invalid_types, new_folder(spark, "odd-types")
    )
    return invalid_types.withColumn("n_types", lit(type_count).cast("bigint"))


ODD_CALL_TYPES_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT call_type_name, count(*) AS call_cnt, count(DISTINCT user_mobile) AS owner_cnt,
       count(*) OVER () AS n_types
FROM merged WHERE {sql.IS_ODD_TYPE} GROUP BY call_type_name
"""


def anomaly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of calls that violate each data-quality rule."""
    return call_audits.compute_anomaly_rates(inputs.merged_calls(spark, data_dir))


ANOMALY_SHARES_SQL = f"""
WITH {sql.MERGED_CALLS}, counts AS (
  SELECT count(*) AS total, count(*) FILTER (call_other_number = user_mobile) AS self_call,
         count(*) FILTER ({sql.IS_ODD_PREFIX}) AS odd_prefix,
         count(*) FILTER ({sql.IS_ODD_LENGTH}) AS odd_length,
         count(*) FILTER ({sql.IS_ODD_TYPE}) AS odd_type
  FROM merged
)
SELECT rule_name, cnt, cnt / nullif(total, 0) AS call_share
FROM counts UNPIVOT (cnt FOR rule_name IN (self_call, odd_prefix, odd_length, odd_type))
"""


def mobile_number_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer number's prefix and length for each call with a mobile peer."""
    return call_audits.extract_number_formats(
        inputs.merged_calls(spark, data_dir), mobile_only=True
    )


MOBILE_NUMBER_SHAPES_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT left(call_other_number, 3) AS otherphone_3, 11 AS len
FROM merged WHERE NOT {sql.IS_ODD_PREFIX} AND NOT {sql.IS_ODD_LENGTH}
"""


def prefix_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per three-character prefix for mobile-length peer numbers.

    Registers the views ``merged_calls``, ``peer_shapes`` and ``mobile_shapes`` for ad hoc SQL.
    """
    merged_calls = inputs.merged_calls(spark, data_dir)
    register_views(
        merged_calls=merged_calls,
        peer_shapes=call_audits.extract_number_formats(merged_calls),
        mobile_shapes=call_audits.extract_number_formats(
            merged_calls, mobile_only=True
        ),
    )
    return call_audits.prefix_histogram(merged_calls)


PREFIX_HISTOGRAM_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT left(call_other_number, 3) AS otherphone_3, 11 AS len, count(*) AS cnt
FROM merged WHERE length(call_other_number) = 11 GROUP BY 1 ORDER BY 1
"""


def pair_call_trace(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] | None = None
) -> DataFrame:
    """Return both sides' call records for a subscriber pair (default: the most active pair)."""
    return call_audits.trace_pair_calls(inputs.merged_calls(spark, data_dir), pair)


PAIR_CALL_TRACE_SQL = f"""
WITH {sql.MERGED_CALLS}, paired AS (
  SELECT *, least(user_mobile, call_other_number) AS low,
         greatest(user_mobile, call_other_number) AS high
  FROM merged WHERE user_mobile <> call_other_number
), busiest AS (
  SELECT low, high FROM paired GROUP BY low, high HAVING count(DISTINCT user_mobile) = 2
  ORDER BY count(*) DESC, low, high LIMIT 1
)
SELECT DISTINCT user_mobile AS file_phone,
       CASE WHEN call_type_name = '被叫' THEN call_other_number ELSE user_mobile END AS phone1,
       CASE WHEN call_type_name = '被叫' THEN user_mobile ELSE call_other_number END AS phone2,
       call_start_time AS dt, call_address AS area, call_time AS times, call_type_name AS type
FROM paired JOIN busiest USING (low, high) ORDER BY dt, file_phone
"""


def double_reported_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges reported by both endpoints; save all reports as the view ``edge_reports``."""
    reports = materialize(
        edges.build_edge_reports(inputs.merged_calls(spark, data_dir)), "edge-reports"
    )
    register_views(edge_reports=reports)
    return edges.find_double_reported_edges(reports)


DOUBLE_REPORTED_EDGES_SQL = f"""
WITH {sql.MERGED_CALLS}, {sql.edges_sql()}
SELECT src, dst, a.calltime_sum AS src_sum, a.calltime_cnt AS src_cnt,
       b.calltime_sum AS dst_sum, b.calltime_cnt AS dst_cnt
FROM reports a JOIN reports b USING (src, dst) WHERE a.reporter = src AND b.reporter = dst
"""


def conflicting_call_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with conflicting duplicates, where the merge result depends on which is kept."""
    return call_audits.find_conflicting_duplicates(
        read_table(spark, data_dir, "call_records")
    )


CONFLICTING_CALL_COPIES_SQL = """
SELECT user_mobile, call_other_number, call_start_time, count(*) AS copy_cnt,
       count(DISTINCT dump_id) AS dump_cnt,
       min(call_time) AS min_call_time, max(call_time) AS max_call_time,
       count(DISTINCT [call_address]) AS address_cnt, count(DISTINCT [call_type_name]) AS type_cnt
FROM (SELECT DISTINCT * FROM call_records) GROUP BY 1, 2, 3
HAVING min_call_time < max_call_time OR address_cnt > 1 OR type_cnt > 1
"""


def mirror_call_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each call between two subscribers to the callee's matching record."""
    return call_audits.match_caller_callee_records(
        read_table(spark, data_dir, "call_records")
    )


MIRROR_CALL_MATCH_SQL = f"""
WITH {sql.UNIQUE_CALLS}, timed AS (
  SELECT *, CAST(epoch({sql.parse_timestamp_sql("call_start_time")}) AS BIGINT) AS moment
  FROM unique_calls WHERE moment IS NOT NULL
)
SELECT a.user_mobile AS src, a.call_other_number AS dst, a.call_start_time, a.call_time,
       b.moment - a.moment AS clock_gap, b.call_time AS mirror_call_time
FROM timed a LEFT JOIN (SELECT * FROM timed WHERE call_type_name = '被叫') b
  ON b.user_mobile = a.call_other_number AND b.call_other_number = a.user_mobile
 AND b.moment BETWEEN a.moment - 5 AND a.moment + 5
WHERE a.call_type_name = '主叫' AND a.call_other_number <> a.user_mobile
  AND a.call_other_number IN (SELECT user_mobile FROM call_records)
QUALIFY row_number() OVER (PARTITION BY src, dst, a.call_start_time
                           ORDER BY abs(clock_gap), clock_gap) = 1
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table, for reconciliation against the data provider's counts."""
    return table_counts(**{name: read_table(spark, data_dir, name) for name in TABLES})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_cnt FROM {name}" for name in TABLES
)
