"""Queries on dumps already loaded into tables: deduplication, edges and per-owner statistics."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.functions.phone import STRICT_MOBILE
from dialgraph.operators import calls, edges, owners, profiles
from dialgraph.plans import upserts
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import materialize


def merge_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's calls, deduplicated across dumps."""
    return inputs.merged_calls(spark, data_dir)


MERGE_CALLS_SQL = f"WITH {sql.MERGED_CALLS} SELECT * FROM merged"


def merge_profiles_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest profile submitted by each subscriber."""
    return profiles.get_earliest_profiles(read_table(spark, data_dir, "dump_profiles"))


MERGE_PROFILES_FIRST_SQL = f"""
WITH {sql.first_profiles_sql("dump_profiles")} SELECT * FROM first_profiles
"""


def merge_profiles_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's most complete profile with their earliest dump's timestamp."""
    return profiles.get_most_complete_profiles(
        read_table(spark, data_dir, "dump_profiles")
    )


MERGE_PROFILES_COMPLETE_SQL = f"""
WITH {sql.best_profiles_sql("dump_profiles")} SELECT * EXCLUDE (dump_id) FROM best_profiles
"""


def upsert_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's dumps into the table of deduplicated calls and return it."""
    records = read_table(spark, data_dir, "call_records")
    return upserts.upsert_calls(records, inputs.create_store(spark, "calls"))


UPSERT_CALLS_SQL = f"""
SELECT user_mobile, call_other_number, call_start_time, call_address, call_time, call_type_name,
       created_time, dump_id,
       min(coalesce(left(created_time, 7), '0000-00'))
         OVER (PARTITION BY user_mobile, call_other_number, call_start_time) AS first_batch
FROM call_records QUALIFY {sql.is_latest_sql()}
"""


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's dumps into the table of most complete profiles and return it."""
    dumps = read_table(spark, data_dir, "dump_profiles")
    return upserts.upsert_profiles(dumps, inputs.create_store(spark, "profiles"))


UPSERT_PROFILES_SQL = f"""
WITH {sql.best_profiles_sql("dump_profiles")}
SELECT * EXCLUDE (file_people) FROM best_profiles
JOIN (SELECT user_mobile, count(DISTINCT dump_id) AS dump_cnt FROM dump_profiles GROUP BY ALL)
USING (user_mobile)
"""


def person_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected calls between two mobile numbers, directed from caller to callee."""
    return calls.orient_calls(
        calls.filter_person_calls(inputs.merged_calls(spark, data_dir))
    )


PERSON_CALLS_SQL = f"""
WITH {sql.MERGED_CALLS}, {sql.edges_sql()}
SELECT dump_id, call_pos, src, dst, reporter, call_start_time, call_time FROM oriented
"""


def edge_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total seconds and call count per edge and reporter, before reconciliation."""
    return edges.build_edge_reports(inputs.merged_calls(spark, data_dir))


EDGE_REPORTS_SQL = f"""
WITH {sql.MERGED_CALLS}, {sql.edges_sql()}
SELECT src, dst, reporter, calltime_sum, calltime_cnt FROM reports
"""


def reconciled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call count and duration per edge, keeping one report if both endpoints report it."""
    return edges.build_edges(inputs.merged_calls(spark, data_dir))


RECONCILED_EDGES_SQL = f"""
WITH {sql.MERGED_CALLS}, {sql.edges_sql()} SELECT * EXCLUDE (reporter) FROM edges
"""


def strict_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call graph without masked numbers, deduplicating even within a single dump."""
    deduplicated_calls = calls.unique_calls(read_table(spark, data_dir, "call_records"))
    return edges.reconcile_reports(
        edges.build_paired_reports(deduplicated_calls, STRICT_MOBILE)
    )


STRICT_EDGES_SQL = f"""
WITH {sql.UNIQUE_CALLS}, unmasked AS (SELECT * FROM unique_calls WHERE {sql.IS_CONTACT}),
     {sql.edges_sql("unmasked")}
SELECT * FROM edges
"""


def plain_number_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call graph, normalizing padded, prefixed or full-width numbers to include them."""
    records = calls.with_normalised_numbers(read_table(spark, data_dir, "call_records"))
    return edges.build_edges(calls.merge_calls(records))


PLAIN_NUMBER_EDGES_SQL = f"""
WITH plain AS (
  SELECT * REPLACE ({sql.normalize_number_sql("user_mobile")} AS user_mobile,
                    {sql.normalize_number_sql("call_other_number")} AS call_other_number)
  FROM call_records
), {sql.merged_calls_sql("plain", "plain")}, {sql.edges_sql()}
SELECT * EXCLUDE (reporter) FROM edges
"""


def owner_call_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialize each subscriber's call count and total and mean duration."""
    return materialize(
        owners.call_stats(inputs.merged_calls(spark, data_dir)), "owner-stats"
    )


OWNER_CALL_STATS_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT user_mobile, count(*) AS call_count, CAST(sum(call_time) AS BIGINT) AS calltime_sum,
       avg(call_time) AS calltime_mean
FROM merged GROUP BY user_mobile
"""


def address_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per subscriber and location to show each subscriber's usual locations."""
    return owners.address_histogram(inputs.merged_calls(spark, data_dir))


ADDRESS_HISTOGRAM_SQL = f"""
WITH {sql.MERGED_CALLS}
SELECT user_mobile, coalesce(call_address, '未知') AS call_address, count(*) AS call_cnt
FROM merged GROUP BY 1, 2
"""


def number_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subscriber's calls by non-mobile number class, such as service or landline."""
    return owners.count_calls_by_number_class(inputs.merged_calls(spark, data_dir))


NUMBER_CLASS_COUNTS_SQL = f"""
WITH {sql.MERGED_CALLS}, classed AS (
  SELECT user_mobile, coalesce(call_other_number, '') AS peer,
         CASE WHEN peer IN ('', '未知') THEN 'unknown'
              WHEN contains(peer, '*') THEN 'masked'
              WHEN peer SIMILAR TO '1[0-9]{{10}}' THEN 'mobile'
              WHEN peer SIMILAR TO '125[0-9]{{9,}}' THEN 'prefixed'
              WHEN peer SIMILAR TO '400[0-9]{{7}}' THEN 'toll'
              WHEN peer SIMILAR TO '0[0-9]{{9,11}}' THEN 'landline'
              WHEN peer SIMILAR TO '95[0-9]{{3,8}}|10[0-9]{{3}}' THEN 'service'
              WHEN peer SIMILAR TO '[0-9]{{3,6}}' THEN 'short'
              ELSE 'other' END AS number_class
  FROM merged
)
SELECT user_mobile, number_class, count(*) AS cnt FROM classed
WHERE number_class <> 'mobile' GROUP BY ALL
"""


def mobile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages exchanged with mobile-length numbers."""
    return owners.filter_mobile_messages(read_table(spark, data_dir, "sms_records"))


MOBILE_MESSAGES_SQL = "SELECT * FROM sms_records WHERE length(msg_other_num) = 11"


def sms_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct peers per subscriber, for mobile-length peer numbers only."""
    return owners.summarise_sms(read_table(spark, data_dir, "sms_records"))


SMS_SUMMARY_SQL = """
SELECT user_mobile, count(*) AS sms_cnt, count(DISTINCT msg_other_num) AS peer_cnt
FROM sms_records WHERE length(msg_other_num) = 11 GROUP BY user_mobile
"""
