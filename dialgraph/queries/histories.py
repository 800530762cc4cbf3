"""Queries that track calls, dumps, locations and loan defaults over time."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.algorithms import cascades
from dialgraph.operators import histories
from dialgraph.plans.account_history import build_history
from dialgraph.plans.archive import archive_calls
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import materialize, new_folder, scratch_space


def dated_call_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated calls from the raw dumps by month, with parsed timestamps."""
    return archive_calls(
        inputs.dump_lines(spark, data_dir), new_folder(spark, "archive")
    )


DATED_CALL_ARCHIVE_SQL = f"""
WITH {sql.DUMPS}, dated AS MATERIALIZED (
  SELECT *, {sql.parse_call_start_sql("call_start_time", "created_time")} AS started_at FROM raw_calls
)
SELECT strftime(started_at, '%Y-%m') AS call_month, user_mobile, call_other_number, started_at,
       call_address, call_time, call_type_name, count(*) OVER copies AS copy_cnt
FROM dated WHERE started_at IS NOT NULL
WINDOW copies AS (PARTITION BY user_mobile, call_other_number, started_at)
QUALIFY row_number() OVER (
  copies ORDER BY created_time DESC NULLS LAST, dump_id DESC, call_pos DESC) = 1
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each subscriber's plan, status and other account fields."""
    return build_history(
        inputs.dump_lines(spark, data_dir), new_folder(spark, "accounts")
    )


ACCOUNT_HISTORY_SQL = f"""
WITH {sql.DUMPS}, shown AS (
  SELECT line_id, user_mobile, {sql.parse_timestamp_sql("created_time")} AS taken_at,
         unnest(json_keys(doc, '$.task_data.account_info')) AS field_name,
         unnest(json_extract_string(doc, '$.task_data.account_info.*')) AS field_value
  FROM dumps
), observed AS (
  SELECT * FROM shown WHERE taken_at IS NOT NULL
  QUALIFY line_id = max(line_id) OVER (PARTITION BY user_mobile, field_name, taken_at)
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY user_mobile, field_name ORDER BY taken_at)
            - row_number() OVER (PARTITION BY user_mobile, field_name, field_value
                                 ORDER BY taken_at) AS run
  FROM observed
)
SELECT user_mobile, field_name, field_value, min(taken_at) AS valid_from,
       lead(min(taken_at)) OVER (PARTITION BY user_mobile, field_name ORDER BY min(taken_at))
         AS valid_to,
       max(taken_at) AS last_seen, count(*) AS observation_cnt
FROM runs GROUP BY user_mobile, field_name, field_value, run
"""


def dump_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump's retained, removed and added calls versus the subscriber's previous dump."""
    profiles = read_table(spark, data_dir, "dump_profiles")
    return histories.compare_overlapping_dumps(
        profiles, read_table(spark, data_dir, "call_records")
    )


DUMP_OVERLAP_AUDIT_SQL = f"""
WITH taken AS (
  SELECT DISTINCT user_mobile, dump_id, created_time, {sql.parse_timestamp_sql("created_time")} AS taken_at
  FROM dump_profiles WHERE taken_at IS NOT NULL
), pairs AS (
  SELECT user_mobile, dump_id, lag(dump_id) OVER w AS earlier_dump_id,
         date_trunc('month', taken_at) - INTERVAL 5 MONTH AS since, lag(taken_at) OVER w AS until
  FROM taken WINDOW w AS (PARTITION BY user_mobile ORDER BY taken_at, dump_id)
  QUALIFY earlier_dump_id IS NOT NULL
), dated AS (
  SELECT dump_id, call_other_number,
         {sql.parse_call_start_sql("call_start_time", "taken.created_time")} AS started_at
  FROM call_records JOIN taken USING (dump_id)
), compared AS (
  SELECT p.dump_id, bool_or(side <> p.dump_id) AS was, bool_or(side = p.dump_id) AS stays
  FROM (SELECT *, unnest([dump_id, earlier_dump_id]) AS side FROM pairs) p
  JOIN dated d ON d.dump_id = side AND started_at >= since AND started_at < until
  GROUP BY p.dump_id, call_other_number, started_at
)
SELECT user_mobile, dump_id, earlier_dump_id, count(*) FILTER (was AND stays) AS kept_cnt,
       count(*) FILTER (NOT stays) AS vanished_cnt, count(*) FILTER (NOT was) AS added_cnt
FROM pairs LEFT JOIN compared USING (dump_id) GROUP BY ALL
"""


def place_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscriber location transitions into a monthly origin-destination table."""
    with scratch_space(spark, "places") as scratch:
        locations = scratch.save(
            histories.extract_call_locations(
                read_table(spark, data_dir, "call_records")
            )
        )
        return materialize(
            histories.count_location_transitions(locations), "place-flows"
        )


PLACE_FLOWS_SQL = f"""
WITH {sql.UNIQUE_CALLS}, seen AS (
  SELECT user_mobile, trim(call_address, ' ') AS place,
         {sql.parse_timestamp_sql("call_start_time")} AS seen_at
  FROM unique_calls WHERE place NOT IN ('', '未知') AND seen_at IS NOT NULL
), steps AS (
  SELECT *, lag(place) OVER w AS from_place, epoch(seen_at) - epoch(lag(seen_at) OVER w) AS gap
  FROM seen WINDOW w AS (PARTITION BY user_mobile ORDER BY seen_at, place)
)
SELECT strftime(seen_at, '%Y-%m') AS move_month, from_place, place AS to_place,
       count(*) AS move_cnt, count(DISTINCT user_mobile) AS subscriber_cnt,
       avg(gap) AS mean_gap_seconds
FROM steps WHERE from_place <> place GROUP BY ALL
"""


def overdue_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overdue borrower's parent, root, depth and descendant count in their cascade."""
    links = inputs.load_contact_links(spark, data_dir)
    return cascades.compute_overdue_cascades(
        links, inputs.load_overdue_watchlist(spark, data_dir)
    )


OVERDUE_CASCADES_SQL = f"""
WITH RECURSIVE {sql.LINKS}, {sql.OVERDUE}, parents AS MATERIALIZED (
  SELECT src AS child, first(dst ORDER BY calls DESC, dst) AS parent
  FROM links JOIN overdue a ON a.number = src JOIN overdue b ON b.number = dst
  WHERE b.listed_at < a.listed_at GROUP BY src
), chains(user_mobile, ancestor, steps) AS (
  SELECT number, number, 0 FROM overdue WHERE listed_at IS NOT NULL
  UNION ALL
  SELECT user_mobile, parent, steps + 1 FROM chains JOIN parents ON child = ancestor
)
SELECT user_mobile, parent, root, generation, descendant_cnt
FROM (SELECT user_mobile, arg_max(ancestor, steps) AS root, max(steps) AS generation
      FROM chains GROUP BY ALL)
JOIN (SELECT ancestor, count(*) - 1 AS descendant_cnt FROM chains GROUP BY ALL)
  ON ancestor = user_mobile
LEFT JOIN parents ON child = user_mobile
"""
