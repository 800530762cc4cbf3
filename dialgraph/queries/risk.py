"""Subscriber credit-risk queries based on carrier dumps and the overdue watchlist."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.algorithms import contact_books
from dialgraph.learning import scorecard
from dialgraph.operators import owners, risk
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import new_folder


def channel_overdue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdue rate by carrier and province, with rollup subtotals."""
    profiles = read_table(spark, data_dir, "dump_profiles")
    return risk.channel_overdue_rates(
        profiles, inputs.load_overdue_watchlist(spark, data_dir)
    )


CHANNEL_OVERDUE_RATES_SQL = f"""
WITH {sql.first_profiles_sql("dump_profiles")}, {sql.OVERDUE}
SELECT CAST(2 - grouping(channel_src) - grouping(channel_attr) AS INTEGER) AS detail,
       channel_src, channel_attr, count(*) AS subscriber_cnt, count(number) AS overdue_cnt,
       overdue_cnt / subscriber_cnt AS overdue_rate
FROM first_profiles LEFT JOIN overdue ON number = user_mobile
GROUP BY ROLLUP (channel_src, channel_attr) HAVING subscriber_cnt > 0
"""


def exposure_at_dump_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump's point-in-time overdue contact count and its owner's watchlist status."""
    return risk.exposure_at_dump_time(
        read_table(spark, data_dir, "dump_profiles"),
        read_table(spark, data_dir, "call_records"),
        read_table(spark, data_dir, "overdue_numbers"),
    )


EXPOSURE_AT_DUMP_TIME_SQL = f"""
WITH listed AS (
  SELECT user_mobile AS number, min(listed_at) AS listed_at FROM overdue_numbers GROUP BY ALL
), dated AS (
  SELECT DISTINCT dump_id, user_mobile, {sql.parse_timestamp_sql("created_time")} AS taken_at
  FROM dump_profiles WHERE taken_at IS NOT NULL
), peers AS (
  SELECT DISTINCT dump_id, call_other_number AS peer, listed_at
  FROM call_records LEFT JOIN listed ON number = call_other_number WHERE call_other_number <> ''
)
SELECT d.dump_id, d.user_mobile, count(p.peer) AS peer_cnt,
       count(*) FILTER (p.listed_at <= taken_at) AS overdue_peer_cnt,
       CASE WHEN o.listed_at <= taken_at THEN 'listed_before'
            WHEN o.listed_at > taken_at THEN 'listed_later' ELSE 'not_listed' END AS owner_status
FROM dated d LEFT JOIN peers p ON p.dump_id = d.dump_id AND p.peer <> d.user_mobile
LEFT JOIN listed o ON o.number = d.user_mobile GROUP BY 1, 2, 5
"""


def subscriber_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of risk features per subscriber from calls, messages and the watchlist."""
    return risk.build_risk_features(
        read_table(spark, data_dir, "call_records"),
        read_table(spark, data_dir, "sms_records"),
        inputs.load_overdue_watchlist(spark, data_dir),
    )


SUBSCRIBER_RISK_FEATURES_SQL = f"""
WITH {sql.UNIQUE_CALLS}, {sql.OVERDUE}, contacts AS (
  SELECT * FROM (SELECT user_mobile, call_other_number FROM call_records
                 UNION SELECT user_mobile, msg_other_num FROM sms_records)
  WHERE {sql.IS_CONTACT}
), books AS (
  SELECT a.user_mobile, count(*) AS contacts, count(b.user_mobile) AS mutual,
         count(number) AS listed
  FROM contacts a LEFT JOIN overdue ON number = a.call_other_number
  LEFT JOIN contacts b ON b.user_mobile = a.call_other_number
                      AND b.call_other_number = a.user_mobile
  GROUP BY a.user_mobile
), habits AS (
  SELECT user_mobile, count(*) AS call_cnt,
         count(*) FILTER (call_type_name = '主叫') / count(*) AS outgoing_share,
         count(*) FILTER (hour({sql.parse_timestamp_sql("call_start_time")}) < 6) / count(*) AS night_share,
         sum(call_time) FILTER (call_time > 0 AND number IS NOT NULL AND {sql.IS_CONTACT}) AS talk
  FROM unique_calls LEFT JOIN overdue ON number = call_other_number GROUP BY user_mobile
)
SELECT user_mobile, call_cnt, outgoing_share, night_share, coalesce(contacts, 0) AS contact_cnt,
       coalesce(mutual, 0) AS mutual_cnt, coalesce(listed, 0) AS overdue_contact_cnt,
       CAST(coalesce(talk, 0) AS BIGINT) AS overdue_seconds,
       user_mobile IN (SELECT number FROM overdue) AS is_overdue
FROM habits LEFT JOIN books USING (user_mobile)
"""


def scorecard_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each indicator and report weight of evidence, information value and drift (PSI)."""
    return scorecard.applicant_drift(*_load_bins_and_applicants(spark, data_dir))


# ``bins``: the fitted scorecard. ``placed``: the bin assigned to each applicant per indicator.
_SCORECARD = f"""
people AS MATERIALIZED (
  SELECT user_mobile, is_applicant, is_overdue, unnest({list(scorecard.INDICATORS)}) AS indicator,
         unnest(CAST([{", ".join(scorecard.INDICATORS)}] AS DOUBLE[])) AS value
  FROM (SELECT *, false AS is_applicant FROM ({SUBSCRIBER_RISK_FEATURES_SQL})
        UNION ALL
        (WITH call_records AS (FROM applicant_calls), sms_records AS (FROM applicant_sms)
         SELECT *, true FROM ({SUBSCRIBER_RISK_FEATURES_SQL})))
), counted AS (
  SELECT indicator, bin, min(value) AS lower_bound, count(*) AS subscriber_cnt,
         count(*) FILTER (is_overdue) AS overdue_cnt
  FROM (SELECT *, CAST(10 * (rank() OVER (PARTITION BY indicator ORDER BY value) - 1)
                       // count(*) OVER (PARTITION BY indicator) AS INTEGER) AS bin
        FROM people WHERE NOT is_applicant)
  GROUP BY ALL
), bins AS (
  SELECT *, (overdue_cnt + 0.5e0) / sum(overdue_cnt + 0.5e0) OVER own AS bad,
         (subscriber_cnt - overdue_cnt + 0.5e0)
           / sum(subscriber_cnt - overdue_cnt + 0.5e0) OVER own AS good
  FROM counted WINDOW own AS (PARTITION BY indicator)
), placed AS (
  SELECT user_mobile, indicator, coalesce(max(bin) FILTER (lower_bound <= value), 0) AS bin
  FROM people JOIN bins USING (indicator) WHERE is_applicant GROUP BY ALL
)"""

SCORECARD_BINS_SQL = f"""
WITH {_SCORECARD}, shares AS (
  SELECT *, (subscriber_cnt + 0.5e0) / sum(subscriber_cnt + 0.5e0) OVER own AS known,
         (applicant_cnt + 0.5e0) / sum(applicant_cnt + 0.5e0) OVER own AS applying
  FROM (SELECT bins.*, count(user_mobile) AS applicant_cnt
        FROM bins LEFT JOIN placed USING (indicator, bin) GROUP BY ALL)
  WINDOW own AS (PARTITION BY indicator)
)
SELECT indicator, bin, lower_bound, subscriber_cnt, overdue_cnt, applicant_cnt,
       ln(good / bad) AS woe, sum((good - bad) * ln(good / bad)) OVER own AS information_value,
       sum((applying - known) * ln(applying / known)) OVER own AS drift
FROM shares WINDOW own AS (PARTITION BY indicator)
"""


def applicant_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each applicant on the subscriber scorecard and report the lowest-scoring indicator."""
    return scorecard.applicant_points(*_load_bins_and_applicants(spark, data_dir))


APPLICANT_POINTS_SQL = f"""
WITH {_SCORECARD}
SELECT user_mobile, sum(ln(good / bad)) AS points,
       first(indicator ORDER BY good / bad, indicator) AS weakest_indicator
FROM placed JOIN bins USING (indicator, bin) GROUP BY user_mobile
"""


def top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's five most frequent personal contacts, with an overdue flag."""
    merged_calls = inputs.merged_calls(spark, data_dir)
    return owners.get_top_contacts(
        merged_calls, inputs.load_overdue_watchlist(spark, data_dir)
    )


TOP_CONTACTS_SQL = f"""
WITH {sql.MERGED_CALLS}, {sql.OVERDUE}, contacts AS (
  SELECT user_mobile, call_other_number AS peer, count(*) AS call_cnt,
         CAST(sum(call_time) AS BIGINT) AS calltime_sum
  FROM merged WHERE {sql.IS_PERSON_CALL} GROUP BY ALL
)
SELECT user_mobile,
       CAST(row_number() OVER (PARTITION BY user_mobile
                               ORDER BY call_cnt DESC, calltime_sum DESC, peer) AS INTEGER)
         AS contact_rank,
       peer, call_cnt, calltime_sum, peer IN (SELECT number FROM overdue) AS peer_overdue
FROM contacts QUALIFY contact_rank <= 5
"""


def shared_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identity codes shared by multiple phone numbers and count the overdue numbers."""
    profiles = read_table(spark, data_dir, "dump_profiles")
    return risk.find_shared_identities(
        profiles, inputs.load_overdue_watchlist(spark, data_dir)
    )


SHARED_IDENTITIES_SQL = f"""
WITH {sql.OVERDUE}, holders AS (
  SELECT DISTINCT upper(trim(identity_code, ' ')) AS identity_code, user_mobile FROM dump_profiles
)
SELECT identity_code, list(user_mobile ORDER BY user_mobile) AS numbers, count(*) AS number_cnt,
       count(number) AS overdue_cnt
FROM holders LEFT JOIN overdue ON number = user_mobile
WHERE identity_code SIMILAR TO '[0-9]{{17}}[0-9X]' GROUP BY identity_code HAVING number_cnt >= 2
"""


def identity_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (identity code, phone number) pair, which keeps row size bounded."""
    profiles = read_table(spark, data_dir, "dump_profiles")
    return risk.get_identity_holders(
        profiles, inputs.load_overdue_watchlist(spark, data_dir)
    )


IDENTITY_HOLDERS_SQL = f"""
WITH {sql.OVERDUE}
SELECT *, user_mobile IN (SELECT number FROM overdue) AS is_overdue
FROM (SELECT DISTINCT upper(trim(identity_code, ' ')) AS identity_code, user_mobile
      FROM dump_profiles)
WHERE identity_code SIMILAR TO '[0-9]{{17}}[0-9X]'
"""


def similar_contact_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriber pairs whose contact sets have a high Jaccard similarity."""
    return contact_books.find_similar_contact_books(
        read_table(spark, data_dir, "call_records")
    )


SIMILAR_CONTACT_BOOKS_SQL = f"""
WITH books AS (
  SELECT *, count(*) OVER (PARTITION BY user_mobile) AS size
  FROM (SELECT DISTINCT user_mobile, call_other_number FROM call_records WHERE {sql.IS_CONTACT})
)
SELECT a.user_mobile AS mobile_a, b.user_mobile AS mobile_b, count(*) AS shared_cnt,
       shared_cnt / (a.size + b.size - shared_cnt) AS jaccard
FROM books a JOIN books b USING (call_other_number) WHERE a.user_mobile < b.user_mobile
GROUP BY a.user_mobile, b.user_mobile, a.size, b.size HAVING shared_cnt >= 4 AND jaccard >= 0.4
"""


def _load_bins_and_applicants(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    subscribers = subscriber_risk_features(spark, data_dir)
    bins = scorecard.fit_bins(subscribers, new_folder(spark, "scorecard"))
    return bins, inputs.load_applicant_features(spark, data_dir)
