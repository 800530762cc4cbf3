"""Queries on the exposure of numbers in ``call_edges`` to the borrowers in ``overdue_numbers``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dialgraph.algorithms import components, paths
from dialgraph.operators import exposure, risk, watchlist
from dialgraph.plans import exposure_update
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.link_index import index_links
from dialgraph.sources.tables import read_table


def watchlist_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist number matches a vertex exactly, once normalized, or never."""
    edges = read_table(spark, data_dir, "call_edges")
    return watchlist.audit_matches(
        inputs.load_overdue_watchlist(spark, data_dir), edges
    )


WATCHLIST_MATCH_AUDIT_SQL = f"""
WITH {sql.OVERDUE}, numbers AS (SELECT src FROM call_edges UNION SELECT dst FROM call_edges)
SELECT *, CASE WHEN user_mobile IN (SELECT * FROM numbers) THEN 'matched'
               WHEN plain_number IN (SELECT * FROM numbers) THEN 'misspelt'
               ELSE 'absent' END AS status
FROM (SELECT number AS user_mobile, {sql.normalize_number_sql("number")} AS plain_number FROM overdue)
"""


def overdue_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the graph by phone number and look up each overdue borrower's neighbours."""
    edges = read_table(spark, data_dir, "call_edges")
    store = inputs.create_store(spark, "links")
    return index_links(edges, store).links_of(
        inputs.load_overdue_watchlist(spark, data_dir)
    )


OVERDUE_CONTACTS_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}
SELECT src, dst, seconds AS calltime_sum, calls AS calltime_cnt
FROM links JOIN overdue ON number = src
"""


def flagged_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each number's exposure, averaging call metrics over overdue neighbours only."""
    return exposure.exposure(
        *_load_links_and_watchlist(spark, data_dir), means_over="listed"
    )


FLAGGED_EXPOSURE_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}, {sql.FLAGGED}
SELECT src AS user_mobile, count(*) FILTER (listed) AS over_num,
       coalesce(avg(seconds) FILTER (listed), 0) AS over_calltime_mean,
       coalesce(avg(calls) FILTER (listed), 0) AS over_callcnt_mean
FROM flagged GROUP BY src
"""


def top_exposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 numbers by overdue neighbour count, with per-neighbour call averages."""
    return exposure.get_top_exposed(
        exposure.exposure(*_load_links_and_watchlist(spark, data_dir))
    )


TOP_EXPOSED_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}, {sql.EXPOSURE}
SELECT row_number() OVER (ORDER BY over_num DESC, user_mobile) AS exposure_rank, *
FROM exposure QUALIFY exposure_rank <= 200
"""


def exposed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100,000 numbers by overdue neighbour count, flagging the last ten."""
    return exposure.get_exposed_cohort(
        exposure.exposure(*_load_links_and_watchlist(spark, data_dir))
    )


EXPOSED_COHORT_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}, {sql.EXPOSURE}, cohort AS (
  SELECT row_number() OVER (ORDER BY over_num DESC, user_mobile) AS exposure_rank,
         user_mobile, over_num
  FROM exposure QUALIFY exposure_rank <= 100000
)
SELECT *, exposure_rank > count(*) OVER () - 10 AS in_tail FROM cohort
"""


def exposure_list_update(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Merge recent listings into a stored exposure table and return numbers whose exposure rose."""
    edges = read_table(spark, data_dir, "call_edges")
    listings = read_table(spark, data_dir, "overdue_numbers")
    return exposure_update.apply_listings_since(
        edges, listings, inputs.create_store(spark, "exposure"), since
    )


EXPOSURE_LIST_UPDATE_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}, {sql.FLAGGED}, older AS (
  SELECT user_mobile FROM overdue_numbers
  WHERE user_mobile <> '' AND coalesce(listed_at < TIMESTAMP '2024-06-01', true)
)
SELECT src AS user_mobile, count(*) FILTER (dst IN (SELECT * FROM older)) AS old_over_num,
       count(*) FILTER (listed) AS over_num
FROM flagged GROUP BY src HAVING over_num > old_over_num
"""


def two_step_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one- and two-step random-walk probabilities of reaching an overdue borrower."""
    return exposure.two_step_exposure(*_load_links_and_watchlist(spark, data_dir))


TWO_STEP_EXPOSURE_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}, {sql.WEIGHTS}, near AS (
  SELECT src, coalesce(sum(w1) FILTER (listed), 0) AS one_step FROM weights GROUP BY src
), far AS (
  SELECT a.src, sum(a.w1 * b.w1) AS chance
  FROM weights a JOIN weights b ON b.src = a.dst AND b.listed AND b.dst <> a.src GROUP BY a.src
)
SELECT src AS user_mobile, one_step, coalesce(chance, 0) AS two_step
FROM near LEFT JOIN far USING (src)
"""


def overdue_rate_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overdue rate by overdue neighbour count to test if exposure predicts default."""
    links, overdue = _load_links_and_watchlist(spark, data_dir)
    profiles = read_table(spark, data_dir, "dump_profiles")
    return risk.overdue_rate_by_exposure(
        exposure.exposure(links, overdue), profiles, overdue
    )


OVERDUE_RATE_BY_EXPOSURE_SQL = f"""
WITH {sql.LINKS}, {sql.OVERDUE}, {sql.EXPOSURE}, subscribers AS (
  SELECT CAST(least(over_num, 5) AS INTEGER) AS exposure_band,
         user_mobile IN (SELECT number FROM overdue) AS is_overdue
  FROM exposure WHERE user_mobile IN (SELECT user_mobile FROM dump_profiles)
)
SELECT exposure_band, count(*) AS subscriber_cnt, count(*) FILTER (is_overdue) AS overdue_cnt,
       overdue_cnt / subscriber_cnt AS overdue_rate,
       overdue_rate / nullif((SELECT avg(CAST(is_overdue AS INTEGER)) FROM subscribers), 0) AS lift
FROM subscribers GROUP BY exposure_band
"""


def hops_to_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each number's nearest overdue borrower and the shortest-path distance in hops."""
    return paths.compute_hops_to_watchlist(*_load_links_and_watchlist(spark, data_dir))


HOPS_TO_OVERDUE_SQL = f"""
WITH RECURSIVE {sql.LINKS}, {sql.OVERDUE},
reached(user_mobile, hops, nearest_overdue) USING KEY (user_mobile) AS (
  SELECT number, 0, number FROM overdue
  UNION ALL
  SELECT dst, min(hops) + 1, min(nearest_overdue) FROM reached JOIN links ON src = user_mobile
  WHERE dst NOT IN (SELECT user_mobile FROM recurring.reached) GROUP BY dst
)
SELECT * FROM (SELECT DISTINCT src AS user_mobile FROM links) LEFT JOIN reached USING (user_mobile)
"""


def overdue_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of overdue borrowers, which may indicate fraud rings."""
    pairs = inputs.load_contact_pairs(spark, data_dir)
    return components.find_overdue_rings(
        pairs, inputs.load_overdue_watchlist(spark, data_dir)
    )


OVERDUE_RINGS_SQL = f"""
WITH RECURSIVE {sql.LINKS}, {sql.OVERDUE}, {sql.FLAGGED}, among AS (
  SELECT * FROM flagged WHERE listed AND src IN (SELECT number FROM overdue)
), reach(number, origin) AS (
  SELECT src, src FROM among
  UNION SELECT dst, origin FROM reach JOIN among ON src = number WHERE origin < dst
), members AS (SELECT number AS src, min(origin) AS ring_id FROM reach GROUP BY number)
SELECT ring_id, count(DISTINCT src) AS member_cnt, count(*) FILTER (src < dst) AS pair_cnt,
       CAST(sum(calls) FILTER (src < dst) AS BIGINT) AS call_cnt
FROM among JOIN members USING (src) GROUP BY ring_id HAVING member_cnt >= 3
"""


def _load_links_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_contact_links(spark, data_dir), inputs.load_overdue_watchlist(
        spark, data_dir
    )
