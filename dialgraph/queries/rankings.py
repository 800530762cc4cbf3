"""Queries that score every number in ``call_edges`` using PageRank or risk propagation."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.algorithms.pagerank import pagerank, propagate_risk
from dialgraph.operators.graph import biased_weights, compute_transition_weights
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql


def _pagerank_sql(weight: str, restart_condition: str) -> str:
    return f"""
WITH RECURSIVE {sql.LINKS}, {sql.OVERDUE}, {sql.WEIGHTS}, numbers AS MATERIALIZED (
  SELECT dst, CASE WHEN chosen THEN 1 / count(*) FILTER (chosen) OVER () ELSE 0 END AS restart
  FROM (SELECT DISTINCT dst, {restart_condition} AS chosen FROM weights)
), scores(step, user_mobile, score) AS (
  SELECT 0, dst, restart FROM numbers
  UNION ALL
  SELECT step + 1, dst, 0.15 * restart + 0.85 * sum(score * {weight})
  FROM scores JOIN weights ON src = user_mobile JOIN numbers USING (dst)
  WHERE step < 20 GROUP BY step, dst, restart
)
SELECT user_mobile, score FROM scores WHERE step = 20
"""


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each number's influence using PageRank with log-scaled call weights."""
    weights = compute_transition_weights(inputs.load_contact_links(spark, data_dir))
    return pagerank(weights, inputs.create_store(spark, "pagerank"))


PAGERANK_WEIGHTED_SQL = _pagerank_sql("w1", "true")


def pagerank_overdue_biased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank with transition weights biased towards overdue borrowers."""
    weights = biased_weights(
        inputs.load_contact_links(spark, data_dir),
        inputs.load_overdue_watchlist(spark, data_dir),
    )
    return pagerank(weights, inputs.create_store(spark, "pagerank"), weight="w2")


PAGERANK_OVERDUE_BIASED_SQL = _pagerank_sql("w2", "true")


def pagerank_from_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score proximity to overdue borrowers using personalized PageRank seeded by the watchlist."""
    weights = compute_transition_weights(inputs.load_contact_links(spark, data_dir))
    overdue = inputs.load_overdue_watchlist(spark, data_dir)
    return pagerank(weights, inputs.create_store(spark, "pagerank"), restart_at=overdue)


PAGERANK_FROM_OVERDUE_SQL = _pagerank_sql("w1", "listed")


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from overdue borrowers along call edges, without bias towards high degree."""
    weights = compute_transition_weights(inputs.load_contact_links(spark, data_dir))
    return propagate_risk(
        weights,
        inputs.load_overdue_watchlist(spark, data_dir),
        inputs.create_store(spark, "risk"),
    )


RISK_PROPAGATION_SQL = f"""
WITH RECURSIVE {sql.LINKS}, {sql.OVERDUE}, {sql.WEIGHTS}, numbers AS MATERIALIZED (
  SELECT DISTINCT dst AS src, listed AS is_overdue FROM weights
), risks(step, user_mobile, risk) AS (
  SELECT 0, src, CAST(is_overdue AS DOUBLE) FROM numbers
  UNION ALL
  SELECT step + 1, src, CASE WHEN is_overdue THEN 1 ELSE 0.85 * sum(w1 * risk) END
  FROM risks JOIN weights ON dst = user_mobile JOIN numbers USING (src)
  WHERE step < 10 GROUP BY step, src, is_overdue
)
SELECT user_mobile, risk FROM risks WHERE step = 10
"""
