"""Queries on the structure of the stored call graph, ``call_edges``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dialgraph.algorithms import communities, components, cores, triangles
from dialgraph.operators import edges, graph, keyed, vertices
from dialgraph.plans.contact_prediction import predict
from dialgraph.queries import inputs
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.graph_csv import parse_edges
from dialgraph.sources.tables import read_table
from dialgraph.sources.workspace import new_folder, save_counted

log = logging.getLogger(__name__)


def vertex_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each number's outgoing, incoming and total call counts and durations in seconds."""
    return vertices.vertex_totals(_read_edges(spark, data_dir))


VERTEX_TOTALS_SQL = f"WITH {sql.totals('call_edges')} SELECT * FROM totals"


def undirected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one undirected edge per pair of numbers, summing both directions."""
    return graph.to_undirected(_read_edges(spark, data_dir))


UNDIRECTED_PAIRS_SQL = """
SELECT greatest(src, dst) AS src, least(src, dst) AS dst,
       CAST(sum(calltime_sum) AS BIGINT) AS calltime_sum,
       CAST(sum(calltime_cnt) AS BIGINT) AS calltime_cnt
FROM call_edges GROUP BY 1, 2
"""


def symmetric_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric edge list that graph jobs expect, with each pair in both directions."""
    return inputs.load_contact_links(spark, data_dir)


SYMMETRIC_LINKS_SQL = f"""
WITH {sql.LINKS} SELECT src, dst, seconds AS calltime_sum, calls AS calltime_cnt FROM links
"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full adjacency list for each number."""
    return graph.build_adjacency_lists(inputs.load_contact_links(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
WITH {sql.LINKS}
SELECT src, count(*) AS degree,
       list(struct_pack(dst, calltime_sum := seconds, calltime_cnt := calls) ORDER BY dst)
         AS neighbours
FROM links GROUP BY src
"""


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build adjacency lists, paginated to bound the row size for high-degree vertices."""
    return graph.build_paged_adjacency_lists(inputs.load_contact_links(spark, data_dir))


def degree_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a degree histogram to check up front whether each adjacency list fits in a row."""
    return keyed.list_length_histogram(
        inputs.load_contact_links(spark, data_dir), "src"
    )


DEGREE_BANDS_SQL = f"""
WITH {sql.LINKS}
SELECT CAST(pow(2, floor(log2(degree + 0.5))) AS BIGINT) AS min_length, max(degree) AS max_length,
       count(*) AS list_cnt, CAST(sum(degree) AS BIGINT) AS entry_cnt,
       count(*) FILTER (degree > {keyed.MAX_LIST_LENGTH}) AS too_long_cnt
FROM (SELECT count(*) AS degree FROM links GROUP BY src) GROUP BY 1
"""


def linear_transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random-walk transition weights proportional to call count."""
    return graph.compute_transition_weights(
        inputs.load_contact_links(spark, data_dir), "linear"
    )


LINEAR_TRANSITION_WEIGHTS_SQL = f"""
WITH {sql.LINKS} SELECT src, dst, calls / sum(calls) OVER (PARTITION BY src) AS w1 FROM links
"""


def edges_from_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "1370"
) -> DataFrame:
    """Extract the edges whose caller number starts with ``prefix`` and log the row count."""
    filtered_edges = edges.edges_from_prefix(_read_edges(spark, data_dir), prefix)
    saved_edges, edge_count = save_counted(
        filtered_edges, new_folder(spark, "edge-block")
    )
    log.info("%d edges have a caller that starts with %s", edge_count, prefix)
    return saved_edges


EDGES_FROM_PREFIX_SQL = "SELECT * FROM call_edges WHERE starts_with(src, '1370')"


def incoming_edges(
    spark: SparkSession, data_dir: str, number: str | None = None
) -> DataFrame:
    """Return the incoming edges of ``number``, by default the one with the highest in-degree."""
    return edges.edges_to(_read_edges(spark, data_dir), number)


INCOMING_EDGES_SQL = """
SELECT * FROM call_edges
WHERE dst = (SELECT dst FROM call_edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)
"""


def graph_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each number's retained, gained and lost contacts since the ``edge_lines`` snapshot."""
    previous_edges = parse_edges(read_table(spark, data_dir, "edge_lines"))
    return graph.count_contact_changes(previous_edges, _read_edges(spark, data_dir))


GRAPH_SNAPSHOT_DIFF_SQL = f"""
WITH {sql.SAVED_EDGES}, {sql.links("saved_edges", "older")}, {sql.LINKS}
SELECT src AS user_mobile, count(older.calls + links.calls) AS kept_cnt,
       count(*) FILTER (older.calls IS NULL) AS gained_cnt,
       count(*) FILTER (links.calls IS NULL) AS lost_cnt
FROM older FULL JOIN links USING (src, dst) GROUP BY 1
"""


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each number's triangle count and local clustering coefficient."""
    return triangles.count_triangles(inputs.load_contact_pairs(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""
WITH {sql.LINKS}, corners AS (
  SELECT a.src, count(*) AS closed FROM links a
  JOIN links b ON b.src = a.src AND a.dst < b.dst
  JOIN links c ON c.src = a.dst AND c.dst = b.dst GROUP BY a.src
)
SELECT src AS user_mobile, degree, coalesce(closed, 0) AS triangle_cnt,
       coalesce(2 * closed / (degree * (degree - 1)), 0) AS clustering
FROM (SELECT src, count(*) AS degree FROM links GROUP BY src) LEFT JOIN corners USING (src)
"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each number with its connected component to identify isolated subgraphs."""
    return components.connected_components(inputs.load_contact_pairs(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.LINKS}, labels(user_mobile, component) USING KEY (user_mobile) AS (
  SELECT DISTINCT src, src FROM links
  UNION ALL
  SELECT dst, min(offered.component)
  FROM labels offered JOIN links ON src = offered.user_mobile
  JOIN recurring.labels held ON held.user_mobile = dst
  WHERE offered.component < held.component GROUP BY dst
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""


def calling_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by call frequency; return each number's community and its overdue rate."""
    pairs = inputs.load_contact_pairs(spark, data_dir)
    return communities.communities(
        pairs, inputs.load_overdue_watchlist(spark, data_dir)
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each vertex."""
    return cores.compute_core_numbers(inputs.load_contact_links(spark, data_dir))


def contact_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each number's top ten new contacts from the older export.

    Each prediction is checked against the current graph.
    """
    lines = read_table(spark, data_dir, "edge_lines")
    return predict(
        lines, new_folder(spark, "predicted-contacts"), _read_edges(spark, data_dir)
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_edges")
