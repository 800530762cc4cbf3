"""Jobs that read a saved graph from the lines of its edge and vertex CSV files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from dialgraph.operators.vertices import (
    find_graph_inconsistencies,
    filter_subscriber_vertices,
)
from dialgraph.schemas import OWNER
from dialgraph.session import together
from dialgraph.sources.exports import export_single_text
from dialgraph.sources.files import Files
from dialgraph.sources.graph_csv import parse_edges, parse_vertices, rejected_edge_lines
from dialgraph.sources.tables import register_views, table_counts
from dialgraph.sources.workspace import save_table


class GraphCheck(NamedTuple):
    """Validation results: inconsistent numbers, and total and rejected line counts per export."""

    problems: DataFrame
    line_counts: DataFrame


def load_edges(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write the typed table ``<output>/edges`` and return it.

    Malformed lines go to ``<output>/quarantine``, or fail the job if ``strict`` is set.
    """
    Files(lines.sparkSession, output).require_absent(output)
    edges, _ = together(
        lines.sparkSession,
        lambda: save_table(parse_edges(lines, strict), f"{output}/edges"),
        lambda: save_table(rejected_edge_lines(lines), f"{output}/quarantine"),
    )
    return edges


def load_subscribers(lines: DataFrame) -> DataFrame:
    """Return vertices with their own dump; register all vertices as the view ``saved_vertices``."""
    vertices = parse_vertices(lines)
    register_views(saved_vertices=vertices)
    return filter_subscriber_vertices(vertices)


def check_graph(
    edge_lines: DataFrame, vertex_lines: DataFrame, output: str
) -> GraphCheck:
    """Validate the totals in the vertex export against totals aggregated from the edge export.

    Results are written to ``<output>/problems`` and ``<output>/line_counts``.
    """
    Files(edge_lines.sparkSession, output).require_absent(output)
    edges = parse_edges(edge_lines)
    vertices = parse_vertices(vertex_lines).filter(col(OWNER).isNotNull())
    input_counts = table_counts(edges=edge_lines, vertices=vertex_lines).toDF(
        "export_name", "line_cnt"
    )
    valid_counts = table_counts(edges=edges, vertices=vertices).toDF(
        "export_name", "kept"
    )
    line_counts = input_counts.join(valid_counts, "export_name").select(
        "export_name", "line_cnt", (col("line_cnt") - col("kept")).alias("rejected_cnt")
    )
    saved_tables = together(
        edge_lines.sparkSession,
        lambda: save_table(
            find_graph_inconsistencies(edges, vertices), f"{output}/problems"
        ),
        lambda: save_table(line_counts, f"{output}/line_counts"),
    )
    return GraphCheck(*saved_tables)


def compact(edge_lines: DataFrame, vertex_lines: DataFrame, output: str) -> DataFrame:
    """Copy each export line for line into ``<output>/edges.csv`` and ``<output>/vertices.csv``.

    Returns how often each line stands in those files.
    """

    def export_lines(export_name: str, lines: DataFrame) -> DataFrame:
        exported_df = export_single_text(lines, f"{output}/{export_name}.csv")
        return exported_df.select(lit(export_name).alias("export_name"), "line")

    edges, vertices = together(
        edge_lines.sparkSession,
        lambda: export_lines("edges", edge_lines),
        lambda: export_lines("vertices", vertex_lines),
    )
    return (
        edges.union(vertices)
        .groupBy("export_name", "line")
        .agg(count("*").alias("copies"))
    )
