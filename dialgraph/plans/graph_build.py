"""Build the call graph from all raw dumps and publish it as CSV.

The output directory contains ``edges`` and ``vertices`` (CSV directories), ``edges.csv`` and
``vertices.csv`` (single-file copies), ``quarantine`` and ``ingest_report``.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialgraph.operators import dumps
from dialgraph.operators.calls import merge_calls
from dialgraph.operators.edges import build_edges
from dialgraph.operators.profiles import get_most_complete_profiles
from dialgraph.operators.vertices import build_vertices
from dialgraph.plans.ingest import quarantine
from dialgraph.session import together
from dialgraph.sources.exports import DEFAULT_PARTS, copy_to_single_file, export_csv
from dialgraph.sources.files import Files
from dialgraph.sources.tables import register_views
from dialgraph.sources.text_files import read_lines
from dialgraph.sources.workspace import save_table, scratch_space

GRAPH_TABLES = ("edges", "vertices")


def build_graph_from_files(
    spark: SparkSession, dump_glob: str, output: str, **options
) -> dict[str, DataFrame]:
    """Run ``build_graph`` on the JSON Lines files matching ``dump_glob``."""
    return build_graph(read_lines(spark, dump_glob), output, **options)


def build_graph(
    lines: DataFrame,
    output: str,
    tables: Sequence[str] = GRAPH_TABLES,
    parts: int = DEFAULT_PARTS,
    single_file: bool = True,
    rows_per_part: int | None = None,
) -> dict[str, DataFrame]:
    """Publish the selected tables to a new directory and return them as read back from CSV.

    Each table is also registered as the SQL view ``graph_<table>``. ``parts`` is the number of
    files per table, each written by one task. For very large graphs, set ``rows_per_part`` to
    increase the file count as needed to meet that target row count per file.
    """
    spark = lines.sparkSession
    Files(spark, output).require_absent(output)
    with scratch_space(spark, "graph-build") as scratch:
        parsed = scratch.save(dumps.parse_dumps(lines))
        profiles = dumps.extract_profiles(parsed)
        edges, *_ = together(
            spark,
            lambda: scratch.save(
                build_edges(merge_calls(dumps.extract_calls(parsed), profiles))
            ),
            lambda: quarantine(parsed, f"{output}/quarantine"),
            lambda: save_table(dumps.ingest_report(parsed), f"{output}/ingest_report"),
        )
        graph = {
            "edges": edges,
            "vertices": build_vertices(edges, get_most_complete_profiles(profiles)),
        }

        def publish_table(table: str) -> DataFrame:
            path = f"{output}/{table}"
            df = graph[table]
            num_files = parts
            if rows_per_part:
                df, row_count = scratch.save_counted(df)
                num_files = max(parts, math.ceil(row_count / rows_per_part))
            exported = export_csv(df, path, num_files)
            if single_file:
                copy_to_single_file(exported, path, f"{path}.csv")
            return exported

        published = dict(
            zip(tables, together(spark, *(partial(publish_table, t) for t in tables)))
        )
    register_views(**{f"graph_{table}": df for table, df in published.items()})
    return published
