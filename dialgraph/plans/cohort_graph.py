"""Export the subgraph induced by overdue borrowers and their most exposed contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from dialgraph.operators import watchlist
from dialgraph.operators.exposure import COHORT_SIZE, get_exposed_cohort, exposure
from dialgraph.operators.graph import get_contact_links
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import OWNER
from dialgraph.session import together
from dialgraph.sources.exports import ExportMismatchError, export_csv
from dialgraph.sources.files import Files
from dialgraph.sources.graph_csv import parse_edges, split_vertex_fields
from dialgraph.sources.workspace import scratch_space

_ENDPOINT_COLUMNS = ("src", "dst")


def export_cohort_graph(
    edge_lines: DataFrame,
    vertex_lines: DataFrame,
    watchlist_files: DataFrame,
    output: str,
    cohort_size: int = COHORT_SIZE,
) -> DataFrame:
    """Write the CSV directories ``<output>/vertices`` and ``<output>/edges``.

    Members are the overdue numbers that have an edge, plus the top ``cohort_size`` numbers by
    overdue neighbour count. Each vertex holds a member's number, name, overdue flag and overdue
    neighbour count in the full graph. Returns the exported edges, read back and joined to the
    vertex attributes of both endpoints.
    """
    spark = edge_lines.sparkSession
    Files(spark, output).require_absent(output)
    with scratch_space(spark, "cohort-graph") as scratch:
        parsed_edges = parse_edges(edge_lines)
        edges, listed = together(
            spark,
            lambda: scratch.save(
                parsed_edges.groupBy(*_ENDPOINT_COLUMNS)
                .sum()
                .toDF(*parsed_edges.columns)
            ),
            lambda: scratch.save(watchlist.from_files(watchlist_files)),
        )
        exposure_df = exposure(get_contact_links(edges), listed).select(
            OWNER, "over_num"
        )
        exposure_df = scratch.save(
            watchlist.flag_listed(exposure_df, listed, OWNER, "overdue")
        )
        cohort = get_exposed_cohort(exposure_df.filter("over_num > 0"), cohort_size)
        members = watchlist.flag_listed(exposure_df, cohort, OWNER, "in_cohort")
        members = scratch.save(members.filter("overdue OR in_cohort"))

        member_vertices = watchlist.filter_listed(
            split_vertex_fields(vertex_lines, "line_id"), members
        )
        names = member_vertices.groupBy(OWNER).agg(
            min_by("real_name", "line_id").alias("name")
        )
        vertices = members.join(names, OWNER, "left").select(
            OWNER, "name", "overdue", "over_num"
        )
        member_edges = watchlist.filter_listed(
            watchlist.filter_listed(edges, members, "src"), members, "dst"
        )
        vertices, edges = together(
            spark,
            lambda: export_csv(vertices, f"{output}/vertices"),
            lambda: export_csv(member_edges, f"{output}/edges"),
        )
    enriched_edges = edges
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_attrs = vertices.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in vertices.columns[1:])
        )
        enriched_edges = skew_safe_join(enriched_edges, endpoint_attrs, endpoint)
    if not enriched_edges.filter(
        "src_overdue IS NULL OR dst_overdue IS NULL"
    ).isEmpty():
        raise ExportMismatchError(
            f"an edge in {output} ends at a number that is no member"
        )
    attr_cols = (
        f"{endpoint}_{name}"
        for name in ("overdue", "over_num", "name")
        for endpoint in _ENDPOINT_COLUMNS
    )
    return enriched_edges.select(*edges.columns, *attr_cols)
