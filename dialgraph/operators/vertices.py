"""The vertex table: call totals per number, plus profile fields for numbers that have a dump."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from dialgraph.schemas import OWNER, VERTEX_FIELDS


def vertex_totals(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum call seconds and call counts per number: overall, outgoing and incoming.

    Totals are null for a direction with no calls.
    """
    endpoints = edges.select("*", posexplode(array("src", "dst")).alias("end", OWNER))
    is_caller = col("end") == 0

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(when(condition, col(measure)))

    return endpoints.groupBy(*within, OWNER).agg(
        F.sum("calltime_sum").alias("calltime_sum"),
        F.sum("calltime_cnt").alias("call_cnt"),
        sum_if("calltime_sum", is_caller).alias("callingtime_sum"),
        sum_if("calltime_cnt", is_caller).alias("calling_cnt"),
        sum_if("calltime_sum", ~is_caller).alias("calledtime_sum"),
        sum_if("calltime_cnt", ~is_caller).alias("called_cnt"),
    )


def outgoing_totals(edges: DataFrame) -> DataFrame:
    """Sum outgoing call seconds and call counts per caller."""
    return _totals_by(edges, col("src")).toDF(OWNER, "callingtime_sum", "calling_cnt")


def incoming_totals(edges: DataFrame) -> DataFrame:
    """Sum incoming call seconds and call counts per callee."""
    return _totals_by(edges, col("dst")).toDF(OWNER, "calledtime_sum", "called_cnt")


def call_totals(edges: DataFrame) -> DataFrame:
    """Sum call seconds and call counts per number across both directions."""
    return vertex_totals(edges).select(OWNER, "calltime_sum", "call_cnt")


def build_vertices(
    edges: DataFrame, profiles: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build one row per number with an edge, left-joined to profiles deduplicated by owner."""
    return (
        vertex_totals(edges, within)
        .join(profiles, [*within, OWNER], "left")
        .select(*within, *VERTEX_FIELDS)
    )


def filter_subscriber_vertices(vertices: DataFrame) -> DataFrame:
    """Return the vertices that have their own dump."""
    return vertices.filter("file_people")


def vertex_ids(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Select the phone number as ``id``, the column name that graph libraries expect."""
    return df.select(*within, col(OWNER).alias("id"))


def find_graph_inconsistencies(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the numbers whose edge and vertex rows are inconsistent, with the type of mismatch."""
    endpoints = edges.select(
        explode(array("src", "dst")).alias(OWNER), "calltime_sum", "calltime_cnt"
    )
    vertex_stats = vertices.filter(col(OWNER).isNotNull()).select(
        OWNER,
        lit(True).alias("is_vertex"),
        col("calltime_sum").alias("stated_seconds"),
        col("call_cnt").alias("stated_calls"),
    )
    combined_stats = (
        endpoints.unionByName(vertex_stats, allowMissingColumns=True)
        .groupBy(OWNER)
        .agg(
            count("is_vertex").alias("vertex_cnt"),
            count("calltime_cnt").alias("edge_cnt"),
            zeroifnull(F.sum("calltime_sum")).alias("edge_seconds"),
            zeroifnull(F.sum("calltime_cnt")).alias("edge_calls"),
            F.max("stated_seconds").alias("stated_seconds"),
            F.max("stated_calls").alias("stated_calls"),
        )
    )
    seconds_match = col("stated_seconds").eqNullSafe(col("edge_seconds"))
    calls_match = col("stated_calls").eqNullSafe(col("edge_calls"))
    problem = (
        when(col("vertex_cnt") == 0, "no_vertex")
        .when(col("vertex_cnt") > 1, "repeated_vertex")
        .when(col("edge_cnt") == 0, "no_edges")
        .when(~(seconds_match & calls_match), "totals_differ")
    )
    return combined_stats.select(
        OWNER, problem.alias("problem"), "vertex_cnt", "edge_seconds", "edge_calls"
    ).filter(col("problem").isNotNull())


def _totals_by(edges: DataFrame, endpoint: Column) -> DataFrame:
    return edges.groupBy(endpoint).sum("calltime_sum", "calltime_cnt")
