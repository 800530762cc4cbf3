"""Multilevel graph contraction by merging vertices into groups.

A ``merges`` DataFrame maps each ``member`` to its new ``group``. Unmapped vertices are unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least

from dialgraph.operators.keyed import skew_safe_join


def relabel_vertices(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its group from ``merges``."""
    joined = skew_safe_join(
        df, merges.select("member", "group").toDF(column, "joins"), column
    )
    return joined.withColumn(column, coalesce("joins", column)).drop("joins")


def contract_edges(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel both endpoints and order them as ``src >= dst``, keeping self-loops and duplicates."""
    relabelled = relabel_vertices(relabel_vertices(pairs, "src", merges), "dst", merges)
    return relabelled.withColumns(
        {"src": greatest("src", "dst"), "dst": least("src", "dst")}
    )


def final_groups(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each first-level member to its final group. Every level must list all its members.

    Levels are composed in reverse order, so the large first level is joined only once.
    """
    groups = levels[-1]
    for merges in reversed(levels[:-1]):
        groups = relabel_vertices(merges, "group", groups)
    return groups
