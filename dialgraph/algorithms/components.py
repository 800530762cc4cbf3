"""Connected components of the call graph, and rings of overdue borrowers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by, xxhash64

from dialgraph.algorithms.contraction import contract_edges, final_groups
from dialgraph.operators.graph import symmetrise
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.operators.watchlist import filter_listed
from dialgraph.schemas import OWNER
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each vertex's component id (lowest phone number) and component size."""
    with scratch_space(pairs.sparkSession, "components") as scratch:
        pairs = scratch.save(pairs.select("src", "dst"))
        members = materialize(assign_components(pairs, scratch), "components")
    components = members.groupBy("group").agg(
        F.min("member").alias("component"), count("*").alias("component_size")
    )
    return skew_safe_join(members, components, "group", "inner").select(
        col("member").alias(OWNER), "component", "component_size"
    )


def find_overdue_rings(
    pairs: DataFrame, watchlist: DataFrame, min_members: int = 3
) -> DataFrame:
    """Find connected components of overdue borrowers, identified by their lowest phone number."""
    overdue_pairs = filter_listed(
        filter_listed(pairs, watchlist, "src"), watchlist, "dst"
    )
    with scratch_space(pairs.sparkSession, "rings") as scratch:
        overdue_pairs = scratch.save(overdue_pairs)
        member_stats = overdue_pairs.groupBy(col("src").alias("member")).agg(
            count("*").alias("pairs"), F.sum("calltime_cnt").alias("calls")
        )
        rings = (
            assign_components(overdue_pairs, scratch)
            .join(member_stats, "member", "left")
            .groupBy("group")
            .agg(
                F.min("member").alias("ring_id"),
                count("*").alias("member_cnt"),
                F.sum("pairs").alias("pair_cnt"),
                F.sum("calls").alias("call_cnt"),
            )
        )
        return materialize(
            rings.filter(col("member_cnt") >= min_members).drop("group"), "rings"
        )


def assign_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Contract the materialized ``pairs`` until no edges remain, leaving one ``group`` per component.

    Each level shrinks every component by a constant factor on average, so the number of levels is
    logarithmic regardless of graph diameter (Bögeholz et al., "In-database connected component
    analysis", 2020). The result depends on tables in ``scratch``.
    """
    pairs = pairs.select("src", "dst")
    levels = []
    edge_count = None
    while edge_count != 0:
        merges = scratch.save(_select_leaders(symmetrise(pairs), seed=len(levels)))
        levels.append(merges)
        cross_group_pairs = (
            contract_edges(pairs, merges).filter("src != dst").distinct()
        )
        pairs, edge_count = scratch.save_counted(cross_group_pairs)
    return final_groups(levels).select("member", "group")


def _select_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex to the vertex with the lowest seeded hash within two hops."""

    def select_min_hash_group(candidates: DataFrame) -> DataFrame:
        leader = min_by("group", xxhash64("group", lit(seed)))
        return candidates.groupBy("member").agg(leader.alias("group"))

    member = col("src").alias("member")
    one_hop_leaders = select_min_hash_group(
        links.select(member, explode(array("src", "dst")).alias("group"))
    )
    neighbour_leaders = skew_safe_join(
        links, one_hop_leaders.withColumnRenamed("member", "dst"), "dst", "inner"
    )
    return select_min_hash_group(neighbour_leaders.select(member, "group"))
