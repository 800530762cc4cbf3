"""Community detection: find groups of phone numbers that mostly call each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from dialgraph.algorithms.contraction import contract_edges, final_groups
from dialgraph.operators.graph import symmetrise
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER
from dialgraph.sources.workspace import materialize, scratch_space


def communities(pairs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each vertex's community id (lowest phone number), community size and overdue share."""
    members = flag_listed(detect_communities(pairs), watchlist, "member", "is_overdue")
    group_stats = members.groupBy("group").agg(
        F.min("member").alias("community"),
        count("*").alias("community_size"),
        (count_if("is_overdue") / count("*")).alias("overdue_share"),
    )
    enriched = skew_safe_join(members, group_stats, "group", "inner")
    return enriched.drop("group").withColumnRenamed("member", OWNER)


def detect_communities(pairs: DataFrame) -> DataFrame:
    """Detect communities by greedy modularity optimization, weighting edges by call count.

    Uses the agglomerative method of Clauset, Newman and Moore (2004) with many merges per level.
    Each group selects its best merge partner, some groups become anchors, and groups that selected
    an anchor merge into it. Every level increases modularity, and iteration stops only when no
    merge would. Only neighbours merge, so communities are connected. The result is deterministic.
    """
    with scratch_space(pairs.sparkSession, "communities") as scratch:
        pairs = pairs.select("src", "dst", col("calltime_cnt").alias("calls"))
        pairs, total_calls = scratch.save_measured(pairs, F.sum("calls"))
        total_volume = 2.0 * (total_calls or 1)
        count_expr = count("partner")
        choices, candidate_count = scratch.save_measured(
            _find_best_partners(pairs, total_volume), count_expr
        )
        levels = [choices.select("member", col("member").alias("group"))]
        while candidate_count:
            anchors = scratch.save(_select_anchors(choices, seed=len(levels)))
            levels.append(scratch.save(_select_merges(choices, anchors, total_volume)))
            contracted = contract_edges(pairs, levels[-1]).groupBy("src", "dst")
            pairs = scratch.save(contracted.agg(F.sum("calls").alias("calls")))
            choices, candidate_count = scratch.save_measured(
                _find_best_partners(pairs, total_volume), count_expr
            )
        return materialize(final_groups(levels[1:] or levels), "communities")


def _find_best_partners(pairs: DataFrame, total_volume: float) -> DataFrame:
    """Return each group's volume, best merge partner and call count with that partner.

    The partner is null if no merge increases modularity. Both endpoints rank an edge identically,
    so the globally best edge is always a mutual choice.
    """
    links = symmetrise(pairs)
    volumes = links.groupBy("src").agg(F.sum("calls").cast("double"))
    with_volumes = skew_safe_join(
        links, volumes.toDF("src", "src_volume"), "src", "inner"
    )
    with_volumes = skew_safe_join(
        with_volumes, volumes.toDF("dst", "dst_volume"), "dst", "inner"
    )
    gain = col("calls") - col("src_volume") * col("dst_volume") / total_volume
    tie_break = xxhash64(least("src", "dst"), greatest("src", "dst"))
    is_candidate = (col("src") != col("dst")) & (gain > 0)
    best = F.max(when(is_candidate, struct(gain, tie_break, "dst", "calls")))
    return with_volumes.groupBy(col("src").alias("member")).agg(
        F.sum("calls").alias("volume"),
        best["dst"].alias("partner"),
        best["calls"].alias("calls"),
    )


def _select_anchors(choices: DataFrame, seed: int) -> DataFrame:
    """Select the anchors that other members may merge into, and assign each a ``group``.

    Mutual partners anchor a single group together. Other members chosen as a partner are
    hash-sampled at 50%, excluding those whose own partner is in a mutual pair, so that even a long
    chain of choices shrinks by a constant fraction.
    """
    proposals = choices.filter(col("partner").isNotNull()).select("member", "partner")
    mutual = proposals.join(
        proposals.toDF("partner", "member"), ["member", "partner"], "left_semi"
    )
    sampled = proposals.filter(xxhash64("member", lit(seed)) < 0)
    candidates = sampled.join(
        proposals.select("partner").distinct().toDF("member"), "member", "left_semi"
    )
    sampled_anchors = skew_safe_join(
        candidates, mutual.select("partner"), "partner", "left_anti"
    )
    mutual_anchors = mutual.select("member", least("member", "partner").alias("group"))
    return mutual_anchors.union(sampled_anchors.select("member", "member"))


def _select_merges(
    choices: DataFrame, anchors: DataFrame, total_volume: float
) -> DataFrame:
    """Assign each member its group for the next level.

    A non-anchor merges only if modularity still increases given the others joining the same group.
    Each is charged half of its pairwise penalty with those members, so the gains are additive.
    """
    assignments = choices.join(anchors, "member", "left")
    assignments = skew_safe_join(
        assignments, anchors.toDF("partner", "offered"), "partner"
    )
    assignments = assignments.withColumn(
        "target", coalesce("group", "offered", "member")
    )
    member_load = when(col("group").isNull(), col("volume") / 2).otherwise(
        col("volume")
    )
    target_loads = assignments.groupBy("target").agg(F.sum(member_load).alias("load"))
    improves_modularity = (
        col("calls") > col("volume") * (col("load") - member_load) / total_volume
    )
    group = coalesce("group", when(improves_modularity, col("offered")), "member")
    return skew_safe_join(assignments, target_loads, "target", "inner").select(
        "member", group.alias("group")
    )
