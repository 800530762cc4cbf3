"""The undirected view of the call graph and its random-walk transition weights.

*Edges* are directed. *Pairs* have one row per unordered pair of neighbours. *Links* have each pair
twice, once in each direction, so grouping them by ``src`` yields every number's neighbours.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dialgraph.operators.keyed import (
    MAX_LIST_LENGTH,
    skew_safe_join,
    validate_list_lengths,
)
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER

Scale = Literal["log", "linear"]

DEFAULT_SHRINK = 0.5


def is_contact() -> Column:
    """Check whether an edge connects two different numbers and has at least one call."""
    return (col("src") != col("dst")) & (col("calltime_cnt") >= 1)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Sum both directions into one row per pair, with the greater number as ``src``."""
    return edges.groupBy(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    ).agg(
        F.sum("calltime_sum").alias("calltime_sum"),
        F.sum("calltime_cnt").alias("calltime_cnt"),
    )


def get_contact_pairs(edges: DataFrame) -> DataFrame:
    """Return undirected pairs with at least one call, excluding self-loops."""
    return to_undirected(edges.filter(is_contact()))


def symmetrise(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, copying the other columns unchanged."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in pairs.columns if name not in ("src", "dst")]
    return pairs.select(inline(array(forward, backward)), *other_cols)


def get_contact_links(edges: DataFrame) -> DataFrame:
    """Convert directed edges to symmetric contact links."""
    return symmetrise(get_contact_pairs(edges))


def compute_degrees(links: DataFrame) -> DataFrame:
    """Count each number's neighbours."""
    return links.groupBy(col("src").alias(OWNER)).agg(count("*").alias("degree"))


def build_adjacency_lists(
    links: DataFrame, max_degree: int = MAX_LIST_LENGTH
) -> DataFrame:
    """Return one row per number with a sorted list of its neighbours.

    A row must fit in one task, so degrees are checked eagerly: exceeding ``max_degree`` raises
    ``ListTooLong`` before any list is built. ``build_paged_adjacency_lists`` has no such limit.
    """
    validate_list_lengths(links, "src", max_degree, "adjacency_pages")
    return links.groupBy("src").agg(count("*").alias("degree"), _collect_neighbours())


def build_paged_adjacency_lists(links: DataFrame, page_size: int = 1000) -> DataFrame:
    """Build adjacency lists, splitting long ones into pages of up to about ``page_size`` entries."""
    links_with_degree = skew_safe_join(
        links, compute_degrees(links).withColumnRenamed(OWNER, "src"), "src", "inner"
    )
    page = pmod(xxhash64("dst"), ceil(col("degree") / page_size))
    return links_with_degree.groupBy("src", "degree", page.alias("page")).agg(
        _collect_neighbours()
    )


def tie_strength(scale: Scale = "log") -> Column:
    """Return a link's weight: its call count, or its ``log1p`` so that no one contact dominates."""
    if scale not in ("log", "linear"):
        raise ValueError(f"scale must be 'log' or 'linear', not {scale!r}")
    call_count = col("calltime_cnt").cast("double")
    return log1p(call_count) if scale == "log" else call_count


def compute_transition_weights(links: DataFrame, scale: Scale = "log") -> DataFrame:
    """Compute ``w1``, the random-walk transition probability from ``src`` to ``dst``."""
    strength = tie_strength(scale)
    totals = links.groupBy("src").agg(F.sum(strength).alias("total"))
    return skew_safe_join(links, totals, "src", "inner").select(
        "src", "dst", (strength / col("total")).alias("w1")
    )


def biased_weights(
    links: DataFrame,
    watchlist: DataFrame,
    shrink: float = DEFAULT_SHRINK,
    scale: Scale = "log",
) -> DataFrame:
    """Compute ``w1`` as in ``compute_transition_weights`` and ``w2``, biased to overdue neighbours.

    If a number has overdue neighbours, all its weights are multiplied by ``shrink`` and the
    remaining probability mass is redistributed to those neighbours in proportion to their ``w1``.
    """
    if not 0 <= shrink <= 1:
        raise ValueError(f"shrink must lie between 0 and 1, not {shrink}")
    weighted_links = build_weighted_links(links, watchlist, scale)
    w1 = col("strength") / col("total")
    listed_share = when(col("listed"), col("strength") / col("listed_total")).otherwise(
        0.0
    )
    w2 = when(
        col("listed_total") > 0, shrink * w1 + (1 - shrink) * listed_share
    ).otherwise(w1)
    return weighted_links.select("src", "dst", w1.alias("w1"), w2.alias("w2"))


def build_weighted_links(
    links: DataFrame, watchlist: DataFrame, scale: Scale = "log"
) -> DataFrame:
    """Return links with their ``strength``, a ``listed`` flag for ``dst`` and totals per ``src``.

    ``total`` sums the strength of all links from ``src``; ``listed_total`` sums only listed ones.
    """
    strengths = links.select("src", "dst", tie_strength(scale).alias("strength"))
    flagged_links = flag_listed(strengths, watchlist, "dst", "listed")
    totals = flagged_links.groupBy("src").agg(
        F.sum("strength").alias("total"),
        F.sum(when(col("listed"), col("strength")).otherwise(0.0)).alias(
            "listed_total"
        ),
    )
    return skew_safe_join(flagged_links, totals, "src", "inner")


def count_contact_changes(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Count the neighbours each number kept, gained and lost between two graph snapshots."""

    def tag_snapshot(edges: DataFrame, is_new: bool) -> DataFrame:
        return edges.filter(is_contact()).select(
            least("src", "dst").alias("low"),
            greatest("src", "dst").alias("high"),
            lit(is_new).alias("is_new"),
        )

    in_old, in_new = col("before"), col("after")
    return (
        tag_snapshot(old_edges, False)
        .unionByName(tag_snapshot(new_edges, True))
        .groupBy("low", "high")
        .agg(bool_or(~col("is_new")).alias("before"), bool_or("is_new").alias("after"))
        .select(explode(array("low", "high")).alias(OWNER), in_old, in_new)
        .groupBy(OWNER)
        .agg(
            count_if(in_old & in_new).alias("kept_cnt"),
            count_if(~in_old).alias("gained_cnt"),
            count_if(~in_new).alias("lost_cnt"),
        )
    )


def _collect_neighbours() -> Column:
    neighbour = struct("dst", "calltime_sum", "calltime_cnt")
    return sort_array(collect_list(neighbour)).alias("neighbours")
