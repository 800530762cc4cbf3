"""Cascades of loan defaults through the contact graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, zeroifnull

from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import OWNER
from dialgraph.sources.workspace import materialize, scratch_space


def compute_overdue_cascades(links: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute ``parent``, ``root``, ``generation`` and ``descendant_cnt`` per overdue borrower.

    Only borrowers with a listing date are included. The parent is the most frequently called
    contact among those listed earlier. Pointer jumping doubles the distance covered in each
    iteration, so a chain of length n takes O(log n) iterations.
    """
    with scratch_space(links.sparkSession, "cascades") as scratch:
        forest = _find_parents(links, watchlist).select(
            OWNER,
            "parent",
            coalesce("parent", OWNER).alias("root"),
            col("parent").isNotNull().cast("int").alias("generation"),
            lit(0).cast("long").alias("descendant_cnt"),
        )
        stride = 1
        while True:
            forest, max_generation = scratch.save_measured(forest, F.max("generation"))
            if max_generation != stride:
                return materialize(forest, "cascades")
            forest, stride = _pointer_jump(forest, stride), 2 * stride


def _find_parents(links: DataFrame, watchlist: DataFrame) -> DataFrame:
    listings = watchlist.select(OWNER, "listed_at").dropna()
    dated_links = skew_safe_join(links, listings.toDF("src", "src_at"), "src", "inner")
    candidates = skew_safe_join(
        dated_links, listings.toDF("dst", "dst_at"), "dst", "inner"
    ).filter("dst_at < src_at")
    parent = F.min(struct(-col("calltime_cnt"), "dst"))["dst"].alias("parent")
    return listings.join(
        candidates.groupBy(col("src").alias(OWNER)).agg(parent), OWNER, "left"
    )


def _pointer_jump(forest: DataFrame, stride: int) -> DataFrame:
    """Run one pointer-jumping step, doubling the distance covered.

    On input, ``root`` is at most ``stride`` levels up, and ``descendant_cnt`` counts descendants
    fewer than ``stride`` levels down.
    """
    ancestors = forest.select(OWNER, "root", "generation").toDF(
        "root", "next_root", "further"
    )
    descendants = forest.filter(col("generation") == stride).groupBy(
        col("root").alias(OWNER)
    )
    descendants = descendants.agg(F.sum(col("descendant_cnt") + 1).alias("more"))
    return skew_safe_join(
        forest.join(descendants, OWNER, "left"), ancestors, "root", "inner"
    ).select(
        OWNER,
        "parent",
        col("next_root").alias("root"),
        (col("generation") + col("further")).alias("generation"),
        (col("descendant_cnt") + zeroifnull("more")).alias("descendant_cnt"),
    )
