"""Measure exposure to overdue borrowers. A number's own watchlist status never affects its row."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    row_number,
    when,
)

from dialgraph.operators.graph import build_weighted_links
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER

TOP_SIZE = 200
COHORT_SIZE = 100_000
TAIL_SIZE = 10


def exposure(
    links: DataFrame, watchlist: DataFrame, means_over: Literal["all", "listed"] = "all"
) -> DataFrame:
    """Count each number's overdue neighbours, with mean duration and call count per neighbour.

    The means cover all neighbours or only watchlisted ones, and are 0 if none is watchlisted.
    """
    if means_over not in ("all", "listed"):
        raise ValueError(f"means_over must be 'all' or 'listed', not {means_over!r}")
    include_in_mean = col("listed") if means_over == "listed" else lit(True)

    def compute_mean(measure: str) -> Column:
        return when(
            bool_or("listed"), avg(when(include_in_mean, col(measure)))
        ).otherwise(0.0)

    return (
        flag_listed(links, watchlist, "dst", "listed")
        .groupBy(col("src").alias(OWNER))
        .agg(
            count_if("listed").alias("over_num"),
            compute_mean("calltime_sum").alias("over_calltime_mean"),
            compute_mean("calltime_cnt").alias("over_callcnt_mean"),
        )
    )


def get_top_exposed(exposures: DataFrame, k: int = TOP_SIZE) -> DataFrame:
    """Rank the top ``k`` numbers by overdue neighbour count, from 1, breaking ties by number."""
    order = [desc("over_num"), asc(OWNER)]
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return exposures.orderBy(*order).limit(k).select(rank.alias("exposure_rank"), "*")


def get_exposed_cohort(
    exposures: DataFrame, k: int = COHORT_SIZE, tail: int = TAIL_SIZE
) -> DataFrame:
    """Run ``get_top_exposed`` for a large ``k``; ``in_tail`` flags the rows nearest the cut-off.

    A plain top-k would send ``k`` rows from every task to the final merge. To avoid this, rows are
    prefiltered by a cut-off computed from a histogram with one row per distinct count.
    """
    counts = exposures.select(OWNER, "over_num")
    cumulative_count = F.sum("count").over(Window.orderBy(desc("over_num")))
    cutoff = (
        counts.groupBy("over_num")
        .count()
        .withColumn("above", cumulative_count - col("count"))
        .filter(col("above") < k)
        .agg(F.min("over_num"))
    )
    cohort = get_top_exposed(counts.filter(col("over_num") >= cutoff.scalar()), k)
    cohort_size = count("*").over(Window.partitionBy())
    return cohort.withColumn("in_tail", col("exposure_rank") > cohort_size - tail)


def two_step_exposure(links: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each number's probability of a random walk being at an overdue borrower at steps 1 and 2.

    Paths are never enumerated. Each intermediate node propagates its weighted share of overdue
    contacts, excluding the link back to the start, so the cost is linear in links even with hubs.
    """
    # Links are read in reverse: ``dst`` is the start node and ``src`` the intermediate node.
    steps = flag_listed(
        build_weighted_links(links, watchlist), watchlist, "src", "middle_listed"
    )
    backtrack_weight = when(col("listed"), col("strength")).otherwise(0.0)
    second_step_prob = (col("listed_total") - backtrack_weight) / col("total")

    def compute_probability(outcome: Column) -> Column:
        return least(F.sum(col("strength") * outcome) / F.sum("strength"), lit(1.0))

    return steps.groupBy(col("dst").alias(OWNER)).agg(
        compute_probability(col("middle_listed").cast("double")).alias("one_step"),
        compute_probability(second_step_prob).alias("two_step"),
    )
