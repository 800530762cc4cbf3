"""K-core decomposition: measure how deeply each vertex is embedded in dense subgraphs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least

from dialgraph.algorithms.network import HUB_DEGREE, Network, laid_out
from dialgraph.operators.graph import compute_degrees
from dialgraph.schemas import OWNER

STEPS_PER_CHECKPOINT = 3


def compute_core_numbers(links: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Compute each vertex's degree and exact core number.

    A vertex's upper bound starts at its degree and is replaced by the h-index of its neighbours'
    bounds until convergence (Lü et al., "The H-index of a network node", 2016). This solves for
    all k at once. A vertex whose bound reaches 1 is final and is excluded from later iterations.
    """
    with laid_out(links.select("src", "dst"), hub_degree) as network:
        degrees = compute_degrees(network.links)
        bounds = degrees.filter(col("degree") > 1).toDF(OWNER, "core_number")
        # Bounds never increase, so an unchanged sum means that they have all converged.
        previous_sum, bound_sum = -1, None
        while bound_sum != previous_sum:
            for _ in range(STEPS_PER_CHECKPOINT):
                bounds = _update_core_bounds(network, bounds)
            previous_sum = bound_sum
            bounds, bound_sum = network.scratch.save_measured(
                bounds, F.sum("core_number")
            )
        cores = degrees.join(bounds, OWNER, "left").fillna(1, "core_number")
        return network.result(cores, "cores")


def _update_core_bounds(network: Network, bounds: DataFrame) -> DataFrame:
    """Replace each vertex's bound with the h-index of its neighbours' bounds.

    Uses a histogram with one row per distinct bound, which stays small even for hubs.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dst").orderBy(desc("core_number"))
    )
    messages = network.send(bounds)
    if not network.hubs:
        # Without hubs there is little skew, so the histogram and the window can share one shuffle.
        messages = messages.repartition("dst")
    return (
        messages.groupBy("dst", "core_number")
        .count()
        .withColumn("supported", least("core_number", cumulative_count))
        .groupBy(col("dst").alias(OWNER))
        .agg(F.max("supported").alias("core_number"))
        .filter(col("core_number") > 1)
    )
