"""Shortest-path distance from each phone number to an overdue borrower."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from dialgraph.algorithms.network import HUB_DEGREE, Network, laid_out
from dialgraph.operators.watchlist import filter_listed
from dialgraph.schemas import OWNER

LEVELS_PER_CHECKPOINT = 6


def compute_hops_to_watchlist(
    links: DataFrame, watchlist: DataFrame, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each vertex's ``hops`` to the watchlist and the lowest listed number at that distance.

    Both are null if the watchlist is unreachable. Runs a multi-source breadth-first search from all
    listed vertices, with no depth limit. In an undirected graph, edges only connect the same or
    adjacent BFS levels, so earlier levels are excluded from later shuffles.
    """
    endpoints = links.select("src", "dst")
    # Self-loops carry each vertex's result into the next iteration without a second join.
    self_loops = endpoints.select("src").distinct().withColumn("dst", col("src"))
    with laid_out(endpoints.union(self_loops), hub_degree) as network:
        vertices = network.links.filter("src = dst").select(col("src").alias(OWNER))
        visited = filter_listed(vertices, watchlist).select(
            OWNER, lit(0).alias("hops"), col(OWNER).alias("nearest_overdue")
        )
        results, depth, frontier_size = [visited], 0, None
        while frontier_size != 0:
            visited = visited.filter(col("hops") >= depth - 1)
            for level in range(depth, depth + LEVELS_PER_CHECKPOINT):
                visited = _expand_frontier(network, visited, level)
            previous_depth, depth = depth, depth + LEVELS_PER_CHECKPOINT
            frontier_size_expr = count_if(col("hops") == depth)
            visited, frontier_size = network.scratch.save_measured(
                visited, frontier_size_expr
            )
            results.append(visited.filter(col("hops") > previous_depth))
        return network.result(
            vertices.join(reduce(DataFrame.union, results), OWNER, "left"), "hops"
        )


def _expand_frontier(
    network: Network, visited: DataFrame, frontier_depth: int
) -> DataFrame:
    is_hop = col("src") != col("dst")
    candidate = struct(
        (col("hops") + is_hop.cast("int")).alias("hops"), "nearest_overdue"
    )
    return (
        network.send(visited)
        .filter(~is_hop | (col("hops") == frontier_depth))
        .groupBy(col("dst").alias(OWNER))
        .agg(F.min(candidate).alias("best"))
        .select(OWNER, "best.*")
    )
