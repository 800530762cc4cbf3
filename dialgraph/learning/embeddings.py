"""Node embeddings that give similar vectors to numbers with similar call graph neighbourhoods.

Each number starts with a random sign vector, which is repeatedly averaged over its neighbours. This
is a random projection of the walk probabilities that DeepWalk factorises, using joins and sums
(Chen et al., "Fast and accurate network embeddings via very sparse random projection", 2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from dialgraph.algorithms.homes import PartitionedGraph, partition_graph
from dialgraph.algorithms.network import HUB_DEGREE, laid_out
from dialgraph.functions.vectors import dot
from dialgraph.operators.graph import tie_strength
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER
from dialgraph.session import cached
from dialgraph.sources.workspace import ScratchSpace

# Fraction of its own vector that a number keeps at each step, so that the vectors of an isolated
# pair converge instead of oscillating.
_SELF_LOOP_PROBABILITY = 0.25
# Each step references the previous one more than once, so checkpoint to limit query plan growth.
_STEPS_PER_CHECKPOINT = 5


def embed_numbers(
    links: DataFrame,
    watchlist: DataFrame,
    dimensions: int = 32,
    steps: int = 5,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return a unit-length ``embedding``, ``is_overdue`` and a ``lookalike_score`` per number.

    The embeddings do not depend on the watchlist. The score sums the number's cosine similarity to
    every other overdue borrower within two hops, weighted by the strength of the paths between them.
    """
    with laid_out(_normalize_link_weights(links), hub_degree) as network:
        graph = partition_graph(network)
        round_trip_weights = network.links.groupBy("src").agg(F.sum(col("weight") ** 2))
        numbers = flag_listed(graph.numbers, watchlist, OWNER, "is_overdue")
        numbers = network.scratch.save(
            numbers.join(round_trip_weights.toDF(OWNER, "own_part"), OWNER)
        )
        network.links.unpersist()
        with cached(graph.links):
            vectors = _l2_normalize(
                _propagate_random_vectors(graph, network.scratch, dimensions, steps)
            )
            numbers = vectors.join(
                graph.placed(numbers).hint("shuffle_hash"), ["home", OWNER]
            )
            with cached(numbers):
                scored = _add_lookalike_scores(
                    graph, network.scratch, numbers, dimensions
                )
                return network.result(scored, "embeddings")


def find_most_similar(embeddings: DataFrame, number: str, k: int = 20) -> DataFrame:
    """Return a number's exact ``k`` nearest neighbours by cosine similarity, using a full scan."""
    target = embeddings.filter(col(OWNER) == number).select("embedding").first()
    if target is None:
        raise KeyError(f"{number} has no embedding")
    similarity = dot(col("embedding"), lit(target.embedding)).alias("similarity")
    return (
        embeddings.filter(col(OWNER) != number)
        .select(OWNER, "is_overdue", similarity)
        .orderBy(desc("similarity"), OWNER)
        .limit(k)
    )


def _normalize_link_weights(links: DataFrame) -> DataFrame:
    """Symmetrically normalize link weights and add self-loops for a lazy random walk.

    Each link's strength is divided by the square root of the product of its endpoints' total
    strengths, which prevents a hub from making all its contacts look similar.
    """
    strengths = links.select("src", "dst", tie_strength().alias("strength"))
    totals = strengths.groupBy("src").agg(F.sum("strength").alias("total"))
    with_totals = skew_safe_join(
        skew_safe_join(strengths, totals, "src"), totals.toDF("dst", "dst_total"), "dst"
    )
    weight = (
        (1 - _SELF_LOOP_PROBABILITY)
        * col("strength")
        / sqrt(col("total") * col("dst_total"))
    )
    self_loops = totals.select(
        "src", col("src").alias("dst"), lit(_SELF_LOOP_PROBABILITY)
    )
    return with_totals.select("src", "dst", weight.alias("weight")).union(self_loops)


def _propagate_random_vectors(
    graph: PartitionedGraph, scratch: ScratchSpace, dimensions: int, steps: int
) -> DataFrame:
    """Assign each number a random sign vector and run ``steps`` rounds of neighbour averaging."""
    sign_exprs = [f"signum(xxhash64(src, {dim + 1}))" for dim in range(dimensions)]
    if steps < 1:
        self_loops = graph.links.filter("src = dst")
        return self_loops.selectExpr(
            "home", f"src AS {OWNER}", f"array({', '.join(sign_exprs)}) AS vector"
        )
    vectors = graph.spread_derived(sign_exprs)
    for step in range(1, steps):
        if step % _STEPS_PER_CHECKPOINT == 0:
            vectors = graph.placed(scratch.save(vectors))
        vectors = graph.spread(vectors, dimensions)
    return vectors


def _add_lookalike_scores(
    graph: PartitionedGraph, scratch: ScratchSpace, numbers: DataFrame, dimensions: int
) -> DataFrame:
    # The dot product is linear, so the vectors of nearby overdue numbers can be summed first.
    overdue_sums = graph.placed(scratch.save(numbers.filter("is_overdue")))
    for _ in range(2):
        overdue_sums = graph.spread(overdue_sums, dimensions)
    overdue_sums = overdue_sums.withColumnRenamed("vector", "around").hint(
        "shuffle_hash"
    )
    # Two-hop paths include round trips, so subtract an overdue number's similarity to itself.
    self_contribution = when(col("is_overdue"), col("own_part")).otherwise(0.0)
    score = zeroifnull(dot(col("vector"), col("around"))) - self_contribution
    return numbers.join(overdue_sums, ["home", OWNER], "left").select(
        OWNER,
        col("vector").cast("array<float>").alias("embedding"),
        "is_overdue",
        F.round(score, 9).alias("lookalike_score"),
    )


def _l2_normalize(vectors: DataFrame) -> DataFrame:
    norm = sqrt(dot(col("vector"), col("vector")))
    unit_vector = transform(
        "vector", lambda value: zeroifnull(try_divide(value, "length"))
    )
    with_norm = vectors.withColumn("length", explode(array(norm)))
    return with_norm.select("home", OWNER, unit_vector.alias("vector"))
