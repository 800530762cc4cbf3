"""Score propagation over the call graph: three PageRank variants and risk propagation.

All four iterate ``score(dst) = base(dst) + sum(weight * score(src))`` and differ only in the
``weight``, ``base`` and ``initial`` score assigned to each link. Every vertex has a link, so there
are no dangling vertices and no join with a vertex table is needed. See Page et al., "The PageRank
Citation Ranking" (1999), and Haveliwala, "Topic-Sensitive PageRank" (2002).

Scores are periodically checkpointed to the store. Rerunning with the same store and input resumes
from the last checkpoint; if the input has changed, the run starts from scratch.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64, zeroifnull

from dialgraph.algorithms.network import HUB_DEGREE, laid_out
from dialgraph.functions.digests import content_digest
from dialgraph.operators.watchlist import flag_listed
from dialgraph.schemas import OWNER
from dialgraph.sources.store import Store, Table

SCORES = Table("scores", "user_mobile STRING, score DOUBLE")

DAMPING = 0.85
STEPS_PER_COMMIT = 10


def pagerank(
    weights: DataFrame,
    store: Store,
    weight: str = "w1",
    restart_at: DataFrame | None = None,
    iterations: int = 20,
    damping: float = DAMPING,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Compute PageRank using the transition weights in the column named by ``weight``.

    Random walks restart uniformly over all vertices, or over the ``restart_at`` watchlist if given
    (personalized PageRank). If no watchlist vertex is in the graph, all scores are 0.
    """
    if restart_at is None:
        flagged = weights.withColumn("restarts", lit(True))
        restart_label = "all numbers"
    else:
        flagged = flag_listed(weights, restart_at, "dst", "restarts")
        restart_label = "the watchlist"
    restart = col("restarts").cast("double")
    links = flagged.select(
        "src",
        "dst",
        (damping * col(weight)).alias("weight"),
        ((1 - damping) * restart).alias("base"),
        restart.alias("initial"),
    )
    run_name = f"pagerank over {weight} from {restart_label}, damping {damping}"
    return _run_power_iteration(
        links, store, run_name, iterations, hub_degree, sum_to_one=True
    )


def propagate_risk(
    weights: DataFrame,
    watchlist: DataFrame,
    store: Store,
    iterations: int = 10,
    damping: float = DAMPING,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Compute risk as 1 for overdue vertices and a damped mean of neighbour risk for all others.

    Unlike PageRank, risk does not grow with degree, as weights are normalized per receiving vertex.
    """
    incoming_weights = weights.select(
        col("dst").alias("src"), col("src").alias("dst"), "w1"
    )
    overdue = col("listed").cast("double")
    links = flag_listed(incoming_weights, watchlist, "dst", "listed").select(
        "src",
        "dst",
        (damping * col("w1") * (1 - overdue)).alias("weight"),
        overdue.alias("base"),
        overdue.alias("initial"),
    )
    scores = _run_power_iteration(
        links, store, f"risk, damping {damping}", iterations, hub_degree
    )
    return scores.withColumnRenamed("score", "risk")


def _run_power_iteration(
    links: DataFrame,
    store: Store,
    run_name: str,
    iterations: int,
    hub_degree: int,
    sum_to_one: bool = False,
) -> DataFrame:
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    saved_runs = store.batches()
    checkpoint = saved_runs.pop(run_name, None)
    if saved_runs or (checkpoint and checkpoint["step"] > iterations):
        raise ValueError(f"{store.root} holds another run: {store.batches()}")
    dst_vertex = col("dst").alias(OWNER)
    fingerprint = Observation()
    with laid_out(
        links.observe(fingerprint, *_fingerprint_aggregates()), hub_degree
    ) as network:
        completed_steps = (
            checkpoint["step"]
            if checkpoint and _is_same_input(checkpoint, fingerprint.get)
            else 0
        )
        initial = network.links.groupBy(dst_vertex).agg(F.max("initial").alias("score"))
        mass = (initial.agg(F.sum("score")).first()[0] or 1.0) if sum_to_one else 1.0
        next_score = F.max("base") / mass + F.sum(col("weight") * col("score"))
        scores = (
            store.read(SCORES)
            if completed_steps
            else initial.withColumn("score", col("score") / mass)
        )
        for step in range(completed_steps + 1, iterations + 1):
            scores = (
                network.send(scores).groupBy(dst_vertex).agg(next_score.alias("score"))
            )
            if step % STEPS_PER_COMMIT == 0 or step == iterations:
                with store.batch(
                    run_name, note={"step": step, **fingerprint.get}
                ) as batch:
                    scores = batch.replace(SCORES, scores)
    return scores


def _fingerprint_aggregates() -> list[Column]:
    """Return aggregates that fingerprint the links: an endpoint digest and a weight checksum.

    Weights cannot be hashed because their low-order bits depend on Spark's summation order.
    """
    signed_weight = col("weight") * (xxhash64("src", "dst") / 2.0**63)
    checksum = zeroifnull(F.sum(signed_weight.cast("decimal(28, 18)"))).cast("double")
    return [
        content_digest("src", "dst", "initial").alias("ends"),
        checksum.alias("weights"),
    ]


def _is_same_input(previous: dict, current: dict) -> bool:
    return (
        previous["ends"] == current["ends"]
        and abs(previous["weights"] - current["weights"]) < 1e-9
    )
