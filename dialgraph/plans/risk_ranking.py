"""Resumable end-to-end pipeline from raw dumps to a ranking of the most exposed numbers.

Each stage reads the output of earlier stages and commits atomically with its tables' row counts.
A rerun on the same store resumes from the first uncommitted stage. A changed watchlist reruns the
last stage; changed dumps are rejected because they require a separate store.
"""

import logging

from pyspark.sql import DataFrame, Observation

from dialgraph import schemas
from dialgraph.functions.digests import content_digest
from dialgraph.operators import watchlist
from dialgraph.operators.calls import merge_calls
from dialgraph.operators.edges import build_edges
from dialgraph.operators.exposure import TOP_SIZE, exposure, get_top_exposed
from dialgraph.operators.graph import get_contact_links
from dialgraph.operators.profiles import get_most_complete_profiles
from dialgraph.operators.vertices import build_vertices
from dialgraph.plans.ingest import CALLS, PROFILES, load_dumps
from dialgraph.session import together
from dialgraph.sources.store import Batch, Store, Table

log = logging.getLogger(__name__)

EDGES = Table("edges", schemas.EDGES)
VERTICES = Table("vertices", schemas.VERTICES)
EXPOSURE = Table("exposure", schemas.EXPOSURE)
UNREADABLE_FILES = Table("unreadable_watchlist_files", "file_id STRING, body STRING")


def rank_from_dumps(
    lines: DataFrame, watchlist_files: DataFrame, store: Store, k: int = TOP_SIZE
) -> DataFrame:
    """Run any pending stages and return the ``k`` most exposed numbers."""

    def ingest_dumps(batch: Batch) -> None:
        observation = Observation()
        load_dumps(
            lines.observe(observation, content_digest(*lines.columns).alias("digest")),
            batch,
        )
        batch.note = observation.get["digest"]

    def write_edges(batch: Batch) -> None:
        batch.replace(
            EDGES, build_edges(merge_calls(store.read(CALLS), store.read(PROFILES)))
        )

    def write_vertices(batch: Batch) -> None:
        profiles = get_most_complete_profiles(store.read(PROFILES))
        batch.replace(VERTICES, build_vertices(store.read(EDGES), profiles))

    def write_exposure(batch: Batch) -> None:
        exposure_df = exposure(
            get_contact_links(store.read(EDGES)), watchlist.from_files(watchlist_files)
        )
        batch.note, *_ = together(
            store.spark,
            lambda: _compute_digest(watchlist_files),
            lambda: batch.replace(EXPOSURE, exposure_df),
            lambda: batch.replace(
                UNREADABLE_FILES, watchlist.find_unreadable_files(watchlist_files)
            ),
        )

    completed_stages = store.batches()
    if "ingest" in completed_stages and completed_stages["ingest"] != _compute_digest(
        lines
    ):
        raise ValueError(f"{store.root} was built from other dumps")
    if "exposure" in completed_stages and completed_stages[
        "exposure"
    ] != _compute_digest(watchlist_files):
        del completed_stages["exposure"]
    stages = {
        "ingest": ingest_dumps,
        "edges": write_edges,
        "vertices": write_vertices,
        "exposure": write_exposure,
    }
    for name, run_stage in stages.items():
        if name not in completed_stages:
            with store.batch(name) as batch:
                run_stage(batch)
    if unreadable_count := store.row_counts()[UNREADABLE_FILES.name]:
        log.warning(
            "%d unreadable watchlist files are kept in %s", unreadable_count, store.root
        )
    log.info("rows saved: %s", store.row_counts())
    return get_top_exposed(store.read(EXPOSURE), k)


def _compute_digest(df: DataFrame) -> str:
    return df.agg(content_digest(*df.columns)).first()[0]
