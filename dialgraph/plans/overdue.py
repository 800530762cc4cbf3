"""Risk jobs that read a saved graph as CSV lines, along with uploaded watchlist files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from dialgraph.operators import exposure, graph, risk, watchlist
from dialgraph.session import together
from dialgraph.sources.files import Files
from dialgraph.sources.graph_csv import parse_edges, parse_vertices, rejected_edge_lines
from dialgraph.sources.tables import register_views
from dialgraph.sources.workspace import save_counted, save_table

log = logging.getLogger(__name__)


class ExposureReport(NamedTuple):
    """Output tables of ``exposure_report``, each saved in a directory named after its field."""

    exposure: DataFrame
    top: DataFrame
    cohort: DataFrame

    @property
    def cohort_tail(self) -> DataFrame:
        """The last rows of the cohort by rank, for inspecting the cutoff."""
        return self.cohort.filter("in_tail").orderBy("exposure_rank")


def load_watchlist(watchlist_files: DataFrame, output: str) -> DataFrame:
    """Write and return ``<output>/watchlist``; unreadable files go to ``<output>/quarantine``."""
    Files(watchlist_files.sparkSession, output).require_absent(output)
    watchlist_df, _ = together(
        watchlist_files.sparkSession,
        lambda: save_table(
            watchlist.from_files(watchlist_files), f"{output}/watchlist"
        ),
        lambda: _quarantine_rejected(
            watchlist.find_unreadable_files(watchlist_files), output, "watchlist_files"
        ),
    )
    return watchlist_df


def exposure_report(
    edge_lines: DataFrame,
    watchlist_files: DataFrame,
    output: str,
    top_size: int = exposure.TOP_SIZE,
    cohort_size: int = exposure.COHORT_SIZE,
) -> ExposureReport:
    """Write the exposure of each number to a new directory, then rank the saved table."""
    links = graph.get_contact_links(parse_edges(edge_lines))
    exposure_df = exposure.exposure(links, watchlist.from_files(watchlist_files))
    saved_df = _save_validated(
        exposure_df, edge_lines, watchlist_files, output, "exposure"
    )
    top, cohort = together(
        saved_df.sparkSession,
        lambda: save_table(
            exposure.get_top_exposed(saved_df, top_size), f"{output}/top"
        ),
        lambda: save_table(
            exposure.get_exposed_cohort(saved_df, cohort_size), f"{output}/cohort"
        ),
    )
    return ExposureReport(saved_df, top, cohort)


def transition_weights(
    edge_lines: DataFrame,
    watchlist_files: DataFrame,
    output: str,
    shrink: float = graph.DEFAULT_SHRINK,
) -> DataFrame:
    """Write the unbiased and biased random-walk weights to ``<output>/weights``."""
    links = graph.get_contact_links(parse_edges(edge_lines))
    weights = graph.biased_weights(links, watchlist.from_files(watchlist_files), shrink)
    return _save_validated(weights, edge_lines, watchlist_files, output, "weights")


def overdue_subscribers(
    vertex_lines: DataFrame, watchlist_files: DataFrame, output: str
) -> DataFrame:
    """Write the overdue borrowers who have their own dump to the table at ``output``.

    Registers the views ``saved_vertices`` and ``overdue_matches``.
    """
    vertices = parse_vertices(vertex_lines)
    matches = risk.filter_overdue_subscribers(
        vertices, watchlist.from_files(watchlist_files)
    )
    matches, match_count = save_counted(matches, output)
    register_views(saved_vertices=vertices, overdue_matches=matches)
    log.info("%d vertices are overdue subscribers", match_count)
    return matches


def _save_validated(
    result_df: DataFrame,
    edge_lines: DataFrame,
    watchlist_files: DataFrame,
    output: str,
    table_name: str,
) -> DataFrame:
    Files(result_df.sparkSession, output).require_absent(output)
    saved_df, *_ = together(
        result_df.sparkSession,
        lambda: save_table(result_df, f"{output}/{table_name}"),
        lambda: _quarantine_rejected(
            rejected_edge_lines(edge_lines), output, "edge_lines"
        ),
        lambda: _quarantine_rejected(
            watchlist.find_unreadable_files(watchlist_files), output, "watchlist_files"
        ),
    )
    return saved_df


def _quarantine_rejected(rejected_df: DataFrame, output: str, source_name: str) -> None:
    path = f"{output}/quarantine/{source_name}"
    _, rejected_count = save_counted(rejected_df, path)
    if rejected_count:
        log.warning(
            "%d unreadable %s are kept in %s",
            rejected_count,
            source_name.replace("_", " "),
            path,
        )
