"""Exports and audits that process each monthly dump file independently.

The input may span multiple files; all are processed by the same Spark jobs, grouped by
``file_name``. Unlike in the full graph build, a dump without calls does not count as an owner's
second dump here. Each export goes to a new directory, with one ``file_name=<file>`` CSV partition
per month.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json

from dialgraph.operators import dumps, owners
from dialgraph.operators.call_audits import summarise_quality
from dialgraph.operators.calls import merge_calls
from dialgraph.operators.edges import build_edges
from dialgraph.operators.profiles import get_earliest_profiles
from dialgraph.operators.vertices import build_vertices, vertex_ids
from dialgraph.plans.ingest import quarantine
from dialgraph.schemas import OWNER
from dialgraph.session import meanwhile
from dialgraph.sources.exports import export_csv_per_group
from dialgraph.sources.files import Files
from dialgraph.sources.tables import register_views
from dialgraph.sources.workspace import materialize, save_table, scratch_space

FILE_NAME_COLUMN = "file_name"


def export_edges(lines: DataFrame, output: str) -> DataFrame:
    """Export each file's call graph to ``<output>/edges`` and return it as read back from CSV."""
    with _parse_and_quarantine(lines, output) as parsed:
        edges = build_edges(_merge_calls_per_file(parsed), within=[FILE_NAME_COLUMN])
        return export_csv_per_group(edges, f"{output}/edges", FILE_NAME_COLUMN)


def export_vertices(lines: DataFrame, output: str) -> DataFrame:
    """Export each file's vertices, with each owner's earliest profile, to ``<output>/vertices``."""
    with _parse_and_quarantine(lines, output) as parsed:
        edges = build_edges(_merge_calls_per_file(parsed), within=[FILE_NAME_COLUMN])
        profiles = get_earliest_profiles(
            dumps.extract_profiles(parsed), [FILE_NAME_COLUMN]
        )
        vertices = build_vertices(edges, profiles, [FILE_NAME_COLUMN])
        return export_csv_per_group(vertices, f"{output}/vertices", FILE_NAME_COLUMN)


def export_subscribers(lines: DataFrame, output: str) -> DataFrame:
    """Export every dump's profile with its owner's call statistics to ``<output>/subscribers``.

    The address histogram is written as JSON in the CSV and parsed back to a map in the result. The
    statistics are also saved as ``owner_stats``, and each file's exported numbers as ``vertex_ids``.
    """
    with _parse_and_quarantine(lines, output) as parsed:
        stats = owners.call_stats_with_addresses(
            _merge_calls_per_file(parsed), [FILE_NAME_COLUMN]
        )
        stats = save_table(stats, f"{output}/owner_stats")
        subscribers = owners.subscribers(
            dumps.extract_profiles(parsed), stats, [FILE_NAME_COLUMN]
        )
        serialized = subscribers.withColumn("address_dict", to_json("address_dict"))
        exported = export_csv_per_group(
            serialized, f"{output}/subscribers", FILE_NAME_COLUMN
        )
    save_table(vertex_ids(exported, [FILE_NAME_COLUMN]), f"{output}/vertex_ids")
    return exported.withColumn(
        "address_dict", from_json("address_dict", "MAP<STRING, BIGINT>")
    )


def audit_calls(lines: DataFrame) -> DataFrame:
    """Summarise call data quality per file and register the calls as the view ``monthly_calls``."""
    # The view is queried later, so materialize its input, excluding names and identity codes.
    required_cols = (
        "line_id",
        FILE_NAME_COLUMN,
        OWNER,
        "created_time",
        "calls",
        "record_cnt",
    )
    parsed = dumps.filter_has_calls(dumps.parse_dumps(lines)).select(*required_cols)
    merged_calls = _merge_calls_per_file(materialize(parsed, "monthly-calls"))
    register_views(monthly_calls=merged_calls)
    return summarise_quality(merged_calls, [FILE_NAME_COLUMN])


@contextmanager
def _parse_and_quarantine(lines: DataFrame, output: str) -> Iterator[DataFrame]:
    Files(lines.sparkSession, output).require_absent(output)
    with scratch_space(lines.sparkSession, "monthly") as scratch:
        parsed = scratch.save(dumps.parse_dumps(lines))
        with meanwhile(
            lines.sparkSession, lambda: quarantine(parsed, f"{output}/quarantine")
        ):
            yield parsed


def _merge_calls_per_file(parsed: DataFrame) -> DataFrame:
    return merge_calls(
        dumps.extract_calls(parsed),
        dumps.filter_has_owner(dumps.filter_has_calls(parsed)),
        [FILE_NAME_COLUMN],
    )
