"""Loaders for derived inputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.operators import calls, graph, risk, watchlist
from dialgraph.sources.store import Store
from dialgraph.sources.tables import read_table_parallel, read_table
from dialgraph.sources.workspace import new_folder


def dump_lines(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Read ``dump_lines`` for parallel parsing, optionally filtered to one monthly file."""
    lines = read_table_parallel(spark, data_dir, "dump_lines")
    return lines if file_name is None else lines.filter(lines.file_name == file_name)


def merged_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``call_records`` and merge calls across each subscriber's dumps."""
    return calls.merge_calls(read_table(spark, data_dir, "call_records"))


def load_contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the undirected contact pairs from ``call_edges``."""
    return graph.get_contact_pairs(read_table(spark, data_dir, "call_edges"))


def load_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contact pairs from ``call_edges`` as a symmetric edge list."""
    return graph.get_contact_links(read_table(spark, data_dir, "call_edges"))


def load_overdue_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the watchlist from ``overdue_numbers``."""
    return watchlist.from_listings(read_table(spark, data_dir, "overdue_numbers"))


def load_applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build risk features for the subscribers in ``applicant_calls``."""
    tables = (
        read_table(spark, data_dir, f"applicant_{name}") for name in ("calls", "sms")
    )
    return risk.build_risk_features(*tables, load_overdue_watchlist(spark, data_dir))


def create_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared workspace directory."""
    return Store(spark, new_folder(spark, label))
