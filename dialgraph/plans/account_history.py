"""Build and query a history table of subscriber account attributes from raw dumps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dialgraph.operators import accounts
from dialgraph.plans.ingest import quarantine
from dialgraph.session import meanwhile
from dialgraph.sources.files import Files
from dialgraph.sources.workspace import save_table, scratch_space


def build_history(lines: DataFrame, output: str) -> DataFrame:
    """Write the Parquet table ``<output>/history`` and return it.

    Malformed lines and dumps without an owner or a valid timestamp go to ``<output>/quarantine``.
    """
    spark = lines.sparkSession
    Files(spark, output).require_absent(output)
    with scratch_space(spark, "accounts") as scratch:
        parsed = scratch.save(accounts.parse_accounts(lines))
        with meanwhile(spark, lambda: quarantine(parsed, f"{output}/quarantine")):
            history = accounts.build_attribute_history(
                accounts.extract_observations(parsed)
            )
            return save_table(history, f"{output}/history")


def read_accounts_as_of(
    spark: SparkSession, directory: str, as_of: datetime
) -> DataFrame:
    """Read a point-in-time snapshot of accounts from the output directory of ``build_history``."""
    return accounts.accounts_as_of(spark.read.parquet(f"{directory}/history"), as_of)
