"""Shared ingestion step for raw dumps: parse once, then quarantine and count rejected lines."""

from pyspark.sql import DataFrame

from dialgraph import schemas
from dialgraph.operators import dumps
from dialgraph.session import together
from dialgraph.sources.store import Batch, Table
from dialgraph.sources.workspace import save_table, scratch_space

PROFILES = Table(
    "profiles", f"file_name STRING, {schemas.DUMP_PROFILES}, record_cnt INT"
)
CALLS = Table("calls", schemas.CALLS)
REJECTS = Table("rejects", schemas.REJECTS)


def quarantine(parsed: DataFrame, directory: str) -> DataFrame:
    """Write rejected lines unchanged to ``<directory>/lines`` and return the saved table.

    The lines contain personal data, so ``<directory>/log`` records only their location, owner and
    rejection reason.
    """
    rejected = save_table(dumps.extract_rejects(parsed), f"{directory}/lines")
    rejected.drop("line").write.json(f"{directory}/log", ignoreNullFields=False)
    return rejected


def load_dumps(lines: DataFrame, batch: Batch) -> None:
    """Parse lines and append to ``PROFILES``, ``CALLS`` and ``REJECTS`` without deduplicating."""
    spark = lines.sparkSession
    with scratch_space(spark, "ingest") as scratch:
        parsed = scratch.save(dumps.parse_dumps(lines))
        together(
            spark,
            lambda: batch.append(PROFILES, dumps.extract_profiles(parsed)),
            lambda: batch.append(CALLS, dumps.extract_calls(parsed)),
            lambda: batch.append(REJECTS, dumps.extract_rejects(parsed)),
        )
