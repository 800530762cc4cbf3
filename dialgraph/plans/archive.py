"""Archive deduplicated calls with valid timestamps from raw dumps, partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from dialgraph.functions.text import is_non_empty
from dialgraph.operators import dumps
from dialgraph.operators.histories import deduplicate_dated_calls, with_started_at
from dialgraph.plans.ingest import quarantine
from dialgraph.schemas import OWNER, START
from dialgraph.session import together
from dialgraph.sources.exports import ExportMismatchError
from dialgraph.sources.files import Files
from dialgraph.sources.workspace import save_counted, scratch_space


def archive_calls(lines: DataFrame, output: str) -> DataFrame:
    """Write the Parquet table ``<output>/calls``, partitioned by month, and return the saved table.

    Rejected lines and calls without a valid start time go to ``<output>/quarantine`` with a reason.
    Raises ``ExportMismatchError`` unless the archived and quarantined call counts add up to the
    input count.
    """
    spark = lines.sparkSession
    path = f"{output}/calls"
    Files(spark, output).require_absent(output)
    with scratch_space(spark, "archive") as scratch:
        call_count = F.sum(when(is_non_empty(col(OWNER)), col("record_cnt")))
        parsed, input_count = scratch.save_measured(
            dumps.parse_dumps(lines), zeroifnull(call_count)
        )
        calls = dumps.extract_calls(parsed)
        unique_calls = deduplicate_dated_calls(calls)
        writer = unique_calls.hint("rebalance", "call_month").write.partitionBy(
            "call_month"
        )
        reason = when(col(START).isNull(), "no_start").otherwise("unreadable_start")
        undated = (
            with_started_at(calls)
            .filter("started_at IS NULL")
            .withColumn("reason", reason)
        )
        (_, undated_count), *_ = together(
            spark,
            lambda: save_counted(
                undated.drop("started_at"), f"{output}/quarantine/calls"
            ),
            lambda: writer.parquet(path),
            lambda: quarantine(parsed, f"{output}/quarantine"),
        )
    archive = (
        spark.read.schema(unique_calls.schema)
        .parquet(path)
        .select(*unique_calls.columns)
    )
    (archived_count,) = archive.agg(zeroifnull(F.sum("copy_cnt"))).first()
    if archived_count + undated_count != input_count:
        raise ExportMismatchError(
            f"of {input_count} calls, {archived_count} are archived and {undated_count} undated"
        )
    return archive
