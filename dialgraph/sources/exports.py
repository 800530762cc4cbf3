"""Headerless CSV and text exports, validated by reading them back and checking the row count.

Exports never overwrite existing data. Quotes inside a field are escaped with a backslash, null is
an empty field and an empty string is ``""``. Rows are always formatted and parsed in parallel;
single-file exports are built by concatenating part files.

A file with a line break inside a field is not splittable and must be read by one task. An export
lists such files in ``LINE_BREAKS_MANIFEST`` so that all other files can still be split.
"""

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if
from pyspark.sql.types import StructType

from dialgraph.functions.text import is_full_match
from dialgraph.sources.files import Files
from dialgraph.sources.splicing import concatenate_parts

DEFAULT_PARTS = 4
LINE_BREAKS_MANIFEST = "_files_with_line_breaks.json"

_WRITE_OPTIONS = {
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The first field is quoted if it starts with the comment character. This keeps a leading
    # U+FEFF from being read back as a byte order mark.
    "comment": "\ufeff",
}
# Matches a line in which every quoted field is closed.
_COMPLETE_ROW_PATTERN = r'(?s)(?:[^"\r]++|"(?:[^"\\\r]++|\\.)*+")*+'


class ExportMismatchError(RuntimeError):
    """Raised when an export's row count or byte size does not match what was written."""


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export losslessly. A row that does not match the schema fails the job.

    If there is no ``LINE_BREAKS_MANIFEST``, the files are first scanned for multiline fields.
    """
    fs = Files(spark, path)
    manifest_path = f"{path}/{LINE_BREAKS_MANIFEST}"
    has_manifest = fs.is_folder(path) and fs.exists(manifest_path)
    multiline_files = (
        json.loads(fs.read_text(manifest_path))
        if has_manifest
        else find_multiline_files(spark, path)
    )

    def read(multiline: bool) -> DataFrame:
        # Spark reads both quoted and unquoted empty fields as null unless ``nullValue`` is set,
        # so use a sentinel that does not occur in the data.
        sentinel = uuid.uuid4().hex
        return spark.read.csv(
            path,
            schema,
            lineSep="\n",
            multiLine=multiline,
            nullValue=sentinel,
            mode="FAILFAST",
        )

    if not multiline_files:
        return read(False)
    # Filtering on the file name prunes files before they are opened.
    is_multiline = col("_metadata.file_name").isin(multiline_files)
    return read(False).filter(~is_multiline).union(read(True).filter(is_multiline))


def read_positional(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export with unknown types as strings, assigning column names by position."""
    return read_csv(spark, path, ", ".join(f"`{name}` STRING" for name in columns))


def find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the names of CSV files that contain multiline fields, using one parallel scan."""
    partial_rows = spark.read.text(path, lineSep="\n").filter(
        ~is_full_match(col("value"), _COMPLETE_ROW_PATTERN)
    )
    return sorted(
        name
        for (name,) in partial_rows.select("_metadata.file_name").distinct().collect()
    )


def export_csv(df: DataFrame, path: str, parts: int | None = None) -> DataFrame:
    """Write a CSV directory of ``parts`` files (default: one per partition) and read it back."""
    return _write_and_verify_csv(df.repartition(parts) if parts else df, path)


def export_csv_per_group(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Write CSV partitioned by a string column (``<column>=<value>``) and read it all back.

    Each partition is written as one file, or split into several if it is too large for one task.
    """
    exported_df = _write_and_verify_csv(
        df.hint("rebalance", partition_col), path, partition_col
    )
    return exported_df.fillna("", [partition_col]).select(*df.columns)


def copy_to_single_file(exported_df: DataFrame, folder: str, path: str) -> None:
    """Concatenate the output of ``export_csv`` into a single file at ``path``.

    The row count has already been verified, so the copy is validated by byte size.
    """
    spark = exported_df.sparkSession
    concatenate_parts(
        spark, path, exported_df.write.options(**_WRITE_OPTIONS).csv, folder
    )
    fs = Files(spark, path)
    expected = sum(fs.sizes(folder).values())
    actual = fs.size(path)
    if actual != expected:
        raise ExportMismatchError(
            f"{folder} has {expected} bytes but its copy {path} has {actual}"
        )


def export_single_text(lines: DataFrame, path: str) -> DataFrame:
    """Write the ``line`` column unchanged to a single text file at ``path`` and read it back."""
    observation = Observation()
    observed_df = lines.select("line").observe(observation, count("*").alias("rows"))
    concatenate_parts(lines.sparkSession, path, observed_df.write.text)
    exported_df = lines.sparkSession.read.text(path, lineSep="\n").toDF("line")
    return _verify_row_count(exported_df, path, observation.get["rows"])


def _write_and_verify_csv(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    spark = df.sparkSession
    fs = Files(df.sparkSession, path)
    fs.require_absent(path)
    row_text = concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    multiline_count = count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
        "breaks"
    )
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"), multiline_count)
    observed_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_cols).csv(path)
    multiline_files = (
        find_multiline_files(spark, path) if observation.get["breaks"] else []
    )
    fs.write_text(f"{path}/{LINE_BREAKS_MANIFEST}", json.dumps(multiline_files))
    return _verify_row_count(
        read_csv(spark, path, df.schema), path, observation.get["rows"]
    )


def _verify_row_count(exported_df: DataFrame, path: str, expected: int) -> DataFrame:
    if (actual := exported_df.count()) != expected:
        raise ExportMismatchError(
            f"{expected} rows were written to {path} but {actual} came back"
        )
    return exported_df
