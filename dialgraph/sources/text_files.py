"""Readers that load text files as lines with IDs or as one row per file."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    shiftleft,
    shiftrightunsigned,
    url_decode,
    xxhash64,
)

from dialgraph.sources.files import input_paths

# A ``line_id`` is the file's base ID plus a position that increases within the file. Base IDs are
# 2^42 apart, which supports up to ``MAX_FILES`` files of 4 TB each.
_POSITION_BITS = 42
MAX_FILES = 2 ** (63 - _POSITION_BITS)

# Sort column added to lines whose IDs are assigned on arrival. It takes precedence over ``line_id``.
FILE_ORDER = "file_order"

# A whole-file read loads the file as one value in one task, and parsing it takes many times the
# file's size in memory.
MAX_WHOLE_FILE_BYTES = 128 * 2**20

_ROWS_PER_PARTITION = 2**33
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


class FileTooLarge(ValueError):
    """Raised when a file is too large to read as a single value."""


def read_lines(spark: SparkSession, path: str, first_file_index: int = 0) -> DataFrame:
    """Read a file, directory or glob in one pass as ``line_id``, ``file_name`` and ``line``.

    ``line_id`` is unique but not consecutive, and is ordered by file path and then by position in
    the file. ``first_file_index`` offsets the file numbering by the number of files read earlier.
    """
    raw_df = spark.read.text(path)
    if first_file_index + len(raw_df.inputFiles()) > MAX_FILES:
        raise ValueError(f"lines can be numbered across {MAX_FILES} files at most")
    file_index = row_number().over(Window.orderBy("file_path")).cast("bigint") + (
        first_file_index - 1
    )
    base_ids_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path")
        .withColumn("base", shiftleft(file_index, _POSITION_BITS))
    )
    return _with_line_ids(
        _with_file_metadata(raw_df).join(broadcast(base_ids_df), "file_path"),
        col("base"),
    )


def file_patterns(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file name in a directory or glob to an escaped glob that matches only that file."""
    paths = input_paths(spark.read.text(path))
    patterns = {
        file.rpartition("/")[2]: _GLOB_METACHARACTERS.sub(r"\\\g<0>", file)
        for file in paths
    }
    if len(patterns) < len(paths):
        raise ValueError(f"several files in {path} have the same name")
    return patterns


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from incoming text files. Call ``assign_batch_line_ids`` on each micro-batch."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return _with_file_metadata(reader.text(path))


def assign_batch_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``line_id`` to a micro-batch of lines, unless the column already exists.

    A file's base ID is a hash of its path. ``FILE_ORDER`` holds the path itself, so lines sort in
    the same order as with ``read_lines`` regardless of when their files arrive.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    base_id = shiftrightunsigned(xxhash64("file_path"), 2)
    return _with_line_ids(lines_df, base_id, col("file_path").alias(FILE_ORDER))


def read_whole_files(
    spark: SparkSession, path: str, max_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read each file as one row with ``file_id`` (its path) and ``body``.

    File sizes are checked from the listing first, so a file larger than ``max_bytes`` is rejected
    before any file is opened. For compressed files, the limit applies to the compressed size.
    """
    files_df = spark.read.format("binaryFile").load(path).select("length", "path")
    if (
        largest := files_df.filter(col("length") > max_bytes)
        .orderBy(desc("length"))
        .first()
    ):
        raise FileTooLarge(
            f"{largest.path} has {largest.length:,} bytes, and a file that is read whole may have "
            f"{max_bytes:,}; upload it as several files, or raise max_bytes and executor memory"
        )
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_id"), col("value").alias("body")
    )


def read_dumps_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with full schema inference. Meant for exploration, as it takes two passes."""
    return spark.read.json(path, allowSingleQuotes=False)


def _with_file_metadata(raw_df: DataFrame) -> DataFrame:
    # Spark URL-encodes file names but leaves plus signs literal, so escape them before decoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return raw_df.select(
        "_metadata.file_path",
        file_name.alias("file_name"),
        "_metadata.file_block_start",
        col("value").alias("line"),
    )


def _with_line_ids(
    lines_df: DataFrame, base_id: Column, *extra_cols: Column
) -> DataFrame:
    # A block has no more lines than bytes, so its positions never overlap the next block's.
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    block_start = col("file_block_start")
    position = block_start + (block_start > 0).cast("bigint") + row_index
    return lines_df.select(
        (base_id + position).alias("line_id"), "file_name", "line", *extra_cols
    )
