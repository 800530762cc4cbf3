"""Validating readers for edge and vertex CSV exports, which may contain malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    format_string,
    from_csv,
    get,
    inline,
    lower,
    split,
    when,
)

from dialgraph.functions.text import parse_integer, is_full_match
from dialgraph.schemas import VERTEX_FIELDS, VERTEX_TOTALS
from dialgraph.sources.text_files import read_lines

# Two distinct, non-empty phone numbers, followed by the total duration in seconds and the call
# count, both positive integers of at most ten digits.
_EDGE_LINE_PATTERN = r"([^,]++),(?!\1,)[^,]++(?:,(?=0*[1-9])[0-9]{1,10}){2}"


def is_edge_line() -> Column:
    """Check whether the ``line`` column is a valid edge. Quotes are treated as literal text."""
    return is_full_match(col("line"), _EDGE_LINE_PATTERN)


def parse_edges(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid lines into typed edges. With ``strict``, a malformed line fails the job."""
    is_valid = is_edge_line()
    if strict:
        error_message = format_string("bad edge line %s in %s", "line_id", "file_name")
        is_valid = assert_true(is_valid, error_message).isNull()
    fields = split("line", ",")
    return lines_df.filter(is_valid).select(
        get(fields, 0).alias("src"),
        get(fields, 1).alias("dst"),
        get(fields, 2).try_cast("bigint").alias("calltime_sum"),
        get(fields, 3).try_cast("bigint").alias("calltime_cnt"),
    )


def rejected_edge_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines that ``parse_edges`` drops."""
    return lines_df.filter(~is_edge_line())


def split_vertex_fields(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split lines with exactly 15 fields into string columns, dropping all other lines.

    Columns are named by position, and empty fields become null.
    """
    csv_schema = ", ".join(f"{name} STRING" for name in (*VERTEX_FIELDS, "misshapen"))
    fields = from_csv("line", csv_schema, {"columnNameOfCorruptRecord": "misshapen"})
    return (
        lines_df.filter(col("line").contains(","))
        .select(*passthrough_cols, inline(array(fields)))
        .filter(col("misshapen").isNull())
        .drop("misshapen")
    )


def parse_vertices(lines_df: DataFrame) -> DataFrame:
    """Split lines with ``split_vertex_fields`` and cast the fields to their types.

    A non-integer total becomes null, and its row is kept.
    """
    flag = lower("file_people")
    typed_cols = {name: parse_integer(col(name)) for name in VERTEX_TOTALS}
    typed_cols["file_people"] = when(flag.isin("true", "false"), flag == "true")
    return split_vertex_fields(lines_df).withColumns(typed_cols)


def read_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a directory or glob of CSV files and parse them with ``parse_edges``."""
    return parse_edges(read_lines(spark, path), strict)


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob of CSV files and parse them with ``parse_vertices``."""
    return parse_vertices(read_lines(spark, path))
