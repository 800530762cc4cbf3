"""The watchlist of overdue borrowers: a DataFrame with one row per ``user_mobile``.

It grows with the customer base, so it is joined like any other table, without a broadcast hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_values,
    schema_of_variant,
    when,
)

from dialgraph.functions.phone import normalize_number
from dialgraph.functions.strict_json import parse_object_as_map
from dialgraph.functions.text import is_non_empty
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import OWNER


def from_listings(listings: DataFrame) -> DataFrame:
    """Return each listed number with its earliest ``listed_at``, or null if no entry has one."""
    return (
        listings.filter(is_non_empty(col(OWNER)))
        .groupBy(OWNER)
        .agg(F.min("listed_at").alias("listed_at"))
    )


def from_files(files: DataFrame) -> DataFrame:
    """Extract the numbers from uploaded JSON objects, with entry and file counts for each.

    Object keys are ignored. Malformed files are skipped entirely.
    """
    entries = parse_object_as_map(col("body"))
    return (
        files.select("file_id", explode(map_values(entries)).alias("entry"))
        .filter(schema_of_variant("entry") == "STRING")
        .select("file_id", col("entry").cast("string").alias(OWNER))
        .filter(is_non_empty(col(OWNER)))
        .groupBy(OWNER)
        .agg(count("*").alias("entry_cnt"), count_distinct("file_id").alias("file_cnt"))
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the uploaded files that do not parse as exactly one JSON object."""
    return files.filter(parse_object_as_map(col("body")).isNull())


def audit_matches(watchlist: DataFrame, edges: DataFrame) -> DataFrame:
    """Classify each listed number as ``matched``, ``misspelt`` or ``absent`` against a graph.

    A ``misspelt`` listing matches only in its normalized form (the ``plain_number`` column). Other
    lookups use exact matching, so it does not count towards exposure until it is corrected.
    """
    graph_numbers = edges.select(explode(array("src", "dst")).alias(OWNER)).distinct()
    listed = watchlist.select(OWNER, normalize_number(col(OWNER)).alias("plain_number"))
    listed = flag_listed(listed, graph_numbers, OWNER, "as_written")
    listed = flag_listed(listed, graph_numbers, "plain_number", "when_plain")
    status = when(col("as_written"), "matched").when(col("when_plain"), "misspelt")
    return listed.select(
        OWNER, "plain_number", status.otherwise("absent").alias("status")
    )


def flag_listed(
    df: DataFrame, watchlist: DataFrame, number_col: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether ``number_col`` is on the watchlist."""
    listed = watchlist.select(col(OWNER).alias(number_col), lit(True).alias(flag_col))
    return skew_safe_join(df, listed, number_col).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def filter_listed(
    df: DataFrame, watchlist: DataFrame, number_col: str = OWNER
) -> DataFrame:
    """Return the rows whose ``number_col`` value is on the watchlist."""
    return skew_safe_join(
        df, watchlist.select(col(OWNER).alias(number_col)), number_col, "left_semi"
    )
