"""Readers for the Parquet tables in a data directory, and SQL views over DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dialgraph import schemas
from dialgraph.sources.files import is_input_smaller_than

# Each table is stored as a file or directory named ``<name>.parquet``.
TABLES = {
    "dump_lines": schemas.LINES,
    "dump_profiles": schemas.DUMP_PROFILES,
    "call_records": schemas.CALLS,
    "sms_records": schemas.MESSAGES,
    "call_edges": schemas.EDGES,
    "edge_lines": schemas.LINES,
    "vertex_lines": schemas.LINES,
    "overdue_numbers": schemas.LISTINGS,
    "overdue_files": schemas.WATCHLIST_FILES,
    "applicant_calls": schemas.CALLS,
    "applicant_sms": schemas.MESSAGES,
    "applicant_reviews": schemas.REVIEWS,
}

_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_parallel(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with enough partitions to parallelize expensive per-row work.

    A table too small to give every core an input split is repartitioned by its first column, which
    must be unique. Larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = is_input_smaller_than(df, num_cores * _MIN_SPLIT_BYTES)
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one of ``TABLES`` as a stream of Parquet files, oldest first."""
    # The stream reader accepts a single file only as a glob pattern, hence the braces.
    return (
        spark.readStream.schema(TABLES[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{data_dir}/{{{table_name}}}.parquet")
    )


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def table_counts(**tables: DataFrame) -> DataFrame:
    """Return the row count of each named DataFrame."""
    count_dfs = [
        df.agg(lit(name).alias("table_name"), count("*").alias("row_cnt"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)
