"""Expose Parquet directories as bucketed tables so that a join shuffles only the incoming batch.

Rows are bucketed by a hash of their full key. This spreads a skewed owner's rows evenly, and unlike
the key itself the hash is never null: Spark cannot use bucketing for a null-safe join.

Spark tracks bucketing only in its catalog. The tables created here are external, so dropping them
after use leaves their files untouched.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, struct, xxhash64
from pyspark.sql.types import StructType

KEY_HASH = "_key_hash"
# Maximum incoming rows per bucket for a shuffle hash join, which avoids sorting the stored rows.
# Larger batches use a sort-merge join, which can spill to disk.
MAX_HASHED_ROWS = 1_000_000


def in_buckets(rows: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """Add ``KEY_HASH`` and repartition to one partition per bucket; no-op if the column exists."""
    if KEY_HASH in rows.columns:
        return rows
    return rows.withColumn(KEY_HASH, xxhash64(*key)).repartition(buckets, KEY_HASH)


def save_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    buckets: int,
    order: Sequence[str],
) -> None:
    """Write ``in_buckets`` output to a new directory, sorting each file by ``order`` if given."""
    sorted_writer = writer.sortBy(*order) if order else writer
    with _temp_table_name(spark) as table:
        sorted_writer.bucketBy(buckets, KEY_HASH).saveAsTable(
            table, "parquet", path=path
        )


@contextmanager
def bucketed_table(
    spark: SparkSession, folders: Sequence[str], schema: StructType, buckets: int
) -> Iterator[DataFrame]:
    """Register directories written by ``save_bucketed`` as one table, dropping it on exit."""
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}, {KEY_HASH} BIGINT, folder INT) USING parquet "
            f"PARTITIONED BY (folder) CLUSTERED BY ({KEY_HASH}) INTO {buckets} BUCKETS "
            f"LOCATION {_quote_sql_string(folders[0])}"
        )
        partition_specs = (
            f"(folder = {i}) LOCATION {_quote_sql_string(path)}"
            for i, path in enumerate(folders)
        )
        spark.sql(
            f"ALTER TABLE {table} ADD PARTITION {' PARTITION '.join(partition_specs)}"
        )
        yield spark.table(table).drop("folder")


def left_join_stored(
    batch_df: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    rows_per_bucket: float,
) -> DataFrame:
    """Left-join ``in_buckets`` output to a bucketed table, with matches in a ``stored`` struct."""
    nested_df = stored_df.select(
        KEY_HASH, struct(*stored_df.drop(KEY_HASH).columns).alias("stored")
    )
    stored_key = struct(*(col("stored")[name].alias(name) for name in key))
    # An equality predicate would become a second join key, which the table is not bucketed by.
    is_same_key = struct(*key).between(stored_key, stored_key)
    join_hint = "shuffle_hash" if rows_per_bucket <= MAX_HASHED_ROWS else "merge"
    condition = (col(KEY_HASH) == col("_their_hash")) & is_same_key
    joined_df = batch_df.hint(join_hint).join(
        nested_df.toDF("_their_hash", "stored"), condition, "left"
    )
    return joined_df.drop("_their_hash")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table = f"dialgraph_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
