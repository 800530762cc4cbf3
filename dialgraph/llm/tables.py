"""Schemas and a reader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

# Each table is stored as a file or directory named ``<name>.parquet``.
TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` with its declared schema, ignoring any extra columns in the files."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
