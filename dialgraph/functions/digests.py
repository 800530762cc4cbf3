"""Content digests for detecting input that a job has already processed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, split, xxhash64


def content_digest(*columns: str) -> Column:
    """Aggregate rows into a digest string that depends on their content but not their order."""
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns))
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20, 0)")))


def combined_digest(digest_col: str) -> Column:
    """Aggregate per-group digests into the ``content_digest`` of all their rows."""
    row_count, hash_sum = (
        split(digest_col, ":")[index].cast("decimal(38, 0)") for index in (0, 1)
    )
    return concat_ws(":", F.sum(row_count), F.sum(hash_sum))
