"""Helpers for identifying rows and passing input columns through operators without name conflicts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from dialgraph.operators.keyed import first_row_per_key

MAX_BLOOM_FILTER_WORDS = 1 << 21


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_key(*extra_columns: Column) -> Column:
    """Build a non-null key from ``doc_id`` and a content hash that distinguishes rows sharing an id."""
    content_hash = xxhash64(
        text_or_empty(), *extra_columns, *(column.isNull() for column in extra_columns)
    )
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content"))


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name conflicts, and add ``columns``."""
    return docs.select(struct("*").alias("row"), *_named(columns))


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or overwriting ``columns``."""
    new_columns = dict(zip(columns, _named(columns)))
    row_columns = [
        new_columns.pop(name.lower(), col("row").getField(name).alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_columns, *new_columns.values())


def flag_possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``is_possible``, which is false only if the row's ``key`` is not among the stored keys.

    This keeps most texts out of a shuffle. It uses a blocked Bloom filter with a capped size: with
    hundreds of millions of keys the filter saturates, which affects performance but not correctness.
    """
    word_index = pmod(
        xxhash64("key"), lit(min(MAX_BLOOM_FILTER_WORDS, 1 + keys.count() // 4))
    )
    key_mask = expr(
        " | ".join(f"shiftleft(1L, hash(key, {seed}) & 63)" for seed in range(3))
    )
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        bit_or(key_mask).alias("bits")
    )
    probed = df.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    is_possible = key_mask.bitwiseAND(col("bits")).eqNullSafe(key_mask)
    return probed.select(*df.columns, is_possible.alias("is_possible"))


def select_retained_rows(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using the ``key``, ``group_size`` and ``kept`` columns of ``groups``.

    Only possible duplicates are shuffled, and rows with the same key are deduplicated beforehand,
    using their other columns as the tiebreaker.
    """
    flagged = flag_possible_matches(
        pack_row(docs, key=row_key()), groups.filter("group_size > 1")
    )
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    deduplicated = first_row_per_key(
        flagged.filter("is_possible").withColumn("rest", tiebreaker),
        ["key"],
        [col("rest")],
    )
    retained = deduplicated.join(groups.filter("kept").select("key").distinct(), "key")
    return unpack_row(
        flagged.filter("NOT is_possible").select("row").union(retained.select("row"))
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that task retries get the same result."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
