"""Skew-resistant per-key operations, for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of entries collected into one array, which a single task has to hold and sort.
MAX_LIST_LENGTH = 5_000_000
# Maximum number of rows (two integers each) that ``bloom_prefilter`` broadcasts, for any key count.
SIEVE_WORDS = 1 << 21


class ListTooLong(ValueError):
    """Raised when a key has too many rows to collect into an array."""


def validate_list_lengths(
    df: DataFrame, key: str, max_length: int, alternative: str
) -> None:
    """Raise ``ListTooLong`` rather than truncate if any key exceeds ``max_length`` rows.

    Counts are partially aggregated before the shuffle, so this is safe for a key of any size. The
    error message omits the key value because it is personal data.
    """
    (max_count,) = df.groupBy(key).count().agg(F.max("count")).first()
    if (max_count or 0) > max_length:
        raise ListTooLong(
            f"one {key} has {max_count:,} entries, and a list in one row may have {max_length:,}; "
            f"{alternative} returns all of them without that limit"
        )


def list_length_histogram(df: DataFrame, key: str) -> DataFrame:
    """Build a histogram of list lengths (rows per key) in power-of-two buckets."""
    bucket = expr("shiftleft(1L, length(bin(count)) - 1)").alias("min_length")
    return (
        df.groupBy(key)
        .count()
        .groupBy(bucket)
        .agg(
            F.max("count").alias("max_length"),
            count("*").alias("list_cnt"),
            F.sum("count").alias("entry_cnt"),
            count_if(col("count") > MAX_LIST_LENGTH).alias("too_long_cnt"),
        )
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark applies the limit before the shuffle as well, so a hot key sends at
    most ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, treating null keys as equal."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def with_previous(df: DataFrame, key: str, period: Column) -> DataFrame:
    """Add ``previous``: the preceding ``item`` of the same key in ascending order, or null.

    A window per key would sort a hot key in one task. Instead, each key is partitioned by
    ``period``, which must be non-decreasing in ``item``, and only the last item of each period is
    carried over to the next. The input is scanned twice.
    """
    df = df.select(key, "item", period.alias("period"))
    last_per_period = df.groupBy(key, "period").agg(F.max("item").alias("item"))
    previous_period_item = lag("item").over(Window.partitionBy(key).orderBy("period"))
    carryover_rows = last_per_period.withColumns(
        {"item": previous_period_item, "is_carried": lit(True)}
    )
    previous = lag("item").over(Window.partitionBy(key, "period").orderBy("item"))
    return (
        df.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn("previous", previous)
        .filter("is_carried IS NULL")
        .select(key, "item", "previous")
    )


def with_preceding_weight_sum(
    df: DataFrame, keys: Sequence[str], cell: Column, order: str, weight: Column
) -> DataFrame:
    """Add ``weight_before``: each key's exclusive running weight, sorted by ``cell`` and ``order``.

    A window per key would sort all its rows in one task. Instead, the per-key window covers only
    cell totals, and each cell's rows are sorted separately. The input is scanned twice.
    """
    df = df.withColumn("_cell", cell)
    cell_keys = [*keys, "_cell"]
    total = col("_total")
    cell_totals = df.groupBy(*cell_keys).agg(F.sum(weight).alias("_total"))
    cell_offset = F.sum(total).over(Window.partitionBy(*keys).orderBy("_cell")) - total
    offset_in_cell = (
        F.sum(weight).over(Window.partitionBy(*cell_keys).orderBy(order)) - weight
    )
    with_offsets = skew_safe_join(
        df,
        cell_totals.select(*cell_keys, cell_offset.alias("weight_before")),
        cell_keys,
        "inner",
    )
    return with_offsets.withColumn(
        "weight_before", col("weight_before") + offset_in_cell
    ).drop("_cell")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match a row of ``keys_df`` on all its columns, plus some false positives.

    ``df`` is not shuffled and keeps its partitioning. The Bloom filter is a table of 64-bit words,
    with each key setting three bits in one word. The false positive rate is about 1% at ten million
    keys and grows with the key count; there are no false negatives. Null keys are treated as
    equal.
    """
    key_cols = (col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    key_hash = xxhash64(*key_cols)
    word_index = pmod(shiftright(key_hash, 18), lit(SIEVE_WORDS))
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def skew_safe_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` on potentially skewed keys, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides have their own
    shuffle and nothing downstream relies on it. A plain join shares its shuffle with any adjacent
    aggregate or join on the same key, which leaves a hot key in one task. Adding a hash specific to
    this join gives it its own partitioning and a cheap sort key. Small tables are still broadcast,
    based on their runtime size.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_their_{key}" for key in left_keys]
    seed = xxhash64(lit(" ".join([*df.columns, how, *table.columns])))
    condition = [xxhash64(seed, *left_keys) == xxhash64(seed, *right_keys)]
    condition += [
        col(left).eqNullSafe(col(right)) for left, right in zip(left_keys, right_keys)
    ]
    right_df = table.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return df.join(right_df, condition, how).drop(*right_keys)
