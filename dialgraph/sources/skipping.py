"""Parquet data skipping, so a small batch can look up its keys without a full table scan.

Rows are sorted by the lookup column and written in small row groups. A batch's keys are pushed down
to the scan, where row group statistics, dictionaries and Bloom filters skip nearly all row groups
that contain none of them.

A large batch has too many keys to push down. Its lowest keys are still pushed down, and the rest
become a range predicate. When IDs increase over time, the lowest keys are late arrivals or
duplicates, and the range excludes all historical data. Rows within the range are prefiltered during
the scan, so very few non-matching rows are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from dialgraph.operators.keyed import skew_safe_join, bloom_prefilter

ROW_GROUP_ROWS = 20_000
MAX_PUSHED_KEYS = 10_000


def data_skipping_options(column: str) -> dict[str, str]:
    """Return Parquet writer options that enable data skipping on the sort column."""
    return {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(ROW_GROUP_ROWS),
        # Each pushed-down key risks a false positive, so scale the rate by the key limit.
        f"parquet.bloom.filter.fpp#{column}": str(0.01 / MAX_PUSHED_KEYS),
    }


@dataclass(frozen=True)
class Keys:
    """The distinct values of a batch's lookup column.

    ``pushed`` is a predicate matching the lowest keys. ``beyond`` is a range predicate covering the
    remaining keys, or ``None`` if there are none.
    """

    values: DataFrame
    pushed: Column
    beyond: Column | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Keys":
        """Build lookup keys from a string or integer column.

        At most ``MAX_PUSHED_KEYS + 1`` values are collected to the driver.
        """
        keys_df = df.select(column).distinct()
        keys = [
            key
            for (key,) in keys_df.orderBy(column).limit(MAX_PUSHED_KEYS + 1).collect()
        ]
        range_predicate = (
            col(column) >= keys.pop() if len(keys) > MAX_PUSHED_KEYS else None
        )
        return cls(keys_df, _null_safe_isin(column, keys), range_predicate)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by key without shuffling it. The result may include false positives."""
        return (
            df.filter(self.pushed)
            if self.beyond is None
            else bloom_prefilter(df, self.values)
        )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of the keys, using null-safe equality."""
        matched_df = df.filter(self.pushed)
        if self.beyond is None:
            return matched_df
        # Use two scans, because Parquet Bloom filters skip nothing for an IN-or-range predicate.
        range_df = bloom_prefilter(df.filter(self.beyond), self.values)
        return matched_df.union(
            skew_safe_join(range_df, self.values, self.values.columns, "left_semi")
        )


def _null_safe_isin(column: str, values: list[str | int | None]) -> Column:
    # Parsing one SQL string is much faster than passing thousands of literals to the JVM one by one.
    literals = ", ".join(_sql_literal(value) for value in values if value is not None)
    in_predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
    return in_predicate | col(column).isNull() if None in values else in_predicate


def _sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return f"{value}L"
    return (
        f"'{value}'"
        if value.isalnum()
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )
