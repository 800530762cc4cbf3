"""Size-limited, deterministic sampling of labelled texts for model training."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from dialgraph.operators.keyed import top_n_per_key


@dataclass(frozen=True)
class SampleSize:
    """Sample size limits: whole texts per label, bytes per label, and total bytes across labels."""

    texts: int
    text_bytes: int
    total_bytes: int = 256 * 2**20

    def shared_by(self, label_count: int) -> "SampleSize":
        """Return a copy with the per-label byte limit capped at an equal share of ``total_bytes``."""
        bytes_per_label = self.total_bytes // max(1, label_count)
        return replace(self, text_bytes=min(self.text_bytes, bytes_per_label))


def count_by_label(df: DataFrame) -> dict[Any, int]:
    """Return the row count for each ``label``."""
    return dict(sorted(df.groupBy("label").count().collect()))


def sample_per_label(
    df: DataFrame, counts: dict[Any, int], random_value: Column, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct rows per label, taking the lowest ``random_value`` in [0, 1).

    The label counts are used to pre-filter the scan to a small multiple of the requested size.
    """
    fractions = lit([3.0 * size / count for count in counts.values()]).cast(
        "ARRAY<DOUBLE>"
    )
    labels = lit(list(counts)).cast(ArrayType(df.schema["label"].dataType))
    fraction = try_element_at(map_from_arrays(labels, fractions), col("label"))
    candidates = df.filter(random_value < fraction).distinct()
    return top_n_per_key(candidates, ["label"], [random_value], size, "place").drop(
        "place"
    )


def limit_sample_size(examples: DataFrame, size: SampleSize) -> DataFrame:
    """Limit pre-sampled ``label`` and ``text`` rows to ``size``; ``place`` is their pseudorandom rank.

    Empty texts and texts larger than a quarter of the per-label byte limit are excluded.
    """
    byte_length = octet_length("text")
    eligible = examples.filter(byte_length.between(1, size.text_bytes // 4)).select(
        "label", "text"
    )
    ranked = top_n_per_key(
        eligible.distinct(), ["label"], [xxhash64("text")], size.texts, "place"
    )
    cumulative_bytes = F.sum(byte_length).over(
        Window.partitionBy("label").orderBy("place")
    )
    return ranked.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= size.text_bytes
    )
