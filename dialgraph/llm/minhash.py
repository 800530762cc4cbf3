"""Near-duplicate detection using MinHash LSH and the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. Sets whose MinHash signatures match in a band share a
bucket, and each is compared only with the bucket's centre, giving a star of n - 1 edges instead of
all pairs. This misses similar pairs in which neither member matches the centre, so buckets that
still span several components then get an exact search for edges between those components.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from dialgraph.algorithms.components import assign_components
from dialgraph.llm.minhash_sketch import band_keys, shingle_set, compute_signatures
from dialgraph.llm.rows import (
    flag_possible_matches,
    select_retained_rows,
    row_key,
    text_or_empty,
)
from dialgraph.llm.set_links import verify_pairs, find_cross_group_candidates
from dialgraph.llm.tasks import make_batch_udf
from dialgraph.operators.keyed import first_row_per_key, skew_safe_join
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space

_SKETCH = "STRUCT<size BIGINT, digest BINARY, buckets ARRAY<BIGINT>>"
_TEXTS_PER_STEP = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. The number of bands, each of ``band_rows`` bins, is chosen so that a pair
    exactly at the threshold shares no bucket with probability ``miss_rate``. The false negative
    rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 7
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Every match is verified against the full sets of 64-bit shingle hashes, and the threshold is
    inclusive. ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null or blank text has no shingles and matches nothing. Long texts are not truncated and cost
    eight bytes per word. Duplicate rows each produce an output row. ``component_id`` is null only
    if every ``doc_id`` in the component is null. Other columns are ignored, and empty input gives
    empty output.
    """
    return _find_components(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``near_duplicates`` component.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by row hash. Rows
    with no words are singleton components, so they are all kept.
    """
    components = _find_components(docs, similarity)
    groups = components.selectExpr(
        "key", "component_size AS group_size", "key = first AS kept"
    )
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    return select_retained_rows(docs.filter(has_words), groups).union(
        docs.filter(~has_words)
    )


def star_edges(sketches: DataFrame) -> DataFrame:
    """Build an edge from each ``set_id`` (``src``) to the smallest in its ``bucket`` (``dst``)."""
    members = sketches.select(
        col("set_id").alias("src"), explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.min("src").alias("dst"), F.count("*").alias("count")
    )
    shared_buckets = centres.filter("count > 1").drop("count")
    return skew_safe_join(members, shared_buckets, "bucket", "inner").filter(
        "src != dst"
    )


def _find_components(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's ``key`` and shingle count, with its component's ``first`` key and size."""
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    sketch_udf = make_batch_udf(
        spark, partial(_compute_sketches, similarity=similarity), _SKETCH
    )
    with scratch_space(spark, "minhash") as scratch:
        with_sketch = texts.select("key", sketch_udf(col("text")).alias("sketch"))
        sketches = scratch.save(with_sketch.select("key", "sketch.*"))
        distinct_sets = first_row_per_key(
            sketches.filter("size > 0"), ["digest"], [col("key")]
        )
        distinct_sets = scratch.save(
            distinct_sets.withColumn("set_id", monotonically_increasing_id())
        )
        groups = _group_linked_sets(distinct_sets, texts, similarity, scratch)
        digest_groups = _with_group(
            distinct_sets.select("digest", "set_id"), groups, "set_id"
        )
        grouped = scratch.save(
            skew_safe_join(sketches.drop("buckets"), digest_groups, "digest").drop(
                "digest"
            )
        )
        nulls_last = struct(col("key.doc_id").isNull(), "key")
        duplicate_groups = (
            grouped.filter("group IS NOT NULL")
            .groupBy("group")
            .agg(F.min(nulls_last)["key"].alias("first"), F.count("*").alias("members"))
            .filter("members > 1")
        )
        components = skew_safe_join(grouped, duplicate_groups, "group").select(
            "key",
            col("size").alias("n_shingles"),
            coalesce("first", "key").alias("first"),
            coalesce("members", lit(1)).alias("component_size"),
        )
        return materialize(components, "near-duplicates")


def _group_linked_sets(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign a connected component (``group``) to each set (``member``) with a verified match."""
    bucket_edges = scratch.save(star_edges(sketches))
    edges = scratch.save(bucket_edges.select("src", "dst").distinct())
    endpoints = edges.select(explode(array("src", "dst")).alias("set_id")).distinct()
    candidate_keys = scratch.save(
        sketches.select("set_id", "key", "size").join(endpoints, "set_id")
    )
    shingle_sets = scratch.save(
        _with_shingles(texts, candidate_keys, similarity.shingle_words)
    )
    verified_edges = scratch.save(verify_pairs(edges, shingle_sets, similarity.ratio))
    groups = scratch.save(assign_components(verified_edges, scratch))

    unresolved = scratch.save(_find_unresolved_candidates(bucket_edges, groups))
    cross_edges = find_cross_group_candidates(
        shingle_sets.join(unresolved, "set_id"), similarity.ratio, scratch
    )
    cross_edges, count = scratch.save_counted(
        cross_edges.join(edges, ["src", "dst"], "left_anti")
    )
    if count:
        cross_edges, count = scratch.save_counted(
            verify_pairs(cross_edges, shingle_sets, similarity.ratio)
        )
    return assign_components(cross_edges.union(groups), scratch) if count else groups


def _find_unresolved_candidates(
    bucket_edges: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each leaf's ``set_id`` and ``group`` for stars whose leaves span multiple groups."""
    leaves = _with_group(bucket_edges.select("bucket", "src"), groups, "src")
    buckets = leaves.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    unresolved = skew_safe_join(
        leaves, buckets.filter("is_mixed").select("bucket"), "bucket", "left_semi"
    )
    return unresolved.select(col("src").alias("set_id"), "group").distinct()


def _with_group(df: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    joined = skew_safe_join(df, groups.toDF(id_col, "group"), id_col)
    return joined.withColumn("group", coalesce("group", id_col))


def _with_shingles(
    texts: DataFrame, wanted: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` for the ``wanted`` keys, prefiltering most other text before the shuffle."""
    compute_shingles = partial(_compute_int64_shingle_sets, shingle_words=shingle_words)
    shingles_udf = make_batch_udf(texts.sparkSession, compute_shingles, "ARRAY<BIGINT>")
    candidates = flag_possible_matches(texts, wanted).filter("is_possible")
    matched = first_row_per_key(candidates, ["key"], [length("text")]).join(
        wanted, "key"
    )
    return matched.select("set_id", "size", shingles_udf(col("text")).alias("shingles"))


def _compute_int64_shingle_sets(
    texts: list[str], shingle_words: int
) -> list[np.ndarray]:
    return [shingle_set(text, shingle_words).view(np.int64) for text in texts]


def _compute_sketches(texts: list[str], similarity: MinHashConfig) -> list[tuple]:
    sketches = []
    for start in range(0, len(texts), _TEXTS_PER_STEP):
        batch = texts[start : start + _TEXTS_PER_STEP]
        shingle_sets = [shingle_set(text, similarity.shingle_words) for text in batch]
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.band_rows
        )
        buckets = band_keys(signatures, similarity.band_rows).view(np.int64)
        sketches += zip(
            map(len, shingle_sets), map(xxh3_128_digest, shingle_sets), buckets
        )
    return sketches
