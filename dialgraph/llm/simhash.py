"""Near-duplicate document detection using SimHash (Charikar, 2002) and a Gray-order index."""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct
from xxhash import xxh64_intdigest

from dialgraph.algorithms.components import assign_components
from dialgraph.llm.gray_index import PAGE_SIZE, find_spanning_links
from dialgraph.llm.rows import select_retained_rows, row_key, text_or_empty
from dialgraph.llm.slabs import pieces
from dialgraph.llm.tasks import make_batch_udf
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.sources.workspace import materialize, scratch_space

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``component_size`` per row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; no link is
    missed. ``component_id`` is the smallest ``doc_id`` in the connected component.

    A null or blank text has fingerprint 0, which is linked like any other. Long texts are hashed in
    full. Duplicate rows each produce an output row. ``component_id`` is null only if every
    ``doc_id`` in the component is null. Other columns are ignored, and empty input produces empty
    output.
    """
    return _find_components(docs, shingle_words, max_distance, page_size).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` component.

    The row with the smallest ``doc_id`` is kept, nulls last; a row hash breaks ties.
    """
    components = _find_components(docs, shingle_words, max_distance, PAGE_SIZE)
    groups = components.selectExpr(
        "key", "component_size AS group_size", "key = first AS kept"
    )
    return select_retained_rows(docs, groups)


def compute_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a BIGINT: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for _, piece in pieces(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + piece.encode().lower().split()
        )
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    if words and not shingle_count:
        return compute_fingerprint(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def _compute_fingerprints(texts: list[str], shingle_words: int) -> list[int]:
    return [compute_fingerprint(text, shingle_words) for text in texts]


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's ``key`` and fingerprint, with its component's ``first`` key and size."""
    spark = docs.sparkSession
    simhash_udf = make_batch_udf(
        spark, partial(_compute_fingerprints, shingle_words=shingle_words), "BIGINT"
    )
    with scratch_space(spark, "simhash") as scratch:
        rows = scratch.save(
            docs.select(
                row_key().alias("key"), simhash_udf(text_or_empty()).alias("code")
            )
        )
        # Exact duplicates share a fingerprint, so they need only one index entry.
        links = find_spanning_links(
            rows.select("code").distinct(), max_distance, scratch, page_size
        )
        groups = assign_components(links, scratch).toDF("code", "group")
        grouped = skew_safe_join(rows, groups, "code").withColumn(
            "group", coalesce("group", "code")
        )
        grouped = scratch.save(grouped)
        nulls_last = struct(col("key.doc_id").isNull(), "key")
        duplicate_groups = (
            grouped.groupBy("group")
            .agg(F.min(nulls_last)["key"].alias("first"), count("*").alias("size"))
            .filter("size > 1")
        )
        components = skew_safe_join(grouped, duplicate_groups, "group").select(
            "key",
            col("code").alias("fingerprint"),
            coalesce("first", "key").alias("first"),
            coalesce("size", lit(1)).alias("component_size"),
        )
        return materialize(components, "near-duplicates")
