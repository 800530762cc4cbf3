"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

A text's fingerprint is its length and, for a few bases, the sum of ``byte * base ** position``
modulo a prime (Karp and Rabin, 1987). Since ``H(a + b) = H(a) + base ** len(a) * H(b)``, the chunks
of a very large text can be hashed in separate tasks and summed in any order.
"""

from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dialgraph.llm.rows import (
    flag_possible_matches,
    select_retained_rows,
    pack_row,
    row_key,
    text_or_empty,
    unpack_row,
)
from dialgraph.llm.tasks import Batches, make_batch_udf, map_batches
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space

# Each chunk of a group's canonical text is replicated once per this many group members.
_MEMBERS_PER_SALT = 64
_CHUNKS_PER_BATCH = 256


@dataclass(frozen=True)
class PolynomialHashConfig:
    """Chunking and hashing settings. Defaults use a Mersenne prime and primitive roots of it."""

    chunk_bytes: int = 1 << 16
    modulus: int = 2**31 - 1
    bases: tuple[int, ...] = (742_938_285, 950_706_376, 1_226_874_159)

    def __post_init__(self):
        if (
            not 0 < 255 * self.chunk_bytes * self.modulus < 2**63
            or self.modulus > 2**31
        ):
            raise ValueError(
                "the sums of such chunks and such a modulus do not fit 64 bits"
            )

    def terms(self, chunk: bytes, offset: int = 0) -> list[int]:
        """Return a chunk's fingerprint terms: its length and its hashes shifted by ``offset``."""
        sums = _compute_base_powers(self)[:, : len(chunk)] @ np.frombuffer(
            chunk, np.uint8
        ).astype(np.int64)
        shifts = (pow(base, offset, self.modulus) for base in self.bases)
        return [
            len(chunk),
            *(h * shift % self.modulus for h, shift in zip(sums.tolist(), shifts)),
        ]

    def terms_of_chunks(self, chunks: list[dict | None]) -> list[list[int] | None]:
        return [chunk and self.terms(**chunk) for chunk in chunks]


def find_exact_duplicates(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Return every row with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Rows are grouped when their texts are byte-identical; a fingerprint match alone is not enough.
    The row with the largest ``doc_id`` is kept, and ``keep_id`` is that id.

    Null text is treated as empty, and long texts are compared in full. A null ``doc_id`` sorts
    lowest. Identical rows are each counted and returned, and exactly one row per group is kept even
    if ids tie. Existing columns with the output names are replaced. Empty input gives empty output.
    """
    return unpack_row(
        _group_duplicates(docs, polynomial),
        keep_id=col("keep_id"),
        group_size=col("group_size"),
        kept=col("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, polynomial: PolynomialHashConfig = PolynomialHashConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all input columns."""
    return select_retained_rows(
        docs, _group_duplicates(docs.select("doc_id", "text"), polynomial)
    )


def _group_duplicates(docs: DataFrame, polynomial: PolynomialHashConfig) -> DataFrame:
    texts = pack_row(docs, key=row_key(), chunk=text_or_empty().cast("binary"))
    with scratch_space(docs.sparkSession, "exact-duplicates") as scratch:
        rows = _compute_fingerprints(texts, polynomial, scratch)
        canonical_keys = _resolve_canonical_keys(
            texts.drop("row"), rows, polynomial, scratch
        )
        assigned = skew_safe_join(rows.drop("fingerprint"), canonical_keys, "key")
        assigned = scratch.save(
            assigned.withColumn("leader", coalesce("leader", "key"))
        )
        canonical_serial = when(col("key") == col("leader"), col("serial"))
        duplicate_groups = (
            assigned.groupBy("leader")
            .agg(count("*").alias("size"), F.min(canonical_serial).alias("kept_serial"))
            .filter("size > 1")
        )
        result = skew_safe_join(assigned, duplicate_groups, "leader").select(
            "row",
            "key",
            col("leader.doc_id").alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (coalesce("kept_serial", "serial") == col("serial")).alias("kept"),
        )
        return materialize(result, "exact-duplicates")


def _compute_fingerprints(
    texts: DataFrame, polynomial: PolynomialHashConfig, scratch: ScratchSpace
) -> DataFrame:
    """Replace each row's text with a ``fingerprint`` and add a unique ``serial``.

    Single-chunk texts are hashed without a shuffle. Longer texts are split across tasks.
    """
    terms_udf = make_batch_udf(
        texts.sparkSession, polynomial.terms_of_chunks, "ARRAY<BIGINT>"
    )
    is_long = F.length("chunk") > polynomial.chunk_bytes
    rows, long_count = scratch.save_measured(
        texts.select(
            col("row").dropFields("text").alias("row"),
            "key",
            monotonically_increasing_id().alias("serial"),
            terms_udf(when(~is_long, struct("chunk"))).alias("fingerprint"),
        ),
        count_if(col("fingerprint").isNull()),
    )
    if not long_count:
        return rows
    chunks = _split_into_chunks(
        texts.filter(is_long).drop("row"), polynomial.chunk_bytes
    ).distinct()
    hashed = chunks.select("key", terms_udf(struct("chunk", "offset")).alias("terms"))
    length, *sums = (F.sum(col("terms")[i]) for i in range(len(polynomial.bases) + 1))
    combined = array(length, *(total % polynomial.modulus for total in sums))
    long_fingerprints = scratch.save(
        hashed.groupBy("key").agg(combined.alias("combined"))
    )
    fingerprint = coalesce("fingerprint", "combined")
    return (
        skew_safe_join(rows, long_fingerprints, "key")
        .withColumn("fingerprint", fingerprint)
        .drop("combined")
    )


def _resolve_canonical_keys(
    texts: DataFrame,
    rows: DataFrame,
    polynomial: PolynomialHashConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Map each key that shares a fingerprint to the largest key with identical text (``leader``).

    On a hash collision, keys that differ from the canonical text are regrouped and compared again.
    """
    unresolved = rows.select("key", "fingerprint")
    confirmed = []
    mismatch_count = None
    while mismatch_count != 0:
        groups = unresolved.groupBy("fingerprint").agg(
            F.max("key").alias("leader"), count("*").alias("size")
        )
        members = skew_safe_join(
            unresolved, groups.filter("size > 1"), "fingerprint", "inner"
        )
        members = scratch.save(members.distinct())
        candidates = (
            flag_possible_matches(texts, members)
            .filter("is_possible")
            .drop("is_possible")
        )
        # A shuffle hash join streams the texts, whereas a sort-merge join would sort them.
        member_keys = members.drop("fingerprint").hint("shuffle_hash")
        member_texts = skew_safe_join(candidates, member_keys, "key", "inner")
        chunks = scratch.save(_split_into_chunks(member_texts, polynomial.chunk_bytes))
        mismatched, mismatch_count = scratch.save_counted(_find_mismatched_keys(chunks))
        confirmed.append(
            members.join(mismatched, "key", "left_anti").select("key", "leader")
        )
        unresolved = members.join(mismatched, "key", "left_semi").select(
            "key", "fingerprint"
        )
    return reduce(DataFrame.unionByName, confirmed)


def _find_mismatched_keys(chunks: DataFrame) -> DataFrame:
    """Find keys whose chunks differ from the canonical text's, salting the join to avoid skew."""
    num_salts = ceil(col("size") / _MEMBERS_PER_SALT)
    is_canonical = col("key") == col("leader")
    expected = chunks.filter(is_canonical).select(
        "leader", "offset", "chunk", num_salts.alias("salts")
    )
    salted = expected.distinct().select(
        "leader",
        "offset",
        col("chunk").alias("expected"),
        explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
    )
    actual = chunks.filter(~is_canonical).withColumn(
        "salt", pmod(xxhash64("key"), num_salts)
    )
    joined = skew_safe_join(actual, salted, ["leader", "offset", "salt"], "inner")
    return joined.filter("chunk != expected").select("key").distinct()


def _split_into_chunks(texts: DataFrame, size: int) -> DataFrame:
    """Split the ``chunk`` column into rows of at most ``size`` bytes, each with its ``offset``."""

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            buffers = [text.as_buffer() for text in batch["chunk"]]
            splits = [
                (row, pos)
                for row, text in enumerate(buffers)
                for pos in range(0, len(text), size)
            ]
            for start in range(0, len(splits), _CHUNKS_PER_BATCH):
                rows, offsets = zip(*splits[start : start + _CHUNKS_PER_BATCH])
                chunks = [
                    buffers[row][pos : pos + size].to_pybytes()
                    for row, pos in zip(rows, offsets)
                ]
                passthrough = batch.drop_columns("chunk").take(list(rows))
                yield passthrough.append_column("chunk", chunks).append_column(
                    "offset", list(offsets)
                )

    template = texts.select(*texts.drop("chunk").columns, "chunk", expr("0L AS offset"))
    return map_batches(texts, split_batches, template.schema)


@lru_cache(maxsize=4)
def _compute_base_powers(polynomial: PolynomialHashConfig) -> np.ndarray:
    """Return the modular powers of each base for every byte position in a chunk."""
    bases = polynomial.bases
    modulus = polynomial.modulus
    powers = np.ones((len(bases), 1), np.int64)
    while (num_powers := powers.shape[1]) < polynomial.chunk_bytes:
        shifts = [[pow(base, num_powers, modulus)] for base in bases]
        powers = np.hstack([powers, powers * shifts % modulus])
    return powers
