"""Collocation extraction: find frequent phrases whose parts rarely occur separately."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from dialgraph.llm.phrase_counts import PhraseCountConfig, find_frequent_phrases
from dialgraph.operators.keyed import skew_safe_join, top_n_per_key

MAX_SCORE = 1_000_000
NESTED_PERCENT = 80
DEFAULT_TOP_K = 2000

_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


def find_top_collocations(
    docs: DataFrame,
    config: PhraseCountConfig = PhraseCountConfig(),
    top: int = DEFAULT_TOP_K,
    nested_percent: int = NESTED_PERCENT,
) -> DataFrame:
    """Return the best ``top`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Score ties are broken by descending count, then by phrase in ascending UTF-8 byte order.
    Languages with no frequent phrases produce no rows. See ``find_frequent_phrases`` for the
    handling of nulls, long texts, duplicate rows, extra columns and empty input.
    """
    phrases = find_frequent_phrases(docs, config)
    sort_order = [desc("score"), desc("count"), col("phrase")]
    # Rank within salted buckets first to avoid sending all of a language's phrases to one task.
    num_buckets = math.isqrt(phrases.count() // top) + 1
    salt = pmod(xxhash64("phrase"), lit(num_buckets))
    top_per_bucket = top_n_per_key(
        score_phrases(phrases, nested_percent), ["lang", salt], sort_order, top, "rank"
    )
    return top_n_per_key(top_per_bucket, ["lang"], sort_order, top, "rank")


def score_phrases(
    phrases: DataFrame, nested_percent: int = NESTED_PERCENT
) -> DataFrame:
    """Score each multi-word phrase by its minimum Dice coefficient over all two-way splits.

    Takes the output of ``find_frequent_phrases``. Adds ``cut`` (the split position in words),
    ``head_count`` and ``tail_count`` for the two parts, ``score`` (scaled to ``MAX_SCORE`` and
    rounded down) and the language's ``word_count``. Ties go to the earliest split. A phrase is
    dropped if a single frequent left or right extension accounts for at least ``nested_percent`` of
    its occurrences. Checking one-word extensions is enough, as longer ones cannot be more frequent.
    """
    words = split("phrase", " ")
    candidates = phrases.filter(size(words) > 1)
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    part_spans = {"head": (lit(1), col("cut")), "tail": (col("cut") + 1, size(words))}
    for part, span in part_spans.items():
        part_counts = phrases.selectExpr(
            "lang", "phrase AS part", f"count AS {part}_count"
        )
        splits = splits.withColumn("part", array_join(F.slice(words, *span), " "))
        splits = skew_safe_join(splits, part_counts, ["lang", "part"], "inner").drop(
            "part"
        )
    denominator = _as_decimal("head_count") + _as_decimal("tail_count")
    score = call_function(
        "div", _as_decimal("count") * (2 * MAX_SCORE), denominator
    ).alias("score")
    weakest_split = F.min(struct(score, "cut", "head_count", "tail_count")).alias(
        "weakest"
    )
    scored = (
        splits.groupBy(*phrases.columns)
        .agg(weakest_split)
        .select(*phrases.columns, "weakest.*")
    )

    is_nested = _as_decimal("longer") * 100 >= _as_decimal("count") * nested_percent
    scored = scored.join(
        _compute_max_extension_counts(phrases), _PHRASE_KEY_COLUMNS, "left"
    )
    non_nested = scored.filter(col("longer").isNull() | ~is_nested).drop("longer")
    word_counts = phrases.filter("phrase = ''").selectExpr(
        "lang", "count AS word_count"
    )
    return skew_safe_join(non_nested, word_counts, "lang", "inner")


def _compute_max_extension_counts(phrases: DataFrame) -> DataFrame:
    """Return the maximum count among each phrase's one-word extensions as ``longer``."""
    words = split("phrase", " ")
    subphrases = (
        array_join(F.slice(words, start, size(words) - 1), " ") for start in (1, 2)
    )
    return (
        phrases.filter(size(words) > 2)
        .select("lang", explode(array(*subphrases)).alias("phrase"), "count")
        .groupBy(*_PHRASE_KEY_COLUMNS)
        .agg(F.max("count").alias("longer"))
    )


def _as_decimal(column_name: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return col(column_name).cast("decimal(19, 0)")
