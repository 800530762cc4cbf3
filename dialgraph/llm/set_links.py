"""Exact Jaccard similarity joins on sets stored as rows of ``set_id``, ``size`` and ``shingles``."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from dialgraph.operators.keyed import skew_safe_join
from dialgraph.sources.workspace import ScratchSpace


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``src``, ``dst``) set id pairs whose exact Jaccard similarity meets the threshold."""
    for side in ("dst", "src"):
        pairs = skew_safe_join(
            pairs, sets.selectExpr(f"set_id AS {side}", f"shingles AS of_{side}"), side
        )
    overlap = F.size(array_intersect("of_src", "of_dst"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("of_src"), F.size("of_dst"), threshold
    )
    return pairs.filter(is_similar).select("src", "dst")


def find_cross_group_candidates(
    sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate set id pairs, including a match for every two ``group``s that have one.

    Uses prefix and positional filtering: with shingles ordered rarest first, the overlap of two
    sets is at most the number each has ``left`` from their first common shingle onward (Xiao et
    al., "Efficient similarity joins", 2008). Texts that share only boilerplate are therefore never
    paired. The bound depends only on a set's ``shape`` (``size`` and ``left``), so it is checked
    between shapes before individual sets are joined. Pairs with compatible shapes are then pruned
    by their parity bitmaps, which distinguish edits at the same positions in a text from the same
    number of edits at different positions.
    """
    entries = scratch.save(_select_prefix_shingles(sets, threshold))
    group_bounds = F.min("set.group").alias("least"), F.max("set.group").alias("most")
    cross_group_shingles = (
        entries.groupBy("shingle")
        .agg(*group_bounds)
        .filter("least < most")
        .select("shingle")
    )
    entries, entry_count = scratch.save_counted(
        skew_safe_join(entries, cross_group_shingles, "shingle", "left_semi")
    )
    if not entry_count:
        return entries.selectExpr("set.set_id AS src", "set.set_id AS dst")
    shapes = entries.groupBy("shingle", "shape").agg(*group_bounds)
    other_shapes = shapes.toDF("shingle", "other", "other_least", "other_most")
    sizes = col("shape.size"), col("other.size")
    compatible_shapes = (
        skew_safe_join(shapes, other_shapes, "shingle", "inner")
        .filter("shape <= other AND (least < other_most OR other_least < most)")
        .filter(
            _meets_jaccard_threshold(
                least("shape.left", "other.left"), *sizes, threshold
            )
        )
    )
    probes = skew_safe_join(entries, compatible_shapes, ["shingle", "shape"], "inner")
    probes = probes.filter("set.group != other_least OR set.group != other_most")
    pair_ids = col("set.set_id"), col("partner.set_id")
    return (
        skew_safe_join(
            probes,
            entries.toDF("shingle", "other", "partner"),
            ["shingle", "other"],
            "inner",
        )
        .filter("set.group != partner.group")
        .filter(
            _meets_jaccard_threshold(
                _overlap_upper_bound(col("set"), col("partner")), *sizes, threshold
            )
        )
        .select(greatest(*pair_ids).alias("src"), least(*pair_ids).alias("dst"))
        .distinct()
    )


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first shared with a similar set.

    Sets with the same group and size that differ only in globally unique shingles are equally
    similar to every other set, so they are deduplicated to one representative.
    """
    exploded = sets.select(
        "set_id", "group", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = exploded.groupBy("shingle").count().filter("count > 1")
    by_frequency_desc = sort_array(collect_list(struct("count", "shingle")), asc=False)
    shared_count = F.size("common")
    remaining = col("pos") + 1
    return (
        skew_safe_join(exploded, shared_shingles, "shingle", "inner")
        .groupBy("set_id", "group", "size")
        .agg(by_frequency_desc["shingle"].alias("common"))
        .filter(
            _meets_jaccard_threshold(shared_count, col("size"), shared_count, threshold)
        )
        .groupBy("group", "size", "common")
        .agg(F.min("set_id").alias("set_id"))
        .withColumn(
            "set",
            struct(
                "set_id", "group", shared_count.alias("count"), _parity_bitmap("common")
            ),
        )
        .select("set", "size", posexplode("common").alias("pos", "shingle"))
        .filter(_meets_jaccard_threshold(remaining, col("size"), remaining, threshold))
        .select(
            "shingle", struct("size", remaining.alias("left")).alias("shape"), "set"
        )
    )


def _parity_bitmap(shingles_col: str) -> Column:
    """Build a 512-bit bitmap in which each shingle flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the number of differing shingles.
    """
    flip_expr = (
        "bits ^ if(shingle >> 6 & 7 = word, shiftleft(1L, int(shingle & 63)), 0L)"
    )
    word_expr = f"aggregate({shingles_col}, 0L, (bits, shingle) -> {flip_expr})"
    return expr(f"transform(sequence(0, 7), word -> {word_expr})").alias("parity")


def _overlap_upper_bound(first: Column, second: Column) -> Column:
    bit_diffs = (
        bit_count(first["parity"][i].bitwiseXOR(second["parity"][i])) for i in range(8)
    )
    return shiftright(first["count"] + second["count"] - sum(bit_diffs), 1)


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Evaluate ``overlap / (size + other_size - overlap) >= threshold`` in integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= (size.cast("long") + other_size) * numerator
    )
