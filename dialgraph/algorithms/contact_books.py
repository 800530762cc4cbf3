"""Find subscribers with similar contact books, such as a borrower returning under a new number."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from dialgraph.functions.phone import STRICT_MOBILE
from dialgraph.operators.calls import has_person_peer
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import OWNER, PEER
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space

# A contact is considered popular if it appears in more than this many books.
POPULAR_CONTACT_THRESHOLD = 16
# Maximum book size -> popular contacts per join key. The size limits bound the combination count.
KEY_WIDTHS = {12: 3, 100: 2}


def find_similar_contact_books(
    calls: DataFrame, min_jaccard: float = 0.4, min_shared: int = 4
) -> DataFrame:
    """Find all owner pairs whose mobile contacts meet both thresholds, with exact overlap metrics.

    Uses prefix filtering to avoid joining on every shared contact. The rarest contact that two
    books share must be followed in both by enough contacts to reach the required overlap, so each
    book is indexed only by its rarest contacts (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). If even those are popular, it is indexed by combinations of them,
    so sharing only a courier's number does not produce a candidate pair. No contact is dropped and
    no qualifying pair is missed.
    """
    with scratch_space(calls.sparkSession, "contact-books") as scratch:
        contacts = scratch.save(compute_contact_popularity(calls))
        shared_contacts = contacts.filter(col("books") > 1).select(OWNER, PEER)
        candidates = generate_candidate_pairs(
            contacts, min_jaccard, min_shared, scratch
        )
        jaccard = col("shared_cnt") / (col("both_sizes") - col("shared_cnt"))
        probe_contacts = skew_safe_join(
            candidates, shared_contacts.toDF("smaller", PEER), "smaller", "inner"
        )
        similar_pairs = (
            skew_safe_join(
                probe_contacts,
                shared_contacts.toDF("larger", PEER),
                ["larger", PEER],
                "left_semi",
            )
            .groupBy("smaller", "larger", "both_sizes")
            .agg(count("*").alias("shared_cnt"))
            .filter((col("shared_cnt") >= min_shared) & (jaccard >= min_jaccard))
            .select(
                least("smaller", "larger").alias("mobile_a"),
                greatest("smaller", "larger").alias("mobile_b"),
                "shared_cnt",
                jaccard.alias("jaccard"),
            )
        )
        return materialize(similar_pairs, "similar-books")


def compute_contact_popularity(calls: DataFrame) -> DataFrame:
    """Return each owner's distinct mobile contacts and the number of ``books`` containing each."""
    contacts = (
        calls.filter(has_person_peer(STRICT_MOBILE)).select(OWNER, PEER).distinct()
    )
    return skew_safe_join(
        contacts, contacts.groupBy(PEER).agg(count("*").alias("books")), PEER, "inner"
    )


def generate_candidate_pairs(
    contacts: DataFrame, min_jaccard: float, min_shared: int, scratch: ScratchSpace
) -> DataFrame:
    """Return pairs of books that share a join key and have enough remaining contacts to qualify.

    An index entry's ``rest`` is an upper bound on the overlap, assuming that its key holds the
    rarest shared contacts.
    """

    def can_meet_thresholds(bound_col: str, size_sum: Column) -> Column:
        # The tolerance stops floating-point error from dropping pairs exactly at the threshold.
        min_overlap = size_sum * (min_jaccard / (1 + min_jaccard)) - 1e-6
        return (col(bound_col) >= min_overlap) & (col(bound_col) >= min_shared)

    # For single-contact keys, derive ``rest`` from a popularity histogram so that even a dialler's
    # large contact book is never sorted in a single task.
    owner_window = Window.partitionBy(OWNER)
    prefix_filter = can_meet_thresholds("rest", col("size") * (1 + min_jaccard))
    histogram = (
        contacts.groupBy(OWNER, "books")
        .count()
        .withColumn("size", F.sum("count").over(owner_window))
        .withColumn("rest", F.sum("count").over(owner_window.orderBy(desc("books"))))
    )
    with_sizes = scratch.save(
        skew_safe_join(
            contacts.filter("books > 1"), histogram, [OWNER, "books"], "inner"
        )
    )
    is_popular = col("books") > POPULAR_CONTACT_THRESHOLD
    single_entries = with_sizes.select(
        OWNER, "size", "rest", array(PEER).alias("key"), is_popular
    )
    widths = {
        size: max(1, min(width, min_shared)) for size, width in KEY_WIDTHS.items()
    }
    combination_entries = [
        _build_combination_entries(
            with_sizes.filter(is_popular & (col("size") <= size)), width, prefix_filter
        )
        for width, size in {
            width: size for size, width in widths.items() if width > 1
        }.items()
    ]
    entries = reduce(DataFrame.union, combination_entries, single_entries)
    entries = entries.toDF(OWNER, "size", "rest", "key", "popular")
    entries = scratch.save(entries.filter(prefix_filter))

    # The larger book determines the key width, so the smaller side keeps every possible width.
    width = coalesce(*(when(col("size") <= s, w) for s, w in widths.items()), lit(1))
    larger = entries.filter(~col("popular") | (F.size("key") == width)).drop("popular")
    larger = larger.toDF("larger", "larger_size", "larger_rest", "key")
    # The smaller book needs more overlap relative to its size, so its entries can be pruned further.
    smaller = entries.filter(can_meet_thresholds("rest", 2 * col("size")))
    size_sum = col("size") + col("larger_size")
    is_ordered = struct("size", "smaller") < struct("larger_size", "larger")
    return (
        skew_safe_join(
            larger, smaller.withColumnRenamed(OWNER, "smaller"), "key", "inner"
        )
        .filter(
            is_ordered
            & can_meet_thresholds("rest", size_sum)
            & can_meet_thresholds("larger_rest", size_sum)
        )
        .select("smaller", "larger", size_sum.alias("both_sizes"))
        .distinct()
    )


def _build_combination_entries(
    popular_contacts: DataFrame, width: int, prefix_filter: Column
) -> DataFrame:
    """Index small books by combinations of ``width`` popular contacts, ordered rarest first."""
    sorted_contacts = sort_array(collect_list(struct("books", PEER)))[PEER].alias(
        "later"
    )
    entries = (
        popular_contacts.groupBy(OWNER, "size")
        .agg(sorted_contacts)
        .withColumn("key", array())
    )
    for key_length in range(width):
        entries = entries.select("*", posexplode("later")).select(
            OWNER,
            "size",
            (F.size("later") - col("pos") + key_length).alias("rest"),
            concat("key", array("col")).alias("key"),
            F.slice("later", col("pos") + 2, F.size("later")).alias("later"),
        )
        entries = entries.filter(prefix_filter)
    return entries.select(OWNER, "size", "rest", "key", lit(True))
