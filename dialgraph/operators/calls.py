"""Deduplicate call records from overlapping dumps and extract person-to-person calls.

Merging shuffles each row once. A regular owner's calls go to one partition, so downstream
aggregations by owner or pair are fully combined map-side. The few heavy owners, such as dialler
lines, are salted by call instead, in the same scan and shuffle. An owner is scanned separately only
if it is so large that the duplicates of a single call could overload a task, so that they can be
reduced before the shuffle; adaptive query execution skips that scan when there is no such owner.

``within`` lists extra grouping columns, such as ``file_name``; each group is processed separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    lit,
    when,
)

from dialgraph.functions.phone import MOBILE, MobileRule, is_outgoing, normalize_number
from dialgraph.operators.keyed import first_row_per_key
from dialgraph.schemas import CALL_KEY, OWNER, PEER, START

# Heavy owners are the largest owners above this row count. Their number is capped because they are
# broadcast; any other owner has at most HEAVY_ROWS or 1/MAX_HEAVY_OWNERS of all rows.
HEAVY_ROWS = 50_000
MAX_HEAVY_OWNERS = 100_000
# Heavy owners above this row count ("giant" owners) are deduplicated in a separate scan.
GIANT_ROWS = 5_000_000


def merge_calls(
    calls: DataFrame,
    dumps: DataFrame | None = None,
    within: Sequence[str] = (),
    heavy_rows: int = HEAVY_ROWS,
) -> DataFrame:
    """Merge each owner's dumps, deduplicating calls that appear in more than one.

    Owners with a single dump keep all their records, including duplicates within that dump.
    ``dumps`` lists all dumps by owner and ``dump_id``, with their ``record_cnt``. Passing it avoids
    a scan of the calls and ensures that dumps without calls are counted too.
    """
    owner_keys = [OWNER, *within]
    if dumps is None:
        owner_stats = _compute_owner_stats(calls, owner_keys, count("*"))
    else:
        owner_stats = _compute_owner_stats(dumps, owner_keys, F.sum("record_cnt"))
    salted_calls, giant_owner_calls = _split_skewed_calls(
        calls, owner_stats, owner_keys, heavy_rows
    )
    single_dump_owners = owner_stats.filter(col("lone") & (col("rows") > 1))
    # Always 0. A literal would be optimised into a filter, and the join would not shuffle by shard.
    first_shard = least("rows", lit(0)).cast("int").alias("shard")
    single_dump_owners = single_dump_owners.select(
        *owner_keys, first_shard, col("lone").alias("ordinary_lone")
    )
    salted_calls = salted_calls.join(
        single_dump_owners.hint("shuffle_hash"), [*owner_keys, "shard"], "left"
    )

    def deduplicate(
        df: DataFrame, has_single_dump: Column, *shard_cols: str
    ) -> DataFrame:
        with_position = df.withColumn(
            "kept_pos", when(has_single_dump, col("call_pos"))
        )
        return get_latest_calls(
            with_position, [*within, *shard_cols, "kept_pos"]
        ).select(*calls.columns)

    deduplicated = deduplicate(salted_calls, coalesce("lone", "ordinary_lone"), "shard")
    return deduplicated.union(deduplicate(giant_owner_calls, col("lone")))


def unique_calls(calls: DataFrame, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Deduplicate calls like ``merge_calls``, but also for owners with a single dump."""
    salted_calls, giant_owner_calls = _split_skewed_calls(
        calls, _compute_owner_stats(calls, [OWNER], count("*")), [OWNER], heavy_rows
    )
    deduplicated = get_latest_calls(
        salted_calls.repartition(OWNER, "shard"), ["shard"]
    ).drop("shard")
    return deduplicated.unionByName(get_latest_calls(giant_owner_calls)).select(
        *calls.columns
    )


def get_latest_calls(calls: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``unique_calls`` in one pass; use if no per-owner aggregation follows."""
    latest_first = [
        desc_nulls_last(name) for name in ("created_time", "dump_id", "call_pos")
    ]
    return first_row_per_key(calls, [*CALL_KEY, *within], latest_first)


def with_normalised_numbers(calls: DataFrame) -> DataFrame:
    """Normalise owner and peer numbers so that each person has one key. Apply before merging."""
    return calls.withColumns(
        {name: normalize_number(col(name)) for name in (OWNER, PEER)}
    )


def has_person_peer(rule: MobileRule = MOBILE) -> Column:
    """Check whether the peer is a mobile number other than the owner's.

    The result is the same for all duplicates of a call, so this filter is safe before merging.
    """
    return rule.matches(col(PEER)) & (col(PEER) != col(OWNER))


def is_person_call(rule: MobileRule = MOBILE) -> Column:
    """Check whether a call connected and its peer is a mobile number other than the owner's."""
    return has_person_peer(rule) & (col("call_time") > 0)


def filter_person_calls(
    merged_calls: DataFrame, rule: MobileRule = MOBILE
) -> DataFrame:
    """Keep only connected person-to-person calls.

    Merge first: duplicates of a call may differ in duration, and the latest takes precedence.
    """
    return merged_calls.filter(is_person_call(rule))


def orient_calls(calls: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Orient each call from caller to callee. Any type other than outgoing counts as incoming."""
    outgoing = is_outgoing(col("call_type_name"))
    return calls.select(
        *within,
        "dump_id",
        "call_pos",
        when(outgoing, col(OWNER)).otherwise(col(PEER)).alias("src"),
        when(outgoing, col(PEER)).otherwise(col(OWNER)).alias("dst"),
        col(OWNER).alias("reporter"),
        START,
        "call_time",
    )


def _compute_owner_stats(df: DataFrame, owner: list[str], size: Column) -> DataFrame:
    """Compute each owner's call count (``rows``) and whether it has a single dump (``lone``)."""
    # Joins infer this filter; applying it explicitly lets all consumers reuse the same shuffle.
    non_null_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in owner))
    has_single_dump = F.min("dump_id") == F.max("dump_id")
    return non_null_df.groupBy(*owner).agg(
        size.alias("rows"), has_single_dump.alias("lone")
    )


def _split_skewed_calls(
    calls: DataFrame, owner_stats: DataFrame, owner: list[str], heavy_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split calls into those of non-giant owners, salted by ``shard``, and those of giant owners.

    The ``lone`` column is populated for heavy owners only.
    """
    heavy_owners = owner_stats.filter(col("rows") > heavy_rows).orderBy(
        desc("rows"), *owner
    )
    calls_with_stats = calls.join(
        broadcast(heavy_owners.limit(MAX_HEAVY_OWNERS)), owner, "left"
    )
    shard = when(col("rows").isNull(), 0).otherwise(F.hash(PEER, START))
    is_giant_owner = col("rows") > GIANT_ROWS
    salted_calls = calls_with_stats.filter(~is_giant_owner.eqNullSafe(True)).withColumn(
        "shard", shard
    )
    return salted_calls.drop("rows"), calls_with_stats.filter(is_giant_owner).drop(
        "rows"
    )
