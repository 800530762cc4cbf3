"""Incrementally update each number's stored overdue neighbour count as borrowers are listed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from dialgraph.operators import watchlist
from dialgraph.operators.exposure import exposure
from dialgraph.operators.graph import get_contact_links, is_contact, symmetrise
from dialgraph.schemas import OWNER
from dialgraph.sources.store import Store, Table

COUNTS = Table(
    "overdue_neighbours", "user_mobile STRING, over_num BIGINT", key=(OWNER,)
)
COUNTED_NUMBERS = Table("counted_numbers", "user_mobile STRING")
LAST_INCREASES = Table(
    "last_rises", "user_mobile STRING, old_over_num BIGINT, over_num BIGINT"
)


def initialise_counts(edges: DataFrame, listings: DataFrame, store: Store) -> None:
    """Populate an empty store with each number's overdue neighbour count for the given listings."""
    with store.batch("initial") as batch:
        listed = batch.append(COUNTED_NUMBERS, watchlist.from_listings(listings))
        batch.upsert(COUNTS, exposure(get_contact_links(edges), listed))


def add_listings(
    edges: DataFrame, listings: DataFrame, store: Store, batch_name: str
) -> DataFrame:
    """Increment the counts for neighbours of newly listed numbers and return the updated rows.

    The full graph is scanned, but only the edges of the newly listed numbers are aggregated.
    """
    new_listings = watchlist.from_listings(listings).join(
        store.read(COUNTED_NUMBERS), OWNER, "left_anti"
    )
    with store.batch(batch_name) as batch:
        symmetric_edges = symmetrise(edges.filter(is_contact()))
        increments = (
            watchlist.filter_listed(
                symmetric_edges, batch.append(COUNTED_NUMBERS, new_listings), "src"
            )
            .groupBy(col("dst").alias(OWNER))
            .agg(count_distinct("src").alias("gain"))
        )
        updated_counts = increments.join(store.read(COUNTS), OWNER, "left").select(
            OWNER,
            zeroifnull("over_num").alias("old_over_num"),
            (zeroifnull("over_num") + col("gain")).alias("over_num"),
        )
        updated_counts = batch.replace(LAST_INCREASES, updated_counts)
        batch.upsert(COUNTS, updated_counts)
    return updated_counts


def apply_listings_since(
    edges: DataFrame, listings: DataFrame, store: Store, since: datetime
) -> DataFrame:
    """Apply listings at or after ``since``, first initialising an empty store from the rest."""
    is_recent = col("listed_at") >= lit(since.isoformat()).cast("timestamp_ntz")
    if store.version == 0:
        initialise_counts(
            edges, listings.filter(~is_recent | col("listed_at").isNull()), store
        )
    return add_listings(
        edges, listings.filter(is_recent), store, f"since {since.isoformat()}"
    )
