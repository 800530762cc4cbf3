"""The links of a static graph, indexed by phone number for fast neighbour lookups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dialgraph import schemas
from dialgraph.functions.digests import content_digest
from dialgraph.operators.graph import get_contact_links
from dialgraph.schemas import OWNER
from dialgraph.session import together
from dialgraph.sources.skipping import Keys
from dialgraph.sources.store import Store, Table

EDGES_PER_PARTITION = 2_000_000
PARTITIONS = (16, 8192)

_BATCH = "links"


@dataclass(frozen=True)
class LinkIndex:
    """A link index backed by a store that ``index_links`` has populated."""

    store: Store

    @property
    def table(self) -> Table:
        return _links_table(self.store.batches()[_BATCH]["partitions"])

    def links_of(self, numbers_df: DataFrame) -> DataFrame:
        """Return the links whose ``src`` matches a ``user_mobile`` in ``numbers_df``.

        Partition pruning and row group skipping limit the scan to the data for those numbers.
        """
        lookup_df = numbers_df.select(col(OWNER).alias("src"))
        table = self.table
        keys, (partitions,) = together(
            numbers_df.sparkSession,
            lambda: Keys.of(lookup_df, "src"),
            lambda: lookup_df.agg(table.partitions_met()).first(),
        )
        return self.store.read(table, keys, partitions)


def index_links(edges_df: DataFrame, store: Store) -> LinkIndex:
    """Build the link index in an empty store, or verify that the store matches this graph.

    The partition count scales with the graph size. A partition skewed by a high-degree vertex is
    written by multiple tasks.
    """
    graph_df = edges_df.select("src", "dst", "calltime_sum", "calltime_cnt")
    digest, edge_count = graph_df.agg(
        content_digest(*graph_df.columns), count("*")
    ).first()
    if not store.version:
        min_partitions, max_partitions = PARTITIONS
        num_partitions = min(
            max_partitions, max(min_partitions, edge_count // EDGES_PER_PARTITION)
        )
        with store.batch(
            _BATCH, {"graph": digest, "partitions": num_partitions}
        ) as batch:
            batch.append(_links_table(num_partitions), get_contact_links(graph_df))
    if (store.batches().get(_BATCH) or {}).get("graph") != digest:
        raise ValueError(f"{store.root} was made from another graph")
    return LinkIndex(store)


def _links_table(num_partitions: int) -> Table:
    partition_expr = f"pmod(hash(src), {num_partitions})"
    return Table("links", schemas.EDGES, partition=partition_expr, order=("src", "dst"))
