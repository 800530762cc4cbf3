"""Locality-aware graph partitioning that reduces shuffling of wide values.

A few iterations of label propagation (Raghavan, Albert and Kumara, 2007) cluster the vertices, and
vertices in the same cluster share a partition key, ``home``. The partitioning affects only shuffle
volume, never the results.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, lit, pmod, when, xxhash64

from dialgraph.algorithms.network import Network
from dialgraph.operators.keyed import first_row_per_key
from dialgraph.schemas import OWNER

_LABEL_PROPAGATION_STEPS = 3
_LINKS_PER_PARTITION = 500_000
_BLOCKS_PER_PARTITION = 16
# Clusters with more links than this are split so that no partition is too large for one task.
_LINKS_PER_CLUSTER = 50_000


@dataclass(frozen=True)
class PartitionedGraph:
    """Vertices with their ``home`` partition key, and weighted links partitioned by that key.

    A link is co-located with its ``src``, unless ``src`` is a hub, in which case it is partitioned
    by ``dst_home``.
    """

    numbers: DataFrame
    links: DataFrame
    hubs: list[str]
    partitions: int

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``home``."""
        return df.repartition(self.partitions, "home")

    def spread(self, vectors: DataFrame, dimensions: int) -> DataFrame:
        """Compute each vertex's weighted sum of neighbour ``vectors``, given partitioned by ``home``."""
        src_vectors = vectors.select("home", col(OWNER).alias("src"), "vector")
        is_hub = col("src").isin(self.hubs)
        messages = self.links.filter(~is_hub).join(
            src_vectors.hint("shuffle_hash"), ["home", "src"]
        )
        dim_exprs = [f"vector[{dim}]" for dim in range(dimensions)]
        if not self.hubs:
            return self._received(messages, dim_exprs)
        hub_vectors = broadcast(src_vectors.filter(is_hub).drop("home"))
        return self._received(messages, dim_exprs, self.links.join(hub_vectors, "src"))

    def spread_derived(self, dim_exprs: list[str]) -> DataFrame:
        """Like ``spread``, for vectors derived from ``src`` alone by one SQL expression per dimension.

        Links are symmetric, so each destination can compute the vectors locally from its own links.
        """
        reversed_links = self.links.selectExpr(
            "dst AS src", "src AS dst", "weight", "home", "src_home AS dst_home"
        )
        return self._received(reversed_links, dim_exprs)

    def _received(
        self, messages: DataFrame, dim_exprs: list[str], *local_messages: DataFrame
    ) -> DataFrame:
        """Sum weighted messages by destination vertex.

        Only partial sums bound for another ``home`` are shuffled; the union preserves partitioning.
        """

        def pre_aggregate(links: DataFrame) -> DataFrame:
            sums = _assemble_vector([f"sum(weight * {expr})" for expr in dim_exprs])
            return links.groupBy("home", "dst_home", col("dst").alias(OWNER)).agg(sums)

        remote_sums = pre_aggregate(messages.filter("home != dst_home")).drop("home")
        partial_sums = self.placed(remote_sums.withColumnRenamed("dst_home", "home"))
        for links in (messages.filter("home - dst_home = 0"), *local_messages):
            partial_sums = partial_sums.union(pre_aggregate(links).drop("dst_home"))
        totals = _assemble_vector(
            [f"sum(vector[{dim}])" for dim in range(len(dim_exprs))]
        )
        return partial_sums.groupBy("home", OWNER).agg(totals)


def partition_graph(network: Network) -> PartitionedGraph:
    """Partition a network by cluster. Requires symmetric links and a self-loop on every vertex."""
    links, scratch = network.links, network.scratch
    conf = links.sparkSession.conf
    # Let joins on (home, vertex) reuse the partitioning by home alone.
    conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    min_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min_partitions * max(
        1, math.ceil(links.count() / _LINKS_PER_PARTITION / min_partitions)
    )

    clusters = scratch.save(_propagate_labels(network), "zstd")
    num_splits = ceil(F.sum("degree") / _LINKS_PER_CLUSTER).alias("pieces")
    large_clusters = broadcast(
        clusters.groupBy("label").agg(num_splits).filter("pieces > 1")
    )
    salt = pmod(xxhash64(OWNER), "pieces")
    vertex_key = pmod(
        F.hash("label", salt), lit(num_partitions * _BLOCKS_PER_PARTITION)
    ).alias("home")
    vertices = scratch.save(
        clusters.join(large_clusters, "label", "left").select(OWNER, vertex_key), "zstd"
    )

    # Links are symmetric, so joining ``home`` on ``src`` and reversing them yields ``dst_home``.
    messages = network.send(vertices)
    reversed_links = messages.selectExpr(
        "dst AS src", "src AS dst", "weight", "home AS dst_home"
    )
    sources = vertices.toDF("src", "src_home")
    is_hub = col("src").isin(network.hubs)
    keyed_links = reversed_links.filter(~is_hub).join(
        sources.hint("shuffle_hash"), "src"
    )
    if network.hubs:
        keyed_links = keyed_links.union(
            reversed_links.join(broadcast(sources.filter(is_hub)), "src")
        )
    link_key = when(is_hub, col("dst_home")).otherwise(col("src_home"))
    keyed_links = scratch.save(keyed_links, "zstd").withColumn("home", link_key)
    return PartitionedGraph(
        vertices,
        keyed_links.repartition(num_partitions, "home"),
        network.hubs,
        num_partitions,
    )


def _propagate_labels(network: Network) -> DataFrame:
    """Assign each vertex its neighbours' most common ``label``. Hubs do not exchange labels."""
    is_non_hub_link = ~col("src").isin(network.hubs) & ~col("dst").isin(network.hubs)
    is_eligible = is_non_hub_link | (col("src") == col("dst"))
    neighbours = network.links.filter(is_eligible).groupBy(col("src").alias(OWNER))
    labels = neighbours.agg(F.max(F.hash("dst")).alias("label"))
    for _ in range(_LABEL_PROPAGATION_STEPS):
        messages = network.send(labels.select(OWNER, "label")).filter(is_eligible)
        messages = messages.select(col("dst").alias(OWNER), "label").repartition(OWNER)
        votes = messages.groupBy(OWNER, "label").count()
        votes = votes.withColumn(
            "degree", F.expr(f"sum(count) OVER (PARTITION BY {OWNER})")
        )
        labels = first_row_per_key(votes, [OWNER], [desc("count"), desc("label")])
    return labels.select(OWNER, "label", "degree")


def _assemble_vector(dim_exprs: list[str]) -> Column:
    return F.expr(f"array({', '.join(dim_exprs)})").alias("vector")
