"""Partition and cache a graph's links once for iterative message passing."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from dialgraph.operators.graph import compute_degrees
from dialgraph.schemas import OWNER
from dialgraph.session import cached, create_isolated_session
from dialgraph.sources.workspace import (
    ScratchSpace,
    new_folder,
    save_counted,
    scratch_space,
)

# The top MAX_HUBS vertices with degree above HUB_DEGREE are hubs, whose links are salted across
# HUB_SHARDS shards. Any other vertex has at most HUB_DEGREE links or 1/MAX_HUBS of all links.
HUB_DEGREE = 50_000
MAX_HUBS = 4096
HUB_SHARDS = 1024

LINKS_PER_PARTITION = (10_000, 2_000_000)


@dataclass(frozen=True)
class Network:
    """Cached links partitioned by source. Message passing shuffles vertex values, never links."""

    links: DataFrame
    hubs: list[str]
    scratch: ScratchSpace
    home: SparkSession

    def result(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` to Parquet so it outlives the network, and reload it in the caller's session."""
        path = new_folder(self.home, purpose)
        df.write.parquet(path)
        return self.home.read.schema(df.schema).parquet(path)

    def send(self, values: DataFrame) -> DataFrame:
        """Inner-join per-vertex ``values`` to their outgoing links on ``src``."""
        src_values = values.withColumnRenamed(OWNER, "src")
        if not self.hubs:
            return self.links.join(src_values.hint("shuffle_hash"), "src")
        last_shard = when(col("src").isin(self.hubs), HUB_SHARDS - 1).otherwise(0)
        replicated = src_values.withColumn(
            "shard", explode(sequence(lit(0), last_shard))
        )
        return self.links.join(replicated.hint("shuffle_hash"), ["src", "shard"])


@contextmanager
def laid_out(links: DataFrame, hub_degree: int = HUB_DEGREE) -> Iterator[Network]:
    """Yield a ``Network`` scoped to a ``with`` block. A lost cache is rebuilt from shared storage.

    The network uses an isolated session with a matching shuffle partition count, so the output of
    one iteration is already co-partitioned with the links for the next.
    """
    spark = links.sparkSession
    with scratch_space(spark, "network") as scratch:
        path = f"{scratch.folder}/links"
        links, link_count = save_counted(links, path)
        hub_candidates = (
            compute_degrees(links)
            .filter(col("degree") > hub_degree)
            .orderBy(desc("degree"))
        )
        hubs = [row[OWNER] for row in hub_candidates.limit(MAX_HUBS).collect()]
        num_partitions = _partition_count(
            link_count, spark.sparkContext.defaultParallelism
        )
        conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            # Partitions are balanced by design, and similar iterations can reuse generated code.
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
        }
        isolated_session = create_isolated_session(spark, conf)
        links, keys = isolated_session.read.schema(links.schema).parquet(path), ["src"]
        if hubs:
            shard = when(col("src").isin(hubs), pmod(F.hash("dst"), lit(HUB_SHARDS)))
            links, keys = links.withColumn("shard", shard.otherwise(0)), [
                "src",
                "shard",
            ]
        with cached(links.repartition(*keys)) as links:
            yield Network(links, hubs, scratch, spark)


def _partition_count(link_count: int, cores: int) -> int:
    """One partition per core, or as many as keep each within ``LINKS_PER_PARTITION``."""
    min_links, max_links = LINKS_PER_PARTITION
    return max(
        1, min(cores, link_count // min_links), math.ceil(link_count / max_links)
    )
