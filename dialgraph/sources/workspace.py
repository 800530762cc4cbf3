"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from dialgraph.sources.files import Files


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dialgraph-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory without creating it."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back, truncating its lineage."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_measured(df: DataFrame, path: str, metric: Column) -> tuple[DataFrame, Any]:
    """Save ``df`` with ``save_table`` and also return an aggregate observed during the write."""
    observation = Observation()
    saved_df = save_table(df.observe(observation, metric.alias("value")), path)
    return saved_df, observation.get["value"]


def save_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Save ``df`` with ``save_table`` and also return the row count observed during the write."""
    return save_measured(df, path, count("*"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and save it to the checkpoint directory, so it survives executor loss."""
    return save_table(df, new_folder(df.sparkSession, purpose))


@dataclass(frozen=True)
class ScratchSpace:
    """A directory for the intermediate tables of one computation."""

    folder: str

    def save(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        return save_table(df, self._new_path(), compression)

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        return save_counted(df, self._new_path())

    def save_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        return save_measured(df, self._new_path(), metric)

    def save_partitioned(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Save ``df`` partitioned by ``partition_col``, so filters on it can prune partitions."""
        path = self._new_path()
        df.write.parquet(path, partitionBy=partition_col)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield a new ``ScratchSpace`` in the checkpoint directory and delete its tables on exit."""
    checkpoint_dir = shared_folder(spark)
    with Files(spark, checkpoint_dir).temporary_folder(
        f"{checkpoint_dir}/{purpose}-scratch"
    ) as folder:
        yield ScratchSpace(folder)
