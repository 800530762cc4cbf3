"""Parquet tables that are updated together in atomic, named batches.

A batch writes only new directories and then publishes them with one small commit file. Readers use
the latest commit, so they never see a partial batch, and output from interrupted runs is ignored.
A store supports one writer at a time and never deletes files.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, when
from pyspark.sql.types import StructType

from dialgraph.operators.keyed import first_row_per_key, skew_safe_join
from dialgraph.schemas import START
from dialgraph.sources import buckets
from dialgraph.sources.files import Files
from dialgraph.sources.skipping import Keys, data_skipping_options

# Once a table has more directories than this, its newest ones are compacted.
MAX_FOLDERS = 16

# Partition by call start month: yyyyMM in this century, MM if the year is missing, and 0 otherwise.
# This gives at most 1,213 distinct values.
_MONTH = f"regexp_extract({START}, '^(20[0-9]{{2}}[-/])?(0[1-9]|1[0-2])(?=[-/])', 0)"
BY_CALL_MONTH = f"coalesce(try_cast(translate({_MONTH}, '-/', '') AS INT), 0)"
# The start time truncated after the month, which maps to the same partition as the full value.
START_MONTH = f"concat({_MONTH}, '-')"
# Partition by call start quarter: yyyyMM of its first month, or 0 if unknown. A batch writes one
# file per partition and bucket, so bucketed tables use these coarser partitions.
BY_CALL_QUARTER = (
    f"if({BY_CALL_MONTH} > 12, {BY_CALL_MONTH} - ({BY_CALL_MONTH} % 100 - 1) % 3, 0)"
)


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema. If ``key`` is set, the latest row per key is the current one.

    ``partition`` is a low-cardinality integer SQL expression that must give equal keys the same
    value. Each value becomes a Parquet partition, which enables partition pruning.

    If ``order`` is set, files are sorted and support data skipping on its first column (see
    ``skipping``). If ``is_bucketed`` is set, the table is bucketed by key and can be joined without
    being shuffled (see ``buckets``).
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    order: tuple[str, ...] = ()
    is_bucketed: bool = False

    def partitions_met(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return collect_set(expr(self.partition))

    @property
    def stored_schema(self) -> StructType:
        metadata_ddl = ", _version BIGINT, _deleted BOOLEAN" if self.key else ""
        return StructType.fromDDL(self.schema + metadata_ddl)


class Store:
    """The tables under ``root`` as of the latest commit.

    The bucket count for bucketed tables is taken from ``spark.sql.shuffle.partitions`` in the
    session that writes the first batch, and never changes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = Files(spark, root)
        self._tables_root = self._files.qualified(f"{root}/tables")
        self.version = len(self._files.names(f"{root}/commits"))
        commit = (
            self._commit(self.version)
            if self.version
            else {"batch": None, "tables": {}}
        )
        self.last_batch: str | None = commit["batch"]
        # Table name -> {directory: row count}, with the oldest directory first.
        self._folders: dict[str, dict[str, int]] = commit["tables"]
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets: int | None = (
            commit.get("buckets") if self.version else shuffle_partitions
        )

    def batches(self) -> dict[str, Any]:
        """Map each committed batch name to its latest note, in commit order."""
        commits = map(self._commit, range(1, self.version + 1))
        return {commit["batch"]: commit["note"] for commit in commits}

    def row_counts(self) -> dict[str, int]:
        """Return the number of stored rows per table, as recorded at write time."""
        return {name: sum(folders.values()) for name, folders in self._folders.items()}

    def read(
        self,
        table: Table,
        lookup_keys: DataFrame | Keys | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``lookup_keys`` on all its columns.

        For a keyed table, those columns must be part of the key. If ``partitions`` is given, all
        other partitions are pruned.
        """
        folders = list(self._folders.get(table.name, {}))
        df = self._scan(table, folders, partitions)
        if isinstance(lookup_keys, Keys):
            df = lookup_keys.matches(df)
        elif lookup_keys is not None:
            df = skew_safe_join(df, lookup_keys, lookup_keys.columns, "left_semi")
        if not table.key:
            return df
        latest_df = _get_latest_rows(df, table) if len(folders) > 1 else df
        return latest_df.filter("NOT _deleted").drop("_version", "_deleted")

    @contextmanager
    def batch(self, name: str, note: Any = None) -> Iterator["Batch"]:
        """Stage changes and commit them atomically if the block exits without an error.

        ``note`` is small, JSON-serializable metadata about the batch for use by later runs. It can
        also be set inside the block through ``Batch.note``.
        """
        batch = Batch(self, name, note)
        with batch._catalog_tables:
            yield batch
        commit = dict(
            batch=name, note=batch.note, tables=batch.folders, buckets=self.buckets
        )
        tmp_path = f"{self.root}/commits/.{uuid.uuid4().hex}"
        self._files.write_text(tmp_path, json.dumps(commit))
        self._files.move(tmp_path, self._commit_path(self.version + 1))
        self.version, self.last_batch, self._folders = (
            self.version + 1,
            name,
            batch.folders,
        )

    def unused_folders(self) -> list[str]:
        """List the directories that the latest commit does not reference.

        They are safe to delete once no job is writing to or reading from the store.
        """
        return [
            f"{self.root}/tables/{table}/{folder}"
            for table in self._files.names(f"{self.root}/tables")
            for folder in self._files.names(f"{self.root}/tables/{table}")
            if folder not in self._folders.get(table, {})
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _commit(self, version: int) -> dict:
        return json.loads(self._files.read_text(self._commit_path(version)))

    def _path(self, table: Table, folder: str) -> str:
        return f"{self._tables_root}/{table.name}/{folder}"

    def _leaves(
        self, table: Table, folders: Collection[str], partitions: Collection[int] | None
    ) -> list[str]:
        """List the leaf directories of ``folders``, restricted to ``partitions`` if given."""
        paths = [self._path(table, folder) for folder in folders]
        if not table.partition:
            return paths
        selected = (
            None if partitions is None else {f"part={value}" for value in partitions}
        )
        subdirs = ((path, name) for path in paths for name in self._files.names(path))
        return [
            f"{path}/{name}"
            for path, name in subdirs
            if selected is None or name in selected
        ]

    def _scan(
        self,
        table: Table,
        folders: list[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        schema = table.stored_schema
        paths = self._leaves(table, folders, partitions)
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).filter(lit(False)).select(*null_cols)


class Batch:
    """The staged changes of one batch. Each write runs eagerly and returns the written rows."""

    def __init__(self, store: Store, name: str, note: Any = None):
        self.store = store
        self.name = name
        self.note = note
        self.folders = {name: dict(folders) for name, folders in store._folders.items()}
        self._catalog_tables = ExitStack()

    def with_stored(
        self,
        table: Table,
        df: DataFrame,
        keys: Keys,
        partitions: Collection[int],
        count: int,
    ) -> DataFrame:
        """Add a ``stored`` column with the bucketed table's current row for each key, or null.

        ``df`` must have at most ``count`` rows, one per key, all within ``keys`` and
        ``partitions``. Only ``df`` is shuffled, and ``upsert`` does not shuffle it again. The result
        is valid until the batch ends.
        """
        store = self.store
        if not store.buckets:
            raise ValueError(
                f"{store.root} was written without buckets and has to be built anew"
            )
        incoming_df = buckets.in_buckets(df, table.key, store.buckets)
        leaf_dirs = store._leaves(table, store._folders.get(table.name, {}), partitions)
        if not leaf_dirs:
            return incoming_df.withColumn("stored", lit(None).cast(table.stored_schema))
        stored_df = keys.candidates(self._in_stored_buckets(table, leaf_dirs))
        joined_df = buckets.left_join_stored(
            incoming_df, stored_df, table.key, count / store.buckets
        )
        latest_df = first_row_per_key(
            joined_df, [buckets.KEY_HASH, *table.key], [desc("stored._version")]
        )
        return latest_df.withColumn(
            "stored", when(~col("stored._deleted"), col("stored"))
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table."""
        written_df = self._write(table, df)
        if len(self.folders[table.name]) > MAX_FOLDERS:
            self._merge_newest(table)
        return written_df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an unkeyed table with ``df``."""
        self.folders[table.name] = {}
        return self._write(table, df)

    def upsert(
        self, table: Table, df: DataFrame, delete: Column | None = None
    ) -> DataFrame:
        """Insert or update one row per key. Rows matching ``delete`` delete their key instead."""
        metadata_cols = {
            "_version": lit(self.store.version + 1).cast("bigint"),
            "_deleted": lit(False) if delete is None else delete,
        }
        return self.append(table, df.withColumns(metadata_cols)).drop(*metadata_cols)

    def _in_stored_buckets(self, table: Table, leaf_dirs: list[str]) -> DataFrame:
        """Read ``leaf_dirs`` with one task per bucket. The result is valid until the batch ends."""
        store = self.store
        table_ctx = buckets.bucketed_table(
            store.spark, leaf_dirs, table.stored_schema, store.buckets
        )
        return self._catalog_tables.enter_context(table_ctx)

    def _write(self, table: Table, df: DataFrame) -> DataFrame:
        folder = f"{self.store.version + 1:010d}-{uuid.uuid4().hex}"
        path = self.store._path(table, folder)
        observation = Observation()
        writer = self._laid_out(table, df).observe(observation, F.count("*")).write
        if table.partition:
            writer = writer.partitionBy("part")
        if table.order:
            writer = writer.options(**data_skipping_options(table.order[0]))
        if table.is_bucketed:
            sort_cols = table.order or table.key
            buckets.save_bucketed(
                self.store.spark, writer, path, self.store.buckets, sort_cols
            )
        else:
            writer.parquet(path)
        (row_count,), folders = observation.get.values(), self.folders.setdefault(
            table.name, {}
        )
        if row_count:
            folders[folder] = row_count
        return self.store._scan(table, [folder])

    def _laid_out(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, add ``part`` and repartition for the file layout."""
        typed_cols = [
            col(field.name).cast(field.dataType) for field in table.stored_schema
        ]
        hash_cols = [
            name
            for name in df.columns
            if name == buckets.KEY_HASH and table.is_bucketed
        ]
        partition_cols = (
            {"part": expr(table.partition).cast("int")} if table.partition else {}
        )
        df = df.select(*typed_cols, *hash_cols).withColumns(partition_cols)
        if table.is_bucketed:
            return buckets.in_buckets(df, table.key, self.store.buckets)
        if table.order:
            sort_cols = [*partition_cols, *table.order]
            return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        return df.hint("rebalance", "part") if partition_cols else df

    def _merge_newest(self, table: Table) -> None:
        """Compact the table's newest directories into one.

        Compaction starts at the oldest directory with no more rows than all newer ones combined.
        This at least doubles that directory, so write amplification stays low however many batches
        follow. A bucketed table is compacted bucket by bucket, without a shuffle.
        """
        folders = self.folders[table.name]
        names = list(folders)
        sizes = list(folders.values())
        candidate_indexes = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidate_indexes, None)
        if start is None:
            return
        if table.is_bucketed:
            df = self._in_stored_buckets(
                table, self.store._leaves(table, names[start:], None)
            )
        else:
            df = self.store._scan(table, names[start:])
        if table.key:
            df = _get_latest_rows(df, table)
            # Keep tombstones as long as an older directory may still contain their keys.
            df = df if start else df.filter("NOT _deleted")
        self.folders[table.name] = dict(zip(names[:start], sizes[:start]))
        self._write(table, df)


def _get_latest_rows(df: DataFrame, table: Table) -> DataFrame:
    hash_cols = [name for name in df.columns if name == buckets.KEY_HASH]
    return first_row_per_key(df, [*hash_cols, *table.key], [desc("_version")])
