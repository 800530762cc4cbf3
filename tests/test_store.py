"""Tests for the table store and the shared workspace."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from dialgraph.sources import store as store_module
from dialgraph.sources.store import Store, Table
from dialgraph.sources.workspace import scratch_space, shared_folder
from tests.support import assert_rows, make_df

LOG_TABLE = Table("log", "k STRING, v BIGINT")
KEYED_TABLE = Table("keyed", "k STRING, v BIGINT", key=("k",))


def rows(spark, *values):
    return make_df(spark, LOG_TABLE.schema, values)


def test_empty_store_returns_empty_tables(store):
    assert store.read(KEYED_TABLE).columns == ["k", "v"]
    assert (store.read(KEYED_TABLE).count(), store.batches(), store.last_batch) == (
        0,
        {},
        None,
    )


def test_batch_commit_is_atomic(spark, store):
    with pytest.raises(InterruptedError), store.batch("stopped") as batch:
        batch.append(LOG_TABLE, rows(spark, ("lost", 0)))
        raise InterruptedError
    with store.batch("first", note=7) as batch:
        batch.append(LOG_TABLE, rows(spark, ("a", 1)))
        batch.upsert(KEYED_TABLE, rows(spark, ("a", 1), (None, 2)))
        assert Store(spark, store.root).read(LOG_TABLE).count() == 0

    reopened = Store(spark, store.root)
    assert reopened.batches() == {"first": 7}
    assert reopened.row_counts() == {"log": 1, "keyed": 2}
    assert_rows(reopened.read(LOG_TABLE), [("a", 1)])
    assert_rows(
        reopened.read(KEYED_TABLE, rows(spark, (None, 0)).select("k")), [(None, 2)]
    )
    assert_rows(spark.read.parquet(*reopened.unused_folders()), [("lost", 0)])


def test_reads_have_snapshot_isolation(spark, store):
    with store.batch("old") as batch:
        batch.replace(LOG_TABLE, rows(spark, ("a", 1)))
    snapshot_df = store.read(LOG_TABLE)
    with store.batch("new") as batch:
        batch.replace(LOG_TABLE, rows(spark, ("b", 2)))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(store.read(LOG_TABLE), [("b", 2)])


def test_rejects_concurrent_writer(spark, store):
    concurrent_writer = Store(spark, store.root)
    with store.batch("first"):
        pass
    with pytest.raises(FileExistsError), concurrent_writer.batch("second"):
        pass
    assert list(Store(spark, store.root).batches()) == ["first"]


def test_compaction_preserves_upserts_and_deletes(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    rng = random.Random(0)
    expected = {}
    for batch_id, size in enumerate([12, 3, 3, 3, 3, 9, 9, 2]):
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample("abcdefghijkl", size)
        }
        expected |= changes
        with store.batch(str(batch_id)) as batch:
            batch.upsert(
                KEYED_TABLE, rows(spark, *changes.items()), delete=col("v").isNull()
            )
        assert_rows(
            store.read(KEYED_TABLE),
            [item for item in expected.items() if item[1] is not None],
        )
    assert (
        len({Path(file).parent for file in store.read(KEYED_TABLE).inputFiles()}) <= 3
    )


def test_compaction_preserves_appended_rows(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    for batch_id in range(4):
        with store.batch(str(batch_id)) as batch:
            batch.append(LOG_TABLE, rows(spark, ("same", 1)))
    assert_rows(store.read(LOG_TABLE), [("same", 1)] * 4)
    assert len(store.unused_folders()) == 3


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch_space(spark, "test") as scratch:
        table, count = scratch.save_counted(spark.range(5))
        file = Path(table.inputFiles()[0].removeprefix("file://"))
        assert count == 5 and file.exists()
    assert (
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not file.exists()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
