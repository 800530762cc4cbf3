"""Check that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dialgraph import cli, schemas
from dialgraph.plans import edge_refresh, ingest
from dialgraph.plans.graph_build import build_graph_from_files
from dialgraph.queries import inputs, streams
from dialgraph.queries import sql_parts as sql
from dialgraph.sources.store import Store
from dialgraph.sources.tables import TABLES, read_table, stream_table
from dialgraph.streaming import bursts, calls, dumps, overdue
from tests import samples
from tests.samples import A, B, C, make_call, dump, make_call_record
from tests.support import (
    make_arrow_table,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    corrupt_partition,
)


class FileStreamSource:
    """A directory of test tables, one of which is written file by file to simulate a stream."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.root = folder / "store"
        tables = samples.make_edge_case_tables(seed=1)
        self.rows = tables.pop(table)
        samples.write_tables(folder, tables)
        self.arrivals = folder / f"{table}.parquet"
        self.arrivals.mkdir()

    def deliver(self, rows) -> None:
        name = f"{len(list(self.arrivals.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TABLES[self.table], rows), self.arrivals / name)

    def drain(self, start_query, *static_inputs) -> Store:
        stream = stream_table(self.spark, self.folder, self.table, files_per_batch=1)
        start_query(stream, *static_inputs, str(self.root)).awaitTermination()
        return Store(self.spark, str(self.root))

    def run_with_a_stop(self, start_query, *static_inputs) -> Store:
        """Run three shuffled micro-batches, replaying the second by deleting its checkpoint commit."""
        random.Random(0).shuffle(self.rows)
        self.deliver(self.rows[0::3])
        self.deliver(self.rows[1::3])
        self.drain(start_query, *static_inputs)
        for name in ("1", ".1.crc"):
            (self.root / "checkpoint/commits" / name).unlink()
        self.deliver(self.rows[2::3])
        self.drain(start_query, *static_inputs)
        store = self.drain(start_query, *static_inputs)
        assert store.version == 3
        return store

    def exact(self, query: str) -> list[tuple]:
        expected = connect_duckdb(self.folder).sql(query).fetchall()
        assert expected
        return expected


def test_dump_ingest(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "dump_lines")
    store = source.run_with_a_stop(dumps.start_ingest)
    assert_rows(
        dumps.summarize_loaded_dumps(store),
        source.exact(streams.STREAM_DUMP_INGEST_SQL),
    )


def test_graph_edges(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "dump_lines")
    store = source.run_with_a_stop(dumps.start_graph)
    assert_rows(
        store.read(edge_refresh.EDGES), source.exact(streams.STREAM_GRAPH_EDGES_SQL)
    )


def test_new_calls(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "call_records")
    actual = collect_sorted_rows(
        source.run_with_a_stop(calls.start_new_calls).read(calls.NEW_CALLS)
    )
    input_rows = {
        (row[2], row[4], row[5], row[0], row[1], row[7]) for row in source.rows
    }
    assert set(actual) <= input_rows
    assert (
        len(actual)
        == len({row[:3] for row in actual})
        == len({row[:3] for row in input_rows})
    )


def test_daily_volume(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "call_records")
    store = source.run_with_a_stop(calls.start_daily_volume)
    assert_rows(store.read(calls.DAYS), source.exact(streams.STREAM_DAILY_VOLUME_SQL))
    invalid_count_sql = f"SELECT count(*) FROM call_records WHERE {sql.parse_timestamp_sql(schemas.START)} IS NULL"
    assert_rows(store.read(calls.UNUSABLE_STARTS), source.exact(invalid_count_sql))


def test_alerts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "call_records")
    store = source.run_with_a_stop(
        overdue.start_alerts, inputs.load_overdue_watchlist(spark, source.folder)
    )
    assert_rows(
        store.read(overdue.ALERTS), source.exact(streams.STREAM_OVERDUE_ALERTS_SQL)
    )


def test_exposure_updates(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "overdue_numbers")
    edges = read_table(spark, source.folder, "call_edges")
    store = source.run_with_a_stop(overdue.start_exposure, edges)
    assert_rows(
        store.read(overdue.EXPOSURE), source.exact(streams.STREAM_EXPOSURE_UPDATES_SQL)
    )


def test_bursts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "call_records")
    store = source.run_with_a_stop(bursts.start_bursts)
    assert_rows(store.read(bursts.BURSTS), source.exact(streams.STREAM_CALL_BURSTS_SQL))


def test_late_arriving_call_merges_two_bursts(spark, tmp_path):
    def time_at(minute: int) -> str:
        return f"2024-01-01 10:{minute:02d}:00"

    source = FileStreamSource(spark, tmp_path, "call_records")
    source.deliver(
        [
            make_call_record(1, minute, A, B, time_at(minute))
            for minute in (0, 1, 2, 22, 23, 24, 35)
        ]
    )
    initial_bursts = source.drain(bursts.start_bursts).read(bursts.BURSTS)
    assert_rows(
        initial_bursts,
        [(A, time_at(0), time_at(2), 3, 1), (A, time_at(22), time_at(24), 3, 1)],
    )
    source.deliver(
        [
            make_call_record(2, 0, A, C, time_at(12)),
            make_call_record(2, 1, A, B, time_at(1)),
        ]
    )
    assert_rows(
        source.drain(bursts.start_bursts).read(bursts.BURSTS),
        [(A, time_at(0), time_at(24), 7, 2)],
    )


def test_bursts_read_only_affected_partitions(spark, tmp_path):
    def make_calls(*start_times: str) -> list[tuple]:
        return [
            make_call_record(1, position, A, B, start)
            for position, start in enumerate(start_times)
        ]

    # Partition boundaries fall on 2024-01-18 and 1970-01-01.
    before_boundary = ["2024-01-17 23:45:00", "2024-01-17 23:55:00"]
    after_boundary = ["2024-01-18 00:05:00", "2024-01-18 00:15:00"]
    source = FileStreamSource(spark, tmp_path, "call_records")
    source.deliver(make_calls("1970-01-02 10:00:00", *before_boundary, *after_boundary))
    corrupt_partition(source.drain(bursts.start_bursts), bursts.TIMED_CALLS, 0)
    source.deliver(make_calls("2024-01-18 00:25:00"))
    actual = source.drain(bursts.start_bursts).read(bursts.BURSTS)
    assert_rows(actual, [(A, before_boundary[0], "2024-01-18 00:25:00", 5, 1)])


def test_alerts_read_only_month_partitions_in_batch(spark, tmp_path):
    watchlist = spark.sql(
        f"SELECT '{B}' AS user_mobile, TIMESTAMP_NTZ '2020-01-01' AS listed_at"
    )
    days = "2023-01-05", "2024-06-05", "2024-06-06"
    old_call, duplicate_call, new_call = (
        make_call_record(1, 0, A, B, f"{day} 10:00:00") for day in days
    )
    source = FileStreamSource(spark, tmp_path, "call_records")
    source.deliver([old_call, duplicate_call])
    corrupt_partition(
        source.drain(overdue.start_alerts, watchlist), overdue.ALERTS, 202301
    )
    source.deliver([duplicate_call, new_call])
    assert source.drain(overdue.start_alerts, watchlist).row_counts() == {"alerts": 3}


def test_stream_and_full_build_break_dump_ties_by_later_file(spark, tmp_path, store):
    # File n contains calls n to 5, so for call n it must take precedence over all earlier files.
    for file_indices in ((1, 3, 5), (0, 2, 4)):
        for n in file_indices:
            dump_calls = [make_call(f"1390000000{k}", "t", n + 1) for k in range(n, 6)]
            (tmp_path / f"{n}.txt").write_text(dump(A, dump_calls, created_time="same"))
        cli.run(
            spark, cli.parse(["stream-files", "graph", f"{tmp_path}/*.txt", store.root])
        )
    expected = [(A, f"1390000000{k}", k + 1, 1) for k in range(6)]
    assert_rows(Store(spark, store.root).read(edge_refresh.EDGES), expected)
    full_build = build_graph_from_files(
        spark, f"{tmp_path}/*.txt", f"{tmp_path}/g", tables=["edges"]
    )
    assert_rows(full_build["edges"], expected)


def test_handles_out_of_order_raw_files(spark, tmp_path, store):
    first, second, *others = samples.DUMP_LINES
    for name, lines in (("06.txt", [second]), ("05.txt", [first, *others])):
        (tmp_path / name).write_text("\n".join(lines))
        cli.run(
            spark, cli.parse(["stream-files", "graph", f"{tmp_path}/*.txt", store.root])
        )
    reopened = Store(spark, store.root)
    assert_rows(reopened.read(edge_refresh.EDGES), samples.EDGES)
    assert_rows(
        reopened.read(ingest.REJECTS).groupBy("file_name").count(), [("05.txt", 4)]
    )


def test_rejects_store_with_missing_checkpoint(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "dump_lines")
    with Store(spark, str(source.root)).batch("micro-batch-0"):
        pass
    source.deliver(source.rows)
    with pytest.raises(RuntimeError, match="checkpoint"):
        source.drain(dumps.start_ingest)
