"""Tests for data skipping and shuffle avoidance when applying small batches to large tables.

To verify that data is skipped, tests first overwrite it with invalid bytes.
"""

import re
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from dialgraph import schemas
from dialgraph.operators import keyed
from dialgraph.plans import edge_refresh, upserts
from dialgraph.session import configured
from dialgraph.sources import buckets, skipping
from dialgraph.sources import store as store_module
from dialgraph.sources.link_index import LinkIndex, index_links
from dialgraph.sources.skipping import Keys
from dialgraph.sources.store import Batch, Store, Table
from dialgraph.streaming import overdue
from tests import samples
from tests.samples import IN, A, B, make_call, dump, make_call_record
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    corrupt_partition,
    corrupt_row_groups,
)
from tests.test_streaming import FileStreamSource

SORTED = Table("sorted", "k STRING, v BIGINT", key=("k",), order=("k",))
BUCKETED = Table("bucketed", SORTED.schema, key=("k",), partition="0", is_bucketed=True)
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "it's",
    "a\\",
    "${x}",
    "１２",
    "𠮷",
    "158********",
    "\0\n",
]


def number(index: int) -> str:
    return f"13{index:09d}"


def make_profile(dump_id: int, owner: str, name: str | None = None) -> tuple:
    return dump_id, owner, name, None, None, None, "2024-01", None, None


@pytest.mark.parametrize("pushed", [skipping.MAX_PUSHED_KEYS, 1])
def test_lookup_finds_edge_case_keys_with_and_without_pushdown(
    spark, store, monkeypatch, pushed
):
    rows = [(key, 1) for key in [*EDGE_CASE_KEYS, *map(str, range(30))]]
    with store.batch("all") as batch:
        batch.upsert(SORTED, make_df(spark, SORTED.schema, [*rows, ("other", 2)]))
    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", pushed)
    for expected in (rows, rows[1:5], rows[:1], []):
        assert_rows(
            store.read(SORTED, Keys.of(make_df(spark, SORTED.schema, expected), "k")),
            expected,
        )


def test_small_refresh_skips_most_report_row_groups(spark, store, monkeypatch):
    def make_owner_dump(index: int, *extra_calls) -> str:
        peers = (
            number((index * 7919 + 4099 * step) % 12_000 + 20_000) for step in range(3)
        )
        return dump(
            number(index),
            [*(make_call(peer, "t", 10, IN) for peer in peers), *extra_calls],
        )

    monkeypatch.setattr(skipping, "ROW_GROUP_ROWS", 60)
    edge_refresh.apply_lines(
        samples.make_lines(spark, map(make_owner_dump, range(12_000))), store, "base"
    )
    owners = range(0, 12_000, 120)
    assert (
        corrupt_row_groups(store, edge_refresh.REPORTS, set(map(number, owners))) > 0.9
    )

    def get_caller(index: int) -> str:
        return number(index * 7919 % 12_000 + 20_000)

    updated_dumps = [
        make_owner_dump(index, make_call(get_caller(index), "later", 5, IN))
        for index in owners
    ]
    edge_refresh.apply_lines(samples.make_lines(spark, updated_dumps), store, "small")
    expected = [
        ("small", get_caller(index), number(index), "update", 15, 2) for index in owners
    ]
    assert_rows(store.read(edge_refresh.CHANGES).filter("batch = 'small'"), expected)
    reports_df = edge_refresh.read_stored_reports(
        store, samples.watchlist(spark, number(0))
    )
    assert_rows(reports_df.select("src_cnt", "dst_cnt"), [(0, 1), (0, 1), (0, 2)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        edge_refresh.read_stored_reports(store).collect()


def test_refresh_updates_edges_when_owners_exceed_pushdown_limit(
    spark, store, monkeypatch
):
    def apply_batch(batch_name: str, owners: range, start_time: str) -> None:
        dumps = (
            dump(number(i), [make_call(number(i + 1), start_time, 10, IN)])
            for i in owners
        )
        edge_refresh.apply_lines(samples.make_lines(spark, dumps), store, batch_name)

    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", 5)
    first_owners = range(60)
    second_owners = range(0, 90, 3)
    apply_batch("first", first_owners, "earlier")
    apply_batch("second", second_owners, "later")
    call_counts = Counter([*first_owners, *second_owners])
    expected = [
        (number(i + 1), number(i), 10 * count, count)
        for i, count in call_counts.items()
    ]
    assert_rows(store.read(edge_refresh.EDGES), expected)


def test_refresh_scans_owners_deduplicated_calls_and_new_reports_once(
    spark, store, monkeypatch
):
    def apply_batch(batch_name: str) -> None:
        dumps = [
            dump(owner, [make_call(number(0), "t", int(batch_name))])
            for owner in (A, B)
        ]
        edge_refresh.apply_lines(samples.make_lines(spark, dumps), store, batch_name)

    def write_spy(batch, table, df):
        scans[table.name] = re.findall(
            r"FileScan .*?/tables/(\w+)/", get_physical_plan(df)
        )
        return original_write(batch, table, df)

    apply_batch("1")
    scans, original_write = {}, Batch._write
    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", 1)
    monkeypatch.setattr(Batch, "_write", write_spy)
    # Run the writes sequentially because plans are captured from shared stdout.
    monkeypatch.setattr(
        edge_refresh, "together", lambda _, *actions: [action() for action in actions]
    )
    monkeypatch.setattr(edge_refresh, "meanwhile", lambda *_: nullcontext())
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        apply_batch("2")
    assert scans["owners"] == ["owners"]
    assert scans["reports_by_end"].count("winning_copies") == 1
    assert (scans["edge_changes"], scans["edges"]) == (
        ["reports_by_end"],
        ["edge_changes"],
    )


def test_refresh_retracts_superseded_calls_and_tolerates_invalid_lines(
    spark, store, monkeypatch
):
    def apply_batch(batch_name: str, *raw_lines) -> None:
        edge_refresh.apply_lines(
            samples.make_lines(spark, raw_lines).union(invalid_df), store, batch_name
        )

    # A pushdown limit of one key forces the Bloom prefilter on the stored owners.
    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", 1)
    invalid_df = samples.make_lines(spark, [None, "", dump(None, [make_call(B, "t")])])
    new_owner = number(999)
    apply_batch(
        "1",
        dump(A, [make_call(B, None, 10), make_call(B, "t", 0), make_call(None, "t")]),
        dump(B, []),
    )
    updated_dump = dump(
        A, [make_call(B, None, 7, None), make_call(B, "t", 5)], created_time="2024"
    )
    apply_batch(
        "2", updated_dump, updated_dump, dump(new_owner, [make_call(A, "t", 3)] * 2)
    )
    apply_batch("3")
    expected_changes = [("1", A, B, "insert", 10, 1), ("2", A, B, "update", 5, 1)]
    expected_changes += [
        ("2", B, A, "insert", 7, 1),
        ("2", new_owner, A, "insert", 6, 2),
    ]
    assert_rows(store.read(edge_refresh.CHANGES), expected_changes)
    assert_rows(
        store.read(edge_refresh.EDGES),
        [(A, B, 5, 1), (B, A, 7, 1), (new_owner, A, 6, 2)],
    )


def test_bloom_filters_skip_row_groups_whose_range_overlaps_new_ids(
    spark, store, monkeypatch
):
    def apply_batch(batch_name: str, rows: list[tuple]) -> None:
        with store.batch(batch_name) as batch:
            upserts.apply_profiles(make_df(spark, schemas.DUMP_PROFILES, rows), batch)

    monkeypatch.setattr(skipping, "ROW_GROUP_ROWS", 200)
    apply_batch(
        "base", [make_profile(2 * index, number(index)) for index in range(20_000)]
    )
    assert corrupt_row_groups(store, upserts.SEEN_DUMPS, {14}) > 0.98
    assert corrupt_row_groups(store, upserts.PROFILES, {number(7)}) > 0.98
    # Replay one dump and add a new ID within the min/max range of every existing row group.
    new_profiles = [
        make_profile(dump_id, number(7), "named") for dump_id in range(201, 40_000, 400)
    ]
    apply_batch("small", [make_profile(14, number(7)), *new_profiles])
    owner_keys = Keys.of(samples.watchlist(spark, number(7)), "user_mobile")
    stored_df = store.read(upserts.PROFILES, owner_keys)
    assert_rows(
        stored_df.select("dump_id", "real_name", "dump_cnt"), [(201, "named", 101)]
    )


def test_old_dumps_are_skipped_when_ids_exceed_pushdown_limit(
    spark, store, monkeypatch
):
    def apply_batch(batch_name: str, dump_ids: list[int]) -> None:
        with store.batch(batch_name) as batch:
            rows = [make_profile(dump_id, number(dump_id % 3)) for dump_id in dump_ids]
            upserts.apply_profiles(make_df(spark, schemas.DUMP_PROFILES, rows), batch)

    old_ids = range(0, 20_000, 2)
    replayed_ids = [14, 9_000]
    late_ids = [5, 13_001]
    new_ids = range(20_000, 23_000)
    monkeypatch.setattr(skipping, "ROW_GROUP_ROWS", 100)
    apply_batch("base", old_ids)
    assert corrupt_row_groups(store, upserts.SEEN_DUMPS, set(replayed_ids)) > 0.95
    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", 20)
    apply_batch("large", [*new_ids, *replayed_ids, *late_ids])
    expected = Counter(
        number(dump_id % 3) for dump_id in {*old_ids, *late_ids, *new_ids}
    )
    assert_rows(
        upserts.read_stored_profiles(store).select("user_mobile", "dump_cnt"),
        expected.items(),
    )


@pytest.mark.parametrize(
    ("words", "others"), [(keyed.SIEVE_WORDS, 5), (210, 1000), (1, 10**6)]
)
def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, words, others
):
    # 1,000 keys in 210 words match the load of ten million in the full filter, and saturate one word.
    monkeypatch.setattr(keyed, "SIEVE_WORDS", words)
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS k")
    keys_df = spark.range(0, 50_000, 50).selectExpr("int(nullif(id, 0)) AS k")
    candidate_keys = {
        key for (key,) in collect_sorted_rows(keyed.bloom_prefilter(df, keys_df))
    }
    assert (
        candidate_keys >= {None, *range(50, 50_000, 50)}
        and len(candidate_keys) - 1000 <= others
    )
    assert keyed.bloom_prefilter(df, keys_df.limit(0)).isEmpty()


def test_large_batch_is_joined_without_shuffling_stored_rows(spark, store, monkeypatch):
    with store.batch("base") as batch:
        batch.upsert(
            BUCKETED, make_df(spark, BUCKETED.schema, zip(EDGE_CASE_KEYS, range(10)))
        )
    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", 2)
    incoming_df = make_df(
        spark, "k STRING", [(key,) for key in [*EDGE_CASE_KEYS[:7], "new"]]
    )
    with store.batch("large") as batch:
        joined_df = batch.with_stored(
            BUCKETED, incoming_df, Keys.of(incoming_df, "k"), [0], 8
        )
        assert_rows(
            joined_df.select("k", "stored.v"),
            [*zip(EDGE_CASE_KEYS, range(7)), ("new", None)],
        )
        plan = get_physical_plan(joined_df)
    assert "Bucketed: true" in plan and "LeftSemi" in plan
    assert "hashpartitioning(_their_hash" not in plan


@pytest.mark.parametrize(
    ("hashed", "join"), [(10**6, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_stored_calls_are_joined_without_an_exchange(
    spark, store, monkeypatch, hashed, join
):
    def make_monthly_calls(month: str):
        start_time = f"{month}-05 10:00:00"
        rows = [
            make_call_record(1, i, A, number(i), start_time, created=month)
            for i in range(99)
        ]
        return make_df(
            spark,
            schemas.CALLS,
            [*rows, make_call_record(1, 99, A, None, None, created=month)],
        )

    upserts.upsert_calls(
        make_monthly_calls("2024-01").union(make_monthly_calls("2024-02")), store
    )
    monkeypatch.setattr(buckets, "MAX_HASHED_ROWS", hashed)
    incoming_df = make_monthly_calls("2024-01").select(*schemas.CALL_KEY)
    # The store keeps its bucket count even if the shuffle partition count changes.
    with configured(spark, {"spark.sql.shuffle.partitions": "13"}):
        with Store(spark, store.root).batch("probe") as batch:
            owner_keys = Keys.of(incoming_df, "user_mobile")
            joined_df = batch.with_stored(
                upserts.CALLS, incoming_df, owner_keys, [0, 202401], 100
            )
            created_times = [row.stored.created_time for row in joined_df.collect()]
            plan = get_physical_plan(joined_df)
    assert sorted(created_times) == ["2024-01"] * 99 + ["2024-02"]
    assert join in plan and "Bucketed: true" in plan
    assert re.findall(r"Exchange .*?(REPARTITION_BY_NUM|\n)", plan) == [
        "REPARTITION_BY_NUM"
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketed_table_is_compacted_without_an_exchange(spark, store, monkeypatch):
    def upsert(value: int, keys: list) -> None:
        with store.batch(str(value)) as batch:
            batch.upsert(
                table, make_df(spark, table.schema, [(key, value) for key in keys])
            )

    def in_buckets_spy(*args):
        df = original_in_buckets(*args)
        write_plans.append(get_physical_plan(df))
        return df

    table = replace(BUCKETED, partition="pmod(hash(k), 3)")
    upsert(1, EDGE_CASE_KEYS)
    upsert(2, EDGE_CASE_KEYS[:4])
    write_plans = []
    original_in_buckets = buckets.in_buckets
    monkeypatch.setattr(buckets, "in_buckets", in_buckets_spy)
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    upsert(3, EDGE_CASE_KEYS[2:])
    assert ["Exchange" in plan for plan in write_plans] == [True, False]
    assert store.row_counts() == {table.name: len(EDGE_CASE_KEYS)}
    assert_rows(
        store.read(table), [(key, 2 + (i >= 2)) for i, key in enumerate(EDGE_CASE_KEYS)]
    )


def test_bucketed_table_stays_correct_after_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store, expected = Store(spark, str(tmp_path / "o'dd name")), {}
    for step in range(4):
        changes = {
            key: None if (i + step) % 3 == 0 else step
            for i, key in enumerate(EDGE_CASE_KEYS)
        }
        changes_df = make_df(spark, BUCKETED.schema, changes.items())
        with store.batch(str(step)) as batch:
            joined_df = batch.with_stored(
                BUCKETED, changes_df, Keys.of(changes_df, "k"), [0], len(changes)
            )
            assert_rows(
                joined_df.select("k", "stored.v"),
                [(k, expected.get(k)) for k in changes],
            )
            batch.upsert(BUCKETED, joined_df, delete=col("v").isNull())
        expected = changes
    assert_rows(
        store.read(BUCKETED), [item for item in expected.items() if item[1] is not None]
    )


def test_rejects_legacy_unbucketed_store(spark, store):
    Path(store.root, "commits").mkdir(parents=True)
    Path(store.root, "commits/0000000001.json").write_text(
        '{"batch": "old", "tables": {}}'
    )
    with pytest.raises(ValueError, match="without buckets"):
        with Store(spark, store.root).batch("new") as batch:
            upserts.apply_calls(make_df(spark, schemas.CALLS, []), batch)


def test_new_listing_prunes_unrelated_graph_partitions(spark, tmp_path):
    rows = [
        (number(index), A if index % 2 else B, 60, index) for index in range(1, 300)
    ]
    edges_df = make_df(spark, schemas.EDGES, rows)
    source = FileStreamSource(spark, tmp_path, "overdue_numbers")
    source.deliver([(1, number(1), None)])
    source.drain(overdue.start_exposure, edges_df)
    index = LinkIndex(Store(spark, f"{source.root}/graph"))
    (target_partition,) = (
        edges_df.filter(col("src") == number(3))
        .agg(index.table.partitions_met())
        .first()[0]
    )
    for partition in set(range(16)) - {target_partition}:
        corrupt_partition(index.store, index.table, partition)
    source.deliver([(2, number(3), None)])
    assert_rows(
        source.drain(overdue.start_exposure, edges_df).read(overdue.EXPOSURE),
        [(A, 2, 4, None)],
    )
    with pytest.raises(ValueError, match="another graph"):
        source.drain(overdue.start_exposure, edges_df.limit(5))


def test_link_index_spreads_skewed_key_across_tasks(spark, store):
    measures = ("1L AS calltime_sum", "1L AS calltime_cnt")
    edges_df = spark.range(30_000).selectExpr(
        "'hub' AS src", "string(id) AS dst", *measures
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        links_df = index_links(edges_df, store).links_of(
            samples.watchlist(spark, "hub")
        )
    assert (
        len(collect_sorted_rows(links_df)) == 30_000 and len(links_df.inputFiles()) >= 4
    )
    assert len({Path(file).parent for file in links_df.inputFiles()}) == 1
