"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, udf

from dialgraph import cli, schemas
from dialgraph.functions.digests import content_digest
from dialgraph.plans import edge_refresh, exposure_update, ingest, risk_ranking, upserts
from dialgraph.sources import skipping
from dialgraph.sources.store import Batch, Store
from tests import samples
from tests.samples import MASKED, A, B, C, make_call, dump, make_call_record
from tests.support import (
    assert_rows,
    data_dir,
    make_df,
    collect_sorted_rows,
    corrupt_partition,
)


def run_cli(spark, *args) -> None:
    cli.run(spark, cli.parse([str(arg) for arg in args]))


def read_sorted_lines(path: Path) -> list[str]:
    files = sorted(path.rglob("part-*")) if path.is_dir() else [path]
    return sorted(line for file in files for line in file.read_text().splitlines())


def inject_write_failure(monkeypatch, table, batch_number: int) -> None:
    """Raise InterruptedError when the given batch writes to the given table."""
    original_write = Batch._write

    def failing_write(batch, target_table, df):
        if target_table == table and batch.store.version + 1 == batch_number:
            raise InterruptedError
        return original_write(batch, target_table, df)

    monkeypatch.setattr(Batch, "_write", failing_write)


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Create a directory with two monthly dumps, two watchlist files and the built graph."""
    home = tmp_path_factory.mktemp("jobs")
    for folder in ("dumps", "overdue"):
        (home / folder).mkdir()
    first_line, second_line, *other_lines = samples.DUMP_LINES
    (home / "dumps/05.txt").write_text("\n".join([first_line, *other_lines]))
    (home / "dumps/06.txt").write_text(second_line)
    (home / "overdue/list.json").write_text(samples.WATCHLIST_FILE)
    # Simulate a truncated upload.
    (home / "overdue/cut.json").write_text(f'{{"0": "{A}"')
    run_cli(spark, "build-graph", home / "dumps/*.txt", home / "graph")
    return home


def test_build_graph_writes_tables_csv_copies_quarantine_and_report(spark, home):
    graph_dir = home / "graph"
    assert read_sorted_lines(graph_dir / "edges") == [
        ",".join(map(str, edge)) for edge in samples.EDGES
    ]
    assert read_sorted_lines(graph_dir / "vertices")[1:3] == [
        f'{B},231,5,131,3,100,2,"B, \\"the second\\"",,,,2017-05-21 00:00:00,,,true',
        f"{C},200,3,,,200,3,,,,,,,,",
    ]
    for table in ("edges", "vertices"):
        assert read_sorted_lines(graph_dir / f"{table}.csv") == read_sorted_lines(
            graph_dir / table
        )
        assert len(list((graph_dir / table).glob("part-*"))) == 4
    reasons = [
        json.loads(line)["reason"]
        for line in read_sorted_lines(graph_dir / "quarantine/log")
    ]
    assert reasons == ["bad_json", "bad_calls", "no_owner", "bad_calls"]
    assert_rows(
        spark.read.parquet(str(graph_dir / "ingest_report")),
        [("05.txt", 6, 1, 1, 2, 4), ("06.txt", 1, 0, 0, 0, 1)],
    )
    assert_rows(
        spark.sql("SELECT user_mobile FROM graph_vertices WHERE file_people"),
        [(A,), (B,)],
    )


@pytest.mark.parametrize(
    "command", [["build-graph"], ["export-monthly", "edges"], ["load-edges"]]
)
def test_rejects_existing_output_path(spark, home, command):
    with pytest.raises(FileExistsError):
        run_cli(spark, *command, home / "dumps", home / "graph")


def test_single_month_export_matches_its_partition_in_full_export(
    spark, home, tmp_path
):
    run_cli(spark, "export-monthly", "vertices", home / "dumps", tmp_path / "all")
    run_cli(
        spark, "export-monthly", "vertices", home / "dumps/06.txt", tmp_path / "one"
    )
    single_month_lines = read_sorted_lines(tmp_path / "one/vertices")
    assert len(single_month_lines) == 4
    assert single_month_lines == read_sorted_lines(
        tmp_path / "all/vertices/file_name=06.txt"
    )


def test_subscribers_are_exported_with_statistics_and_ids(spark, home, tmp_path):
    run_cli(
        spark, "export-monthly", "subscribers", home / "dumps/05.txt", tmp_path / "out"
    )
    assert read_sorted_lines(tmp_path / "out/subscribers")[1].endswith(
        ',4,191,47.75,"{\\"杭州\\":4}"'
    )
    assert spark.read.parquet(f"{tmp_path}/out/owner_stats").count() == 2
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/vertex_ids"), [("05.txt", A), ("05.txt", B)]
    )


def test_rows_per_part_option_allows_more_than_four_files(spark, home, tmp_path):
    run_cli(spark, "build-graph", home / "dumps", tmp_path / "g", "--rows-per-part", 1)
    assert len(read_sorted_lines(tmp_path / "g/edges")) == 5
    assert max((tmp_path / "g/edges").glob("part-*")).name.startswith("part-00004")


def test_export_cohort_writes_standalone_subgraph(spark, home, tmp_path):
    input_paths = home / "graph/edges", home / "graph/vertices", home / "overdue"
    run_cli(spark, "export-cohort", *input_paths, tmp_path / "one", "--size", 1)
    assert (
        read_sorted_lines(tmp_path / "one/edges")
        == read_sorted_lines(home / "graph/edges")[:4]
    )
    expected_vertices = [
        f"{A},Person A,false,2",
        f'{B},"B, \\"the second\\"",true,1',
        f"{C},,true,1",
    ]
    assert read_sorted_lines(tmp_path / "one/vertices") == expected_vertices


def test_archive_partitions_by_month_and_quarantines_unparseable_start_times(
    spark, home, tmp_path
):
    run_cli(spark, "archive-calls", home / "dumps", tmp_path / "a")
    may_df = spark.read.parquet(f"{tmp_path}/a/calls/call_month=2017-05")
    assert_rows(
        may_df.select("user_mobile", "call_other_number", "copy_cnt"),
        [(A, C, 2), (B, C, 2)],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/a/quarantine/calls")
    assert_rows(
        quarantined_df.select("call_start_time", "reason"),
        [("2017-05-04", "unreadable_start")],
    )


def test_risk_jobs_run_on_published_graph(spark, home, tmp_path):
    edges_dir = home / "graph/edges"
    vertices_dir = home / "graph/vertices"
    overdue_dir = home / "overdue"

    def read_output(table: str):
        return spark.read.parquet(str(tmp_path / table))

    run_cli(spark, "check-graph", edges_dir, vertices_dir, tmp_path / "check")
    assert_rows(read_output("check/problems"), [])
    assert_rows(read_output("check/line_counts"), [("edges", 5, 0), ("vertices", 4, 0)])

    run_cli(spark, "report-exposure", edges_dir, overdue_dir, tmp_path / "report")
    assert_rows(read_output("report/exposure"), samples.EXPOSURE)
    assert_rows(
        read_output("report/top"),
        [(rank, *row) for rank, row in enumerate(samples.EXPOSURE, 1)],
    )
    expected_cohort = [
        (rank, *row[:2], True) for rank, row in enumerate(samples.EXPOSURE, 1)
    ]
    assert_rows(read_output("report/cohort"), expected_cohort)
    assert (
        read_output("report/quarantine/watchlist_files")
        .first()
        .file_id.endswith("cut.json")
    )

    run_cli(spark, "weigh", edges_dir, overdue_dir, tmp_path / "weights", "--shrink", 0)
    assert read_output("weights/weights").filter(f"dst = '{MASKED}'").first().w2 == 0

    run_cli(spark, "match-overdue", vertices_dir, overdue_dir, tmp_path / "matches")
    assert_rows(spark.table("overdue_matches"), [(B, 'B, "the second"', True)])
    assert_rows(
        spark.sql("SELECT user_mobile FROM saved_vertices"), zip([A, B, C, MASKED])
    )

    run_cli(spark, "audit-monthly", home / "dumps")
    calls_per_file_df = spark.sql(
        "SELECT file_name, count(*) FROM monthly_calls GROUP BY 1"
    )
    assert_rows(calls_per_file_df, [("05.txt", 8), ("06.txt", 5)])

    run_cli(spark, "compact", edges_dir, vertices_dir, tmp_path / "compact")
    assert (
        read_sorted_lines(tmp_path / "compact/vertices.csv")
        == read_sorted_lines(vertices_dir)
        != []
    )


def test_query_result_can_be_shown_or_saved(spark, output, capsys):
    run_cli(spark, "query", "incoming_edges", data_dir("sf0.001"), "--save", output)
    edge = spark.read.parquet(output).first()
    run_cli(spark, "callers", data_dir("sf0.001"), edge.dst, "--show", 1000)
    assert edge.src in capsys.readouterr().out


@pytest.mark.parametrize(
    ("commands", "expected"),
    [
        ("audit-monthly {home}/dumps/06.txt", "|06.txt|5|1|0|0|3|1|1|"),
        ("rank {home}/dumps {home}/overdue {out} --top 1", f"|1|{A}|2|"),
        ("refresh-edges {home}/dumps/06.txt {out}", "|06.txt|insert|3|"),
        (
            f"refresh-edges {{home}}/dumps {{out}}; reports {{out}} {B}",
            f"|{B}|{A}|31|1|30|1|",
        ),
        (
            f"index-graph {{home}}/graph/edges {{out}}; contacts {{out}} {B}",
            f"|{B}|{A}|131|3|",
        ),
        (
            "track-accounts {home}/dumps {out}; accounts {out} 2018-01-01",
            f"|{A}|balance|12|",
        ),
        ("predict-contacts {home}/graph/edges {out}", f"|{B}|1|{MASKED}|"),
        ("fit-scorecard {data} {out}; apply-scorecard drift {data} {out}", "|drift|"),
        ("load-edges {home}/graph/edges.csv {out} --strict", "|edges|5|"),
        ("load-subscribers {home}/graph/vertices", f"|{A}|241|5|"),
        ("load-watchlist {home}/overdue {out}", "|watchlist|3|"),
        ("update-exposure {data} {out} 2024-01-01", "|0|1|"),
        ("pagerank biased {data} {out} --iterations 1", "|user_mobile|score|"),
        ("segment {data} {out} --k 2", "|segment|subscriber_cnt|"),
        ("summarise-reach {data} {out}; reach {out} 1999-01 1999-12", "|0|0|0|"),
        ("block {data} 1370", "|1370"),
        ("block {home}/graph/edges 138", f"|{B}|{C}|100|2|"),
        ("callers {home}/graph/edges.csv " + A, f"|{MASKED}|{A}|10|1|"),
        (
            f"trace {{home}}/dumps/*.txt {A} {B}",
            f"|{B}|{B}|{A}|2017-04-0210:00:00|杭州|31|",
        ),
        ("trace {data} 1 2", "|file_phone|"),
        ("stream-rows alerts {data} {out}", ""),
    ],
)
def test_commands_print_their_result(spark, home, output, capsys, commands, expected):
    paths = {"home": home, "data": data_dir("sf0.001"), "out": output}
    for command in commands.split(";"):
        run_cli(spark, *(arg.format(**paths) for arg in command.split()))
    assert expected in capsys.readouterr().out.replace(" ", "")


def test_ranking_resumes_after_failure_and_detects_changed_input(
    spark, store, monkeypatch, caplog
):
    lines_df = samples.make_lines(spark, samples.DUMP_LINES)
    files_df = make_df(spark, schemas.WATCHLIST_FILES, [(1, samples.WATCHLIST_FILE)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, risk_ranking.VERTICES, 3)
        risk_ranking.rank_from_dumps(lines_df, files_df, store)
    resumed_store = Store(spark, store.root)
    assert list(resumed_store.batches()) == ["ingest", "edges"]
    ranking_df = risk_ranking.rank_from_dumps(
        lines_df.repartition(3), files_df, resumed_store, k=2
    )
    assert_rows(ranking_df, [(1, *samples.EXPOSURE[0]), (2, *samples.EXPOSURE[1])])
    expected_counts = {
        "profiles": 5,
        "calls": 13,
        "rejects": 4,
        "edges": 5,
        "vertices": 4,
        "exposure": 4,
    }
    assert resumed_store.row_counts() == expected_counts | {
        "unreadable_watchlist_files": 0
    }
    assert resumed_store.version == 4

    # The second upload is intentionally truncated.
    new_files_df = make_df(
        spark, schemas.WATCHLIST_FILES, [(1, json.dumps({"0": A})), (2, "{")]
    )
    assert risk_ranking.rank_from_dumps(lines_df, new_files_df, resumed_store).first()[
        1:3
    ] == (B, 1)
    assert resumed_store.version == 5 and "1 unreadable watchlist files" in caplog.text
    with pytest.raises(ValueError, match="other dumps"):
        risk_ranking.rank_from_dumps(
            lines_df.filter("line_id > 1"), new_files_df, resumed_store
        )


def test_incremental_refresh_inserts_updates_and_deletes_edges(
    spark, store, tmp_path, monkeypatch
):
    first_lines = [
        dump(A, [make_call(B, "1", 50), make_call(B, "1", 50), make_call(C, "2")]),
        "not JSON",
    ]
    second_lines = [
        dump(A, [make_call(C, "2", 0), make_call(MASKED, "3", 7)]),
        dump(B, [make_call(A, "1", 9, "被叫")]),
    ]
    pattern = f"{tmp_path}/*.txt"
    (tmp_path / "[1].txt").write_text("\n".join(first_lines))
    edge_refresh.refresh_from_files(pattern, store)

    (tmp_path / "[1].txt").write_text("This file must not be read again.")
    (tmp_path / "[2] new.txt").write_text("\n".join(second_lines))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, edge_refresh.EDGES, 2)
        edge_refresh.refresh_from_files(pattern, store)
    resumed_store = Store(spark, store.root)
    assert_rows(
        edge_refresh.refresh_from_files(pattern, resumed_store),
        [
            ("[1].txt", A, B, "insert", 100, 2),
            ("[1].txt", A, C, "insert", 60, 1),
            ("[2] new.txt", A, B, "update", 50, 1),
            ("[2] new.txt", A, C, "delete", None, None),
            ("[2] new.txt", A, MASKED, "insert", 7, 1),
        ],
    )
    assert_rows(
        resumed_store.read(edge_refresh.EDGES), [(A, B, 50, 1), (A, MASKED, 7, 1)]
    )
    assert resumed_store.read(ingest.REJECTS).count() == 1


@pytest.mark.parametrize("order", [("01", "02"), ("02", "01", "02")])
def test_call_upserts_are_order_independent_and_idempotent(spark, store, order):
    start_time = "2024-01-05 10:00:00"
    batches = {
        "01": [
            make_call_record(9, 0, A, B, start_time, 1, created="01"),
            make_call_record(9, 1, A, None, None, 2),
        ],
        "02": [
            make_call_record(8, 0, A, B, start_time, 3, created="02"),
            make_call_record(8, 1, A, None, None, 4),
        ],
    }
    for batch_name in order:
        with store.batch(batch_name) as batch:
            upserts.apply_calls(
                make_df(spark, schemas.CALLS, batches[batch_name] * 2), batch
            )
    assert_rows(
        upserts.read_stored_calls(store).select(
            "call_other_number", "call_time", "first_batch"
        ),
        [(B, 3, "01"), (None, 2, "01")],
    )


def test_upsert_reprocesses_only_months_with_new_rows(spark, store):
    rows = [
        make_call_record(1, 0, A, B, "t", created="2024-01"),
        make_call_record(2, 0, B, A, "t", created="2024-02"),
    ]
    upserts.upsert_calls(make_df(spark, schemas.CALLS, rows), store)
    late_row = make_call_record(3, 0, C, A, "t", created="2024-01")
    stored_df = upserts.upsert_calls(
        make_df(spark, schemas.CALLS, [*rows, late_row]), store
    )
    assert (stored_df.count(), store.version) == (3, 3)


@pytest.mark.parametrize("pushed", [skipping.MAX_PUSHED_KEYS, 1])
def test_upsert_scans_input_once_plus_once_per_new_month(
    spark, store, monkeypatch, pushed
):
    def count_read(_):
        rows_read.add(1)
        return True

    monkeypatch.setattr(skipping, "MAX_PUSHED_KEYS", pushed)
    months = ["2024-01", "2024-02", "2024-03"]
    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        make_call_record(1, 0, owner, C, "t", created=month)
        for month in months
        for owner in (A, B)
    ]
    counting_filter = udf(count_read, "boolean").asNondeterministic()("dump_id")
    calls_df = make_df(spark, schemas.CALLS, rows).filter(counting_filter)
    assert upserts.upsert_calls(calls_df, store).count() == 2
    assert rows_read.value == len(rows) * (1 + len(months))
    upserts.upsert_calls(calls_df, store)
    assert rows_read.value == len(rows) * (2 + len(months))


def test_upsert_deduplicates_calls_with_null_or_malformed_keys(spark, store):
    assert upserts.upsert_calls(make_df(spark, schemas.CALLS, []), store).isEmpty()
    start_times = [
        None,
        "",
        "2024-01",
        "2023-12-31 23:59:59",
        "2024/04/01",
        "07-01 08:00",
        "2024-13-01",
    ]
    keys = [
        (owner, peer, start_time)
        for owner, peer in [(A, B), (None, None)]
        for start_time in start_times
    ]
    created_times = [None, "1999-01-01", "2024-05-01", "2024-06-01"]
    rows = [
        make_call_record(i, 0, *key, i, created=time)
        for i, time in enumerate(created_times)
        for key in keys
    ]
    calls_df = make_df(spark, schemas.CALLS, rows * 2)
    stored_df = upserts.upsert_calls(calls_df, store)
    expected = [(*key, 3, "0000-00") for key in keys]
    assert_rows(
        stored_df.select(*schemas.CALL_KEY, "call_time", "first_batch"), expected
    )
    assert list(store.batches()) == ["0000-00", "2024-05", "2024-06"]

    june_df = calls_df.filter("dump_id = 3").withColumn("first_batch", lit("2024-06"))
    assert (
        store.batches()["2024-06"]
        == june_df.agg(content_digest(*june_df.columns)).first()[0]
    )


@pytest.mark.parametrize("table", ["calls", "profiles"])
def test_upsert_applies_distinct_batches_of_equal_size_and_skips_replays(
    spark, store, table
):
    def upsert_dump(dump_id: int, owner: str):
        if table == "calls":
            row = make_call_record(dump_id, 0, owner, C, "t", created="2024-01")
            return upserts.upsert_calls(make_df(spark, schemas.CALLS, [row]), store)
        row = dump_id, owner, None, None, None, None, "2024-01", None, None
        return upserts.upsert_profiles(
            make_df(spark, schemas.DUMP_PROFILES, [row]), store
        )

    upsert_dump(1, A)
    upsert_dump(2, B)
    assert_rows(upsert_dump(2, B).select("user_mobile"), [(A,), (B,)])
    assert store.version == 2


def test_refresh_reads_only_affected_month_partitions(spark, store):
    def apply_batch(batch_name: str, *calls) -> None:
        row = int(batch_name), batch_name, dump(A, [*calls], created_time=batch_name)
        edge_refresh.apply_lines(
            make_df(spark, schemas.LINES, [row]), store, batch_name
        )

    apply_batch(
        "1",
        make_call(B, "2023-01-05 10:00:00", 10),
        make_call(B, "2024-06-05 10:00:00", 20),
    )
    corrupt_partition(store, edge_refresh.WINNERS, 202301)
    apply_batch(
        "2",
        make_call(B, "2024-06-05 10:00:00", 25),
        make_call(B, "2024-06-06 10:00:00", 5),
    )
    assert_rows(store.read(edge_refresh.EDGES), [(A, B, 40, 3)])


def test_profile_upserts_resume_and_order_dumps_by_created_time(
    spark, store, monkeypatch
):
    def make_profile(dump_id, name, created_time):
        return dump_id, A, name, None, None, None, created_time, None, None

    initial_df = make_df(
        spark,
        schemas.DUMP_PROFILES,
        [make_profile(1, None, "2024-01"), make_profile(3, "March", "2024-03")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, upserts.PROFILES, 2)
        upserts.upsert_profiles(initial_df, store)
    resumed_store = Store(spark, store.root)
    upserts.upsert_profiles(initial_df, resumed_store)
    assert list(resumed_store.batches()) == ["2024-01", "2024-03"]

    late_df = make_df(
        spark, schemas.DUMP_PROFILES, [make_profile(2, "February", "2024-02")] * 2
    )
    with resumed_store.batch("late delivery") as batch:
        upserts.apply_profiles(late_df.union(initial_df), batch)
    stored_df = upserts.read_stored_profiles(resumed_store).select(
        "real_name", "created_time", "dump_cnt"
    )
    assert_rows(stored_df, [("February", "2024-01", 3)])


def test_exposure_update_is_idempotent(spark, store):
    edges_df = make_df(spark, schemas.EDGES, samples.EDGES)
    june = datetime(2024, 6, 1)
    listings_df = make_df(
        spark, schemas.LISTINGS, [(1, C, None), (2, C, june), (3, B, june)]
    )
    assert_rows(
        exposure_update.apply_listings_since(edges_df, listings_df, store, june),
        [(A, 1, 2), (C, 0, 1)],
    )
    counts = collect_sorted_rows(store.read(exposure_update.COUNTS))
    assert counts == [row[:2] for row in samples.EXPOSURE]
    assert_rows(
        exposure_update.apply_listings_since(edges_df, listings_df, store, june), []
    )
    assert_rows(store.read(exposure_update.COUNTS), counts)
