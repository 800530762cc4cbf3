"""Tests for text file readers and for CSV and text exports. Malformed lines are synthetic."""

import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from dialgraph import schemas
from dialgraph.session import configured
from dialgraph.sources import exports, graph_csv, text_files
from tests import samples
from tests.samples import A, B
from tests.support import assert_rows, make_df, collect_sorted_rows

SPECIAL_CHARS = ["a", " ", '"', "\\", ",", "\n", "\r", "\0", "#", "\ufeff", "𠮷"]


def list_part_files(directory: str) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def test_line_ids_are_ordered_by_file_and_position_across_splits(spark, tmp_path):
    files = {
        "b+ 月.txt": [""] * 300 + [f"b{n}" for n in range(50)],
        "a.txt": ["x", "x"],
        "c": ["z"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        actual = sorted(text_files.read_lines(spark, f"{tmp_path}/*.txt").collect())
    assert [row[1:] for row in actual] == [
        (n, line) for n in sorted(files)[:2] for line in files[n]
    ]
    assert len({row.line_id for row in actual}) == len(actual)


def test_dumps_can_be_read_with_inferred_schema(spark, tmp_path):
    (tmp_path / "dumps.txt").write_text("\n".join(samples.DUMP_LINES[:3]))
    dumps = text_files.read_dumps_inferred(spark, str(tmp_path))
    balances = dumps.select("user_mobile", "task_data.account_info.balance")
    assert_rows(balances, [(A, "12"), (A, None), (B, None)])


def test_csv_round_trip_preserves_arbitrary_strings(spark, output):
    values = [None, "null", "\\N", "x" * 2_000_000]
    values += [
        "".join(chars)
        for size in range(4)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ]
    rows = [(value, index, values[-index]) for index, value in enumerate(values)]
    rows += [(None, None, None)] * 2
    df = make_df(spark, "first STRING, number BIGINT, last STRING", rows)
    exported = exports.export_csv(df, output, parts=3)
    assert_rows(exported, rows)
    assert len(list_part_files(output)) == 3
    exports.copy_to_single_file(exported, output, f"{output}.csv")
    assert_rows(exports.read_csv(spark, f"{output}.csv", df.schema), rows)


def test_export_without_line_breaks_is_splittable(spark, output):
    alphabet = [char for char in SPECIAL_CHARS if char not in "\r\n"]
    values = [
        None,
        *(
            "".join(chars)
            for size in range(4)
            for chars in product(alphabet, repeat=size)
        ),
    ]
    rows = [*zip(values, reversed(values)), (None, None)]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        exported = exports.export_csv(
            make_df(spark, "a STRING, b STRING", rows), output, parts=1
        )
        assert exported.selectExpr("spark_partition_id()").distinct().count() > 10
        assert_rows(exported, rows)


def test_export_does_not_overwrite_existing_output(spark, output):
    edges = make_df(spark, schemas.EDGES, samples.EDGES[:1])
    exports.export_csv(edges, output)
    with pytest.raises(FileExistsError):
        exports.export_csv(edges.limit(0), output)
    assert_rows(
        exports.read_positional(spark, output, list("abcd")), [(A, B, "100", "2")]
    )


def test_export_raises_when_rows_are_lost(spark, output):
    # A null in a single-column row is written as an empty line, which CSV readers skip.
    with pytest.raises(exports.ExportMismatchError):
        exports.export_csv(make_df(spark, "only STRING", [("a",), (None,)]), output)


def test_grouped_export_writes_one_file_per_group_and_preserves_keys(spark, output):
    rows = [
        (name, str(n), "x") for name in ("007", "a b/c=%20.txt", "") for n in range(20)
    ]
    df = make_df(spark, "name STRING, n STRING, x STRING", rows).repartition(4)
    assert_rows(exports.export_csv_per_group(df, output, "name"), rows)
    assert len(list_part_files(f"{output}/name=007")) == 1


def count_nonempty_partitions(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


def test_only_multiline_file_is_read_as_single_partition(spark, output):
    text_expr = "if(id = 777, 'two\\nlines', repeat('x', 50)) AS text"
    df = spark.range(8000).selectExpr("id", text_expr)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "12k"}):
        exported = exports.export_csv(df, output, parts=4)
        (multiline_file,) = json.loads(
            Path(output, exports.LINE_BREAKS_MANIFEST).read_text()
        )
        assert "two\nlines" in Path(output, multiline_file).read_text()
        for actual in (
            exported,
            exports.read_csv(spark, f"{output}/part-*", df.schema),
        ):
            assert count_nonempty_partitions(actual) == 3 * 10 + 1
            assert_rows(actual, collect_sorted_rows(df))


def test_multiline_detection_flags_exactly_the_files_with_line_breaks(spark, output):
    values = ["".join(chars) for chars in product('a"\\,\n\r', repeat=3)]
    rows = [
        (f"{index % 2}{'n' in repr(v)}{'r' in repr(v)}", v)
        for index, v in enumerate(values)
    ]
    df = make_df(spark, "name STRING, text STRING", rows)
    assert_rows(exports.export_csv_per_group(df, output, "name"), rows)
    for name in dict(rows):
        assert bool(exports.find_multiline_files(spark, f"{output}/name={name}")) == (
            "True" in name
        )


def test_oversized_file_is_rejected_before_reading(spark, tmp_path):
    (tmp_path / "small.json").write_text("{}")
    assert (
        text_files.read_whole_files(spark, str(tmp_path), max_bytes=2).first().body
        == "{}"
    )
    with (tmp_path / "huge.json").open("wb") as sparse_file:
        sparse_file.truncate(3 * 2**30)
    with pytest.raises(
        text_files.FileTooLarge, match="huge.json has 3,221,225,472 bytes"
    ):
        text_files.read_whole_files(spark, str(tmp_path))


def test_edge_lines_are_validated(spark, tmp_path):
    valid = ["a,b,1,2", ' a,"a",0000000007,9999999999', "a,ab,1,1"]
    invalid = [
        "",
        "src,dst,calltime_sum,calltime_cnt",
        "a,a,1,1",
        ",b,1,1",
        "a,b,1",
        "a,b,1,1,",
    ]
    invalid += [
        "a,b,0,1",
        "a,b,1,00",
        "a,b,-1,1",
        "a,b,1, 1",
        "a,b,１,1",
        "a,b,12345678901,1",
    ]
    (tmp_path / "edges.csv").write_text("\n".join(valid + invalid))
    assert_rows(
        graph_csv.read_edges(spark, str(tmp_path)),
        [("a", "b", 1, 2), (" a", '"a"', 7, 9999999999), ("a", "ab", 1, 1)],
    )
    rejected = graph_csv.rejected_edge_lines(
        text_files.read_lines(spark, str(tmp_path))
    )
    assert_rows(rejected.select("line"), [(line,) for line in invalid])
    with pytest.raises(PySparkException, match="bad edge line"):
        graph_csv.read_edges(spark, str(tmp_path), strict=True).count()
    assert (
        graph_csv.parse_edges(samples.make_lines(spark, valid), strict=True).count()
        == 3
    )


def test_vertex_lines_require_fifteen_fields(spark, tmp_path):
    line = f'{A},1,#2,,{2**63},-5,6.0,"a, \\"b\\"","", c ,,,,,TRUE'
    (tmp_path / "vertices.csv").write_text(
        "\n".join([line, line + ",", line[:-5], "", A])
    )
    assert_rows(
        graph_csv.read_vertices(spark, str(tmp_path)),
        [
            (
                A,
                1,
                None,
                None,
                None,
                -5,
                None,
                'a, "b"',
                None,
                " c ",
                None,
                None,
                None,
                None,
                True,
            )
        ],
    )
