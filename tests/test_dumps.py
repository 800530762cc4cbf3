"""Tests for parsing raw dump lines. All malformed lines here are synthetic."""

import hashlib
import json
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, size

from dialgraph.operators import dump_audits, dumps, watchlist
from tests.samples import DUMP_LINES, A, B, C, D, E, make_call, dump, make_lines, texts
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows

VALID_DUMP = dump(A, [make_call(B, "t")])


def collect_parse_faults(spark, lines) -> list[str | None]:
    parsed = dumps.parse_dumps(make_lines(spark, lines))
    return [row.fault for row in parsed.orderBy("line_id").collect()]


def test_ingest_report_rejects_and_volume(spark):
    parsed = dumps.parse_dumps(make_lines(spark, DUMP_LINES))
    assert_rows(dumps.ingest_report(parsed), [("dumps.txt", 7, 1, 1, 2, 5)])
    assert_rows(
        dumps.compute_dump_volume(parsed), [(A, 9, 2), (B, 4, 1), (D, 0, 1), (E, 0, 1)]
    )
    assert_rows(dumps.filter_has_calls(parsed).select("line_id"), [(1,), (2,), (3,)])
    rejects = [
        (5, None, "bad_json"),
        (6, E, "bad_calls"),
        (7, "", "no_owner"),
        (8, D, "bad_calls"),
    ]
    assert_rows(
        dumps.extract_rejects(parsed).drop("file_name"),
        [(*r, DUMP_LINES[r[0] - 1]) for r in rejects],
    )


def test_line_must_be_exactly_one_valid_json_object(spark):
    suffixes = [
        VALID_DUMP,
        f",{VALID_DUMP}",
        " x",
        ",",
        "]",
        "}",
        "]}",
        '],"x":[{}',
        ",null",
        "\u3000",
    ]
    suffixes += [',{"_dialgraph_end_of_text":true}', ',{"_end_":true}']
    non_objects = [
        f"[{VALID_DUMP}]",
        VALID_DUMP.replace('"', "'"),
        "null",
        "7",
        '"text"',
        "[]",
        "<html></html>",
    ]
    invalid_values = [
        "NaN",
        "Infinity",
        "01",
        "tru",
        '"\t"',
        '"\\x"',
        "[1,]",
        "1 /* c */",
    ]
    malformed = (
        [VALID_DUMP + suffix for suffix in suffixes]
        + non_objects
        + [f'{{"k":{v},{VALID_DUMP[1:]}' for v in invalid_values]
    )
    assert collect_parse_faults(spark, malformed) == ["bad_json"] * len(malformed)
    assert collect_parse_faults(spark, [f" \t{VALID_DUMP} ", "", " \t\u3000\xa0"]) == [
        None,
        "blank",
        "blank",
    ]


def test_json_validation_matches_stdlib_on_mutated_lines(spark):
    rng = random.Random(0)
    mutated = []
    for _ in range(3000):
        offset = rng.randrange(len(VALID_DUMP))
        patch = rng.choice(
            ["", "{", "}", "[", "]", ",", ":", '"', "\\", " ", "0", "null", "}]"]
        )
        mutated.append(
            VALID_DUMP[:offset]
            + patch
            + VALID_DUMP[offset + rng.choice([0, 1, 1, 5, 20]) :]
        )

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    valid_flags = [
        fault != "bad_json" for fault in collect_parse_faults(spark, mutated)
    ]
    assert [
        line
        for line, valid in zip(mutated, valid_flags)
        if valid != is_json_object(line)
    ] == []


def test_any_invalid_entry_rejects_call_section_but_keeps_profile(spark):
    valid_call = make_call(B, "t")
    durations = [12.5, 12.0, "12.5", "", None, "1分3秒", True, "1e2", [1], str(2**63)]
    records = [[valid_call, make_call(B, "t", duration)] for duration in durations]
    records += [None, "none", {}, [None], [7, valid_call], [[valid_call]], [{}]]
    sections = [
        {"call_info": [{"call_record": r}, {"call_record": [valid_call]}]}
        for r in records
    ]
    sections += [
        {"call_info": months} for months in (None, [], {}, "", [None], [7, {}], [{}])
    ]
    sections += [
        None,
        {},
        [],
        "",
        json.dumps({"call_info": [{"call_record": [valid_call]}]}),
    ]
    malformed = [
        json.dumps({"task_data": s, "user_mobile": A, "real_name": "x"})
        for s in sections
    ]
    parsed = dumps.parse_dumps(make_lines(spark, malformed))
    assert_rows(
        parsed.select("user_mobile", "real_name", "calls", "fault"),
        [(A, "x", None, "bad_calls")] * len(malformed),
    )


def test_extract_calls_preserves_order_and_parses_integer_durations(spark):
    line = dump(
        A,
        [make_call(B, "t", " 63 "), make_call(B, "t", "00063")],
        [],
        [{"call_time": -1}],
    )
    calls = dumps.extract_calls(dumps.parse_dumps(make_lines(spark, [line])))
    assert_rows(
        calls.select("call_pos", "call_other_number", "call_time"),
        [(0, B, 63), (1, B, 63), (2, None, -1)],
    )


def test_each_line_is_parsed_once_regardless_of_filters(spark):
    calls = dumps.extract_calls(
        dumps.filter_has_calls(dumps.parse_dumps(make_lines(spark, DUMP_LINES)))
    )
    assert (
        get_physical_plan(calls.filter("created_time > '2'")).count("from_json(") == 1
    )


def test_messages_do_not_depend_on_call_section(spark):
    irregular_month = {"sms_record": [None, {"fee": 10, "note": None}]}
    complete = dump(
        A, sections={"sms_info": [texts(B), irregular_month], "call_info": 7}
    )
    incomplete = dump(C, [], sections={"sms_info": [texts(B), {}]})
    assert_rows(
        dumps.read_messages(make_lines(spark, [complete, incomplete])),
        [
            (1, 0, A, B, (("msg_other_num", B),)),
            (1, 1, A, None, None),
            (1, 2, A, None, (("fee", "10"), ("note", None))),
        ],
    )


def test_account_attributes_as_rows_and_as_columns(spark):
    accounts = [{"Plan": " x ", "balance": -5, "status": None}, {}, [1], "none"]
    raw = make_lines(
        spark, [dump(A, sections={"account_info": account}) for account in accounts]
    )
    assert_rows(
        dumps.read_account_attributes(raw),
        [(1, A, "Plan", " x "), (1, A, "balance", "-5"), (1, A, "status", None)],
    )
    assert_rows(
        dumps.read_accounts(raw, ["balance", "plan"]),
        [(1, A, "-5", None), (2, A, None, None)],
    )


def test_channel_audit_distinguishes_null_from_missing(spark):
    both_null = '{"channel_attr":null,"channel_code":null}'
    raw = make_lines(
        spark, [both_null, "{}", '{"channel_attr":"","x":{"channel_code":1}}', "[]"]
    )
    assert_rows(
        dump_audits.audit_channels(raw),
        [(None, None, False, 1), (None, None, True, 1), ("", None, True, 1)],
    )


def test_fingerprints_depend_on_section_order(spark):
    sections = [
        {"b": None, "a": [1]},
        {"b": 1, "a": 2},
        {"a": 1, "b": 2},
        {},
        '{"a":1}',
        None,
    ]
    raw = make_lines(
        spark, [json.dumps({"task_data": section}) for section in sections]
    )
    ba, ab, empty = (hashlib.md5(text).hexdigest() for text in (b"ba", b"ab", b""))
    assert_rows(
        dump_audits.audit_structure(raw),
        [(ba, 2, 1), (ab, 1, 3), (empty, 1, 4), (None, 2, 5)],
    )


def test_schema_discovery_counts_values_and_lines_at_any_depth(spark):
    raw = [
        '{"a":[1,"1",{"b":null},2.5],"A":true}',
        '{"a":[[]]}',
        '{"a":NaN}',
        "[1]",
        "{}{}",
    ]
    assert_rows(
        dump_audits.discover_schema(make_lines(spark, raw)),
        [
            ("A", "boolean", 1, 1),
            ("a", "array", 2, 2),
            ("a[]", "array", 1, 1),
            ("a[]", "number", 2, 1),
            ("a[]", "object", 1, 1),
            ("a[]", "string", 1, 1),
            ("a[].b", "null", 1, 1),
        ],
    )
    nested = dump_audits.discover_schema(
        make_lines(spark, ['{"a":' * 200 + "1" + "}" * 200])
    )
    assert (".".join("a" * 200), "number", 1, 1) in collect_sorted_rows(nested)
    assert "Python" not in get_physical_plan(
        nested
    ) and "Arrow" not in get_physical_plan(nested)


def test_schema_discovery_step_count_does_not_depend_on_array_length(
    spark, monkeypatch
):
    def spy_aggregate(steps, *args):
        captured_steps.append(steps)
        return original_aggregate(steps, *args)

    captured_steps = []
    original_aggregate = aggregate
    monkeypatch.setattr(F, "aggregate", spy_aggregate)
    raw = make_lines(
        spark, [dump(A, [make_call(B, "t")] * count) for count in (1, 300)]
    )
    assert (
        "task_data.call_info[].call_record[]",
        "object",
        301,
        2,
    ) in collect_sorted_rows(dump_audits.discover_schema(raw))
    short_array_steps, long_array_steps = collect_sorted_rows(
        raw.select(size(captured_steps[-1]))
    )
    assert short_array_steps == long_array_steps


def test_schema_discovery_counts_all_values_in_random_and_duplicate_lines(spark):
    def generate_value(depth: int):
        kind = rng.choice([dict, list, None]) if depth else None
        if kind is None:
            return rng.choice([None, True, 1, -2.5, *strings])
        members = {
            key: generate_value(depth - 1)
            for key in rng.sample(strings, rng.randrange(4))
        }
        return members if kind is dict else list(members.values())

    def iter_fields(path: str, value):
        yield path, type_names[type(value)]
        if isinstance(value, dict):
            for key, member in value.items():
                yield from iter_fields(f"{path}.{key}", member)
        elif isinstance(value, list):
            for element in value:
                yield from iter_fields(f"{path}[]", element)

    rng = random.Random(0)
    strings = ["", "a b", "]]", "}{", "[{", '"}', "\\", "\n", "主叫"]
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    type_names |= {int: "number", float: "number"}
    values = [generate_value(depth) for depth in range(7) for _ in range(40)]
    serialized = [
        json.dumps({"k": value}, indent=rng.choice([None, 1])) for value in values
    ]
    raw = make_lines(spark, [*serialized, "{}", "{", "", None])
    fields_per_line = [list(iter_fields("k", value)) for value in values] * 2
    value_cnt = Counter(field for fields in fields_per_line for field in fields)
    line_cnt = Counter(field for fields in fields_per_line for field in set(fields))
    expected = [(*field, count, line_cnt[field]) for field, count in value_cnt.items()]
    assert_rows(dump_audits.discover_schema(raw.union(raw)), expected)
    assert dump_audits.discover_schema(raw.limit(0)).isEmpty()


def test_schema_discovery_raises_when_nesting_exceeds_parser_limit(spark):
    too_deep = '{"a":' * 1200 + '"]"' + "}" * 1200
    assert dump_audits.discover_schema(make_lines(spark, [too_deep[:-1]])).count() == 0
    with pytest.raises(PySparkException, match="too deeply"):
        dump_audits.discover_schema(make_lines(spark, [too_deep])).count()


def test_watchlist_exceeding_variant_size_limit_is_fully_parsed(spark):
    entry = """concat('"', n, '":"', n, repeat('x', 1000000 + id), '"')"""
    body = f"concat('{{', array_join(transform(sequence(1, 140), n -> {entry}), ','), '}}')"
    files = spark.range(1).selectExpr("id AS file_id", f"{body} AS body")
    assert watchlist.from_files(files).count() == 140
    assert watchlist.find_unreadable_files(files).count() == 0
    with pytest.raises(PySparkException, match="too large"):
        dump_audits.discover_schema(files.toDF("line_id", "line")).count()


def test_mixed_type_fields_are_inferred_as_variant(spark):
    raw = make_lines(
        spark, ['{"a":1,"b":"x"}', '{"a":"1","c":[true]}', "[1]", '{"d":1']
    )
    assert_rows(
        dump_audits.infer_schemas(raw),
        [("dumps.txt", 2, "OBJECT<a: VARIANT, b: STRING, c: ARRAY<BOOLEAN>>")],
    )
