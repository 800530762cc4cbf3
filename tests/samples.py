"""Shared sample data for tests. All people, numbers and malformed lines are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from dialgraph import schemas
from dialgraph.sources.tables import TABLES
from tests.support import make_arrow_table, make_df

A = "13700000001"
B = "13800000002"
C = "13900000003"
D = "15000000004"
E = "18600000005"
MASKED = "158********"
OUT, IN = "主叫", "被叫"


def make_call(peer, start_time, duration="60", kind=OUT, address="北京") -> dict:
    return {
        "call_other_number": peer,
        "call_start_time": start_time,
        "call_address": address,
        "call_time": duration,
        "call_type_name": kind,
    }


def dump(owner, *months, sections=None, **profile) -> str:
    """Build a raw JSON dump line from one list of calls per month."""
    task_data = {
        "call_info": [{"call_record": calls} for calls in months],
        **(sections or {}),
    }
    return json.dumps(
        {"user_mobile": owner, **profile, "task_data": task_data}, ensure_ascii=False
    )


def texts(*peers) -> dict:
    return {"sms_record": [{"msg_other_num": peer} for peer in peers]}


def make_lines(spark, lines, file_name="dumps.txt"):
    """Build a DataFrame of raw lines for a single file, with line IDs starting at 1."""
    rows = [(line_id, file_name, line) for line_id, line in enumerate(lines, 1)]
    return make_df(spark, schemas.LINES, rows)


def make_call_record(
    dump_id,
    pos,
    owner,
    peer,
    start_time,
    duration=60,
    kind=OUT,
    created=None,
    address=None,
):
    """Build a row matching ``schemas.CALLS``."""
    return dump_id, pos, owner, created, peer, start_time, address, duration, kind


def watchlist(spark, *numbers):
    return make_df(spark, "user_mobile STRING", [(number,) for number in numbers])


# A has two overlapping dumps, B a dump with a duplicate call, C a truncated line, D no call list
# and E an invalid duration. There is also a blank line and a line with no owner.
DUMP_LINES = [
    dump(
        A,
        [
            make_call(B, "2017-04-01 10:00:00"),
            make_call(B, "2017-04-02 10:00:00", "30", IN),
        ],
        [
            make_call(C, "2017-05-03 10:00:00", "100", OUT, "上海"),
            make_call("95533", "2017-05-04", 20),
        ],
        sections={
            "account_info": {"balance": "12"},
            "sms_info": [texts(B, "10086"), texts(B, C)],
        },
        created_time="2017-05-20 00:00:00",
        channel_attr="north",
        channel_code="c1",
    ),
    dump(
        A,
        [
            make_call(C, "2017-05-03 10:00:00", "100", OUT, "上海"),
            make_call(B, "2017-06-05 10:00:00", "40"),
            make_call(A, "2017-06-06 10:00:00", "5"),
            make_call(D, "2017-06-07 10:00:00", "0", OUT, None),
            make_call(MASKED, "2017-06-08 10:00:00", "10", "呼转", "未知"),
        ],
        real_name="Person A",
        created_time="2017-06-20 00:00:00",
        channel_attr="north",
        channel_code="c2",
    ),
    dump(
        B,
        [
            make_call(A, "2017-04-01 10:00:00", "60", IN, "杭州"),
            make_call(A, "2017-04-02 10:00:00", "31", OUT, "杭州"),
            make_call(C, "2017-05-09 10:00:00", "50", OUT, "杭州"),
            make_call(C, "2017-05-09 10:00:00", "50", OUT, "杭州"),
        ],
        real_name='B, "the second"',
        created_time="2017-05-21 00:00:00",
    ),
    "",
    dump(C, [])[:-8],
    dump(
        E,
        [make_call(A, "2017-05-10", "15"), make_call(B, "2017-05-11", "abc")],
        real_name="Person E",
    ),
    dump("", []),
    dump(D),
]
EDGES = [
    (A, B, 100, 2),
    (A, C, 100, 1),
    (B, A, 31, 1),
    (B, C, 100, 2),
    (MASKED, A, 10, 1),
]
WATCHLIST_FILE = json.dumps({"0": C, "1": B, "2": C, "3": E}, indent=1)
EXPOSURE = [
    (A, 2, 241 / 3, 5 / 3),
    (B, 1, 115.5, 2.5),
    (C, 1, 100.0, 1.5),
    (MASKED, 0, 0.0, 0.0),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate low-cardinality data for every table, so ties, nulls and duplicates are common."""
    rng = random.Random(seed)
    pick = rng.choice
    owners = [f"137000000{n:02d}" for n in range(30)] + [
        MASKED,
        "",
        " 1370000000",
        "1𠮷",
    ]
    peers = [
        *owners[:9],
        *owners[-4:],
        None,
        "未知",
        "95533",
        "1370000000\n",
        f"{A}\n",
        "１" * 11,
    ]
    seconds = (0, 3, 5, 6, 10, 55)
    starts = [
        f"2024-03-10 02:{m:02d}:{s:02d}" for m in (0, 10, 20, 40) for s in seconds
    ]
    starts += [
        "2024-02-29 23:59:58",
        "2024-03-01 00:00:01",
        "2023-11-05 01:30:00",
        None,
        "",
    ]
    starts += [
        "2023-02-29 10:00:00",
        "2024-03-10 24:00:00",
        "2024-3-10 2:00:00",
        "03-10 02:00:00",
    ]
    created = [
        None,
        "",
        "2024-03-10 02:10:00",
        "2024-03-10 02:10:00",
        "2024-04-01 00:00:00",
    ]
    strings = [None, "", "未知", " a ", 'q"r', "x,y", "z\\", "𠮷", "two\r\nlines"]
    call_types = [OUT, OUT, OUT, IN, IN, IN, None, "", f"{OUT} "]
    id_codes = [
        None,
        "",
        "1" * 17 + "x",
        "1" * 17 + "X",
        f" {'2' * 18} ",
        "2" * 18,
        "3" * 14 + "****",
    ]
    tables = {name: [] for name in TABLES}

    for dump_id in range(70):
        owner = pick(owners[:6] if dump_id % 2 else owners)
        fields = [
            pick(strings),
            pick(id_codes),
            pick(strings),
            pick(strings),
            pick(created),
            None,
            "c",
        ]
        calls = [
            (
                pick(peers),
                pick(starts),
                pick(strings),
                pick([-1, 0, 30, 30, 60]),
                pick(call_types),
            )
            for _ in range(pick([0, 8, 30, 60]))
        ]
        calls += calls[:2]
        sms_peers = [pick(peers) for _ in range(pick([0, 4]))]
        for _ in range(pick([1, 1, 1, 2])):
            tables["dump_profiles"].append((dump_id, owner, *fields))
            for pos, details in enumerate(calls):
                tables["call_records"].append(
                    (dump_id, pos, owner, fields[4], *details)
                )
            for pos, peer in enumerate(sms_peers):
                tables["sms_records"].append(
                    (dump_id, pos, owner, peer, starts[pos], None)
                )
        records = [
            make_call(p, s, pick([t, f" {t} "]), k, a) for p, s, a, t, k in calls
        ]
        sections = {
            "sms_info": pick(
                [
                    [texts(*sms_peers)],
                    [texts(*sms_peers), {}],
                    [{"sms_record": [None]}],
                    7,
                ]
            ),
            "account_info": pick(
                [{"balance": -5, "Status": None, "n": pick(strings)}, {}, [], ""]
            ),
            **pick(
                [{}] * 9
                + [{"call_info": [7]}, {"call_info": {}}, {"call_info": [None]}]
            ),
        }
        profile = dict(zip(schemas.PROFILE_FIELDS, fields[: pick([4, 7, 7])]))
        line = dump(owner, records[:5], [], records[5:], sections=sections, **profile)
        malformed = [
            line[:-1],
            line + line,
            f"[{line}]",
            line + "x",
            "\u3000\t",
            "{}",
            "null",
        ]
        for text in [line, pick(malformed + [line])]:
            tables["dump_lines"].append(
                (len(tables["dump_lines"]), pick(["a b.txt", "07"]), text)
            )

    for src in owners:
        for dst in rng.sample(owners[:12] + owners[-4:], 3):
            tables["call_edges"].append(
                (src, dst, pick([-5, 0, 90]), pick([-1, 0, 1, 1, 2, 9]))
            )
            for tail in rng.sample(
                ["7,1", "9999999999,02", "0,1", "1", "1,1,", "+1,1", " 1,1"], 3
            ):
                tables["edge_lines"].append(
                    (len(tables["edge_lines"]), "e", f"{src},{dst},{tail}")
                )
        for tail in rng.sample(
            ["true", "TRUE", "", "true,", " true"], pick([0, 1, 1, 2])
        ):
            name = pick(['"a, \\"b\\""', '""', " c "])
            line = f"{src},7,{pick(['1', '#1', ''])},,,{2**63},-3,{name},,,,,,,{tail}"
            tables["vertex_lines"].append((len(tables["vertex_lines"]), "v", line))
    tables["edge_lines"].append((-1, "e", ""))
    tables["vertex_lines"].append((-1, "v", ""))

    times = [
        None,
        (2023, 1, 1),
        (2024, 3, 10, 2, 10),
        (2024, 6, 1),
        (2024, 5, 31, 23, 59, 59, 9),
    ]
    for entry_id in range(16):
        time = pick(times)
        tables["overdue_numbers"].append(
            (entry_id, pick(peers), time and datetime(*time))
        )
    payloads = [
        json.dumps({str(key): pick(peers) for key in range(4)}, indent=1)
        for _ in range(4)
    ]
    payloads += [
        f'{{"a":"{owners[9]}"',
        f'["{owners[10]}"]',
        f'{{"a":{owners[11]}}}',
        "{}",
        "",
    ]
    tables["overdue_files"] = list(enumerate(payloads))
    tables["applicant_calls"] = tables["call_records"][::7]
    tables["applicant_sms"] = tables["sms_records"][::2]
    return tables


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
