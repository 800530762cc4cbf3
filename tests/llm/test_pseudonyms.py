"""All names, numbers and keys in this module are synthetic or published test values."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit, size

from dialgraph.llm import queries
from dialgraph.llm.feistel import FeistelPermutation
from dialgraph.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.corpus import (
    make_documents,
    odd_rows,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, collect_sorted_rows

KEY = "test key"
EQUIVALENT_PHONES = [
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "020\xa07946\xa00958"],
    ["+33 6 39 98 56 78", "+33639985678", "06 39 98 56 78"],
    ["+86 138 0013 8000", "+8613800138000", "13800138000"],
    ["+49 30 23125 123", "+493023125123"],
]
VALID = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    + ["4111.1111.1111.1111", "3782 822463 10005", "4111\xa01111\xa01111\u202f1111"],
    "phone": ["+1 (212) 555-0100", "212-555-0100", "+12125550100", "212 555 0100"]
    + ["1 212 555 0100", "212 555-0100", "2125550100", *sum(EQUIVALENT_PHONES, [])],
    "date": ["2024-02-29", "29.02.2024", "02/29/2024", "1900/01/01", "2099-12-31"]
    + ["29/02/2024", "25-12-1990", "3.7.1985", "11/3/1985"],
    "email": [
        "Ann.Lee7@mail.example.com",
        "ann.lee7@MAIL.example.com",
        "éloïse@example.org",
    ],
    "iban": ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    + ["GB82 WEST 1234 5698 7654 32"],
    "ipv4": ["192.0.2.17", "203.0.113.255"],
    "ipv6": ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
    + ["2001:db8:0:0:0:8a2e:370:7334", "2001:db8:85a3::", "fe80::1ff:fe23:4567:890a"],
    "ssn": ["078-05-1120", "899-99-9999"],
}
VALUES = [value for values in VALID.values() for value in values]
INVALID = [
    "4111111111111112",
    "2023-02-29",
    "1899-12-31",
    "31/04/2020",
    "13/13/2020",
    "30 February 2020",
    "7.1.2.2020",
    "DE88370400440532013000",
    "192.0.2.256",
    "1.2.3.4.5",
    "30 Feb 2020",
    "Mars 5, 1990",
    "::1",
    "items[1000::2]",
    "Face::Bad::add",
    "2024:10:11 12:30:45",
    "2001:db8:1:2::3:4:5:6",
    "2001:0db8:0001:0002:0003:0004:0005:0006:0007",
    "64 128 256 1024",
    "128 256 1024 2048",
    "666-12-3456",
    "x4111111111111111",
    "Version 2.0, 3 of 40 @home",
]


def luhn_holds(number: str) -> bool:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def shape(value: str) -> list:
    return [
        (char.isdigit(), char.isupper()) if char.isalnum() else char for char in value
    ]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, tuple]:
    """Map each sample value to its pseudonymised text and the PII types detected in it."""
    values = VALUES + INVALID
    docs = make_documents(
        spark, [(n, f"😀 see {value}, then") for n, value in enumerate(values)]
    )
    rows = pseudonymise(docs, KEY).collect()
    return {
        values[r.doc_id]: (r.text[6:-6], [p.kind for p in r.pseudonyms]) for r in rows
    }


def test_feistel_permutation_is_invertible_and_depends_on_key_and_tweak(spark):
    digits = expr("array(id % 7, id div 7 % 10, id div 70)")
    radices = lit([7, 10, 3])
    configs = [(KEY, "a"), (KEY, "b"), ("other key", "a")]
    permuted = [
        FeistelPermutation(key).permute(digits, radices, lit(tweak))
        for key, tweak in configs
    ]
    inverted = FeistelPermutation(KEY, inverse=True).permute(
        permuted[0], radices, lit("a")
    )
    inputs, restored, *outputs = zip(
        *spark.range(210).select(digits, inverted, *permuted).collect()
    )
    assert restored == inputs
    assert all(sorted(other) == sorted(inputs) for other in outputs)
    for other in (inputs, *outputs[1:]):
        assert sum(a == b for a, b in zip(outputs[0], other)) < 8


def reference_feistel(digits: list[int], tweak: str) -> list[int]:
    def digest(*parts) -> str:
        return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()

    digits = list(digits)
    for round_no in range(10):
        seed = digest(
            digest(KEY),
            tweak,
            round_no,
            [10] * len(digits),
            digits[1 - round_no % 2 :: 2],
        )
        for i in range(round_no % 2, len(digits), 2):
            digits[i] = (digits[i] + int(digest(seed, i)[:15], 16)) % 10
    return digits


def test_pseudonyms_match_reference_feistel(replaced):
    payload = "4" + "".join(map(str, reference_feistel([1] * 14, "card")))
    (card,) = filter(luhn_holds, (f"{payload}{digit}" for digit in range(10)))
    assert replaced["4111111111111111"][0] == card
    phone = reference_feistel([*map(int, "13800138000")], "phone")
    while phone[0] != 1 or phone[1] < 3:
        phone = reference_feistel(phone, "phone")
    assert replaced["13800138000"][0] == "".join(map(str, phone))


def test_national_and_international_phone_formats_share_pseudonym(replaced):
    for variants in EQUIVALENT_PHONES:
        assert (
            len({re.sub(r"\D", "", replaced[value][0])[-9:] for value in variants}) == 1
        )


def test_adjacent_digit_groups_do_not_change_pseudonyms(spark, replaced):
    card = "4111 1111 1111 1111"
    phone = "+44 20 7946 0958"
    texts = [
        f"ref 5555 {card}",
        f"5555 6666 {card} 7777 {card} 8888.",
        f"{phone} 24 hours",
    ]
    texts += ["5555 " * 3000 + card]
    pseudonymised_df = pseudonymise(
        make_documents(spark, enumerate(texts)), KEY
    ).select("doc_id", "text")
    expected = (
        re.sub(f"{card}|{re.escape(phone)}", lambda m: replaced[m[0]][0], t)
        for t in texts
    )
    assert collect_sorted_rows(pseudonymised_df) == list(enumerate(expected))


def test_valid_values_are_replaced_preserving_format(replaced):
    for kind, values in VALID.items():
        for value in values:
            pseudonym, kinds = replaced[value]
            assert (kinds, shape(pseudonym)) == (
                [kind],
                shape(value),
            ) and pseudonym != value


def test_invalid_values_are_unchanged(replaced):
    assert [replaced[value] for value in INVALID] == [(value, []) for value in INVALID]


def test_pseudonyms_pass_format_validation(replaced):
    assert all(luhn_holds(replaced[value][0]) for value in VALID["card"])
    assert all(
        ipaddress.ip_address(replaced[value][0])
        for value in VALID["ipv4"] + VALID["ipv6"]
    )
    for iban in (replaced[value][0].replace(" ", "") for value in VALID["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_equivalent_formats_share_pseudonym(replaced):
    for kind, count in (("card", 4), ("phone", 7), ("email", 2), ("iban", 2)):
        pseudonyms = (replaced[value][0] for value in VALID[kind][:count])
        normalized = {
            re.sub(r"\W", "", pseudonym).lower()[-10:] for pseudonym in pseudonyms
        }
        assert len(normalized) == 1
    assert (
        len({ipaddress.ip_address(replaced[value][0]) for value in VALID["ipv6"][:3]})
        == 1
    )
    date_cases = zip(VALID["date"], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])
    (day,) = {
        datetime.strptime(replaced[value][0], fmt).date() for value, fmt in date_cases
    }
    assert date(1900, 1, 1) <= day <= date(2099, 12, 31)


def test_adjacent_number_does_not_prevent_detection(spark):
    iban = "BE68 5390 0754 7034"
    card = "4111 1111 1111 1111"
    other_card = "2223 0031 2200 3222"
    texts = [
        f"in 2024 {card}",
        f"{card} 2024",
        f"1999 {other_card}",
        f"{iban} 2024",
        f"{iban} 50",
    ]
    docs = make_documents(spark, enumerate(texts))
    pseudonymised_df = pseudonymise(docs, KEY).checkpoint()
    for row in pseudonymised_df.collect():
        (pseudonym,) = row.pseudonyms
        assert row.text == re.sub(
            f"{iban}|{card}|{other_card}", pseudonym.value, texts[row.doc_id]
        )
        assert row.text != texts[row.doc_id]
    assert collect_sorted_rows(
        depseudonymise(pseudonymised_df, KEY)
    ) == collect_sorted_rows(docs)


def spellings(day: date) -> str:
    formats = [
        "%Y-%m-%d",
        "%Y/%-m/%-d",
        "%d.%m.%Y",
        "%-d.%-m.%Y",
        "%m/%d/%Y",
        "%-m/%-d/%Y",
    ]
    formats += ["%-d %B %Y", "%d %B %Y", "%B %-d, %Y"] + ["%d/%m/%Y"] * (day.day > 12)
    formats += ["%B %-d %Y", "%d-%b-%Y", "%d/%b/%Y", "%b. %-d, %Y"]
    return " or ".join(map(day.strftime, formats))


def test_date_pseudonyms_are_unique_and_consistent_across_formats(spark):
    days = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    docs = make_documents(spark, enumerate(map(spellings, days))).repartition(4)
    pseudonymised_df = pseudonymise(docs, KEY).checkpoint()
    texts = [row.text for row in pseudonymised_df.collect()]
    assert texts == [spellings(date.fromisoformat(text[:10])) for text in texts]
    assert len(set(texts)) == len(days) and len({text[:4] for text in texts}) > 100
    assert collect_sorted_rows(
        depseudonymise(pseudonymised_df, KEY)
    ) == collect_sorted_rows(docs)


def test_dates_with_abbreviated_months_keep_format_and_round_trip(spark):
    short_fmt = "%F or %b %-d, %Y or %-d %b %Y"
    full_fmt = "%F or %B %-d, %Y or %-d %B %Y"
    days = [
        date(1990, month, day) for month in range(1, 13) for day in (2, 5, 17, 23, 28)
    ]
    docs = make_documents(spark, enumerate(day.strftime(short_fmt) for day in days))
    pseudonymised_df = pseudonymise(docs, KEY).checkpoint()
    restored = {
        row.doc_id: row.text for row in depseudonymise(pseudonymised_df, KEY).collect()
    }
    for row in pseudonymised_df.collect():
        old = days[row.doc_id]
        new = date.fromisoformat(row.text[:10])
        assert new != old and row.text == new.strftime(
            full_fmt if old.month == 5 else short_fmt
        )
        assert restored[row.doc_id] == old.strftime(
            full_fmt if new.month == 5 else short_fmt
        )


def test_depseudonymise_restores_edge_case_rows(spark):
    dense_text = "; ".join(VALUES + INVALID) + " 2020-01-02T03:04 "
    docs = with_conflicting_columns(
        make_documents(spark, [(9, dense_text * 20), *odd_rows()])
    )
    pseudonymised_df = pseudonymise(docs, KEY).checkpoint()
    changed_df = pseudonymised_df.where("size(pseudonyms) > 0").select(
        "doc_id", size("pseudonyms")
    )
    assert collect_sorted_rows(changed_df) == [(9, 20 * (len(VALUES) + 1))]
    assert collect_sorted_rows(
        depseudonymise(pseudonymised_df, KEY)
    ) == collect_sorted_rows(docs)


def test_query_replaces_only_pii(spark):
    pseudonymised_df = queries.pseudonymised_texts(spark, data_dir("sf0.01"))
    texts = {row.doc_id: row.text for row in pseudonymised_df.collect()}
    pii_count = 0
    for row in read_parquet_rows("documents"):
        old, new = row["text"], texts[row["doc_id"]]
        pii_values = re.findall(r"\S+@[\w.]+\w|\+1 \(\d+\) [\d-]+|(?:\d+\.){3}\d+", old)
        pii_values += filter(luhn_holds, re.findall(r"\b\d{16}\b", old))
        assert len(new) == len(old) and (new != old) == bool(pii_values)
        assert not any(value in new for value in pii_values)
        pii_count += len(pii_values)
    assert pii_count > 20
    assert not re.search(
        "Python|Arrow|Pandas|Join", get_physical_plan(pseudonymised_df)
    )


def test_empty_input(spark):
    assert pseudonymise(make_documents(spark, []), KEY).collect() == []
