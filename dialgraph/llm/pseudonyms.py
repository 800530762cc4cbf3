"""Format-preserving pseudonymisation of PII with a secret key.

Each value is validated, parsed into digits, permuted by ``FeistelPermutation`` and written back in
its original format: card numbers keep a valid check digit, and dates remain valid dates. The
permutation ignores formatting, so equal values stay linked across documents however they are
written, and distinct values never collide. Everything runs as a single projection of DataFrame
expressions, with no lookup table or shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    flatten,
    floor,
    format_string,
    get,
    instr,
    left,
    lit,
    lpad,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from dialgraph.llm.feistel import FeistelPermutation
from dialgraph.llm.rows import let, pack_row, unpack_row

# Characters are permuted within their alphabet: digits, or ASCII, accented, Greek or Cyrillic letters.
_ALPHABETS = (
    digits,
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABET_CHARS = "".join(_ALPHABETS)

# The years 1900 to 2099 span 73,049 days, which factors as 17 * 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_FULL_MONTH = f"(?:{'|'.join(_MONTHS)})"
_SHORT_MONTH = f"(?:Sept|{'|'.join(_SHORT_MONTHS)})"
_MONTH = rf"(?=[A-Z])(?:{_FULL_MONTH}|{_SHORT_MONTH}\.?)"
# Order of year, month and day for each date pattern. The first matching pattern applies.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "ymd",
    r"\d{4}/\d\d?/\d\d?": "ymd",
    r"\d\d\.\d\d\.\d{4}|(?<!\d\.)\d\d?\.\d\d?\.\d{4}(?!\.\d)": "dmy",
    r"(?:1[3-9]|[23]\d)(?:/\d\d?/|-\d\d-)\d{4}": "dmy",
    r"(?:\d\d?/\d\d?/|\d\d-\d\d-)\d{4}": "mdy",
    rf"\d\d? {_MONTH} \d{{4}}": "dmy",
    rf"\d\d?[/-]{_SHORT_MONTH}[/-]\d{{4}}": "dmy",
    rf"{_MONTH} \d\d?,? \d{{4}}": "mdy",
}
# Country codes by IBAN length, used to separate a spaced IBAN from a number that follows it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
# Regular, no-break, thin and narrow no-break spaces, for use in a regex character class.
_SPACES = r" \u00a0\u2009\u202f"
_SPACE = f"[{_SPACES}]"
_SPACED_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?:{_SPACE}?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
# Calling codes are prefix-free, so no separator is needed to find where one ends.
_CALLING_CODE = (
    r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
# Calling codes by typical number length, used to separate a phone number from a number after it.
_CALLING_CODES_BY_LENGTH = {
    8: "45 47 65 852",
    9: "27 31 33 34 40 41 48 51 56 61 351 380 420 421 966",
    10: "1 7 30 44 52 57 63 81 90 91 92 98",
    11: "55 86",
}
_GAP = f"[{_SPACES}.-]"
_TRUNK = rf"(?:{_SPACE}?\(0\))?+"
_PHONE_DIGIT = rf"(?:[{_SPACES}().-]{{0,2}}\d)"
_PHONE_PATTERNS = (
    *(
        rf"\+(?:{codes.replace(' ', '|')}){_TRUNK}{_PHONE_DIGIT}{{{length}}}"
        for length, codes in _CALLING_CODES_BY_LENGTH.items()
    ),
    rf"\+(?!1){_CALLING_CODE}{_TRUNK}{_PHONE_DIGIT}{{6,13}}",
    # North America. Groups separated only by spaces must not be adjacent to other numbers, since
    # they could be a table row.
    rf"(?:1{_GAP})?(?:\(\d{{3}}\){_SPACE}?|\d{{3}}[.-])\d{{3}}{_GAP}\d{{4}}",
    rf"(?:1{_SPACE})?\d{{3}}{_SPACE}\d{{3}}-\d{{4}}",
    rf"(?<!\d[{_SPACES}.,])(?:1{_SPACE})?(?:\d{{3}}{_SPACE}){{2}}\d{{4}}(?![{_SPACES}.,]\d)",
    # North American and Chinese mobile numbers without separators.
    r"(?<!\d[.,-])(?:[2-9]\d\d[2-9]\d{6}|1[3-9]\d{9})(?![.,-]\d)",
    # The United Kingdom and France.
    rf"(?<!\d{_GAP})0[1-9](?:\d{_SPACE}\d{{4}}{_SPACE}\d{{4}}|\d\d{_SPACE}\d{{3}}{_SPACE}\d{{4}}"
    rf"|\d{{3}}{_SPACE}\d{{6}}|(?:{_GAP}\d\d){{4}})",
)
# Five or more four-digit groups, of which any four in a row may be a card number.
_DIGIT_GROUP_SEQUENCE = (
    rf"\d{{4}}(?:(?:{_SPACE}\d{{4}}){{4,}}(?![./-]\d)|(?:-\d{{4}}){{4,}})"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"[\dA-Fa-f]{1,4}+"
_FULL_HEXTET = r"[\dA-Fa-f]{4}"
# Host addresses start with four hex digits and have at least three groups, unlike ::1 or a[1000::2].
_IPV6 = (
    rf"(?={_FULL_HEXTET}(?:::?{_HEXTET}){{2}})(?<!{_FULL_HEXTET}:){_FULL_HEXTET}"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,6}}::(?:{_HEXTET}(?::{_HEXTET}){{0,5}})?)"
    rf"(?!:{_HEXTET}\b|\.\d)"
)
# Zeros are preserved so that compressed and expanded forms of an address get the same pseudonym.
_IPV6_NONZERO_DIGIT = "[1-9A-Fa-f]"


@dataclass(frozen=True)
class PiiFormat:
    """Detection, parsing and formatting rules for one type of PII.

    ``read`` parses a valid value into an array of ``digit`` and ``radix`` structs. ``write`` takes
    the original value and replacement digits, and formats the digits to match the original.
    ``trait`` computes a numeric invariant of the digits that the pseudonym must preserve.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    trait: Callable[[Column], Column] = lambda digits: lit(None)


def _radix_digit(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("long").alias("digit"), lit(radix).cast("long").alias("radix")
    )


def _extract_alphanumerics(value: Column) -> Column:
    """Return the value's digits and lowercased letters, with formatting removed."""
    return regexp_replace(
        translate(value, _ALPHABET_CHARS.upper(), _ALPHABET_CHARS),
        f"[^{_ALPHABET_CHARS}]",
        "",
    )


def _laid_out(chars: Column, value: Column) -> Column:
    """Apply the formatting and case of ``value`` to ``chars``, reversing ``_extract_alphanumerics``."""

    def append_char(state: Column, old_char: Column) -> Column:
        new_char = substring(state["rest"], 1, 1)
        tail = substr(state["rest"], lit(2))
        is_lower = lit(_ALPHABET_CHARS).contains(old_char)
        is_upper = lit(_ALPHABET_CHARS.upper()).contains(old_char)
        char = (
            when(is_lower, new_char).when(is_upper, upper(new_char)).otherwise(old_char)
        )
        remaining = when(is_lower | is_upper, tail).otherwise(state["rest"])
        return struct(
            concat(state["done"], char).alias("done"), remaining.alias("rest")
        )

    initial_state = struct(lit("").alias("done"), chars.alias("rest"))
    return aggregate(split(value, ""), initial_state, append_char)["done"]


def _lookup_alphabet(
    char: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Call ``func`` with a character's ``_ALPHABET_CHARS`` index and its alphabet's offset and size."""
    offsets = [*accumulate(map(len, _ALPHABETS), initial=0)]

    def apply_at_index(index: Column) -> Column:
        alphabet_index = sum((index >= offset).cast("int") for offset in offsets[1:-1])
        return func(
            index,
            lit(offsets)[alphabet_index],
            lit([*map(len, _ALPHABETS)])[alphabet_index],
        )

    return let(F.position(char, lit(_ALPHABET_CHARS)) - 1, apply_at_index)


def _make_alphanumeric_format(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column],
    parts_pattern: str,
    fix_checksum: Callable[[Column], Column] = lambda value: value,
) -> PiiFormat:
    """Build a format that permutes group 2 of ``parts_pattern`` and preserves groups 1 and 3."""

    def extract_chars(value: Column) -> Column:
        return regexp_extract_all(
            _extract_alphanumerics(regexp_extract(value, parts_pattern, 2)), lit("."), 0
        )

    def read(value: Column) -> Column:
        def to_digit(index: Column, offset: Column, size: Column) -> Column:
            return _radix_digit(index - offset, size)

        return transform(
            extract_chars(value), lambda char: _lookup_alphabet(char, to_digit)
        )

    def write(value: Column, new: Column) -> Column:
        def replace_char(old_char: Column, index: Column) -> Column:
            position = _lookup_alphabet(
                old_char, lambda _, offset, __: (offset + new[index] + 1).cast("int")
            )
            return substr(lit(_ALPHABET_CHARS), position, lit(1))

        prefix, template, suffix = (
            regexp_extract(value, parts_pattern, group) for group in (1, 2, 3)
        )
        chars = array_join(transform(extract_chars(value), replace_char), "")
        return let(concat(prefix, _laid_out(chars, template), suffix), fix_checksum)

    return PiiFormat(kind, pattern, is_valid, read, write)


def _luhn_sum(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return when(index % 2 == 1, translate(digit, digits, "0246813579")).otherwise(
            digit
        )

    terms = transform(split(reverse(_extract_alphanumerics(value)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term.try_cast("int")) % 10


def _with_luhn_digit(value: Column) -> Column:
    payload = left(value, F.length(value) - 1)
    return concat(
        payload, ((10 - _luhn_sum(concat(payload, lit("0")))) % 10).cast("string")
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(_extract_alphanumerics(value), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)


def _with_iban_check_digits(value: Column) -> Column:
    check_digits = 98 - _iban_remainder(overlay(value, lit("00"), 3))
    return overlay(value, format_string("%02d", check_digits), 3)


def _octet_range(octet: Column) -> tuple[Column, Column]:
    """Return the minimum and count of octet values with the same number of digits as ``octet``."""
    return (
        lit([0, 10, 100])[F.length(octet) - 1],
        lit([10, 90, 156])[F.length(octet) - 1],
    )


def _parse_ipv4(value: Column) -> Column:
    def to_digit(octet: Column) -> Column:
        minimum, count = _octet_range(octet)
        return _radix_digit(octet.cast("int") - minimum, count)

    return transform(split(value, r"\."), to_digit)


def _format_ipv4(value: Column, new: Column) -> Column:
    octets = transform(
        split(value, r"\."), lambda octet, index: _octet_range(octet)[0] + new[index]
    )
    return array_join(octets.cast("ARRAY<STRING>"), ".")


def _is_ipv6(value: Column) -> Column:
    group_count = regexp_count(value, lit(f"{_HEXTET}|::"))
    return (group_count <= 8) & value.rlike(r"\d")


def _extract_ipv6_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(_IPV6_NONZERO_DIGIT), 0)


def _ipv6_alphabet(char: Column) -> Column:
    return (
        when(char <= "9", "123456789").when(char <= "F", "ABCDEF").otherwise("abcdef")
    )


def _parse_ipv6(value: Column) -> Column:
    def to_digit(char: Column) -> Column:
        alphabet = _ipv6_alphabet(char)
        return _radix_digit(F.position(char, alphabet) - 1, F.length(alphabet))

    return transform(_extract_ipv6_digits(value), to_digit)


def _format_ipv6(value: Column, new: Column) -> Column:
    def replace_char(old_char: Column, index: Column) -> Column:
        return substr(_ipv6_alphabet(old_char), (new[index] + 1).cast("int"), lit(1))

    return _interleave(
        split(value, _IPV6_NONZERO_DIGIT),
        transform(_extract_ipv6_digits(value), replace_char),
    )


def _parse_ssn(value: Column) -> Column:
    # Areas run from 1 to 899 excluding 666, groups from 1 to 99 and serials from 1 to 9999.
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    area_index = area - 1 - (area > 666).cast("int")
    return array(
        _radix_digit(area_index, 898),
        _radix_digit(group - 1, 99),
        _radix_digit(serial - 1, 9999),
    )


def _format_ssn(_: Column, new: Column) -> Column:
    area = new[0] + 1 + (new[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, new[1] + 1, new[2] + 1)


def _phone_format_invariant(places: Column) -> Column:
    """Encode what phone formats depend on: a leading zero, or a North American or Chinese pattern."""
    number = array_join(places.cast("ARRAY<STRING>"), "")
    patterns = "^0", r"^[2-9]\d\d[2-9]\d{6}$", r"^1[3-9]\d{9}$"
    return array_position(array(*map(number.rlike, patterns)), True)


def _split_date_fields(value: Column) -> Column:
    return split(value, r"\W+")


def _detect_date_order(value: Column) -> Column:
    formats = _DATE_FORMATS.items()
    return coalesce(
        *(when(value.rlike(f"^(?:{pattern})$"), order) for pattern, order in formats)
    )


def _day_number(value: Column) -> Column:
    def to_date(order: Column) -> Column:
        year, month, day = (
            get(_split_date_fields(value), instr(order, part) - 1) for part in "ymd"
        )
        month_number = array_position(lit(_SHORT_MONTHS), substring(month, 1, 3))
        month_from_name = when(month_number > 0, month_number.cast("string"))
        return concat_ws("-", year, coalesce(month_from_name, month), day).try_cast(
            "date"
        )

    return datediff(let(_detect_date_order(value), to_date), lit(_FIRST_DAY))


def _digits_to_date(places: Column) -> Column:
    return date_add(
        lit(_FIRST_DAY), (places[0] * _DAY_RADICES[1] + places[1]).cast("int")
    )


def _date_format_invariant(places: Column) -> Column:
    """Encode what date formats depend on: day and month widths, and if the day could be a month."""
    day = dayofmonth(_digits_to_date(places))
    month = F.month(_digits_to_date(places))
    return (day > 9).cast("int") + (day > 12).cast("int") + 3 * (month > 9).cast("int")


def _parse_date(value: Column) -> Column:
    high_radix, low_radix = _DAY_RADICES
    return let(
        _day_number(value),
        lambda day: array(
            _radix_digit(floor(day / low_radix), high_radix),
            _radix_digit(day % low_radix, low_radix),
        ),
    )


def _format_date(value: Column, new: Column) -> Column:
    date_parts = array(
        *(extract(_digits_to_date(new)) for extract in (F.year, F.month, dayofmonth))
    )
    month_names = when(value.rlike(f"{_FULL_MONTH} "), lit(_MONTHS)).otherwise(
        lit(_SHORT_MONTHS)
    )

    def format_field(old_field: Column, part: Column) -> Column:
        number = date_parts[F.position(part, lit("ymd")) - 1]
        padded = lpad(number.cast("string"), F.length(old_field), "0")
        return when(old_field.rlike(r"\D"), month_names[number - 1]).otherwise(padded)

    fields = zip_with(
        _split_date_fields(value), split(_detect_date_order(value), ""), format_field
    )
    return _interleave(split(value, r"\w+"), fields)


def _interleave(separators: Column, values: Column) -> Column:
    """Concatenate separators and values alternately, starting with a separator."""
    return array_join(
        zip_with(separators, values, lambda sep, item: concat_ws("", sep, item)), ""
    )


# If several formats match at the same position, the first takes precedence.
FORMATS = (
    # Only the top-level domain is preserved.
    _make_alphanumeric_format(
        "email",
        r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        lambda value: lit(True),
        r"^()(.*)(\.[^.]*)$",
    ),
    # The country code is preserved.
    _make_alphanumeric_format(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{_SPACED_IBAN})"
        r"|[A-Z]{2}\d\d(?:[A-Z\d]{11,30}"
        r"| [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
        lambda value: _iban_remainder(value) == 1,
        r"^(.{4})(.*)()$",
        _with_iban_check_digits,
    ),
    PiiFormat(
        "ipv4",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        lambda value: lit(True),
        _parse_ipv4,
        _format_ipv4,
    ),
    PiiFormat("ipv6", _IPV6, _is_ipv6, _parse_ipv6, _format_ipv6),
    PiiFormat(
        "date",
        "|".join(_DATE_FORMATS),
        lambda value: _day_number(value).between(
            0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1
        ),
        _parse_date,
        _format_date,
        _date_format_invariant,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000$"),
        _parse_ssn,
        _format_ssn,
    ),
    # Preserve the calling code or trunk prefix so a number gets the same pseudonym with or without it.
    replace(
        _make_alphanumeric_format(
            "phone",
            "|".join(_PHONE_PATTERNS),
            lambda value: lit(True),
            rf"^(\+{_CALLING_CODE}{_TRUNK}|1(?=\D)|\(?0|)(.*)()$",
        ),
        trait=_phone_format_invariant,
    ),
    # The first digit identifies the card network and is preserved. Cards cannot start with 19 or
    # 20, so a preceding year is not mistaken for the first group. The digit after a leading 1 or 2
    # is also preserved so that this holds for pseudonyms too.
    _make_alphanumeric_format(
        "card",
        r"(?<!\d\.)(?!19|20)"
        r"(?:\d{13,19}|\d{4}(?:-\d{4}){3}|\d{4}(?:\.\d{4}){3}"
        rf"|\d{{4}}(?:{_SPACE}\d{{4}}){{3}}|\d{{4}}[{_SPACES}-]\d{{6}}[{_SPACES}-]\d{{4,5}})",
        lambda value: _luhn_sum(value) == 0,
        r"^([12]?\d)(.*)(\d)$",
        _with_luhn_digit,
    ),
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` and list each replacement's ``kind`` and ``value`` in ``pseudonyms``.

    Supports email addresses, IBANs, IP addresses, dates from 1900 to 2099, US social security
    numbers, phone numbers and card numbers. Invalid dates, values that fail their checksum and all
    other text are left unchanged. Only month names can change the text length. Ambiguous dates such
    as 05/06/1990 are parsed month first. Anyone with the key or access to the query plan can
    recover the original values.

    Null text stays null, and null or empty text has no pseudonyms. Long texts are processed in
    full, and duplicate rows get identical results. All columns are preserved, except that an
    existing ``pseudonyms`` column is overwritten. Empty input produces empty output.
    """
    return _replace_pii(docs, FeistelPermutation(key), formats)


def depseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Restore the original texts using the key passed to ``pseudonymise``.

    Every value is recovered, but abbreviated months may be spelled differently: Sept becomes Sep,
    and a month is written in full if its pseudonym was a bare May, which does not look abbreviated.
    Also, one in ten card numbers preceded by another four-digit group gets a pseudonym that forms a
    valid card number with that group too; restore such a card number separately.
    """
    return _replace_pii(docs, FeistelPermutation(key, inverse=True), formats).drop(
        "pseudonyms"
    )


def _replace_pii(
    docs: DataFrame, feistel: FeistelPermutation, formats: Sequence[PiiFormat]
) -> DataFrame:
    card_format = next((fmt for fmt in formats if fmt.kind == "card"), None)
    alternatives = "|".join(
        [_DIGIT_GROUP_SEQUENCE] * bool(card_format) + [fmt.pattern for fmt in formats]
    )
    # Matches must not be adjacent to letters or digits, except for a T and a time following a date.
    pattern = rf"(?<![A-Za-z\d])(?:{alternatives})(?!(?!T\d\d:)[A-Za-z\d])"
    text = col("row.text").cast("string")
    # Most texts contain no digit or @, so a cheap pre-check skips the full regex.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))

    def replace_segments(match: Column) -> Column:
        segments = array(match)
        if card_format:
            segments = when(
                match.rlike(f"^{_DIGIT_GROUP_SEQUENCE}$"),
                _split_card_numbers(match, card_format),
            ).otherwise(segments)
        return transform(
            segments, lambda segment: _replace_match(segment, feistel, formats)
        )

    replacements = transform(coalesce(matches, array()), replace_segments)
    new_values = transform("found", lambda segments: array_join(segments["value"], ""))
    rewritten = _interleave(split(text, pattern), new_values)
    return unpack_row(
        pack_row(docs).withColumn("found", replacements),
        text=when(F.size("found") > 0, rewritten).otherwise(text),
        pseudonyms=F.filter(
            flatten("found"), lambda segment: segment["kind"].isNotNull()
        ),
    )


def _split_card_numbers(sequence: Column, card_format: PiiFormat) -> Column:
    """Split a digit group sequence, left to right, into valid card numbers and the remaining text."""

    def split_groups(groups: Column) -> Column:
        def join_groups_at(index: Column) -> Column:
            return array_join(F.slice(groups, index + 1, 4), "")

        def tag_group(_: Column, index: Column) -> Column:
            value = left(join_groups_at(index), lit(19))
            is_card = when(
                value.rlike(f"^(?:{card_format.pattern})$"), card_format.is_valid(value)
            )
            return when(is_card, "c").otherwise("g")

        def to_segments(tag: Column, index: Column) -> Column:
            card_and_separator = regexp_extract_all(
                join_groups_at(index), lit(".{19}|."), 0
            )
            standalone_group = when(tag == "g", array(groups[index])).otherwise(array())
            return when(tag == "c", card_and_separator).otherwise(standalone_group)

        tags = regexp_replace(
            array_join(transform(groups, tag_group), ""), "c...", "c---"
        )
        return flatten(transform(split(tags, ""), to_segments))

    return let(regexp_extract_all(sequence, lit(r"\d{4}\D?"), 0), split_groups)


def _replace_match(
    value: Column, feistel: FeistelPermutation, formats: Sequence[PiiFormat]
) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the original if it is invalid."""

    def replace_by_kind(kind: Column) -> Column:
        def dispatch(func: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(*(when(kind == fmt.kind, func(fmt)) for fmt in formats))

        def invariant(places: Column) -> Column:
            return dispatch(lambda fmt: fmt.trait(places))

        new_digits = let(
            dispatch(lambda fmt: fmt.read(value)),
            lambda places: feistel.permute_keeping(
                invariant, places["digit"], places["radix"], kind
            ),
        )
        formatted = let(
            new_digits,
            lambda permuted: dispatch(lambda fmt: fmt.write(value, permuted)),
        )
        return struct(kind.alias("kind"), coalesce(formatted, value).alias("value"))

    kinds = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), fmt.kind))
        for fmt in formats
    )
    return let(coalesce(*kinds), replace_by_kind)
