"""Strict parsing of text that must contain exactly one standard JSON object.

Spark's JSON functions stop after the first value, so if two dumps are concatenated on one line, the
second is silently dropped. To detect this, the text is wrapped in an array followed by a sentinel:
it is exactly one value if and only if the sentinel is parsed as the second element. The sentinel is
randomly generated for every run, so the input cannot spoof it.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    from_json,
    get,
    greatest,
    json_array_length,
    lit,
    map_contains_key,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# The parser allows 1,000 nesting levels, and the wrapper array uses one.
MAX_DEPTH = 999

_SENTINEL_KEY = f"_end_{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_OBJECT_START = r"\A[ \t\r\n]*\{"
# Text below this size fits within the 128 MiB VARIANT limit however it is encoded.
_SAFE_SIZE_BYTES = 32 * 2**20

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_object_as_variant(text: Column) -> Column:
    """Parse one JSON object as a VARIANT; null for other input. Oversized objects fail the job."""
    wrapped_json = concat(lit("["), text, lit(f",{_SENTINEL_JSON}]"))

    def extract_object(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, f"$[1].{_SENTINEL_KEY}", "boolean")
        may_overflow = parsed.isNull() & (octet_length(text) > _SAFE_SIZE_BYTES)
        return when(is_single_value, try_variant_get(parsed, "$[0]", "variant")).when(
            when(may_overflow, json_array_length(wrapped_json) == 2),
            raise_error("a JSON object is too large for a VARIANT"),
        )

    return when(
        text.rlike(_OBJECT_START),
        _bind_once(try_parse_json(wrapped_json), extract_object),
    )


def parse_object_as_struct(text: Column, fields_ddl: str) -> Column:
    """Parse one JSON object as a struct with the schema ``fields_ddl``; null for other input.

    A value of the wrong type becomes null and leaves the rest of the object intact. Valid input is
    parsed by ``from_json`` alone. That parser cannot distinguish type mismatches from syntax errors
    and may not recover from either, so input it rejects falls back to slower VARIANT parsing.
    """

    def extract_object(payload: Column, sentinel: Column, is_valid: Column) -> Column:
        fallback = try_variant_get(
            parse_object_as_variant(text), "$", f"STRUCT<{fields_ddl}>"
        )
        return when(
            is_valid & sentinel[_SENTINEL_KEY], payload.dropFields(_SENTINEL_KEY)
        ).otherwise(fallback)

    return _parse_with_sentinel(
        text, f"STRUCT<{fields_ddl}, {_SENTINEL_KEY} BOOLEAN>", extract_object
    )


def parse_object_as_map(text: Column) -> Column:
    """Parse one JSON object as a map of VARIANTs, with no total size limit; null for other input."""

    def extract_object(payload: Column, sentinel: Column, is_valid: Column) -> Column:
        return when(is_valid & map_contains_key(sentinel, _SENTINEL_KEY), payload)

    return _parse_with_sentinel(text, "MAP<STRING, VARIANT>", extract_object)


def is_too_deep(text: Column) -> Column:
    """Return true if the text looks like a complete object but nests beyond ``MAX_DEPTH``."""

    def is_balanced_and_too_deep(state: Column) -> Column:
        return (state["depth"] == 0) & (state["most"] > MAX_DEPTH)

    return text.rlike(_OBJECT_START) & _scan_bracket_depth(
        text, is_balanced_and_too_deep
    )


def nesting_depth(text: Column) -> Column:
    """Return a JSON object's maximum nesting depth: 1 if it has no nested objects or arrays."""
    return _scan_bracket_depth(text, lambda state: state["most"])


def _scan_bracket_depth(text: Column, finish: Callable[[Column], Column]) -> Column:
    """Apply ``finish`` to a struct of the final (``depth``) and maximum (``most``) bracket depth."""
    brackets = regexp_replace(text, r'(?:"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++)++', "")
    # Merging adjacent sibling objects does not change the maximum depth.
    brackets = replace(brackets, lit("}{"))

    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("depth"), greatest(state["most"], depth).alias("most")
        )

    initial_state = struct(lit(0).alias("depth"), lit(0).alias("most"))
    return aggregate(split(brackets, ""), initial_state, update_depth, finish)


def _parse_with_sentinel(
    text: Column, item_type: str, extract_fn: Callable[..., Column]
) -> Column:
    """Parse the wrapped text and call ``extract_fn`` with the first two items and a validity flag.

    The flag is true if the array parsed without errors and has exactly two items.
    """
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_JSON}]}}")),
        f"{_SENTINEL_KEY} ARRAY<{item_type}>, unread STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unpack_envelope(parsed: Column) -> Column:
        items = parsed[_SENTINEL_KEY]
        is_valid = parsed["unread"].isNull() & (size(items) == 2)
        return extract_fn(get(items, 0), get(items, 1), is_valid)

    return _bind_once(envelope, unpack_envelope)


def _bind_once(value: Column, fn) -> Column:
    """Apply ``fn`` to ``value``, evaluating ``value`` once however often ``fn`` references it."""
    return transform(array(value), fn)[0]
