"""String predicates and conversions. None of them trims its input."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def is_blank(text: Column) -> Column:
    """Return true for text that is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def is_non_empty(text: Column) -> Column:
    """Return true for text that is neither null nor empty; never null."""
    return text.isNotNull() & (text != "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return true if the whole text matches; unlike with ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse the text as a 64-bit integer; null if invalid."""
    return when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast("bigint"))
