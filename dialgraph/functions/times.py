"""Parsing and conversion of carriers' local time strings, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    pmod,
    regexp_replace,
    substring,
    when,
)

from dialgraph.functions.text import is_full_match

NO_MONTH = "0000-00"
SECONDS_PER_DAY = 24 * 3600
NIGHT_ENDS_AT_HOUR = 6

_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a TIMESTAMP_NTZ; null if invalid."""
    return when(is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_call_start(start_time: Column, dump_time: Column) -> Column:
    """Parse a call's start time in any of the three carrier formats; null if invalid.

    The date may use dashes, use slashes or omit the year. A missing year is taken from the dump's
    creation time, ``dump_time``, minus one if the call's month is later than the dump's.
    """
    dump_timestamp = parse_timestamp(dump_time)
    year = F.year(dump_timestamp) - (
        substring(start_time, 1, 2) > substring(dump_time, 6, 2)
    ).cast("int")
    with_year = concat(lpad(year.cast("string"), 4, "0"), lit("-"), start_time)
    with_dashes = regexp_replace(start_time, "^([0-9]{4})/([0-9]{2})/", "$1-$2-")
    return coalesce(
        parse_timestamp(start_time),
        parse_timestamp(with_dashes),
        parse_timestamp(with_year),
    )


def to_epoch_seconds(text: Column) -> Column:
    """Return the seconds from 1970-01-01 to ``parse_timestamp(text)``, ignoring time zones."""
    return (parse_timestamp(text) - _epoch()).cast("bigint")


def format_epoch_seconds(seconds: Column) -> Column:
    """Format epoch seconds as a timestamp string; the inverse of ``to_epoch_seconds``."""
    return (_epoch() + seconds.cast("interval second")).cast("string")


def is_night(seconds: Column) -> Column:
    """Return true for a ``to_epoch_seconds`` value between midnight and ``NIGHT_ENDS_AT_HOUR``."""
    return pmod(seconds, lit(SECONDS_PER_DAY)) < NIGHT_ENDS_AT_HOUR * 3600


def month_of(text: Column) -> Column:
    """Return the unvalidated ``yyyy-MM`` prefix of a timestamp string; ``NO_MONTH`` for null."""
    return coalesce(substring(text, 1, 7), lit(NO_MONTH))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
