"""Validation, normalization and classification of phone numbers and carrier labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_extract,
    translate,
    when,
)

from dialgraph.functions.text import is_full_match

# Carrier labels for an outgoing call, an incoming call, and an unknown number or location.
OUTGOING = "主叫"
INCOMING = "被叫"
UNKNOWN = "未知"

# Regex for each number class, in priority order; the first full match applies.
NUMBER_CLASSES = {
    "unknown": f"|{UNKNOWN}",
    "masked": r"(?s).*\*.*",
    "mobile": "1[0-9]{10}",
    "prefixed": "125[0-9]{9,}",
    "toll": "400[0-9]{7}",
    "landline": "0[0-9]{9,11}",
    "service": "95[0-9]{3,8}|10[0-9]{3}",
    "short": "[0-9]{3,6}",
}

# A mobile number, optionally preceded by the country code or a carrier's 125 routing prefix.
_RAW_MOBILE_PATTERN = r"(?U)\A\s*(?:\+86|0086|125[0-9]{2,3})?(1[0-9]{10})\s*\z"


@dataclass(frozen=True)
class MobileRule:
    """Format rule for personal mobile numbers. Its predicates never return null.

    Without ``digits_only``, a masked number such as ``158********`` passes, and all numbers with
    that masked value collapse into one vertex of the call graph.
    """

    prefix: str = "1"
    length: int = 11
    digits_only: bool = False

    def has_prefix(self, number: Column) -> Column:
        return number.isNotNull() & number.startswith(self.prefix)

    def has_length(self, number: Column) -> Column:
        return number.isNotNull() & (F.length(number) == self.length)

    def matches(self, number: Column) -> Column:
        has_format = self.has_prefix(number) & self.has_length(number)
        return (
            has_format & is_full_match(number, "[0-9]+")
            if self.digits_only
            else has_format
        )


MOBILE = MobileRule()
STRICT_MOBILE = MobileRule(digits_only=True)


def is_outgoing(call_type: Column) -> Column:
    """Return true only for the exact outgoing label; never null."""
    return call_type.eqNullSafe(OUTGOING)


def is_incoming(call_type: Column) -> Column:
    """Return true only for the exact incoming label; never null."""
    return call_type.eqNullSafe(INCOMING)


def is_unknown_call_type(call_type: Column) -> Column:
    """Return true for a call type that is neither outgoing nor incoming, including null."""
    return ~(is_outgoing(call_type) | is_incoming(call_type))


def address_or_unknown(address: Column) -> Column:
    """Replace a null address with the carriers' ``UNKNOWN`` label."""
    return coalesce(address, lit(UNKNOWN))


def normalize_number(number: Column) -> Column:
    """Normalize a mobile number to ASCII digits without padding, country code or routing prefix.

    Any other value is returned unchanged.
    """
    half_width = translate(number, "０１２３４５６７８９＋", "0123456789+")
    mobile = regexp_extract(half_width, _RAW_MOBILE_PATTERN, 1)
    # Every other format takes more bytes than the canonical one, so most numbers skip the regex.
    may_need_normalizing = octet_length(number) > MOBILE.length
    return when(may_need_normalizing & (mobile != ""), mobile).otherwise(number)


def classify_number(number: Column) -> Column:
    """Return the first class in ``NUMBER_CLASSES`` that matches the number, or ``other``."""
    text = coalesce(number, lit(""))
    matches = [
        when(is_full_match(text, pattern), label)
        for label, pattern in NUMBER_CLASSES.items()
    ]
    return coalesce(*matches, lit("other"))
