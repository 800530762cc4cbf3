"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
)

_HOST = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
# Handles country-code second-level domains, as in example.co.uk.
_SITE = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
_LANGUAGE_TAGS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?"""
    r"""\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[/!?a-z][^<>]*>|&#?\w+;"


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or null if the URL has none."""
    return nullif(regexp_extract(lower(url), _HOST, 1), lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Return the host's registered domain, or the host itself if it has no dots."""
    return coalesce(regexp_substr(host, lit(_SITE)), host)


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or an empty string if the host has none."""
    return regexp_extract(coalesce(host, lit("")), r"\.([a-z][a-z0-9-]*)$", 1)


def extract_declared_language(html: Column) -> Column:
    """Return the language code (without region) from ``<html>``, else a meta tag, else null."""
    candidates = (
        nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in _LANGUAGE_TAGS
    )
    return lower(coalesce(*candidates))


def extract_visible_text(html: Column) -> Column:
    """Replace tags, comments, scripts, styles and character references with spaces."""
    return regexp_replace(html, _MARKUP, " ")
