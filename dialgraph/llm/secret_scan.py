"""Detect credentials in text, using corpus-wide ownership to separate them from copied examples.

Regex rules extract candidates. Each value is hashed, and the distinct repositories and owners are
counted per hash. A value with many owners comes from documentation or a test suite; one that looks
random and has a single owner is probably live. The scan uses only DataFrame expressions, and raw
secrets are never shuffled or written, only their hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from dialgraph.llm.rows import let, pack_row, row_key, text_or_empty, unpack_row
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.sources.workspace import materialize, scratch_space

MIN_EXAMPLE_OWNERS = 3
MIN_ENTROPY = 3.0
# Minimum entropy of a bare match, as a fraction of the maximum for its length and alphabet.
MIN_BARE_VARIETY = 0.7


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose regex ends with the secret as capture group 1.

    Values shorter than ``min_length`` are dropped. Matches of a ``base`` rule are always reported.
    Other rules are less precise, so their matches are reported only if classified as live. A
    ``bare`` rule has no keyword or prefix to anchor on, so its matches must also have near-maximal
    entropy for their length and must not resemble words.
    """

    kind: str
    pattern: str
    min_length: int = 1
    base: bool = False
    bare: bool = False


RULES = (
    SecretRule(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        base=True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]{14,})", base=True),
    SecretRule("hex", r"([0-9a-f]{16,})", base=True),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w+/=\s]*[\w+/=])",
        32,
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", min_length=8),
    # Token prefixes of well-known services, plus the JSON Web Token prefix.
    SecretRule(
        "service",
        r"(?<![\w-])((?:gh[opsu]_|glpat-|xox[abps]-|[rs]k_live_|AIza|eyJ)[\w.-]{15,}\w)",
    ),
    SecretRule(
        "random",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*\d)(?=[\w+/-]*[A-Z])([\w+/-]++={0,2})",
        bare=True,
    ),
)

_PLACEHOLDER = r"(?i)example|sample|change_?me|placeholder|dummy|redacted|your[_-]|x{5}|123456|abcdef"
# Typical parts of identifiers and paths: separators, whole segments of one character class, and
# pronounceable words of three or more letters.
_WORD_LIKE_PATTERN = (
    r"[_/+-]|(?<![^_/+-])(?:\d+|[A-Z]?[a-z]+|[A-Z]+)(?![^_/+-])"
    r"|(?=(?i:[a-z]{0,3}[aeiouy]))(?:[A-Z]|(?<![A-Za-z])[a-z])"
    r"(?![a-z]{0,30}[b-df-hj-np-tv-xz]{5})[a-z]{2,}"
)
_MAX_WORD_LIKE_RATIO = 0.75
_ALPHABET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10}


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = MIN_EXAMPLE_OWNERS,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add a ``secrets`` column with each text's findings, sorted by ``start`` and then rule order.

    Each finding contains its ``kind``, the ``start`` and ``end`` of its value in code points, the
    ``match_start`` of the full match including any keyword, ``is_base``, the number of
    ``repositories`` and ``owners`` with the same value, and a ``verdict``:

    - ``example`` if it has at least ``example_owners`` owners,
    - ``placeholder`` if it does not look random,
    - ``shared`` if it has several owners,
    - ``live`` otherwise.

    Null and empty texts have no findings, and long texts are scanned in full. Null counts as one
    owner and as one repository. Duplicate rows get the same findings and do not increase the owner
    count. All columns are preserved, except that an existing ``secrets`` column is replaced. Empty
    input produces empty output.
    """
    ownership_cols = {
        "repository": struct(col(repository)),
        "owner": struct(col(owner)),
    }
    rows = pack_row(docs, key=row_key(), text=text_or_empty(), **ownership_cols)
    with scratch_space(docs.sparkSession, "secrets") as scratch:
        matches = scratch.save(_matches(rows, rules))
        ownership = (
            matches.filter("is_candidate")
            .select("hash", "owner", "repository")
            .distinct()
            .groupBy("hash", "owner")
            .count()
            .groupBy("hash")
            .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
        )
        spans = skew_safe_join(
            _build_candidate_spans(matches, rules), ownership, "hash", "inner"
        )
        findings = materialize(_classify_spans(spans, example_owners), "secrets")
    with_findings = skew_safe_join(rows.select("row", "key"), findings, "key")
    return unpack_row(with_findings, secrets=coalesce("secrets", array()))


def _matches(rows: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one row per match; ``advance`` is its end relative to the rule's previous match end."""
    text, value = col("text"), col("value")

    def extract_rule_matches(rule_index: int, rule: SecretRule) -> Column:
        def build_match_structs(values: Column) -> Column:
            def extract_full_matches(pattern: str) -> Column:
                matched = regexp_extract_all(text, lit(pattern), 0)
                return when(F.size(values) > 0, matched).otherwise(values)

            lengths = zip_with(
                extract_full_matches(rf"\G(?s:.*?){rule.pattern}"),
                extract_full_matches(rule.pattern),
                lambda with_gap, match: array(length(with_gap), length(match)),
            )
            return transform(
                lengths,
                lambda length_pair, i: struct(
                    lit(rule_index).alias("rule"),
                    i.alias("ordinal"),
                    length_pair[0].alias("advance"),
                    length_pair[1].alias("match_length"),
                    values[i].alias("value"),
                ),
            )

        return let(regexp_extract_all(text, lit(rule.pattern), 1), build_match_structs)

    all_matches = concat(
        *(
            extract_rule_matches(rule_index, rule)
            for rule_index, rule in enumerate(rules)
        )
    )
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    derived_cols = {
        "length": length(value),
        "is_candidate": length(value) >= min_length,
        "hash": unhex(sha2(value, 256)),
        "looks_random": _looks_random(
            value, lit([rule.bare for rule in rules])[col("rule")]
        ),
    }
    matches = rows.select("key", "repository", "owner", inline(all_matches))
    return matches.withColumns(derived_cols).drop("value")


def _build_candidate_spans(
    matches: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    end = F.sum("advance").over(Window.partitionBy("key", "rule").orderBy("ordinal"))
    span_cols = {
        "start": end - col("length"),
        "end": end,
        "match_start": end - col("match_length"),
        "kind": lit([rule.kind for rule in rules])[col("rule")],
        "is_base": lit([rule.base for rule in rules])[col("rule")],
    }
    distinct_matches = matches.drop("repository", "owner").distinct()
    return distinct_matches.withColumns(span_cols).filter("is_candidate")


def _classify_spans(spans: DataFrame, example_owners: int) -> DataFrame:
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(~col("looks_random"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    span_window = Window.partitionBy("key").orderBy("start", "rule")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    finding = struct(
        "kind",
        "start",
        "end",
        "is_base",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", finding.alias("finding")))
    )
    return (
        spans.withColumn("verdict", verdict)
        .filter("is_base OR verdict = 'live'")
        .withColumn("reached", max_prev_end)
        .filter("is_base OR reached IS NULL OR `end` > reached")
        .groupBy("key")
        .agg(sorted_findings["finding"].alias("secrets"))
    )


def _looks_random(value: Column, is_bare: Column) -> Column:
    """Check for mixed character classes, enough entropy per character, and no placeholder text."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(value, char)) / length(value)
        return let(frequency, lambda p: acc - p * log2(p))

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)
    class_count = sum(
        value.rlike(char_class).cast("int") for char_class in _ALPHABET_SIZES
    )
    alphabet_size = sum(
        value.rlike(char_class).cast("int") * size
        for char_class, size in _ALPHABET_SIZES.items()
    )
    min_bare_entropy = when(
        is_bare, MIN_BARE_VARIETY * log2(least(length(value), alphabet_size))
    )
    word_like_ratio = 1 - length(
        regexp_replace(value, _WORD_LIKE_PATTERN, "")
    ) / length(value)
    is_excluded = value.rlike(_PLACEHOLDER) | (
        is_bare & (word_like_ratio > _MAX_WORD_LIKE_RATIO)
    )
    return (
        (class_count > 1)
        & ~is_excluded
        & (entropy >= greatest(min_bare_entropy, lit(MIN_ENTROPY)))
    )
