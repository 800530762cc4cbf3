"""Language identification that combines a document's text with its source metadata.

    P(language | all) ∝ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over letter trigrams. The host prior is estimated from the corpus with
hierarchical smoothing: host towards registered domain, domain towards TLD, and TLD towards the
whole corpus, with the languages of the TLD's country upweighted. As a result, unambiguous text
overrides an incorrect declared language, while very short text falls back on the host prior.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from dialgraph.llm import web
from dialgraph.llm.rows import (
    let,
    pack_row,
    row_key,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
)
from dialgraph.llm.sampling import (
    SampleSize,
    count_by_label,
    sample_per_label,
    limit_sample_size,
)
from dialgraph.llm.slabs import FIRST_IDEOGRAPH, TextChunk, bounded_pieces, iter_chunks
from dialgraph.llm.tasks import Batches, make_batch_udf, map_batches
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space

log = logging.getLogger(__name__)

UNDETERMINED = "und"
SAMPLE_SIZE = SampleSize(texts=1000, text_bytes=4 * 2**20)
MIN_CONFIDENCE = 0.5
# Caps the size of the broadcast model. Above 256 languages, each gets fewer hash buckets.
MAX_WEIGHTS = 1 << 24

# Country-code TLDs under which each language is widely used.
COUNTRY_SUFFIXES = {
    "ar": "ae dz eg jo ma sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de li lu",
    "el": "cy gr",
    "en": "au ca ie in nz uk us za",
    "es": "ar cl cu ec es mx pe uy ve",
    "fi": "fi",
    "fr": "be ca ch fr lu mc sn",
    "hu": "hu",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "no": "no",
    "pl": "pl",
    "pt": "ao br pt",
    "ro": "md ro",
    "ru": "by kz ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}

_BUCKET_BITS = 16
_TRIGRAM_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_MIN_UNSEEN_SHARE = 0.05


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    ``declared`` is the probability that a declared language is correct. ``country`` is the prior
    multiplier for the languages of a country-code TLD. ``parent`` is the pseudocount, in documents,
    that each level's prior contributes to the level below. ``stray`` is the fraction of a host's
    prior spread uniformly over all languages, which keeps a large host from outweighing the text.
    """

    declared: float = 0.9
    country: float = 20.0
    parent: float = 10.0
    stray: float = 0.01


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against a uniform baseline, per language and trigram bucket.

    The last language, ``UNDETERMINED``, is the baseline, so it scores highest on unseen scripts.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, texts: list[str]) -> list[np.ndarray | None]:
        """Return per-language scores for each text, or None for a text with no letters."""
        sums = np.zeros((len(texts), len(self.languages)))
        trigram_counts = np.zeros(len(texts))
        for chunk in iter_chunks(texts, cut=bounded_pieces):
            buckets, offsets = _hash_trigrams(chunk, self.weights.shape[1])
            non_empty = np.diff(offsets) > 0
            rows = chunk.rows[non_empty]
            starts = offsets[:-1][non_empty]
            np.add.at(trigram_counts, chunk.rows, np.diff(offsets))
            for column, weights in zip(sums.T, self.weights):
                np.add.at(column, rows, np.add.reduceat(weights.take(buckets), starts))
        # Trigrams overlap and words repeat, so treat n trigrams as sqrt(n) independent observations.
        return [
            row / np.sqrt(count) if count else None
            for row, count in zip(sums, trigram_counts)
        ]


def fit_text_model(docs: DataFrame, sample_size: SampleSize = SAMPLE_SIZE) -> TextModel:
    """Fit the trigram model on a sample capped at ``sample_size``, skipping rows with no ``lang``.

    Any number of languages is supported. They share the total sample budget and ``MAX_WEIGHTS``.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("label"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(~col("label").isin("", UNDETERMINED))
    label_counts = count_by_label(labelled)
    sampled = sample_per_label(
        labelled, label_counts, deterministic_uniform("text"), sample_size.texts
    )
    width = max(1, min(1 << _BUCKET_BITS, MAX_WEIGHTS // max(1, len(label_counts))))
    partial_counts = map_batches(
        limit_sample_size(sampled, sample_size.shared_by(len(label_counts))),
        partial(_count_trigrams, width),
        "label STRING, bucket BIGINT, count BIGINT",
    )
    totals = (
        partial_counts.groupBy("label", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        totals["label"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), width))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    num_distinct = (counts > 0).sum(axis=1, keepdims=True)
    total = counts.sum(axis=1, keepdims=True)
    # Witten-Bell smoothing: more distinct trigrams means more probability mass for unseen ones.
    unseen_mass = np.maximum(num_distinct / (num_distinct + total), _MIN_UNSEEN_SHARE)
    weights = np.log((1 - unseen_mass) * counts / total * counts.shape[1] + unseen_mass)
    return TextModel((*languages, UNDETERMINED), weights.astype(np.float32))


def identify_languages(
    df: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Add ``language``, ``confidence`` and ``text_language`` columns, and drop ``text``.

    The input needs ``text``, ``host`` and ``declared`` (language) columns, which may be null.
    ``confidence`` is the posterior probability, and ``text_language`` is the text-only prediction.

    Text with no letters, including null or empty text, is ``UNDETERMINED`` with confidence 0. Long
    texts are not truncated. Rows without a host share one prior. Duplicate rows are each counted
    and get identical results; ties between languages are broken alphabetically. Existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    spark = df.sparkSession
    language_codes = lit(list(model.languages))
    likelihood_udf = make_batch_udf(spark, model.log_likelihoods, "ARRAY<DOUBLE>")

    def get_top_language(col_name: str) -> Column:
        language = element_at(
            language_codes, array_position(col_name, array_max(col_name)).cast("int")
        )
        return coalesce(language, lit(UNDETERMINED))

    with scratch_space(spark, "language") as scratch:
        scored = pack_row(
            df, host=col("host").cast("string"), logs=likelihood_udf(text_or_empty())
        )
        odds = let(
            array_max("logs"),
            lambda max_log: transform("logs", lambda x: exp(x - max_log)),
        )
        scored = scratch.save(
            scored.select(
                col("row").dropFields("text").alias("row"),
                "host",
                _normalize_weights(odds).alias("by_text"),
            )
        )
        with_priors = skew_safe_join(
            scored,
            _compute_host_counts(scored, model.languages, weights, scratch),
            "host",
        )
        predictions = with_priors.withColumn(
            "posterior", _posterior(model.languages, weights)
        ).select(
            "row",
            get_top_language("posterior").alias("language"),
            F.round(coalesce(array_max("posterior"), lit(0.0)), 6).alias("confidence"),
            get_top_language("by_text").alias("text_language"),
        )
        predictions = materialize(predictions, "languages")
    return unpack_row(
        predictions, **{name: col(name) for name in predictions.columns[1:]}
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Select ``page_id`` and the language evidence from each page's ``url`` and ``html``."""
    return pages.select(
        "page_id",
        web.extract_visible_text(col("html")).alias("text"),
        web.extract_host(col("url")).alias("host"),
        web.extract_declared_language(col("html")).alias("declared"),
    )


def extract_document_evidence(
    docs: DataFrame, key: Column | str = "doc_id"
) -> DataFrame:
    """Select each document's key and ``text``, with ``source`` as ``host`` and null ``declared``."""
    host = col("source").cast("string")
    declared = lit(None).cast("string")
    return docs.select(key, "text", host.alias("host"), declared.alias("declared"))


def is_accepted(
    min_confidence: float = MIN_CONFIDENCE, wanted: Collection[str] | None = None
) -> Column:
    """Check that a row meets ``min_confidence`` in a ``wanted`` language (default: any known)."""
    language = col("language")
    is_wanted = language != UNDETERMINED if wanted is None else language.isin(*wanted)
    return is_wanted & (col("confidence") >= min_confidence)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    min_confidence: float = MIN_CONFIDENCE,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep the documents that pass ``is_accepted`` and set ``lang`` to the detected language.

    Documents whose text is null, empty or has no letters are dropped. Other columns are unchanged,
    and duplicate rows are kept or dropped together. Only predictions that drop or relabel a row are
    joined back, which avoids shuffling the text as long as there are few of them. A model fitted on
    no labelled text filters nothing out unless ``wanted`` is set.
    """
    if wanted is None and model.languages == (UNDETERMINED,):
        log.warning(
            "the model knows no language, so all documents are kept as they are"
        )
        return docs
    join_key = row_key(col("source").cast("string"), col("lang").cast("string"))
    evidence = extract_document_evidence(
        docs, struct(join_key.alias("key"), "lang").alias("given")
    )
    accepted_language = when(is_accepted(min_confidence, wanted), col("language"))
    predictions = identify_languages(evidence, model).select(
        "given.*", accepted_language.alias("verdict")
    )
    changes = (
        predictions.filter("verdict IS NULL OR NOT verdict <=> lang")
        .drop("lang")
        .distinct()
    )
    changes = materialize(
        changes.withColumn("is_changed", lit(True)), "language-changes"
    )
    joined = skew_safe_join(pack_row(docs, key=join_key), changes, "key")
    accepted_docs = joined.filter("is_changed IS NULL OR verdict IS NOT NULL")
    return unpack_row(accepted_docs, lang=coalesce("verdict", "row.lang"))


def _hash_trigrams(chunk: TextChunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and each piece's offset."""
    codes = chunk.folded("LM")
    prev_mult, mid_mult, next_mult = _TRIGRAM_HASH_MULTIPLIERS
    letters = codes[1:-1]
    # Ideograph trigrams are too sparse to repeat, so hash ideographs as unigrams.
    hashes = (codes[:-2] * prev_mult + codes[2:] * next_mult) * (
        letters < FIRST_IDEOGRAPH
    ) + letters * mid_mult
    positions = np.flatnonzero(letters)
    buckets = ((hashes ^ (hashes >> 15)) * mid_mult >> (32 - _BUCKET_BITS)).take(
        positions
    )
    buckets = buckets * np.uint32(width) >> _BUCKET_BITS
    return buckets.astype(np.intp), np.append(
        positions.searchsorted(chunk.starts() - 1), len(positions)
    )


def _count_trigrams(width: int, batches: Batches) -> Batches:
    for batch in batches:
        by_label = pa.table(batch).group_by("label").aggregate([("text", "list")])
        for label, texts in zip(by_label["label"].to_pylist(), by_label["text_list"]):
            for chunk in iter_chunks(texts.as_py(), cut=bounded_pieces):
                buckets, counts = np.unique(
                    _hash_trigrams(chunk, width)[0], return_counts=True
                )
                labels = pa.repeat(label, len(buckets))
                yield pa.record_batch(
                    {"label": labels, "bucket": buckets, "count": counts}
                )


def _compute_host_counts(
    scored: DataFrame,
    languages: tuple[str, ...],
    weights: EvidenceWeights,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each host's per-language document counts, plus pseudocounts from its prior.

    Each level's counts are subtracted from its parent level to avoid double counting.
    """

    def sum_by_language(col_name: str) -> Column:
        return array(
            *(zeroifnull(F.sum(col(col_name)[i])) for i in range(len(languages)))
        )

    def to_pseudocounts(counts: Column) -> Column:
        return transform(_normalize_weights(counts), lambda prob: prob * weights.parent)

    levels = {
        "site": web.extract_registered_domain(col("host")),
        "suffix": web.extract_tld(col("host")),
    }
    hosts = (
        scored.groupBy("host")
        .agg(sum_by_language("by_text").alias("of_host"))
        .withColumns(levels)
    )
    hosts = smoothed = scratch.save(hosts)
    for level in levels:
        totals = hosts.groupBy(level).agg(
            sum_by_language("of_host").alias(f"of_{level}")
        )
        smoothed = skew_safe_join(smoothed, totals, level)
    tld_weighted_counts = (
        when(
            col("suffix").isin(COUNTRY_SUFFIXES.get(language, "").split()),
            weights.country,
        ).otherwise(1.0)
        * (count + 1)
        for language, count in zip(
            languages, hosts.agg(sum_by_language("of_host")).first()[0]
        )
    )
    counts = array(*tld_weighted_counts)
    for parent_col, child_col in (("of_suffix", "of_site"), ("of_site", "of_host")):
        counts = _add_arrays(
            to_pseudocounts(counts),
            _subtract_arrays_clamped(col(parent_col), col(child_col)),
        )
    counts = _add_arrays(to_pseudocounts(counts), col("of_host"))
    return scratch.save(smoothed.select("host", counts.alias("counts")))


def _posterior(languages: tuple[str, ...], weights: EvidenceWeights) -> Column:
    declared = col("row.declared").cast("string")
    declared_label = when(declared.isin(*languages), declared).when(
        declared.isNotNull(), UNDETERMINED
    )
    mismatch_prob = (1 - weights.declared) / max(1, len(languages) - 1)

    def compute_joint(host_prob: Column, i: Column) -> Column:
        prior = (1 - weights.stray) * host_prob + weights.stray / len(languages)
        is_declared = lit(list(languages))[i] == declared_label
        return (
            col("by_text")[i]
            * when(is_declared, weights.declared).otherwise(mismatch_prob)
            * prior
        )

    return _normalize_weights(
        transform(
            _normalize_weights(_subtract_arrays_clamped(col("counts"), col("by_text"))),
            compute_joint,
        )
    )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda divisor: transform(values, lambda x: try_divide(x, divisor))
        )

    return let(weights, divide_by_sum)


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _subtract_arrays_clamped(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: greatest(a - b, lit(0.0)))
