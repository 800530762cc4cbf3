"""Queries that run each corpus operator on its full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dialgraph.llm import language, minhash, token_shards
from dialgraph.llm.collocations import find_top_collocations
from dialgraph.llm.decontamination import find_leaks
from dialgraph.llm.exact_dedup import find_exact_duplicates
from dialgraph.llm.html.extraction import extract_main_text, fit_extractor
from dialgraph.llm.mixing import plan_mixture
from dialgraph.llm.pseudonyms import pseudonymise
from dialgraph.llm.quality import fit_quality, score_quality
from dialgraph.llm.rows import text_or_empty
from dialgraph.llm.secret_scan import RULES, find_secrets
from dialgraph.llm.simhash import find_near_duplicates
from dialgraph.llm.tables import read_table
from dialgraph.sources.workspace import new_folder

PSEUDONYM_KEY_SETTING = "spark.dialgraph.pseudonym.secret"
# This key is public so demo runs are reproducible. It offers no protection: set your own for real data.
DEMO_PSEUDONYM_KEY = "trial key"


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or fewer."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page; each row has a doc or page id.

    The documents' ``lang`` column is used only to train the text model, not as a prediction input.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    evidence = language.extract_document_evidence(docs).unionByName(
        language.extract_page_evidence(pages), allowMissingColumns=True
    )
    return language.identify_languages(evidence, language.fit_text_model(docs)).select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        language.is_accepted().alias("kept"),
        "text_language",
        "declared",
        "host",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens with a more balanced mix of sources, languages and topics."""
    mixture = plan_mixture(read_table(spark, data_dir, "documents"))
    is_sampled = (col("copies") > 0).alias("kept")
    return mixture.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", is_sampled
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document quotes a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contaminated = (size("leaks") > 0).alias("contaminated")
    return find_leaks(docs, benchmark).select("doc_id", contaminated, "leaks")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as retained."""
    docs = read_table(spark, data_dir, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    duplicate_groups = find_exact_duplicates(hashed_docs)
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and list each with a checksum."""
    return build_token_index(read_table(spark, data_dir, "documents"))


def build_token_index(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Build the ``token_files`` index for ``docs``, writing to the shared folder by default."""
    output_dir = output_dir or new_folder(docs.sparkSession, "token-shards")
    token_shards.write_token_shards(docs, output_dir)
    tokenised_docs = token_shards.read_token_shards(docs.sparkSession, output_dir)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating it as a repository and its source as the owner.

    A base rule's span covers the whole match, so an assignment's span starts at the keyword.
    """

    def count_secrets(field: str, value: str) -> Column:
        return size(F.filter("secrets", lambda secret: secret[field] == value)).cast(
            "long"
        )

    def to_span(secret: Column) -> Column:
        start = when(secret["is_base"], secret["match_start"]).otherwise(
            secret["start"]
        )
        rule_position = array_position(
            lit([rule.kind for rule in RULES]), secret["kind"]
        )
        return struct(
            start,
            rule_position,
            concat_ws(":", secret["kind"], start, secret["end"]).alias("text"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_span))["text"], ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_secrets("kind", kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with pseudonyms using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key)
    return pseudonymised.select(
        "doc_id", "text", size("pseudonyms").cast("long").alias("n_replaced")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with the labels of a third of the ids held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = score_quality(docs, fit_quality(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their three-word shingles."""
    config = minhash.MinHashConfig(shingle_words=3, threshold=0.85)
    components = minhash.near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )
    is_retained = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return components.select(
        "doc_id", "n_shingles", "component_id", is_retained, "component_size"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive phrases per language that occur at least 30 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts at its lowest-scoring
    split, and ``n`` is the total word count.
    """
    return find_top_collocations(read_table(spark, data_dir, "documents")).selectExpr(
        "lang",
        "CAST(rank AS BIGINT) AS rank",
        "phrase",
        "count AS a",
        "head_count AS l",
        "tail_count AS r",
        "word_count AS n",
        "score",
        "left_extensions",
        "right_extensions",
    )


COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), places AS (
  SELECT lang, words, unnest(range(1, len(words) + 1)) AS place
  FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS MATERIALIZED (
  SELECT lang, words[place:place + size - 1] AS words, count(*) AS f,
         count(*) FILTER (place > 1) AS left_extensions,
         count(*) FILTER (place + size <= len(words)) AS right_extensions
  FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM places)
  WHERE place + size - 1 <= len(words) GROUP BY 1, 2 HAVING f >= 30
), nested AS (
  SELECT lang, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part,
         len(words) AS size, f
  FROM counts
), scored AS (
  SELECT c.*, head.f AS l, tail.f AS r,
         CAST(2000000 * CAST(c.f AS HUGEINT) // (head.f + tail.f) AS BIGINT) AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) c
  JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
  WHERE NOT EXISTS (
    SELECT 1 FROM nested n
    WHERE n.lang = c.lang AND part = c.words AND size > len(part) AND 100 * n.f >= 80 * c.f)
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, f DESC, phrase) AS rank,
       phrase, f AS a, l, r, n, score, left_extensions, right_extensions
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM scored)
JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
