"""Keyword-based topic modelling, implemented entirely with DataFrame expressions.

Topics are learned per language by spherical k-means over TF-IDF vectors (Dhillon and Modha, 2001).
Each topic is then represented by the keywords that distinguish its centroid from the others.

Every distinct text is used in full and tokenized once into a bag of 64-bit word hashes. Its
*terms*, one per distinct word, are stored in bucketed tables so that joins do not shuffle them.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from dialgraph.llm.rows import text_or_empty
from dialgraph.operators.keyed import (
    first_row_per_key,
    skew_safe_join,
    top_n_per_key,
    with_preceding_weight_sum,
)
from dialgraph.session import configured
from dialgraph.sources.buckets import KEY_HASH, bucketed_table, save_bucketed
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space

GENERAL_TOPIC = "general"
BROADCAST_WORDS = 2**17

# Per-language document frequency bounds (min count, max share). Words outside are uninformative.
_MIN_TEXTS, _MAX_SHARE = 3, 0.3
_NAME_WORDS = 3
_BUCKET_BYTES = 128 * 2**20
_PARQUET_OPTIONS = {
    # Hashes stay dictionary-encoded as long as a bucket's words fit in the dictionary page.
    "parquet.dictionary.page.size": str(8 * 2**20),
    # The number column is already compact, and plain-encoded non-null values are read in bulk.
    "parquet.enable.dictionary#number": "false",
}
_SETTINGS = {
    # Each step is materialized, so Spark need not keep its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Fit all frequent words in the fast first-level hash map of an aggregation.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        (BROADCAST_WORDS - 1).bit_length()
    ),
    # Buckets are balanced and of known size, so adaptive query execution and automatic broadcast
    # joins would gain nothing and use a lot of memory.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each task writes one bucket. Allowing a second writer makes Spark skip the pre-write sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means settings: maximum ``topics`` per language, ``words`` per topic and ``iterations``."""

    topics: int = 6
    words: int = 32
    iterations: int = 4


def learn_topics(
    docs: "DataFrame | Corpus",
    config: ClusteringConfig = ClusteringConfig(),
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return one row per ``lang`` with its ``topics``, each a ``name`` and distinctive ``words``.

    Texts of any length are used, and duplicates count once. Languages with too few texts to compare
    are omitted, and null is treated as its own language. The weights of up to ``broadcast_words``
    frequent words are broadcast and the rest are shuffle-joined; this does not affect the result.
    ``docs`` may also be an existing ``Corpus`` from ``split_corpus``.
    """
    if not isinstance(docs, Corpus):
        with split_corpus(docs, broadcast_words) as corpus:
            return learn_topics(corpus, config)
    corpus, topic_ids = docs, range(config.topics)
    with scratch_space(corpus.bags.sparkSession, "topics") as scratch:
        assignments = scratch.save(_assign_initial_topics(corpus, config.topics))
        for _ in range(config.iterations):
            centroids = scratch.save(_compute_centroids(corpus, assignments, topic_ids))
            assignments = scratch.save(
                _reassign_topics(corpus, assignments, centroids, topic_ids)
            )
        centroids = scratch.save(_compute_centroids(corpus, assignments, topic_ids))
        keywords = scratch.save(_select_topic_keywords(centroids, config))
        return materialize(_named(keywords, corpus.texts, config), "topics")


def assign_text_topics(corpus: "Corpus", learned_topics: DataFrame) -> DataFrame:
    """Classify each distinct text's bag, returning ``lang``, ``digest``, ``n_tokens``, ``topic``."""
    topics = learned_topics.select("lang", posexplode("topics").alias("place", "topic"))
    words = topics.withColumn("spelling", explode(array_distinct("topic.words")))
    word = _word_hash(col("spelling")).alias("word")
    topic = col("topic.name").alias("topic")
    # Safe to broadcast: each language has only a few topics with a few keywords each.
    keywords = broadcast(words.select(word, "place", topic))
    text_cols = [KEY_HASH, "lang", "digest", "n_tokens"]
    matches = corpus.bags.select(*text_cols, explode("words").alias("word")).join(
        keywords, "word"
    )
    match_counts = matches.groupBy(*text_cols, "place", "topic").count()
    fallback = corpus.bags.select(*text_cols, lit(0), lit(GENERAL_TOPIC), lit(0))
    best = first_row_per_key(
        match_counts.union(fallback), text_cols, [desc("count"), col("place")]
    )
    return best.select("lang", "digest", "n_tokens", "topic")


def text_digest() -> Column:
    """Return the text ``digest`` that, with ``lang``, is the join key to ``assign_text_topics``."""
    return unhex(sha2(text_or_empty(), 256))


def build_topics_literal(topic_keywords: Mapping[str, str]) -> Column:
    """Build a ``topics`` literal from topic names and their space-separated lowercase keywords."""
    structs = (
        struct(lit(name), lit(words.split())) for name, words in topic_keywords.items()
    )
    return array(*structs).cast("ARRAY<STRUCT<name STRING, words ARRAY<STRING>>>")


def with_topic(df: DataFrame) -> DataFrame:
    """Replace ``topics`` with the ``topic`` matching the most ``words``; ties go to the first.

    Rows with no matching word, or with null topics, get ``GENERAL_TOPIC``.
    """
    matched_words = array_intersect("words", flatten("topics.words"))
    match_counts = transform(
        "topics.words", lambda words: size(array_intersect(words, "held"))
    )
    best_topic = when(size("held") > 0, col("topics")[_argmax(col("hits"))]["name"])
    scored = df.withColumn("held", matched_words).withColumn("hits", match_counts)
    labelled = scored.withColumn("topic", coalesce(best_topic, lit(GENERAL_TOPIC)))
    return labelled.drop("topics", "held", "hits")


@dataclass(frozen=True)
class Corpus:
    """A tokenized corpus: texts, a bag of words per distinct text, filtered vocabulary and terms.

    Frequent words are keyed by ``number``, which Spark looks up much faster than a hash. Terms are
    bucketed by text. ``rare_uses`` is a copy of the rare terms, bucketed by word.
    """

    texts: DataFrame
    bags: DataFrame
    buckets: int
    vocabulary: DataFrame
    frequent_terms: DataFrame
    rare_terms: DataFrame
    rare_uses: DataFrame

    def totals(
        self, words: DataFrame, weights: list[Column], term_value: Column
    ) -> DataFrame:
        """Return each text's ``totals``: the dot product of ``term_value`` with each word weight."""
        weight_cols = [f"weight_{i}" for i in range(len(weights))]
        words = words.withColumns(dict(zip(weight_cols, weights)))
        frequent_weights = broadcast(
            words.filter("number IS NOT NULL").select("number", *weight_cols)
        )
        rare_weights = words.filter("number IS NULL").select(
            col("word").alias(KEY_HASH), *weight_cols
        )
        frequent = self.frequent_terms.join(frequent_weights, "number").groupBy(
            KEY_HASH
        )
        rare = _join_on_key_hash(self.rare_uses, rare_weights).groupBy("holder")
        sums = [F.sum(term_value * col(name)).alias(name) for name in weight_cols]
        partial_sums = frequent.agg(*sums).union(rare.agg(*sums))
        return partial_sums.groupBy(KEY_HASH).agg(
            array(*map(F.sum, weight_cols)).alias("totals")
        )


@contextmanager
def split_corpus(
    docs: DataFrame, broadcast_words: int = BROADCAST_WORDS
) -> Iterator[Corpus]:
    """Tokenize all non-empty texts and keep them materialized until the context exits.

    Inside the context, shuffle partitions match the corpus buckets and auto-broadcast is disabled.
    """
    texts = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("text != ''")
    texts = texts.withColumn(KEY_HASH, xxhash64("text", "lang"))
    with (
        configured(docs.sparkSession, _SETTINGS),
        scratch_space(docs.sparkSession, "topics") as scratch,
        _build_corpus(texts, scratch, broadcast_words) as corpus,
    ):
        yield corpus


@contextmanager
def _build_corpus(
    texts: DataFrame, scratch: ScratchSpace, broadcast_words: int
) -> Iterator[Corpus]:
    spark = texts.sparkSession
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / 2**20)
    )
    num_buckets = parallelism * math.ceil(total_bytes / _BUCKET_BYTES / parallelism)

    def materialize_bucketed(df: DataFrame, name: str) -> DataFrame:
        path = f"{scratch.folder}/{name}"
        schema = df.drop(KEY_HASH).schema
        save_bucketed(
            spark, df.write.options(**_PARQUET_OPTIONS), path, num_buckets, []
        )
        return stack.enter_context(bucketed_table(spark, [path], schema, num_buckets))

    with (
        configured(spark, {"spark.sql.shuffle.partitions": str(num_buckets)}),
        ExitStack() as stack,
    ):
        bags = materialize_bucketed(
            _build_bags_of_words(_deduplicate_texts(texts)), "bags"
        )
        word_stats = scratch.save(_build_vocabulary(bags))
        frequent_words = broadcast(
            scratch.save(_index_frequent_words(word_stats, broadcast_words))
        )
        vocabulary = word_stats.filter("is_useful").join(
            frequent_words, ["word", "is_useful"], "left"
        )
        vocabulary = scratch.save(
            vocabulary.select("word", "lang", "example", "rarity", "number")
        )
        terms = materialize_bucketed(
            _compute_term_frequencies(bags, frequent_words), "terms"
        )
        unindexed_terms = terms.filter("number = 0").select(
            KEY_HASH, "frequency", "word"
        )
        rare_words = vocabulary.filter("number IS NULL").select(
            col("word").alias(KEY_HASH)
        )
        postings = _join_on_key_hash(
            unindexed_terms.toDF("holder", "frequency", KEY_HASH), rare_words
        )
        postings = materialize_bucketed(postings, "uses")
        rare_terms = postings.toDF(KEY_HASH, "frequency", "word").repartition(
            num_buckets, KEY_HASH
        )
        yield Corpus(
            texts=texts,
            bags=bags,
            buckets=num_buckets,
            vocabulary=vocabulary,
            frequent_terms=terms.filter("number > 0").drop("word"),
            rare_terms=materialize_bucketed(rare_terms, "rare"),
            rare_uses=postings,
        )


def _join_on_key_hash(terms: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on ``KEY_HASH`` using a shuffle hash join, which avoids sorting the terms."""
    return terms.join(lookup.hint("shuffle_hash"), KEY_HASH)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate and partition by ``KEY_HASH``, keeping distinct texts whose hashes collide."""
    by_hash = texts.groupBy(KEY_HASH).agg(
        collect_set(struct("lang", "text")).alias("texts")
    )
    return by_hash.select(KEY_HASH, inline("texts"))


def _split_words() -> Column:
    """Lowercase and split on whitespace. Tokens containing non-letters become empty strings."""
    padded = concat(lower("text"), lit(" "))
    return regexp_extract_all(padded, lit(r"([\p{L}\p{M}]+)\s|\S+\s"), 1)


def _word_hash(spelling: Column) -> Column:
    return xxhash64("lang", spelling)


def _build_bags_of_words(texts: DataFrame) -> DataFrame:
    """Compute each text's ``digest``, ``n_tokens``, distinct ``words`` and their ``counts``."""
    hashed, ends = col("hashed"), col("ends")
    tokens = transform(_split_words(), _word_hash)
    sorted_hashes = sort_array(array_remove("tokens", _word_hash(lit(""))))
    positions = sequence(lit(1), greatest(size(hashed), lit(1)))
    run_ends = F.filter(
        positions, lambda i: ~get(hashed, i - 1).eqNullSafe(get(hashed, i))
    )
    words = transform(ends, lambda end: get(hashed, end - 1))
    counts = transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1)))
    return (
        texts.withColumns({"digest": text_digest(), "tokens": tokens})
        .withColumns({"n_tokens": size("tokens").cast("long"), "hashed": sorted_hashes})
        .withColumn("ends", run_ends)
        .withColumns({"words": words, "counts": counts})
        .select("lang", "digest", "n_tokens", "words", "counts", KEY_HASH)
    )


def _compute_term_frequencies(bags: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Compute each term's log ``frequency``, with its ``number`` if frequent, else 0 and ``word``."""
    pairs = bags.select(
        KEY_HASH, inline(arrays_zip("words", "counts")).alias("word", "count")
    )
    terms = pairs.join(frequent_words, "word", "left").filter("is_useful IS NOT FALSE")
    word = when(col("number").isNull(), col("word")).alias("word")
    word_index = zeroifnull("number").alias("number")
    return terms.select(word_index, word, log1p("count").alias("frequency"), KEY_HASH)


def _build_vocabulary(bags: DataFrame) -> DataFrame:
    """Return words in at least ``_MIN_TEXTS`` texts, with IDF (``rarity``) and an ``example`` text."""
    doc_freq = col("holders")
    num_texts = col("texts")
    by_word = bags.select(KEY_HASH, explode("words").alias("word")).groupBy("word")
    words = by_word.agg(count("*").alias("holders"), F.min(KEY_HASH).alias("example"))
    examples = bags.select(col(KEY_HASH).alias("example"), "lang")
    lang_counts = broadcast(bags.groupBy("lang").agg(count("*").alias("texts")))
    words = skew_safe_join(
        words.filter(doc_freq >= _MIN_TEXTS).join(examples, "example"),
        lang_counts,
        "lang",
    )
    is_useful = expr(f"holders <= texts * {_MAX_SHARE}")
    return words.withColumns(
        {"rarity": log(num_texts / doc_freq), "is_useful": is_useful}
    )


def _index_frequent_words(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent words, each with its rank as ``number``."""
    running_total = F.sum("count").over(Window.orderBy(desc("holders")))
    histogram = (
        vocabulary.groupBy("holders").count().withColumn("so_far", running_total)
    )
    (cutoff,) = (
        histogram.filter(col("so_far") > max_words).agg(F.max("holders")).first()
    )
    word_index = (
        row_number().over(Window.orderBy(desc("holders"), "word")).alias("number")
    )
    return vocabulary.filter(col("holders") > (cutoff or 0)).select(
        "word", "is_useful", word_index
    )


def _assign_initial_topics(corpus: Corpus, num_topics: int) -> DataFrame:
    """Assign each text a ``topic`` round-robin in hash order, with its L2 norm as ``length``."""
    hash_prefix = shiftrightunsigned(KEY_HASH, 50)
    texts = with_preceding_weight_sum(
        corpus.bags.select(KEY_HASH, "lang"), [], hash_prefix, KEY_HASH, lit(1)
    )
    tf, idf = col("frequency"), col("rarity")
    squared_norms = corpus.totals(corpus.vocabulary, [idf * idf], tf * tf)
    return texts.join(squared_norms, KEY_HASH).select(
        KEY_HASH,
        "lang",
        sqrt(col("totals")[0]).alias("length"),
        pmod(col("weight_before") + 1, lit(num_topics)).cast("int").alias("topic"),
    )


def _compute_centroids(
    corpus: Corpus, assignments: DataFrame, topic_ids: range
) -> DataFrame:
    """Return the vocabulary with ``sums``: each word's total normalized TF-IDF weight per topic."""
    normalized_tf = (col("frequency") / col("length")).alias("part")
    topic_sums = (
        F.sum(when(col("topic") == i, col("part")).otherwise(0.0)) for i in topic_ids
    )
    totals = array(*topic_sums).alias("sums")

    def join_assignments(terms: DataFrame, key: str) -> DataFrame:
        terms = _join_on_key_hash(terms, assignments.drop("lang"))
        return terms.select(col(key).cast("long"), "topic", normalized_tf)

    def sum_by_word(terms: DataFrame, key: str) -> DataFrame:
        return terms.groupBy(key).agg(totals).join(corpus.vocabulary, key)

    frequent = join_assignments(corpus.frequent_terms, "number")
    # Rare words seldom repeat within a bucket, so map-side aggregation would save nothing.
    rare = join_assignments(corpus.rare_terms, "word").repartition(
        corpus.buckets, "word"
    )
    sums = array(*(col("sums")[i] * col("rarity") for i in topic_ids))
    return (
        sum_by_word(frequent, "number")
        .unionByName(sum_by_word(rare, "word"))
        .withColumn("sums", sums)
    )


def _with_centroid_norms(
    df: DataFrame, centroids: DataFrame, topic_ids: range
) -> DataFrame:
    """Add ``lengths``, the L2 norms of the centroids for the row's language."""
    sums = col("sums")
    norms = array(*(sqrt(F.sum(sums[i] * sums[i])) for i in topic_ids))
    return skew_safe_join(
        df, broadcast(centroids.groupBy("lang").agg(norms.alias("lengths"))), "lang"
    )


def _reassign_topics(
    corpus: Corpus, assignments: DataFrame, centroids: DataFrame, topic_ids: range
) -> DataFrame:
    """Reassign each text to the topic with the nearest centroid.

    A sparse text is nearest to whichever centroid includes it, so its own contribution of 1 is
    subtracted. Rounding keeps floating-point summation order from deciding ties.
    """
    weights = [col("rarity") * col("sums")[i] for i in topic_ids]
    dot_products = corpus.totals(centroids, weights, col("frequency"))

    def compute_similarity(i: int) -> Column:
        adjusted_dot = col("totals")[i] / col("length") - (col("topic") == i).cast(
            "int"
        )
        return F.round(zeroifnull(try_divide(adjusted_dot, col("lengths")[i])), 12)

    texts = _with_centroid_norms(
        assignments.join(dot_products, KEY_HASH), centroids, topic_ids
    )
    texts = texts.withColumn("closeness", array(*map(compute_similarity, topic_ids)))
    return texts.withColumn("topic", _argmax(col("closeness"))).select(
        assignments.columns
    )


def _select_topic_keywords(centroids: DataFrame, config: ClusteringConfig) -> DataFrame:
    """Select each topic's top words by margin (``lead``) over the other topics, including ties."""
    topic_ids = range(config.topics)
    weights = (
        zeroifnull(try_divide(col("sums")[i], col("lengths")[i])) for i in topic_ids
    )
    margin = 2 * array_max("shares") - sum(col("shares")[i] for i in topic_ids)
    rank = F.rank().over(Window.partitionBy("lang", "topic").orderBy(desc("lead")))
    return (
        _with_centroid_norms(centroids, centroids, topic_ids)
        .withColumn("shares", array(*weights))
        .withColumns({"topic": _argmax(col("shares")), "lead": F.round(margin, 9)})
        .withColumn("place", rank)
        .filter(col("place") <= config.words)
        .select("word", "example", "topic", "lead")
    )


def _named(
    keywords: DataFrame, texts: DataFrame, config: ClusteringConfig
) -> DataFrame:
    """Build each language's named ``topics``, resolving word hashes from their example texts."""
    example_keys = broadcast(keywords.select(col("example").alias(KEY_HASH)).distinct())
    examples = texts.join(example_keys, KEY_HASH, "left_semi").distinct()
    spellings = examples.select(
        "lang", explode(array_distinct(_split_words())).alias("spelling")
    )
    hashed = spellings.distinct().withColumn("word", _word_hash(col("spelling")))
    words = hashed.join(keywords, "word")
    order = [desc("lead"), col("spelling")]
    ranked_words = sort_array(collect_list(struct("place", "spelling")))["spelling"]
    name = array_join(F.slice("words", 1, _NAME_WORDS), " ").alias("name")
    return (
        top_n_per_key(words, ["lang", "topic"], order, config.words, "place")
        .groupBy("lang", "topic")
        .agg(ranked_words.alias("words"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct(name, "words"))).alias("topics"))
    )


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")
