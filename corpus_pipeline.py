"""Five-stage pipeline that turns raw documents into token shards for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, whatever their names. Long texts are not truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from dialgraph.llm.decontamination import decontaminate
from dialgraph.llm.language import fit_text_model, filter_by_language
from dialgraph.llm.mixing import mix
from dialgraph.llm.queries import build_token_index
from dialgraph.llm.simhash import drop_near_duplicates
from dialgraph.llm.tables import read_table
from dialgraph.sources.workspace import materialize, scratch_space


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` and drop documents that match no language in the ``documents`` table.

    Null and empty texts and texts without letters are dropped. Null sources count as a single host,
    language ties are broken alphabetically, and duplicate rows are kept or dropped together.
    """
    return filter_by_language(
        docs, fit_text_model(read_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 2), keeping the lowest id.

    Null and blank texts form one group. One copy of duplicate rows is kept, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table, however short the item.

    Null and empty texts are kept, null and empty benchmark items match nothing, and duplicate rows
    are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and learned topic distributions.

    Null and blank texts are dropped. A null source or language is its own category, and duplicate
    rows are sampled together.
    """
    return mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards and return each document's location and checksum as read back from them.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows are all
    written, and null ids sort last.
    """
    return build_token_index(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving intermediate results as Parquet.

    Shards are written to the new directory ``output``, or by default under the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, final_stage) = STAGES
    with scratch_space(spark, "corpus") as scratch:
        for _, stage in transform_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir, output), "corpus")
