"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dialgraph.llm.tables import TABLES
from tests.support import data_dir, make_df

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key count label host rest _position _their_key fingerprint group_size kept leaks rate "
    "topic copies score secrets verdict found start ids a.b"
).split()

SYLLABLES = {
    "en": "th he ing wh ed ly sh ea",
    "de": "sch ung keit ein ü pf tz ge",
    "fr": "eau é oi aux que è ier ç",
}


def generate_text(seed, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(f"{seed}{lang}")
    syllables = SYLLABLES[lang].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return make_df(spark, TABLES["documents"], with_lengths)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@cache
def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, blank and long texts, duplicate rows/ids/texts."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\n", "en", None),
        (4, generate_text("repeated"), "en", "web"),
        (4, generate_text("repeated"), "en", "web"),
        (5, generate_text("first of one id"), "en", "web"),
        (5, generate_text("second of one id", lang="de"), "de", "web"),
        (None, generate_text("no id"), "en", None),
        (None, generate_text("copied", lang="fr"), None, "books"),
        (-7, generate_text("copied", lang="fr"), "fr", "books"),
        (8, generate_text("long", 70_000), "en", "books"),
        (2**62, "Ünïcode 😀 ΣΑΣ 中文\x00 " + generate_text("wide"), "en", "books"),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, odd_rows()))


def read_parquet_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()
