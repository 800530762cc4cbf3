import hashlib
import random
from collections import defaultdict

from dialgraph.llm import queries
from dialgraph.llm.exact_dedup import (
    PolynomialHashConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    read_parquet_rows,
)
from tests.support import (
    assert_rows,
    assert_same_table,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def run_reference_sql(docs):
    connection = connect_duckdb(data_dir("sf0.001"))
    connection.register("documents", docs.select("doc_id", "text").toArrow())
    return connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()


def test_shifted_chunk_hashes_sum_to_full_hash():
    config = PolynomialHashConfig(chunk_bytes=64)
    data = random.Random(1).randbytes(1000)
    terms = [
        config.terms(data[offset : offset + 64], offset)
        for offset in range(0, len(data), 64)
    ]
    full_hashes = [
        sum(byte * base**i for i, byte in enumerate(data)) for base in config.bases
    ]
    prime = config.modulus
    assert [sum(parts) % prime for parts in zip(*terms)] == [
        1000,
        *(h % prime for h in full_hashes),
    ]


def test_query_matches_reference_sql(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert_same_table(
        queries.exact_copies(spark, data_dir("sf0.01")).toArrow(),
        run_reference_sql(docs),
    )


def test_query_matches_reference_group_by_text(spark):
    ids_by_text = defaultdict(list)
    for row in read_parquet_rows("documents"):
        ids_by_text[row["text"] or ""].append(row["doc_id"])
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows(queries.exact_copies(spark, data_dir("sf0.01")), expected)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    # With base 1, the fingerprint is the sum of the bytes, so these texts all collide.
    texts = ["abcdéfgh", "abcdéfhg", "bacdéfgh"]
    docs = make_documents(
        spark, [*enumerate(texts * 2 + texts[:1] * 200), (300, "ab"), (301, "ba")]
    )
    result = find_exact_duplicates(
        docs, PolynomialHashConfig(chunk_bytes=5, bases=(1,))
    )
    assert_rows(
        result.select(RESULT_COLUMNS),
        collect_sorted_rows(run_reference_sql(docs).select(RESULT_COLUMNS)),
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    docs = docs.union(docs.filter("doc_id = 8")).union(
        docs.filter("doc_id = 8").replace(8, 9)
    )
    result = find_exact_duplicates(docs)
    assert_rows(
        result.select(RESULT_COLUMNS),
        collect_sorted_rows(run_reference_sql(docs).select(RESULT_COLUMNS)),
    )
    assert collect_sorted_rows(result.select("key", "row").distinct()) == [
        ("mine", "mine")
    ]


def test_keeps_exactly_one_row_per_text(spark):
    docs = make_edge_case_documents(spark)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = {row[:2] for row in odd_rows()} - {odd_rows()[0][:2], odd_rows()[8][:2]}
    assert_rows(deduped.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).count() == 0
