import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import expr, lit

from dialgraph.llm import quality, queries
from dialgraph.llm.quality import fit_quality, score_quality
from dialgraph.llm.rows import deterministic_uniform
from dialgraph.llm.sampling import (
    SampleSize,
    count_by_label,
    sample_per_label,
    limit_sample_size,
)
from dialgraph.llm.tables import read_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import data_dir, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_held_out_scores_are_accurate_and_calibrated(spark):
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows("labels", "sf0.1")
    }
    rows = queries.quality_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    eval_pairs = [
        (r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels
    ]
    score, label = np.array(eval_pairs).T
    assert (score[label == 1] >= 0.5).mean() > 0.97 and (
        score[label == 0] < 0.5
    ).mean() > 0.85
    assert score.mean() == pytest.approx(label.mean(), abs=0.02)
    assert ((score - label) ** 2).mean() < 0.03


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, tmp_path):
    docs, labels = (
        read_table(spark, data_dir("sf0.001"), t) for t in ("documents", "labels")
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    masked_df = docs.withColumns({"lang": lit("x"), "source": lit("y")}).repartition(3)
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        queries.quality_scores(spark, f) for f in (data_dir("sf0.001"), str(tmp_path))
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)


def test_sample_respects_row_and_byte_limits(spark):
    text_expr = "lpad(id, 10 + id % 2 * 90, 'x') AS text"
    df = spark.range(3000).selectExpr("id % 2 AS label", text_expr)
    sampled_df = sample_per_label(
        df, count_by_label(df), deterministic_uniform("text"), 50
    )
    limited_df = limit_sample_size(sampled_df, SampleSize(texts=50, text_bytes=2000))
    assert count_by_label(limited_df) == {0: 50, 1: 20}
    per_label_size = SampleSize(texts=50, text_bytes=2000, total_bytes=800).shared_by(2)
    assert count_by_label(limit_sample_size(sampled_df, per_label_size)) == {
        0: 40,
        1: 4,
    }


def test_scores_match_reference_compression_and_logistic_fit(spark):
    def compressed_size(data: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=zstd_dict, write_dict_id=False
        )
        return sum(
            len(compressor.compress(data[i : i + 2048]))
            for i in range(0, len(data), 2048)
        )

    docs, labels = (
        read_table(spark, data_dir("sf0.001"), t) for t in ("documents", "labels")
    )
    model = fit_quality(docs, labels)
    for row in score_quality(docs, model).collect():
        data, dicts = row.text.encode(), model.dictionaries
        saving = (
            compressed_size(data, dicts.bad) - compressed_size(data, dicts.good)
        ) / (len(data) + 16)
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.slope * saving - model.intercept))
        )

    savings = np.random.default_rng(0).normal([[-1], [1]], size=(2, 98))
    targets = np.array([[0.01], [0.99]])
    slope = 0.0
    intercept = 0.0
    for _ in range(5000):
        errors = targets - 1 / (1 + np.exp(-slope * savings - intercept))
        slope = slope + (errors * savings).mean()
        intercept = intercept + errors.mean()
    assert quality._fit_platt_scaling(*savings, prior_odds=1) == pytest.approx(
        (slope, intercept), abs=1e-6
    )


def test_handles_edge_case_rows_and_labels(spark):
    texts = [generate_text(n).replace(" ", " " if n % 2 else "$$$ ") for n in range(80)]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    docs = make_documents(spark, [*enumerate(texts), (4, None)])
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, labels))
    rows = score_quality(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= row.score <= 1 for row in rows)
    assert [row.saving for row in rows if not row.text] == [0, 0]
    assert all(
        row.score > 0.9 and row.label == "mine" for row in rows if row.doc_id in (4, 8)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 1), (2, 0)], 1 / 2)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, labels, score):
    docs = make_documents(spark, [(1, "a"), (2, "b")])
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert score_quality(docs, model).first().score == pytest.approx(score)


def test_empty_input(spark):
    empty_df = make_documents(spark, [])
    model = fit_quality(empty_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert score_quality(empty_df, model).collect() == []
