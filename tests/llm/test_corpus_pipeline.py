import corpus_pipeline
from dialgraph.llm.simhash import compute_fingerprint
from dialgraph.llm.tables import TABLES, read_table
from dialgraph.llm.token_shards import read_token_shards
from dialgraph.llm.topics import learn_topics
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def run_all_stages(spark, docs, input_dir: str, scratch_dir) -> dict[str, list]:
    """Chain the stages through Parquet and return each stage's output rows by stage name."""
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, input_dir).write.parquet(str(scratch_dir / name))
        docs = spark.read.parquet(str(scratch_dir / name))
        results[name] = docs.collect()
    return results


def write_small_dataset(spark, tmp_path, rows, items) -> str:
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, TABLES["benchmark"], items).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    docs = read_table(spark, input_dir, "documents")
    filtered, deduped, clean, mixed, index = run_all_stages(
        spark, docs, input_dir, tmp_path
    ).values()
    items = [row["text"] for row in read_parquet_rows("benchmark")]
    assert len(filtered) >= 0.99 * docs.count()
    assert (
        0.85 * len(filtered)
        < len(deduped)
        == len({compute_fingerprint(row.text) for row in deduped})
    )
    assert set(clean) == {
        row for row in deduped if not any(item in row.text for item in items)
    }
    assert set(mixed) < set(clean) < set(deduped) < set(filtered)
    assert sorted(row.doc_id for row in index) == sorted(row.doc_id for row in mixed)
    output = str(tmp_path / "shards")
    assert set(
        collect_sorted_rows(corpus_pipeline.run(spark, input_dir, output))
    ) == set(map(tuple, index))
    assert read_token_shards(spark, output).count() == len(mixed)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    input_dir = write_small_dataset(
        spark, tmp_path, odd_rows(), [(1, generate_text("no id")), (None, None)]
    )
    results = run_all_stages(
        spark, make_edge_case_documents(spark), input_dir, tmp_path
    )
    assert [len(rows) for rows in results.values()][:3] == [9, 7, 6]
    assert len(results["token_output"]) == len(results["mixing"]) > 0


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_small_dataset(spark, tmp_path, [], [])
        ).collect()
        == []
    )


def test_mixing_stage_learns_topics_from_long_texts(spark, monkeypatch):
    learned_topics = []

    def spy_learn_topics(*args):
        learned_topics.append(learn_topics(*args))
        return learned_topics[-1]

    monkeypatch.setattr("dialgraph.llm.mixing.learn_topics", spy_learn_topics)
    topic_texts = ["sail mast ", "loaf oven ", "comet orbit ", "chord tune "]
    docs = make_documents(
        spark, [(n, topic_texts[n % 4] * (5000 + n)) for n in range(20)]
    )
    assert 0 < corpus_pipeline.mix_sources(spark, docs, "").count() < 20
    words = learned_topics[0].selectExpr("explode(flatten(topics.words))").collect()
    assert sorted(word for (word,) in words) == sorted("".join(topic_texts).split())
