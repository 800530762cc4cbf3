import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from dialgraph.llm import queries
from dialgraph.llm.mixing import (
    MixtureConfig,
    ConvergenceError,
    fit_rates,
    build_margin_report,
    mix,
    plan_mixture,
)
from dialgraph.llm.topics import (
    ClusteringConfig,
    learn_topics,
    split_corpus,
    assign_text_topics,
)
from dialgraph.sources.workspace import ScratchSpace
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
)
from tests.support import (
    assert_rows,
    data_dir,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

CELLS_SCHEMA = "source STRING, lang STRING, topic STRING, tokens BIGINT"


def marginal_shares(rows, margin: str, weight_fn) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[margin]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def redistribute_targets(targets: dict, sampled_shares: dict, rows) -> dict:
    """Return topic targets with each exhausted topic's shortfall redistributed within its language."""
    lang_by_topic = {row.topic: row.lang for row in rows}
    exhausted = lang_by_topic.keys() - {row.topic for row in rows if row.rate < 1}
    assert all(sampled_shares[topic] <= targets[topic] for topic in exhausted)
    shortfall, remaining_target = Counter(), Counter()
    for topic, lang in lang_by_topic.items():
        shortfall[lang] += (targets[topic] - sampled_shares[topic]) * (
            topic in exhausted
        )
        remaining_target[lang] += targets[topic] * (topic not in exhausted)
    adjusted_targets = {
        t: targets[t] * (1 + shortfall[lang] / remaining_target[lang])
        for t, lang in lang_by_topic.items()
    }
    return adjusted_targets | {topic: sampled_shares[topic] for topic in exhausted}


def test_rates_match_reference_iterative_proportional_fitting(spark):
    tokens = np.random.default_rng(1).integers(10, 1000, (3, 2, 2))
    target_shares = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.4, 0.6]),
        np.array([0.9, 0.1]),
    ]
    fitted = tokens * 0.5
    for axis in [0, 1, 2] * 200:
        margin = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            target_shares[axis].reshape(margin.shape) * tokens.sum() * 0.5 / margin
        )
    targets = [
        {str(value): 7 * share for value, share in enumerate(shares)}
        for shares in target_shares
    ]
    cells = {
        index: (*map(str, index), int(tokens[index]))
        for index in product(*map(range, tokens.shape))
    }
    config = MixtureConfig(*targets, max_epochs=99, tolerance=1e-12)
    rates_df = fit_rates(make_df(spark, CELLS_SCHEMA, cells.values()), config)
    assert_rows(
        rates_df,
        [
            (*cell, float(fitted[index] / tokens[index]))
            for index, cell in cells.items()
        ],
    )


def test_infeasible_target_uses_all_available_tokens(spark):
    cells = [("big", "en", "t", 900), (None, "en", "t", 40), ("unnamed", "en", "t", 60)]
    rates_df = fit_rates(
        make_df(spark, CELLS_SCHEMA, cells),
        MixtureConfig(source={"big": 1, None: 1, "absent": 5}),
    )
    assert_rows(
        rates_df.select("source", "rate"),
        [("big", 460 / 900), (None, 1.0), ("unnamed", 0.0)],
    )


def test_token_budget_overrides_target_shares_and_shortfall_is_reported(spark, caplog):
    sizes = {"large": 9000, "small": 500, "tiny": 500}
    docs = make_documents(
        spark, [(1, "word " * size, "en", name) for name, size in sizes.items()]
    )
    report = (
        build_margin_report(docs, MixtureConfig(topics="lang"))
        .where("margin = 'source'")
        .drop("margin")
    )
    target_shares = marginal_shares(sizes.items(), 0, lambda item: item[1] ** 0.3)
    sampled_tokens = zip(sizes.items(), (4000.0, 500.0, 500.0))
    assert_rows(
        report,
        [
            (name, size, 5000 * target_shares[name], tokens)
            for (name, size), tokens in sampled_tokens
        ],
    )
    assert "26% of the tokens miss the targets by source" in caplog.text


def test_raises_when_rates_do_not_converge(spark):
    cells = make_df(
        spark,
        CELLS_SCHEMA,
        [("a", "x", "t", 9), ("a", "y", "t", 9), ("b", "y", "t", 9)],
    )
    with pytest.raises(ConvergenceError):
        fit_rates(cells, MixtureConfig(0.0, 0.0, max_sweeps=6))


def test_samples_documents_by_hash_of_id_and_text(spark):
    def hash_to_uniform(doc_id: int, text: str) -> float:
        hash_value = 42
        for part in (bytes(4), doc_id.to_bytes(8, "little"), text.encode()):
            hash_value = xxh64_intdigest(part, hash_value)
        return (hash_value >> 11) / 2**53

    rows = [(n, generate_text(n, 5)) for n in range(300)]
    config = MixtureConfig(token_share=1.3, max_epochs=2, topics="source")
    planned_df = plan_mixture(make_documents(spark, rows), config).select(
        "doc_id", "topic", "copies"
    )
    assert_rows(
        planned_df,
        [(row[0], "web", math.ceil(1.3 - hash_to_uniform(*row))) for row in rows],
    )


def test_topics_are_learned_per_language(spark):
    def make_text(doc_id: int, lang: str) -> str:
        rng = random.Random(doc_id)
        topic_words = generate_text(doc_id % 4, 40, lang).split()
        return " ".join(
            rng.choices(topic_words, k=15) + generate_text("common", 30, lang).split()
        )

    rows = [(n, make_text(n, lang), lang) for lang in ("en", "de") for n in range(200)]
    planned_rows = plan_mixture(
        make_documents(spark, rows), MixtureConfig(topics=ClusteringConfig(topics=6))
    ).collect()
    label_counts = Counter(
        (row.topic, row.lang, row.doc_id % 4) for row in planned_rows
    )
    majority_counts = {
        topic: count for (topic, *_), count in reversed(label_counts.most_common())
    }
    assert (
        sum(majority_counts.values()) >= 0.95 * len(rows) and len(majority_counts) <= 14
    )


def reference_topics(rows, config: ClusteringConfig) -> dict:
    """Return each language's topic keywords, using a dense TF-IDF matrix of all distinct texts."""

    def sort_key(row) -> int:
        text_hash = xxh64_intdigest(row[0].encode(), 42)
        return (
            text_hash if row[1] is None else xxh64_intdigest(row[1].encode(), text_hash)
        )

    texts = sorted({row[1:3] for row in rows}, key=sort_key)
    keywords_by_lang = {}
    for lang in {lang for _, lang in texts}:
        term_counts = {
            i: Counter(text.split())
            for i, (text, text_lang) in enumerate(texts, 1)
            if text_lang == lang
        }
        doc_freq = Counter(
            word for counts in term_counts.values() for word in counts if word.isalpha()
        )
        vocabulary = sorted(
            word
            for word, count in doc_freq.items()
            if 3 <= count <= 0.3 * len(term_counts)
        )
        vectors = np.log1p(
            [[counts[word] for word in vocabulary] for counts in term_counts.values()]
        )
        vectors *= np.log([len(term_counts) / doc_freq[word] for word in vocabulary])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        assignments = np.array(list(term_counts)) % config.topics
        for _ in range(config.iterations + 1):
            is_member = np.eye(config.topics)[assignments]
            sums = vectors.T @ is_member
            norms = np.linalg.norm(sums, axis=0)
            assignments = ((vectors @ sums - is_member) / norms).argmax(1)
        centroids = sums / norms
        ranked = sorted(
            zip(
                -(2 * centroids.max(1) - centroids.sum(1)).round(9),
                vocabulary,
                centroids.argmax(1),
            )
        )
        keyword_lists = (
            [word for _, word, word_topic in ranked if word_topic == topic]
            for topic in set(centroids.argmax(1))
        )
        keywords_by_lang[lang] = sorted(
            keywords[: config.words] for keywords in keyword_lists
        )
    return keywords_by_lang


def test_topic_learning_uses_all_texts_regardless_of_count_or_length(spark):
    def make_text(doc_id: int, lang: str, num_words: int) -> str:
        rng = random.Random(doc_id)
        topic_words = generate_text(doc_id % 4, 60, lang).split()
        return " ".join(
            rng.choices(rng.sample([*topic_words, "x1", "so,"], 20), k=num_words)
        )

    rows = [(n, make_text(n, "en", 15), "en") for n in range(3000)]
    rows += [(n, make_text(n, "de", 6000), None) for n in range(40)] + rows[:50]
    config = ClusteringConfig(topics=3, iterations=2)
    learned = learn_topics(
        make_documents(spark, rows), config, broadcast_words=100
    ).collect()
    actual = {row.lang: sorted(topic.words for topic in row.topics) for row in learned}
    assert actual == reference_topics(rows, config)


@pytest.mark.parametrize("broadcast_words", [0, 1000])
def test_clustering_iteration_does_not_explode_texts_again(
    spark, monkeypatch, broadcast_words
):
    plans, original_save = [], ScratchSpace.save

    def capture_plan_and_save(scratch, df):
        if {"length", "sums"} & set(df.columns):
            plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    def make_text(doc_id: int) -> str:
        words = random.Random(doc_id).choices(
            generate_text(doc_id % 4, 30).split(), k=20
        )
        return " ".join(["everywhere", *words, "once" * (doc_id + 1)])

    monkeypatch.setattr(ScratchSpace, "save", capture_plan_and_save)
    rows = [(n, make_text(n), "en") for n in range(80)]
    config = ClusteringConfig(topics=3, iterations=1)
    (learned,) = learn_topics(
        make_documents(spark, rows), config, broadcast_words
    ).collect()
    assert (
        sorted(topic.words for topic in learned.topics)
        == reference_topics(rows, config)["en"]
    )
    assert len(plans) == 4 and not any("Generate" in plan for plan in plans)


def test_clustering_iteration_runs_few_jobs_and_preserves_spark_conf(spark):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll

    def count_jobs(corpus, iterations: int) -> int:
        job_group = f"topics in {iterations} iterations"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            learn_topics(corpus, ClusteringConfig(topics=3, iterations=iterations))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    docs = make_documents(
        spark, [(n, f"{generate_text(n % 4, 10)} {n}") for n in range(40)]
    )
    with split_corpus(docs) as corpus:
        assert 0 < count_jobs(corpus, 1) - count_jobs(corpus, 0) <= 5
    assert spark.conf.getAll == original_conf


def test_fitting_few_cells_skips_whole_stage_codegen(spark, monkeypatch):
    plans = []
    original_save = ScratchSpace.save_measured

    def capture_plan_and_save(scratch, df, measure):
        if "weight" in df.columns:
            df.collect()
            plans.append(get_physical_plan(df))
        return original_save(scratch, df, measure)

    monkeypatch.setattr(ScratchSpace, "save_measured", capture_plan_and_save)
    rates_df = fit_rates(
        make_df(spark, CELLS_SCHEMA, [("a", "en", "t", 10), ("b", "en", "t", 10)])
    )
    assert_rows(rates_df.select("source", "rate"), [("a", 0.5), ("b", 0.5)])
    assert plans and not any(re.search(r"\*\(\d+\) ", plan) for plan in plans)
    assert spark.conf.get("spark.sql.codegen.wholeStage") == "true"


def test_reading_mixture_plan_does_not_retokenize(spark, output):
    rows = [
        (1, "a b", "en"),
        (1, "a b", "en"),
        (2, "a b", None),
        (3, None, "en"),
        (3, "", "en"),
    ]
    make_documents(spark, rows).write.parquet(output)
    planned_df = plan_mixture(spark.read.parquet(output)).select(
        "doc_id", "topic", "n_tokens"
    )
    assert_rows(
        planned_df,
        [(1, "en: general", 2), (3, "en: general", 0)] * 2 + [(2, "general", 2)],
    )
    assert "split(" not in get_physical_plan(planned_df)


def test_topic_assignment_and_token_counts_reuse_training_tokenization(
    spark, output, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        if {"topic", "n_tokens"} <= set(writer._df.columns):
            plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    make_documents(spark, [(n, generate_text(n, 5)) for n in range(20)]).write.parquet(
        output
    )
    planned_df = plan_mixture(
        spark.read.parquet(output), MixtureConfig(topics=ClusteringConfig(iterations=0))
    )
    assert_rows(planned_df.select("doc_id", "n_tokens"), [(n, 5) for n in range(20)])
    assert plans and not any(
        re.search(r"split\(|regexp_extract", plan) for plan in plans
    )


def test_assigns_topic_with_most_keyword_matches(spark):
    def make_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        words = rng.choices(
            generate_text(doc_id % 5, 90).split(), k=rng.choice([2, 200])
        )
        words += [
            generate_text(doc_id % 3, 1).upper(),
            "x1",
            "so,",
            "no\u00a0break",
            "e\u0301",
        ]
        return "".join(rng.choice([" ", "\t", "\r\n", "\x0b"]) + word for word in words)

    rows = [(n, make_text(n), lang) for n in range(60) for lang in ("en", None)]
    rows += [(1, " \n", "en"), (2, "1 2", "en"), (3, make_text(3), "de"), *rows[:9]]
    with split_corpus(make_documents(spark, rows)) as corpus:
        topics_df = learn_topics(corpus, ClusteringConfig(topics=3, iterations=1))
        actual = assign_text_topics(corpus, topics_df).collect()
    topics_by_lang = dict(topics_df.collect())
    expected = set()
    for _, text, lang in rows:
        words = re.findall(r"\S+", text.lower(), re.ASCII)
        match_counts = {"general": 0} | {
            t.name: len({*t.words} & {*words}) for t in topics_by_lang.get(lang, [])
        }
        expected.add(
            (
                lang,
                sha256(text.encode()).digest(),
                len(words),
                max(match_counts, key=match_counts.get),
            )
        )
    assert topics_by_lang.keys() == {"en", None}
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keyword_matching_avoids_per_topic_array_intersect(spark):
    topic_keywords = [
        ("sea", ["sail", "mast", "sail"]),
        ("camp", ["mast", "tent", "rope"]),
    ]
    schema = "lang STRING, topics ARRAY<STRUCT<name STRING, words ARRAY<STRING>>>"
    texts = [
        "mast",
        "mast tent",
        "sail tent rope",
        "no such word here",
        "rope rope rope rope sail",
    ]
    rows = [(1, text, "en") for text in texts] + [(2, "mast", "de")]
    with split_corpus(make_documents(spark, rows)) as corpus:
        result_df = assign_text_topics(
            corpus, make_df(spark, schema, [("en", topic_keywords)])
        ).drop("digest")
        expected_topics = enumerate(["sea", "camp", "camp", "general", "sea"], 1)
        assert_rows(
            result_df,
            [("de", 1, "general"), *(("en", *row) for row in expected_topics)],
        )
        assert "array_intersect" not in get_physical_plan(result_df)


def test_distributed_fit_matches_single_task_rates_without_window(spark, monkeypatch):
    rng = random.Random(3)
    hosts = [None, *(f"host{i}" for i in range(200))]
    cell_keys = [
        *product(hosts, ["en"], "tu"),
        *product(hosts[::4], ["de", None], "tu"),
    ]
    cells = make_df(
        spark, CELLS_SCHEMA, [(*key, rng.randint(10, 1000)) for key in cell_keys]
    )
    config = MixtureConfig()
    single_task_rates = collect_sorted_rows(fit_rates(cells, config))
    monkeypatch.delattr("dialgraph.llm.mixing.Window")
    assert_rows(fit_rates(cells, config, cells_in_one_task=100), single_task_rates)


def test_sampled_tokens_meet_targets_with_upsampling(spark):
    rng = random.Random(2)
    rows = [
        (n, "word " * rng.randint(1, 20), rng.choice("aab"), rng.choice("xxxxxxxxxy"))
        for n in range(8000)
    ]
    config = MixtureConfig({"x": 1, "y": 1}, {"a": 1, "b": 3}, max_epochs=10)
    sampled_rows = mix(make_documents(spark, rows), config).collect()
    assert marginal_shares(sampled_rows, "source", lambda row: row.n_chars)[
        "y"
    ] == pytest.approx(0.5, abs=0.02)
    assert marginal_shares(sampled_rows, "lang", lambda row: row.n_chars)[
        "b"
    ] == pytest.approx(0.75, abs=0.02)
    assert len(sampled_rows) == pytest.approx(4000, rel=0.05) and len(
        set(sampled_rows)
    ) < len(sampled_rows)


def test_query_meets_all_marginal_targets_without_python_udfs(spark):
    planned_df = queries.source_mixture(spark, data_dir("sf0.01"))
    rows = planned_df.collect()

    def temperature_scaled_shares(group_rows, margin: str) -> dict:
        observed_shares = marginal_shares(group_rows, margin, lambda row: row.n_tokens)
        return marginal_shares(
            observed_shares.items(),
            0,
            lambda item: item[1] ** getattr(MixtureConfig(), margin),
        )

    targets = {
        margin: temperature_scaled_shares(rows, margin) for margin in ("source", "lang")
    }
    targets["topic"] = {
        topic: lang_share * share
        for lang, lang_share in targets["lang"].items()
        for topic, share in temperature_scaled_shares(
            [row for row in rows if row.lang == lang], "topic"
        ).items()
    }
    assert max(Counter(row.topic for row in rows).values()) < len(rows) / 3
    for margin, target_shares in targets.items():
        assert len(target_shares) > 1
        planned_shares = marginal_shares(
            rows, margin, lambda row: row.n_tokens * row.rate
        )
        if margin == "topic":
            target_shares = redistribute_targets(target_shares, planned_shares, rows)
        assert planned_shares == pytest.approx(target_shares, rel=1e-3)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(planned_df))


def test_assigns_topics_from_configured_keywords(spark):
    texts = [
        "The LICENSE\tgrants rights to the api",
        "api license",
        "server",
        "licensee",
    ]
    topic_keywords = {"legal": "license rights", "technical": "api server"}
    planned_df = plan_mixture(
        make_documents(spark, enumerate(texts)), MixtureConfig(topics=topic_keywords)
    )
    expected = [
        (0, "legal", 7),
        (1, "legal", 2),
        (2, "technical", 1),
        (3, "general", 1),
    ]
    assert_rows(planned_df.select("doc_id", "topic", "n_tokens"), expected)


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    sampled_df = mix(docs, MixtureConfig(1.0, 1.0, 1.0, token_share=1.0))
    assert sampled_df.columns == docs.columns
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        docs.where(col("text").rlike(r"\S"))
    )
    assert sampled_df.count() == len(odd_rows()) - 3


def test_empty_input(spark):
    assert mix(make_documents(spark, [])).count() == 0
