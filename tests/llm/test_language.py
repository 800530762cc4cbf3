import numpy as np
import pytest
from pyspark.sql.functions import col

from dialgraph.llm import language, queries, web
from dialgraph.llm.tables import TABLES, read_table
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    odd_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows, data_dir, make_df, collect_sorted_rows

# A word that is equally frequent in all three synthetic languages.
COMMON = "ok"


@pytest.fixture(scope="module")
def model(spark):
    texts = {lang: generate_text("training", 3000, lang) for lang in SYLLABLES}
    rows = [
        (1, text + f" {COMMON}" * (len(text) // 50), lang)
        for lang, text in texts.items()
    ]
    return language.fit_text_model(make_documents(spark, rows))


def page(url: str | None, text: str, declared_lang: str | None = None) -> tuple:
    root_tag = f'<html lang="{declared_lang}">' if declared_lang else "<html>"
    return url, f"{root_tag}<script>{generate_text('script', 99)}</script><p>{text}</p>"


def test_extracts_url_parts_and_declared_language(spark):
    cases = [
        ("HTTPS://me@News.Example.co.uk.:80/a?b", "<HTML id=a LANG='de-AT'>"),
        ("example.fr/x@y", '<meta content="fr_FR" property="og:locale">'),
        ("/only/a/path", '<html><p lang="es">'),
        (None, None),
    ]
    host = web.extract_host(col("url"))
    columns = [
        host,
        web.extract_registered_domain(host),
        web.extract_tld(host),
        web.extract_declared_language(col("html")),
    ]
    assert_rows(
        make_df(spark, "url STRING, html STRING", cases).select(columns),
        [("news.example.co.uk", "example.co.uk", "uk", "de")]
        + [("example.fr", "example.fr", "fr", "fr")]
        + [(None, None, "", None)] * 2,
    )


def test_each_evidence_source_resolves_ambiguous_text(spark, model):
    cases = {
        "declaration": (page("http://new.org", COMMON, "fr"), "fr"),
        "country suffix": (page("http://new.at", COMMON), "de"),
        "host": (page("http://de.mixed.com", COMMON), "de"),
        "site of a new host": (page("http://new.french.com", COMMON), "fr"),
        "corpus": (page(None, COMMON), "en"),
        "text above all": (
            page("http://de.mixed.com", generate_text(1, 60, "fr"), "de"),
            "fr",
        ),
        "foreign script": (
            page("http://en.mixed.com", "совсем другой язык " * 9, "en"),
            "und",
        ),
        "no letters": (page("http://en.mixed.com", "12 + 3", "en"), "und"),
    }
    hosts = [("en.mixed", "en", 90), ("de.mixed", "de", 30), ("www.french", "fr", 30)]
    background_pages = [
        page(f"http://{h}.com", generate_text(n, 40, lang))
        for h, lang, k in hosts
        for n in range(k)
    ]
    rows = [
        (page_id, *row)
        for page_id, row in enumerate(
            [row for row, _ in cases.values()] + background_pages
        )
    ]
    evidence = language.extract_page_evidence(make_df(spark, TABLES["pages"], rows))
    predictions = {
        r.page_id: r.language
        for r in language.identify_languages(evidence, model).collect()
    }
    assert {name: predictions[page_id] for page_id, name in enumerate(cases)} == {
        n: c[1] for n, c in cases.items()
    }


def test_posteriors_match_reference_implementation(spark, model):
    hosts = ["a.one.de", "b.one.de", "a.two.de", "a.one.com"]
    rows = [
        (
            n,
            generate_text(n, n % 2, list(SYLLABLES)[n % 7 % 3]) or COMMON,
            hosts[n % 9 % 4],
            declared_lang,
        )
        for n, declared_lang in enumerate([None, "fr", None, "xx", "en"] * 12)
    ]
    likelihoods = np.exp(model.log_likelihoods([row[1] for row in rows]))
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    languages = np.array(model.languages)

    def get_domain_probs(host: str, num_labels: int) -> np.ndarray:
        return text_probs[
            [
                row[2].split(".")[-num_labels:] == host.split(".")[-num_labels:]
                for row in rows
            ]
        ]

    evidence = make_df(spark, "id INT, text STRING, host STRING, declared STRING", rows)
    predictions = sorted(language.identify_languages(evidence, model).collect())
    for (i, _, host, declared_lang), row in zip(rows, predictions, strict=True):
        tld_counts, domain_counts, host_counts = (
            get_domain_probs(host, num_labels).sum(axis=0) for num_labels in (1, 2, 3)
        )
        counts = (text_probs.sum(axis=0) + 1) * np.where(
            (languages == "de") & host.endswith("de"), 20, 1
        )
        for level_counts in (
            tld_counts - domain_counts,
            domain_counts - host_counts,
            host_counts - text_probs[i],
        ):
            counts = 10 * counts / counts.sum() + level_counts
        matches_declared = languages == {"xx": "und"}.get(
            declared_lang, declared_lang or ""
        )
        prior = 0.99 * counts / counts.sum() + 0.01 / 4
        joint = text_probs[i] * np.where(matches_declared, 0.9, 0.1 / 3) * prior
        assert row.language == languages[joint.argmax()]
        assert row.confidence == pytest.approx(joint.max() / joint.sum(), abs=1e-5)
    assert sum(row.language != row.text_language for row in predictions) > 5


def test_supports_hundreds_of_languages_and_breaks_ties(spark):
    def make_unique_alphabet_text(lang_index: int) -> str:
        return (
            "".join(chr(0x4E00 + 20 * lang_index + offset) for offset in range(20)) * 3
        )

    rows = [(n, make_unique_alphabet_text(n), f"l{n:03d}") for n in range(300)]
    docs = make_documents(spark, [*rows, (300, make_unique_alphabet_text(7), "twin")])
    fitted_model = language.fit_text_model(docs)
    assert fitted_model.weights.size <= language.MAX_WEIGHTS
    result_df = language.identify_languages(
        language.extract_document_evidence(docs), fitted_model
    )
    assert_rows(
        result_df.select("doc_id", "language"),
        [*(row[::2] for row in rows), (300, "l007")],
    )


def test_accuracy_on_held_out_documents(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    fitted_model = language.fit_text_model(docs.filter("doc_id < 500"))
    evidence = language.extract_document_evidence(docs.filter("doc_id >= 500"), "lang")
    assert (
        language.identify_languages(evidence, fitted_model)
        .filter("language = lang")
        .count()
        >= 490
    )


def test_query_covers_documents_and_pages(spark):
    predictions = queries.language_id(spark, data_dir("sf0.001")).collect()
    pages = [row for row in predictions if row.page_id is not None]
    assert len(predictions) - len(pages) == len(
        read_parquet_rows("documents", "sf0.001")
    )
    assert len(pages) == len(read_parquet_rows("pages", "sf0.001"))
    assert sum(
        row.kept and row.language == row.declared for row in pages
    ) >= 0.95 * len(pages)


def test_edge_case_rows_are_relabeled_or_filtered_out(spark, model):
    docs = make_edge_case_documents(spark)
    filtered_df = language.filter_by_language(docs, model, wanted=["en", "fr"])
    expected = [
        (*row[:2], row[2] or "fr", row[3]) for row in odd_rows()[3:] if row[2] != "de"
    ]
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select(docs.columns[:4]), expected)
    assert collect_sorted_rows(filtered_df.select("host", "verdict").distinct()) == [
        ("mine", "mine")
    ]


def test_empty_training_and_prediction_input(spark):
    empty_df = make_documents(spark, [])
    empty_model = language.fit_text_model(empty_df)
    assert language.filter_by_language(empty_df, empty_model).count() == 0
    evidence = language.extract_document_evidence(
        make_documents(spark, [(1, generate_text(1))])
    )
    assert (
        language.identify_languages(evidence, empty_model).first().language
        == language.UNDETERMINED
    )


def test_default_filter_preserves_unlabeled_corpus(spark):
    docs = make_documents(
        spark, [(doc_id, generate_text(doc_id), None) for doc_id in range(3)]
    )
    empty_model = language.fit_text_model(docs)
    assert collect_sorted_rows(
        language.filter_by_language(docs, empty_model)
    ) == collect_sorted_rows(docs)
    assert language.filter_by_language(docs, empty_model, wanted=["en"]).count() == 0
