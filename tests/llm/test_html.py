import html
import random
import re
from itertools import product

import numpy as np
import pytest

from dialgraph.llm import queries
from dialgraph.llm.html.boosting import fit_trees
from dialgraph.llm.html.dom import Node, parse
from dialgraph.llm.html.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    fit_on_markup,
)
from dialgraph.llm.html.features import Forest
from dialgraph.llm.html.layouts import generate_training_pages
from dialgraph.llm.tables import TABLES, read_table
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows, data_dir, make_df

TITLE, FIRST, SECOND, OTHER = "A headline", *(
    f"{generate_text(n, 40)}." for n in range(3)
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"{TITLE} {FIRST} Yes. {SECOND}"
LINKS = "<ul>" + '<li><a href="/">Some page</a></li>' * 5 + "</ul>"

# Hand-written layouts that are not in the model's training data.
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article><p>{OTHER * 9}</article></section></main>"
    f"<aside><p>{OTHER}</aside><footer>All rights reserved.</footer>",
    "named": f'<div id="topNav">{LINKS}</div><div class="cookie-bar">We use cookies.</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="comments"><div><p>{OTHER}</div></div>',
    "unnamed": f"<div class=a>{LINKS}</div><div class=b><div class=c>{ARTICLE_HTML}</div>"
    f"<div class=d><h3>More</h3>{LINKS}</div></div><div class=e>Made in 2024.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Made in 2024.</table>",
    "clutter inside": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class=ad>{OTHER}"
    f"</div><p>Yes.<form><p>Sign up today.<input></form><p>{SECOND}<div>{LINKS}</div></article>",
    "misleading wrapper": f"<form><div class=with-sidebar><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div>",
    "bare": ARTICLE_HTML,
    "joined names": f"<div id=topnav>{LINKS}</div><div id=maincontent>{ARTICLE_HTML}<div class=adbox>"
    f"{OTHER}</div><div id=usercomments><p>{OTHER}</div></div><div id=sitefooter>{OTHER}</div>",
}
# Page templates for any article, with no tag, id or class that identifies the boilerplate.
NON_SEMANTIC_LAYOUTS = {
    "remarks": "<div>{links}</div><div>{short}</div><div>{article}</div><div>{short}</div>",
    "comments": "<div>{links}</div><div>{article}</div><div><h3>2 Comments</h3><p>{long}<p>{short}"
    "</div><div>&copy; {short}</div>",
    "columns": "<div><section><p>{short}</p>{links}</section><section>{article}</section>"
    "<section><h4>About</h4><p>{long}</p></section></div><center>{short}</center>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(read_table(spark, data_dir("sf0.001"), "pages"))


def article_text(markup: str) -> str:
    inner_html = re.search("<article>(.*)</article>", markup, re.S)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;",
            ["ab c d", "<e> &amp; 😀"],
        ),
        (
            '<title>t</title>a<script>"</p>"</script><!-- <p>c -->b<style>p{}</style>',
            ["ab"],
        ),
        (
            "<div hidden><p>a</div><p style='display: none'>b</p>c<button>d</button>",
            ["c"],
        ),
        ("</div><ul><li>a<li>b</ul><h1>c</h2>d < e<![x]>", ["a", "b", "c", "d < e"]),
        pytest.param("a&#" + "9" * 5000 + ";", ["a\ufffd"], id="endless reference"),
        pytest.param("<p>cut off" + "<a " * 100_000, ["cut off"], id="endless tag"),
        ("<p>R&D", ["R&D"]),
        ("<p hidden>a<b>b<p>c<ul><li hidden>d<li>e</ul>", ["c", "e"]),
        (
            "<p>At <span class=share-price>9</span> a <i class=share>share</i>",
            ["At 9 a share"],
        ),
    ],
)
def test_parse_extracts_visible_text_blocks(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


def test_boosting_learns_xor_feature_interaction():
    features = np.random.default_rng(1).integers(0, 8, (6, 4000)).astype(np.float32)
    labels = (features[0] > 2) ^ (features[3] > 4)
    trees = fit_trees(features[:, :3000], labels[:3000], trees=40)
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.99


def test_decode_finds_optimal_consistent_labeling():
    rng = random.Random(2)
    for _ in range(50):
        parents, path = [0], [0]
        for node in range(1, 9):
            path = path[: rng.randint(1, len(path))] + [node]
            parents.append(path[-2])
        log_odds = np.array([rng.gauss(0, 1) for _ in parents])
        candidates = product([0, 1], repeat=9)
        candidates = [
            c for c in candidates if all(label <= c[p] for label, p in zip(c, parents))
        ]
        actual = decode(Forest([[Node("div", parent) for parent in parents]]), log_odds)
        assert tuple(actual) == max(candidates, key=log_odds.dot)


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, name):
    assert extractor.main_texts([LAYOUTS[name]]) == [ARTICLE_TEXT]


def test_keeps_link_only_paragraph_in_article(extractor):
    page = f'<nav>{LINKS}</nav><article>{ARTICLE_HTML}<p><a href="/">The whole report</a></p><p>{FIRST}'
    assert extractor.main_texts([page]) == [f"{ARTICLE_TEXT} The whole report {FIRST}"]


@pytest.mark.parametrize(
    "name", ["rail-transport", "In_popular_culture", "related-work", "social-impact"]
)
def test_keeps_sections_with_boilerplate_like_id_or_class(extractor, name):
    title = re.sub("[_-]", " ", name)
    sections = [
        f'<section id="{name}"><h2>{title}</h2><p>{OTHER}</p></section>',
        f'<section id="{name}"><p>{OTHER}</p></section>',
        f'<div class="{name}"><h2>{title}</h2><p>{OTHER}</p></div>',
        f'<h2 id="{name}">{title}</h2><p>{OTHER}</p>',
        f'<h3 id="{name}">{title}</h3><p>It closed at <span class="share-price">9</span> today.',
    ]
    pages = [
        f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}{section}</article><footer>Bye"
        for section in sections
    ]
    assert extractor.main_texts(pages) == [*map(article_text, pages)]


def test_boilerplate_only_pages_yield_empty_text(extractor):
    comments = f"<section id=comments><div class=comment><p>{OTHER}</p></div></section>"
    pages = [
        f"<footer><p>{OTHER}</p></footer>",
        "<footer>© 2024 Made-up Ltd. All rights reserved.</footer>",
        f"<div class=cookie-notice>We use cookies. {OTHER}</div>",
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><aside><p>{OTHER}</aside><footer>Bye",
        f"<article></article>{comments}",
        f"<main><article>{comments}</article></main>",
    ]
    assert extractor.main_texts(pages) == [""] * len(pages)


def test_training_ignores_teaser_article_elements():
    page = f"<div class=post>{ARTICLE_HTML}</div><aside><article><p>{OTHER}</article></aside>"
    assert fit_on_markup([*[page] * 50, *generate_training_pages(200)]).main_texts(
        [page]
    ) == [ARTICLE_TEXT]


def test_accuracy_on_held_out_pages(extractor):
    pages = [row["html"] for row in read_parquet_rows("pages", "sf0.1")]
    is_correct = [
        text == article_text(page)
        for page, text in zip(pages, extractor.main_texts(pages))
    ]
    assert np.mean(is_correct) >= 0.998


@pytest.mark.parametrize("name", NON_SEMANTIC_LAYOUTS)
def test_accuracy_on_held_out_articles_in_non_semantic_layouts(extractor, name):
    rng = random.Random(name)
    pages = [row["html"] for row in read_parquet_rows("pages")]
    rebuilt_pages = (
        NON_SEMANTIC_LAYOUTS[name].format(
            article=re.search("<article>(.*)</article>", page, re.S)[1],
            links=LINKS,
            short=generate_text(rng.random(), rng.randint(2, 15)) + ".",
            long=generate_text(rng.random(), rng.randint(10, 50)) + ".",
        )
        for page in pages
    )
    is_correct = [
        text == article_text(page)
        for page, text in zip(pages, extractor.main_texts(rebuilt_pages))
    ]
    assert np.mean(is_correct) >= 0.95


def test_keeps_boilerplate_keywords_inside_article(extractor):
    blocks = f"<h2>Related work</h2><p>{OTHER}<h2>Responses</h2><p>{FIRST}<p>© The author.</p>"
    page = f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}{blocks}</article><footer>© The site.</footer>"
    assert extractor.main_texts([page]) == [article_text(page)]


def test_query_extracts_every_article(spark):
    texts = [
        (r["page_id"], r["url"], article_text(r["html"]))
        for r in read_parquet_rows("pages")
    ]
    assert_rows(
        queries.main_texts(spark, data_dir("sf0.01")), [(*t, len(t[2])) for t in texts]
    )


def test_edge_case_rows(spark, extractor):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        *[(LAYOUTS["named"], ARTICLE_TEXT)] * 2,
        ("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT),
        ("<article>" + f"<p>{FIRST}" * 12_000, " ".join([FIRST] * 12_000)),
    ]
    pages = make_df(
        spark, TABLES["pages"], [(None, None, markup) for markup, _ in cases]
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages).selectExpr("*", "1 AS text"), extractor
    )
    assert_rows(
        result_df.select("html", "text", "row"), [(*case, "mine") for case in cases]
    )


def test_empty_input(spark):
    empty_df = make_df(spark, TABLES["pages"], [])
    assert (
        extract_main_text(empty_df, fit_extractor(empty_df, layout_pages=5)).collect()
        == []
    )
