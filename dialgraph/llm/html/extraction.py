"""Main-text extraction: score nodes with boosted trees, then decode the best consistent labelling.

A node is *kept* if it contains main text, so a kept node needs a kept parent. Classifying nodes
independently could keep a long reader comment inside a dropped comment section, or drop an article
but keep its paragraphs. Decoding finds the most likely labelling without such conflicts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dialgraph.llm.html.boosting import BoostedTrees, fit_trees
from dialgraph.llm.html.dom import CLUTTER_MASK, HEADINGS, HINTS, TEXT, Node, parse
from dialgraph.llm.html.features import Forest, node_features
from dialgraph.llm.html.layouts import generate_training_pages
from dialgraph.llm.rows import (
    pack_row,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
)
from dialgraph.llm.sampling import (
    SampleSize,
    count_by_label,
    sample_per_label,
    limit_sample_size,
)
from dialgraph.llm.tasks import make_batch_udf

SAMPLE_SIZE = SampleSize(texts=200, text_bytes=8 * 2**20)
LAYOUT_PAGES = 800

_NODES_PER_BATCH = 20_000


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    def main_texts(self, pages: Iterable[str]) -> list[str]:
        """Return each HTML page's main text: its kept blocks in document order, joined by spaces."""
        texts = []
        for forest in _iter_forests(pages):
            is_kept = decode(forest, self.trees.log_odds(node_features(forest)))
            for kept_indices in np.split(
                np.flatnonzero(is_kept), np.cumsum(is_kept)[forest.roots[1:] - 1]
            ):
                texts.append(
                    " ".join(filter(None, (forest.nodes[i].text for i in kept_indices)))
                )
        return texts


def fit_extractor(
    pages: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    layout_pages: int = LAYOUT_PAGES,
) -> Extractor:
    """Fit an extractor on up to ``sample_size`` of the ``html`` column plus synthetic layouts.

    Labels come from a sampled page's annotations (``dom.ANNOTATION``), falling back to its single
    ``article`` element if that contains the headline. Pages with neither are skipped.
    """
    examples = pages.select(
        lit("page").alias("label"), text_or_empty("html").alias("text")
    )
    sampled_df = sample_per_label(
        examples,
        count_by_label(examples),
        deterministic_uniform("text"),
        sample_size.texts,
    )
    sample = sorted(
        row.text for row in limit_sample_size(sampled_df, sample_size).collect()
    )
    return fit_on_markup(chain(sample, generate_training_pages(layout_pages)))


def fit_on_markup(pages: Iterable[str]) -> Extractor:
    """Fit like ``fit_extractor``, but on the given HTML only, with no sampling or synthetic pages."""
    forest = Forest([nodes for nodes in map(parse, pages) if _ensure_annotated(nodes)])
    labels = forest.column(
        -1 if n.annotation is None else n.annotation for n in forest.nodes
    )
    is_text = forest.column(node.tag == TEXT for node in forest.nodes)
    is_main = (labels[forest.nearest(labels >= 0)] == 1) * is_text
    return Extractor(fit_trees(node_features(forest), forest.below(is_main) > 0))


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add a ``text`` column with the article and headline from ``html``, minus clutter and comments.

    Character references are decoded and whitespace is collapsed. No shuffle is required.

    Null or empty HTML and pages without an article produce an empty string. Long, deeply nested
    and unclosed markup is parsed in full. Duplicate rows get identical texts. All columns are
    preserved, except that an existing ``text`` is replaced. Empty input gives empty output.
    """
    extract_udf = make_batch_udf(pages.sparkSession, extractor.main_texts, "STRING")
    return unpack_row(
        pack_row(pages, text=extract_udf(text_or_empty("html"))), text=col("text")
    )


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the keep mask that maximises total log-odds such that kept nodes have kept parents.

    A bottom-up pass computes the maximum gain from keeping each node. A top-down pass keeps a node
    if its gain is positive and its parent is kept; nodes with exactly zero gain are dropped.
    """
    gains = log_odds.tolist()
    parents = forest.parent.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    return forest.above(np.array(gains) <= 0) == 0


def _iter_forests(pages: Iterable[str]) -> Iterator[Forest]:
    batch, node_count = [], 0
    for nodes in map(parse, pages):
        batch.append(nodes)
        node_count += len(nodes)
        if node_count >= _NODES_PER_BATCH:
            yield Forest(batch)
            batch, node_count = [], 0
    if batch:
        yield Forest(batch)


def _ensure_annotated(nodes: list[Node]) -> bool:
    """Annotate an unlabelled page in place from its article element; return whether it is usable."""
    if any(node.annotation is not None for node in nodes):
        return True
    articles = [i for i, node in enumerate(nodes) if node.tag == "article"]
    if len(articles) != 1:
        return False
    nodes[articles[0]].annotation, content_indices = True, set(articles)
    for i, node in enumerate(nodes):
        if node.parent not in content_indices:
            continue
        # Keep the article's own header, since it contains the headline.
        is_clutter = node.hints & CLUTTER_MASK & ~HINTS["header"]
        is_prose = nodes[node.parent].tag in HEADINGS | {"p"}
        if is_clutter or (2 * node.link_chars > len(node.text) and not is_prose):
            node.annotation = False
        else:
            content_indices.add(i)
    # An article without a headline may be just a teaser or a comment.
    return any(nodes[i].tag == "h1" for i in content_indices)
