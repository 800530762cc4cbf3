"""Vectorized DOM node features for the decision trees, computed over a batch of pages."""

import re
from collections.abc import Sequence

import numpy as np

from dialgraph.llm.html.dom import CLUTTER_MASK, HEADINGS, HINTS, TEXT, Node

# Tags grouped by role. Any other element is treated as a container.
_TAG_GROUPS = {
    "text": {TEXT},
    "paragraph": {"p"},
    "headline": {"h1"},
    "heading": HEADINGS - {"h1"},
    "list": {"ul", "ol", "dl", "li", "dt", "dd"},
    "quote": {"blockquote", "pre", "figure", "figcaption"},
    "table": {"table", "thead", "tbody", "tfoot", "tr", "th", "caption"},
}
_GROUP_OF_TAG = {tag: i for i, tags in enumerate(_TAG_GROUPS.values()) for tag in tags}
# Text weight multiplier when locating a page's core container, applied per clutter ancestor.
_CLUTTER_DISCOUNT = 0.02
# Captions that identify clutter regardless of its markup.
_CAPTION = re.compile(
    r"©|copyright (?:©|\(c\)|\d{4})|(?:we use|this (?:web)?site uses) cookies"
    r"|(?:\d+ |leave a |reader |user )?(?:comments?|reply|replies|responses)[\W\d]{0,8}$"
    r"|related(?: articles| content| links| posts| stories)?:?$"
    r"|(?:advertisement|newsletter|share|share this|sponsored|subscribe):?$",
    re.I,
)


class Forest:
    """DOM nodes of several pages, indexed so that every subtree is a contiguous range."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages])
        self.roots = np.cumsum(sizes) - sizes
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root = self.roots[self.page]
        self.index = np.arange(len(self.nodes))
        self.parent = self.column(node.parent for node in self.nodes) + self.root
        last_child = self.index.copy()
        np.maximum.at(last_child, self.parent, self.index)
        self.end = _resolve_pointer_chains(last_child) + 1

    def column(self, values) -> np.ndarray:
        return np.fromiter(values, np.int64, len(self.nodes))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to the root."""
        return _resolve_pointer_chains(np.where(mask, self.index, self.parent))

    def best(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the first node on its page with the maximum value."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        candidates = np.where(is_max, self.index, len(values))
        return np.minimum.reduceat(candidates, self.roots)[self.page]

    def holds(self, ancestor: np.ndarray, descendant: np.ndarray) -> np.ndarray:
        return (ancestor <= descendant) & (descendant < self.end[ancestor])


def node_features(forest: Forest) -> np.ndarray:
    """Return a (features, nodes) matrix. A node's features depend only on its own page."""
    nodes = forest.nodes
    parent = forest.parent
    root = forest.root
    index = forest.index
    tag_group = forest.column(_GROUP_OF_TAG.get(node.tag, -1) for node in nodes)
    group_masks = {name: tag_group == i for i, name in enumerate(_TAG_GROUPS)}
    hints = forest.column(node.hints for node in nodes)
    node_chars = forest.column(len(node.text) for node in nodes)
    node_prose_chars = node_chars - forest.column(node.link_chars for node in nodes)
    punct_counts = forest.column(
        node.text.count(".") + node.text.count(",") for node in nodes
    )

    chars, prose_chars, blocks = map(
        forest.below, (node_chars, node_prose_chars, group_masks["text"])
    )
    link_density = _safe_ratio(chars - prose_chars, chars)
    is_clutter = hints & CLUTTER_MASK != 0
    clutter_depth = forest.above(is_clutter)
    clutter = forest.nearest(is_clutter)
    container = forest.nearest(tag_group < 0)
    article = forest.nearest(hints & HINTS["article"] != 0)

    # `core` is the container whose own prose scores highest; `story` is an ancestor of the headline.
    node_score = np.ceil(
        node_prose_chars * 1e4 * _CLUTTER_DISCOUNT**clutter_depth
    ).astype(np.int64)
    score = forest.below(node_score)
    container_score = np.bincount(container, node_score, len(nodes))
    core = forest.best(container_score)
    position_weight = np.where(index < forest.end[core], 99, 1)
    headline = forest.best(group_masks["headline"] * (1 + score) * position_weight)
    story = forest.nearest(score > 2 * score[headline])[headline]
    matching_siblings = _count_matching_siblings(forest)
    repeated = forest.nearest((matching_siblings > 1) & (blocks > 1) & (tag_group < 0))
    prev_sibling, next_sibling = _find_adjacent_siblings(forest)
    # Find the lowest common ancestor of the core and the headline, if there is one.
    content_start = np.where(headline > root, headline, core)
    common_ancestor = forest.nearest(forest.holds(index, content_start))[core]
    is_caption = forest.column(
        bool(node.text and _CAPTION.match(node.text)) for node in nodes
    )
    first_text = np.minimum.accumulate(
        np.where(group_masks["text"], index, index[-1])[::-1]
    )[::-1]
    has_caption = (
        is_caption[first_text] * (blocks > 0) * ~forest.holds(index, content_start)
    )
    mentions_clutter = (
        forest.column(node.mentions for node in nodes) & CLUTTER_MASK != 0
    )
    id_mentions_clutter = (
        forest.column(node.id_mentions for node in nodes) & CLUTTER_MASK != 0
    )
    nearest_mention = forest.nearest(mentions_clutter)
    is_subheading = forest.column(node.tag == "h2" for node in nodes)

    density_features = [
        chars,
        link_density,
        _safe_ratio(chars, forest.end - index),
        _safe_ratio(forest.below(punct_counts), chars),
        _safe_ratio(prose_chars, prose_chars[root]),
        _safe_ratio(score, score[root]),
        *(link_density[ancestor] for ancestor in (parent, parent[parent], container)),
        *(
            _safe_ratio(score[ancestor], score[root])
            for ancestor in (container, parent[container], article)
        ),
        _safe_ratio(chars[container], blocks[container]),
        blocks[container],
        _safe_ratio(container_score[container], container_score[core]),
    ]
    token_features = [
        *(forest.above(mask) > 0 for mask in group_masks.values()),
        *(forest.above(hints & hint != 0) for hint in HINTS.values()),
        is_clutter,
        clutter_depth - clutter_depth[core],
        forest.above(is_clutter & ~forest.holds(index, core)),
        forest.above(
            (hints & CLUTTER_MASK & ~HINTS["header"] != 0) & ~forest.holds(index, core)
        ),
        _safe_ratio(prose_chars[clutter], prose_chars[root]),
        np.sign(clutter - article),
        forest.above(has_caption) > 0,
        forest.above(mentions_clutter & id_mentions_clutter) > 0,
        forest.above(
            mentions_clutter
            & ~id_mentions_clutter
            & ~forest.holds(index, content_start)
        )
        > 0,
        (nearest_mention > root)
        * (1 + is_subheading[parent[first_text[nearest_mention]]]),
        forest.above(hints & CLUTTER_MASK & ~HINTS["header"] & ~HINTS["form"] != 0) > 0,
        forest.below(node_prose_chars * (clutter_depth == 0)) > 0,
    ]
    depth = forest.above(np.ones(len(nodes)))
    position_features = [
        depth,
        depth[container] - depth[core],
        _safe_ratio(index - root, forest.end[root] - root),
        np.sign(index - core) + (index >= forest.end[core]),
        np.where(headline > root, np.sign(index - headline), 0),
        *(forest.holds(ancestor, index) for ancestor in (core, parent[core], story)),
        forest.holds(headline, index) & (headline > root),
        forest.holds(article, core) & (article > root),
        *(
            forest.holds(ancestor, core)
            for ancestor in (index, container, parent[clutter], story)
        ),
        *(forest.holds(ancestor, headline) for ancestor in (index, container)),
        container == core,
        forest.holds(common_ancestor, index) | forest.holds(index, common_ancestor),
        forest.holds(story, index) | forest.holds(index, story),
        (common_ancestor == core) & (headline > root),
    ]
    sibling_features = [
        np.bincount(parent, minlength=len(nodes))[parent],
        matching_siblings,
        matching_siblings[container],
        np.where(repeated > root, matching_siblings[repeated], 0),
        _safe_ratio(chars, chars[parent]),
        *(
            np.where(sib[container] >= 0, prose_chars[sib[container]], -1)
            for sib in (prev_sibling, next_sibling)
        ),
        *(
            np.where(sib >= 0, link_density[sib], -1)
            for sib in (prev_sibling, next_sibling)
        ),
    ]
    return np.array(
        [*density_features, *token_features, *position_features, *sibling_features],
        np.float32,
    )


def _count_matching_siblings(forest: Forest) -> np.ndarray:
    """For each node, count its parent's children that share its tag and class."""
    signature_ids: dict[tuple[str, str], int] = {}
    signature = forest.column(
        signature_ids.setdefault((n.tag, n.names), len(signature_ids))
        for n in forest.nodes
    )
    unique = np.unique_all(forest.parent * len(signature_ids) + signature)
    return unique.counts[unique.inverse_indices]


def _find_adjacent_siblings(forest: Forest) -> np.ndarray:
    """Return the indices of each node's previous and next sibling, or -1 if there is none."""
    children = np.flatnonzero(forest.index > forest.root)
    children = children[np.argsort(forest.parent[children], kind="stable")]
    same_parent = forest.parent[children[1:]] == forest.parent[children[:-1]]
    left = children[:-1][same_parent]
    right = children[1:][same_parent]
    neighbours = np.full((2, len(forest.nodes)), -1)
    neighbours[0, right], neighbours[1, left] = left, right
    return neighbours


def _resolve_pointer_chains(pointers: np.ndarray) -> np.ndarray:
    """Find the end of each chain by pointer jumping, in O(log(chain length)) iterations."""
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return pointers


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
