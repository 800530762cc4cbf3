"""Parse HTML, even if malformed, into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

TEXT = "#text"
# On training pages, this attribute labels an element's text as main text (1) or not (0).
ANNOTATION = "data-main-text"

# Keywords per hint category, matched against an element's tag, class, id and role.
HINT_WORDS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toolbar",
    "header": "banner header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer",
    "sidebar": "aside complementary popular rail recommended related sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo sponsor sponsored",
    "form": "fieldset form login newsletter search signup subscribe",
    "social": "follow share sharing social tags",
    "comment": "comment commentlist comments discussion disqus replies reply respond responses",
    "article": "article main",
    "content": "body content entry post prose story text",
}
HINTS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}
CLUTTER_MASK = sum(HINTS.values()) - HINTS["article"] - HINTS["content"]
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_HINT_OF_WORD = {
    word: HINTS[name] for name, words in HINT_WORDS.items() for word in words.split()
}
# Words combined with a hint word, with or without a separator, as in top-nav and adbox.
_AFFIXES = frozenset(
    "area articles bar block bottom box btn button buttons col column container desktop global "
    "icons inline inner item items left links list mobile page panel posts primary reader right "
    "secondary section side site slot sticky stories sub thread tools top unit user wrap wrapper "
    "zone".split()
)
_NAME_PART = f"({'|'.join([*_HINT_OF_WORD, *sorted(_AFFIXES)])})"
_COMPOUND_NAME = re.compile(f"{_NAME_PART}{_NAME_PART}{_NAME_PART}?")
_INLINE_CLUTTER_MASK = HINTS["advert"] | HINTS["notice"] | HINTS["social"]
_PROSE_TAGS = HEADINGS | {"p"}
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_EMPTY_TAGS = frozenset(
    "area base col embed head img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}
_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python refuses to parse integers with thousands of digits, and they are not code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{999,};?")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Node:
    """An element or a text block. Nodes are indexed in document order, starting with the root.

    ``hints`` come from the tag and from names made up only of hint words and affixes. A hint word
    in any other name, such as ``rail-transport``, sets ``mentions`` instead, and also
    ``id_mentions`` if that name is the id.
    """

    tag: str
    parent: int
    hints: int = 0
    names: str = ""
    annotation: bool | None = None
    text: str = ""
    link_chars: int = 0
    mentions: int = 0
    id_mentions: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes, omitting scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    # Older parsers fail on unknown marked sections, which browsers read as comments.
    html = html.removeprefix("\ufeff").replace("<![", "<!_[")
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    # Browsers drop an unterminated tag. The parser would turn it into text, in quadratic time.
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    builder.end_block()
    return builder.nodes


@lru_cache(maxsize=1 << 14)
def _parse_hints(names: str) -> tuple[int, int]:
    """Return the bitmasks of hints (whole-name matches) and mentions (partial matches)."""
    hints = mentions = 0
    for name in names.split():
        words = set()
        for word in map(str.lower, _NAME_WORD.findall(name)):
            compound = word not in _HINT_OF_WORD and _COMPOUND_NAME.fullmatch(word)
            words.update(filter(None, compound.groups()) if compound else [word])
        mask = sum({_HINT_OF_WORD[word] for word in words & _HINT_OF_WORD.keys()})
        if words - _HINT_OF_WORD.keys() <= _AFFIXES:
            hints |= mask
        else:
            mentions |= mask
    return hints, mentions


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("html", 0)]
        # Stack of open elements: (tag, index of the node receiving its text, visibility, tag of
        # the innermost block). A start tag may implicitly close that block even if it is hidden.
        self._open = [("html", 0, True, "html")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and takes a tenth of the parsing time."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _EMPTY_TAGS or tag in ("html", "body"):
            return
        if tag in ("br", "hr"):
            self.handle_data(" ")
            return
        attr_map = dict(attrs)
        names = ""
        is_hidden = tag in _NON_CONTENT_TAGS
        if attr_map:
            names = " ".join(
                value for name, value in attrs if value and name in _NAMING_ATTRIBUTES
            )
            names += " " + "-".join((attr_map.get("aria-label") or "").split())
            is_hidden |= "hidden" in attr_map or bool(
                _HIDING_STYLE.search(attr_map.get("style") or "")
            )
        if tag == "a":
            self._in_link = "href" in attr_map
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        while is_block and self._is_ended_by(tag):
            self._close(self._open[-1][3])
        _, node_index, is_visible, block_tag = self._open[-1]
        (hints, mentions), is_visible = (
            _parse_hints(f"{tag} {names}"),
            is_visible and not is_hidden,
        )
        if is_visible and (is_block or self._stands_apart(hints, block_tag)):
            self.end_block()
            annotation = {"1": True, "0": False}.get(attr_map.get(ANNOTATION))
            element = Node(
                tag, node_index, hints, attr_map.get("class") or "", annotation
            )
            if mentions:
                element.mentions, element.id_mentions = (
                    mentions,
                    _parse_hints(attr_map.get("id") or "")[1],
                )
            self.nodes.append(element)
            node_index = len(self.nodes) - 1
        self._open.append(
            (tag, node_index, is_visible, block_tag if tag in _INLINE_TAGS else tag)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        current_tag = self.nodes[self._open[-1][1]].tag
        tag = current_tag if tag in HEADINGS and current_tag in HEADINGS else tag
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1][1], text=text, link_chars=link_chars)
            )
        self._pieces, self._link_chars = [], 0

    def _is_ended_by(self, tag: str) -> bool:
        """Return whether this start tag implicitly closes the innermost open block."""
        block_tag = self._open[-1][3]
        return block_tag == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _stands_apart(self, hints: int, block_tag: str) -> bool:
        """Return whether an inline element gets its own node. Within a sentence, only adverts do."""
        if not hints & _INLINE_CLUTTER_MASK:
            return False
        in_sentence = block_tag in _PROSE_TAGS or any(map(str.strip, self._pieces))
        return bool(hints & HINTS["advert"]) or not in_sentence

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
