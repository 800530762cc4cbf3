"""Synthetic annotated training pages in common web layouts.

Pages that mark up their article can be labelled automatically, but they do not generalize to pages
without that markup. Synthetic pages fill the gap: the same article and clutter types are rendered
with semantic tags, descriptive class names and opaque class names. Apart from a few captions, all
text is placeholder text.
"""

import random
from collections.abc import Iterator

from dialgraph.llm.html.dom import ANNOTATION, CLUTTER_MASK, HINT_WORDS, HINTS

_SEMANTIC_TAGS = {
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
    "article": ["article", "article", "main"],
}
# Pairs of (probability of a semantic tag, probability of a descriptive class name otherwise).
_STYLES = ((1.0, 1.0), (1.0, 0.5), (0.0, 1.0), (0.5, 0.7), (0.0, 0.0), (0.0, 0.0))
_PARAGRAPH_TEMPLATES = ("<p>{}</p>",) * 5 + ("<p>{}", "<div>{}</div>", "{}<br><br>")
_OTHER_BLOCK_TEMPLATES = (
    "<div>{}</div>",
    "<h3>{}</h3>",
    "<table><tr><td>{}</td></tr></table>",
    "{}<br>",
)
_CAPTIONS = {
    "advert": "<div>Advertisement</div>",
    "comment": "<h3>Comments</h3>",
    "footer": "© ",
    "form": "<h3>Newsletter</h3>",
    "notice": "We use cookies. ",
    "sidebar": "<h3>Related</h3>",
}
_CLUTTER_WORDS = " ".join(
    words for role, words in HINT_WORDS.items() if HINTS[role] & CLUTTER_MASK
).split()
_MISLEADING_WRAPPERS = (
    'div class="page has-sidebar"',
    'div class="nav-open"',
    'form id="page"',
)


def generate_training_pages(num_pages: int, seed: int = 0) -> Iterator[str]:
    """Generate ``num_pages`` annotated HTML pages, deterministically for a given seed."""
    return (
        _LayoutGenerator(random.Random(f"{seed}-{i}")).page() for i in range(num_pages)
    )


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._random = rng
        self._tagged, self._named = rng.choice(_STYLES)
        self._paragraph = rng.choice(_PARAGRAPH_TEMPLATES)
        # With only one opaque class name, the elements that use it are indistinguishable by class.
        self._name_count = rng.choice([1, 99])

    def page(self) -> str:
        if self._maybe(0.1):
            return self._without_article()
        if self._maybe(0.04):
            return f'<div {ANNOTATION}="1">{self._body(with_clutter=False)}</div>'
        main_column = (
            self._some((self._menu, 0.2), (self._advert, 0.2)) + self._article()
        )
        main_column += self._some(
            (self._comments, 0.4), (self._sidebar, 0.2), (self._form, 0.2)
        )
        columns = [
            self._wrapped(main_column),
            self._some((self._sidebar, 0.5), (self._advert, 0.2)),
        ]
        self._random.shuffle(columns)
        if self._maybe(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = (
            (self._header, 0.6),
            (self._menu, 0.7),
            (self._notice, 0.4),
            (self._advert, 0.4),
        )
        bottom = (self._footer, 0.9), (self._notice, 0.2), (self._menu, 0.1)
        page = self._some(*top) + self._wrapped("".join(columns)) + self._some(*bottom)
        wrapper = (
            self._random.choice(_MISLEADING_WRAPPERS) if self._maybe(0.15) else "div"
        )
        return f"<{wrapper}>{page}</{wrapper.split()[0]}>" if self._maybe(0.5) else page

    def _without_article(self) -> str:
        """Generate a clutter-only page, optionally with an empty article element.

        Descriptive names are forced on, as nothing else distinguishes this clutter from content.
        """
        self._named = 1.0
        builders = [self._header, self._menu, self._notice, self._advert, self._sidebar]
        builders += [self._comments, self._footer]
        parts = [
            build()
            for build in self._random.sample(
                builders, self._random.choice([1, 1, 2, 4])
            )
        ]
        if self._maybe(0.5):
            inner_html = self._some((self._comments, 0.3))
            parts.insert(self._random.randrange(2), f"<article>{inner_html}</article>")
        return self._wrapped("".join(parts))

    def _article(self) -> str:
        tag = self._random.choice(["h1"] * 4 + ["h2"])
        headline = (
            f'<{tag} {ANNOTATION}="1">{self._words(1, 14)}</{tag}>' * self._maybe(0.9)
        )
        if self._maybe(0.25):
            headline = self._part("header", headline, True)
        sections = [
            self._body() for _ in range(self._random.choice([1, 1, 1, 1, 2, 3, 4]))
        ]
        if len(sections) > 1:
            tag = self._random.choice(["section", "div"])
            sections = [
                f"<{tag}>{s}</{tag}>{self._some((self._advert, 0.2))}" for s in sections
            ]
        body = "".join(sections)
        body = self._part("content", body, True) if self._maybe(0.35) else body
        ending = self._some(
            (self._social, 0.2), (self._comments, 0.12), (self._footer, 0.1)
        )
        role = self._random.choice(["article", "article", "content"])
        if self._maybe(0.1):
            return headline + self._part(role, body + ending, True)
        return self._part(
            role, headline + self._some((self._social, 0.1)) + body + ending, True
        )

    def _body(self, with_clutter: bool = True) -> str:
        weighted_builders = [
            (lambda: self._paragraph.format(self._prose()), 70),
            (
                lambda: f"<h2>{self._words(1, 8)}</h2>{self._paragraph.format(self._prose())}",
                8,
            ),
            (
                lambda: f"<ul>{self._several(lambda: f'<li>{self._prose(8)}</li>')}</ul>",
                4,
            ),
            (lambda: f"<blockquote><p>{self._prose()}</p></blockquote>", 2),
            (lambda: f"<pre>{self._words(3, 60)}</pre>", 2),
            (lambda: f"<figure><figcaption>{self._prose(8)}</figcaption></figure>", 1),
            (lambda: f"<p>{self._words(0, 3)} {self._link(12)}</p>", 3),
            (
                lambda: self._random.choice(_OTHER_BLOCK_TEMPLATES).format(
                    self._prose()
                ),
                8 * self._named,
            ),
            (self._table, 2),
            (self._topical_section, 5),
            # Clutter captions can also appear in real article content.
            (lambda: f"<h2>Comments</h2><p>{self._prose()}</p>", 1),
            (lambda: f"<p>© {self._prose(14)}</p>", 1.5),
        ]
        clutter_builders = (
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
            self._menu,
        )
        weighted_builders += [(build, 1.2 * with_clutter) for build in clutter_builders]
        count = min(25, int(self._random.expovariate(1 / 5)))
        builders = [
            weighted_builders[0][0],
            *self._random.choices(*zip(*weighted_builders), k=count),
        ]
        return "".join(build() for build in builders)

    def _topical_section(self) -> str:
        """Generate an article section whose topic-based id or class contains a clutter hint word."""
        words = [self._random.choice(_CLUTTER_WORDS), *self._words(1, 2).split()]
        self._random.shuffle(words)
        attr_name = self._random.choice(["id", "id", "id", "class"])
        attr = f'{attr_name}="{"-".join(words)}"'
        tag = self._random.choice(["h2", "h2", "h3"])
        text = self._several(lambda: self._paragraph.format(self._prose()), 3, 1)
        if self._maybe(0.4):
            return f"<{tag} {attr}>{' '.join(words)}</{tag}>{text}"
        heading = f"<{tag}>{' '.join(words)}</{tag}>" * (
            attr_name == "class" or self._maybe(0.7)
        )
        return f"<section {attr}>{heading}{text}</section>"

    def _table(self) -> str:
        def build_row() -> str:
            return (
                "<tr>"
                + "".join(f"<td>{self._words(1, 4)}</td>" for _ in range(3))
                + "</tr>"
            )

        return f"<table>{self._several(build_row, 4)}</table>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _social(self) -> str:
        return self._part("social", self._words(0, 2) + self._links(1))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div", "p"])
        site_name = self._link(3) if self._maybe(0.5) else self._words(1, 3)
        subheader = f"<p>{self._words(3, 12)}</p>" * self._maybe(0.4) + self._some(
            (self._menu, 0.5)
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{subheader}")

    def _footer(self) -> str:
        return self._part("footer", self._links(2) * self._maybe(0.5) + self._remark())

    def _notice(self) -> str:
        return self._part("notice", self._remark())

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(10) if self._maybe(0.3) else self._remark()
        )

    def _form(self) -> str:
        form = f"<form {ANNOTATION}='0'>{self._remark()}<label>{self._words(1, 3)}</label></form>"
        return self._part("form", self._heading() + form) if self._maybe(0.5) else form

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            return self._several(
                lambda: f"<div><h4>{self._link(8)}</h4>{self._remark()}</div>", 4
            )

        def build_widget() -> str:
            build_content = self._random.choice(
                [lambda: self._links(8)] * 2 + [self._remark, build_teasers]
            )
            return self._heading() + build_content()

        template = self._random.choice(["{}", "<div>{}</div>"])
        return self._part(
            "sidebar", self._several(lambda: template.format(build_widget()), 2, 1)
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._tagged else "div"]
        )
        start_tag = (
            f'<{tag} class="{"comment" if self._maybe(self._named * 0.7) else "c1"}">'
        )
        author_template = self._random.choice(
            ["<b>{}</b>", "<div>{}</div>", '<a href="#">{}</a>', ""]
        )

        def build_comment() -> str:
            text = self._several(lambda: f"<p>{self._prose(25)}</p>", 2, 1)
            return (
                f"{start_tag}{author_template.format(self._words(1, 4))}{text}</{tag}>"
            )

        return self._part(
            "comment", self._heading() + self._several(build_comment, 6, 1)
        )

    def _part(self, role: str, inner_html: str, is_main: bool = False) -> str:
        tag = self._random.choice(["div"] * 5 + ["section"])
        class_name = f"c{self._random.randrange(self._name_count)}"
        inner_html = _CAPTIONS.get(role, "") * self._maybe(0.25) + inner_html
        if role in _SEMANTIC_TAGS and self._maybe(self._tagged):
            tag = self._random.choice(_SEMANTIC_TAGS[role])
        elif self._maybe(self._named):
            class_name = self._random.choice(
                HINT_WORDS[role].split()
            ) + "-xx" * self._maybe(0.15)
            tag = "p" if "<" not in inner_html and self._maybe(0.3) else tag
        return f'<{tag} class="{class_name}" {ANNOTATION}="{is_main:d}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        if self._maybe(0.2):
            return self._part(self._random.choice(["article", "content"]), inner_html)
        return f"<div>{inner_html}</div>" if self._maybe(0.4) else inner_html

    def _links(self, max_words: int) -> str:
        if self._maybe(0.7):
            return (
                f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
            )
        separator = self._random.choice([" ", " | "])
        return self._several(lambda: self._link(max_words) + separator)

    def _link(self, max_words: int) -> str:
        return f'<a href="#">{self._words(1, max_words)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.7)

    def _remark(self) -> str:
        text = self._prose(14) + f" {self._link(3)}" * self._maybe(0.5)
        return f"<p>{text}</p>" if self._maybe(0.5) else text

    def _prose(self, typical_words: int = 35) -> str:
        num_words = 1 + min(
            900, int(typical_words * self._random.lognormvariate(-0.2, 1.1))
        )
        separator = self._random.choice([". ", ". ", ", ", " "])
        clauses = (
            self._words(1, min(num_words, 16)) + separator
            for _ in range(1 + num_words // 9)
        )
        return "".join(clauses) + self._link(3) * (num_words > 8 and self._maybe(0.2))

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_words, max_words)
        )
        return " ".join("x" * length for length in lengths)

    def _several(self, build, max_count: int = 6, min_count: int = 2) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *parts: tuple) -> str:
        fragments = [
            build() for build, probability in parts if self._maybe(probability)
        ]
        return "".join(self._random.sample(fragments, len(fragments)))

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability
