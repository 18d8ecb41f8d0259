"""Synthetic training pages for the labeller: crawl vocabulary in random layouts with known main text.

A crawl is unlabelled, and its sites may share only a few templates, so these pages randomize the template. Sections are
marked with semantic tags, with class names, or not at all, in which case only context distinguishes them.
"""

from collections.abc import Sequence
from html import escape
from random import Random
from string import ascii_lowercase

from tillhouse.llm.web.blocks import BOILERPLATE_WORDS, COMMENT_WORDS, CONTENT_WORDS

_CLUTTER = sorted(BOILERPLATE_WORDS)
_COMMENTS = sorted(COMMENT_WORDS)
_CONTENT = sorted(CONTENT_WORDS)


def generate_page(vocabulary: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a random page and return its HTML and main text."""
    generator = _PageGenerator(vocabulary, Random(seed))
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, vocabulary: Sequence[str], rng: Random):
        self.main_blocks: list[str] = []
        self._vocabulary = vocabulary
        self._random = rng
        self._used = set()
        self._semantic, self._named = rng.choice(
            [(1, 1), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.4, 0.5), (0, 0)]
        )

    def page(self) -> str:
        column = self._article() + self._some(
            0.3, self._advert, self._links, self._form, self._comments
        )
        if self._chance(0.5):
            column = self._part(
                "main", _CONTENT, self._some(0.2, self._menu, self._advert) + column
            )
        layout = (
            self._some(0.3, self._sidebar, self._advert)
            + column
            + self._some(0.35, self._sidebar, self._comments)
        )
        if self._chance(0.08):
            cells = [
                self._some(0.7, lambda: self._link_list(3)),
                column,
                self._some(0.3, self._sidebar),
            ]
            layout = f"<table><tr><td>{'<td>'.join(cells)}<tr><td>{self._some(0.5, self._rights)}</table>"
        body = (
            self._some(0.3, self._notice)
            + self._some(0.6, self._header, self._menu)
            + self._wrapped(layout)
            + self._some(0.2, self._form, self._advert)
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )
        if self._chance(0.06):
            self.main_blocks = []
            body = (
                self._article()
                if self._chance(0.5)
                else self._several(self._paragraph, 1, 3)
            )
        body = f"<form>{body}</form>" if self._chance(0.03) else self._wrapped(body)
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        title = (
            self._main(self._random.choice(["h1", "h1", "h1", "h2"]), 1, 12)
            if self._chance(0.85)
            else ""
        )
        if title and self._chance(0.2 * self._semantic):
            title = f"<header>{title}</header>"
        if self._chance(0.1):
            body = self._several(lambda: self._main("div", 3, 90), 1, 8)
        elif self._chance(0.2):
            body = self._several(
                lambda: self._box(
                    self._flow(4), self._random.choice(["section", "div"])
                ),
                1,
                4,
            )
        else:
            body = self._flow(self._random.choice([0, 2, 6, 16]))
        body = self._part("div", _CONTENT, body) if self._chance(0.3) else body
        extras = self._some(
            0.15 * self._named,
            self._menu,
            self._footer,
            self._links,
            self._form,
            self._comments,
        )
        return self._part(
            self._random.choice(["article", "article", "main"]),
            _CONTENT,
            title + body + extras,
        )

    def _flow(self, max_extra_blocks: int) -> str:
        weights = {
            self._paragraph: 14,
            lambda: self._main(self._random.choice(["h2", "h3"]), 1, 8): 2,
            lambda: f"<ul>{self._several(lambda: self._main('li', 1, 20), 2, 5)}</ul>": 1,
            lambda: f"<blockquote>{self._paragraph()}</blockquote>": 0.5,
            lambda: self._main(self._random.choice(["pre", "blockquote"]), 2, 50): 0.7,
            lambda: f"<table><tr>{self._several(lambda: self._main('td', 1, 5), 2, 6)}</tr></table>": 0.5,
            lambda: f"<figure><img>{self._main('figcaption', 2, 15)}</figure>": 0.4,
            self._advert: 1.2 * self._named,
            self._sidebar: 0.4 * self._named,
        }
        builders = self._random.choices(
            list(weights),
            list(weights.values()),
            k=self._random.randint(0, max_extra_blocks),
        )
        return self._paragraph() + "".join(build() for build in builders)

    def _paragraph(self) -> str:
        return self._main("p", 1, self._random.choice([3, 20, 60, 60, 160]))

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words)
        self.main_blocks.append(" ".join(words))
        words = [escape(word) for word in words]
        if self._chance(0.25):
            start = self._random.randrange(len(words))
            inline_tag = self._random.choice(["a", "a", "b", "em"])
            words[start : start + 3] = [
                f"<{inline_tag}>{' '.join(words[start : start + 3])}</{inline_tag}>"
            ]
        return (
            self._box(" ".join(words), tag)
            if self._chance(0.1)
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _header(self) -> str:
        brand = self._text(self._random.choice(["h1", "div", "a"]), 1, 4)
        return self._part(
            "header",
            ["header", *_CLUTTER],
            brand + self._some(0.4, self._blurb, self._menu, self._form),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            _CLUTTER,
            self._some(0.3, self._menu, self._blurb) + self._rights(),
        )

    def _rights(self) -> str:
        return self._text(
            self._random.choice(["p", "div", "span"]),
            2,
            25,
            self._random.choice(["© ", ""]),
        )

    def _menu(self) -> str:
        if self._chance(0.3):
            return self._part(
                "nav",
                _CLUTTER,
                self._several(lambda: self._text("a", 1, 2) + " | ", 2, 7),
            )
        return self._part("nav", _CLUTTER, self._link_list(2))

    def _links(self) -> str:
        return self._part("div", _CLUTTER, self._heading() + self._link_list(10))

    def _sidebar(self) -> str:
        body = (
            self._link_list(8)
            if self._chance(0.5)
            else self._several(self._blurb, 1, 3)
        )
        body = self._part("article", _CONTENT, body) if self._chance(0.15) else body
        return self._part(
            "aside", _CLUTTER, self._heading() + body + self._some(0.3, self._advert)
        )

    def _advert(self) -> str:
        return self._part(
            "div",
            _CLUTTER,
            self._text(self._random.choice(["a", "span", "span", "p"]), 1, 30),
        )

    def _notice(self) -> str:
        return self._part(
            "div",
            _CLUTTER,
            self._blurb() + self._some(0.5, lambda: self._text("a", 1, 3)),
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.4, self._blurb)}{self._text('label', 1, 6)}<input></form>"

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        has_author = self._chance(0.7)

        def build_comment() -> str:
            text = self._text("p", 3, 90)
            text = self._part("div", _CONTENT, text) if self._chance(0.15) else text
            return self._part(
                tag,
                [*_COMMENTS, "item"],
                (self._text("b", 1, 3) if has_author else "") + text,
            )

        thread = self._heading() + self._several(build_comment, 1, 5)
        return self._box(thread, self._random.choice(["section", "div"]), _COMMENTS)

    def _link_list(self, max_words: int) -> str:
        return f"<ul>{self._several(lambda: '<li>' + self._text('a', 1, max_words) + '</li>', 1, 7)}</ul>"

    def _heading(self) -> str:
        return self._some(0.6, lambda: self._text("h3", 1, 4))

    def _blurb(self) -> str:
        return self._text("p", 3, 45)

    def _part(self, tag: str, class_names: Sequence[str], inner_html: str) -> str:
        """Wrap a section in a semantic tag or a div, depending on the page's markup style."""
        is_semantic = tag != "div" and self._chance(self._semantic)
        return (
            self._box(inner_html, tag)
            if is_semantic
            else self._box(inner_html, "div", class_names)
        )

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._box(inner_html, "div", _CONTENT if self._chance(0.15) else ())
            if self._chance(0.4)
            else inner_html
        )

    def _box(self, inner_html: str, tag: str, class_names: Sequence[str] = ()) -> str:
        num_random_classes = self._random.choice([0, 0, 1, 3])
        classes = [
            "".join(self._random.choices(ascii_lowercase, k=6))
            for _ in range(num_random_classes)
        ]
        if class_names and self._chance(self._named):
            classes.append(self._random.choice(class_names))
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _text(self, tag: str, min_words: int, max_words: int, prefix: str = "") -> str:
        return f"<{tag}>{prefix}{escape(' '.join(self._words(min_words, max_words)))}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> list[str]:
        """Sample words for a block. Blocks are unique within a page, so labels can be derived from the main text."""
        words = self._random.choices(
            self._vocabulary, k=self._random.randint(min_words, max_words)
        )
        if self._chance(0.7 if max_words > 12 else 0.2):
            words[-1] += "."
        while tuple(words) in self._used:
            words.append(self._random.choice(self._vocabulary))
        self._used.add(tuple(words))
        return words

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _several(self, build, min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
