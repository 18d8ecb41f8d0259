"""Parse an HTML page into a sequence of text blocks, each with its tag path."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tags grouped by how they affect text flow. All others are treated as inline, except custom elements.
_BLOCK_TAGS = _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul"""
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_TAGS["tr"] = ("td", "th", "tr")

# Keywords in tag names and in class, id and role attributes that hint at an element's content.
CONTENT_WORDS = _word_set("article articlebody content entry main post prose story")
COMMENT_WORDS = _word_set(
    "comment comments discussion disqus replies reply respond responses"
)
BOILERPLATE_WORDS = _word_set(
    """ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs byline complementary consent
    contentinfo cookie cookies copyright dialog foot footer form gdpr legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo rail recommended related search share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar widget"""
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_WORDS = _word_set("has no with without")

# Tags with the same role share a bit in the path bitmask.
_TAG_GROUPS = [
    *[
        "article",
        "main",
        "section",
        "div",
        "header hgroup",
        "footer",
        "nav menu",
        "aside",
        "form fieldset label",
    ],
    *[
        "h1",
        "h2 h3 h4 h5 h6",
        "p",
        "li dt dd",
        "td th caption",
        "blockquote pre",
        "figure",
        "a",
    ],
]
_TAG_BITS = {
    tag: 1 << (6 + i) for i, group in enumerate(_TAG_GROUPS) for tag in group.split()
}
IN_CONTENT = 1
IN_CLUTTER = 2
IN_COMMENTS = 4
NEAREST_CONTENT = 8
NEAREST_CLUTTER = 16
CLUTTER_IN_CONTENT = 32
_HASHED_FROM = 6 + len(_TAG_GROUPS)
_HASHED_BITS = 17
PATH_BITS = _HASHED_FROM + _HASHED_BITS


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    `path` is a bitmask of the tags, content hints and hashed attribute words from the root to this element. `box` is
    the nearest block-level ancestor.
    """

    tag: str
    path: int
    box: "Element | None"
    depth: int
    is_block: bool
    is_unseen: bool
    first_block: int
    end_block: int | None = None


class Block(NamedTuple):
    text: str
    path: int
    link_share: float
    element: Element


def extract_blocks(html: str) -> list[Block]:
    """Return all visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some versions of HTMLParser reject it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("", 0, None, 0, True, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._leaves: list[tuple[str, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._separate(tag)
            return
        is_block = tag in _BLOCK_TAGS or "-" in tag and self._box().tag != "p"
        if is_block:
            is_visible = not self._open[-1].is_unseen
            if is_visible:
                self._end_block()
            while (open_block := self._box()).tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ) and (is_visible or open_block.is_unseen):
                self._close_through(open_block.tag)
        parent = self._open[-1]
        path, is_hidden = _compute_child_path(
            parent.path,
            tag,
            tuple(attr for attr in attrs if attr[0] in _RELEVANT_ATTRIBUTES),
        )
        depth = parent.depth + is_block
        is_hidden = is_hidden or parent.is_unseen
        self._open.append(
            Element(
                tag, path, self._box(), depth, is_block, is_hidden, len(self.blocks)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID_TAGS:
            self._separate(tag)
        elif self._open_tags[tag]:
            if (
                tag in _BLOCK_TAGS
                or tag in _INVISIBLE_TAGS
                or "-" in tag
                or self._is_open_in_box(tag)
            ):
                self._close_through(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._leaves.append((data, self._open[-1].path))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _box(self) -> Element:
        return self._open[-1] if self._open[-1].is_block else self._open[-1].box

    def _is_open_in_box(self, tag: str) -> bool:
        return (
            next(
                element
                for element in reversed(self._open)
                if element.is_block or element.tag == tag
            ).tag
            == tag
        )

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()

    def _close_through(self, tag: str) -> None:
        while True:
            if self._open[-1].is_block and not self._open[-1].is_unseen:
                self._end_block()
            element = self._open.pop()
            element.end_block = len(self.blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._leaves:
            return
        text_nodes, self._leaves = self._leaves, []
        if text := " ".join("".join([data for data, _ in text_nodes]).split()):
            lengths_and_paths = [(len(data.strip()), path) for data, path in text_nodes]
            link_chars = sum(
                [length for length, path in lengths_and_paths if path & _TAG_BITS["a"]]
            )
            self.blocks.append(
                Block(
                    text,
                    max(lengths_and_paths)[1],
                    min(1.0, link_chars / len(text)),
                    self._box(),
                )
            )


_RELEVANT_ATTRIBUTES = _word_set("class hidden id itemprop role style")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(maxsize=8192)
def _compute_child_path(
    path: int, tag: str, attributes: tuple[tuple[str, str | None], ...]
) -> tuple[int, bool]:
    """Return a child element's path bitmask and whether its text is hidden."""
    is_hidden, words = tag in _INVISIBLE_TAGS, set()
    for name, value in attributes:
        if name in ("hidden", "style"):
            is_hidden |= name == "hidden" or bool(
                _HIDDEN_STYLE_PATTERN.search(value or "")
            )
        elif tag not in ("html", "body"):
            for token in (value or "").split():
                parts = {word.lower() for word in _NAME_WORD_PATTERN.findall(token)}
                words |= parts if parts.isdisjoint(_LAYOUT_WORDS) else set()
    path |= _TAG_BITS.get(tag, 0)
    for word in words:
        path |= 1 << (_HASHED_FROM + zlib.crc32(word.encode()) % _HASHED_BITS)
    words.update(tag.split("-"))
    if words & COMMENT_WORDS or words & BOILERPLATE_WORDS:
        path = (
            path & ~NEAREST_CONTENT
            | NEAREST_CLUTTER
            | (IN_COMMENTS if words & COMMENT_WORDS else IN_CLUTTER)
        )
        path |= CLUTTER_IN_CONTENT if path & IN_CONTENT else 0
    elif words & CONTENT_WORDS:
        path = path & ~NEAREST_CLUTTER | NEAREST_CONTENT | IN_CONTENT
    return path, is_hidden and tag not in ("html", "body")
