"""Parse HTML into a well-formed tree of block elements and text nodes.

Inline tags are flattened into the surrounding text, missing end tags are implied, and unmatched ones are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
PAGE_TAG = "#page"

# Element roles inferred from markup. `FURNITURE` marks boilerplate.
PLAIN = ""
FURNITURE = "furniture"
MAIN = "main"
ARTICLE = "article"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol dl figure address".split()
)

_MAX_DEPTH = 48
_MAX_NAME_LENGTH = 32
_TAG_CACHE_SIZE = 1 << 14
_MAX_CACHED_TAG_CHARS = 256
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "article main section div center li dt dd table caption thead tbody tfoot tr td th figcaption fieldset "
        "details summary hgroup".split()
    )
)
_CONTROL_TAGS = frozenset("button select svg canvas audio video object".split())
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Open blocks that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager header masthead footer contentinfo copyright sidebar complementary widget "
    "related share sharing social cookie cookies consent notice alert popup modal dialog newsletter subscribe "
    "signup login search comment comments replies".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Use a plain dict: this module is pickled by value for the executors, which `lru_cache` does not support.
_tag_cache: dict[tuple[str, str], tuple[str, str]] = {}


@dataclass
class Node:
    """An element or text node in a page tree or a wrapper.

    Text nodes have `text`; in a wrapper, it is None where pages differ. `count` is the number of occurrences
    of the node, and `chars` and `link_chars` are text lengths summed over those occurrences.
    """

    tag: str
    label: str
    role: str = PLAIN
    text: str | None = None
    chars: int = 0
    link_chars: int = 0
    count: int = 1
    optional: bool = False
    children: list[Node] = field(default_factory=list)


def _extract_name_words(tag: str, attributes: dict[str, str]) -> list[str]:
    """Tokenize an element's identifying attributes. Skip a heading's multi-word id, which only repeats its text."""
    words = {
        name: [
            word.lower()
            for word in _NAME_WORD_PATTERN.findall(attributes.get(name, ""))
        ]
        for name in ("class", "id", "role", "itemprop")
    }
    if tag in HEADING_TAGS:
        words["class"] = [word for word in words["class"] if word != "header"]
        if len(words["id"]) > 1:
            del words["id"]
    return [word for attribute_words in words.values() for word in attribute_words]


def _parse_name_and_role(tag: str, markup: str) -> tuple[str, str]:
    """Return an element's name, stripped of potentially page-specific numbers, and its inferred role."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(markup)
    }
    words = _extract_name_words(tag, attributes)
    classes = _SERIAL_NUMBER_PATTERN.sub("", attributes.get("class", "")).split()
    name = (classes[0] if classes else "".join(words[:1]))[:_MAX_NAME_LENGTH]
    if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS or "hidden" in attributes:
        return name, FURNITURE
    if not _BOILERPLATE_WORDS.isdisjoint(words) or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return name, FURNITURE
    if ARTICLE in (tag, attributes.get("role")):
        return name, ARTICLE
    return name, (
        MAIN
        if MAIN in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
        else PLAIN
    )


def _read_start_tag(tag: str, markup: str) -> tuple[str, str]:
    """Return a start tag's name and role. Short tags are cached because pages that share a template repeat them."""
    if name_and_role := _tag_cache.get((tag, markup)):
        return name_and_role
    name_and_role = _parse_name_and_role(tag, markup)
    if len(tag) + len(markup) <= _MAX_CACHED_TAG_CHARS:
        if len(_tag_cache) >= _TAG_CACHE_SIZE:
            _tag_cache.clear()
        _tag_cache[tag, markup] = name_and_role
    return name_and_role


def _plain_text(markup: str) -> str:
    if "&" in markup:
        markup = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", markup))
    return " ".join(markup.split())


class _OpenElement(NamedTuple):
    """An open element, with the `block` that receives its content and that block's depth."""

    tag: str
    block: Node
    depth: int
    is_muted: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Node(PAGE_TAG, PAGE_TAG)
        self._open = [_OpenElement(PAGE_TAG, self.page, 0, False)]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def text(self, markup: str) -> None:
        if not self._open[-1].is_muted:
            self._texts.append(markup)
            if self._n_open["a"]:
                self._link_chars += len(_plain_text(markup))

    def end_block(self) -> None:
        if self._texts:
            if text := _plain_text("".join(self._texts)):
                link_chars = min(self._link_chars, len(text))
                self._open[-1].block.children.append(
                    Node(TEXT_TAG, TEXT_TAG, PLAIN, text, len(text), link_chars)
                )
            self._texts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                (open_tag := self._open[-1].block.tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.end(open_tag)
            self._push(tag, attributes)
        elif (
            tag not in _IGNORED_TAGS
            and not attributes.endswith("/")
            and (tag != "a" or "href" in attributes.lower())
        ):
            # Ignore attributes inside code, where a class such as `comment` is only syntax highlighting.
            self._push(
                tag, "" if self._n_open["pre"] or self._n_open["code"] else attributes
            )

    def _push(self, tag: str, attributes: str) -> None:
        (_, parent, depth, skip_text), (name, role) = self._open[-1], _read_start_tag(
            tag, attributes
        )
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS and depth < _MAX_DEPTH:
            parent.children.append(element := Node(tag, f"{tag}.{name}:{role}", role))
            self._open.append(_OpenElement(tag, element, depth + 1, skip_text))
        else:
            self._open.append(
                _OpenElement(tag, parent, depth, skip_text or role == FURNITURE)
            )

    def end(self, tag: str) -> None:
        while self._n_open[tag]:
            if (closed_tag := self._open[-1].tag) in _BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return


def parse_page(html: str) -> Node:
    """Parse a page into a tree. Text nodes are unescaped, trimmed and non-empty, with whitespace collapsed."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return builder.page
