"""A lenient HTML parser that builds a tree of block elements and the text blocks they contain."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Prose elements, structural block elements, and void elements (which have no end tag).
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section summary table tbody tfoot thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored "
    "subscribe".split()
)

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Elements nested deeper than this are flattened into their ancestor, preserving their text.
_MAX_DEPTH = 120


class ElementSignature(NamedTuple):
    """Identifies an element across pages by its tag and the words in its class, id and role."""

    tag: str
    words: frozenset[str] = frozenset()
    is_furniture: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element in a page's tree."""

    label: ElementSignature
    parent: Element | None
    depth: int = 0
    children: list[Element] = field(default_factory=list)


class Block(NamedTuple):
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page: its block ``elements`` (root first) and text ``blocks``, in document order."""

    def __init__(self, html: str):
        self.elements = [Element(ElementSignature("body"), None)]
        self.blocks = []
        self._element = self.elements[0]
        self._open: list[tuple[str, Element, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts = []
        self._link_chars = 0
        self._is_muted = False
        self._after_break = False
        position = 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(_label(tag, attributes), attributes.endswith("/"))
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._is_muted:
            self._parts.append(unescape(text))
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(self._element, text, self._link_chars))
            self._parts, self._link_chars = [], 0

    def _start(self, signature: ElementSignature, is_self_closing: bool) -> None:
        tag = signature.tag
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._element.label.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            self._push(tag)
            if self._element.depth < _MAX_DEPTH:
                element = Element(signature, self._element, self._element.depth + 1)
                self._element.children.append(element)
                self.elements.append(element)
                self._element = element
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "head", "body")
            and not is_self_closing
        ):
            self._push(tag)
            self._is_muted |= signature.is_furniture

    def _push(self, tag: str) -> None:
        self._open.append((tag, self._element, self._is_muted))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1][0] in _BLOCK_TAGS:
                self._end_block()
            closed_tag, self._element, self._is_muted = self._open.pop()
            self._open_tags[closed_tag] -= 1


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> ElementSignature:
    tag = tag.lower()
    attrs = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = frozenset(
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", identifiers)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return ElementSignature(
        tag,
        words,
        is_hidden or tag in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_WORDS),
    )
