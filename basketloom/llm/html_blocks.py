"""Parse HTML into text blocks and their containing elements, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Each alternative consumes the rest of the page if unterminated, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|textarea|title|iframe|noembed|noframes)(?=[\s>])(?![^>]*/>)
      [^>]*+>?(?P<raw_text>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ADVERT_CLASS = re.compile(r"\b(?:ads?|advert\w*|sponsor\w*|promo)\b", re.IGNORECASE)
_LONG_NUMBER_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_MAX_ANCESTOR_DEPTH = 6
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_HIDDEN_TAGS = set(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. Text inside a ``hidden`` element is never extracted."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    breaks_text: bool = True


class Block(NamedTuple):
    """Text between two block boundaries, with the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A parsed page: elements (parents first), visible blocks in order, and the first title."""

    elements: list[Element]
    blocks: list[Block]
    title: str


def parse_page(page: str) -> Page:
    """Parse any string as HTML, implicitly closing unclosed elements."""
    page = page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    builder, position, title = _TreeBuilder(), 0, ""
    for markup in _MARKUP.finditer(page):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["attributes"])
        elif not title and (markup["raw"] or "").lower() == "title":
            title = " ".join(_decode_entities(markup["raw_text"]).split())
    builder.add_text(page[position:])
    builder.end_block()
    return Page(builder.elements, builder.blocks, title)


def self_and_ancestors(element: Element | None) -> list[Element]:
    """Return the element and its nearest ancestors, up to ``_MAX_ANCESTOR_DEPTH`` in total."""
    path = []
    while element and len(path) < _MAX_ANCESTOR_DEPTH:
        path.append(element)
        element = element.parent
    return path


class _TreeBuilder:
    """Parser state that tracks the open elements and the current text block."""

    def __init__(self) -> None:
        self.current = Element("", {})
        self.elements, self.blocks = [self.current], []
        self.open_tags: Counter[str] = Counter()
        self.link_holder: Element | None = None
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self.current.hidden:
            decoded = _decode_entities(text)
            self.pieces.append(decoded)
            self.link_chars += len(decoded.strip()) if self.link_holder else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(text, min(self.link_chars, len(text)), self.current)
            )
        self.pieces, self.link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or raw_attrs.endswith("/") and tag in _HIDDEN_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        hidden = tag in _HIDDEN_TAGS or _is_invisible(attributes)
        inline = tag in _INLINE_TAGS or tag in _HIDDEN_TAGS
        is_advert = inline and bool(_ADVERT_CLASS.search(attributes.get("class", "")))
        if tag == "a":
            self.link_holder = self.current if "href" in attributes else None
        if inline and not (hidden or is_advert or self.open_tags[tag]):
            return

        breaks_text = is_advert or not (inline or self.current.hidden)
        if breaks_text:
            self.end_block()
        while not inline and self.current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()
        parent = self.current
        hidden = hidden or parent.hidden
        self.current = Element(
            tag, attributes, parent, parent.depth + 1, hidden, breaks_text
        )
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self.link_holder = None
        if not self.open_tags[tag]:
            self.add_text(" " if tag in ("br", "p") else "")
            return
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        closed = self.current
        if closed.breaks_text:
            self.end_block()
        if closed is self.link_holder:
            self.link_holder = None
        self.open_tags[closed.tag] -= 1
        self.current = closed.parent
        return closed.tag


def _decode_entities(text: str) -> str:
    return html.unescape(_LONG_NUMBER_REFERENCE.sub(r"&#\1", text))


def _is_invisible(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
