"""Classify page regions as boilerplate, content or neither using tags, attributes and headings."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

from basketloom.llm.html_blocks import HEADINGS, Element, Page, self_and_ancestors

# Tags, and tokens in a class, id or role, that indicate an element's purpose.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead "
    "menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_TAGS = {"article", "main"}
_CONTENT_WORDS = set("article content entry main post story".split())
# Names containing these tokens, such as "has-sidebar", describe the page rather than the element.
_QUALIFIERS = set("and category closed has no open tag with without".split())
_HEADER_WORDS = {"header", "masthead"}
_COLUMN_WORDS = {"side", "sidebar"}
_NAMING_ATTRIBUTES = {"class", "id", "itemprop", "role"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that are also matched inside compound names, such as "pagefooter".
_COMPOUND_WORD_PATTERN = re.compile(
    r"breadcrumb|cookie|footer|newsletter|sidebar|^share(?=b)|(?:comments|menu|nav)$"
)

# Patterns for the titles of non-article sections and for standalone boilerplate lines.
_COMMENTS = r"comentarios|commentaires|(?:reader |user )?comments|kommentare|leave a (?:comment|reply)"
_PROMOTIONS = (
    r"advertisement|anzeige|most (?:popular|read)|related(?! work)(?: \w+)?|sponsored"
)
_COMMENTS_TITLE = re.compile(rf"[\d\s]*(?:{_COMMENTS})[\d\s():]*", re.IGNORECASE)
_ASIDE_TITLE = re.compile(
    rf"[\d\s]*(?:{_COMMENTS}|{_PROMOTIONS})[\d\s():]*", re.IGNORECASE
)
_COPYRIGHT_LINE = re.compile(r"(?:copyright )?©.{0,200}", re.IGNORECASE)
_TEASER_PREFIX = re.compile(r"(?:read (?:also|more|next)|related):", re.IGNORECASE)


def classify_regions(page: Page) -> tuple[set[Element], set[Element]]:
    """Return the elements that the markup identifies as boilerplate and as content."""
    name_tokens = {
        element: _element_name_tokens(element, _NAMING_ATTRIBUTES)
        for element in page.elements
    }
    wrappers = _find_wrappers(page, name_tokens)
    anchored_sections = _find_anchored_sections(page)
    asides = (
        _find_titled_asides(page)
        | _find_aside_lines(page)
        | _find_comment_sections(page)
        | _find_nested_comments(page)
    )
    boilerplate = set()
    content = set()
    article_headers = set()
    for element in page.elements[1:]:
        parent = element.parent
        tokens = name_tokens[element]
        if element in anchored_sections and parent in content:
            tokens = _element_name_tokens(element, _NAMING_ATTRIBUTES - {"id"})
        markers = tokens & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
        if element in asides:
            markers.add("aside")
        if parent in content or element.tag in _CONTENT_TAGS or tokens & _CONTENT_WORDS:
            content.add(element)
        starts_header = markers and parent in content and parent not in boilerplate
        if markers <= _HEADER_WORDS and (starts_header or parent in article_headers):
            article_headers.add(element)
        is_headline = element.tag in ("h1", "h2", "h3") and element in article_headers
        if (
            parent in boilerplate or markers and element not in wrappers
        ) and not is_headline:
            boilerplate.add(element)
    return boilerplate, content


def _element_name_tokens(element: Element, attributes: set[str]) -> set[str]:
    tokens = set()
    for attribute in element.attributes.keys() & attributes:
        for name in element.attributes[attribute].split():
            parts = _tokenize_name(name)
            tokens |= (
                set()
                if parts & _QUALIFIERS
                else parts.union(*map(_COMPOUND_WORD_PATTERN.findall, parts))
            )
    return tokens


def _tokenize_name(name: str) -> set[str]:
    return set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name)))


def _find_wrappers(page: Page, name_tokens: dict[Element, set[str]]) -> set[Element]:
    """Find layout wrappers that contain most of the text, even if named like boilerplate.

    A wrapper either encloses the headline, like a form around the whole page, or is named after a
    layout column, like "sidebar-right", and encloses all elements marked as content.
    """
    root = page.elements[0]
    char_counts = Counter()
    landmark_counts = Counter()
    headline_ancestors = set()
    for text, link_chars, element in page.blocks:
        char_counts[element] += 0 if element.tag == "h1" else len(text) - link_chars
    for element in reversed(page.elements[1:]):
        tokens = name_tokens[element]
        has_content_name = (
            bool(tokens & _CONTENT_WORDS) and not tokens & _BOILERPLATE_WORDS
        )
        is_landmark = has_content_name or element.tag in ("article", "h1", "main")
        char_counts[element.parent] += char_counts[element]
        landmark_counts[element.parent] += landmark_counts[element] or is_landmark
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    def is_wrapper(element: Element) -> bool:
        if (
            element.tag not in ("article", "div", "form")
            or 2 * char_counts[element] <= char_counts[root]
        ):
            return element.tag in ("html", "body", "main")
        markers = name_tokens[element] & _BOILERPLATE_WORDS
        is_column_layout = bool(markers) and markers <= _COLUMN_WORDS
        has_all_landmarks = 0 < landmark_counts[element] == landmark_counts[root]
        return element in headline_ancestors or is_column_layout and has_all_landmarks

    return set(filter(is_wrapper, page.elements))


def _find_anchored_sections(page: Page) -> set[Element]:
    """Find headings and sections whose id is a slug of the heading text, like "binary-search"."""
    return {
        node
        for text, _, element in page.blocks
        if element.tag in HEADINGS and not _ASIDE_TITLE.fullmatch(text)
        for node in (element, element.parent)
        if node.tag in (element.tag, "section")
        and (tokens := _tokenize_name(node.attributes.get("id", "")))
        - _BOILERPLATE_WORDS
        and tokens == _tokenize_name(text)
    }


def _find_titled_asides(page: Page) -> set[Element]:
    """Find elements whose first block is an aside title such as "Comments"."""
    return {
        parent
        for previous, block in pairwise(page.blocks)
        if _ASIDE_TITLE.fullmatch(block.text)
        and (parent := block.element.parent)
        and parent.tag not in _CONTENT_TAGS
        and parent not in self_and_ancestors(previous.element)
    }


def _find_aside_lines(page: Page) -> set[Element]:
    """Find paragraphs that contain only an aside title, a copyright line or a teaser link."""
    return {
        element
        for text, link_chars, element in page.blocks
        if element.tag == "p"
        and (
            _ASIDE_TITLE.fullmatch(text)
            or _COPYRIGHT_LINE.fullmatch(text)
            or (2 * link_chars > len(text) and _TEASER_PREFIX.match(text))
        )
    }


def _find_comment_sections(page: Page) -> set[Element]:
    """Find comment sections whose heading follows a paragraph.

    A section spans the heading and its siblings up to the next heading of equal or higher rank.
    """
    titles = {
        block.element
        for previous, block in pairwise(page.blocks)
        if previous.element.tag == "p" and _COMMENTS_TITLE.fullmatch(block.text)
    }
    heading_by_parent, comments = {}, set()
    for element in page.elements if titles else ():
        if element.tag in HEADINGS and element in titles:
            heading_by_parent.setdefault(element.parent, element.tag)
        elif element.tag in HEADINGS and element.tag <= heading_by_parent.get(
            element.parent, ""
        ):
            del heading_by_parent[element.parent]
        if element.parent in heading_by_parent:
            comments.add(element)
    return comments


def _find_nested_comments(page: Page) -> set[Element]:
    """Find comments marked up as nested articles, following the HTML convention.

    The outer article must already have a heading and a paragraph.
    """
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    seen_tags, comments = defaultdict(set), set()
    for block in page.blocks:
        if article := nearest_article[block.element]:
            seen_tags[article].add(block.element.tag)
            outer_tags = seen_tags[nearest_article[article.parent]]
            if "p" in outer_tags and outer_tags & HEADINGS:
                comments.add(article)
    return comments
