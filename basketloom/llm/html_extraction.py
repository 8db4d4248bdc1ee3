"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A linear classifier gives each block its log-odds of being content, which become its capacity from
the source or to the sink. Blocks that are adjacent, or close together in the DOM tree, are
connected by weighted edges. The minimum cut is the labelling with the lowest total cost, so a short
or link-heavy paragraph in an article is kept, and isolated prose among menus is dropped.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from basketloom.llm.batches import with_arrow_columns
from basketloom.llm.columns import text_of
from basketloom.llm.html_blocks import (
    HEADINGS,
    Block,
    Element,
    Page,
    self_and_ancestors,
    parse_page,
)
from basketloom.llm.html_regions import classify_regions
from basketloom.llm.min_cut import min_cut_source_side

_PROSE_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_NOTICE_PATTERN = re.compile(
    r"©|\b(?:cookies|privacy policy|rights reserved|sign in|subscribe)\b"
)
_MAX_NOTICE_LENGTH = 300
# Score multipliers used to find the densest region: for prose in elements marked as content, and
# for prose next to a headline that is a prefix of the page title.
_NAMED_CONTENT_FACTOR, _HEADLINE_FACTOR = 20, 8
# A sibling is merged into the densest region if it exceeds this fraction of the best score.
_MIN_SIBLING_RATIO = 0.25
_WEIGHT_SCALE = 100


class Weights(NamedTuple):
    """Classifier coefficients in log-odds, and the costs of cutting an edge between two blocks."""

    bias: float = -1.5
    in_densest_part: float = 3.5
    in_named_content: float = 1.5
    beside_named_content: float = -3.0
    in_named_boilerplate: float = -15.0
    length: float = 0.7
    ends_sentence: float = 0.5
    link_share: float = -6.0
    sounds_like_notice: float = -1.5
    adjacency: float = 0.4
    tree_proximity: float = 1.0

    @property
    def per_feature(self) -> tuple[float, ...]:
        """The classifier coefficients, in the order of ``block_features``."""
        return self[: self._fields.index("adjacency")]


def extract_main_text(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Replace the ``html`` column with ``text``, each page's main content without boilerplate.

    Character references are decoded, whitespace is collapsed, and the blocks are joined with spaces
    in document order. A page that is null, empty or all boilerplate produces an empty string.
    Each page is processed in full, row by row, without a shuffle.
    """

    def extract(column: pa.Array) -> list[list[str]]:
        return [[extract_page_text(page, weights) for page in column.to_pylist()]]

    return with_arrow_columns(
        pages, extract, [text_of("html")], "text STRING", drop=["html"]
    )


def extract_page_text(page: str, weights: Weights = Weights()) -> str:
    """Return the joined text of the blocks that the minimum cut labels as content."""
    parsed = parse_page(page)
    coefficients = weights.per_feature
    log_odds = (
        math.sumprod(coefficients, features) for features in block_features(parsed)
    )
    scores = [round(_WEIGHT_SCALE * logit) for logit in log_odds]
    is_content = min_cut_source_side(scores, _block_edges(parsed.blocks, weights))
    return " ".join(block.text for block in compress(parsed.blocks, is_content))


def block_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield the feature vector of each block, in the field order of ``Weights``."""
    boilerplate, content = classify_regions(page)
    candidate_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ]
    densest = _find_densest_region(page._replace(blocks=candidate_blocks), content)
    densest |= _find_preceding_headline(page, densest)
    if any(
        element.tag == "article" and element.parent not in densest
        for element in densest
    ):
        content = densest
    has_content_region = any(block.element in content for block in candidate_blocks)
    for text, link_chars, element in page.blocks:
        outside_content = (
            has_content_region and element not in content and element not in densest
        )
        is_notice = len(text) <= _MAX_NOTICE_LENGTH and bool(
            _NOTICE_PATTERN.search(text.lower())
        )
        yield (
            1.0,
            element in densest,
            element in content,
            outside_content,
            element in boilerplate,
            min(math.log2(1 + (len(text) - link_chars) / 80) - 1, 2),
            text.endswith((".", "!", "?", "。")),
            (link_chars / len(text)) ** 2,
            is_notice,
        )


def _find_densest_region(page: Page, content: set[Element]) -> set[Element]:
    """Find the subtree with the most prose near its root, plus its article and similar siblings."""
    block_containers = [
        [
            node
            for node in self_and_ancestors(block.element)
            if node.tag not in _PROSE_TAGS
        ][:3]
        for block in page.blocks
    ]
    headline_containers = {
        containers[0]
        for (text, _, element), containers in zip(page.blocks, block_containers)
        if containers and element.tag in ("h1", "h2") and page.title.startswith(text)
    }
    scores = Counter()
    for (text, link_chars, element), containers in zip(page.blocks, block_containers):
        score = (len(text) - link_chars) * (
            _NAMED_CONTENT_FACTOR if element in content else 1
        )
        for distance, node in enumerate(containers, 1):
            near_headline = (
                distance == 1
                and node in headline_containers
                and element.tag not in ("h1", "h2")
            )
            scores[node] += (
                score * _HEADLINE_FACTOR if near_headline else score / distance
            )
    if not any(scores.values()):
        return set()
    best = max(scores, key=scores.get)
    region = {
        next((node for node in self_and_ancestors(best) if node.tag == "article"), best)
    }
    siblings = (node for node in scores if _sibling_key(node) == _sibling_key(best))
    region.update(
        node for node in siblings if scores[node] > _MIN_SIBLING_RATIO * scores[best]
    )
    for element in page.elements:
        if element.parent in region:
            region.add(element)
    return region


def _find_preceding_headline(page: Page, region: set[Element]) -> set[Element]:
    """Find the headline immediately before a region that does not start with a heading."""
    start = next(
        (i for i, block in enumerate(page.blocks) if block.element in region), 0
    )
    if not start or page.blocks[start].element.tag in HEADINGS:
        return set()
    text, link_chars, element = page.blocks[start - 1]
    if element.tag != "h1" or link_chars:
        return set()
    parent = element.parent
    is_nearby = parent.tag not in ("", "body") and parent in self_and_ancestors(
        page.blocks[start].element
    )
    return (
        {element}
        if (page.title.startswith(text) if page.title else is_nearby)
        else set()
    )


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes.get("class")


def _block_edges(
    blocks: Sequence[Block], weights: Weights
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to the previous block and to the previous sibling with the same tag and class."""
    last_sibling: dict[tuple, int] = {}
    for i, (_, _, element) in enumerate(blocks):
        if i:
            proximity = _tree_proximity(blocks[i - 1].element, element)
            weight = weights.adjacency + weights.tree_proximity * proximity
            yield i - 1, i, round(_WEIGHT_SCALE * weight)
        key = _sibling_key(element)
        if key in last_sibling:
            yield last_sibling[key], i, round(
                _WEIGHT_SCALE * weights.tree_proximity / 2
            )
        last_sibling[key] = i


def _tree_proximity(first: Element, second: Element) -> float:
    """Return 1 for siblings, halved for each additional edge on the path between the elements."""
    second_ancestors = self_and_ancestors(second)
    common_ancestor = next(
        (node for node in self_and_ancestors(first) if node in second_ancestors), None
    )
    if common_ancestor is None:
        return 0.0
    return 0.5 ** max(first.depth + second.depth - 2 * common_ancestor.depth - 2, 0)
