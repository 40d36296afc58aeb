"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Content has many characters per
tag and low link density. The element with the highest sum of child densities is the article's main container, and
the minimum density on the path from it to the body is the threshold for all other elements.

Density alone cannot distinguish a long comment or cookie notice from prose, so elements marked up as boilerplate are
removed first, and density sums are weighted higher inside a declared article and around the headline.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import to_utf8_bytes, make_row_udf
from tidebook.llm.html_furniture import is_declared_main, non_boilerplate_mask
from tidebook.llm.html_tree import (
    BLOCK_TAGS,
    GROUPING_TAGS,
    HEADING_TAGS,
    Element,
    Page,
)

# Tags that form part of the body text, and container tags that can hold all of it.
_TEXT_PARTS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figure li ol p pre table tbody thead tr ul".split()
)
_CONTAINERS = BLOCK_TAGS - _TEXT_PARTS
_HINT_FACTOR = 8


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add `text`, the main text of each row's `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Two consecutive line breaks also end a block. Malformed markup is parsed best-effort. Null, empty and
    boilerplate-only pages yield an empty string. Rows are processed independently, so duplicates are preserved.
    """
    extracted_df = pages_df.withColumn(
        "text", make_row_udf(lambda: main_text, "string")(to_utf8_bytes("html"))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: bytes) -> str:
    """Extract the main text of a single page."""
    page = Page(html.decode("utf-8-sig", errors="replace"))
    blocks = _iter_text_blocks(page, _content_mask(page, Densities(page)))
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


class Densities:
    """Statistics by element index: non-boilerplate flag (`shown`), character counts, `density`, child density `sum`."""

    def __init__(self, page: Page) -> None:
        elements = page.elements
        self.shown = non_boilerplate_mask(page)
        self.chars, self.link_chars, tag_counts, link_counts = (
            [0] * len(elements) for _ in range(4)
        )
        self.density = [0.0] * len(elements)
        self.sum = [0.0] * len(elements)

        in_link = [False] * len(elements)
        for element in elements[1:]:
            in_link[element.index] = in_link[element.parent.index] or _is_link(element)
        page_chars = page_link_chars = 1
        for element, text in page.pieces:
            if text and element.tag not in Page.CDATA_CONTENT_ELEMENTS:
                n_chars = len(text.strip())
                page_chars += n_chars
                page_link_chars += n_chars * in_link[element.index]
                self.chars[element.index] += n_chars * self.shown[element.index]
        self._link_share = page_link_chars / page_chars

        self.own_chars = self.chars[:]
        for element in reversed(elements):
            i = element.index
            if in_link[i]:
                self.link_chars[i] = self.chars[i]
            elif element.tag in _CONTAINERS:
                # Treat text directly inside a container as an additional child.
                self.sum[i] += self._composite(self.own_chars[i], 0, 0, 0)
            self.density[i] = self._composite(
                self.chars[i], self.link_chars[i], tag_counts[i], link_counts[i]
            )
            if element.parent and self.shown[i]:
                parent_index = element.parent.index
                self.chars[parent_index] += self.chars[i]
                self.link_chars[parent_index] += self.link_chars[i]
                tag_counts[parent_index] += tag_counts[i] + 1
                link_counts[parent_index] += link_counts[i] + _is_link(element)
                self.sum[parent_index] += self.density[i]

    def prose(self, element: Element) -> int:
        """Return the number of non-link characters in an element."""
        return self.chars[element.index] - self.link_chars[element.index]

    def is_mostly_links(self, element: Element) -> bool:
        """Return whether most of an element's characters are in links."""
        return self.link_chars[element.index] > self.prose(element)

    def _composite(
        self, n_chars: int, n_link_chars: int, n_tags: int, n_links: int
    ) -> float:
        if not n_chars:
            return 0.0
        n_tags = max(n_tags, 1)
        base = math.log(
            n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
            + self._link_share * n_chars
            + math.e
        )
        return (
            n_chars
            / n_tags
            * math.log(
                (n_chars + 1) / (n_link_chars + 1) * n_tags / max(n_links, 1), base
            )
        )


def _content_mask(page: Page, densities: Densities) -> list[bool]:
    """Return a mask of the main content elements: the selected subtrees, excluding link lists within them."""
    headline, headline_container = _find_headline_and_container(page, densities)
    main_container = _find_main_container(page, densities, headline_container)
    threshold = min(
        densities.density[element.index] for element in main_container.path_up()
    )
    article = next(
        (element for element in main_container.path_up() if element.tag == "article"),
        None,
    )
    roots = (
        {article}
        if article
        else {
            main_container,
            *_find_continuations(
                page, densities, main_container, headline_container, threshold
            ),
        }
    )
    if (
        headline
        and headline_container.holds(main_container)
        and (headline_container.parent or main_container.parent is headline.parent)
    ):
        roots.add(headline)

    mask = [False] * len(page.elements)
    for element in page.elements:
        is_low_density = (
            element.tag in GROUPING_TAGS
            and densities.density[element.index] < threshold
        )
        is_parent_content = element.parent and mask[element.parent.index]
        is_content = element in roots or (
            is_parent_content
            and not (is_low_density and densities.is_mostly_links(element))
        )
        mask[element.index] = densities.shown[element.index] and bool(is_content)
    return mask


def _find_headline_and_container(
    page: Page, densities: Densities
) -> tuple[Element | None, Element]:
    """Return the longest h1 or title-matching heading, and its nearest ancestor that is an article or has body text."""
    title = page.title()
    headings = [
        element
        for element in page.elements
        if element.tag in HEADING_TAGS and densities.chars[element.index]
    ]
    candidates = (
        heading
        for heading in headings
        if heading.tag == "h1" or page.text_of(heading) in title
    )
    headline = max(
        candidates, key=lambda heading: densities.chars[heading.index], default=None
    )
    ancestors = headline.path_up() if headline else ()
    containers = (
        node
        for node in ancestors
        if node.tag == "article"
        or densities.prose(node) > 2 * densities.chars[headline.index]
    )
    return headline, next(containers, page.elements[0])


def _find_main_container(
    page: Page, densities: Densities, headline_container: Element
) -> Element:
    """Return the container with the highest weighted density sum.

    If that container is just one of several similar paragraph-like siblings, return its parent instead.
    """
    declared_main = set()
    for element in page.elements:
        if element.parent in declared_main or is_declared_main(element):
            declared_main.add(element)

    def weighted_sum(element: Element) -> float:
        n_hints = (element in declared_main) + headline_container.holds(element)
        return densities.sum[element.index] * _HINT_FACTOR**n_hints

    container = next(
        node
        for node in max(page.elements, key=weighted_sum).path_up()
        if node.tag in _CONTAINERS
    )
    # Unclosed paragraph divs are parsed as nested, so walk up to the outermost one.
    while all(
        node.tag == "div" and densities.own_chars[node.index]
        for node in (container, container.parent)
    ):
        container = container.parent
    signature = _get_markup_signature(page, densities, container)
    siblings = (
        page.children(container.parent)
        if container.tag == "div" and signature.main_block is None
        else ()
    )
    is_paragraph = (
        sum(
            _get_markup_signature(page, densities, sibling) == signature
            for sibling in siblings
        )
        > 2
    )
    return container.parent if is_paragraph else container


def _find_continuations(
    page: Page,
    densities: Densities,
    main_container: Element,
    headline_container: Element,
    min_density: float,
) -> Iterator[Element]:
    """Yield the main container's body text siblings and elements with matching markup.

    The search descends from the body only through elements that meet `min_density`.
    """
    reachable = {page.elements[0]}
    signature = _get_markup_signature(page, densities, main_container)
    # Containers without a class are indistinguishable, so they need stronger evidence to match.
    is_distinctive = main_container.tag == "section" or signature.name
    for element in page.elements[1:]:
        if element.parent not in reachable or densities.is_mostly_links(element):
            continue
        is_sibling = (
            element.parent is main_container.parent
            and main_container.parent.parent is not None
        )
        if densities.density[element.index] >= min_density:
            reachable.add(element)
        if is_sibling and element.tag in _TEXT_PARTS:
            yield element
        elif (
            element.tag == main_container.tag
            and not element.holds(main_container)
            and (is_distinctive or headline_container.holds(element))
        ):
            is_large = densities.prose(element) > densities.prose(main_container) * (
                0.1 if is_distinctive else 0.4
            )
            is_eligible_sibling = is_sibling and (
                is_distinctive or signature.main_block is None
            )
            if (
                is_eligible_sibling or (is_large and element in reachable)
            ) and _get_markup_signature(page, densities, element) == signature:
                yield element


class _MarkupSignature(NamedTuple):
    """A container's tag and class, and the tag of its child block with the most text."""

    tag: str
    name: str | None
    main_block: str | None


def _get_markup_signature(
    page: Page, densities: Densities, container: Element
) -> _MarkupSignature:
    longest_block = max(
        (child for child in page.children(container) if child.tag in BLOCK_TAGS),
        key=densities.prose,
        default=None,
    )
    return _MarkupSignature(
        container.tag,
        container.attributes.get("class"),
        longest_block and longest_block.tag,
    )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _iter_text_blocks(page: Page, content_mask: list[bool]) -> Iterator[str]:
    block, after_break = [], False
    for element, text in page.pieces:
        if text is not None:
            if content_mask[element.index]:
                block.append(text)
                after_break = after_break and text.isspace()
        elif element.tag == "br" and not after_break:
            block.append(" ")
            after_break = True
        else:
            yield "".join(block)
            block, after_break = [], False
    yield "".join(block)
