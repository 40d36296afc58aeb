"""Detect HTML boilerplate from tags, ARIA roles, class and id names, and headings."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice, takewhile

from tidebook.llm.html_tree import GROUPING_TAGS, HEADING_TAGS, Element, Page

# Tags and ARIA roles that render no prose or that contain site boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe label menu nav noframes noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Common boilerplate keywords in classes and ids, and modifiers that make a name merely descriptive ("has-sidebar").
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe widget""".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with".split())
# Headings and labels that introduce a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? )?comments?|responses|replies|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios|related (?:articles|posts|stories)|advertisement)[\W\d]*",
    re.IGNORECASE,
)
# Labels of the reply link or button under a user comment.
_REPLY_LABELS = frozenset(("reply", "antworten", "répondre", "responder"))
# A shorter heading that appears in the page title is more likely the site name than the headline.
_HEADLINE_WORDS = 3
# Class and id names that identify the site header, even if it contains an h1.
_SITE_HEADER = re.compile(
    r"(?:(?:site|global|top)[-_]?)?(?:header|masthead)|branding|logo|top-?bar",
    re.IGNORECASE,
)
_WORD_BOUNDARY = re.compile(r"[\W_]+|(?<=[a-z]{2})(?=[A-Z][a-z])|(?<=[a-z])\d$")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_declared_main(element: Element) -> bool:
    """Return whether the element is marked up as an article or as the main content."""
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def non_boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask of the elements that are outside every boilerplate subtree.

    Some sites wrap all content in a form or a misleadingly named container, so ancestors of the main content or a
    headline skip those heuristics. An article's own header is kept, and a nested article is treated as a comment.
    """
    elements = page.elements
    main_elements = [
        element
        for element in elements
        if "main" in (element.tag, element.attributes.get("role"))
    ]
    main_ancestors = _collect_ancestors([*main_elements, *_find_headlines(page)])
    article_ancestors = _collect_ancestors(
        element for element in elements if element.tag == "article"
    )
    flagged = {
        *_find_boilerplate_sections(page),
        *_find_reply_containers(page),
        *filter(_is_aria_boilerplate, elements),
    }

    mask = [True] * len(elements)
    main_tags = [None] * len(elements)
    for element in elements[1:]:
        tag = element.tag
        names = _get_class_and_id_names(element)
        enclosing_main_tag = main_tags[element.parent.index]
        main_tags[element.index] = (
            tag if is_declared_main(element) else enclosing_main_tag
        )
        is_header = tag == "header" or any(map(_SITE_HEADER.fullmatch, names))
        is_strong_match = (
            tag in _BOILERPLATE_TAGS
            or (is_header and not enclosing_main_tag)
            or _is_hidden_or_has_boilerplate_role(element)
        )
        is_form = tag == "form" and element not in article_ancestors
        is_weak_match = (
            is_form
            or tag == enclosing_main_tag == "article"
            or element in flagged
            or any(map(_is_boilerplate_name, names))
        )
        is_boilerplate = is_strong_match or (
            is_weak_match and element not in main_ancestors
        )
        mask[element.index] = mask[element.parent.index] and not is_boilerplate
    return mask


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        ancestors.update(
            takewhile(lambda ancestor: ancestor not in ancestors, element.path_up())
        )
    return ancestors


def _find_headlines(page: Page) -> list[Element]:
    """Return the non-boilerplate h1 headings, plus the longest among them and the headings found in the page title."""
    title = page.title()
    texts = {
        element: page.text_of(element)
        for element in page.elements
        if element.tag in HEADING_TAGS
    }
    h1_headings = [
        heading
        for heading, text in texts.items()
        if heading.tag == "h1" and not _BOILERPLATE_HEADING.fullmatch(text)
    ]
    title_matches = [
        heading
        for heading, text in texts.items()
        if text in title and len(text.split()) >= _HEADLINE_WORDS
    ]
    return (
        h1_headings
        + sorted(h1_headings + title_matches, key=lambda heading: -len(texts[heading]))[
            :1
        ]
    )


def _find_boilerplate_sections(page: Page) -> Iterator[Element]:
    """Yield the container a boilerplate heading opens, or else the heading and the matching containers after it."""
    for heading in page.elements:
        if heading.tag not in HEADING_TAGS or not _BOILERPLATE_HEADING.fullmatch(
            page.text_of(heading)
        ):
            continue
        if (
            heading.parent.tag in GROUPING_TAGS
            and heading.index == heading.parent.index + 1
        ):
            yield heading.parent
        elif (
            next_sibling := next(page.after(heading), None)
        ) and next_sibling.tag in GROUPING_TAGS:
            yield heading
            yield from takewhile(
                lambda box: _tag_and_class(box) == _tag_and_class(next_sibling),
                page.after(heading),
            )


def _find_reply_containers(page: Page) -> set[Element]:
    """Return the innermost containers that hold a reply link along with other elements.

    A container with a unique tag and class is excluded, since it may be the article itself.
    """
    containers = set()
    for link, text in page.pieces:
        if link.tag in ("a", "button") and text.strip().lower() in _REPLY_LABELS:
            ancestors = (
                node
                for node in link.path_up()
                if node.tag in GROUPING_TAGS or node.tag in ("article", "li")
            )
            containers.update(
                islice(
                    (
                        node
                        for node in ancestors
                        if node.end - node.index > link.end - link.index + 1
                    ),
                    1,
                )
            )
    signature_counts = Counter(map(_tag_and_class, containers))
    return {
        container
        for container in containers
        if signature_counts[_tag_and_class(container)] > 1
    }


def _tag_and_class(box: Element) -> tuple[str, str | None]:
    return box.tag, box.attributes.get("class")


def _is_aria_boilerplate(element: Element) -> bool:
    attrs = element.attributes
    return attrs.get("aria-hidden") == "true" or bool(
        _BOILERPLATE_HEADING.fullmatch(attrs.get("aria-label") or "")
    )


def _is_hidden_or_has_boilerplate_role(element: Element) -> bool:
    attrs = element.attributes
    return (
        "hidden" in attrs
        or attrs.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDING_STYLE.search(attrs.get("style") or ""))
    )


def _get_class_and_id_names(element: Element) -> list[str]:
    """Return the element's class names, plus its id and itemprop values if it is a container.

    Heading and paragraph ids are ignored because they are anchors derived from the element's own text.
    """
    attr_names = (
        ("class", "id", "itemprop") if element.tag in GROUPING_TAGS else ("class",)
    )
    return [
        name
        for attr_name in attr_names
        for name in (element.attributes.get(attr_name) or "").split()
    ]


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in _WORD_BOUNDARY.split(name)}
    return bool(words & _BOILERPLATE_NAMES) and not words & _MODIFIER_WORDS
