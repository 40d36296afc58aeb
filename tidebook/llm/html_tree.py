"""A lenient HTML parser that stores the element tree as a flat list, so deep nesting never requires recursion."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
GROUPING_TAGS = frozenset("div dl ol section table ul".split())

# A start tag implicitly closes an open element in the first set, unless one in the second set is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    **dict.fromkeys(("tbody", "tfoot"), ({"thead", "tbody"}, {"table"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, ())),
}
_PARAGRAPH_SCOPES = ("button", "iframe", "noscript", "object", "svg", "template")
# These tags all map to the root element, regardless of where or how often they appear.
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# References this long are not valid characters, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element whose subtree spans the page's `elements[index:end]` and `pieces[first_piece:end_piece]`."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    index: int
    first_piece: int
    end: int = 0
    end_piece: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is in this element's subtree."""
        return self.index <= other.index < self.end

    def path_up(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


class Page(HTMLParser):
    """A parsed page: `elements` in document order, and (element, text) `pieces` where None marks a block boundary."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None, 0, 0)]
        self.pieces: list[tuple[Element, str | None]] = []
        self._path = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        # Flush the remaining input if it is text rather than a truncated tag or comment.
        if self.rawdata == "<" or not self.rawdata.startswith("<"):
            self.close()
        self._close_from(1)
        self.elements[0].end, self.elements[0].end_piece = len(self.elements), len(
            self.pieces
        )

    def children(self, element: Element) -> Iterator[Element]:
        """Iterate over an element's direct children."""
        return self._side_by_side(element.index + 1, element.end)

    def after(self, element: Element) -> Iterator[Element]:
        """Iterate over an element's following siblings."""
        return self._side_by_side(element.end, element.parent.end)

    def title(self) -> str:
        """Return the page title, or an empty string if there is none."""
        return next(
            (
                self.text_of(element)
                for element in self.elements
                if element.tag == "title"
            ),
            "",
        )

    def text_of(self, element: Element) -> str:
        """Return the text content of an element and its descendants."""
        return "".join(
            text or " "
            for _, text in self.pieces[element.first_piece : element.end_piece]
        ).strip()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._depths["title"] and (tag in BLOCK_TAGS or tag in _IMPLIED_TAGS):
            self._close(("title",))
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._close(("p",), _PARAGRAPH_SCOPES)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        element = Element(
            tag, dict(attrs), self._path[-1], len(self.elements), len(self.pieces)
        )
        self.elements.append(element)
        self._depths[tag].append(len(self._path))
        self._path.append(element)
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append((element, None))
        if tag in _VOID_TAGS:
            self._close_from(len(self._path) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._close(HEADING_TAGS)
        elif (
            tag in ("b", "big", "em", "font", "i", "small", "span", "strong", "u")
            and tag != self._path[-1].tag
        ):
            self._close((tag,), BLOCK_TAGS)
        else:
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self._path[-1], data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![` as a bogus comment, as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _side_by_side(self, index: int, end: int) -> Iterator[Element]:
        while index < end:
            yield self.elements[index]
            index = self.elements[index].end

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._close_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            element = self._path.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self.pieces.append((element, None))
            element.end, element.end_piece = len(self.elements), len(self.pieces)
