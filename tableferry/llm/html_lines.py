"""Parse HTML into one line per text block, using streaming parser events rather than building a DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their function in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-cookies don't identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``furniture`` flags boilerplate by tag or ARIA role; ``suspect`` flags likely boilerplate by class name or id.
    """

    tag: str
    first: int
    end: int = 0
    unread: bool = False
    furniture: bool = False
    suspect: bool = False


@dataclass
class Line:
    """A block's text, its link text length, the number of tags since the previous line, and the block's tag."""

    text: str
    linked: int
    tags: int
    block: str


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines in document order and its non-empty block elements in post-order (children first)."""
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._blocks = self._open.copy()
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._linked = self._unread = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS and not self._within_unread_inline()
        if is_block:
            self._end_line()
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._blocks[-1].tag)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self.handle_data(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
        self._tags += 1
        if tag not in VOID_TAGS:
            element = self._element(tag, dict(attrs))
            self._open.append(element)
            self._depths[tag] += 1
            self._unread += element.unread
            if is_block:
                self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._blocks[-1].tag in HEADING_TAGS:
            tag = self._blocks[-1].tag
        # An inline end tag only closes a nested block inside skipped content, which would otherwise stay skipped.
        if self._depths[tag] and (
            tag in BLOCK_TAGS or self._unread or self._open[-1].tag == tag
        ):
            self._close(tag)
        elif tag == "p":
            self._end_line()
        self._in_link &= tag != "a"
        self._tags += 1

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a bogus comment, as browsers do. The base class may raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close("")

    def _within_unread_inline(self) -> bool:
        """Return whether a skipped inline element (e.g. ``noscript``) is open. Blocks in one don't split the line."""
        return bool(self._unread) and not self._blocks[-1].unread

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", class_and_id)
            )
        }
        is_page_level = not (self._depths["article"] or self._depths["main"])
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_removable = tag not in ("html", "body", "main")
        return Element(
            tag,
            len(self.lines),
            unread=tag in SKIPPED_TAGS or is_hidden and is_removable,
            furniture=tag in BOILERPLATE_TAGS
            or is_page_level
            and tag == "header"
            or attributes.get("role") in BOILERPLATE_ROLES,
            suspect=is_removable
            and (
                is_page_level
                and "header" in tokens
                or tag == "form"
                or bool(tokens & BOILERPLATE_KEYWORDS)
            ),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element = self._open.pop()
            if element is self._blocks[-1]:
                self._end_line()
                self._blocks.pop().end = len(self.lines)
                if element.end > element.first:
                    self.elements.append(element)
            self._depths[element.tag] -= 1
            self._unread -= element.unread
            self._in_link &= element.tag != "a"
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text, min(self._linked, len(text)), self._tags, self._blocks[-1].tag
                )
            )
            self._tags = 0
        self._pieces, self._linked, self._after_break = [], 0, False
