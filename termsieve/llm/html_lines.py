"""Strip HTML markup from a page and return one line per text block."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Tag categories, based on the HTML standard.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div main td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    "address aside blockquote body caption dd details dialog dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li menu nav ol p pre section summary table tbody "
    "tfoot th thead tr ul".split()
).union(_CONTAINER_TAGS, _HEADING_TAGS)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template "
    "video".split()
)

# A higher priority is a stronger signal that the element contains the main content.
_MAIN_CONTENT_PRIORITY = {"main": 1, "article": 2}

# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Keywords of layout or topic classes, such as "has-sidebar" or "tag-ads", which aren't boilerplate.
_MODIFIER_KEYWORDS = frozenset("has with without no is layout category tag".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A text block and its layout features.

    ``length`` is the character count, excluding links and whitespace. ``distance`` is the number
    of containers closed and opened since the previous line. ``claim`` is the main-content
    priority: 2 inside ``<article>``, 1 inside ``<main>`` and 0 otherwise.
    """

    text: str
    block: str
    length: int
    distance: int
    claim: int
    in_form: bool


class _Element(NamedTuple):
    name: str = ""
    block: str = ""
    boxes: int = 0
    box_attributes: str = ""
    hidden: bool = False
    in_link: bool = False
    claim: int = 0
    in_form: bool = False


def text_lines(html: str) -> list[Line]:
    """Return a page's text blocks in order, skipping scripts, hidden elements and boilerplate."""
    parser = _PageParser()
    for text, is_end_tag, name, attributes in _tokens(html):
        if text:
            parser.add_text(text)
        if is_end_tag:
            parser.end(name)
        elif name:
            parser.start(name, attributes)
    parser.end_line()
    return parser.lines


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text segment with the next tag. Unterminated markup extends to end of input."""
    pos = 0
    while tag := _MARKUP.search(html, pos):
        text = html[pos : tag.start()]
        name = (tag[2] or "").lower()
        pos = tag.end()
        if name in _RAW_TEXT_TAGS:
            if not tag[1] and not tag[3].endswith("/"):
                end_tag = re.compile(rf"</{name}(?![^\s/>])", re.IGNORECASE).search(
                    html, pos
                )
                pos = end_tag.start() if end_tag else len(html)
            name = ""
        yield text, bool(tag[1]), name, tag[3]
    yield html[pos:], False, "", ""


def _is_boilerplate(name: str, attributes: str, parent: _Element) -> bool:
    if name in _BOILERPLATE_TAGS or (name == "header" and not parent.claim):
        return True
    if not attributes or name in ("html", "body"):
        return False
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return True
    # Ignore heading ids: they are derived from the title, so they may contain any keyword.
    keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
    for label in " ".join(values.get(key, "") for key in keys).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)}
        is_page_header = "header" in words and not parent.claim
        if (
            words & _BOILERPLATE_KEYWORDS or is_page_header
        ) and not words & _MODIFIER_KEYWORDS:
            return True
    return False


class _PageParser:
    """Tracks the stack of open elements and collects text lines, tolerating malformed nesting."""

    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element()]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._length = 0
        self._after_break = False
        self._previous = _Element()
        self._fewest_boxes = 0

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if current.hidden:
            return
        if "&" in text:
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        self._parts.append(text)
        self._after_break &= text.isspace()
        if not current.in_link or current.block == "h1":
            self._length += len("".join(text.split()))

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS and self._open_names["p"]:
            self.end("p")
        if name in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[name])
        if name in _BLOCK_TAGS or (name == "br" and self._after_break):
            self.end_line()
        elif name == "br":
            self.add_text(" ")
            self._after_break = True
        if (
            name in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        self._open_names[name] += 1
        # Inside an article, generic containers are only internal layout and are not counted.
        is_container = name in (
            _MAIN_CONTENT_PRIORITY
            if parent.claim == _MAIN_CONTENT_PRIORITY["article"]
            else _CONTAINER_TAGS
        )
        self._open.append(
            _Element(
                name,
                block=name if name in _BLOCK_TAGS else parent.block,
                boxes=parent.boxes + is_container,
                box_attributes=(
                    attributes.strip() if is_container else parent.box_attributes
                ),
                hidden=name != "main"
                and (parent.hidden or _is_boilerplate(name, attributes, parent)),
                in_link=parent.in_link
                or (name == "a" and "href" in attributes.lower()),
                claim=max(parent.claim, _MAIN_CONTENT_PRIORITY.get(name, 0)),
                in_form=name == "form"
                or (parent.in_form and name not in _MAIN_CONTENT_PRIORITY),
            )
        )

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        while self._open_names[name]:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_line()
            closed = self._open.pop().name
            self._open_names[closed] -= 1
            self._fewest_boxes = min(self._fewest_boxes, self._open[-1].boxes)
            if closed == name:
                break

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            current = self._open[-1]
            distance = self._distance()
            line = Line(
                text,
                current.block,
                self._length,
                distance,
                current.claim,
                current.in_form,
            )
            self.lines.append(line)
            self._previous, self._fewest_boxes = current, current.boxes
        self._parts, self._length, self._after_break = [], 0, False

    def _distance(self) -> int:
        """Count the containers closed and opened since the previous line.

        Sibling containers are treated as paragraphs (distance 0) if they have identical non-empty
        attributes, or have no attributes and contain their text directly.
        """
        current, previous = self._open[-1], self._previous
        n_closed = previous.boxes - self._fewest_boxes
        n_opened = current.boxes - self._fewest_boxes
        is_matching_sibling = (
            n_closed == n_opened == 1
            and previous.box_attributes == current.box_attributes
        )
        has_direct_text = previous.block == current.block in _CONTAINER_TAGS
        return (
            0
            if is_matching_sibling and (current.box_attributes or has_direct_text)
            else n_closed + n_opened
        )

    def _end_sibling(self, siblings: set[str], parents: set[str]) -> None:
        if any(self._open_names[name] for name in siblings):
            names = (element.name for element in reversed(self._open))
            nearest = next(
                name for name in names if name in siblings or name in parents
            )
            if nearest in siblings:
                self.end(nearest)
