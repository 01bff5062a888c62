"""Parse an HTML page into lines of text and select those that belong to its article."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass
from itertools import accumulate, takewhile
from typing import NamedTuple

# Standard HTML elements, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SECTION_TAGS = frozenset(
    "article aside details dialog div fieldset footer form header main menu nav section td".split()
)
_LIST_TAGS = frozenset("dl ol ul".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption center figcaption figure h1 h2 h3 h4 h5 h6 hr p pre summary table".split()
)
_CONTAINER_TAGS = _SECTION_TAGS | _LIST_TAGS
_BLOCK_TAGS = _CONTAINER_TAGS | _ITEM_TAGS | _PARAGRAPH_TAGS
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)

# Keywords in a class, id or role that indicate boilerplate. ``has-sidebar`` is excluded, as it only describes a layout.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ad|advert|advertisement|advertising|alert|banner|breadcrumb|comment|"
    r"complementary|consent|contentinfo|cookie|copyright|dialog|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|search|share|sharing|sidebar|"
    r"signup|social|sponsor|sponsored|subscribe|toolbar|topbar|widget)s?(?![a-z])"
)
_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits: that is already out of Unicode range, and int() rejects strings with thousands of digits.
_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_CAMEL_CASE_BOUNDARY_RE = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# A container with at least this link density is treated as a menu.
_MENU_LINK_DENSITY = 0.8
# Without an article element, use the smallest container with a headline and over this fraction of the remaining text.
_MIN_ARTICLE_RATIO = 0.2
# Without a headline, use the container with the most text and its same-markup siblings, if they exceed this fraction.
_DOMINANT_RATIO = 0.6


@dataclass(eq=False)
class Box:
    """A container element spanning the page's lines in ``[start, stop)``. ``markup`` is its start tag."""

    role: str
    markup: str
    parent: "Box | None"
    start: int
    stop: int = 0

    def outwards(self) -> Iterator["Box"]:
        """Yield this container and its ancestors, innermost first."""
        box = self
        while box:
            yield box
            box = box.parent


class Line(NamedTuple):
    """The text of one block element. ``is_furniture`` is true if the markup identifies it as boilerplate."""

    text: str
    tag: str
    box: Box
    link_chars: int
    in_article: bool
    is_furniture: bool


class _Element(NamedTuple):
    """An open element and its inherited state. ``block`` is the stack depth of the innermost block, possibly itself."""

    tag: str
    block: int
    box: Box
    in_link: bool = False
    in_article: bool = False
    is_furniture: bool = False


def _classify_element(tag: str, raw_attributes: str, in_article: bool) -> str:
    """Return the element's role: ``article``, ``main``, ``furniture`` (boilerplate), or an empty string for none."""
    keywords = []
    if raw_attributes:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        if "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        ):
            return "furniture"
        if attributes.get("role") in ("article", "main"):
            tag = attributes["role"]
        if labels := " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        ):
            keywords = _BOILERPLATE_NAME_RE.findall(
                _CAMEL_CASE_BOUNDARY_RE.sub("-", labels).lower()
            )
    if tag == "main":
        return tag
    # A header inside an article holds its headline, so keep it. A nested article is treated as a user comment.
    boilerplate_signals = {*keywords, *({tag} & _BOILERPLATE_TAGS)} - (
        {"header"} if in_article else set()
    )
    if boilerplate_signals or (in_article and tag == "article"):
        return "furniture"
    return tag if tag == "article" else ""


class _LineParser:
    """Tracks the stack of open elements, tolerating missing or unmatched end tags as a browser does."""

    def __init__(self, wrappers: Set[str]):
        self.wrappers = wrappers
        self.lines: list[Line] = []
        self.open = [_Element("body", 0, Box("", "body", None, 0))]
        self.depths = defaultdict(list)
        self.parts, self.link_chars = [], 0

    def add_text(self, raw_text: str) -> None:
        element = self.open[-1]
        if element.is_furniture == self.open[element.block].is_furniture:
            self.parts.append(html.unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", raw_text)))
            self.link_chars += element.in_link * len(self.parts[-1].strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            block = self.open[self.open[-1].block]
            self.lines.append(
                Line(
                    text,
                    block.tag,
                    block.box,
                    self.link_chars,
                    block.in_article,
                    block.is_furniture,
                )
            )
        self.parts, self.link_chars = [], 0

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            element.box.stop = len(self.lines)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block_depth = self.open[-1].block
            if tag != "br" and self.open[block_depth].tag in (
                {"p", tag} if tag in _ITEM_TAGS else {"p"}
            ):
                self.close_from(block_depth)
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        parent = self.open[-1]
        role = (
            ""
            if tag + attributes in self.wrappers
            else _classify_element(tag, attributes, parent.in_article)
        )
        self.depths[tag].append(len(self.open))
        self.open.append(
            _Element(
                tag,
                len(self.open) if tag in _BLOCK_TAGS else parent.block,
                (
                    Box(role, tag + attributes, parent.box, len(self.lines))
                    if tag in _CONTAINER_TAGS
                    else parent.box
                ),
                parent.in_link or tag == "a",
                role == "article" or (parent.in_article and role != "main"),
                role == "furniture" or (parent.is_furniture and role != "main"),
            )
        )

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if (depths := self.depths[tag]) and (
            tag in _BLOCK_TAGS or depths[-1] > self.open[-1].block
        ):
            self.close_from(depths[-1])


def _read(page: str, wrappers: Set[str]) -> list[Line]:
    parser, position = _LineParser(wrappers), 0
    for token in _MARKUP_RE.finditer(page):
        if token.start() > position:
            parser.add_text(page[position : token.start()])
        position = token.end()
        if token["slash"]:
            parser.end_tag(token["tag"].lower())
        elif token["tag"]:
            parser.start_tag(token["tag"].lower(), token["attributes"])
    parser.add_text(page[position:])
    parser.end_line()
    parser.close_from(1)
    parser.open[0].box.stop = len(parser.lines)
    return parser.lines


def extract_lines(page: str | None) -> list[Line]:
    """Return a page's visible lines in order, with HTML entities decoded and whitespace collapsed.

    A container with the last headline and most of the text is treated as a layout wrapper, even if its markup
    suggests boilerplate.
    """
    lines = _read(page or "", set())
    headlines = [line for line in lines if line.tag == "h1"]
    if not headlines or not all(line.is_furniture for line in headlines):
        return lines
    cum_chars = [
        0,
        *accumulate(
            0 if line.tag == "h1" else len(line.text) - line.link_chars
            for line in lines
        ),
    ]
    candidates = (
        box for box in headlines[-1].box.outwards() if box.role == "furniture"
    )
    wrappers = {
        box.markup
        for box in candidates
        if 2 * (cum_chars[box.stop] - cum_chars[box.start]) > cum_chars[-1]
    }
    return _read(page, wrappers) if wrappers else lines


def _count_chars_by_container(lines: dict[int, Line]) -> Counter:
    char_counts = Counter()
    for line in lines.values():
        char_counts[line.box] += len(line.text)
    return char_counts


def _drop_shared_lines(lines: list[Line], shared_indices: Set[int]) -> dict[int, Line]:
    """Drop shared lines, except for paragraphs or headlines that two articles happen to have in common.

    A shared line is kept if it is an article's headline, is directly inside an article element, or is in the container
    with the most unshared text (unless that container spans the whole page).
    """
    unshared_chars = _count_chars_by_container(
        {
            i: line
            for i, line in enumerate(lines)
            if i not in shared_indices and not line.is_furniture
        }
    )
    content_boxes = {
        box
        for box, _ in unshared_chars.most_common(1)
        if box.stop - box.start < len(lines)
    }

    def is_article_content(line: Line) -> bool:
        return (
            line.box in content_boxes
            or line.box.role == "article"
            or (line.tag == "h1" and line.in_article)
        )

    return {
        i: line
        for i, line in enumerate(lines)
        if i not in shared_indices or is_article_content(line)
    }


def _drop_boilerplate(lines: dict[int, Line]) -> dict[int, Line]:
    """Drop boilerplate that varies between pages, such as rotating ads, comments and link lists."""
    lines = {i: line for i, line in lines.items() if not line.is_furniture}
    total_chars = _count_chars_by_container(lines)
    link_chars = Counter()
    for line in lines.values():
        link_chars[line.box] += (
            0 if line.tag == "h1" or line.box.role == "article" else line.link_chars
        )
    return {
        i: line
        for i, line in lines.items()
        if link_chars[line.box] < _MENU_LINK_DENSITY * total_chars[line.box]
    }


def _find_article_containers(lines: dict[int, Line]) -> list[Box]:
    """Return the containers that enclose the article, or an empty list if none can be identified."""
    boxes = set()
    for line in lines.values():
        boxes.update(takewhile(lambda box: box not in boxes, line.box.outwards()))
    all_lines = [
        lines.get(i) for i in range(max((box.stop for box in boxes), default=0))
    ]
    cum_headlines = [
        0,
        *accumulate(line is not None and line.tag == "h1" for line in all_lines),
    ]
    cum_chars = [
        0,
        *accumulate(
            len(line.text) if line and line.tag != "h1" else 0 for line in all_lines
        ),
    ]

    def count_chars(box: Box) -> int:
        return cum_chars[box.stop] - cum_chars[box.start]

    headline_boxes = [
        box for box in boxes if cum_headlines[box.stop] > cum_headlines[box.start]
    ]
    if articles := [box for box in boxes if box.role == "article"]:
        return [box for box in headline_boxes if box.role == "article"] or articles
    if candidates := [
        box
        for box in headline_boxes
        if count_chars(box) > _MIN_ARTICLE_RATIO * cum_chars[-1]
    ]:
        return [min(candidates, key=lambda box: (box.stop - box.start, box.start))]
    largest_box_keys = [
        (box.parent, box.markup)
        for box, _ in _count_chars_by_container(lines).most_common(1)
    ]
    siblings = [
        box
        for box in boxes
        if (box.parent, box.markup) in largest_box_keys
        and box.markup.split()[0] in _SECTION_TAGS
    ]
    is_dominant = sum(map(count_chars, siblings)) > _DOMINANT_RATIO * cum_chars[-1]
    return [box for box in boxes if box.role == "main"] or (
        siblings if is_dominant else []
    )


def extract_article_text(lines: list[Line], shared_indices: Set[int]) -> str:
    """Return the article's lines joined by spaces, given the indices of the lines shared with a neighbouring page."""
    content_lines = _drop_boilerplate(_drop_shared_lines(lines, shared_indices))
    article_indices = {
        i
        for box in _find_article_containers(content_lines)
        for i in range(box.start, box.stop)
    } or content_lines
    return " ".join(
        line.text for i, line in content_lines.items() if i in article_indices
    )
