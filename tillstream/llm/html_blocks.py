"""Parse HTML into visible text blocks and structural metadata derived from the markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tag categories, and keywords that indicate boilerplate in class names, ids and roles.
_LEAF_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre caption figcaption legend summary".split()
)
_BOILERPLATE_TAGS = set("nav aside footer header menu dialog".split())
_BLOCK_TAGS = {*_LEAF_TAGS, *_BOILERPLATE_TAGS}.union(
    "html body main article section div center blockquote address figure details hgroup".split(),
    "form fieldset ul ol dl table thead tbody tfoot tr td th".split(),
)
_HIDDEN_TAGS = set(
    "title script style template noscript iframe object svg canvas audio video".split()
    + "select textarea button".split()
)
_IGNORED_TAGS = set(
    "area base col embed head img input link meta param source track wbr".split()
    + "b big em font i s small strong sub sup tt u".split()
)
_IMPLIED_END_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="tr td th"
)
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager
    header masthead banner footer contentinfo copyright sidebar aside complementary widget
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    cookie cookies consent gdpr notice alert dialog popup modal newsletter subscribe signup
    login search share sharing social related recommended comment comments replies""".split()
)
_ARTICLE_NAME_RE = re.compile(r"\b(?:article|post|entry|story)\b", re.IGNORECASE)
_SERIAL_NUMBER_RE = re.compile("[-_][0-9]{2,}")
_NAME_WORDS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-social` don't indicate the element's own role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*"
)
_INVISIBLE_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings. No valid code point needs more than eight digits.
_LONG_CHAR_REF_RE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Outline(NamedTuple):
    """Page structure expressed as block indices. Ranges are end-exclusive."""

    slots: list[
        int
    ]  # Hash of each block's position in the layout (DOM path and class or id).
    furniture: list[int]
    links: list[int]
    headlines: list[int]
    articles: list[tuple[int, int]]
    mains: list[tuple[int, int]]
    containers: list[
        tuple[int, int]
    ]  # In closing order, excluding groups of similar siblings.


@dataclass
class _Element:
    tag: str = ""
    role: str = ""
    suspect: bool = False
    path: int = 0
    name: str = ""
    hidden: bool = False
    style: str = ""
    siblings: tuple = ()
    first: int = 0
    end: int = 0


class _Parser(HTMLParser):
    """Tracks open elements, closing them implicitly where HTML allows omitted end tags."""

    def __init__(self):
        super().__init__()
        self.texts: list[str] = []
        self.slots: list[int] = []
        self.links: list[int] = []
        self.closed: list[_Element] = []
        self._stack, self._open = [_Element()], Counter()
        self._parts: list[str] = []
        self._link_length = 0
        self._after_break = False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            if 2 * self._link_length > len(text):
                self.links.append(len(self.texts))
            self.texts.append(text)
            self.slots.append(
                zlib.crc32(self._stack[-1].name.encode(), self._stack[-1].path)
            )
        self._parts, self._link_length = [], 0

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.tag in _BLOCK_TAGS:
            self._end_block()
        element.end = len(self.texts)
        if element.end > element.first:
            self.closed.append(element)
        self._open[element.tag] -= 1
        return self._stack.pop().tag

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        in_article = self._open["article"] > 0
        role = (
            "article"
            if attributes.get("itemprop") == "articleBody"
            else attributes.get("role")
        )
        names = [
            attributes.get("class"),
            role,
            None if tag in _LEAF_TAGS else attributes.get("id"),
        ]
        words = []
        in_code = self._open["pre"] or self._open["code"]
        if any(names) and tag not in ("html", "body") and not in_code:
            words = _NAME_WORDS_RE.findall(
                _MODIFIER_CLASS_RE.sub("", " ".join(filter(None, names)))
            )
        boilerplate_hints = _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
        if (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or (tag == "article" and in_article)
        ):
            boilerplate_hints.add(tag)
        if (
            in_article
            or self._open["main"]
            or _ARTICLE_NAME_RE.search(" ".join([*words, parent.name]))
        ):
            boilerplate_hints.discard("header")
        hidden = parent.hidden or tag in _HIDDEN_TAGS or "hidden" in attributes
        hidden = hidden or bool(
            _INVISIBLE_STYLE_RE.search(attributes.get("style") or "")
        )
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                "",
                False,
                parent.path,
                parent.name,
                hidden or bool(boilerplate_hints),
            )
        style = _SERIAL_NUMBER_RE.sub("", names[0] or names[2] or "") if words else ""
        path = zlib.crc32(tag.encode(), parent.path)
        siblings = (parent.first, len(self._stack))
        name = style or parent.name
        return _Element(
            tag,
            role or tag,
            bool(boilerplate_hints),
            path,
            name,
            hidden,
            style,
            siblings,
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _IGNORED_TAGS:
            if tag == "a" or tag in _BLOCK_TAGS:
                self.handle_endtag("a" if tag == "a" else "p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self._pop()
            if tag in _BLOCK_TAGS:
                self._end_block()
            self._stack.append(self._element(tag, dict(attrs)))
            self._stack[-1].first = len(self.texts)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._open["a"] else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![` sections as comments, like browsers do. The base class fails on most."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard a truncated tag or comment. Reparsing it as text would take quadratic time.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.reset()
        super().close()
        while len(self._stack) > 1:
            self._pop()
        self._end_block()


def _outermost_ranges(elements: list[_Element]) -> list[tuple[int, int]]:
    """Return the block ranges of the outermost elements. The input must be in closing order."""
    ranges: list[tuple[int, int]] = []
    for element in reversed(elements):
        if not ranges or element.end <= ranges[-1][0]:
            ranges.append((element.first, element.end))
    return ranges[::-1]


def _container_ranges(elements: list[_Element]) -> list[tuple[int, int]]:
    """Return the ranges of standalone containers. Similar siblings count as part of their parent."""

    def sibling_key(element: _Element) -> tuple | None:
        is_groupable = (
            element.style
            or element.tag == "section"
            or element.end == element.first + 1
        )
        return (*element.siblings, element.tag, element.style) if is_groupable else None

    group_sizes = Counter(filter(None, map(sibling_key, elements)))
    return [
        (element.first, element.end)
        for element in elements
        if group_sizes[sibling_key(element)] < 2
    ]


def parse_blocks(html: str) -> tuple[list[str], Outline]:
    """Return a page's block texts and outline, with entities decoded and whitespace collapsed."""
    parser = _Parser()
    parser.feed(_LONG_CHAR_REF_RE.sub(r"&#\1", html))
    parser.close()
    elements = [element for element in parser.closed if element.tag in _BLOCK_TAGS]
    headline_tag = "h1" if any(element.tag == "h1" for element in elements) else "h2"
    headlines = {element.first for element in elements if element.tag == headline_tag}
    offsets = [0, *accumulate(map(len, parser.texts))]
    headline_cumsum = [0, *accumulate(i in headlines for i in range(len(parser.texts)))]

    def is_page_wrapper(element: _Element) -> bool:
        """Detect wrappers (e.g. forms, sidebar layouts) with the headline and most of the text."""
        has_most_text = (
            2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        has_headline = (
            headline_tag == "h1"
            and headline_cumsum[element.end] > headline_cumsum[element.first]
        )
        return has_most_text and has_headline and element.tag not in _BOILERPLATE_TAGS

    boilerplate_ranges = _outermost_ranges(
        [x for x in elements if x.suspect and not is_page_wrapper(x)]
    )
    return parser.texts, Outline(
        parser.slots,
        [i for span in boilerplate_ranges for i in range(*span)],
        parser.links,
        sorted(headlines),
        _outermost_ranges([x for x in elements if "article" in (x.tag, x.role)]),
        _outermost_ranges([x for x in elements if x.role == "main"]),
        _container_ranges([x for x in elements if x.tag not in _LEAF_TAGS]),
    )
