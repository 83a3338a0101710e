"""Parse a possibly malformed HTML page into text blocks and the element subtrees that contain them."""

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches a comment, a raw text element, a tag with its attributes, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Numeric character references far outside the Unicode range, which Python may refuse to parse.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Block-level elements, void elements, and elements implicitly closed by certain start tags.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Modifier classes such as `has-sidebar` or `tag-social` describe the content rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")


class ContentZone(IntEnum):
    """Confidence, based on the markup, that text belongs to the article."""

    PAGE = 0
    CONTENT = 1
    ARTICLE = 2


class Outline(NamedTuple):
    """The text blocks in a page's best zone, and their subtrees as (hash, start block, exclusive end block)."""

    zone: ContentZone
    blocks: list[str]
    subtrees: list[tuple[int, int, int]]


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, is_wrapper: bool) -> str | None:
    """Classify a start tag as "hidden", "clutter", "form", "header", "article", "main", "content" or None.

    Article wrappers are never classified as forms. Their boilerplate keywords describe the layout and are ignored.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    words = {
        word.lower() for word in re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", identifiers)
    }
    if is_wrapper:
        words -= _BOILERPLATE_WORDS
    if tag in ("html", "body") or (is_wrapper and tag == "form"):
        return None
    if "hidden" in attrs or re.search(
        r"(?i)display\s*:\s*none", attrs.get("style", "")
    ):
        return "hidden"
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    if tag in _BOILERPLATE_TAGS or (
        words & _BOILERPLATE_WORDS and tag not in _HEADING_TAGS
    ):
        return "clutter"
    if tag in ("form", "header", "article"):
        return tag
    if "header" in words and tag not in _HEADING_TAGS:
        return "header"
    return (
        "content"
        if words & _CONTENT_WORDS and tag in ("div", "section", "td")
        else None
    )


@dataclass(slots=True)
class _Element:
    tag: str
    zone: ContentZone
    dropped_as: str | None
    first_block: int
    number: int = 0
    has_headline: bool = False
    children: list[int] = field(default_factory=list)


class _OutlineParser:
    """Tracks open elements and completed blocks and subtrees. Elements are numbered in document order."""

    def __init__(self, wrappers: Container[int]):
        self.wrappers, self.started = wrappers, 0
        self.dropped_with_headline = set()
        self.headline_zone = ContentZone.PAGE
        self.stack = [_Element("", ContentZone.PAGE, None, 0)]
        self.open_tags = Counter()
        self.parts, self.link_chars = [], 0
        self.blocks = []
        self.zones = []
        self.subtrees = []

    def text(self, raw: str) -> None:
        if not self.stack[-1].dropped_as:
            self.parts.append(
                html.unescape(
                    _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw)
                )
            )
            self.link_chars += len(self.parts[-1].strip()) if self.open_tags["a"] else 0

    def end_block(self) -> None:
        block = " ".join("".join(self.parts).split())
        parent = self.stack[-1]
        is_menu = parent.zone < ContentZone.ARTICLE and 3 * self.link_chars > 2 * len(
            block
        )
        if block and not is_menu:
            self.blocks.append(block)
            self.zones.append(parent.zone)
            parent.children.append(xxh3_64_intdigest(block.encode()))
        self.parts, self.link_chars = [], 0

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            if self.parts and self.stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            if element.has_headline:
                self.stack[-1].has_headline = True
                if element.dropped_as:
                    self.dropped_with_headline.add(element.number)
                else:
                    self.headline_zone = max(self.headline_zone, element.zone)
            if element.children:
                digest = (
                    xxh3_64_intdigest(f"{element.tag}{element.children}".encode()) >> 1
                )
                self.subtrees.append((digest, element.first_block, len(self.blocks)))
                self.stack[-1].children.append(digest)
            if element.tag == tag:
                return

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            if self.open_tags["p"]:
                self.close("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self.stack[-1].tag, ()):
                self.close(self.stack[-1].tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and re.search(r"""(?:^|[\s"'])/$""", attributes[-2:])
        ):
            return
        self.started += 1
        relevant_attributes = (
            attributes if re.search("(?i)class|id|role|style", attributes) else ""
        )
        role = _classify_element(
            tag, relevant_attributes, self.started in self.wrappers
        )
        zone = self.stack[-1].zone
        dropped_as = self.stack[-1].dropped_as
        # Some sites wrap the whole page in a form or a misnamed container, and an article's header holds its headline.
        is_wrapped_content = (role, dropped_as) in (
            ("main", "form"),
            ("main", "clutter"),
            ("article", "form"),
        )
        if is_wrapped_content or (
            tag in _HEADING_TAGS
            and not role
            and dropped_as == "header"
            and zone == ContentZone.ARTICLE
        ):
            dropped_as = None
        # By convention, a nested article is a comment on the outer article.
        if role in ("hidden", "clutter") or (
            role == "article" and zone == ContentZone.ARTICLE
        ):
            dropped_as = role
        elif role in ("form", "header"):
            dropped_as = dropped_as or role
        elif role:
            zone = max(
                zone, ContentZone.ARTICLE if role == "article" else ContentZone.CONTENT
            )
        if tag in _BLOCK_TAGS or tag == "a" or role:
            self.stack.append(
                _Element(
                    tag, zone, dropped_as, len(self.blocks), self.started, tag == "h1"
                )
            )
            self.open_tags[tag] += 1

    def characters(self, zone: ContentZone) -> int:
        return sum(
            len(block)
            for block, block_zone in zip(self.blocks, self.zones, strict=True)
            if block_zone == zone
        )

    def best_zone(self) -> ContentZone:
        """Return the highest-confidence zone that contains text.

        If the content zone has the headline and more text than the articles, those are treated as teasers.
        """
        if self.headline_zone == ContentZone.CONTENT and self.characters(
            ContentZone.CONTENT
        ) > self.characters(ContentZone.ARTICLE):
            return ContentZone.CONTENT
        return max(self.zones, default=ContentZone.PAGE)


def _read(page: str, wrappers: Container[int] = ()) -> _OutlineParser:
    parser = _OutlineParser(wrappers)
    tokens = iter(_MARKUP_PATTERN.split(f"<body>{page}")[1:])
    for _, slash, tag, attributes, text in zip(*[tokens] * 5, strict=True):
        if tag:
            tag = tag.lower()
            if parser.parts and tag in _BLOCK_TAGS:
                parser.end_block()
            if not slash:
                parser.open(tag, attributes)
            elif parser.open_tags[tag] and tag != "body":
                parser.close(tag)
        if text:
            parser.text(text)
    while parser.open_tags["body"]:
        parser.close("body")
    return parser


def parse_outline(page: str) -> Outline:
    """Parse a page, dropping elements marked as boilerplate and link-heavy blocks outside articles.

    A class such as `sidebar-left` may appear on the container of the whole article. If dropped elements contain an
    `h1`, the page is therefore reparsed with them treated as wrappers. That result is used if it has more text in a
    higher-confidence zone.
    """
    parser = _read(page)
    zone = parser.best_zone()
    if parser.dropped_with_headline and zone < ContentZone.ARTICLE:
        retry_parser = _read(page, parser.dropped_with_headline)
        retry_zone = retry_parser.best_zone()
        if retry_zone > zone and retry_parser.characters(
            retry_zone
        ) > parser.characters(zone):
            parser, zone = retry_parser, retry_zone

    block_offsets = [0, *accumulate(block_zone == zone for block_zone in parser.zones)]
    zone_subtrees = [
        (digest, block_offsets[start], block_offsets[end])
        for digest, start, end in parser.subtrees
        if block_offsets[end] - block_offsets[start] == end - start
    ]
    return Outline(
        zone,
        [
            block
            for block, block_zone in zip(parser.blocks, parser.zones, strict=True)
            if block_zone == zone
        ],
        zone_subtrees,
    )
