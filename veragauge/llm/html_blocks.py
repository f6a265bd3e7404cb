"""Parse HTML into blocks of visible text, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Matches a comment, declaration or tag (capturing slash, name and attributes), even if unterminated.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Tags grouped by how they are rendered.
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords, grouped by the section type they indicate.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs byline comment commentlist comments consent cookie cookies copyright crumbs cta "
    "disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice overlay pager pagination popular popup promo rail recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
_HEADER_WORDS = set("head header".split())
_CONTENT_WORDS = set("article content entry main post story".split())
# Modifier classes that describe a property of the page, such as "has-sidebar" or "tag-cookies".
_MODIFIER_PATTERN = re.compile(r"(?:has|with|no|is|tag|category)[-_]", re.IGNORECASE)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class SectionType(Enum):
    """The kind of page section inferred from an element's markup."""

    UNSAID = auto()
    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    # Weaker signal: a form or an element with a boilerplate class name may wrap the whole page.
    LIKELY_FURNITURE = auto()


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``box`` is the node itself if block-level, else its nearest block ancestor."""

    tag: str
    classes: str
    part: SectionType
    parent: "Element | None" = None
    box: "Element | None" = None
    depth: int = 0
    unseen: bool = False
    linked: bool = False


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries, with its link density (fraction of link text)."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """A parsed page: its title, plus its elements and text blocks in document order."""

    title: str
    elements: list[Element]
    blocks: list[TextBlock]


def parse_page(html: str) -> Page:
    """Parse an HTML page, repairing unbalanced markup instead of rejecting it."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        slash, name, attributes = markup.groups("")
        tag, position = name.lower(), markup.end()
        if tag and not slash:
            parser.open_element(tag, attributes)
        if slash or attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            parser.close_element(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            parser.add_text(html[markup.end() : position])
    parser.add_text(html[position:])
    parser.end_block()
    return Page(parser.title, parser.elements, parser.blocks)


def _decode_entities(raw_text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))


@lru_cache(4096)
def _infer_section_type(tag: str, role: str, names: str) -> SectionType:
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return SectionType.FURNITURE
    if tag in ("html", "body"):
        return SectionType.UNSAID
    if "main" in (tag, role):
        return SectionType.CONTENT
    semantic_names = " ".join(
        name for name in names.split() if not _MODIFIER_PATTERN.match(name)
    )
    words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(semantic_names)}
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return SectionType.LIKELY_FURNITURE
    if tag == "header" or words & _HEADER_WORDS and tag not in HEADING_TAGS:
        return SectionType.HEADER
    if "article" in (tag, role):
        return SectionType.ARTICLE
    return SectionType.CONTENT if words & _CONTENT_WORDS else SectionType.UNSAID


class _BlockParser:
    def __init__(self):
        self.open = Element("", "", SectionType.UNSAID)
        self.open.box = self.open
        self.open_tags = Counter()
        self.title, self.elements, self.blocks = "", [self.open], []
        self.pieces, self.link_length = [], 0

    def open_element(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                self.open.box.tag == "p"
                or self.open.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close_element(self.open.box.tag)
        if (tag in _BLOCK_TAGS or tag == "br") and not self.open.unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        classes = attrs.get("class", "")
        parent = self.open
        # Ignore heading ids, which only repeat the heading text.
        names = classes if tag in HEADING_TAGS else f"{classes} {attrs.get('id', '')}"
        section_type = _infer_section_type(tag, attrs.get("role", ""), names)
        hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        self.open = element = Element(
            tag, classes, section_type, parent, parent.box, parent.depth + 1
        )
        element.unseen = parent.unseen or hidden or tag in _NON_TEXT_TAGS
        element.linked = parent.linked or tag == "a" and "href" in attrs
        if (
            tag in _BLOCK_TAGS
            or section_type is SectionType.LIKELY_FURNITURE
            and self._between_blocks()
        ):
            element.box = element
        self.open_tags[tag] += 1
        self.elements.append(element)

    def close_element(self, tag: str) -> None:
        target_count = self.open_tags[tag] - 1
        while 0 <= target_count < self.open_tags[tag]:
            if self.open.box is self.open and not self.open.unseen:
                self.end_block()
            self.open_tags[self.open.tag] -= 1
            self.open = self.open.parent

    def add_text(self, raw_text: str) -> None:
        if self.open.tag == "title" and not self.title:
            self.title = " ".join(_decode_entities(raw_text).split())
        elif not self.open.unseen and (self.pieces or raw_text.strip()):
            self.pieces.append(_decode_entities(raw_text))
            if self.open.linked:
                self.link_length += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                TextBlock(text, self.open.box, min(self.link_length / len(text), 1))
            )
        self.pieces, self.link_length = [], 0

    def _between_blocks(self) -> bool:
        """Return whether an inline element opened here is standalone, outside a sentence or code."""
        in_code = self.open_tags["pre"] or self.open_tags["code"]
        return not (self.pieces or in_code or self.open.box.tag == "p")
