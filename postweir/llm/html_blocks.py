"""Splits an HTML page into text blocks annotated with markup features."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class ContentZone(IntEnum):
    """Page region inferred from the enclosing elements, ordered from least to most relevant."""

    UNSEEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by category.
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _word_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_SEMANTIC_TAGS = _word_set("article aside dialog footer form header main menu nav")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords that identify page regions in ``class``, ``id``, ``role`` and ``itemprop``.
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
_MAIN_CONTENT_WORDS = _word_set("article entry post story")
_MAIN_WORDS = _word_set("content main")
# Modifier classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+(?:\d+[a-z]\w*)?|\d\w*|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_TAG_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block-level tags. Depths count enclosing block-level elements."""

    text: str
    link_density: float
    tag: str
    zone: ContentZone
    # Depth of the element that set the zone, and depth of the block itself.
    zone_depth: int
    depth: int
    # Depth of the lowest common ancestor of this block and the previous one.
    shared_depth: int


class _Element(NamedTuple):
    tag: str
    zone: ContentZone
    zone_depth: int
    depth: int
    # Stack index of the innermost block-level element.
    block_index: int
    is_link: bool


def split_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    # HTMLParser can fail on marked sections and on character references with thousands of digits.
    html = _OVERLONG_CHAR_REF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
    )
    truncated_tag = _TAG_START_PATTERN.search(html, html.rfind(">") + 1)
    parser = _BlockParser()
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Tracks open elements and implicitly closes unclosed ones, as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", ContentZone.UNMARKED, 0, 0, 0, False)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        self._shared_depth = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if tag == "br":
            # A single <br> is whitespace; two in a row end the block.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif is_block:
            self._make_room_for(tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return
        parent, index = self._stack[-1], len(self._stack)
        attributes = dict(attrs)
        zone = _classify_zone(tag, attributes, parent)
        depth = parent.depth + is_block
        zone_depth = parent.zone_depth if zone == parent.zone else depth
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        block_index = index if is_block else parent.block_index
        self._stack.append(_Element(tag, zone, zone_depth, depth, block_index, is_link))
        self._places[tag].append(index)

    def handle_endtag(self, tag: str) -> None:
        open_indices = self._places[tag]
        if open_indices:
            element = self._stack[open_indices[-1]]
            parent = self._stack[open_indices[-1] - 1]
            is_formatting = (
                tag not in _BLOCK_TAGS and tag != "a" and element.zone == parent.zone
            )
            if not is_formatting or open_indices[-1] > self._stack[-1].block_index:
                self._close_from(open_indices[-1])
        elif tag == "p" and self._stack[-1].zone != ContentZone.UNSEEN:
            self.end_block()

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if (
            current.zone > ContentZone.UNSEEN
            and current.zone >= self._stack[current.block_index].zone
        ):
            self._parts.append(data)
            self._after_break &= data.isspace()
            if current.is_link:
                self._linked += len("".join(data.split()))

    def end_block(self) -> None:
        """Flush any buffered text into a new block."""
        if words := "".join(self._parts).split():
            tag, zone, zone_depth, depth, *_ = self._stack[self._stack[-1].block_index]
            text = " ".join(words)
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(
                    text, link_density, tag, zone, zone_depth, depth, self._shared_depth
                )
            )
            self._shared_depth = depth
        self._parts, self._linked, self._after_break = [], 0, False

    def _make_room_for(self, tag: str) -> None:
        current = self._stack[-1]
        if current.zone != ContentZone.UNSEEN:
            self.end_block()
        elif self._stack[current.block_index].zone != ContentZone.UNSEEN:
            return
        while True:
            index = self._stack[-1].block_index
            if self._stack[index].tag != "p" and self._stack[
                index
            ].tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close_from(index)

    def _close_from(self, index: int) -> None:
        if (
            index <= self._stack[-1].block_index
            and self._stack[index].zone != ContentZone.UNSEEN
        ):
            self.end_block()
        while len(self._stack) > index:
            self._places[self._stack.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> ContentZone:
    if parent.zone == ContentZone.UNSEEN or tag in _IGNORED_TAGS:
        return ContentZone.UNSEEN
    keywords = {tag} if tag in _SEMANTIC_TAGS else set()
    if attributes and tag not in ("html", "body"):
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return ContentZone.UNSEEN
        # Ignore heading ids, which are generated from the heading text.
        keys = (
            ("class", "role")
            if tag in HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        attr_text = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(key) or "" for key in keys)
        )
        keywords.update(word.lower() for word in _NAME_TOKEN_PATTERN.findall(attr_text))
    if not keywords:
        return parent.zone
    # Some sites wrap the whole page in a form, or name a wrapper after the menu it contains.
    if tag == "main" or attributes.get("role") == "main":
        return max(parent.zone, ContentZone.MAIN)
    if tag == "article" and parent.tag == "form":
        return ContentZone.ARTICLE
    if parent.zone == ContentZone.ARTICLE:
        keywords.discard("header")
    if parent.zone == ContentZone.FURNITURE or keywords & _BOILERPLATE_WORDS:
        return ContentZone.FURNITURE
    if keywords & _MAIN_CONTENT_WORDS:
        return ContentZone.ARTICLE
    return max(parent.zone, ContentZone.MAIN) if keywords & _MAIN_WORDS else parent.zone
