"""Parse an HTML page into blocks of visible text, each annotated with its markup context."""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from holdercheck.llm.html_tags import decode_entities, parse_tag, tokenize_html

# Page zones. FURNITURE is boilerplate, and higher values identify the article content more precisely.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# A class or id with a boilerplate keyword marks boilerplate only if its remaining words are all neutral.
# Any other word, as in "related-work", downgrades it to a hint.
_NEUTRAL_KEYWORDS = frozenset(
    """area article articles bar block body bottom box buttons container content entry item links list main page panel
    post posts reader section site slot stories text thread top unit user wrap wrapper""".split()
)
_DESCRIPTIVE_PREFIXES = frozenset("category has no tag with".split())

# Most tags repeat, so parsed tags are cached. These limit the number of entries and the length of a cached tag.
_KNOWN_TAGS, _SHORT_TAG = 20_000, 200


class Block(NamedTuple):
    """A block of visible text. ``path`` holds the tag names of the block's parent and its own element.

    ``parent``, ``region`` and ``hint`` are element ids, unique within a page, with 0 meaning none. ``region`` is the
    nearest ``<article>`` or ``<main>``, and ``hint`` is the nearest element whose class or id suggests boilerplate.
    """

    text: str
    path: str
    parent: int
    zone: int
    region: int
    hint: int
    is_link: bool


class _TagInfo(NamedTuple):
    """A parsed and classified tag. ``is_furniture`` marks definite boilerplate and ``hints`` possible boilerplate."""

    name: str
    opens: bool
    closes: bool
    is_block: bool
    is_main: bool
    is_furniture: bool
    hints: bool
    unseen: bool


def _classify_attributes(attributes: dict[str, str]) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, has_hint)`` based on an element's class, id and role."""
    has_hint = False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        if (
            _BOILERPLATE_KEYWORDS.intersection(words)
            and words[0] not in _DESCRIPTIVE_PREFIXES
        ):
            if all(
                word in _BOILERPLATE_KEYWORDS or word in _NEUTRAL_KEYWORDS
                for word in words
            ):
                return True, False
            has_hint = True
    return attributes.get("role") in _BOILERPLATE_ROLES, has_hint


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


class _TagCache(dict):
    """Cache of parsed tags, keyed by the text between the angle brackets."""

    def __missing__(self, tag_body: str) -> _TagInfo:
        name, attributes, is_self_closing = parse_tag(tag_body)
        opens = tag_body[0] != "/"
        is_main = name == "main" or attributes.get("role") == "main"
        has_marker, has_hint = (
            (False, False)
            if name in ("html", "body")
            else _classify_attributes(attributes)
        )
        is_boilerplate = has_marker or name in _BOILERPLATE_TAGS
        hidden = name in _NON_TEXT_TAGS or _is_hidden(attributes)
        tag = _TagInfo(
            name,
            opens,
            is_self_closing or not opens,
            name in _BLOCK_TAGS,
            is_main,
            is_boilerplate,
            has_hint,
            hidden,
        )
        if len(tag_body) <= _SHORT_TAG:
            if len(self) >= _KNOWN_TAGS:
                self.clear()
            self[tag_body] = tag
        return tag


_TAG_CACHE = _TagCache()


class _OpenElement:
    """An entry on the stack of open elements, including the context inherited from its ancestors.

    ``place`` is the name, path, id and parent id of the nearest block element. ``setting`` is the zone, region and
    hint of a ``Block``, followed by the id of the nearest boilerplate element.
    """

    __slots__ = ("name", "is_block", "place", "setting", "unseen")

    def __init__(
        self, name: str, is_block: bool, place: tuple, context: tuple, hidden: bool
    ) -> None:
        self.name = name
        self.is_block = is_block
        self.place = place
        self.setting = context
        self.unseen = hidden


class _BlockParser:
    def __init__(self) -> None:
        self._open = [
            _OpenElement("", False, ("", "</>", 0, 0), (UNMARKED, 0, 0, 0), False)
        ]
        self._counts = defaultdict(int)
        self._blocks = []
        self._parts = []
        self._link_chars = 0
        self._elements = 0
        self._page_form = 0

    def read(self, html: str) -> list[tuple[Block, int]]:
        """Return the page's blocks, each paired with the id of its nearest boilerplate element (0 if none)."""
        for text, tag_body in tokenize_html(html):
            if text and not self._open[-1].unseen:
                self._parts.append(
                    text := decode_entities(text) if "&" in text else text
                )
                if self._counts["a"]:
                    self._link_chars += len(text.strip())
            if tag_body:
                tag = _TAG_CACHE[tag_body]
                if tag.opens:
                    self._start(tag)
                if tag.closes:
                    self._end(tag.name, tag.is_block)
        self._end_block()
        return self._blocks

    def _setting(self, tag: _TagInfo) -> tuple[int, int, int, int]:
        (zone, region, hint, boilerplate_id), element_id = (
            self._open[-1].setting,
            self._elements,
        )
        if tag.is_main:
            return (
                (ARTICLE, region, 0, 0) if zone == ARTICLE else (MAIN, element_id, 0, 0)
            )
        if tag.name == "form" and not boilerplate_id:
            self._page_form = element_id
        if tag.name == "article":
            # A nested article is a user comment. Some sites wrap the whole page in one form, so ignore that form.
            boilerplate_id = (
                element_id
                if zone == ARTICLE
                else 0 if boilerplate_id == self._page_form else boilerplate_id
            )
            zone, region = ARTICLE, element_id
        if tag.is_furniture or (
            tag.name == "header" and zone == UNMARKED and not boilerplate_id
        ):
            boilerplate_id = element_id
        return zone, region, element_id if tag.hints else hint, boilerplate_id

    def _end_block(self) -> None:
        if not self._parts:
            return
        text = "".join(self._parts).strip()
        # The plain space is the only printable whitespace character, so isprintable() detects all the others.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            (_, path, _, parent), (zone, region, hint, boilerplate_id) = (
                self._open[-1].place,
                self._open[-1].setting,
            )
            is_link = 2 * self._link_chars > len(text)
            self._blocks.append(
                (Block(text, path, parent, zone, region, hint, is_link), boilerplate_id)
            )
        self._parts, self._link_chars = [], 0

    def _start(self, tag: _TagInfo) -> None:
        name = tag.name
        if tag.is_block:
            self._end_block()
            enclosing_tag = self._open[-1].place[0]
            if enclosing_tag == "p" or (
                enclosing_tag == name and name in _IMPLICITLY_CLOSED_TAGS
            ):
                self._end(enclosing_tag, True)
        if name in _VOID_TAGS:
            if name == "br":
                self._parts.append(" ")
            return
        parent = self._open[-1]
        self._counts[name] += 1
        self._elements += 1
        place = parent.place
        context = self._setting(tag)
        hidden = parent.unseen or tag.unseen
        if tag.is_block:
            place = name, f"<{place[0]}/{name}>", self._elements, place[2]
        else:
            hidden = hidden or context[-1] == self._elements
        self._open.append(_OpenElement(name, tag.is_block, place, context, hidden))

    def _end(self, name: str, is_block: bool) -> None:
        while self._counts[name]:
            if self._open[-1].is_block:
                if not is_block and not self._open[-1].unseen:
                    return
                self._end_block()
            closed_tag = self._open.pop().name
            self._counts[closed_tag] -= 1
            if closed_tag == name:
                return


def _find_content_wrapper(blocks: list[tuple[Block, int]]) -> int:
    """Return the id of an element that is classified as boilerplate but wraps the main content, or 0 if none.

    It must hold most of the page's non-link text, along with either the headline or the only article.
    """
    char_counts = defaultdict(int)
    for block, boilerplate_id in blocks:
        char_counts[boilerplate_id] += 0 if block.is_link else len(block.text)
    largest_id = max(char_counts, key=char_counts.get, default=0)
    if not largest_id or 2 * char_counts[largest_id] <= sum(char_counts.values()):
        return 0
    has_headline = {
        boilerplate_id
        for block, boilerplate_id in blocks
        if block.path.endswith("/h1>")
    } & {0, largest_id} == {largest_id}
    content_ids = {
        boilerplate_id for block, boilerplate_id in blocks if block.zone > UNMARKED
    }
    return (
        largest_id
        if (has_headline and 0 not in content_ids)
        or (largest_id in content_ids and not char_counts[0])
        else 0
    )


def parse_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed. Accepts any string."""
    blocks = _BlockParser().read(html)
    exempt_ids = 0, _find_content_wrapper(blocks)
    return [
        (
            block
            if boilerplate_id in exempt_ids
            else Block(*block[:3], FURNITURE, *block[4:])
        )
        for block, boilerplate_id in blocks
    ]
