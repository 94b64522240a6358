"""Tokenize HTML into text and tags with a single regex that runs in linear time on any input."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

# Elements whose content is not parsed as markup and is never rendered as page text.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|script|style|textarea|title"

_TAG_BODY_PATTERN = r"""(?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+"""
_MARKUP_PATTERN = re.compile(
    rf"""< (?:
        ({_RAW_TEXT_TAGS}) (?=[\s/>]) {_TAG_BODY_PATTERN} (?<!/) > (?: [^<]++ | < (?!/ \1 [\s/>]) )*+
        | (/? [a-z] {_TAG_BODY_PATTERN}) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z) )
        | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(page: str) -> Iterator[tuple[str, str | None]]:
    """Return ``(text, tag_body)`` pairs: a run of undecoded text and the next tag without its angle brackets.

    ``tag_body`` is ``None`` at the end of the page and for comments, declarations and raw text elements such as
    scripts and style sheets.
    """
    tokens = [*_MARKUP_PATTERN.split(page), None, None]
    return zip(tokens[::3], tokens[2::3])


def decode_entities(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    # html.unescape fails on numbers with thousands of digits. Truncating them is safe because they all decode to
    # the replacement character.
    return html.unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def parse_tag(tag_body: str) -> tuple[str, dict[str, str], bool]:
    """Return a tag's lowercase name, its attributes, and whether it is self-closing, as in ``<br/>``."""
    name_match = _TAG_NAME_PATTERN.match(tag_body)
    attributes = {}
    end = name_match.end()
    for match in _ATTRIBUTE_PATTERN.finditer(tag_body, end):
        attributes[match[1].lower()], end = (
            decode_entities(match[2] or match[3] or match[4] or ""),
            match.end(),
        )
    return name_match[1].lower(), attributes, tag_body.endswith("/", end)
