"""Extract elements from HTML that is not well-formed XML, where Spark's ``xpath`` functions fail.

Every pattern scans the page token by token from the start, so markup inside a comment, a script or an
attribute value is never mistaken for an element. Possessive quantifiers keep matching time linear in the
page length. Regular expressions cannot track nesting depth, so that is done with ``aggregate``.
"""

from __future__ import annotations

import html
import html.entities
import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdercheck.functions.text import collapse_whitespace

_TAG_TOKEN_PATTERN = r"""(?:[^>=\s]++|=\s*+(?:"[^"]*+"|'[^']*+')|[^>])"""
_TAG_END_PATTERN = rf"{_TAG_TOKEN_PATTERN}*+(?:>|\z)"
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
_TAG_NAME_PATTERN = r"[a-z][\w:-]*+"


def _raw_text_element_pattern(*names: str) -> str:
    """Build a pattern for entire raw-text elements, whose content is not parsed as markup."""
    return "|".join(
        rf"<{name}{_TAG_NAME_END_PATTERN}.*?(?:</{name}\s*>|\z)" for name in names
    )


_MARKUP_PATTERN = rf"<!--.*?(?:-->|\z)|{_raw_text_element_pattern('script', 'style')}|<[/!?]?[a-z]{_TAG_END_PATTERN}"
_RAW_TEXT_PATTERN = _raw_text_element_pattern(
    "textarea", "title", "xmp", "iframe", "noembed", "noframes"
)


def _tag_pattern(names: str) -> str:
    return f"<(?:{names}){_TAG_NAME_END_PATTERN}"


def _tokens_until_pattern(stop: str, skip: str = "(?!)") -> str:
    """Build a pattern for all tokens before the first match of ``stop``; a match of ``skip`` counts as one token."""
    return f"(?:[^<]++|(?!{stop})(?:{skip}|{_RAW_TEXT_PATTERN}|{_MARKUP_PATTERN}|<))*+"


def _start_tag_pattern(name: str, attribute: str, value: str) -> str:
    """Build a pattern for the beginning of a start tag whose ``attribute`` matches ``value``."""
    assignment = rf"""(?<=[\s"']){attribute}\s*+=\s*+"""
    return f"{_tag_pattern(name)}(?:(?!{assignment}){_TAG_TOKEN_PATTERN})*+{assignment}(?:{value})"


def _id_tag_pattern(element_id: str, name: str = _TAG_NAME_PATTERN) -> str:
    exact = f"(?-i:{re.escape(element_id)})"
    return _start_tag_pattern(name, "id", rf""""{exact}"|'{exact}'|{exact}(?=[\s>])""")


def _class_tag_pattern(class_name: str) -> str:
    exact = f"(?-i:{re.escape(class_name)})"
    quoted_patterns = [
        rf"{quote}(?:[^{quote}]*?\s)?{exact}(?:\s[^{quote}]*+)?{quote}"
        for quote in "\"'"
    ]
    return _start_tag_pattern(
        _TAG_NAME_PATTERN, "class", "|".join([*quoted_patterns, rf"{exact}(?=[\s>])"])
    )


def has_element(page: Column, element_id: str) -> Column:
    """Check whether the page contains an element with exactly this id."""
    start_pattern = _id_tag_pattern(element_id)
    return page.contains(element_id) & page.rlike(
        rf"(?is)\A{_tokens_until_pattern(start_pattern)}{start_pattern}"
    )


def _extract_inner_html(
    page: Column,
    start_pattern: str,
    tag_name: Column,
    transform_nested: Callable[[Column], Column],
) -> Column:
    """Return the inner HTML of the first element matching ``start_pattern``, or an empty string if there is none.

    The page is split before each start and end tag named ``tag_name``, and the segments are concatenated until the
    depth returns to zero. ``transform_nested`` is applied to segments inside nested elements of that name, at any depth.
    """
    same_tag_pattern = _tag_pattern("/?%1$s")
    segment_pattern = rf"(?is)\G(?:\A{_tokens_until_pattern(start_pattern)})?+({same_tag_pattern}{_TAG_END_PATTERN}{_tokens_until_pattern(same_tag_pattern)})"

    def append_segment(acc: Column, segment: Column) -> Column:
        depth = F.coalesce(acc["depth"], F.lit(0)) + F.when(
            segment.startswith("</"), -1
        ).otherwise(1)
        content = (
            F.when(depth > 1, transform_nested(segment))
            .when(depth == 1, segment)
            .otherwise("")
        )
        next_acc = F.struct(
            depth.alias("depth"), F.concat(acc["html"], content).alias("html")
        )
        return F.when(acc["depth"] == 0, acc).otherwise(next_acc)

    segments = F.regexp_extract_all(page, F.format_string(segment_pattern, tag_name), 1)
    element = F.aggregate(
        segments, F.expr("named_struct('depth', int(NULL), 'html', '')"), append_segment
    )["html"]
    return F.regexp_replace(element, rf"\A<{_TAG_END_PATTERN}", "")


def extract_first_by_class(page: Column, class_name: str) -> Column:
    """Return the inner HTML of the first element with this class, or an empty string if there is none."""
    start_pattern = _class_tag_pattern(class_name)
    tag_name = F.regexp_extract(
        page, rf"(?is)\A{_tokens_until_pattern(start_pattern)}<({_TAG_NAME_PATTERN})", 1
    )
    return F.when(
        page.contains(class_name),
        _extract_inner_html(page, start_pattern, tag_name, lambda segment: segment),
    ).otherwise("")


def extract_first_row_cells(page: Column, table_id: str) -> Column:
    """Return the inner HTML of each ``td`` in the first body row of the first table with this id.

    As in a browser, ``tbody`` and the end tags of rows and cells may be omitted. Nested tables are reduced
    to their text.
    """

    def mask_markup(segment: Column) -> Column:
        return F.regexp_replace(segment, f"(?is){_MARKUP_PATTERN}", "<wbr>")

    table_html = _extract_inner_html(
        page, _id_tag_pattern(table_id, "table"), F.lit("table"), mask_markup
    )
    header_footer_pattern = f"{_tag_pattern('thead|tfoot')}{_tokens_until_pattern(_tag_pattern('/thead|/tfoot|tbody'))}"
    row_content_pattern = _tokens_until_pattern(
        _tag_pattern("/?(?:tr|tbody|thead|tfoot)")
    )
    first_row_pattern = rf"(?is)\A{_tokens_until_pattern(_tag_pattern('tr'), header_footer_pattern)}<tr{_TAG_END_PATTERN}({row_content_pattern})"
    next_cell_pattern = rf"(?is)\G{_tokens_until_pattern(_tag_pattern('td'))}<td{_TAG_END_PATTERN}({_tokens_until_pattern(_tag_pattern('/?t[dh]'))})"
    return F.regexp_extract_all(
        F.regexp_extract(table_html, first_row_pattern, 1), F.lit(next_cell_pattern), 1
    )


_ENTITY_PATTERN = r"&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+);?"

# Named entities, plus the numeric references that HTML does not map directly to a code point.
_ENTITY_LOOKUP_JSON = json.dumps(
    {f"&{name}": text for name, text in html.entities.html5.items()}
    | {
        str(code_point): html.unescape(f"&#{code_point};")
        for code_point in (0, *range(0x80, 0xA0))
    }
)

# Legacy entities need no semicolon, even when directly followed by a letter or digit.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html.entities.html5 if not name.endswith(";")),
    key=len,
    reverse=True,
)


def _decode_entity(piece: Column) -> Column:
    code_point = F.coalesce(
        F.regexp_extract(piece, "^&#([0-9]+)", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(piece, r"^&#[xX]0*(\p{XDigit}{1,6});?$", 1), 16, 10
        ).cast("int"),
    )
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    character = F.decode(
        F.unhex(F.lpad(F.hex(F.when(is_valid_code_point, code_point)), 8, "0")),
        "UTF-32",
    )
    entity_map = F.from_json(F.lit(_ENTITY_LOOKUP_JSON), "map<string,string>")
    mapped_text = F.try_element_at(
        entity_map, F.coalesce(code_point.cast("string"), piece)
    )
    legacy_prefix = F.regexp_extract(
        piece, f"^&(?:{'|'.join(_LEGACY_ENTITY_NAMES)})", 0
    )
    legacy_decoded = F.concat(
        F.try_element_at(entity_map, legacy_prefix),
        F.substr(piece, F.length(legacy_prefix) + 1),
    )
    return F.when(
        piece.startswith("&"), F.coalesce(mapped_text, character, legacy_decoded, piece)
    ).otherwise(piece)


def html_to_text(fragment: Column) -> Column:
    """Convert an HTML fragment to text by removing tags, decoding entities and collapsing whitespace."""
    without_tags = F.regexp_replace(fragment, f"(?is){_MARKUP_PATTERN}", "")
    tokens = F.regexp_extract_all(without_tags, F.lit(f"{_ENTITY_PATTERN}|[^&]++|&"), 0)
    decoded = F.array_join(F.transform(tokens, _decode_entity), "")
    return collapse_whitespace(
        F.when(fragment.contains("&"), decoded)
        .when(fragment.contains("<"), without_tags)
        .otherwise(fragment)
    )
