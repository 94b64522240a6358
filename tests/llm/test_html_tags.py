"""Tests for HTML tag parsing. All markup is synthetic, and much of it is intentionally malformed."""

import time

import pytest

from holdercheck.llm.html_blocks import parse_blocks
from holdercheck.llm.html_tags import parse_tag


@pytest.mark.parametrize(
    "page, texts",
    [
        ('<p title="a > b">one<p title=\'"\'>two', ["one", "two"]),
        ("<p title=it's>one<p>it's two", ["one", "it's two"]),
        ("1 < 2 <3 and 4 > 3", ["1 < 2 <3 and 4 > 3"]),
        ("a<!-- <p>no --> b<!--> c<!---> d<!-- open <p>", ["a b c d"]),
        ("<!DOCTYPE html><?xml x?>a</ no>b</>c", ["abc"]),
        ("a<SCRIPT>if (1<b) '</scripts><p>'</Script >b", ["ab"]),
        ('a<script src="x"/>b<style>open <p>', ["ab"]),
        ("<titles>a</titles><textarea><p>no</textarea>b", ["ab"]),
        ("&lt;p&gt; &am<b>p; &#65;&#x42;&nbsp;c d", ["<p> &amp; AB c d"]),
        ('a<p class="never closed', ["a"]),
    ],
)
def test_separates_text_from_markup_like_a_browser(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_parses_attributes_in_any_quoting_style():
    attributes = {"id": "a b", "role": "main", "hidden": "", "title": "<"}
    assert parse_tag("""DIV Id = 'a b' role=main hidden title="&lt;"/""") == (
        "div",
        attributes,
        True,
    )
    assert parse_tag("a href=/folder/") == ("a", {"href": "/folder/"}, False)


@pytest.mark.parametrize(
    "scrap",
    ["<", "<a ", '<a b="', "<a b='>", "<!--", "<script ", "<script><", "<a   ", "&#0"],
)
def test_parses_unterminated_markup_in_linear_time(scrap):
    start_time = time.process_time()
    parse_blocks(scrap * 100_000)
    assert time.process_time() - start_time < 5
