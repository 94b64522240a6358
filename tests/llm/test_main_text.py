"""Tests for main text extraction. The inline pages are synthetic, and some are deliberately malformed."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from holdercheck.llm.html_blocks import FURNITURE, parse_blocks
from holdercheck.llm.main_text import BoilerplateConfig, extract_main_text
from holdercheck.llm.suffix_array import flag_repeated_tokens, build_suffix_array
from tests.llm.corpora import prose, table
from tests.support import rows

COOKIE_NOTICE = "We value your privacy and so we store a great many cookies"
HTML_FRAGMENTS = (
    "<p> </p> <a </a> <b> <li> <![ <!-- <svg> </div> <div> & &# > ' x".split()
)


def run_extraction(spark, pages, *options):
    pages_df = table(
        spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS host", "3 AS blocks"), *options
    )
    return [text for _, text in rows(result_df, "page_id", "text")]


@pytest.mark.parametrize("length", [1, 3, 4, 7])
def test_repeated_token_flags_match_brute_force_search(length):
    rng = np.random.default_rng(length)
    pages = [
        [*rng.integers(0, 3, size).tolist(), 3 + page_id]
        for page_id, size in enumerate([0, 2, 40, 60, 90, 200])
    ]
    page_ngrams = [
        {tuple(page[i : i + length]) for i in range(len(page) - length + 1)}
        for page in pages
    ]

    def is_covered(page, pos, support):
        starts = range(max(pos - length + 1, 0), pos + 1)
        return any(
            sum(tuple(page[start : start + length]) in ngrams for ngrams in page_ngrams)
            >= support
            for start in starts
        )

    page_ids = np.repeat(range(len(pages)), [len(page) for page in pages])
    for support, flags in zip(
        (2, 4), flag_repeated_tokens(np.concatenate(pages), page_ids, length, (2, 4))
    ):
        assert flags.tolist() == [
            is_covered(page, pos, support) for page in pages for pos in range(len(page))
        ]


@pytest.mark.parametrize(
    "kinds, count, depth",
    [(2, 0, 8), (2, 3, 8), (2, 300, 70), (3, 900, 8), (5000, 3000, 13)],
)
def test_suffix_array_matches_naive_sort(kinds, count, depth):
    tokens = np.random.default_rng(count).integers(0, kinds, count).tolist() * 2
    positions, ranks = build_suffix_array(np.array(tokens, np.int64), depth)
    assert positions.tolist() == sorted(
        range(len(tokens)), key=lambda pos: tokens[pos : pos + depth]
    )
    prefixes = [tokens[pos : pos + depth] for pos in positions]
    assert (np.diff(ranks) == 0).tolist() == [
        left == right for left, right in zip(prefixes, prefixes[1:])
    ]


def test_words_differing_in_late_byte_or_byte_order_do_not_collide_across_suffix_arrays(
    spark,
):
    words = [
        "a" * 7,
        "a" * 8,
        "a" * 16,
        "a" * 40 + "b",
        "a" * 40 + "c",
        "a" * 8 + "b" * 8 + "c" * 8,
    ]
    words += ["a" * 8 + "c" * 8 + "b" * 8, "é" * 30, "é" * 30]
    pages = [
        (n, "http://a.test/", f"<p>{f'{word} ' * 12}<p>page{n}")
        for n, word in enumerate(words)
    ]
    result_df = extract_main_text(
        table(spark, "pages", pages), BoilerplateConfig(pages_per_array=1)
    )
    assert rows(result_df, "page_id", "n_repeated") == [
        (n, words.count(word) - 1) for n, word in enumerate(words)
    ]


def test_extracts_article_by_repetition_alone_when_host_spans_multiple_suffix_arrays(
    spark,
):
    def make_page(page_id):
        menu = "".join(
            f"<div>{entry}</div>"
            for entry in ("Home", "News", "Sport", "About us", "Jobs")
        )
        body = f"<div><div>Story{page_id}</div><div>{prose(30, page_id)}</div><div>{prose(9, -page_id - 1)}</div></div>"
        return f"<div>{menu}</div>{body}<div>{COOKIE_NOTICE}</div><div>{prose(12, f'advert {page_id % 2}')}</div>"

    actual = run_extraction(
        spark,
        [(f"http://a.test/{n}", make_page(n)) for n in range(90)],
        BoilerplateConfig(pages_per_array=30),
    )
    assert actual == [
        f"Story{n}\n\n{prose(30, n)}\n\n{prose(9, -n - 1)}" for n in range(90)
    ]


@pytest.mark.parametrize("pages_per_array", [1, 7, 1000])
def test_repeats_are_detected_across_host_regardless_of_suffix_array_size(
    spark, pages_per_array
):
    def make_advert_page(seed):
        return f"<div><p>{prose(30, seed)}</div><div>{prose(12, f'advert {seed % 15}')}</div>"

    def make_notice_page(seed, n_notice_pages):
        return f"<article><p>{prose(30, seed)}<p>{COOKIE_NOTICE * (seed < n_notice_pages)}</article>"

    below_threshold_texts = [
        f"{prose(30, n)}\n\n{COOKIE_NOTICE * (n < 8)}".strip() for n in range(11)
    ]
    cases = [
        *(
            ("http://pairs.test/", make_advert_page(n), prose(30, n), 1)
            for n in range(30)
        ),
        *(
            ("http://most.test/", make_notice_page(n, 8), prose(30, n), int(n < 8))
            for n in [*range(10), 9, 9]
        ),
        *(
            (
                "http://some.test/",
                make_notice_page(n, 8),
                below_threshold_texts[n],
                int(n < 8),
            )
            for n in [*range(11), *range(8)]
        ),
        *[
            (
                "http://copies.test/",
                make_advert_page(0),
                f"{prose(30, 0)}\n\n{prose(12, 'advert 0')}",
                0,
            )
        ]
        * 9,
    ]
    pages_df = table(
        spark, "pages", [(page_id, *case[:2]) for page_id, case in enumerate(cases)]
    ).coalesce(1)
    result_df = extract_main_text(
        pages_df, BoilerplateConfig(pages_per_array=pages_per_array)
    )
    assert rows(result_df, "page_id", "text", "n_repeated") == [
        (page_id, *case[2:]) for page_id, case in enumerate(cases)
    ]


def test_removes_boilerplate_but_keeps_duplicated_articles(spark):
    pages = [
        (
            "http://a.test/",
            f"<article><p>{prose(40, n // 2)}<p>{n}<p>{COOKIE_NOTICE}</article>",
        )
        for n in range(8)
    ]
    mirrors = [
        ("http://b.test/", f"<p>visitor {n}<article>{COOKIE_NOTICE}</article>")
        for n in range(8)
    ]
    assert (
        run_extraction(spark, pages + mirrors)
        == [f"{prose(40, n // 2)}\n\n{n}" for n in range(8)] + [COOKIE_NOTICE] * 8
    )


def test_removes_boilerplate_longer_than_article(spark):
    articles = [prose(9, n % 8) for n in range(10)]
    notice = f"<div>{COOKIE_NOTICE} {prose(60, 'terms')}</div>"
    pages = [
        ("http://a.test/", f"<p>visitor {n}<main><p>{text}{notice}</main>")
        for n, text in enumerate(articles)
    ]
    assert run_extraction(spark, pages) == articles


def test_handles_single_duplicate_and_empty_pages(spark):
    single_page = f"""<html><head><title>Tab</title><style>p {{}}</style><body class="has-sidebar"><header>Site</header>
        <form><nav>Menu</nav><article><header><h1>Caf&eacute; &amp;amp; bar</h1></header><script>"</p>"</script>
        <p>One <b>bo</b>ld\n\t line<br>on.<!-- no --><p hidden>Hidden<div class="ad-slot">Buy</div>
        <ul><li>First<li>Second</ul><section id="comments"><article>Nice!</article></section></article></form>
        <aside>Also read</aside><footer>{COOKIE_NOTICE}"""
    pages = [
        ("http://a.test/", single_page),
        (None, None),
        ("", ""),
        (None, "<nav>Menu</nav>"),
        *[("x", COOKIE_NOTICE)] * 2,
    ]
    article = "Café &amp; bar\n\nOne bold line on.\n\nFirst\n\nSecond"
    assert run_extraction(spark, pages) == [
        article,
        "",
        "",
        "",
        COOKIE_NOTICE,
        COOKIE_NOTICE,
    ]


def test_wrapper_teaser_and_comment_markup_does_not_exclude_main_content(spark):
    story = prose(60, "story")
    extra = prose(20, "more")
    aside = prose(25, "aside")
    full_story = f"{story}\n\n{extra}"
    cases = {
        f'<p>{aside}<div class="sidebar-right"><main><article><p>{story}': story,
        f'<div class="sidebar"><article><p>{story}': story,
        f'<article class="post comments-open"><p>{story}<p>{extra}</article>': full_story,
        f'<div class="content sidebar-left"><p>{story}<p>{extra}</div><div class="sidebar-right"><p>{aside}': full_story,
        f"<form><div><h1>{extra}</h1><p>{story}</div><footer>{aside}": f"{extra}\n\n{story}",
        f'<article><p>{story}<section id="related-work"><p>{extra}</section></article>': full_story,
        f'<article><p>{story}<ul class="related-reading"><li><a>{extra}</a></ul></article>': story,
        f"<div><article>{aside}</article></div><main><p>{story}<p>{extra}</main>": full_story,
        f'<article><p>{extra}</article><div id="discussion"><article>{story}</article></div>': extra,
        f'<article><p>{story}</article><div id="voices"><article>{aside}</article></div>': story,
        f'<div class="ad">{aside}</div><article></article>': "",
    }
    assert run_extraction(
        spark, [(f"http://{n}.test/", page) for n, page in enumerate(cases)]
    ) == list(cases.values())


def test_keeps_article_when_pages_differ_only_in_view_counter(spark):
    story = prose(60, "story")
    counters = [
        "Viewed {} times",
        "This page was viewed {} times since it first came out",
    ]
    cases = [
        (tag, counter.format(n))
        for tag, counter in zip(("article", "div"), counters)
        for n in range(12)
    ]
    pages = [
        (f"http://{tag}.test/", f"<{tag}><p>{story}<p>{counter}</{tag}>")
        for tag, counter in cases
    ]
    assert run_extraction(spark, pages) == [
        f"{story}\n\n{counter}" for _, counter in cases
    ]


def test_prefers_semantic_element_with_non_repeated_text(spark):
    pages = [
        (
            "http://a.test/",
            f"<article>{prose(50, 'featured')}</article><main>{prose(30, n)}",
        )
        for n in range(2)
    ]
    assert run_extraction(spark, pages) == [prose(30, n) for n in range(2)]


def test_extracts_sample_articles_without_semantic_markup(spark, data_dir):
    def count_article_words(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        return Counter(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    def strip_semantic_markup(page):
        return re.sub(
            r'</?a\b[^>]*>| class="\w+"',
            "",
            re.sub("(</?)(?:article|nav|footer)>", r"\1div>", page),
        )

    pages = pq.read_table(data_dir / "sf0.1" / "pages.parquet").to_pylist()
    host = Counter(page["url"].split("/")[2] for page in pages).most_common(1)[0][0]
    pages = [page for page in pages if page["url"].split("/")[2] == host]
    expected = [count_article_words(page["html"]) for page in pages]
    stripped = [(page["url"], strip_semantic_markup(page["html"])) for page in pages]

    def exact_match_rate(config):
        actual = [
            Counter(text.split()) for text in run_extraction(spark, stripped, config)
        ]
        assert sum(
            (want & got).total() for want, got in zip(expected, actual)
        ) > 0.999 * sum(map(Counter.total, expected))
        return np.mean([want == got for want, got in zip(expected, actual)])

    assert exact_match_rate(BoilerplateConfig(min_cover=2)) == 0
    assert exact_match_rate(BoilerplateConfig()) > 0.9


def test_very_long_page_is_not_truncated(spark):
    paragraphs = [prose(2000, n) for n in range(150)]
    assert run_extraction(
        spark, [("http://a.test/", "<p>".join(["<div>", *paragraphs]))]
    ) == ["\n\n".join(paragraphs)]


def test_stored_text_is_not_shuffled_or_broadcast(spark):
    result_df = extract_main_text(
        table(spark, "pages", [(1, "http://a.test/", COOKIE_NOTICE)])
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("Bucketed: true")[0]
    assert "Broadcast" not in plan


def test_parses_deep_nesting_and_invalid_character_references():
    blocks = parse_blocks(
        f"{'<div>' * 20_000}deep &#{'9' * 5000};{'</div>' * 20_000}<![odd]><footer>end"
    )
    assert [(block.text, block.zone == FURNITURE) for block in blocks] == [
        ("deep �", False),
        ("end", True),
    ]


@settings(database=None, deadline=None, derandomize=True)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_blocks("".join(fragments))
    )
