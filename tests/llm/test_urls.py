"""Tests for URL filtering. All URLs are synthetic."""

from itertools import product

from holdercheck.llm.queries import URL_RULES
from holdercheck.llm.urls import UrlRule, TermBlocklist, classify_urls
from tests.llm.corpora import table
from tests.support import rows


def run_url_filter(spark, urls, columns, *filter_args):
    pages_df = table(spark, "pages", list(enumerate(urls))).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS rule"
    )
    return [
        row[1:]
        for row in rows(classify_urls(pages_df, *filter_args), "page_id", *columns)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/casino?x#y": (
            "a.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.net?to=http://b.net/": ("É.net", "", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(
        spark, cases, ["host", "path", "rule", "verdict"], URL_RULES
    ) == list(cases.values())


def test_blocks_on_one_strict_term_or_multiple_soft_terms(spark):
    cases = {
        "http://a.test/%43asino24": (["casino"], [], "block"),
        "http://cheap-pills.test/": ([], ["cheap", "pills"], "block"),
        "http://a.test/free/free/free": ([], ["free"], "allow"),
        "http://hot.test/live": ([], ["hot", "live"], "allow"),
        "http://sussex.test/specialist/alphabet-winter": ([], [], "allow"),
        "http://a.test/" + "page/" * 50_000 + "warez": (["warez"], [], "block"),
    }
    assert run_url_filter(
        spark, cases, ["strict_terms", "soft_terms", "verdict"]
    ) == list(cases.values())


def test_handles_phrases_empty_blocklists_and_tied_rules(spark):
    urls = ["http://a.test/link_farm", "http://b.test/"]
    tied_rules = [UrlRule("allow", "b.test"), UrlRule("block", "b.test")]
    assert run_url_filter(
        spark, urls, ["verdict"], (), TermBlocklist(["link farm"], {})
    ) == [("block",), ("allow",)]
    assert run_url_filter(
        spark, urls, ["verdict"], tied_rules, TermBlocklist([], {})
    ) == [("allow",), ("block",)]


def test_rules_dataframe_and_rules_list_give_same_results(spark):
    hosts = [
        "net",
        "planet",
        "A.Example.NET",
        "badexample.net",
        "example.com",
        "a.b.c.org",
        ".org",
        "b.test",
        "",
    ]
    paths = ["", "/", "/en", "/en/", "/de/x", "/fr/casino", "/casino"]
    urls = [
        None,
        "",
        *(f"http://{host}{path}" for host, path in product(hosts, paths)),
    ] * 2
    rules = [
        *URL_RULES,
        *URL_RULES,
        UrlRule("allow", "b.test"),
        UrlRule("block", "b.test"),
        UrlRule("block", "c.org", ""),
    ]
    rules_df = spark.createDataFrame(
        [*rules, ("block", None, "/")], "verdict string, host string, path string"
    )
    columns = ["host", "path", "rule", "verdict"]
    assert run_url_filter(spark, urls, columns, rules_df) == run_url_filter(
        spark, urls, columns, rules
    )
    assert run_url_filter(spark, urls, columns, rules_df.limit(0)) == run_url_filter(
        spark, urls, columns
    )


def test_handles_many_rules_for_one_host(spark):
    rules_df = spark.range(200_000).selectExpr(
        "'block' AS verdict", "'a.test' AS host", "concat('/', id, '/') AS path"
    )
    urls = [
        "http://www.a.test/199999/page",
        "http://a.test/200000/",
        "http://b.test/1/",
    ]
    expected = [("a.test/199999/", "block"), (None, "allow"), (None, "allow")]
    assert run_url_filter(spark, urls, ["rule", "verdict"], rules_df) == expected
