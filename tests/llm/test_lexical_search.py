import math
import random
import re
from collections import Counter, defaultdict

import pytest

from holdercheck.llm.lexical_search import Bm25, search
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, table, words
from tests.support import rows


def terms(text):
    return [
        term.lower()
        for term in re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())
    ]


def reference_search(docs, items, top_k, k1_tenths=20, b_percent=50):
    """Compute brute-force BM25 rankings by scoring every document against every item."""
    term_freqs = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(tf) for _, tf in term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    results = []
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score_term(term, tf):
        length_norm = 100 - b_percent + b_percent * tf.total() * n_docs // n_terms
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))

    for item_id, query_terms in terms_by_item.items():
        scored = [
            (-sum(score_term(term, tf) for term in query_terms & tf.keys()), doc_id)
            for doc_id, tf in term_freqs
        ]
        top_hits = sorted(
            (score, doc_id) for score, doc_id in scored if score and doc_id is not None
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, start=1)
        ]
    return Counter(results)


def make_zipf_texts(count, max_words, seed):
    """Generate Zipf-distributed texts over a small alphabet, so that many terms are substrings of others."""
    rng = random.Random(seed)
    vocabulary = ["a", "ab", "É", "é", "7", *words(300, 0, letters="abAB")]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    samples = (
        rng.choices(vocabulary, weights, k=rng.randint(1, max_words))
        for _ in range(count)
    )
    return [
        "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\0"]) for word in sample
        ).strip()
        for sample in samples
    ]


@pytest.mark.parametrize(
    ("top", "query_bytes"), [(5, 10**8), (1000, 10**8), (5, 20_000)]
)
def test_rankings_match_brute_force_search(spark, top, query_bytes):
    docs = list(enumerate(make_zipf_texts(300, 60, 1) * 2))
    items = list(enumerate(make_zipf_texts(25, 12, 2)))
    result = search(
        documents(spark, docs).repartition(3),
        table(spark, "benchmark", items),
        top,
        Bm25(),
        query_bytes,
    )
    assert Counter(rows(result)) == reference_search(docs, items, top)


def test_supports_custom_bm25_parameters_and_string_ids(spark):
    docs = list(enumerate(make_zipf_texts(50, 30, 3)))
    items = [("first", "ab a"), ("second", "7")]
    queries_df = spark.sql(
        "SELECT * FROM VALUES ('first', 'ab a'), ('second', '7') AS items(item_id, text)"
    )
    result = search(documents(spark, docs), queries_df, 9, Bm25(12, 75))
    assert Counter(rows(result)) == reference_search(docs, items, 9, 12, 75)


def test_handles_nulls_duplicates_ties_and_column_name_collisions(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, "x"),
        (-4, "X!"),
        (-4, "X!"),
        (None, "x x"),
        (40, "xx axe"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "1234 x x"),
        (None, "axe"),
        (None, "byte"),
        (50, "absent"),
    ]
    corpus = documents(spark, docs).selectExpr(
        "*", "1 AS score", "2 AS item_id", "3 AS rank"
    )
    result = rows(
        search(
            corpus,
            table(spark, "benchmark", items).selectExpr(
                "*", "1 AS term", "2 AS doc_id"
            ),
            4,
        )
    )
    assert Counter(result) == reference_search(docs, items, 4)
    assert [doc_id for item_id, _, doc_id, _ in result if item_id == 4] == [
        5,
        -4,
        -4,
        4,
    ]


def test_long_text_is_not_truncated(spark):
    docs = [
        (1, "hay stack " * 400_000 + "needle"),
        (2, "needle " + "y" * 3_000_000 + " hay"),
        (3, "other"),
    ]
    items = [(1, "needle"), (2, "hay y")]
    assert Counter(
        rows(search(documents(spark, docs), table(spark, "benchmark", items)))
    ) == reference_search(docs, items, 50)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "x")]), (["x"], []), ([None, "?"], [(1, "x")])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, texts, items):
    result = search(documents(spark, texts), table(spark, "benchmark", items))
    assert (result.columns, result.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )
