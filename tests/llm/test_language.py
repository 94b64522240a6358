import random
import re
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from holdercheck.llm import language
from holdercheck.llm.language import (
    fit_bloom_filters,
    identify_language,
    keep_known_languages,
)
from tests.llm.corpora import documents, prose
from tests.support import rows

# Ten synthetic languages, more than fit in one byte of the Bloom filter. Each has its own alphabet.
ALPHABETS = {
    f"l{n}": random.Random(n).sample(string.ascii_lowercase, 8) for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    labels = [*ALPHABETS] * 8
    texts = [
        prose(400, seed, letters=ALPHABETS[label]) for seed, label in enumerate(labels)
    ]
    return fit_bloom_filters(
        documents(spark, [*texts, None, "unlabelled"], lang=[*labels, "none", None]),
        sample_documents=6,
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    docs = documents(
        spark,
        [
            prose(15, label, letters=letters).upper()
            for label, letters in ALPHABETS.items()
        ],
    )
    docs = docs.selectExpr("*", "'wrong' AS lang", "'x' AS score")
    predictions = rows(identify_language(docs, filters), "doc_id", "lang_pred", "score")
    assert [label for _, label, _ in predictions] == list(ALPHABETS)
    assert all(0.4 < score <= 1 for _, _, score in predictions)


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, filters):
    docs = documents(
        spark,
        [
            None,
            "",
            "12 ?!",
            "Это совсем другой язык",
            prose(60_000, 1, letters=ALPHABETS["l9"]),
        ],
    )
    predictions = rows(identify_language(docs, filters), "doc_id", "lang_pred", "score")
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0)] * 3 + [
        (filters.languages[0], 0.0)
    ]
    assert rows(keep_known_languages(docs, filters), "doc_id", "lang_pred") == [
        (4, "l9")
    ]


def test_chunked_hashing_does_not_change_scores(spark, filters, monkeypatch):
    docs = documents(
        spark, [prose(count, count, letters=ALPHABETS["l1"]) for count in (1, 30)]
    )
    unchunked = rows(identify_language(docs, filters))
    monkeypatch.setattr(language, "_CHUNK_BYTES", 7)
    assert rows(identify_language(docs, filters)) == unchunked


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark, filters):
    slots = filters.slots.copy()
    slots[0] |= np.random.default_rng(0).random(slots.shape[1]) < 0.95
    docs = documents(spark, [prose(2000, "long", letters=ALPHABETS["l5"])])
    assert rows(
        identify_language(docs, replace(filters, slots=slots)), "lang_pred"
    ) == [("l5",)]


def test_unlabelled_corpus_keeps_texts_with_letters_as_undetermined(spark):
    docs = documents(spark, ["words", "1"], lang=[None, None])
    assert rows(
        keep_known_languages(docs, fit_bloom_filters(docs)), "doc_id", "lang_pred"
    ) == [(0, "und")]


def count_ngrams(text):
    padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
    return Counter(
        padded[start : start + order]
        for order in language.NGRAM_ORDERS
        for start in range(len(padded) - order + 1)
    )


def test_scores_approximate_exact_ngram_sets_regardless_of_vocabulary_size(spark):
    training_texts = {
        "rich": prose(60_000, 0, letters=string.ascii_lowercase),
        "poor": prose(3000, 0, letters="abcdef"),
    }
    ngram_counts = {label: count_ngrams(text) for label, text in training_texts.items()}
    totals = {label: counts.total() for label, counts in ngram_counts.items()}
    filters = fit_bloom_filters(
        documents(spark, list(training_texts.values()), lang=list(training_texts))
    )
    assert (
        len(ngram_counts["rich"]) > 300_000
        and filters.false_positive_rates().max() < 0.02
    )

    def exact_score(text, label):
        def is_known(ngram):
            return (
                4 * ngram_counts[label][ngram] / totals[label]
                >= max(
                    ngram_counts[lang][ngram] / totals[lang] for lang in ngram_counts
                )
                > 0
            )

        return (
            sum(count for ngram, count in count_ngrams(text).items() if is_known(ngram))
            / count_ngrams(text).total()
        )

    texts = [
        training_texts["rich"][-3000:],
        prose(400, 1, letters=string.ascii_letters),
        prose(400, 1, letters="abcdef,"),
    ]
    for doc_id, label, score in rows(
        identify_language(documents(spark, texts), filters).drop("text")
    ):
        expected_label = max(
            training_texts, key=lambda candidate: exact_score(texts[doc_id], candidate)
        )
        assert (label, score) == (
            expected_label,
            pytest.approx(exact_score(texts[doc_id], expected_label), abs=0.01),
        )
