"""Tests for PII detection and masking. All names, addresses, numbers and secrets are synthetic."""

import re
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from holdercheck.llm import skip_chain
from holdercheck.llm.mention_examples import generate_synthetic_examples
from holdercheck.llm.personal_data import (
    PATTERNS,
    train_default_tagger,
    find_personal_data,
    mask_spans,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows

# Evaluation sentences that are independent of the training data generator. Brackets mark the PII mentions.
ANNOTATED_TEXT = """
    The invoice was approved by Mr. [Haldane] on Tuesday, and [Haldane] will sign it next week.
    Dear [Margaret Oyelaran], thank you for your letter about the Riverside project.
    Please contact [Priya Raman] or [Wei Zhang] if the build fails again.
    Our new office is at [14 Marlow Road], just behind the Central Library.
    [Sarah Lindqvist] was born on [3 April 1987] and grew up in Malmö.
    Set api_key = [9f8e7d6c5b4a39281706f5e4d3c2b1a0] before you start the server.
    The committee met on 12 March 2019 and published its findings in London.
    According to [Tanaka], the results were weaker than the Ministry had hoped.
    I spoke to Dr. [Amara Nwosu] yesterday; she thinks the Pfizer trial will end in June.
    Send the parcel to [221 Baker Street] and ask for Mrs. [Hudson].
    The primary key is the customer number, and the foreign key points to Orders.
    Version 3 of the General Public License was released on 29 June 2007.
    Hi, my name is [Tobias] and I have been using Linux since 2004.
    [Peter Novak] and [Ingrid Solheim] wrote the first draft of the report.
    Log in as admin with password: [Tr0ub4dor&3] and change it at once.
    The Great Barrier Reef stretches for 2300 kilometres along Queensland.
    Patient: [Luis Ferreira], date of birth: [1954-11-02], admitted with chest pain.
    Thanks again for the review, [Kwame], I will push the fix tonight.
    She moved to [Rue Lepic 54] after leaving the Sorbonne.
    The keynote by Prof. [Eleanor Whitcombe] starts at 9 in Hall B.
"""


def mask_texts(spark, texts):
    spans_df = find_personal_data(
        documents(spark, texts).withColumn("spans", F.lit("clash"))
    )
    return [
        text
        for _, text in rows(
            spans_df, "doc_id", mask_spans(F.col("text"), F.col("spans"))
        )
    ]


def test_masks_only_regex_matches_that_pass_validation(spark):
    cases = {
        "😀 write to a.b+c@mail.example.test.": "😀 write to [EMAIL].",
        "hosts 10.0.0.255, 10.0.0.256 and 999.1.1.1.1": "hosts [IP], 10.0.0.256 and 999.1.1.1.1",
        "pay 4111 1111-1111 1111 not 4111111111111112": "pay [CARD] not 4111111111111112",
        "call +1 (202) 555-0100 not +1 555 0100": "call [PHONE] not +1 555 0100",
        "both 1.2.3.4@example.test": "both [EMAIL]",
    }
    assert mask_texts(spark, list(cases)) == list(cases.values())


def test_edge_case_and_very_long_texts_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500_000 + "@",
        "7" * 500_000 + ".1.1 x",
        prose(50_000, 1),
    ]
    assert mask_texts(spark, texts) == texts


def test_context_cue_propagates_to_distant_mentions_only_within_document(spark):
    text_without_cue = (
        f"{prose(300, 1)}. Okonkwo left for Lagos and took OKONKWO's hat."
    )
    texts = [
        f"We met Dr. Okonkwo today, {text_without_cue}",
        text_without_cue,
        "She lives at 12 Quill Street, password: hunter22a7",
    ]
    assert mask_texts(spark, texts) == [
        f"We met Dr. [NAME] today, {prose(300, 1)}. [NAME] left for Lagos and took [NAME] hat.",
        text_without_cue,
        "She lives at [ADDRESS], password: [SECRET]",
    ]


def test_detects_mentions_without_capitals_or_digits():
    cases = {
        "my name is john smith": [("name", "john smith")],
        "password: correcthorse": [("secret", "correcthorse")],
        "We met Dr. Okonkwo today and later okonkwo left.": [
            ("name", "Okonkwo"),
            ("name", "okonkwo"),
        ],
        "Name: 田中": [("name", "田中")],
        "the key is under the mat and the patient was well": [],
    }
    spans_by_doc = skip_chain.tag(pa.array(list(cases)), train_default_tagger())
    for index, (text, mentions) in enumerate(cases.items()):
        assert [
            (kind, text[start:end]) for kind, start, end in spans_by_doc.get(index, [])
        ] == mentions


def test_detects_held_out_mentions_and_skip_edges_improve_recall():
    texts, spans = zip(*generate_synthetic_examples(500, seed=1))
    expected = {
        (index, *span) for index, doc_spans in enumerate(spans) for span in doc_spans
    }

    def predict_spans(tagger):
        return {
            (index, *span)
            for index, doc_spans in skip_chain.tag(pa.array(texts), tagger).items()
            for span in doc_spans
        }

    tagger = train_default_tagger()
    linear_chain_tagger = replace(
        tagger, potentials=tagger.potentials * [[[1]], [[1]], [[0]]]
    )
    predicted = predict_spans(tagger)
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))
    assert len(predict_spans(linear_chain_tagger) & expected) < 0.8 * len(expected)


def test_precision_and_recall_on_hand_annotated_sentences():
    expected, texts = set(), []
    for index, line in enumerate(ANNOTATED_TEXT.strip().splitlines()):
        texts.append(re.sub(r"[][]", "", line.strip()))
        matches = enumerate(re.finditer(r"\[.*?\]", line.strip()))
        expected |= {
            (index, match.start() - 2 * n_preceding, match.end() - 2 * n_preceding - 2)
            for n_preceding, match in matches
        }
    spans_by_doc = skip_chain.tag(pa.array(texts), train_default_tagger())
    predicted = {
        (index, start, end)
        for index, spans in spans_by_doc.items()
        for _, start, end in spans
    }
    assert len(predicted & expected) >= 0.85 * len(predicted)
    assert len(predicted & expected) >= 0.75 * len(expected)


def test_labels_are_independent_of_plain_word_window_size(monkeypatch):
    texts = pa.array([text for text, _ in generate_synthetic_examples(200, seed=2)])
    expected = skip_chain.tag(texts, train_default_tagger())
    monkeypatch.setattr(skip_chain, "_PLAIN_WINDOW", 37)
    assert skip_chain.tag(texts, train_default_tagger()) == expected


def test_context_cue_propagates_across_16_mb_in_bounded_memory():
    filler = " ".join(f"{prose(11, n).capitalize()}." for n in range(2300))
    text = f"We met Dr. Okonkwo today. {' '.join([filler] * 100)} Okonkwo left."
    tagger = train_default_tagger()
    tracemalloc.start()
    spans = skip_chain.tag(pa.array([text]), tagger)[0]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(text) > 16_000_000 and peak_bytes < 200_000_000
    assert spans[-1] == ("name", len(text) - 13, len(text) - 6)


def test_belief_propagation_approximates_exact_marginals():
    tagger = train_default_tagger()
    graph = skip_chain._build_graph(
        pa.array(["dear Zed Quill, Zed and Quill"]), tagger.words
    )
    unary = sum(tagger.weights[:, feature_ids] for feature_ids in graph.features)
    exact = np.zeros(unary.shape)
    for labels in map(np.array, product(range(len(unary)), repeat=6)):
        pairwise_score = sum(
            potential[labels[a], labels[b]].sum()
            for potential, (a, b) in zip(tagger.potentials, graph.edges)
        )
        exact[labels, range(6)] += np.exp(
            float(unary[labels, range(6)].sum() + pairwise_score)
        )
    beliefs, _ = skip_chain._propagate_beliefs(graph, tagger)
    assert np.allclose(
        skip_chain._softmax(beliefs), exact / exact.sum(axis=0), atol=0.1
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    strategies.lists(
        strategies.sampled_from([*"a_@.1 -", "1.", "b.c"]), max_size=30
    ).map("".join)
)
def test_linear_time_regexes_match_reference_regexes(text):
    reference_patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
    }
    for kind, pattern in reference_patterns.items():
        actual = [
            match.span()
            for match in re.finditer(PATTERNS[kind][1], text)
            if kind == "ip" or match[1]
        ]
        assert actual == [match.span() for match in re.finditer(pattern, text)]
