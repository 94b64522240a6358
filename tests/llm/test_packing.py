import os
import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from holdercheck.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from holdercheck.llm.queries import TOKENIZER_FILE
from holdercheck.llm.tokens import encode_by_word, select_word_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, get_tokenizer_dir
from tests.support import rows


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(get_tokenizer_dir(), name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *rng.choices(range(1, 9), k=11)]).tolist()
    penalties = dict(zip(positions, rng.choices([0, 3, 12], k=12)))

    def cost(cuts):
        return sum(
            12 - (b - a) + penalties[b] if b - a <= 12 else np.inf
            for a, b in pairwise(cuts)
        )

    all_segmentations = (
        [0, *inner, positions[-1]]
        for count in range(11)
        for inner in combinations(positions[1:-1], count)
    )
    assert cost(find_optimal_cuts(positions, list(penalties.values()), 12)) == min(
        map(cost, all_segmentations)
    )


@settings(database=None, deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text() | strategies.text("aBcéßÿ'., \n1"), min_size=1, max_size=4
    )
)
def test_encode_by_word_matches_tokenizer(tokenizer, texts):
    encoded = encode_by_word(
        tokenizer, select_word_encoder(tokenizer), pa.array(texts), {}
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids, _ in encoded] == expected


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_tokens_in_order(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3000, 1),
        *(". ".join(prose(n % 9, n + m) for m in range(n)) for n in range(30)),
    ]
    records = [(None, "no id"), *enumerate(texts), (99, "twice."), (99, "twice.")]
    docs = documents(spark, records[::-1]).selectExpr("*", "1 AS ids", "2 AS start")
    chunks = pack_documents(
        docs, get_tokenizer_path(name), 2, PackingConfig(length=50, horizon=300)
    ).collect()

    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        for doc_id, text in records
    }
    token_stream = []
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (
            ids
            and ids == expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert (chunk.offset, chunk.doc_tokens) == (
            sequence_lengths[chunk.sequence_id],
            len(expected[chunk.doc_id]),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        token_stream += ids
    assert token_stream == [
        token for doc_id, _ in records for token in expected[doc_id]
    ]
    assert max(sequence_lengths.values()) <= 50


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark):
    docs = documents(spark, ["a b. c d e", "a b c. d e f g. h i j k. l m"])
    chunks_df = pack_documents(
        docs,
        get_tokenizer_path(),
        2,
        PackingConfig(length=12, sentence_penalty=3, forced_penalty=9),
    )
    assert rows(chunks_df, "sequence_id", "doc_id", "start", "length") == [
        (0, 0, 0, 7),
        (1, 1, 0, 9),
        (2, 1, 9, 8),
    ]
    sequences = (
        assemble_sequences(chunks_df, pad_id=1, length=12)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() for row in sequences
    ] == [[1] * 5, [1] * 3, []]
