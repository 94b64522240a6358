"""A skip-chain conditional random field (CRF) for token labelling, vectorized over chunks of texts.

Pairwise potentials connect adjacent tokens, and connect each token to the next similar token in its text at any
distance (Sutton and McCallum, "Collective segmentation and labeling of distant entities in information
extraction", 2004). The graph has cycles, so marginals are computed with loopy belief propagation. Every word is a
variable, regardless of case or script. Line breaks and bare punctuation have nothing to mask and are context only.

*Plain* words (no uppercase letter or digit) repeat so often that skip edges between them would reinforce false name
labels, so they have none. Instead they inherit the label of a similar tagged word, without influencing that word.
They have no edges to non-plain words either, so they are labelled in windows, and only the non-plain words need a
single graph for the whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdercheck.llm.batches import (
    TokenizedTexts,
    byte_sizes,
    iter_chunk_slices,
    split_words,
)

Span = tuple[str, int, int]

SWEEPS = 8
_TOLERANCE = 0.01
_LEARNING_RATE, _DECAY = 0.6, 0.004

# Approximate total size of the texts in one graph; texts are never split. Messages take a few hundred bytes per word.
_GRAPH_BYTES = 500_000
_PLAIN_WINDOW = 100_000

# Tokens end at whitespace and after ``=`` and ``:``. A line break is its own token.
_TOKEN_PATTERN = r"\n|[^\x20\x09-\x0D=:]++[=:]?|[=:]"
_PUNCTUATION = "!\"#$%&'()*,.:;<=>?[]`{|}«»‘’“”"

# A word with an uppercase letter or a digit gets the first shape that matches. Non-word tokens have shape 0.
_SHAPE_PATTERNS = [
    r"\p{Lu}\p{Ll}+(?:['’-]?\p{L}+)*|\p{Lu}['’]\p{Lu}\p{Ll}+",
    r"\p{Lu}",
    r"\p{Lu}{2,19}",
    r"(?:19|20)\d\d",
    r"\d{1,5}[a-zA-Z]?",
    r"\d{1,4}[-/.]\d\d?[-/.]\d{1,4}",
    r"[\d.,/+-]+",
    r"[\w+/.-]{20,}",
    r"\S{6,}",
    r"\S*",
]
# Shape ids for plain words.
_LOWER_CASE = len(_SHAPE_PATTERNS) + 1
_CASELESS = len(_SHAPE_PATTERNS) + 2
_ENDINGS = [",", ".", "!", "?", ":", "=", ";", '"']

# Token attribute columns and feature templates. Each template combines (column, relative offset) pairs.
_WORD, _SHAPE, _ENDING = range(3)
_FEATURE_TEMPLATES = [
    *([(_WORD, offset), (_SHAPE, 0)] for offset in (-3, -2, -1, 0, 1, 2)),
    *([(_WORD, offset), (_SHAPE, offset)] for offset in (-2, -1, 1, 2)),
    [(_WORD, -1), (_ENDING, -1)],
    [(_WORD, -2), (_SHAPE, -1)],
    [(_SHAPE, -1), (_ENDING, -1), (_SHAPE, 0)],
    [(_SHAPE, 0), (_ENDING, 0), (_SHAPE, 1)],
    [(_SHAPE, 0)],
]

# Edge kinds: adjacent tokens, adjacent tokens separated by punctuation, and similar tokens (skip edges).
_NUM_EDGE_KINDS = 3

# Maximum distance a message propagates along a chain. Windows with this overlap give the same labels as the full graph.
_MARGIN = 2 * _NUM_EDGE_KINDS * SWEEPS


class _TokenAttributes(NamedTuple):
    """A chunk's tokens, with the attribute columns and similarity id (``likeness``) of each distinct token."""

    words: TokenizedTexts
    columns: np.ndarray
    likeness: np.ndarray
    sizes: list[int]


class _FactorGraph(NamedTuple):
    """A chunk's variables: their token and text indices, their active features, and the edges of each kind.

    ``unknown`` flags out-of-vocabulary words, which have no word-specific features.
    """

    tokens: np.ndarray
    texts: np.ndarray
    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]
    unknown: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A CRF model. ``weights`` has one row per label, where 0 is the outside label and ``i + 1`` is ``kinds[i]``."""

    kinds: Sequence[str]
    words: Sequence[str]
    weights: np.ndarray
    potentials: np.ndarray


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    for delimiter, replacement in (("=", "= "), (":", ": "), ("\n", " ¶ ")):
        texts = pc.replace_substring(texts, delimiter, replacement)
    return split_words(texts)


def _first_match_index(masks: Sequence[pa.Array]) -> np.ndarray:
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        range(1, len(masks) + 1),
    )


def _column_cardinalities(known_words: Sequence[str]) -> list[int]:
    return [len(known_words) + 1, _CASELESS + 1, len(_ENDINGS) + 1]


def _extract_token_attributes(
    texts: pa.Array, known_words: Sequence[str]
) -> _TokenAttributes:
    """Compute the attributes of each distinct token. The last entry is padding for positions outside a text."""
    words = _tokenize(texts)
    trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
    columns = np.zeros((3, len(trimmed) + 1), np.int32)
    word_ids = pc.index_in(pc.utf8_lower(trimmed), pa.array(known_words, pa.string()))
    columns[_WORD, :-1] = word_ids.fill_null(-1).to_numpy() + 1
    columns[_ENDING, :-1] = _first_match_index(
        [pc.ends_with(words.vocabulary, ending) for ending in _ENDINGS]
    )

    classes = _first_match_index(
        [
            pc.match_substring_regex(trimmed, pattern)
            for pattern in (r"[\p{Lu}0-9]", r"\p{Lo}", "[^¶]")
        ]
    )
    columns[_SHAPE, :-1] = np.array([0, 0, _CASELESS, _LOWER_CASE])[classes]
    trimmed, non_plain = pc.replace_substring_regex(
        trimmed, "['’][sS]$", ""
    ), np.flatnonzero(classes == 1)
    non_plain_words = trimmed.take(non_plain)
    columns[_SHAPE, non_plain] = _first_match_index(
        [
            pc.match_substring_regex(non_plain_words, f"^(?:{shape})$")
            for shape in _SHAPE_PATTERNS
        ]
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(pc.utf8_lower(trimmed), "NFD"), r"\p{Mn}", ""
    )
    return _TokenAttributes(
        words,
        columns,
        normalized.dictionary_encode().indices.to_numpy(),
        _column_cardinalities(known_words),
    )


def _build_graph(texts: pa.Array, known_words: Sequence[str]) -> _FactorGraph:
    attributes = _extract_token_attributes(texts, known_words)
    return _build_subgraph(
        attributes, np.flatnonzero(attributes.columns[_SHAPE][attributes.words.codes])
    )


def _build_subgraph(
    attributes: _TokenAttributes, positions: np.ndarray
) -> _FactorGraph:
    """Build the variables for the tokens at ``positions`` and the edges between them."""
    words, columns, similarity_ids, cardinalities = attributes
    text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
    token_idx = positions - words.offsets[text_idx]
    remaining = words.offsets[text_idx + 1] - positions

    @cache
    def get_neighbour_columns(offset: int) -> np.ndarray:
        codes = words.codes.take(positions + offset, mode="clip")
        codes[token_idx < -offset if offset < 0 else remaining <= offset] = -1
        return columns.take(codes, axis=1)

    def get_attribute(column: int, offset: int) -> np.ndarray:
        return get_neighbour_columns(offset)[column]

    features = np.empty((len(_FEATURE_TEMPLATES), len(positions)), np.int32)
    base_id = 0
    for feature_ids, template in zip(features, _FEATURE_TEMPLATES):
        feature_ids[:] = get_attribute(*template[0])
        for column, offset in template[1:]:
            feature_ids *= cardinalities[column]
            feature_ids += get_attribute(column, offset)
        feature_ids += base_id
        base_id += math.prod(cardinalities[column] for column, _ in template)

    group_keys = text_idx * len(similarity_ids) + similarity_ids[words.codes[positions]]
    is_plain = get_attribute(_SHAPE, 0) >= _LOWER_CASE
    # Similar adjacent tokens get only a skip edge. Two edges would form a cycle in which messages reinforce themselves.
    # Plain words connect only to each other; otherwise a name label would spread into the text that follows it.
    adjacent = np.flatnonzero(
        (np.diff(positions) == 1)
        & (np.diff(text_idx) == 0)
        & (np.diff(group_keys) != 0)
        & ~np.diff(is_plain)
    )
    has_punctuation = get_attribute(_ENDING, 0)[adjacent] > 0
    order = np.flatnonzero(~is_plain)[np.argsort(group_keys[~is_plain], kind="stable")]
    skips = np.flatnonzero(np.diff(group_keys[order]) == 0)
    edges = [
        (adjacent[mask], adjacent[mask] + 1)
        for mask in (~has_punctuation, has_punctuation)
    ] + [(order[skips], order[skips + 1])]
    return _FactorGraph(
        token_idx, text_idx, features, edges, get_attribute(_WORD, 0) == 0
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    probs = scores - scores.max(axis=0)
    np.exp(probs, out=probs)
    return np.divide(probs, probs.sum(axis=0), out=probs)


def _propagate_beliefs(
    graph: _FactorGraph, tagger: Tagger
) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Return each variable's log belief and, per edge kind, the log messages sent to both endpoints."""
    beliefs = np.zeros((len(tagger.weights), len(graph.tokens)), tagger.weights.dtype)
    for feature_ids in graph.features:
        beliefs += tagger.weights.take(feature_ids, axis=1)
    messages = [
        [np.zeros((len(beliefs), len(nodes)), beliefs.dtype) for nodes in endpoints]
        for endpoints in graph.edges
    ]
    # Resend a message only if its source's belief has changed, so ordinary prose is skipped once it converges.
    last_updated = np.zeros(len(graph.tokens), np.int16)
    step = 0
    for _ in range(SWEEPS):
        for endpoints, edge_messages, potential in zip(
            graph.edges, messages, np.exp(tagger.potentials)
        ):
            for source, transition in ((0, potential.T), (1, potential)):
                step += 1
                stale = np.flatnonzero(
                    last_updated[endpoints[source]] >= step - 2 * _NUM_EDGE_KINDS
                )
                cavity_beliefs = beliefs.take(
                    endpoints[source][stale], axis=1
                ) - edge_messages[source].take(stale, axis=1)
                new_messages = np.log(transition @ _softmax(cavity_beliefs))
                targets = endpoints[1 - source][stale]
                deltas = new_messages - edge_messages[1 - source].take(stale, axis=1)
                for label in range(len(beliefs)):
                    np.add.at(beliefs[label], targets, deltas[label])
                    edge_messages[1 - source][label][stale] = new_messages[label]
                last_updated[targets[np.abs(deltas).max(axis=0) > _TOLERANCE]] = step
    return beliefs, messages


def _predict_labels(attributes: _TokenAttributes, tagger: Tagger) -> np.ndarray:
    """Return the most likely label for each token.

    Labels that propagate along skip edges are also copied to plain repeats of the tagged word, except for known
    words whose weights favour the outside label.
    """
    words = attributes.words
    shapes = attributes.columns[_SHAPE].astype(np.int8)[attributes.words.codes]
    non_plain = np.flatnonzero((shapes > 0) & (shapes < _LOWER_CASE))
    plain = np.flatnonzero(shapes >= _LOWER_CASE)
    labels = np.zeros(len(shapes), np.int16)
    labels[non_plain] = _propagate_beliefs(
        _build_subgraph(attributes, non_plain), tagger
    )[0].argmax(axis=0)
    windows = [
        slice(start, start + _PLAIN_WINDOW)
        for start in range(0, len(plain), _PLAIN_WINDOW)
    ]
    for window in windows:
        padded_start = max(window.start - _MARGIN, 0)
        beliefs, _ = _propagate_beliefs(
            _build_subgraph(attributes, plain[padded_start : window.stop + _MARGIN]),
            tagger,
        )
        labels[plain[window]] = beliefs[
            :, window.start - padded_start : window.stop - padded_start
        ].argmax(axis=0)

    def get_group_keys(positions: np.ndarray) -> np.ndarray:
        text_ids = np.searchsorted(words.offsets, positions, side="right")
        return (
            text_ids * len(attributes.likeness)
            + attributes.likeness[words.codes[positions]]
        )

    is_propagated = np.diagonal(_softmax(tagger.potentials[-1].T)) > 0.5
    tagged = np.flatnonzero((labels > 0) & is_propagated[labels])
    tagged_keys, first_idx = np.unique(get_group_keys(tagged), return_index=True)
    for window in windows:
        repeats = plain[window][np.isin(get_group_keys(plain[window]), tagged_keys)]
        graph = _build_subgraph(attributes, repeats)
        candidate_labels = labels[tagged[first_idx]][
            np.searchsorted(tagged_keys, get_group_keys(repeats))
        ]
        word_features = graph.features[
            _FEATURE_TEMPLATES.index([(_WORD, 0), (_SHAPE, 0)])
        ]
        is_accepted = graph.unknown | (
            tagger.weights[candidate_labels, word_features]
            >= tagger.weights[0, word_features]
        )
        labels[repeats[is_accepted]] = candidate_labels[is_accepted]
    return labels


def _place(token: re.Match) -> tuple[int, int]:
    """Return a token's start and end offsets, excluding surrounding punctuation."""
    start = token.end() - len(token[0].lstrip(_PUNCTUATION))
    return start, start + len(token[0].strip(_PUNCTUATION))


def _token_offsets(text: str) -> list[tuple[int, int]]:
    return [_place(token) for token in re.finditer(_TOKEN_PATTERN, text)]


def _tag_chunk(texts: pa.Array, tagger: Tagger) -> dict[int, list[Span]]:
    attributes = _extract_token_attributes(texts, tagger.words)
    labels = _predict_labels(attributes, tagger)
    offsets = attributes.words.offsets
    tagged = np.flatnonzero(labels)
    spans = {}
    previous = None
    for token_idx, text_idx in zip(
        tagged.tolist(), (np.searchsorted(offsets, tagged, side="right") - 1).tolist()
    ):
        if text_idx not in spans:
            content = texts[text_idx].as_py()
            spans[text_idx], tokens, cursor = (
                [],
                re.finditer(_TOKEN_PATTERN, content),
                offsets[text_idx],
            )
        (start, end), cursor = (
            _place(next(islice(tokens, token_idx - cursor, None))),
            token_idx + 1,
        )
        kind = tagger.kinds[labels[token_idx] - 1]
        spans[text_idx].append(
            (
                kind,
                (
                    spans[text_idx].pop()[1]
                    if previous == (text_idx, token_idx - 1, kind)
                    else start
                ),
                end,
            )
        )
        ends_sentence = end - start > 2 and content[end : end + 1] in ".!?"
        previous = None if ends_sentence else (text_idx, token_idx, kind)
    return spans


def tag(texts: pa.Array, tagger: Tagger) -> dict[int, list[Span]]:
    """Return ``(kind, start, end)`` spans by text index, omitting texts without any. Offsets are in code points."""
    chunks = iter_chunk_slices(byte_sizes(texts), _GRAPH_BYTES)
    return {
        chunk.start + index: spans
        for chunk in chunks
        for index, spans in _tag_chunk(texts[chunk], tagger).items()
    }


def _iter_labelled_graphs(
    examples: Sequence[tuple[str, Sequence[Span]]], tagger: Tagger, size: int
) -> Iterator[tuple[_FactorGraph, np.ndarray]]:
    """Yield the graph for each batch of examples, with its gold labels as one-hot columns."""
    for batch_start in range(0, len(examples), size):
        texts, spans = zip(*examples[batch_start : batch_start + size])
        graph, offsets = _build_graph(pa.array(texts), tagger.words), [
            _token_offsets(text) for text in texts
        ]
        labels = []
        for text_idx, token_idx in zip(graph.texts, graph.tokens):
            kinds = (
                kind
                for kind, start, end in spans[text_idx]
                if start <= offsets[text_idx][token_idx][0] < end
            )
            labels.append(next((tagger.kinds.index(kind) + 1 for kind in kinds), 0))
        yield graph, np.eye(len(tagger.weights))[:, labels]


def _compute_gradients(
    graph: _FactorGraph, gold_labels: np.ndarray, tagger: Tagger
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients for the weights and the potentials: observed minus expected counts."""
    beliefs, messages = _propagate_beliefs(graph, tagger)
    feature_ids = graph.features.ravel()
    n_features = tagger.weights.shape[1]
    weight_grads = [
        np.bincount(feature_ids, np.tile(error, len(_FEATURE_TEMPLATES)), n_features)
        for error in gold_labels - _softmax(beliefs)
    ]
    potential_grads = []
    for endpoints, edge_messages, potential in zip(
        graph.edges, messages, np.exp(tagger.potentials)
    ):
        left, right = (
            _softmax(beliefs[:, nodes] - message)
            for nodes, message in zip(endpoints, edge_messages)
        )
        expected = potential * (
            left / (left * (potential @ right)).sum(axis=0) @ right.T
        )
        potential_grads.append(
            gold_labels[:, endpoints[0]] @ gold_labels[:, endpoints[1]].T - expected
        )
    return np.array(weight_grads), np.array(potential_grads)


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    min_texts: int = 8,
    epochs: int = 3,
    batch_size: int = 100,
) -> Tagger:
    """Train a tagger with AdaGrad on annotated texts, which must fit in memory.

    Words that occur in at least ``min_texts`` texts become features.
    """
    doc_freq = Counter(
        word
        for text, _ in examples
        for word in {text[start:end].lower() for start, end in _token_offsets(text)}
    )
    words = sorted(
        word
        for word, count in doc_freq.items()
        if count >= min_texts and not word.isdigit()
    )
    kinds = sorted({span[0] for _, spans in examples for span in spans})
    cardinalities = _column_cardinalities(words)
    n_labels = len(kinds) + 1
    n_features = sum(
        np.prod([cardinalities[column] for column, _ in template])
        for template in _FEATURE_TEMPLATES
    )
    parameters = np.zeros((n_labels, n_features), np.float32), np.zeros(
        (_NUM_EDGE_KINDS, n_labels, n_labels), np.float32
    )
    tagger = Tagger(kinds, words, *parameters)
    accumulators = [np.ones_like(param) for param in parameters]
    for graph, gold_labels in (
        list(_iter_labelled_graphs(examples, tagger, batch_size)) * epochs
    ):
        for param, accumulator, gradient in zip(
            parameters, accumulators, _compute_gradients(graph, gold_labels, tagger)
        ):
            gradient -= _DECAY * param
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return tagger
