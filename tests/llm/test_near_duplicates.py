import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdercheck.llm import near_duplicates
from holdercheck.llm.near_duplicates import find_duplicate_groups
from holdercheck.llm.parity_sketch import (
    ShingleSets,
    SimilarityConfig,
    build_bit_sketches,
    build_cell_sketches,
    build_shingle_sets,
)
from holdercheck.llm.passage_buckets import bucket_by_passages
from holdercheck.operators import joins
from tests.llm.corpora import documents, prose, words
from tests.support import rows


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def find_similar_text_pairs(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
    ]


def find_connected_components(count, edges):
    component_ids = np.arange(count)
    for a, b in edges:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids[component_ids == high] = low
    return component_ids.tolist()


def find_similar_set_pairs(sets):
    """Return all index pairs with Jaccard similarity of at least 0.75, using an incidence matrix product."""
    column_by_element = {
        element: column for column, element in enumerate(set().union(*sets))
    }
    incidence = np.zeros((len(sets), len(column_by_element)), np.float32)
    for row, elements in zip(incidence, sets):
        row[[column_by_element[element] for element in elements]] = 1
    intersection_sizes = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    return np.argwhere(
        np.triu(7 * intersection_sizes >= 3 * (sizes + sizes[:, None]), 1)
    ).tolist()


@pytest.fixture
def formed(monkeypatch):
    """Record the number of distinct candidate pairs in each pass of the similarity join."""
    pair_counts = []
    original_plausible = near_duplicates._plausible

    def plausible_spy(pairs, similarity):
        pair_counts.append(pairs.select("a.doc_id", "b.doc_id").distinct().count())
        return original_plausible(pairs, similarity)

    monkeypatch.setattr(near_duplicates, "_plausible", plausible_spy)
    return pair_counts


def make_borderline_texts():
    """Return prefixes across size bands, a chain of overlapping texts, edited copies and mostly-boilerplate texts."""
    rng, base_words, texts = random.Random(0), words(420, "base"), []
    texts += [
        base_words[:size]
        for size in (1, 4, 5, 6, 7, 8, 12, 76, 100, 132, 175, 196, 260, 420)
    ]
    texts += [
        words(400, "chain")[start : start + 74]
        for start in (*range(0, 150, 10), 151, 161)
    ]
    for _ in range(120):
        tokens = words(110, "copied")
        for pos in rng.sample(range(110), rng.randint(0, 5)):
            tokens[pos] = str(rng.random())
        texts.append(tokens)
    texts += [words(40, "boilerplate") + words(5 + n % 12, n) for n in range(60)]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


def test_sketches_have_no_false_negatives():
    texts = make_borderline_texts()
    sets = build_shingle_sets(pa.array(texts), 5)
    bit_sketches = build_bit_sketches(sets).view(np.uint64)
    cell_sketches = build_cell_sketches(sets, SimilarityConfig())
    for a, b in find_similar_text_pairs(texts):
        assert np.bitwise_count(bit_sketches[a] ^ bit_sketches[b]).sum() <= len(
            shingles(texts[a]) ^ shingles(texts[b])
        )
        assert any(
            len(
                np.intersect1d(x.signatures[x.owners == a], y.signatures[y.owners == b])
            )
            > max(x.spare[a], y.spare[b])
            for x in cell_sketches
            for y in cell_sketches
        )


def test_similar_sets_in_a_single_cell_are_candidates():
    sketch, _ = build_cell_sketches(
        ShingleSets(np.array([1, 2, 4, 1, 2, 4, 8], np.uint64), np.array([0, 3, 7])),
        SimilarityConfig(),
    )
    assert len(
        np.intersect1d(
            sketch.signatures[sketch.owners == 0], sketch.signatures[sketch.owners == 1]
        )
    ) > max(sketch.spare)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_MEMBERS", 7)
    texts = make_borderline_texts()
    component_ids = find_connected_components(
        len(texts), find_similar_text_pairs(texts)
    )
    actual = rows(
        find_duplicate_groups(documents(spark, texts).repartition(3)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [
        (doc_id, len(shingles(text)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_groups_large_near_duplicate_cluster_with_edge_case_rows(spark):
    text = prose(80, 1)
    edge_case_rows = [
        (None, text),
        (-5, "one"),
        (-5, "one"),
        (-5, "two"),
        (-4, "TWO"),
        (-3, None),
        (-2, " "),
        (-1, " "),
    ]
    docs = documents(
        spark, [*edge_case_rows, *((n, f"{text} {n}") for n in range(3000))]
    )
    docs = docs.selectExpr("*", "1 AS bits", "2 AS digest")
    assert rows(
        find_duplicate_groups(docs).groupBy("component_id", "n_shingles").count()
    ) == [
        (None, 76, 1),
        (-5, 1, 4),
        (-3, 0, 1),
        (-2, 0, 1),
        (-1, 0, 1),
        (0, 77, 3000),
    ]


def test_templates_and_overlapping_clusters_avoid_all_pairs_comparison(spark, formed):
    # A page matches the shortest page (40 unique words) if their combined unique words are at most 1/3 of the template.
    pages = [f"{prose(304, 'template')} {prose(40 + n % 40, n)}" for n in range(600)]
    shared_prefix_texts = [
        f"{prose(304, 'stem')} {prose(55, f'branch {n % 2}')} {n}" for n in range(600)
    ]
    actual = rows(
        find_duplicate_groups(documents(spark, pages + shared_prefix_texts)),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (n, 600 + n % 2 if n >= 600 else 0 if n % 40 <= 20 else n) for n in range(1200)
    ]
    assert sum(formed) < 20 * 1200


def test_shared_paragraphs_yield_few_candidate_pairs_with_broadcast_disabled(
    spark, formed, monkeypatch, record_property
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    rng = random.Random(0)
    paragraph_pool = [prose(60, f"stock {n}") for n in range(40)]
    doc_paragraphs = [rng.sample(paragraph_pool, 6) for _ in range(1900)]
    doc_paragraphs += [
        rng.sample(paragraphs, 5 + n % 2)
        for n, paragraphs in enumerate(doc_paragraphs[:100])
    ]
    texts = [" ".join(paragraphs) for paragraphs in doc_paragraphs]
    component_ids = find_connected_components(
        2000, find_similar_set_pairs([shingles(text) for text in texts])
    )
    assert len(set(component_ids)) <= 1900
    docs = documents(spark, [*enumerate(texts), (1900, texts[1900])])
    assert set(rows(find_duplicate_groups(docs), "doc_id", "component_id")) == set(
        enumerate(component_ids)
    )
    record_property("pairs_by_pass", formed)
    assert sum(formed) < 0.05 * 2000 * 1999 / 2


def test_similar_sets_share_a_passage_bucket(spark):
    rng = random.Random(1)
    passages = [
        {(n, i) for i in range(rng.choice([1, 2, 5, 9, 30]))} for n in range(14)
    ]
    sets = [
        set().union(
            *rng.sample(passages, rng.randint(1, 7)), {("own", n)} if n % 3 else ()
        )
        for n in range(400)
    ]
    shingle_rows = [
        (n, n, len(elements), 1, hash(element))
        for n, elements in enumerate(sets)
        for element in elements
    ]
    shingles_df = spark.createDataFrame(
        shingle_rows,
        "doc_id long, component long, n_shingles long, fewest long, shingle long",
    )
    buckets = [set() for _ in sets]
    for bucket, doc_id in rows(
        bucket_by_passages(
            shingles_df.selectExpr("*", "xxhash64(doc_id) AS text_id"), 75
        )
    ):
        buckets[doc_id].add(bucket)
    similar_pairs = find_similar_set_pairs(sets)
    assert len(similar_pairs) > 400
    assert all(buckets[a] & buckets[b] for a, b in similar_pairs)


def test_rejects_unsupported_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        SimilarityConfig(percent=50)
