import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from holdercheck.llm import candidate_tiles
from holdercheck.llm.minhash_dedup import drop_minhash_duplicates, assign_minhash_groups
from holdercheck.llm.odd_sketch import (
    MinHashConfig,
    compute_band_keys,
    hamming_distances,
    compute_minhash_signatures,
    compute_odd_sketches,
)
from holdercheck.llm.parity_sketch import build_shingle_sets
from holdercheck.operators import joins, linkage
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import rows


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_duplicate_groups(texts):
    """Compute the expected duplicate groups by brute-force pairwise Jaccard comparison."""
    sets, groups = [set(map(hash, shingles(text))) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(n, len(sets[n]), groups[n], groups[n] == n) for n in range(len(texts))]


def edited(base_words, n_edits, seed):
    rng = random.Random(seed)
    tokens = list(base_words)
    for word in words(n_edits, f"edit {seed}"):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def make_near_duplicate_texts():
    """Return near-duplicates above and below the threshold, exact duplicates, a long chain and unrelated texts."""
    texts = [edited(words(150 + 40 * (n % 6), n % 6), n % 5, n) for n in range(240)]
    texts += [
        " ".join(words(400, "chain")[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts += [prose(n, f"lone {n}") for n in range(40)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture
def cell_rows(monkeypatch):
    """Limit tiles to about 20 members and record how many rows each pass assigns to cells."""
    row_counts = []
    original_cells = candidate_tiles.cells

    def cells_spy(groups, seed):
        row_counts.append(original_cells(groups, seed).count())
        return original_cells(groups, seed)

    monkeypatch.setattr(candidate_tiles, "TILE_SHINGLES", 8000)
    monkeypatch.setattr(candidate_tiles, "cells", cells_spy)
    return row_counts


def test_groups_match_brute_force(spark):
    texts = [
        *make_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "two one",
        "É a",
        "é a",
    ]
    assert rows(
        assign_minhash_groups(documents(spark, texts))
    ) == reference_duplicate_groups(texts)


def test_groups_are_unchanged_with_small_tiles_and_broadcast_disabled(
    spark, cell_rows, monkeypatch
):
    monkeypatch.setattr(candidate_tiles, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(linkage, "LOCAL_LINKS", 150)
    assert rows(
        assign_minhash_groups(documents(spark, make_near_duplicate_texts()))
    ) == reference_duplicate_groups(make_near_duplicate_texts())
    assert len(cell_rows) > 2


def test_large_cluster_avoids_all_pairs_comparison_when_hub_is_not_a_duplicate(
    spark, cell_rows
):
    base_words = words(200, "crowd")
    texts = [
        edited(base_words, 5, "hub"),
        *(edited(base_words, 1, n) for n in range(2000)),
    ]
    assert rows(
        assign_minhash_groups(documents(spark, texts)).groupBy("component_id").count()
    ) == [(0, 1), (1, 2000)]
    assert sum(cell_rows) < 10 * len(texts)


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, cell_rows):
    texts = [
        f"{prose(150, 'template')} {prose(5 if n % 500 == 7 else 25, n)}"
        for n in range(2000)
    ]
    dropped_df = assign_minhash_groups(documents(spark, texts)).filter("NOT kept")
    assert rows(dropped_df, "doc_id", "component_id") == [
        (507, 7),
        (1007, 7),
        (1507, 7),
    ]
    assert sum(cell_rows) < 12 * len(texts)


def test_similarity_threshold_is_exact(spark):
    texts = [
        " ".join(words(104, prefix_length)[:length])
        for prefix_length in (89, 88)
        for length in (104, prefix_length)
    ]
    assert rows(
        assign_minhash_groups(documents(spark, texts)), "n_shingles", "component_id"
    ) == [
        (84, 3),
        (85, 0),
        (100, 0),
        (100, 2),
    ]


def test_very_long_texts_are_compared_without_truncation(spark):
    prefix = prose(400_000, "start")
    texts = [
        f"{prefix} {prose(count, seed)}"
        for count, seed in ((200_000, "a"), (199_000, "a"), (200_000, "b"))
    ]
    assert rows(assign_minhash_groups(documents(spark, texts)), "component_id") == [
        (0,),
        (0,),
        (2,),
    ]


def test_handles_duplicate_rows_duplicate_and_null_ids_and_column_name_collisions(
    spark,
):
    words_a, words_b = words(200, 1), words(200, 2)
    records = [
        (1, edited(words_a, 1, 0)),
        (2, edited(words_b, 1, 0)),
        *[(3, " ".join(words_a)), (3, " ".join(words_b))] * 2,
    ]
    docs = documents(spark, [*records, (None, " ".join(words_a))]).selectExpr(
        "*", "7 AS kept", "8 AS sketch", "9 AS group"
    )
    assert rows(assign_minhash_groups(docs), "doc_id", "component_id") == [
        (None, None),
        (1, 1),
        (2, 1),
        *[(3, 1)] * 4,
    ]
    assert rows(drop_minhash_duplicates(docs), "doc_id", "kept", "group") == [
        (None, 7, 9),
        (1, 7, 9),
    ]


def test_band_and_sketch_statistics_match_false_negative_model():
    config, n_pairs = MinHashConfig(), 1500
    texts = [
        " ".join(words(104, seed)[:length])
        for length in (104, 89)
        for seed in range(n_pairs)
    ]
    signatures = compute_minhash_signatures(
        build_shingle_sets(pa.array(texts), 5), config.samples
    )
    shared_bands = np.equal(
        *np.split(compute_band_keys(signatures, config.bands), 2)
    ).sum(axis=1)
    collision_prob = 0.85**config.rows
    assert shared_bands.mean() == pytest.approx(config.bands * collision_prob, rel=0.02)
    assert shared_bands.var() == pytest.approx(
        config.bands * collision_prob * (1 - collision_prob), rel=0.12
    )
    assert config.band_risk() < 3e-7

    distances = hamming_distances(*np.split(compute_odd_sketches(signatures), 2))
    assert config.estimate(distances).mean() == pytest.approx(0.85, abs=0.003)
    assert config.estimate(distances).std() < 0.024
    assert (
        distances.max()
        < config.most_differing_bits()
        < distances.mean() + 6 * distances.std()
    )


def test_pairwise_set_differences_match_exact_symmetric_differences():
    texts = [
        *(edited(words(60, n % 4 // 3), n % 3, n) for n in range(24)),
        "short",
        prose(9, 0),
    ]
    differences = candidate_tiles.PairwiseSetDifferences(
        build_shingle_sets(pa.array(texts), 5)
    )
    sets = list(map(shingles, texts))
    for index, shingle_set in enumerate(sets):
        assert differences.from_set(index).tolist() == [
            len(shingle_set ^ other) for other in sets
        ]
