"""Test queries that have no single exact result against exact values, brute-force results or holdout labels."""

import math
import random
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from holdercheck.operators import linkage
from holdercheck.plans import scoring
from tests.support import NOW, rows, override_spark_conf


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(
    warehouse_of, tmp_path
):
    cutoff, scores = datetime(2025, 6, 15), []
    for flip_holdout_labels in (False, True):
        tables = warehouse_of(
            customers=[
                {"id": n, "tax_id": str(n), "vendor": f"vendor{n % 2}"}
                for n in range(40)
            ],
            units=[{"id": n, "customer_id": n, "unit": "1"} for n in range(41)],
            attempts=[
                {
                    "id": n,
                    "customer_id": n,
                    "unit_id": n,
                    "status": (
                        "active"
                        if n % 2 != (flip_holdout_labels and n >= 30)
                        else "inactive"
                    ),
                }
                | ({"updated_at": NOW} if n >= 30 else {})
                for n in range(40)
            ],
        ).current()
        training_result = scoring.train_model(
            tables, cutoff, str(tmp_path / str(flip_holdout_labels))
        )
        assert training_result.holdout_auc == (0 if flip_holdout_labels else 1)
        scores.append(rows(training_result.scores, "unit_id", "p_active"))
    assert (
        scores[0]
        == scores[1]
        == rows(
            scoring.score_units(tables, str(tmp_path / "False")).where("unit_id >= 30")
        )
    )


def test_connected_components_spanning_tasks_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    nodes = rng.sample(range(-(10**12), 10**12), 400)
    chain_edges = zip(nodes[:200], nodes[1:200])
    star_edges = ((nodes[200], leaf) for leaf in nodes[200:300])
    edges = [
        *chain_edges,
        *star_edges,
        *(rng.sample(nodes[300:], 2) for _ in range(60)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    monkeypatch.setattr(linkage, "LOCAL_LINKS", 20)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        actual = dict(
            rows(
                linkage.connected_components(
                    spark.createDataFrame(edges, "a bigint, b bigint")
                )
            )
        )
    labels = {node: actual.get(node, node) for node in components}
    sizes = Counter(labels.values())
    assert all(
        labels[node] == labels[min(members)] and sizes[labels[node]] == len(members)
        for node, members in components.items()
    )
