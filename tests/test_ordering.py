import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from holdercheck.operators import history, ordering
from holdercheck.operators.joins import join_summary
from tests.support import NOW, make_df, rows, override_spark_conf


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 10)


@pytest.fixture
def checks():
    """Return a skewed history in which most checks belong to one pair and many share a timestamp."""
    rng = random.Random(3)
    return [
        {"id": id_, "customer_id": 1, "unit_id": 1 if id_ % 4 else rng.randrange(2, 30)}
        | {
            "status": "active" if rng.random() < 0.15 else "inactive",
            "updated_at": NOW + timedelta(seconds=rng.randrange(3)),
        }
        for id_ in range(400)
    ]


def group_by_pair(checks):
    sorted_checks = sorted(
        checks, key=lambda check: (check["unit_id"], check["updated_at"], check["id"])
    )
    return {
        unit_id: list(group)
        for unit_id, group in groupby(sorted_checks, key=lambda check: check["unit_id"])
    }


def test_rows_are_numbered_across_partitions(spark):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.add_row_numbers(
            spark.range(1000).repartition(5), [F.desc("id")], "n", start=2**40
        )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert rows(numbered_df) == [(id_, 2**40 + 999 - id_) for id_ in range(1000)]


def test_renumbered_positions_are_contiguous_across_slices(spark, tiny_slices):
    lines_df = spark.range(-40, 200).selectExpr("abs(id) % 2 AS file", "id * 3 AS line")
    expected = [
        (file, line, n)
        for file in (0, 1)
        for n, line in enumerate(range(-120 + 3 * file, 600, 6))
    ]
    assert rows(ordering.renumber_positions(lines_df, "file", "line", "n")) == expected


def test_only_hot_groups_are_sliced(spark, tiny_slices, checks):
    sliced_df = ordering.slice_hot_groups(
        make_df(spark, "attempts", checks), ["unit_id"], ["updated_at", "id"]
    )
    slice_sizes = rows(
        sliced_df.filter(F.isnotnull(ordering.SLICE_COLUMN))
        .groupBy("unit_id", ordering.SLICE_COLUMN)
        .count()
    )
    assert {unit_id for unit_id, _, _ in slice_sizes} == {1}
    assert max(size for _, _, size in slice_sizes) < 60


def test_status_periods_span_slice_boundaries(spark, tiny_slices, checks):
    expected = []
    for unit_id, pair_checks in group_by_pair(checks).items():
        runs = [
            (status, [c["updated_at"] for c in run])
            for status, run in groupby(pair_checks, key=lambda c: c["status"])
        ]
        for period_number, (status, timestamps) in enumerate(runs, start=1):
            valid_to = runs[period_number][1][0] if period_number < len(runs) else None
            expected.append(
                (
                    1,
                    unit_id,
                    period_number,
                    status,
                    timestamps[0],
                    timestamps[-1],
                    valid_to,
                    len(timestamps),
                )
            )
    assert (
        rows(history.build_status_periods(make_df(spark, "attempts", checks)))
        == expected
    )


def test_recheck_gaps_span_slice_boundaries(spark, tiny_slices, checks):
    expected = [
        (
            current["updated_at"],
            (current["updated_at"] - previous["updated_at"]).seconds,
        )
        for pair_checks in group_by_pair(checks).values()
        for previous, current in pairwise(pair_checks)
    ]
    assert rows(
        history.compute_recheck_gaps(make_df(spark, "attempts", checks))
    ) == sorted(expected)


def test_summary_join_splits_skewed_key(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 1) AS key", "xxhash64(id) AS payload"
    )
    summary_df = spark.range(60_000).groupBy(F.expr("id + 0 AS key")).count()
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with override_spark_conf(spark, large_data_conf):
        joined = (
            join_summary(facts_df, summary_df, ["key"])
            .select("*", F.spark_partition_id().alias("task"))
            .toArrow()
        )
    assert len(joined) == 60_000
    assert (
        max(entry["counts"].as_py() for entry in joined["task"].value_counts()) < 15_000
    )


def test_as_of_verdicts_match_brute_force_search(spark, tiny_slices):
    rng = random.Random(5)
    check_rows = [
        ("1", "u", NOW + timedelta(seconds=40 * rng.randrange(12)), n, f"verdict {n}")
        for n in range(30)
    ]
    query_rows = [
        (tax_id, "u", NOW + timedelta(seconds=n))
        for tax_id in "12"
        for n in range(-50, 500)
    ]
    verdicts_df = history.get_verdicts_as_of(
        spark.createDataFrame(
            query_rows, "tax_id string, unit string, at timestamp_ntz"
        ),
        spark.createDataFrame(
            check_rows,
            "tax_id string, unit string, updated_at timestamp_ntz, id long, status string",
        ),
    )

    def brute_force_search(tax_id, as_of):
        matching_checks = [check for check in check_rows if check[0] == tax_id]
        latest = max(
            (check for check in matching_checks if check[2] <= as_of), default=[None]
        )
        return latest[-1], min(
            (check[2] for check in matching_checks if check[2] > as_of), default=None
        )

    assert rows(verdicts_df) == [
        (tax_id, unit, as_of, *brute_force_search(tax_id, as_of))
        for tax_id, unit, as_of in query_rows
    ]
