"""Tests for partition pruning and data skipping when claims and cycles read a queue with many partitions."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from holdercheck.operators import lookup
from holdercheck.operators.key_filters import collect_id_ranges, filter_by_id_ranges
from holdercheck.operators.queue import ClaimPolicy
from holdercheck.plans import claims, cycles
from holdercheck.schemas import IDS_PER_RANGE
from holdercheck.sources.warehouse import ChangeSet
from tests.support import (
    EARLIER,
    NOW,
    make_df,
    make_queue_tables,
    make_result_page,
    rows,
    make_unit,
)

DAYS = 12


def waiting(id_, day, pair=1, status="pending"):
    queued_at = None if day is None else EARLIER + timedelta(days=day)
    return {
        "id": id_,
        "customer_id": pair,
        "unit_id": pair,
        "status": status,
        "updated_at": queued_at,
    }


def enqueue(warehouse, attempts):
    attempts_df = make_df(warehouse.spark, "attempts", attempts)
    return warehouse.commit(
        warehouse.current(), ChangeSet(append={"attempts": attempts_df})
    )


@pytest.fixture
def portal(spark):
    """Return a stub resolver that confirms pair 1 and has no page for any other pair."""
    page = {
        "page_id": 1,
        "tax_id": "1",
        "unit": make_unit(1),
        "fetched_at": NOW,
        "html": make_result_page("700"),
    }
    return lookup.make_page_resolver(make_df(spark, "lookup_pages", [page]))


@pytest.mark.parametrize(
    "statuses", [("pending", "reprocess"), ("reprocess", "pending")]
)
def test_batch_from_earliest_partitions_matches_full_sort(
    warehouse_of, monkeypatch, statuses
):
    monkeypatch.setattr(claims, "FRONT_PARTITIONS", 2)
    attached = [
        waiting(1, 0.5),
        waiting(2, 4.9),
        waiting(3, 20),
        waiting(4, -9, status="reprocess"),
    ]
    stored = [waiting((DAYS - day) * IDS_PER_RANGE, day) for day in range(DAYS)] + [
        waiting(5, None)
    ]
    orphans = [waiting(10 + offset, offset % 2, pair=9) for offset in range(20)]
    tables = enqueue(
        warehouse_of(**make_queue_tables(1) | {"attempts": attached}), stored + orphans
    )

    def sort_key(attempt):
        return (
            statuses.index(attempt["status"]),
            attempt["updated_at"] or EARLIER.min,
            attempt["id"],
        )

    expected = list(
        enumerate(attempt["id"] for attempt in sorted(attached + stored, key=sort_key))
    )
    for size in (2, 5, 30):
        claim = claims.select_batch(tables, NOW, size, ClaimPolicy(statuses))
        assert rows(claim.records, "pos", "attempt_id") == expected[:size]


def test_consecutive_cycle_prunes_later_day_partitions(warehouse_of, portal):
    warehouse = warehouse_of(**make_queue_tables(1, 2) | {"attempts": []})
    enqueue(
        warehouse,
        [waiting(10 * day + pair, day, pair) for day in range(DAYS) for pair in (1, 2)],
    )
    cycles.run_cycle(warehouse, portal, NOW, size=1)

    # Corrupt the last day's files so that any attempt to read them fails.
    last_day = (EARLIER + timedelta(days=DAYS - 1)).date()
    files = Path(warehouse.root.path.removeprefix("file:")).rglob(
        f"queued_on={last_day}/*/*.parquet"
    )
    backups = {path: path.read_bytes() for path in files}
    assert backups
    for path in backups:
        path.write_bytes(b"no Parquet")
    cycles.run_cycle(warehouse, portal, NOW + timedelta(minutes=1), size=2)
    for path, content in backups.items():
        path.write_bytes(content)

    tables = warehouse.current()
    assert rows(tables["manifest_records"], "batch_id", "attempt_id") == [
        (1, 1),
        (2, 2),
        (2, 11),
    ]
    assert rows(tables["cycle_log"], "unresolved", "pending_after") == [
        (0, 2 * DAYS),
        (1, 2 * DAYS + 1),
    ]
    assert Counter(rows(tables["attempts"], "status")) == {
        ("pending",): 2 * DAYS + 1,
        ("active",): 2,
    }


def test_queue_is_recounted_after_another_job_or_claiming_other_statuses(
    warehouse_of, portal
):
    warehouse = warehouse_of(**make_queue_tables(1) | {"attempts": []})
    cycles.run_cycle(warehouse, portal, NOW)
    enqueue(warehouse, [waiting(1, 0, pair=9), waiting(2, 0, status="reprocess")])
    cycles.run_cycle(warehouse, portal, NOW + timedelta(minutes=1))
    cycles.run_cycle(
        warehouse,
        portal,
        NOW + timedelta(minutes=2),
        policy=ClaimPolicy(("pending", "reprocess")),
    )
    log_entries = rows(
        warehouse.current()["cycle_log"],
        "version",
        "claimed",
        "pending_after",
        "processing_after",
    )
    assert [entry[1:] for entry in log_entries] == [(0, 0, 0), (0, 1, 0), (1, 2, 0)]


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [-(2**63), -1, 0, IDS_PER_RANGE, 2**63 - 1],
        [n * n * IDS_PER_RANGE - 1 for n in range(300)],
    ],
)
def test_id_ranges_cover_all_non_null_ids(spark, ids):
    units_df = make_df(spark, "units", [{"id": id_} for id_ in ids])
    filtered_df = filter_by_id_ranges(
        units_df, units_df.agg(collect_id_ranges("id")).first()[0]
    )
    assert rows(filtered_df, "id") == [(id_,) for id_ in ids if id_ is not None]


def test_scan_skips_row_groups_outside_id_ranges(spark, tmp_path):
    spark.range(
        0, 20 * IDS_PER_RANGE, IDS_PER_RANGE // 10, numPartitions=20
    ).write.parquet(str(tmp_path / "units"))
    filtered_df = filter_by_id_ranges(
        spark.read.parquet(str(tmp_path / "units")), [17, 0, 16]
    )
    assert len(filtered_df.collect()) == 30
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 30
