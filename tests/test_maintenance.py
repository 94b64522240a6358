"""Tests for the rows and partitions written by status repairs and cascading deletes."""

import pytest

from holdercheck.plans import maintenance
from holdercheck.schemas import IDS_PER_RANGE
from holdercheck.sources.warehouse import ChangeSet
from tests.support import (
    collect_tables,
    make_df,
    crash_at_commit,
    rows,
    count_rows_written,
)


def make_attempt(id_range, offset, status, customer_id=1, response_id=4):
    id_ = id_range * IDS_PER_RANGE + offset
    return {
        "id": id_,
        "customer_id": customer_id,
        "response_id": response_id,
        "status": status,
    }


@pytest.fixture
def warehouse(spark, warehouse_of):
    """Return a warehouse with three pending attempts in each of five id ranges, plus historical attempts.

    Customer 2 has one additional pending attempt, in the last range.
    """
    warehouse = warehouse_of(
        customers=[{"id": 1}, {"id": 2}], phones=[{"id": 1, "customer_id": 1}]
    )
    pending = [
        make_attempt(id_range, offset, "pending")
        for id_range in range(5)
        for offset in range(3)
    ]
    history = [make_attempt(0, offset, "active") for offset in range(10, 20)]
    attempts = [
        *pending,
        *history,
        make_attempt(4, 3, "pending", customer_id=2),
        make_attempt(1, 3, "exclude"),
    ]
    warehouse.commit(
        warehouse.current(),
        ChangeSet(append={"attempts": make_df(spark, "attempts", attempts)}),
    )
    return warehouse


def test_repair_rewrites_only_partitions_with_invalid_rows(spark, warehouse):
    new_attempts_df = make_df(
        spark,
        "attempts",
        [
            make_attempt(0, 30, "active", response_id=None),
            make_attempt(0, 31, "active"),
        ],
    )
    before = warehouse.commit(
        warehouse.current(), ChangeSet(append={"attempts": new_attempts_df})
    )
    statuses = dict(rows(before["attempts"], "id", "status"))
    written_before = count_rows_written(warehouse, "attempts")

    expected_repairs = {30: "pending", IDS_PER_RANGE + 3: "excluded"}
    assert (
        dict(rows(maintenance.repair_statuses(warehouse), "id", "new_status"))
        == expected_repairs
    )
    tables = warehouse.current()
    assert rows(tables["attempts"], "id", "status") == sorted(
        (statuses | expected_repairs).items()
    )
    assert (30,) in rows(tables.open_rows("attempts", "pending"), "id")
    assert count_rows_written(warehouse, "attempts") - written_before == 3

    assert maintenance.repair_statuses(warehouse).isEmpty()
    assert warehouse.current().version == tables.version


def test_deleting_customer_rewrites_only_affected_partitions(warehouse):
    unaffected_rows = rows(warehouse.current()["attempts"].filter("customer_id = 1"))
    written_before = count_rows_written(warehouse, "attempts")
    deleted_df = maintenance.cascade_delete(warehouse, {"customers": "id = 2"})
    assert rows(deleted_df) == [
        ("attempts", 4 * IDS_PER_RANGE + 3, "deleted"),
        ("customers", 2, "deleted"),
    ]
    tables = warehouse.current()
    assert (rows(tables["attempts"]), rows(tables["phones"], "id")) == (
        unaffected_rows,
        [(1,)],
    )
    assert (
        count_rows_written(warehouse, "attempts") - written_before,
        count_rows_written(warehouse, "phones"),
    ) == (3, 0)

    assert maintenance.cascade_delete(warehouse, {"customers": "id = 2"}).isEmpty()
    assert warehouse.current().version == tables.version


def test_cascade_delete_is_atomic_and_retryable(warehouse):
    before = collect_tables(warehouse, "customers", "attempts", "phones")
    with crash_at_commit(1):
        maintenance.cascade_delete(warehouse, {"customers": "true"})
    assert collect_tables(warehouse, *before) == before
    maintenance.cascade_delete(warehouse, {"customers": "true"})
    assert collect_tables(warehouse, *before) == dict.fromkeys(before, [])
