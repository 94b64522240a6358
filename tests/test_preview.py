"""Tests for table version diffs and job dry runs."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from holdercheck.operators import diff
from holdercheck.plans import claims, maintenance
from holdercheck.plans.preview import DryRunWarehouse
from tests.support import NOW, make_queue_tables, rows


def test_diff_compares_cells_exactly_by_arbitrary_key(spark):
    schema = "region string, n int, `a.b` string, old timestamp_ntz"
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    before = [
        (None, 1, "x", None),
        ("s", 1, "", dst_gap_time),
        ("s", 2, "gone", None),
        *[("twice", 1, None, None)] * 2,
    ]
    after = [
        (None, 1, "X", None),
        ("s", 1, None, None),
        ("s", 3, None, None),
        *[("twice", 1, None, None)] * 2,
    ]
    versions = [spark.createDataFrame(records, schema) for records in (before, after)]
    assert rows(diff.changed_cells(*versions, ["region", "n"])) == [
        (None, 1, "a.b", "updated", "x", "X"),
        ("s", 1, "a.b", "updated", "", None),
        ("s", 1, "old", "updated", "2025-03-09 02:30:00", None),
        ("s", 2, "a.b", "deleted", "gone", None),
        ("s", 2, "n", "deleted", "2", None),
        ("s", 2, "region", "deleted", "s", None),
        ("s", 3, "n", "inserted", None, "3"),
        ("s", 3, "region", "inserted", None, "s"),
    ]
    assert rows(diff.count_changes(*versions, ["region", "n"])) == [(1, 2, 1)]


def test_diff_handles_added_dropped_and_reordered_columns(spark):
    before_df = spark.sql("SELECT 1 AS id, true AS went")
    after_df = spark.sql("SELECT DATE '2025-01-02' AS came, 1L AS id")
    assert rows(diff.changed_cells(before_df, after_df, ["id"])) == [
        (1, "came", "updated", None, "2025-01-02"),
        (1, "went", "updated", "true", None),
    ]


def test_diff_rejects_changed_rows_with_duplicate_keys(spark):
    with pytest.raises(PySparkException, match='the key {"k":0}'):
        diff.count_changes(
            spark.range(0), spark.range(2).selectExpr("id", "0 AS k"), ["k"]
        ).collect()


def test_dry_run_claim_exports_nothing_and_skips_unchanged_tables(warehouse_of):
    warehouse = warehouse_of(**make_queue_tables(1, 2))
    dry_run = DryRunWarehouse(warehouse)
    claims.claim_batch(dry_run, NOW, size=1)
    assert rows(dry_run.changed_cells(["attempts", "units"])) == [
        ("attempts", 1, "status", "updated", "pending", "processing"),
        (
            "attempts",
            1,
            "updated_at",
            "updated",
            "2025-06-01 00:00:00",
            "2025-07-01 00:00:00",
        ),
    ]
    assert (warehouse.root.names(), dry_run.changed_cells(["units"]).inputFiles()) == (
        ["versions"],
        [],
    )


def test_dry_run_repair_and_delete_diff_only_affected_rows_despite_null_and_duplicate_ids(
    warehouse_of,
):
    def make_attempt(id_, status, customer_id=1):
        return {
            "id": id_,
            "customer_id": customer_id,
            "response_id": 4,
            "status": status,
        }

    invalid_rows = [
        make_attempt(1, "exclude"),
        make_attempt(None, "exclude"),
        make_attempt(2, "exclude", customer_id=2),
    ]
    valid_rows = [
        make_attempt(1, "active"),
        make_attempt(3, None, customer_id=None),
        *[make_attempt(4, "reprocess")] * 2,
    ]
    dry_run = DryRunWarehouse(
        warehouse_of(
            customers=[{"id": 1}, {"id": 2}], attempts=invalid_rows + valid_rows
        )
    )
    maintenance.repair_statuses(dry_run)
    maintenance.cascade_delete(dry_run, {"customers": "id = 2"})

    changes_df = dry_run.changed_cells(["attempts", "customers"])
    assert rows(changes_df.filter("column_name IN ('id', 'status')")) == [
        ("attempts", None, "status", "updated", "exclude", "excluded"),
        ("attempts", 1, "status", "updated", "exclude", "excluded"),
        ("attempts", 2, "id", "deleted", "2", None),
        ("attempts", 2, "status", "deleted", "exclude", None),
        ("customers", 2, "id", "deleted", "2", None),
    ]
    assert changes_df.inputFiles() == []
