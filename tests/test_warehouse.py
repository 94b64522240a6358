import shutil
from types import SimpleNamespace

import pytest

from holdercheck import schemas, scratch
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from tests.support import (
    collect_tables,
    make_df,
    crash_at_commit,
    rows,
    count_rows_written,
)

ATTEMPTS = [
    {"id": 1, "status": "active"},
    {"id": 2, "status": "pending"},
    {"id": 7, "status": "processing"},
]


def test_commit_is_atomic_and_older_snapshots_remain_readable(spark, warehouse_of):
    warehouse = warehouse_of(attempts=ATTEMPTS)
    before = warehouse.current()
    warehouse.commit(
        before,
        ChangeSet(
            replace={"attempts": before["attempts"].filter("id = 1")},
            append={"units": spark.range(5, 6)},
        ),
    )

    reopened = Warehouse(spark, warehouse.root.path).current()
    assert rows(reopened["attempts"], "id") == [(1,)]
    assert rows(reopened["units"], "id", "enabled") == [(5, True)]
    assert before["attempts"].count() == 3


def test_copied_warehouse_reads_from_its_new_location(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of()
    warehouse.commit(
        warehouse.current(),
        ChangeSet(append={"units": spark.range(3), "attempts": spark.range(3)}),
    )
    shutil.copytree(warehouse.root.path.removeprefix("file:"), tmp_path / "restored")
    restored = Warehouse(spark, str(tmp_path / "restored"))
    for df in map(restored.current().__getitem__, ("units", "attempts")):
        assert df.count() == 3 and all("/restored/" in path for path in df.inputFiles())


def test_crash_before_commit_leaves_tables_unchanged(spark, warehouse_of):
    warehouse = warehouse_of(attempts=ATTEMPTS)
    before = collect_tables(warehouse, "attempts", "units")
    with crash_at_commit(1):
        warehouse.commit(
            warehouse.current(),
            ChangeSet(replace={"attempts": spark.range(0), "units": spark.range(3)}),
        )
    assert collect_tables(warehouse, "attempts", "units") == before


def test_overwriting_open_partitions_preserves_closed_partitions(spark, warehouse_of):
    warehouse = warehouse_of(attempts=ATTEMPTS)
    for id_ in (8, 9):
        tables = warehouse.current()
        open_partitions = tables.partitions_with(
            "attempts", lambda df: df, "pending", "processing"
        )
        replacement_df = make_df(
            spark,
            "attempts",
            [{"id": id_, "status": "pending"}, {"id": id_ + 10, "status": "inactive"}],
        )
        tables = warehouse.commit(
            tables, ChangeSet().overwrite(open_partitions, replacement_df)
        )
    assert rows(tables["attempts"], "id") == [(1,), (9,), (18,), (19,)]
    assert rows(tables.open_rows("attempts"), "id") == [(9,)]
    assert count_rows_written(warehouse, "attempts") == 4


def test_unaffected_partitions_are_pruned(spark, warehouse_of, monkeypatch):
    monkeypatch.setattr(schemas, "IDS_PER_RANGE", 10)
    warehouse = warehouse_of()
    attempts_df = spark.range(60).selectExpr(
        "id", "if(id < 50, 'pending', 'active') AS status"
    )
    tables = warehouse.commit(
        warehouse.current(), ChangeSet(append={"attempts": attempts_df.coalesce(1)})
    )
    assert not any(
        "phase=closed" in path for path in tables.open_rows("attempts").inputFiles()
    )

    affected_partitions = tables.partitions_with(
        "attempts", lambda df: df.filter("id = 23"), "pending"
    )
    assert (
        affected_partitions.chosen,
        [row.id for row in affected_partitions.rows.collect()],
    ) == (1, list(range(20, 30)))
    scan = (
        affected_partitions.rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert (
        len(affected_partitions.rows.inputFiles()),
        scan.metrics().apply("numFiles").value(),
    ) == (5, 1)


def test_commit_from_stale_snapshot_is_rejected(spark, warehouse_of):
    warehouse = warehouse_of()
    base_snapshot = warehouse.current()
    warehouse.commit(base_snapshot, ChangeSet(append={"units": spark.range(1)}))
    with pytest.raises(FileExistsError):
        warehouse.commit(base_snapshot, ChangeSet(append={"units": spark.range(3)}))
    assert warehouse.current()["units"].count() == 1


def test_ids_are_never_reused(spark, warehouse_of):
    warehouse = warehouse_of(
        attempts=ATTEMPTS, customers=[{"id": 3}], phones=[{"id": 1, "customer_id": 40}]
    )
    tables = warehouse.current()
    assert (
        tables.last_id("attempts"),
        tables.last_id("customers"),
        tables.last_id("imports"),
    ) == (7, 40, 0)

    tables = warehouse.commit(tables, ChangeSet(replace={"attempts": spark.range(2)}))
    assert tables.last_id("attempts") == 7
    assert (
        warehouse.commit(
            tables, ChangeSet(append={"attempts": spark.range(9, 10)})
        ).last_id("attempts")
        == 9
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "work"
    )


def test_cluster_without_checkpoint_dir_does_not_fall_back_to_local_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
