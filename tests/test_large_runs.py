"""Check that a full run avoids redundant work as its tables grow. All test data is synthetic."""

from datetime import timedelta
from unittest import mock

import pytest

from holdercheck.operators import joins, key_filters, lookup, queue
from holdercheck.plans import claims, cycles, promotion
from holdercheck.schemas import IDS_PER_RANGE
from holdercheck.sources.tables import TableSnapshot
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from tests.support import (
    EARLIER,
    NOW,
    make_df,
    make_queue_tables,
    rows,
    override_spark_conf,
    tax_id,
    make_unit,
)


def make_pending_attempt(id_, day, unit_id=1):
    queued_at = None if day is None else EARLIER + timedelta(days=day)
    return {
        "id": id_,
        "customer_id": 1,
        "unit_id": unit_id,
        "status": "pending",
        "updated_at": queued_at,
    }


def test_cycle_reads_attached_queue_without_scanning_history(spark, warehouse_of):
    history = [make_pending_attempt(n, 0) | {"status": "active"} for n in range(10, 60)]
    warehouse = warehouse_of(
        **make_queue_tables(1)
        | {
            "attempts": [
                make_pending_attempt(1, 0),
                make_pending_attempt(2, 1),
                *history,
            ]
        }
    )
    cycles.run_cycle(
        warehouse,
        lookup.make_page_resolver(make_df(spark, "lookup_pages", [])),
        NOW,
        size=1,
    )
    open_df = warehouse.current().open_rows("attempts")
    assert rows(open_df, "id") == [(1,), (2,), (60,)]
    assert set(rows(spark.read.parquet(*open_df.inputFiles()), "id")) == {
        (1,),
        (2,),
        (60,),
    }
    assert warehouse.current()["attempts"].count() == 53

    reloaded_df = Warehouse(spark, warehouse.root.path).current().open_rows("attempts")
    assert rows(reloaded_df) == rows(open_df)
    assert not any(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in reloaded_df.inputFiles()
    )


@pytest.mark.parametrize("long_head, whole_queue_joins", [(25, 0), (10, 1)])
def test_claim_skips_attempts_without_matching_unit(
    warehouse_of, monkeypatch, long_head, whole_queue_joins
):
    monkeypatch.setattr(queue, "LONG_HEAD", long_head, raising=False)
    orphans = [make_pending_attempt(n, 0, unit_id=(None, 9)[n % 2]) for n in range(40)]
    tables = warehouse_of(
        **make_queue_tables(1)
        | {"attempts": orphans + [make_pending_attempt(n, 1) for n in range(40, 80)]}
    ).current()
    with mock.patch.object(queue, "claimable", wraps=queue.claimable) as claimable_spy:
        claim = claims.select_batch(tables, NOW, 2, queue.ClaimPolicy())
    assert rows(claim.records, "pos", "attempt_id") == [(0, 40), (1, 41)]
    assert claimable_spy.call_count == whole_queue_joins


def test_new_attempt_file_count_does_not_grow_with_task_count(spark, warehouse_of):
    staged_rows = [
        {
            "id": n,
            "import_id": 1,
            "row_idx": n,
            "tax_id": tax_id((n + 1) // 2),
            "unit": make_unit(n),
            "verdict": "valid",
        }
        for n in range(1, 101)
    ]
    imports = [{"id": 1, "status": "completed"}]
    warehouse = warehouse_of(
        **make_queue_tables(1) | {"attempts": []},
        imports=imports,
        staged_rows=staged_rows
    )
    many_tasks_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with override_spark_conf(spark, many_tasks_conf):
        promotion.promote(warehouse, NOW)
    appended_df = warehouse.current().since(1)["attempts"]
    assert rows(appended_df, "id", "customer_id", "unit_id") == [
        (n, (n + 1) // 2, n) for n in range(1, 101)
    ]
    assert len(appended_df.inputFiles()) == 1


@pytest.mark.parametrize("gone", [[0], [0, 1], [0, 4], [1, 5], [0, 1, 3, 4]])
def test_only_dropped_day_and_range_partitions_are_filtered_out(warehouse_of, gone):
    attempts = [
        make_pending_attempt(n // 3 * IDS_PER_RANGE + n, (None, 1, 2)[n % 3])
        for n in range(6)
    ]
    warehouse = warehouse_of(attempts=attempts)
    dropped_ids = [attempts[n]["id"] for n in gone]
    dropped_partitions = warehouse.current().partitions_with(
        "attempts", lambda df: df.filter(df.id.isin(dropped_ids))
    )
    remaining_df = warehouse.commit(
        warehouse.current(), ChangeSet(drop={"attempts": dropped_partitions})
    )["attempts"]
    assert rows(remaining_df, "id") == [
        (attempt["id"],) for attempt in attempts if attempt["id"] not in dropped_ids
    ]


def test_bloom_filter_is_skipped_when_table_is_smaller_than_load(spark):
    stored_df = spark.range(10)
    load_size = joins.BROADCAST_ROWS + 1
    with key_filters.key_prefilter(spark, load_size) as prefilter:
        assert prefilter(stored_df, spark.range(load_size)) is stored_df


def test_finding_last_ids_scans_each_entity_table_once(spark, warehouse_of):
    orphan = {"id": 7, "customer_id": 30, "unit_id": 40}
    warehouse = warehouse_of(
        customers=[{"id": 2}, {"id": None}],
        units=[{"id": 50, "customer_id": None}],
        attempts=[orphan, orphan, {"id": None}],
        phones=[{"id": -3}],
        addresses=[],
    )

    def get_last_ids_and_scans(tables):
        with mock.patch.object(
            TableSnapshot, "_read", autospec=True, side_effect=TableSnapshot._read
        ) as read_spy:
            tables.find_last_ids(promotion.ENTITY_TABLES)
            ids = [tables.last_id(table) for table in promotion.ENTITY_TABLES]
        return ids, sorted(call.args[1] for call in read_spy.call_args_list)

    tables = warehouse.current()
    assert get_last_ids_and_scans(tables) == (
        [30, 50, 7, 0, 0],
        sorted(promotion.ENTITY_TABLES),
    )
    new_addresses_df = make_df(
        spark, "addresses", [{"id": 4, "customer_id": 1, "unit_id": 60}]
    )
    tables = warehouse.commit(tables, ChangeSet(append={"addresses": new_addresses_df}))
    assert get_last_ids_and_scans(tables) == ([30, 60, 7, 0, 4], ["addresses"])
