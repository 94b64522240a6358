"""Job-level tests for claims, lookups, result recording and full cycles, using fake lookup services."""

import json
import os
import time
import uuid
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from holdercheck import schemas
from holdercheck.operators import lookup, queue
from holdercheck.plans import claims, cycles, lookups, recording, reporting
from holdercheck.sources.batch_files import read_results
from holdercheck.sources.warehouse import ChangeSet
from tests.support import (
    NOW,
    collect_tables,
    make_df,
    crash_at_commit,
    make_queue_tables,
    make_result_page,
    rows,
    count_rows_written,
    tax_id,
    make_unit,
)

LATER = NOW + timedelta(minutes=1)


def read_single_file(folder):
    (path,) = Path(folder.removeprefix("file:")).glob("batch_id=*/part-*")
    return path.read_text()


@pytest.fixture
def portal(spark):
    """Return a resolver that reports pair 1 as active, pair 2 as inactive, and has no page for other pairs."""
    pages = [
        {
            "page_id": n,
            "tax_id": str(n),
            "unit": make_unit(n),
            "fetched_at": NOW,
            "html": make_result_page(partner_no, "Inativo"),
        }
        for n, partner_no in ((1, "700"), (2, ""))
    ]
    return lookup.make_page_resolver(make_df(spark, "lookup_pages", pages))


def test_claimed_batch_is_exported_in_queue_order(warehouse_of):
    warehouse = warehouse_of(**make_queue_tables(3, 1, 2))
    assert claims.claim_batch(warehouse, NOW, size=2, dry_run=True).size == 2
    assert warehouse.root.names() == ["versions"]

    exchange = claims.claim_batch(warehouse, NOW, size=2).exchange
    assert (
        read_single_file(exchange.batches)
        == f"CPF;UC\n{tax_id(3)};{make_unit(3)}\n{tax_id(1)};{make_unit(1)}\n"
    )
    assert json.loads(read_single_file(exchange.manifests)) == {
        "gerado_em": "2025-07-01T00:00:00",
        "total": 2,
        "dry_run": False,
        "registros": [
            {
                "macro_id": 1,
                "cpf": tax_id(3),
                "uc": make_unit(3),
                "status_atual": "pending",
            },
            {
                "macro_id": 2,
                "cpf": tax_id(1),
                "uc": make_unit(1),
                "status_atual": "pending",
            },
        ],
    }
    assert rows(
        claims.claim_batch(warehouse, NOW, size=0).records, "batch_id", "attempt_id"
    ) == [(2, 3)]

    version = warehouse.current().version
    assert claims.claim_batch(warehouse, NOW).exchange is None
    assert warehouse.current().version == version


def test_large_batch_writes_a_single_manifest(spark, warehouse_of):
    warehouse = warehouse_of(**make_queue_tables(1))
    extra_attempts_df = spark.range(2, 100_002).selectExpr(
        "id", "1 AS customer_id", "1 AS unit_id"
    )
    warehouse.commit(
        warehouse.current(), ChangeSet(append={"attempts": extra_attempts_df})
    )
    manifest = json.loads(
        read_single_file(
            claims.claim_batch(warehouse, NOW, size=100_001).exchange.manifests
        )
    )
    assert (manifest["total"], len(manifest["registros"]), len(manifest)) == (
        100_001,
        100_001,
        4,
    )


def test_deduplication_policy_claims_each_pair_once_and_orders_reprocess_last(
    warehouse_of,
):
    tables = make_queue_tables(1, 2, 2, 3, 3)
    for index in (0, 4):
        tables["attempts"][index]["status"] = "reprocess"
    warehouse = warehouse_of(**tables, responses=[{"id": 4, "status": "pending"}])
    reporting.merge_daily(warehouse)
    records_df = claims.claim_batch(
        warehouse, NOW, policy=queue.DEDUPLICATE_PAIRS_POLICY
    ).records
    assert rows(records_df, "pos", "attempt_id", "status") == [
        (0, 3, "pending"),
        (1, 4, "pending"),
        (2, 1, "reprocess"),
    ]
    assert rows(
        warehouse.current()["attempts"].filter("status = 'processing'"), "id"
    ) == [(1,), (3,), (4,)]
    assert rows(reporting.merge_daily(warehouse)["daily_agg"], "status", "qty") == [
        ("reprocess", 1)
    ]


def test_claim_skips_orphaned_attempts_at_head_of_queue(warehouse_of):
    tables = make_queue_tables(*[9] * 20, 1)
    warehouse = warehouse_of(**tables | {"customers": [{"id": 1, "tax_id": tax_id(1)}]})
    assert rows(claims.claim_batch(warehouse, NOW, size=1).records, "attempt_id") == [
        (21,)
    ]


def test_stale_results_are_not_applied_to_a_new_claim(spark, warehouse_of, portal):
    warehouse = warehouse_of(**make_queue_tables(1))
    exchange = claims.claim_batch(warehouse, NOW).exchange
    lookups.run_batch_lookups(spark, exchange, portal)
    assert lookups.run_batch_lookups(spark, exchange, portal).isEmpty()
    assert lookups.run_batch_lookups(spark, exchange, portal, resume=False).count() == 1
    assert read_results(spark, exchange.results).count() == 1

    for dry_run in (True, False):
        assert (
            recording.apply_result_files(
                warehouse, exchange.manifests, exchange.results, NOW, dry_run=dry_run
            ).applied
            == 1
        )
    claims.claim_batch(warehouse, LATER)
    assert (
        recording.apply_result_files(
            warehouse, exchange.manifests, exchange.results, LATER
        ).received
        == 0
    )

    tables = warehouse.current()
    assert rows(
        tables["attempts"], "id", "status", "partner_no", "updated_at", "extracted_at"
    ) == [
        (1, "processing", None, LATER, None),
        (2, "active", "700", NOW, NOW),
    ]
    assert rows(tables["archived_results"], "batch_ts", "batch_id", "flag") == [
        ("20250701_000000", 1, "S")
    ]


def test_additional_result_files_and_retries_with_correct_manifest_are_applied(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(**make_queue_tables(1, 2, 3))
    correct_manifest, wrong_manifest = (
        claims.claim_batch(warehouse, NOW, size=2).exchange.manifests for _ in range(2)
    )
    for name, line in {
        "one": "1;1;S",
        "two": "2;2;N",
        "second thoughts": "1;1;N",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"CPF;UC;ATIVO\n{line}\n")

    def apply_file(manifest_path, name):
        summary = recording.apply_result_files(
            warehouse, manifest_path, str(tmp_path / f"{name}.csv"), NOW, batch_id=1
        )
        return summary.received, summary.applied, summary.unmatched

    assert [
        apply_file(wrong_manifest, "one"),
        apply_file(correct_manifest, "one"),
        apply_file(correct_manifest, "two"),
    ] == [(1, 0, 1), (1, 1, 0), (1, 1, 0)]
    claims.claim_batch(warehouse, LATER)
    assert [
        apply_file(correct_manifest, "two"),
        apply_file(correct_manifest, "second thoughts"),
    ] == [(0, 0, 0), (1, 0, 0)]
    tables = warehouse.current()
    assert rows(tables["attempts"].filter("id > 3"), "customer_id", "status") == [
        (1, "active"),
        (2, "inactive"),
    ]
    assert rows(tables["archived_results"], "tax_id", "flag") == [
        ("1", "N"),
        ("1", "S"),
        ("2", "N"),
    ]


@pytest.mark.parametrize("length", [10, 1000])
def test_rows_written_per_cycle_do_not_grow_with_queue_length(
    warehouse_of, portal, monkeypatch, length
):
    monkeypatch.setattr(schemas, "IDS_PER_RANGE", 10)
    warehouse = warehouse_of(**make_queue_tables(*range(1, length + 1)))
    cycles.run_loop(warehouse, portal, NOW, cycles=2, size=2)
    # Each cycle rewrites the remaining rows of the first ID range, then two claimed attempts and their two results.
    assert count_rows_written(warehouse, "attempts") == (9 + 4) + (7 + 4)
    status_counts = rows(warehouse.current()["attempts"].groupBy("status").count())
    assert status_counts == [("active", 1), ("inactive", 1), ("pending", length + 2)]


def test_claim_spanning_id_ranges_does_not_rewrite_later_day_partitions(
    warehouse_of, monkeypatch
):
    monkeypatch.setattr(schemas, "IDS_PER_RANGE", 100)
    tables = make_queue_tables(*range(1, 1001))
    for attempt in tables["attempts"]:
        attempt["updated_at"] = NOW - timedelta(days=1 + attempt["id"] % 100)
    warehouse = warehouse_of(**tables)
    claimed_df = claims.claim_batch(warehouse, NOW, size=10).records
    assert rows(claimed_df, "attempt_id") == [(id_,) for id_ in range(99, 1000, 100)]
    assert count_rows_written(warehouse, "attempts") == 10

    assert claims.release_stale_claims(warehouse, NOW + timedelta(hours=3)) == 10
    assert count_rows_written(warehouse, "attempts") == 20
    assert warehouse.current().open_rows("attempts", "pending").count() == 1000


def test_full_queue_verification_resumes_after_crash_without_duplicate_lookups(
    warehouse_of, portal
):
    responses = [{"id": n, "status": "any"} for n in (1, 2)]
    warehouse = warehouse_of(**make_queue_tables(3, 1, 2, 1), responses=responses)
    requested_units = []

    def spy_resolver(pairs_df):
        requested_units.extend(rows(pairs_df, "unit"))
        return portal(pairs_df)

    with crash_at_commit(2):
        cycles.verify_whole_queue(warehouse, spy_resolver, NOW, size=2)
    for _ in range(2):
        cycles.verify_whole_queue(warehouse, spy_resolver, NOW, size=2)
    tables = warehouse.current()
    assert requested_units == [(make_unit(n),) for n in (1, 2, 3)]
    assert rows(tables["result_log"], "result_id", "attempt_id", "batch_id") == [
        (5, 1, 1),
        (6, 3, 1),
        (7, 4, 2),
    ]
    assert rows(tables["daily_agg"], "status", "qty") == [
        ("active", 1),
        ("inactive", 1),
    ]


def test_unmatched_results_do_not_rewrite_the_queue(spark, warehouse_of):
    warehouse = warehouse_of(**make_queue_tables(1))
    parts_before = warehouse.current().parts["attempts"]
    unmatched_df = make_df(
        spark,
        "lookup_results",
        [{"batch_id": 1, "line_no": 0, "tax_id": "1", "unit": "1"}],
    )
    for _ in range(2):
        recording.apply_results(
            warehouse,
            make_df(spark, "manifest_records", []),
            unmatched_df,
            NOW,
            release_stale=False,
        )
    tables = warehouse.current()
    assert (tables.parts["attempts"], len(tables.parts["result_log"])) == (
        parts_before,
        1,
    )
    assert rows(tables["result_log"], "outcome") == [("no manifest",)]


def test_late_results_are_archived_with_their_original_batch(spark, warehouse_of):
    warehouse = warehouse_of()
    records_df = make_df(
        spark,
        "manifest_records",
        [{"batch_id": batch_id, "pos": 0} for batch_id in (1, 2)],
    )
    results = [
        {"batch_id": 1, "line_no": 0, "received_at": NOW},
        {"batch_id": 1, "line_no": 1, "received_at": LATER},
    ]
    for count in (1, 2, 2):
        tables = recording.archive_batches(
            warehouse, records_df, make_df(spark, "lookup_results", results[:count])
        )
    assert rows(tables["archived_manifests"], "batch_ts", "batch_id") == [
        ("20250701_000000", 1)
    ]
    assert rows(tables["archived_results"], "batch_ts", "line_no") == [
        ("20250701_000000", 0),
        ("20250701_000000", 1),
    ]


def test_loop_recovers_from_crashes_within_and_between_cycles(warehouse_of, portal):
    warehouse = warehouse_of(**make_queue_tables(1, 2, 1, 3))
    for _ in range(2):
        with crash_at_commit(2):
            cycles.run_loop(warehouse, portal, NOW, cycles=2, size=4)
    report_df = cycles.run_loop(warehouse, portal, NOW, cycles=2, size=4)
    assert rows(report_df) == [
        (1, NOW, 4, 1, 1, 1, 0, 4, 1),
        (2, LATER, 4, 1, 1, 1, 0, 4, 2),
    ]
    assert rows(
        warehouse.current()["attempts"].filter("id BETWEEN 5 AND 7"),
        "id",
        "customer_id",
        "status",
    ) == [
        (5, 2, "inactive"),
        (6, 1, "active"),
        (7, 3, "pending"),
    ]

    before_rerun = collect_tables(warehouse, "attempts", "cycle_log")
    cycles.run_loop(warehouse, portal, NOW, cycles=2, size=4)
    assert collect_tables(warehouse, "attempts", "cycle_log") == before_rerun


def test_results_before_an_outage_are_recorded_and_not_requested_again(
    warehouse_of, portal
):
    warehouse = warehouse_of(**make_queue_tables(1, 2))
    requested_chunks = []

    def flaky_resolver(pairs_df):
        requested_chunks.append(rows(pairs_df, "unit"))
        if len(requested_chunks) == 2:
            raise ConnectionError
        return portal(pairs_df)

    with pytest.raises(ConnectionError):
        cycles.run_cycle(warehouse, flaky_resolver, NOW, save_every=1)
    assert rows(warehouse.current()["attempts"], "id", "status") == [
        (1, "pending"),
        (2, "processing"),
        (3, "active"),
    ]

    cycles.run_cycle(warehouse, flaky_resolver, NOW, save_every=1)
    assert requested_chunks == [[(make_unit(1),)], [(make_unit(2),)], [(make_unit(2),)]]
    assert rows(cycles.build_cycle_reports(warehouse.current())) == [
        (NOW, 2, 1, 1, 0, 0, 2, 0)
    ]


def test_service_reuses_sessions_and_tries_up_to_three_times(spark, tmp_path):
    @contextmanager
    def open_session():
        calls = []

        def query(tax_id, num_failures):
            calls.append((tax_id, num_failures))
            if calls.count((tax_id, num_failures)) <= int(num_failures):
                raise TimeoutError
            return "7", "S", ""

        yield query
        (tmp_path / uuid.uuid4().hex).write_text(str(len(calls)))

    records_df = spark.range(80).selectExpr(
        "string(id % 10) AS tax_id", "string(id DIV 20) AS unit"
    )
    service = lookup.service(open_session, sessions=2, keep_alive=0)
    results = rows(lookup.resolve_records(records_df, service), "unit", "flag", "tries")
    assert results == [
        expected
        for expected in (("0", "S", 1), ("1", "S", 2), ("2", "S", 3), ("3", None, 3))
        for _ in range(20)
    ]
    calls_per_session = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert (len(calls_per_session), sum(calls_per_session)) == (2, 10 * (1 + 2 + 3 + 3))


def test_worker_reuses_one_session_across_chunks(spark, warehouse_of):
    @contextmanager
    def open_session():
        session_id = uuid.uuid4().hex
        yield lambda tax_id, unit: (str(os.getpid()), "S", session_id)

    num_chunks = spark.sparkContext.defaultParallelism + 4
    exchange = claims.claim_batch(
        warehouse_of(**make_queue_tables(*range(num_chunks))), NOW
    ).exchange
    results_df = lookups.run_batch_lookups(
        spark, exchange, lookup.service(open_session, sessions=4), save_every=1
    )
    worker_pids, session_ids = zip(*rows(results_df, "partner_no", "error"))
    assert (
        len(set(session_ids)) == len(set(worker_pids)) < len(session_ids) == num_chunks
    )


def test_idle_session_is_closed(spark, tmp_path):
    @contextmanager
    def open_session():
        yield lambda tax_id, unit: ("7", "S", "")
        (tmp_path / "closed").touch()

    lookup.service(open_session, keep_alive=0.2)(
        spark.sql("SELECT '1' AS tax_id, '1' AS unit")
    ).collect()
    assert any((tmp_path / "closed").exists() or time.sleep(0.1) for _ in range(300))


def test_expired_session_is_replaced(spark):
    @contextmanager
    def open_session():
        remaining_responses = ["first", "second"]

        def query(tax_id, unit):
            if not remaining_responses:
                raise PermissionError
            return remaining_responses.pop(0), "S", ""

        yield query

    records_df = spark.range(4).selectExpr("string(id) AS tax_id", "'1' AS unit")
    results = rows(
        lookup.resolve_records(records_df, lookup.service(open_session, sessions=1)),
        "partner_no",
        "tries",
    )
    assert results == [("first", 1), ("first", 2), ("second", 1), ("second", 1)]


def test_non_transient_service_error_is_propagated(spark):
    @contextmanager
    def open_session():
        yield lambda tax_id, unit: {}[unit]

    with pytest.raises(PythonException, match="KeyError"):
        lookup.resolve_records(
            spark.sql("SELECT '1' AS tax_id, '1' AS unit"), lookup.service(open_session)
        ).collect()


def test_table_resolver_resolves_only_matching_pairs(spark):
    lookup_df = make_df(
        spark, "lookup_results", [{"tax_id": "1", "unit": "1", "flag": "N"}]
    )
    records_df = spark.range(1, 3).selectExpr("string(id) AS tax_id", "'1' AS unit")
    results_df = lookup.resolve_records(
        records_df, lookup.make_table_resolver(lookup_df)
    )
    assert rows(results_df, "tax_id", "flag", "tries") == [
        ("1", "N", 1),
        ("2", None, 0),
    ]
