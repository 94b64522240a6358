"""Tests for stream restarts and micro-batch replay. Stream/batch parity is covered by the query tests."""

import os
import random
import time
from datetime import datetime, timedelta
from functools import partial

from holdercheck import schemas
from holdercheck.operators import lookup
from holdercheck.plans import claims, lookups
from holdercheck.sources.batch_files import write_manifests
from holdercheck.streaming import exchange, intake, reports, results
from tests.support import (
    EARLIER,
    CSV_HEADER,
    NOW,
    collect_tables,
    write_to_inbox,
    uncommit_last_micro_batch,
    make_df,
    make_queue_tables,
    rows,
    count_rows_written,
    tax_id,
    make_unit,
)

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def run_and_assert_idempotent(warehouse, job, inbox, checkpoint, *table_names):
    """Process all available input, then replay the last micro-batch and assert that the tables are unchanged."""
    job(warehouse, str(inbox), str(checkpoint)).awaitTermination()
    before_replay = collect_tables(warehouse, *table_names)
    uncommit_last_micro_batch(checkpoint)
    job(warehouse, str(inbox), str(checkpoint)).awaitTermination()
    assert collect_tables(warehouse, *table_names) == before_replay
    return warehouse.current()


def test_arriving_files_are_staged_once(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    landing = tmp_path / "landing"
    (landing / "old").mkdir(parents=True)
    (landing / "old" / "nested.csv").write_text(f"{CSV_HEADER}\nIgnored;9;9\n")
    (landing / "z 1.csv").write_text(f"{CSV_HEADER}\nA;1;2\n")
    intake.stage_arriving_files(
        warehouse, str(landing), str(tmp_path / "progress")
    ).awaitTermination()
    (landing / "a.csv").write_text("Unidade (consumidora);CPF/CNPJ\n3;4\n;5\n")
    (landing / "_b.csv").write_text(CSV_HEADER)
    tables = run_and_assert_idempotent(
        warehouse,
        intake.stage_arriving_files,
        landing,
        tmp_path / "progress",
        "imports",
        "staged_rows",
    )
    assert rows(tables["imports"], "id", "filename") == [
        (1, "z 1.csv"),
        (2, "a.csv"),
        (3, "_b.csv"),
    ]
    assert rows(tables["staged_rows"], "id", "raw_tax_id", "verdict") == [
        (1, "1", "valid"),
        (2, "4", "valid"),
        (3, "5", "invalid"),
    ]


def test_empty_or_rejected_files_are_staged_after_correction(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    landing = tmp_path / "landing"
    landing.mkdir()
    for content_a, content_b in (
        ("", "Nome\nA\n"),
        (f"{CSV_HEADER}\nA;1;1\n", f"{CSV_HEADER}\nA;2;2\nB;3;3\n"),
    ):
        assert warehouse.current()["staged_rows"].isEmpty()
        (landing / "a.csv").write_text(content_a)
        (landing / "b.csv").write_text(content_b)
        intake.stage_arriving_files(
            warehouse, str(landing), str(tmp_path / "progress")
        ).awaitTermination()
    assert rows(warehouse.current()["imports"], "filename", "total_rows") == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]


def test_backlog_is_processed_in_bounded_micro_batches_without_skipping_files(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    landing = tmp_path / "landing"
    (landing / "filename=parts.csv").mkdir(parents=True)
    files = {
        "c.csv": f"{CSV_HEADER}\nA;1;1",
        "filename=parts.csv/part-0": f"{CSV_HEADER}\nA;2;2",
        "filename=parts.csv/part-1": "A;3;3",
        "a.csv": f"{CSV_HEADER}\nA;4;4",
    }
    for year, (name, text) in enumerate(files.items(), start=10):
        (landing / name).write_text(text)
        os.utime(landing / name, (0, year * 365 * 86_400))
    start_stream = partial(
        intake.stage_arriving_files,
        warehouse,
        str(landing),
        str(tmp_path / "progress"),
        max_files=2,
    )
    stream = start_stream(clock=partial(next, iter([EARLIER, NOW])))
    stream.awaitTermination()
    assert [progress.sources[0].numInputRows for progress in stream.recentProgress] == [
        2,
        2,
    ]

    (landing / "copied with its old time.csv").write_text(CSV_HEADER)
    os.utime(landing / "copied with its old time.csv", (0, 1))
    start_stream(clock=lambda: NOW + HOUR).awaitTermination()
    assert rows(
        warehouse.current()["imports"], "id", "filename", "total_rows", "finished_at"
    ) == [
        (1, "c.csv", 1, EARLIER),
        (2, "parts.csv", 2, EARLIER),
        (3, "a.csv", 1, NOW),
        (4, "copied with its old time.csv", 0, NOW + HOUR),
    ]


def test_replayed_rows_are_promoted_once(warehouse_of, tmp_path):
    warehouse = warehouse_of(imports=[{"id": 1, "status": "completed"}])
    write_to_inbox(
        tmp_path / "inbox",
        "staged_rows",
        [
            {
                "id": 1,
                "import_id": 1,
                "row_idx": 0,
                "tax_id": "1",
                "unit": "1",
                "verdict": "valid",
            }
        ],
    )
    tables = run_and_assert_idempotent(
        warehouse,
        intake.promote_arriving_rows,
        tmp_path / "inbox",
        tmp_path / "progress",
        "attempts",
        "staged_rows",
    )
    assert (tables["attempts"].count(), tables.open_rows("staged_rows").count()) == (
        1,
        0,
    )


def test_partial_and_duplicate_result_deliveries_are_applied_once(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        attempts=[
            {"id": n, "customer_id": n, "status": "processing"} for n in (1, 2, 3)
        ],
        manifest_records=[
            {"batch_id": 1, "pos": n, "attempt_id": n, "tax_id": f"{n}", "unit": "1"}
            for n in (1, 2, 3)
        ],
    )
    result_rows = [
        {"batch_id": 1, "line_no": line_no, "tax_id": tax_id, "unit": "1", "flag": flag}
        for line_no, (tax_id, flag) in enumerate(
            [("1", "S"), ("9", "S"), ("1", "N"), ("2", "N")]
        )
    ]
    write_to_inbox(tmp_path / "inbox", "lookup_results", result_rows[:2])
    results.apply_arriving_results(
        warehouse, str(tmp_path / "inbox"), str(tmp_path / "progress")
    ).awaitTermination()
    write_to_inbox(tmp_path / "inbox", "lookup_results", result_rows)
    tables = run_and_assert_idempotent(
        warehouse,
        results.apply_arriving_results,
        tmp_path / "inbox",
        tmp_path / "progress",
        "attempts",
    )
    assert rows(tables["result_log"], "line_no", "outcome") == list(
        enumerate(["applies", "unknown pair", "not claimed", "applies"])
    )
    assert [status for _, status in rows(tables["attempts"], "id", "status")] == [
        "pending",
        "pending",
        "processing",
        "active",
        "inactive",
    ]


def test_late_checks_are_counted_once_and_do_not_overwrite_newer_status(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(responses=[{"id": 1, "status": "active"}])
    inbox = tmp_path / "inbox"
    for id_, status, updated_at in ((1, "inactive", NOW), (2, "active", EARLIER)):
        check = {
            "id": id_,
            "customer_id": 1,
            "unit_id": 1,
            "response_id": 1,
            "status": status,
            "updated_at": updated_at,
        }
        write_to_inbox(inbox, "attempts", [check])
        run_and_assert_idempotent(
            warehouse,
            reports.maintain_daily_agg,
            inbox,
            tmp_path / "daily",
            "daily_agg",
        )
        run_and_assert_idempotent(
            warehouse,
            reports.maintain_pair_status,
            inbox,
            tmp_path / "pairs",
            "pair_status",
        )
    reports.maintain_pair_status(
        warehouse, str(inbox), str(tmp_path / "new checkpoint")
    ).awaitTermination()
    tables = warehouse.current()
    assert rows(tables["pair_status"], "status", "checks", "active_checks") == [
        ("inactive", 2, 1)
    ]
    assert rows(tables["daily_agg"], "day", "qty") == [
        (EARLIER.date(), 1),
        (NOW.date(), 1),
    ]


def test_timeout_alerts_respect_deadline_boundaries(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    claimed_at = NOW - 2 * HOUR - SECOND
    paths = [str(tmp_path / name) for name in ("claims", "results", "progress")]
    claim_times = [claimed_at] * 4 + [claimed_at + SECOND]
    result_times = [
        claimed_at - SECOND,
        claimed_at,
        claimed_at + 2 * HOUR,
        claimed_at + 2 * HOUR + SECOND,
    ]
    pairs = [
        {
            "batch_id": 1,
            "pos": n,
            "line_no": n,
            "attempt_id": n,
            "tax_id": f"{n}",
            "unit": "1",
        }
        for n in range(5)
    ]
    write_to_inbox(
        tmp_path / "claims",
        "manifest_records",
        [pair | {"claimed_at": ts} for pair, ts in zip(pairs, claim_times)],
    )
    write_to_inbox(
        tmp_path / "results",
        "lookup_results",
        [pair | {"received_at": ts} for pair, ts in zip(pairs, result_times)],
    )

    results.alert_on_timeouts(warehouse, *paths, clock=lambda: NOW).awaitTermination()
    assert rows(warehouse.current()["claim_alerts"], "pos") == [(0,), (3,)]

    uncommit_last_micro_batch(tmp_path / "progress")
    for _ in range(2):
        results.alert_on_timeouts(
            warehouse, *paths, clock=lambda: NOW + SECOND
        ).awaitTermination()
    assert rows(warehouse.current()["claim_alerts"], "pos", "deadline") == [
        (0, NOW - SECOND),
        (3, NOW - SECOND),
        (4, NOW),
    ]


def test_out_of_order_claims_still_trigger_alerts(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    paths = [str(tmp_path / name) for name in ("claims", "results", "progress")]
    for batch_id, age in enumerate([3 * HOUR, 3.25 * HOUR, 900 * HOUR]):
        write_to_inbox(
            tmp_path / "claims",
            "manifest_records",
            [{"batch_id": batch_id, "pos": 0, "claimed_at": NOW - age}],
        )
        results.alert_on_timeouts(
            warehouse, *paths, clock=lambda: NOW
        ).awaitTermination()
    assert rows(warehouse.current()["claim_alerts"], "batch_id") == [(0,), (1,), (2,)]


def test_results_are_read_once_and_retained_for_late_arriving_claims(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of()
    paths = [str(tmp_path / name) for name in ("claims", "results", "progress")]
    rng = random.Random(0)

    def make_events(count, time_column):
        pairs = [
            {"batch_id": rng.randrange(3), "tax_id": f"{rng.randrange(9)}", "unit": "1"}
            for _ in range(count)
        ]
        return [
            pair | {"pos": n, time_column: EARLIER + rng.randrange(40) * HOUR / 4}
            for n, pair in enumerate(pairs)
        ]

    def is_timely_match(result, claim):
        keys_match = all(result[key] == claim[key] for key in ("batch_id", "tax_id"))
        return (
            keys_match
            and claim["claimed_at"]
            <= result["received_at"]
            <= claim["claimed_at"] + 2 * HOUR
        )

    claim_rows = make_events(200, "claimed_at")
    result_rows = make_events(100, "received_at")
    write_to_inbox(tmp_path / "results", "lookup_results", result_rows)
    results.alert_on_timeouts(warehouse, *paths, clock=lambda: NOW).awaitTermination()
    (tmp_path / "results" / "0.parquet").write_text(
        "Ruined on purpose: reading this again would fail."
    )
    write_to_inbox(tmp_path / "claims", "manifest_records", claim_rows)
    results.alert_on_timeouts(warehouse, *paths, clock=lambda: NOW).awaitTermination()
    timed_out = [
        (claim["pos"],)
        for claim in claim_rows
        if not any(is_timely_match(result, claim) for result in result_rows)
    ]
    assert (
        rows(warehouse.current()["claim_alerts"], "pos") == timed_out
        and 50 < len(timed_out) < 150
    )


def test_micro_batch_replay_after_outage_raises_no_false_alerts(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    paths = [str(tmp_path / name) for name in ("claims", "results", "progress")]
    pairs = [{"batch_id": 1, "pos": n, "tax_id": f"{n}", "unit": "1"} for n in range(2)]
    write_to_inbox(tmp_path / "claims", "manifest_records", pairs)
    results.alert_on_timeouts(warehouse, *paths, clock=lambda: NOW).awaitTermination()
    uncommit_last_micro_batch(tmp_path / "progress")
    write_to_inbox(tmp_path / "results", "lookup_results", pairs[:1])
    results.alert_on_timeouts(
        warehouse, *paths, clock=lambda: NOW + 9 * HOUR
    ).awaitTermination()
    assert rows(warehouse.current()["claim_alerts"], "pos") == [(1,)]


def test_running_stream_alerts_without_new_input(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    paths = [str(tmp_path / name) for name in ("claims", "results", "progress")]
    write_to_inbox(
        tmp_path / "claims",
        "manifest_records",
        [{"batch_id": 1, "pos": 0, "claimed_at": NOW}],
    )
    clock = partial(next, iter([NOW, NOW + HOUR]), NOW + 3 * HOUR)
    stream = results.alert_on_timeouts(warehouse, *paths, "100 milliseconds", clock)
    poll_deadline = time.monotonic() + 120
    while (
        "claim_alerts" not in warehouse.current() and time.monotonic() < poll_deadline
    ):
        stream.awaitTermination(0.2)
    stream.stop()
    assert rows(warehouse.current()["claim_alerts"], "deadline") == [(NOW + 2 * HOUR,)]


def test_claim_lookup_and_stream_end_to_end(spark, warehouse_of, tmp_path):
    warehouse = warehouse_of(**make_queue_tables(1, 2))
    now = datetime.now()
    first_batch, _ = (claims.claim_batch(warehouse, now, size=1) for _ in range(2))
    lookup_df = make_df(
        spark,
        "lookup_results",
        [{"tax_id": tax_id(1), "unit": make_unit(1), "flag": "S"}],
    )
    lookups.run_batch_lookups(
        spark, first_batch.exchange, lookup.make_table_resolver(lookup_df)
    )

    start_stream = partial(exchange.watch_exchange, clock=lambda: now + 3 * HOUR)
    table_names = "attempts", "claim_alerts", "archived_results", "manifest_records"
    tables = run_and_assert_idempotent(
        warehouse, start_stream, warehouse.root / "exchange", tmp_path, *table_names
    )
    assert rows(tables["attempts"], "id", "status") == [
        (1, "pending"),
        (2, "processing"),
        (3, "active"),
    ]
    assert rows(tables["claim_alerts"], "attempt_id") == [(2,)]


def test_results_are_held_until_manifest_arrives_and_resent_files_are_deduplicated(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(attempts=[{"id": 1, "status": "processing"}])
    exchange_dir = tmp_path / "exchange"
    start_stream = partial(
        exchange.watch_exchange,
        warehouse,
        str(exchange_dir),
        str(tmp_path / "progress"),
        clock=lambda: NOW,
    )
    (exchange_dir / "batch_id=7").mkdir(parents=True)
    (exchange_dir / "batch_id=7" / "first.csv").write_text(
        "uc;cpf;ativo\n2;1;S\n9;9;S\n"
    )
    start_stream().awaitTermination()
    assert warehouse.current()["held_results"].count() == 2

    record = {"batch_id": 7, "pos": 0, "attempt_id": 1, "tax_id": "1", "unit": "2"}
    write_manifests(
        make_df(spark, "manifest_records", [record]), str(exchange_dir / "manifests")
    )
    (exchange_dir / "batch_id=7" / "sent again.csv").write_text(
        "CPF;UC;ATIVO\n1;2;S\n9;9;S\n"
    )
    start_stream().awaitTermination()
    tables = warehouse.current()
    assert rows(tables["result_log"], "outcome") == [("applies",), ("unknown pair",)]
    assert (tables["held_results"].count(), tables["archived_results"].count()) == (
        0,
        2,
    )


def test_recheck_rewrites_only_the_affected_partition(
    warehouse_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(schemas, "IDS_PER_RANGE", 10)
    warehouse = warehouse_of()
    for ids in (range(200), [255]):
        checks = [
            {"id": n, "customer_id": 1, "unit_id": n % 200, "status": "active"}
            for n in ids
        ]
        write_to_inbox(tmp_path / "inbox", "attempts", checks)
        reports.maintain_pair_status(
            warehouse, str(tmp_path / "inbox"), str(tmp_path / "progress")
        ).awaitTermination()
    assert rows(warehouse.current()["pair_status"].groupBy("checks").count()) == [
        (1, 199),
        (2, 1),
    ]
    assert count_rows_written(warehouse, "pair_status") == 200 + 10
