"""Queries for portal page parsing, lookup results and end-to-end verification cycles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.operators import lookup, results
from holdercheck.operators.entities import PAIR_KEY, ENTITY_ID_COLUMNS
from holdercheck.operators.ordering import renumber_positions
from holdercheck.operators.results import RESULT_KEY
from holdercheck.parallel import run_concurrently
from holdercheck.plans import cycles, end_to_end, lookups, promotion, recording
from holdercheck.queries.queue import QUEUE_TABLES
from holdercheck.queries.snapshot import (
    AS_OF,
    restore_landing_folder,
    read,
    read_tables,
    create_sandbox,
)
from holdercheck.scratch import new_scratch_path
from holdercheck.sources import batch_files
from holdercheck.sources.tables import TableSnapshot


def interpret_lookup_results(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw lookup result to a catalogue response id, a status and a cleaned partner number."""
    answers = results.classify_answers(
        batch_files.conform_header(read(spark, folder, "lookup_results"))
    )
    return results.deduplicate_results(answers, "response_id", "status", "partner_no")


def correlate_results(spark: SparkSession, folder: str) -> DataFrame:
    """Match each result to its claimed attempt and report whether the result would be applied."""
    lookup_results, manifest_records, attempts = read_tables(
        spark, folder, "lookup_results", "manifest_records", "attempts"
    )
    correlated = results.classify_matched(
        results.match(
            results.deduplicate_results(lookup_results, *PAIR_KEY), manifest_records
        ),
        attempts,
    )
    return correlated.select(
        *RESULT_KEY, "attempt_id", "tax_key", "unit_key", "outcome"
    )


def unmatched_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results whose pair is missing from their batch's manifest, with the cause."""
    lookup_results, manifest_records = read_tables(
        spark, folder, "lookup_results", "manifest_records"
    )
    unmatched = results.classify_unmatched(
        results.match(
            results.deduplicate_results(lookup_results, *PAIR_KEY), manifest_records
        ),
        manifest_records,
    )
    return unmatched.selectExpr(*RESULT_KEY, *PAIR_KEY, "outcome AS cause")


def result_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count results by batch and outcome: either applicable or the reason they would be skipped."""
    lookup_results, manifest_records, attempts = read_tables(
        spark, folder, "lookup_results", "manifest_records", "attempts"
    )
    outcomes = results.with_outcomes(
        results.deduplicate_results(lookup_results, *PAIR_KEY),
        manifest_records,
        attempts,
    )
    return outcomes.groupBy("batch_id", "outcome").agg(F.count("*").alias("results"))


def lookup_from_known_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each claimed pair from its latest conclusive result in any batch, which can avoid a new lookup."""
    lookup_results, manifest_records = read_tables(
        spark, folder, "lookup_results", "manifest_records"
    )
    resolver = lookup.make_table_resolver(results.get_latest_answers(lookup_results))
    return lookup.resolve_records(
        manifest_records.select("batch_id", "pos", *PAIR_KEY), resolver
    ).drop("tries")


def lookup_with_external_resolver(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each claimed pair by replaying the lookup service's logged replies, with up to three tries."""
    manifest_records, replies = read_tables(
        spark, folder, "manifest_records", "service_replies"
    )
    return lookup.resolve_records(
        manifest_records.select("batch_id", "pos", *PAIR_KEY),
        lookup.make_replay_resolver(replies),
    )


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch's progress and the number of results that match its manifest."""
    return results.compute_batch_progress(
        *read_tables(spark, folder, "manifest_records", "lookup_results")
    )


def extract_page_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the answer from each stored page. Deduplicates after parsing to avoid shuffling HTML."""
    return lookup.parse_page_answers(
        read(spark, folder, "lookup_pages").select("page_id", "html")
    ).distinct()


def classify_page_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored page as missing, logged out, server error, access denied or fine."""
    state = lookup.classify_page(F.col("html")).alias("page_state")
    return read(spark, folder, "lookup_pages").select("page_id", state).distinct()


def lookup_batch_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume interrupted batches from their files and return the newly appended answers."""
    manifest_records, lookup_results, pages = read_tables(
        spark, folder, "manifest_records", "lookup_results", "lookup_pages"
    )
    exchange = batch_files.Exchange(new_scratch_path(spark, "exchange"))
    run_concurrently(
        spark,
        [
            lambda: batch_files.write_batches(manifest_records, exchange.batches),
            lambda: batch_files.write_results(
                lookup_results.distinct(), exchange.results
            ),
        ],
    )
    answers = lookups.run_batch_lookups(
        spark, exchange, lookup.make_page_resolver(pages)
    )
    positions = renumber_positions(
        manifest_records.select("batch_id", "pos"), "batch_id", "pos", "row_idx"
    )
    return answers.join(positions, ["batch_id", "row_idx"]).select(
        "batch_id", "pos", *PAIR_KEY, *lookup.ANSWER_COLUMNS, "tries"
    )


def _get_changed_attempts(
    before: TableSnapshot, after: TableSnapshot, now: datetime
) -> DataFrame:
    """Return the stored attempts inserted or updated at ``now``, with the change type in ``change``."""
    applied = after["result_log"].filter("outcome = 'applies'")
    logged_changes = applied.selectExpr(
        "stack(2, result_id, 'result', attempt_id, 'requeued') AS (id, logged)"
    )
    previous_statuses = before.open_rows("attempts").selectExpr(
        "id", "status AS old_status"
    )
    updated_attempts = after["attempts"].filter(
        F.col("updated_at") == timestamp_ntz_literal(now)
    )
    change_expr = """CASE WHEN logged IS NOT NULL THEN logged
                     WHEN status <> old_status THEN if(status = 'processing', 'claimed', 'released') END"""
    return (
        updated_attempts.join(logged_changes, "id", "left")
        .join(previous_statuses, "id", "left")
        .selectExpr(
            "id",
            f"{change_expr} AS change",
            *ENTITY_ID_COLUMNS,
            "response_id",
            "partner_no",
            "status",
            "updated_at",
        )
        .filter("change IS NOT NULL")
    )


def apply_lookup_results(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Apply the batch result files to the attempt history and return the inserted or updated attempts."""
    manifest_records, lookup_results = read_tables(
        spark, folder, "manifest_records", "lookup_results"
    )
    exchange = batch_files.Exchange(new_scratch_path(spark, "exchange"))
    run_concurrently(
        spark,
        [
            lambda: batch_files.write_manifests(manifest_records, exchange.manifests),
            lambda: batch_files.write_results(
                lookup_results.distinct(), exchange.results
            ),
        ],
    )
    warehouse = create_sandbox(spark, folder, "attempts")
    before = warehouse.current()
    recording.apply_result_files(warehouse, exchange.manifests, exchange.results, now)
    return _get_changed_attempts(before, warehouse.current(), now)


def verification_cycle(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Run one cycle against the stored pages and return the inserted or updated attempts."""
    warehouse = create_sandbox(spark, folder, *QUEUE_TABLES)
    before = warehouse.current()
    cycles.run_cycle(
        warehouse, lookup.make_page_resolver(read(spark, folder, "lookup_pages")), now
    )
    return _get_changed_attempts(before, warehouse.current(), now)


def verify_whole_queue(
    spark: SparkSession, folder: str, now: datetime = AS_OF, size: int | None = None
) -> DataFrame:
    """Verify every queued pair once against the logged service replies and return the inserted or updated attempts."""
    warehouse = create_sandbox(spark, folder, *QUEUE_TABLES, "responses")
    before = warehouse.current()
    cycles.verify_whole_queue(
        warehouse,
        lookup.make_replay_resolver(read(spark, folder, "service_replies")),
        now,
        size,
    )
    after = warehouse.current()
    attempt_batches = after["result_log"].selectExpr(
        "explode(array(attempt_id, result_id)) AS id", "batch_id AS batch_no"
    )
    changed = _get_changed_attempts(before, after, now).join(
        attempt_batches, "id", "left"
    )
    return changed.selectExpr(
        "id", "change", "batch_no", "* EXCEPT (id, change, batch_no)"
    )


def verification_loop(
    spark: SparkSession, folder: str, start: datetime = AS_OF, count: int = 5
) -> DataFrame:
    """Run cycles at one-minute intervals against the stored pages and return a summary row per cycle."""
    resolver = lookup.make_page_resolver(read(spark, folder, "lookup_pages"))
    return cycles.run_loop(
        create_sandbox(spark, folder, *QUEUE_TABLES), resolver, start, count
    ).drop("started_at")


def files_to_report_run(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Ingest the landed files, run one verification cycle and return the refreshed per-file report."""
    warehouse = create_sandbox(
        spark, folder, "imports", "staged_rows", "responses", *promotion.ENTITY_TABLES
    )
    resolver = lookup.make_page_resolver(read(spark, folder, "lookup_pages"))
    return end_to_end.run_pipeline(
        warehouse, restore_landing_folder(spark, folder), resolver, now
    ).files
