"""Recording: merge lookup results into the attempt history and archive their batches."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.operators import queue
from holdercheck.operators.joins import (
    broadcast_if_small,
    add_membership_flag,
    join_summary,
    union_all,
)
from holdercheck.operators.ordering import add_row_numbers
from holdercheck.operators.results import (
    RESULT_KEY,
    UNMATCHED_OUTCOMES,
    get_batch_timestamps,
    classify_matched,
    classify_unmatched,
    classify_answers,
    match,
)
from holdercheck.schemas import conform_to_schema
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources.batch_files import read_manifest_records, read_results
from holdercheck.sources.filesystem import Folder
from holdercheck.sources.tables import TableSnapshot
from holdercheck.sources.warehouse import ChangeSet, Warehouse

log = logging.getLogger(__name__)

CLAIM_ORDER = ("batch_id", "pos")

# Line numbers restart at 0 in every file, so the deduplication key also needs a hash of the row's content.
_ROW_HASH_EXPR = (
    "xxhash64(to_json(struct(tax_id, unit, partner_no, flag, error))) AS row_hash"
)
_RESULT_DEDUP_KEY = (*RESULT_KEY, "row_hash")


@dataclass(frozen=True)
class RecordingRules:
    """Rules for matching results to claims, choosing one result per claim, and assigning ids to the new rows."""

    find_claims: Callable[[DataFrame, DataFrame], DataFrame] = match
    precedence: Sequence[str] = RESULT_KEY
    numbering: Sequence[str] = RESULT_KEY


@dataclass(frozen=True)
class RecordingSummary:
    """The new results, each with its ``outcome``, and summary counts. ``released`` counts stale claims."""

    outcomes: DataFrame
    received: int
    applied: int
    unmatched: int
    active: int
    inactive: int
    released: int


def apply_result_files(
    warehouse: Warehouse,
    manifests_path: str,
    results: str,
    now: datetime,
    batch_id: int | None = None,
    dry_run: bool = False,
) -> RecordingSummary:
    """Match the CSV files at ``results`` to the JSON manifests at ``manifests_path`` and apply them."""
    if not Folder(warehouse.spark, results).exists():
        raise FileNotFoundError(results)
    records = read_manifest_records(warehouse.spark, manifests_path, batch_id)
    results_df = received(read_results(warehouse.spark, results, batch_id), now)
    return apply_results(warehouse, records, results_df, now, dry_run=dry_run)


def received(raw_df: DataFrame, now: datetime) -> DataFrame:
    """Map result file rows to the ``lookup_results`` schema, with ``now`` as ``received_at``."""
    return raw_df.withColumnRenamed("row_idx", "line_no").withColumn(
        "received_at", timestamp_ntz_literal(now)
    )


def apply_results(
    warehouse: Warehouse,
    records: DataFrame,
    results: DataFrame,
    now: datetime,
    release_stale: bool = True,
    dry_run: bool = False,
) -> RecordingSummary:
    """Append each claim's first result to the history and requeue the claimed attempt.

    Every result is written to ``result_log`` with its outcome. At most one result is applied per claim and batch,
    so reapplying a file is idempotent, even if its attempts have since been claimed again. Additional files for
    the same batch are applied, and previously unmatched results are retried.
    """
    tables = warehouse.current()
    summary, changes = prepare_recording(tables, records, results, now, release_stale)
    if not dry_run:
        warehouse.commit(tables, changes)
    return summary


def prepare_recording(
    tables: TableSnapshot,
    records: DataFrame,
    results: DataFrame,
    now: datetime,
    release_stale: bool = True,
    rules: RecordingRules = RecordingRules(),
) -> tuple[RecordingSummary, ChangeSet]:
    """Build the summary and change set for ``apply_results`` without committing."""
    incoming = _IncomingResults(tables, records, results)
    outcomes_df, counts = materialize_with_aggregates(
        classify_answers(incoming.new_outcomes(rules)),
        received=F.count("*"),
        applied=F.expr("count_if(outcome = 'applies')"),
        unmatched=F.expr(f"count_if(outcome IN {UNMATCHED_OUTCOMES})"),
        **{
            status: F.expr(f"count_if(outcome = 'applies' AND status = '{status}')")
            for status in ("active", "inactive")
        },
    )
    if counts["unmatched"]:
        log.warning(
            "%d results match no claim and are not applied; see result_log",
            counts["unmatched"],
        )

    order_by = [*map(F.expr, rules.numbering), "attempt_id"]
    applied_df = add_row_numbers(
        outcomes_df.filter("outcome = 'applies'"),
        order_by,
        "result_id",
        tables.last_id("attempts") + 1,
    )
    history_df = conform_to_schema(
        applied_df.withColumns(
            {"id": F.col("result_id"), "extracted_at": timestamp_ntz_literal(now)}
        ),
        "attempts",
        now,
    )
    answered_ids_df = broadcast_if_small(
        applied_df.selectExpr("attempt_id AS id"), counts["applied"]
    )

    def filter_answered_or_released(claims_df: DataFrame) -> DataFrame:
        is_released = queue.is_stale(now) & release_stale
        return add_membership_flag(claims_df, answered_ids_df, "answered").filter(
            F.col("answered") | is_released
        )

    claim_partitions = tables.partitions_with(
        "attempts", filter_answered_or_released, "processing"
    )
    changes = ChangeSet()
    if claim_partitions.chosen:
        attempts_df = queue.requeue(claim_partitions.rows, answered_ids_df, now)
        attempts_df = (
            queue.release_stale(attempts_df, now) if release_stale else attempts_df
        )
        changes.overwrite(claim_partitions, attempts_df.unionByName(history_df))
    if counts["received"]:
        changes.append["result_log"] = union_all(
            [applied_df, outcomes_df.filter("outcome <> 'applies'")]
        )
        changes.append |= incoming.unarchived()
    return (
        RecordingSummary(
            outcomes_df, **counts, released=claim_partitions.chosen - counts["applied"]
        ),
        changes,
    )


def archive_batches(
    warehouse: Warehouse, records: DataFrame, results: DataFrame
) -> TableSnapshot:
    """Archive the manifest and results of every answered batch under the timestamp of its latest result."""
    tables = warehouse.current()
    incoming = _IncomingResults(tables, records, results)
    return warehouse.commit(tables, ChangeSet(append=incoming.unarchived()))


class _IncomingResults:
    """Deduplicated incoming results and their batches' manifest records, materialized so each is read only once."""

    def __init__(self, tables: TableSnapshot, records: DataFrame, results: DataFrame):
        results = conform_to_schema(results, "lookup_results")
        deduped_df = results.groupBy(results.drop("received_at").columns).agg(
            F.min("received_at").alias("received_at")
        )
        deduped_df = deduped_df.selectExpr("*", _ROW_HASH_EXPR)
        self.results, batch_range = materialize_with_aggregates(
            deduped_df, first=F.min("batch_id"), last=F.max("batch_id")
        )
        # Batch ids increase over time, so this range predicate lets scans skip all older batches.
        self._in_span = F.col("batch_id").between(
            batch_range["first"], batch_range["last"]
        )
        self.records = materialize(records.filter(self._in_span))
        # Incoming batches are usually newer than all stored ones, in which case they cannot duplicate stored rows.
        self._all_new = batch_range["first"] is None or batch_range[
            "first"
        ] > tables.last_id("answered batches")
        self._tables = tables

    def _stored(self, table: str) -> DataFrame:
        """Return the table's existing rows in the incoming batch id range."""
        return self._tables[table].filter(self._in_span & (not self._all_new))

    def new_outcomes(self, rules: RecordingRules) -> DataFrame:
        """Classify the results that are not logged yet, or were logged as unmatched and now have another outcome."""
        logged_df = self._stored("result_log")
        unprocessed_df = self.results.join(
            logged_df.filter(f"outcome NOT IN {UNMATCHED_OUTCOMES}"),
            list(_RESULT_DEDUP_KEY),
            "left_anti",
        )
        joined_df = rules.find_claims(unprocessed_df, self.records)
        already_applied_df = self._stored("result_log").filter("outcome = 'applies'")
        claims_df = self._tables.open_rows("attempts", "processing")
        matched_df = classify_matched(
            joined_df, claims_df, [*rules.precedence, "row_hash"], already_applied_df
        )
        unmatched_df = classify_unmatched(joined_df, self.records)
        return union_all(
            [
                matched_df,
                unmatched_df.join(
                    self._stored("result_log"),
                    [*_RESULT_DEDUP_KEY, "outcome"],
                    "left_anti",
                ),
            ]
        )

    def unarchived(self) -> dict[str, DataFrame]:
        """Return the rows missing from each archive table. Late results reuse their batch's original ``batch_ts``."""
        archived_df = (
            self._stored("archived_manifests").select("batch_id", "batch_ts").distinct()
        )
        timestamps_df = get_batch_timestamps(self.records, self.results).join(
            archived_df, "batch_id", "left_anti"
        )
        timestamps_df = materialize(timestamps_df.union(archived_df))

        def find_missing_rows(
            df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
        ) -> DataFrame:
            missing_df = join_summary(
                df, existing_df.select(*join_keys).distinct(), join_keys, "left_anti"
            )
            return join_summary(
                missing_df, timestamps_df, ["batch_id"], "inner"
            ).sortWithinPartitions("batch_ts", *join_keys)

        manifests_df = self._stored("archived_manifests")
        results_df = self._stored("archived_results")
        return {
            "archived_manifests": find_missing_rows(
                self.records, manifests_df, [*CLAIM_ORDER, "attempt_id"]
            ),
            "archived_results": find_missing_rows(
                self.results,
                results_df.selectExpr("*", _ROW_HASH_EXPR),
                _RESULT_DEDUP_KEY,
            ),
        }
