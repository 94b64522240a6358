"""Ingest manifests and result files as they arrive, applying valid files and rejecting malformed ones."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.operators.joins import add_membership_flag, union_all
from holdercheck.operators.ordering import add_row_numbers
from holdercheck.plans.recording import RecordingRules, prepare_recording
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources.exchange_files import FILE_KEY, ParsedFiles
from holdercheck.sources.tables import TableSnapshot
from holdercheck.sources.warehouse import ChangeSet

log = logging.getLogger(__name__)

# A result received before its manifest is treated as arriving at the same time as the manifest.
ARRIVAL_TIME_SQL = "greatest(received_at, claimed_at)"

# Commit metadata key for the number of files rejected since the last accepted file.
CONSECUTIVE_REJECTS_KEY = "exchange_rejects_in_a_row"

_RESULT_ARRIVAL_ORDER = (ARRIVAL_TIME_SQL, "batch_id", "received_at", "line_no")


def get_known_files(tables: TableSnapshot) -> DataFrame:
    """Return the ``FILE_KEY`` of every accepted or rejected file."""
    return union_all(
        tables[name].select(*FILE_KEY) for name in ("accepted_files", "rejected_files")
    )


def get_unresolved_rejected_files(tables: TableSnapshot) -> DataFrame:
    """Return the rejected files that have not been replaced by a newer accepted file at the same path."""
    accepted = tables["accepted_files"].selectExpr(
        "path AS sound_path", "modified_micros AS sound_micros"
    )
    is_replaced = F.expr("path = sound_path AND modified_micros < sound_micros")
    return tables["rejected_files"].join(accepted, is_replaced, "left_anti")


def prepare_file_ingestion(
    tables: TableSnapshot, parsed_files: ParsedFiles, now: datetime
) -> ChangeSet:
    """Return changes that add each file to ``accepted_files`` or ``rejected_files`` and ingest the accepted ones."""
    changes = (
        _prepare_result_changes(tables, parsed_files, now)
        if parsed_files.accepted
        else ChangeSet()
    )
    files = parsed_files.files.withColumn("seen_at", timestamp_ntz_literal(now))
    if parsed_files.accepted:
        changes.append["accepted_files"] = files.filter("reason IS NULL")
    if parsed_files.rejected:
        changes.append["rejected_files"] = files.filter("reason IS NOT NULL")
        log.warning(
            "%d files are damaged and none of their rows apply; see rejected_files",
            parsed_files.rejected,
        )
    return changes


def count_consecutive_rejections(
    parsed_files: ParsedFiles, prior_streak: int
) -> tuple[int, int]:
    """Return the longest and the trailing streak of rejected files by modification time, continuing ``prior_streak``."""
    if not parsed_files.rejected:
        return 0, 0 if parsed_files.accepted else prior_streak
    if not parsed_files.accepted:
        return (
            prior_streak + parsed_files.rejected,
            prior_streak + parsed_files.rejected,
        )
    numbered_files = add_row_numbers(
        parsed_files.files, ["modified_micros", "batch_id", "path"], "place"
    )
    rejected_files = add_row_numbers(
        numbered_files.filter("reason IS NOT NULL"), ["place"], "reject_no"
    )
    streaks = rejected_files.groupBy(
        F.expr("place - reject_no AS accepted_before")
    ).count()
    length_sql = f"count + if(accepted_before = 0, {prior_streak}, 0)"
    return streaks.selectExpr(
        f"max({length_sql})",
        f"max(if(accepted_before = {parsed_files.accepted}, {length_sql}, 0))",
    ).first()


def _prepare_result_changes(
    tables: TableSnapshot, parsed_files: ParsedFiles, now: datetime
) -> ChangeSet:
    """Return changes that store new manifests, apply results that have a manifest and buffer the rest."""
    results = tables["held_results"].unionByName(parsed_files.results)
    # Take the batch IDs from the file listing to avoid parsing the file contents for them.
    batch_ids = (
        tables["held_results"]
        .select("batch_id")
        .union(parsed_files.files.filter("reason IS NULL").select("batch_id"))
    )
    in_batch_range = F.col("batch_id").between(
        *batch_ids.agg(F.min("batch_id"), F.max("batch_id")).first()
    )
    existing_records = tables["manifest_records"].filter(in_batch_range)
    new_records = parsed_files.records.distinct().join(
        existing_records.select("batch_id").distinct(), "batch_id", "left_anti"
    )
    new_records = materialize(new_records)
    records = existing_records.unionByName(new_records)

    results = add_membership_flag(
        results, records.select("batch_id").distinct(), "ready"
    )
    results, counts = materialize_with_aggregates(
        results, ready=F.count_if("ready"), held=F.count_if(~F.col("ready"))
    )
    if counts["held"]:
        log.warning(
            "%d results wait for their manifest; see held_results", counts["held"]
        )
    changes = ChangeSet()
    if counts["ready"]:
        rules = RecordingRules(
            precedence=_RESULT_ARRIVAL_ORDER, numbering=_RESULT_ARRIVAL_ORDER
        )
        _, changes = prepare_recording(
            tables,
            records,
            results.filter("ready"),
            now,
            release_stale=False,
            rules=rules,
        )
    changes.append["manifest_records"] = new_records
    changes.replace["held_results"] = results.filter("NOT ready")
    return changes
