"""Streaming ingestion of claim manifests (JSON) and lookup results (CSV) from the exchange directory."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdercheck.operators.joins import union_all
from holdercheck.plans import exchange
from holdercheck.plans.alerts import BY_DEADLINE_SQL, add_alerts
from holdercheck.plans.exchange import CONSECUTIVE_REJECTS_KEY
from holdercheck.scratch import materialize
from holdercheck.sources import exchange_files
from holdercheck.sources.filesystem import Folder
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from holdercheck.streaming.inbox import MicroBatch, SweepSchedule, start_with_heartbeat

MAX_CONSECUTIVE_REJECTS = 3


class TooManyRejectsError(RuntimeError):
    """Too many consecutive files were malformed, so their producer needs attention. The stream is safe to restart."""


def watch_exchange(
    warehouse: Warehouse,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
    max_rejects: int | None = MAX_CONSECUTIVE_REJECTS,
) -> StreamingQuery:
    """Apply result files under ``folder`` as they arrive, and alert on claims with no result by their deadline.

    A file's batch is given by its ``batch_id=<n>`` directory. Results are buffered in ``held_results`` until a
    valid manifest arrives. Claims never expire, so late results still apply. Each micro-batch is one commit, and
    ingestion is idempotent: neither a restart nor a redelivered file adds or rejects anything twice.

    A malformed file is recorded in ``rejected_files`` with its reason and does not block other files. It may be
    resent under the same or a new name. After ``max_rejects`` consecutive malformed files, the stream commits the
    whole micro-batch and then stops with ``TooManyRejectsError``; ``None`` or 0 disables the limit.

    A worker may keep appending complete lines to its file, and only the new lines are applied; an empty file is
    treated as not yet started. Such changes, and hidden files and directories, are detected by periodic sweeps
    (see ``SweepSchedule``). Alerts are deferred until a sweep to avoid false positives.
    """
    spark = warehouse.spark
    sweep_schedule = SweepSchedule()

    def process_batch(micro_batch: MicroBatch) -> None:
        if micro_batch.size:
            warehouse.copy_open_rows("attempts")
        snapshot, now = warehouse.current(), clock()
        text_dfs = [micro_batch.rows] if micro_batch.size else []
        known_files = exchange.get_known_files(snapshot)
        if should_sweep := not micro_batch.is_repeated and sweep_schedule.is_due():
            text_dfs += map(
                materialize,
                exchange_files.read_missed_files(
                    Folder(spark, folder), known_files, micro_batch.rows
                ),
            )

        changes = ChangeSet()
        claims_df = None
        consecutive_rejects = 0
        if text_dfs:
            new_files = exchange_files.parse_new_files(union_all(text_dfs), known_files)
            changes = exchange.prepare_file_ingestion(snapshot, new_files, now)
            claims_df = new_files.records if new_files.accepted else None
            previous_rejects = snapshot.notes.get(CONSECUTIVE_REJECTS_KEY, 0)
            consecutive_rejects, changes.notes[CONSECUTIVE_REJECTS_KEY] = (
                exchange.count_consecutive_rejections(new_files, previous_rejects)
            )
        if should_stop := max_rejects and consecutive_rejects >= max_rejects:
            changes.notes[CONSECUTIVE_REJECTS_KEY] = 0

        archived_df = snapshot["archived_results"]
        results_df = union_all(
            [archived_df, changes.append.get("archived_results", archived_df.limit(0))]
        )
        add_alerts(
            changes,
            snapshot,
            claims_df,
            results_df,
            BY_DEADLINE_SQL,
            now if should_sweep else None,
        )
        if changes.append or changes.replace:
            warehouse.commit(snapshot, changes)
        if should_stop:
            raise TooManyRejectsError(
                f"{consecutive_rejects} files in a row were damaged; see rejected_files"
            )

    return start_with_heartbeat(
        exchange_files.stream_text(spark, folder), process_batch, checkpoint, every
    )
