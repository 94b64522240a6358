"""Results and alerts for claims that an external system delivers as Parquet rows. See ``exchange`` for our own files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdercheck.operators.joins import union_all
from holdercheck.operators.queue import CLAIM_LIFETIME
from holdercheck.operators.results import select_boundary_results
from holdercheck.plans.alerts import WITHIN_CLAIM_SQL, add_alerts
from holdercheck.plans.recording import apply_results
from holdercheck.sources.filesystem import Folder
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from holdercheck.streaming.inbox import (
    MicroBatch,
    disk_state_config,
    read_inbox,
    start,
    start_with_heartbeat,
)


def apply_arriving_results(
    warehouse: Warehouse,
    inbox: str,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Apply result rows against the stored manifests as they arrive, without waiting for complete batches.

    Stale claims are not released here, so a late result can still be matched to its claim.
    """

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        apply_results(
            warehouse,
            warehouse.current()["manifest_records"],
            batch_df,
            clock(),
            release_stale=False,
        )

    return start(
        read_inbox(warehouse.spark, inbox, "lookup_results"),
        apply_batch,
        checkpoint,
        every,
    )


def alert_on_timeouts(
    warehouse: Warehouse,
    claims_inbox: str,
    results_inbox: str,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append to ``claim_alerts`` every manifest record whose pair received no result within the claim lifetime.

    Both inboxes stream into a single keyed state, so each result file is read once. The state holds two timestamps
    per pair and batch slot. It is stored on disk and never evicted, because claims may arrive out of order, even
    months after their results.

    ``clock`` returns the time up to which results are considered complete. It is read on every trigger, even when
    both inboxes are idle, since that is when alerts matter most.
    """
    spark = warehouse.spark

    def update_alerts(batch: MicroBatch) -> None:
        tables, changes = warehouse.current(), ChangeSet()
        claims_df = (
            batch.rows.filter("received_at IS NULL").drop("received_at")
            if batch.size
            else None
        )
        results_df = batch.rows.filter("received_at IS NOT NULL")
        add_alerts(
            changes,
            tables,
            claims_df,
            results_df,
            WITHIN_CLAIM_SQL,
            None if batch.is_repeated else clock(),
        )
        if changes.replace:
            warehouse.commit(tables, changes)

    for inbox in (claims_inbox, results_inbox):
        Folder(spark, inbox).create()
    manifest_df = read_inbox(spark, claims_inbox, "manifest_records")
    boundary_results_df = select_boundary_results(
        manifest_df, read_inbox(spark, results_inbox, "lookup_results"), CLAIM_LIFETIME
    )
    state_config = disk_state_config(spark, state_partitions)
    return start_with_heartbeat(
        union_all([manifest_df, boundary_results_df]),
        update_alerts,
        checkpoint,
        every,
        mode="update",
        state=state_config,
    )
