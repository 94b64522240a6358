"""Continuous staging and promotion."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdercheck.plans.promotion import promote
from holdercheck.plans.staging import StagingRun
from holdercheck.scratch import materialize_with_aggregates
from holdercheck.sources import contact_files
from holdercheck.sources.tables import repartition_by_import
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from holdercheck.streaming.inbox import (
    MicroBatch,
    SweepSchedule,
    read_inbox,
    start,
    start_with_heartbeat,
)

MAX_FILES_PER_TRIGGER = 1000


def stage_arriving_files(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Stage new contact lists from the landing folder, oldest first and up to ``max_files`` per micro-batch.

    This bounds the commit size while draining a backlog, so an interruption loses at most one commit. The stream
    carries only file names: the ledger prevents a list from being read twice, and a multi-part list is read in full
    when its first part is admitted.

    Periodic scans (see ``SweepSchedule``) pick up hidden files and, once the backlog is drained, lists that were empty
    or rejected on arrival and have since been rewritten.
    """
    spark = warehouse.spark
    hidden_scan_schedule = SweepSchedule()
    rescan_schedule = SweepSchedule()

    def stage_batch(batch: MicroBatch) -> None:
        url_dfs = [batch.rows] if batch.size else []
        if (
            batch.size < max_files
            and not batch.is_repeated
            and rescan_schedule.is_due()
        ):
            url_dfs = [contact_files.visible_urls(spark, landing)]
        if hidden_scan_schedule.is_due():
            url_dfs += contact_files.hidden_urls(spark, landing)
        for urls in url_dfs:
            StagingRun(warehouse, clock()).stage_listed(
                contact_files.deliveries(urls), per_pass=max_files
            )

    return start_with_heartbeat(
        contact_files.stream_urls(spark, landing, max_files),
        stage_batch,
        checkpoint,
        every,
    )


def promote_arriving_rows(
    warehouse: Warehouse,
    inbox: str,
    checkpoint: str,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Promote staged rows that an external loader delivers to an inbox as complete imports.

    Rows whose id is not yet in the staged table are appended, then all pending rows are promoted. Both
    steps are idempotent, so replaying a micro-batch has no effect.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        tables = warehouse.current()
        incoming_df, id_range = materialize_with_aggregates(
            batch_df, first=F.min("id"), last=F.max("id")
        )
        existing_df = tables["staged_rows"].filter(
            F.col("id").between(id_range["first"], id_range["last"])
        )
        new_df = repartition_by_import(
            incoming_df.join(existing_df, "id", "left_anti")
        ).distinct()
        warehouse.commit(tables, ChangeSet(append={"staged_rows": new_df}))
        promote(warehouse, clock())

    return start(
        read_inbox(warehouse.spark, inbox, "staged_rows"),
        merge_batch,
        checkpoint,
        every,
    )
