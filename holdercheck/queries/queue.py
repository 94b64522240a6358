"""Queries for inspecting the work queue and for claiming and releasing attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdercheck.operators import queue
from holdercheck.operators.entities import PAIR_KEY
from holdercheck.operators.queue import DEDUPLICATE_PAIRS_POLICY, ClaimPolicy
from holdercheck.plans import claims
from holdercheck.queries.snapshot import AS_OF, read, read_tables, create_sandbox

QUEUE_TABLES = ("attempts", "customers", "units")


def latest_pending_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the queue, keeping the latest pending attempt for each pair."""
    latest = queue.get_latest_pending(*read_tables(spark, folder, *QUEUE_TABLES))
    return latest.selectExpr(
        "id AS attempt_id", *PAIR_KEY, "response_id", "created_at", "updated_at"
    )


def deduplicated_batch(
    spark: SparkSession, folder: str, size: int | None = None
) -> DataFrame:
    """Select the next batch from the deduplicated queue, so that no pair is looked up twice."""
    batch = queue.select_next_batch(
        queue.get_latest_pending(*read_tables(spark, folder, *QUEUE_TABLES)), size
    )
    return batch.selectExpr("pos", "id AS attempt_id", *PAIR_KEY, "updated_at")


def priority_batch_plan(
    spark: SparkSession, folder: str, size: int | None = None
) -> DataFrame:
    """Split the entire queue into batches, prioritizing pending attempts over reprocessing."""
    batches = queue.plan_batches(*read_tables(spark, folder, *QUEUE_TABLES), size)
    return batches.selectExpr(
        "id AS attempt_id", "batch_no", "pos", "status", *PAIR_KEY
    )


def active_holders_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return every attempt that confirmed a holder, with its pair key and partner number."""
    return queue.active_holders(*read_tables(spark, folder, *QUEUE_TABLES))


def queue_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count attempts by status, including how much of the backlog is claimable."""
    return queue.count_by_status(*read_tables(spark, folder, *QUEUE_TABLES))


def _run_claim(
    spark: SparkSession,
    folder: str,
    now: datetime,
    size: int | None,
    policy: ClaimPolicy,
) -> DataFrame:
    warehouse = create_sandbox(spark, folder, *QUEUE_TABLES)
    batch_records = claims.claim_batch(warehouse, now, size, policy=policy).records
    stored_attempts = (
        warehouse.current().open_rows("attempts").withColumnRenamed("id", "attempt_id")
    )
    claimed = batch_records.withColumnRenamed("status", "queued_status").join(
        stored_attempts, "attempt_id"
    )
    return claimed.select(
        "pos",
        "attempt_id",
        *PAIR_KEY,
        "queued_status",
        "queued_at",
        "status",
        "updated_at",
    )


def claim_batch_export(
    spark: SparkSession, folder: str, now: datetime = AS_OF, size: int | None = None
) -> DataFrame:
    """Claim and export the next batch, and return its attempts as stored after the claim."""
    return _run_claim(spark, folder, now, size, ClaimPolicy()).drop("queued_status")


def claim_priority_pairs(
    spark: SparkSession, folder: str, now: datetime = AS_OF, size: int | None = None
) -> DataFrame:
    """Claim and export a batch deduplicated by pair, prioritizing pending attempts over reprocessing."""
    return _run_claim(spark, folder, now, size, DEDUPLICATE_PAIRS_POLICY)


def release_stale_claims(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Release stale claims and return the before and after state of every claim."""
    warehouse = create_sandbox(spark, folder, "attempts")
    claims.release_stale_claims(warehouse, now)
    claims_before = (
        read(spark, folder, "attempts")
        .filter("status = 'processing'")
        .selectExpr("id", "updated_at AS claimed_at")
    )
    comparison = claims_before.join(warehouse.current().open_rows("attempts"), "id")
    return comparison.selectExpr(
        "id", "claimed_at", "status = 'pending' AS released", "status", "updated_at"
    )


def preview_queue_changes(
    spark: SparkSession, folder: str, now: datetime = AS_OF, size: int | None = None
) -> DataFrame:
    """Return the cell-level diff of releasing stale claims and then claiming a batch. Dry run: writes nothing."""
    return queue.preview_claim(*read_tables(spark, folder, *QUEUE_TABLES), now, size)
