"""Claim the oldest queued attempts for a lookup worker, and release claims that time out."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.operators import queue
from holdercheck.operators.joins import broadcast_if_small
from holdercheck.operators.queue import ClaimPolicy
from holdercheck.parallel import run_concurrently
from holdercheck.plans.reporting import DAILY_WATERMARK_KEY
from holdercheck.schemas import OPEN_PHASES
from holdercheck.sources.batch_files import Exchange, write_batches, write_manifests
from holdercheck.sources.tables import (
    PartitionSelection,
    TableSnapshot,
    parse_partition_value,
    get_partition_names,
)
from holdercheck.sources.warehouse import ChangeSet, Warehouse

log = logging.getLogger(__name__)

# Number of oldest partitions a claim scans first (rounded up to whole days), and the growth factor if it needs more.
FRONT_PARTITIONS = 8


@dataclass(frozen=True)
class Claim:
    """Batches starting at ``batch_id``: their manifest records with ``queued_at``, and their exchange folder if exported."""

    batch_id: int
    records: DataFrame
    size: int
    exchange: Exchange | None = None


def claim_batch(
    warehouse: Warehouse,
    now: datetime,
    size: int | None = None,
    dry_run: bool = False,
    policy: ClaimPolicy = ClaimPolicy(),
) -> Claim:
    """Claim the next batch and export it as a CSV with a manifest. Nothing is written if the queue is empty."""
    tables = warehouse.current()
    claim = select_batch(tables, now, size, policy)
    if not dry_run:
        claim, changes = prepare_claim(warehouse, tables, claim, now, policy)
        if claim.exchange is not None:
            warehouse.commit(tables, changes)
    return claim


def select_batch(
    tables: TableSnapshot, now: datetime, size: int | None, policy: ClaimPolicy
) -> Claim:
    """Select the next batch without claiming it."""
    batch, count = queue.find_oldest_claimable(
        _iter_queue_prefixes(tables, policy),
        tables["customers"],
        tables["units"],
        size,
        policy,
    )
    return _build_claim(batch.withColumn("batch_no", F.lit(1)), count, tables, now)


def select_all_batches(
    tables: TableSnapshot, now: datetime, size: int | None, policy: ClaimPolicy
) -> Claim:
    """Split the whole queue into consecutive batches without claiming them."""
    batches = queue.plan_batches(
        tables.open_rows("attempts"), tables["customers"], tables["units"], size, policy
    )
    return _build_claim(batches, batches.count(), tables, now)


def prepare_claim(
    warehouse: Warehouse,
    tables: TableSnapshot,
    claim: Claim,
    now: datetime,
    policy: ClaimPolicy,
) -> tuple[Claim, ChangeSet]:
    """Export the selected batches, and return the updated claim and the changes that mark them as claimed.

    The files are written to a new folder before the commit, so an attempt is never claimed without being exported.
    """
    if claim.size == 0:
        log.info("the queue has nothing to claim")
        return claim, ChangeSet()

    exchange = Exchange(
        warehouse.root / f"exchange/{now:%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    ids = broadcast_if_small(claim.records.selectExpr("attempt_id AS id"), claim.size)
    actions = [
        partial(_find_claimed_partitions, tables, claim, ids),
        partial(write_batches, claim.records, exchange.batches),
        partial(write_manifests, claim.records, exchange.manifests),
    ]
    claimed_partitions, *_ = run_concurrently(warehouse.spark, actions)
    log.info("exported %d attempts to %s", claim.size, exchange.root)

    changes = ChangeSet().overwrite(
        claimed_partitions, queue.claim(claimed_partitions.rows, ids, now, policy)
    )
    changes.append["manifest_records"] = claim.records
    if set(policy.statuses) != {"pending"}:
        # Reports count the other statuses as finished, so claiming those attempts requires a full recompute.
        changes.notes[DAILY_WATERMARK_KEY] = None
    return replace(claim, exchange=exchange), changes


def release_stale_claims(
    warehouse: Warehouse, now: datetime, lifetime: timedelta = queue.CLAIM_LIFETIME
) -> int:
    """Requeue claims older than ``lifetime`` and return the number released."""
    tables = warehouse.current()
    is_stale = queue.is_stale(now, lifetime)
    stale_partitions = tables.partitions_with(
        "attempts", lambda df: df.filter(is_stale), "processing"
    )
    if stale_partitions.chosen:
        warehouse.commit(
            tables,
            ChangeSet().overwrite(
                stale_partitions,
                queue.release_stale(stale_partitions.rows, now, lifetime),
            ),
        )
    log.info("released %d stale claims", stale_partitions.chosen)
    return stale_partitions.chosen


def _iter_queue_prefixes(
    tables: TableSnapshot, policy: ClaimPolicy
) -> Iterator[DataFrame]:
    """Yield the pending attempts up to progressively later cutoff dates, then the whole queue.

    Partitions after the cutoff are pruned without listing their files. If the policy deduplicates or prefers another
    status, only the whole queue is yielded, since the rows it selects may be in any partition.
    """
    if policy.statuses[0] == "pending" and not policy.deduplicate:
        pending_partitions = [
            name
            for name in tables.partition_names("attempts")
            if parse_partition_value(name, "phase") == "pending"
        ]
        dated_partitions = sorted(
            (parse_partition_value(name, "queued_on"), name)
            for name in pending_partitions
        )
        prefix_size = FRONT_PARTITIONS
        while (
            prefix_size < len(dated_partitions)
            and (cutoff_date := dated_partitions[prefix_size - 1][0])
            < dated_partitions[-1][0]
        ):
            prefix = [
                name for queued_on, name in dated_partitions if queued_on <= cutoff_date
            ]
            pending = tables.pruned("attempts", set(prefix)).open_rows(
                "attempts", "pending"
            )
            yield pending.filter(
                f"nvl(date(updated_at) < DATE '{dated_partitions[len(prefix)][0]}', true)"
            )
            prefix_size = FRONT_PARTITIONS * len(prefix)
    yield tables.open_rows("attempts")


def _find_claimed_partitions(
    tables: TableSnapshot, claim: Claim, ids: DataFrame
) -> PartitionSelection:
    """Find the partitions containing the claimed attempts. A long queue is first pruned by their partition values."""
    if len(tables.partition_names("attempts")) > FRONT_PARTITIONS:
        claimed = claim.records.selectExpr(
            "attempt_id AS id", "status", "queued_at AS updated_at"
        )
        tables = tables.pruned("attempts", get_partition_names(claimed, "attempts"))
    return tables.partitions_with(
        "attempts", lambda df: df.join(ids, "id", "left_semi"), *OPEN_PHASES["attempts"]
    )


def _build_claim(
    batch: DataFrame, size: int, tables: TableSnapshot, now: datetime
) -> Claim:
    batch_id = tables.last_id("batches") + 1
    records = batch.select(
        F.expr(f"bigint({batch_id - 1}) + batch_no AS batch_id"),
        "pos",
        timestamp_ntz_literal(now).alias("claimed_at"),
        F.expr("id AS attempt_id"),
        "tax_id",
        "unit",
        "status",
        F.expr("updated_at AS queued_at"),
    )
    return Claim(batch_id, records, size)
