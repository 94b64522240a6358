"""Work queue operations: select, claim and release the attempts that are waiting for a lookup."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal, second_key
from holdercheck.operators.joins import broadcast_if_small, add_membership_flag
from holdercheck.operators.key_filters import collect_id_ranges, filter_by_id_ranges
from holdercheck.operators.ordering import (
    first_per_key,
    add_row_numbers_small,
    add_row_numbers,
    top_k_rows,
)
from holdercheck.scratch import materialize_with_count, materialize_with_aggregates

BATCH_SIZE = 2000
CLAIM_LIFETIME = timedelta(hours=2)
QUEUE_ORDER = ("updated_at", "id")

# Size, in batches, of the queue head that a claim checks first.
HEAD_BATCHES = 2

# Fallback head size, in attempts. Attempts without a customer or unit are never claimed, so they accumulate at the head.
LONG_HEAD = 32_000


@dataclass(frozen=True)
class ClaimPolicy:
    """The claimable ``statuses`` in priority order, and whether to deduplicate by (tax id, unit) pair."""

    statuses: Sequence[str] = ("pending",)
    deduplicate: bool = False

    def waiting(self) -> Column:
        """Return a predicate matching attempts whose status is in ``statuses``."""
        return F.col("status").isin(*self.statuses)

    def priority(self) -> Column:
        """Return the position of an attempt's status in ``statuses``; lower values are claimed first."""
        return F.array_position(F.lit(list(self.statuses)), F.col("status"))


DEDUPLICATE_PAIRS_POLICY = ClaimPolicy(("pending", "reprocess"), deduplicate=True)


def resolve_batch_size(requested: int | None) -> int:
    """Return the requested size, or the default if it is missing or not positive."""
    return requested if requested is not None and requested > 0 else BATCH_SIZE


def _select_tax_ids(customers: DataFrame) -> DataFrame:
    return customers.selectExpr("id AS customer_id", "tax_id")


def _select_unit_numbers(units: DataFrame) -> DataFrame:
    return units.selectExpr("id AS unit_id", "unit")


def with_pair_key(
    attempts: DataFrame, customers: DataFrame, units: DataFrame, need_unit: bool = True
) -> DataFrame:
    """Add ``tax_id`` and ``unit``, dropping attempts with no matching customer or, if ``need_unit``, no matching unit."""
    with_tax_id = attempts.join(_select_tax_ids(customers), "customer_id")
    return with_tax_id.join(
        _select_unit_numbers(units), "unit_id", "inner" if need_unit else "left"
    )


def claimable(
    attempts: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    policy: ClaimPolicy = ClaimPolicy(),
) -> DataFrame:
    """Return the waiting attempts that can be looked up because their customer and unit exist.

    If the policy deduplicates, keep the latest attempt with the highest-priority status for each pair.
    """
    waiting = with_pair_key(attempts.filter(policy.waiting()), customers, units)
    if not policy.deduplicate:
        return waiting
    return first_per_key(
        waiting, ["tax_id", "unit"], [policy.priority(), *map(F.desc, QUEUE_ORDER)]
    )


def get_latest_pending(
    attempts: DataFrame, customers: DataFrame, units: DataFrame
) -> DataFrame:
    """Return the latest pending attempt for each pair. A customer's attempts without a unit count as one pair."""
    pending = with_pair_key(
        attempts.filter("status = 'pending'"), customers, units, need_unit=False
    )
    return first_per_key(
        pending,
        ["tax_id", F.expr("coalesce(unit, '')")],
        [F.desc(c) for c in QUEUE_ORDER],
    )


def active_holders(
    attempts: DataFrame, customers: DataFrame, units: DataFrame
) -> DataFrame:
    """Return every attempt that confirmed a holder, with its pair key. Pairs are not deduplicated."""
    confirmed = with_pair_key(
        attempts.filter("status = 'active'"), customers, units, need_unit=False
    )
    return confirmed.select(
        "id",
        "tax_id",
        "unit",
        "partner_no",
        "status",
        "created_at",
        "updated_at",
        "extracted_at",
    )


def select_next_batch(
    queue: DataFrame, size: int | None = None, policy: ClaimPolicy = ClaimPolicy()
) -> DataFrame:
    """Select one batch, ordered by status priority and then oldest first, with a zero-based ``pos``."""
    order = [policy.priority(), *QUEUE_ORDER]
    return add_row_numbers_small(
        top_k_rows(queue, order, resolve_batch_size(size)), order, "pos", start=0
    )


def find_oldest_claimable(
    queue_prefixes: Iterable[DataFrame],
    customers: DataFrame,
    units: DataFrame,
    size: int | None = None,
    policy: ClaimPolicy = ClaimPolicy(),
) -> tuple[DataFrame, int]:
    """Return the next batch of ``claimable`` attempts, materialized, and its row count.

    ``queue_prefixes`` are progressively longer prefixes of the queue, ending with the whole queue. The search stops
    at the first prefix that fills the batch, so later ones are never read.
    """
    size = resolve_batch_size(size)
    for attempts in queue_prefixes:
        batch, row_count = _select_claimable_batch(
            attempts, customers, units, size, policy
        )
        if row_count == size:
            break
    return batch, row_count


def _select_claimable_batch(
    attempts: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    size: int,
    policy: ClaimPolicy,
) -> tuple[DataFrame, int]:
    """Select a batch, trying the head of the queue first because nearly every attempt is claimable.

    This fast path shuffles none of the three tables and prunes customers and units to the head's id ranges. All
    attempts are joined only if even ``LONG_HEAD`` attempts cannot fill the batch, or if the policy deduplicates.
    """
    waiting = attempts.filter(policy.waiting()).select(
        *QUEUE_ORDER, "customer_id", "unit_id", "status"
    )
    waiting = waiting.filter("unit_id IS NOT NULL")
    min_head_size = HEAD_BATCHES * size
    for head_size in (
        ()
        if policy.deduplicate
        else sorted({min_head_size, max(min_head_size, LONG_HEAD)})
    ):
        head, stats = materialize_with_aggregates(
            top_k_rows(waiting, [policy.priority(), *QUEUE_ORDER], head_size),
            size=F.count("*"),
            customers=collect_id_ranges("customer_id"),
            units=collect_id_ranges("unit_id"),
        )
        tax_ids = _select_tax_ids(filter_by_id_ranges(customers, stats["customers"]))
        unit_numbers = _select_unit_numbers(filter_by_id_ranges(units, stats["units"]))
        with_tax_id = broadcast_if_small(head, stats["size"]).join(
            tax_ids, "customer_id"
        )
        resolved = broadcast_if_small(with_tax_id, stats["size"]).join(
            unit_numbers, "unit_id"
        )
        batch, row_count = materialize_with_count(
            select_next_batch(resolved, size, policy)
        )
        if row_count == size or stats["size"] < head_size:
            return batch, row_count
    return materialize_with_count(
        select_next_batch(claimable(waiting, customers, units, policy), size, policy)
    )


def plan_batches(
    attempts: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    size: int | None = None,
    policy: ClaimPolicy = ClaimPolicy(DEDUPLICATE_PAIRS_POLICY.statuses),
) -> DataFrame:
    """Split all ``claimable`` attempts into batches in priority order, with ``batch_no`` from 1 and ``pos`` from 0."""
    size = resolve_batch_size(size)
    candidates = claimable(attempts, customers, units, policy).select(
        *QUEUE_ORDER, "status", "tax_id", "unit"
    )
    return add_row_numbers(
        candidates, [policy.priority(), *QUEUE_ORDER], "place", start=0
    ).selectExpr(
        "* EXCEPT (place)",
        f"place DIV {size} + 1 AS batch_no",
        f"place % {size} AS pos",
    )


def count_by_status(
    attempts: DataFrame, customers: DataFrame, units: DataFrame
) -> DataFrame:
    """Return, per status, the number of ``attempts``, how many are ``resolvable`` to a pair, and the ``oldest`` update."""
    pair_counts = attempts.groupBy("status", "customer_id", "unit_id").agg(
        F.expr("count(*) AS attempts"), F.expr("min(updated_at) AS oldest")
    )
    pair_counts = add_membership_flag(
        pair_counts, customers.selectExpr("id AS customer_id"), "has_customer"
    )
    pair_counts = add_membership_flag(
        pair_counts, units.selectExpr("id AS unit_id"), "has_unit"
    )
    return pair_counts.groupBy("status").agg(
        F.expr("sum(attempts) AS attempts"),
        F.expr("sum(if(has_customer AND has_unit, attempts, 0)) AS resolvable"),
        F.expr("min(oldest) AS oldest"),
    )


def _update_status(
    attempts: DataFrame, condition: Column, status: str, now: datetime
) -> DataFrame:
    return attempts.withColumns(
        {
            "status": F.when(condition, status).otherwise(F.col("status")),
            "updated_at": F.when(condition, timestamp_ntz_literal(now)).otherwise(
                F.col("updated_at")
            ),
        }
    )


def _update_status_by_ids(
    attempts: DataFrame,
    ids: DataFrame,
    is_eligible: Column,
    new_status: str,
    now: datetime,
) -> DataFrame:
    flagged = add_membership_flag(attempts, ids.select("id"), "chosen")
    return _update_status(flagged, F.col("chosen") & is_eligible, new_status, now).drop(
        "chosen"
    )


def claim(
    attempts: DataFrame,
    ids: DataFrame,
    now: datetime,
    policy: ClaimPolicy = ClaimPolicy(),
) -> DataFrame:
    """Mark the attempts with these ids as processing, if they are still waiting."""
    return _update_status_by_ids(attempts, ids, policy.waiting(), "processing", now)


def requeue(attempts: DataFrame, ids: DataFrame, now: datetime) -> DataFrame:
    """Move answered claims to the back of the queue, so that pairs are rechecked in round-robin order."""
    return _update_status_by_ids(
        attempts, ids, F.col("status") == "processing", "pending", now
    )


def is_stale(now: datetime, lifetime: timedelta = CLAIM_LIFETIME) -> Column:
    """Return a predicate matching claimed attempts that were last updated more than ``lifetime`` ago."""
    return F.expr("status = 'processing'") & (
        F.col("updated_at") < timestamp_ntz_literal(now - lifetime)
    )


def release_stale(
    attempts: DataFrame, now: datetime, lifetime: timedelta = CLAIM_LIFETIME
) -> DataFrame:
    """Return stale claims to the queue, on the assumption that their worker has crashed."""
    return _update_status(attempts, is_stale(now, lifetime), "pending", now)


def preview_claim(
    attempts: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    now: datetime,
    size: int | None = None,
) -> DataFrame:
    """Dry-run releasing stale claims and claiming a batch; return each changed cell's old and new value as strings."""
    queue = attempts.filter("status IN ('pending', 'processing')")
    released = release_stale(
        queue.selectExpr("*", "status AS old_status", "updated_at AS old_updated_at"),
        now,
    )
    batch = select_next_batch(claimable(released, customers, units), size)
    updated = claim(
        released, broadcast_if_small(batch.select("id"), resolve_batch_size(size)), now
    )
    column_diffs = [
        F.struct(
            F.expr(f"old_{name} <> {name} AS changed"),
            F.lit(name).alias("column_name"),
            to_string(f"old_{name}").alias("old_value"),
            to_string(name).alias("new_value"),
        )
        for name, to_string in (("status", F.col), ("updated_at", second_key))
    ]
    return (
        updated.select(F.expr("id AS attempt_id"), F.inline(F.array(*column_diffs)))
        .filter("changed")
        .drop("changed")
    )
