"""The verification cycle: claim a batch, look it up and record the answers.

A cycle is identified by its start time. It commits twice, after claiming and after recording, and tracks
the open batch in the commit metadata in between. Rerunning it with the same start time therefore resumes
an interrupted cycle, and is a no-op for a completed one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.operators.lookup import Resolver
from holdercheck.operators.queue import DEDUPLICATE_PAIRS_POLICY, ClaimPolicy
from holdercheck.operators.results import match, match_by_position
from holdercheck.plans import claims, lookups, recording, reporting
from holdercheck.sources.batch_files import (
    Exchange,
    read_manifest_records,
    read_results,
)
from holdercheck.sources.tables import TableSnapshot
from holdercheck.sources.warehouse import ChangeSet, Warehouse

log = logging.getLogger(__name__)

CYCLE_BATCH_SIZE = 500
CYCLE_INTERVAL = timedelta(seconds=60)

_LAST_START_KEY = "last_cycle_started_at"
_OPEN_BATCH_KEY = "open_cycle_batch"

# Caches the version of the last log entry (logged_in) and how many pending attempts were claimed from then to up_to.
_QUEUE_COUNTS_KEY = "cycle_queue_tally"


def run_cycle(
    warehouse: Warehouse,
    resolver: Resolver,
    now: datetime,
    size: int = CYCLE_BATCH_SIZE,
    resume: bool = True,
    save_every: int | None = None,
    policy: ClaimPolicy = ClaimPolicy(),
) -> None:
    """Run the cycle that starts at ``now``, unless it or a later one has already started.

    Any unfinished cycle is completed first. If ``resume`` is false, its batch is looked up from the beginning instead
    of from where it stopped. If the lookup fails, the answers saved so far are recorded before the error is re-raised.
    """
    _execute_cycle(
        warehouse,
        resolver,
        now,
        lambda: _start(warehouse, now, size, policy, whole_queue=False),
        resume,
        save_every,
    )


def verify_whole_queue(
    warehouse: Warehouse,
    resolver: Resolver,
    now: datetime,
    size: int | None = None,
    save_every: int | None = None,
    policy: ClaimPolicy = DEDUPLICATE_PAIRS_POLICY,
) -> None:
    """Check every pending pair once, release stale claims and update the daily table.

    All batches are processed in a single cycle, so the number of jobs does not grow with the backlog. To restart,
    call it again with the same ``now``.
    """
    _execute_cycle(
        warehouse,
        resolver,
        now,
        lambda: _start(warehouse, now, size, policy, whole_queue=True),
        True,
        save_every,
    )
    claims.release_stale_claims(warehouse, now)
    reporting.merge_daily(warehouse)


def run_loop(
    warehouse: Warehouse,
    resolver: Resolver,
    start: datetime,
    cycles: int,
    size: int = CYCLE_BATCH_SIZE,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Run cycles sequentially with start times ``interval`` apart, and return one report row per cycle."""
    for index in range(cycles):
        run_cycle(warehouse, resolver, start + index * interval, size)
    start_times = F.sequence(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(start + max(cycles - 1, 0) * interval),
        F.lit(interval),
    )
    cycle_number = (
        F.array_position(start_times, F.col("started_at")).cast("int").alias("cycle")
    )
    return (
        build_cycle_reports(warehouse.current())
        .select(cycle_number, "*")
        .filter(F.col("cycle").between(1, cycles))
    )


def build_cycle_reports(tables: TableSnapshot) -> DataFrame:
    """Aggregate the cycle log to one row per cycle. A cycle has multiple log entries if its lookup failed."""
    sum_columns = ("active", "inactive", "unresolved", "released")
    return (
        tables["cycle_log"]
        .groupBy("started_at")
        .agg(
            F.expr("max(claimed) AS claimed"),
            *(F.expr(f"sum({name}) AS {name}") for name in sum_columns),
            *(
                F.expr(f"max_by({name}, version) AS {name}")
                for name in ("pending_after", "processing_after")
            ),
        )
    )


def _execute_cycle(
    warehouse: Warehouse,
    resolver: Resolver,
    now: datetime,
    start_cycle: Callable[[], bool],
    resume: bool,
    save_every: int | None,
) -> None:
    metadata = warehouse.current().notes
    if metadata.get(_OPEN_BATCH_KEY):
        _finish_cycle(warehouse, resolver, now, resume, save_every)
    if _LAST_START_KEY in metadata and now <= datetime.fromisoformat(
        metadata[_LAST_START_KEY]
    ):
        log.info(
            "no new cycle for %s: the last one started at %s",
            now,
            metadata[_LAST_START_KEY],
        )
    elif start_cycle():
        _finish_cycle(warehouse, resolver, now, True, save_every)


def _start(
    warehouse: Warehouse,
    now: datetime,
    size: int | None,
    policy: ClaimPolicy,
    whole_queue: bool,
) -> bool:
    """Claim the cycle's batches and return whether anything was claimed."""
    warehouse.copy_open_rows("attempts")
    tables = warehouse.current()
    selected = (claims.select_all_batches if whole_queue else claims.select_batch)(
        tables, now, size, policy
    )
    claim, changes = claims.prepare_claim(warehouse, tables, selected, now, policy)
    changes.notes[_LAST_START_KEY] = now.isoformat()
    if claim.exchange is None:
        _add_log_entry(changes, tables, now)
    else:
        changes.notes[_OPEN_BATCH_KEY] = {
            "exchange": claim.exchange.root,
            "claimed": claim.size,
        }
        changes.notes[_OPEN_BATCH_KEY]["deduplicated"] = policy.deduplicate
        if (cached_counts := _get_cached_queue_counts(tables)) and set(
            policy.statuses
        ) == {"pending"}:
            changes.notes[_QUEUE_COUNTS_KEY] = cached_counts | {
                "up_to": tables.version + 1,
                "claimed": claim.size,
            }
    warehouse.commit(tables, changes)
    return claim.exchange is not None


def _finish_cycle(
    warehouse: Warehouse,
    resolver: Resolver,
    now: datetime,
    resume: bool,
    save_every: int | None,
) -> None:
    exchange = Exchange(warehouse.current().notes[_OPEN_BATCH_KEY]["exchange"])
    try:
        lookups.run_batch_lookups(
            warehouse.spark, exchange, resolver, resume, save_every
        )
    except Exception:
        log.error(
            "the lookup of %s stopped; recording the answers that it saved",
            exchange.root,
        )
        _record_answers(warehouse, exchange, now, close=False)
        raise
    _record_answers(warehouse, exchange, now, close=True)


def _record_answers(
    warehouse: Warehouse, exchange: Exchange, now: datetime, close: bool
) -> None:
    spark = warehouse.spark
    tables = warehouse.current()
    records = read_manifest_records(spark, exchange.manifests)
    results = recording.received(read_results(spark, exchange.results), now)
    open_batch = tables.notes[_OPEN_BATCH_KEY]
    started_at = datetime.fromisoformat(tables.notes[_LAST_START_KEY])
    # Match deduplicated batches by position, so each claim gets its own result even if normalised join keys collide.
    rules = recording.RecordingRules(
        match_by_position if open_batch.get("deduplicated") else match,
        numbering=recording.CLAIM_ORDER,
    )
    # Release stale claims only when closing the batch: an open batch must keep its claims however long an outage lasts.
    recorded, changes = recording.prepare_recording(
        tables, records, results, now, close, rules
    )
    counts = recorded.applied, recorded.active, recorded.inactive, recorded.released
    _add_log_entry(changes, tables, started_at, open_batch["claimed"], *counts)
    if close:
        changes.notes[_OPEN_BATCH_KEY] = None
    warehouse.commit(tables, changes)
    log.info(
        "the cycle of %s recorded %d answers to %d claims",
        started_at,
        recorded.applied,
        open_batch["claimed"],
    )


def _get_cached_queue_counts(tables: TableSnapshot) -> dict[str, int] | None:
    """Return the ``_QUEUE_COUNTS_KEY`` entry, or ``None`` if it is missing or another job has since changed the attempts."""
    cached_counts = tables.notes.get(_QUEUE_COUNTS_KEY)
    return (
        cached_counts
        if cached_counts
        and tables.changed_in.get("attempts", 0) <= cached_counts["up_to"]
        else None
    )


def _get_queue_sizes(tables: TableSnapshot) -> DataFrame:
    """Return a single row with the ``pending`` and ``processing`` attempt counts.

    Consecutive cycles derive the counts from the previous log entry, so a loop counts the queue only once.
    """
    if cached_counts := _get_cached_queue_counts(tables):
        last_entry = tables.since(cached_counts["logged_in"] - 1)["cycle_log"]
        claimed = cached_counts["claimed"]
        return last_entry.selectExpr(
            f"pending_after - {claimed} AS pending",
            f"processing_after + {claimed} AS processing",
        )
    count_exprs = (
        f"count_if(status = '{status}') AS {status}"
        for status in ("pending", "processing")
    )
    return tables.open_rows("attempts").selectExpr(*count_exprs)


def _add_log_entry(
    changes: ChangeSet,
    tables: TableSnapshot,
    started_at: datetime,
    claimed: int = 0,
    applied: int = 0,
    active: int = 0,
    inactive: int = 0,
    released: int = 0,
) -> None:
    """Append a log row for the cycle's changes to the attempts in ``tables``. Unresolved answers also count as pending."""
    unresolved = applied - active - inactive
    requeued = applied + released
    changes.append["cycle_log"] = _get_queue_sizes(tables).selectExpr(
        f"TIMESTAMP_NTZ '{started_at}' AS started_at",
        f"{tables.version} AS version",
        f"{claimed} AS claimed",
        f"{active} AS active",
        f"{inactive} AS inactive",
        f"{unresolved} AS unresolved",
        f"{released} AS released",
        f"pending + {requeued + unresolved} AS pending_after",
        f"processing - {requeued} AS processing_after",
    )
    changes.notes[_QUEUE_COUNTS_KEY] = {
        "logged_in": tables.version + 1,
        "up_to": tables.version + 1,
        "claimed": 0,
    }
