"""Alerts for claims that received no result by their deadline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators.joins import union_all
from holdercheck.operators.queue import CLAIM_LIFETIME
from holdercheck.operators.results import find_unanswered
from holdercheck.plans.recording import CLAIM_ORDER
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources.tables import TableSnapshot
from holdercheck.sources.warehouse import ChangeSet

DEADLINE_SQL = f"claimed_at + INTERVAL {CLAIM_LIFETIME.total_seconds():.0f} SECONDS"

# Predicates for an on-time result. The second also excludes results received before the claim.
BY_DEADLINE_SQL = f"received_at <= {DEADLINE_SQL}"
WITHIN_CLAIM_SQL = f"received_at BETWEEN claimed_at AND {DEADLINE_SQL}"


def add_alerts(
    changes: ChangeSet,
    tables: TableSnapshot,
    claims: DataFrame | None,
    results: DataFrame,
    on_time_sql: str,
    now: datetime | None,
) -> None:
    """Track the manifest records in ``claims`` until ``results`` answer them, and add alerts for overdue ones.

    Pass ``claims=None`` if no claims or results have arrived, and ``now=None`` if results may still be incomplete.
    Unanswered claims stay in ``watched_claims`` until their deadline, so it holds at most two hours of claims. There is
    no watermark, so late-arriving claims are always evaluated. A redelivered claim does not raise a duplicate alert.
    """
    overdue_sql = f"{DEADLINE_SQL} < TIMESTAMP_NTZ '{now}'" if now else "false"
    watched_claims, stats = materialize_with_aggregates(
        (
            tables["watched_claims"]
            if claims is None
            else union_all([tables["watched_claims"], claims])
        ),
        due=F.expr(f"count_if({overdue_sql})"),
        first=F.min("batch_id"),
        last=F.max("batch_id"),
    )
    if stats["first"] is None or (claims is None and not stats["due"]):
        return
    in_batch_range = F.col("batch_id").between(stats["first"], stats["last"])
    unanswered = find_unanswered(
        watched_claims.distinct(), results.filter(in_batch_range), on_time_sql
    )
    if stats["due"]:
        unanswered = materialize(unanswered)
        alerts = unanswered.filter(overdue_sql).join(
            tables["claim_alerts"].filter(in_batch_range),
            list(CLAIM_ORDER),
            "left_anti",
        )
        changes.append["claim_alerts"] = alerts.withColumn(
            "deadline", F.expr(DEADLINE_SQL)
        )
    changes.replace["watched_claims"] = unanswered.filter(f"NOT ({overdue_sql})")
