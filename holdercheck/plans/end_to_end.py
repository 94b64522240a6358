"""Pipelines that chain several jobs. Each job skips completed work, so a failed pipeline can simply be rerun."""

from __future__ import annotations

from datetime import datetime

from holdercheck.operators.dashboard import Dashboard
from holdercheck.operators.lookup import Resolver
from holdercheck.plans import cycles, promotion, reporting, staging
from holdercheck.sources.warehouse import Warehouse


def ingest(
    warehouse: Warehouse, path: str, now: datetime
) -> tuple[staging.StagingTotals, promotion.PromotionResult]:
    """Stage the files at ``path``, then promote all pending staged rows, including those from earlier runs."""
    return staging.stage_files(warehouse, path, now), promotion.promote(warehouse, now)


def run_pipeline(
    warehouse: Warehouse,
    path: str,
    resolver: Resolver,
    now: datetime,
    size: int = cycles.CYCLE_BATCH_SIZE,
) -> Dashboard:
    """Ingest, run one verification cycle and refresh the reports. Restart with the same ``now``."""
    warehouse.copy_open_rows("attempts")
    ingest(warehouse, path, now)
    cycles.run_cycle(warehouse, resolver, now, size)
    if failures := reporting.refresh_reports(warehouse):
        raise ExceptionGroup(
            f"could not refresh {', '.join(failures)}", list(failures.values())
        )
    return reporting.dashboard(warehouse)
