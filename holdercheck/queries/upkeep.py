"""Maintenance queries: data quality checks, repairs, cascading deletes and dry runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators import quality, reports
from holdercheck.operators.linkage import PLACEHOLDER_TAX_ID
from holdercheck.plans import maintenance, recording, reporting
from holdercheck.plans.preview import DryRunWarehouse
from holdercheck.plans.promotion import ENTITY_TABLES
from holdercheck.queries.reports import (
    DAILY_SOURCES,
    create_attributed_sandbox,
    daily_status_agg,
)
from holdercheck.queries.snapshot import AS_OF, read, read_tables, create_sandbox


def check_report_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violation count for each dashboard invariant."""
    daily_agg = daily_status_agg(spark, folder)
    daily_summary = reports.build_daily_summary(daily_agg)
    message_counts = reports.compute_message_distribution(daily_agg)
    return quality.check_reports(
        daily_agg, daily_summary, message_counts, read(spark, folder, "attempts")
    )


def reconcile_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ``daily_agg`` with its source rows, overall and by status, message, day and month."""
    return quality.reconcile_daily_counts(
        daily_status_agg(spark, folder), *read_tables(spark, folder, *DAILY_SOURCES)
    )


def reconcile_under_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ``daily_agg`` with its source rows under every day and company filter, and explain any differences."""
    return reporting.reconcile_filters(create_attributed_sandbox(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Check the key, not-null, allowed-status and length constraints that a database would enforce."""
    return quality.check_constraints(
        {table: read(spark, folder, table) for table in quality.AUDITED_TABLES}
    )


def repair_invalid_states(spark: SparkSession, folder: str) -> DataFrame:
    """Fix misspelled statuses, requeue attempts that left the queue without a response, and return the changes."""
    return maintenance.repair_statuses(
        create_sandbox(spark, folder, "attempts", "responses")
    )


def upsert_response_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the standard responses into the catalog, and return it with the changes marked."""
    return maintenance.seed_catalog(create_sandbox(spark, folder, "responses"))


def _build_customer_delete_conditions(vendor: str) -> dict[str, Column]:
    return {
        "customers": (F.col("tax_id") == PLACEHOLDER_TAX_ID)
        | (F.col("vendor") == vendor)
    }


def cascade_delete_customers(
    spark: SparkSession, folder: str, vendor: str = "vendor5"
) -> DataFrame:
    """Cascade-delete the placeholder customer and all customers of ``vendor``, and return the affected rows."""
    return maintenance.cascade_delete(
        create_sandbox(spark, folder, *ENTITY_TABLES),
        _build_customer_delete_conditions(vendor),
    )


def cascade_delete_references(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete disabled units, retired responses and incomplete imports, and return the affected rows."""
    warehouse = create_sandbox(
        spark,
        folder,
        *maintenance.OBSOLETE_ROW_CONDITIONS,
        "attempts",
        "addresses",
        "staged_rows",
    )
    return maintenance.cascade_delete(warehouse, maintenance.OBSOLETE_ROW_CONDITIONS)


def preview_table_changes(
    spark: SparkSession, folder: str, now: datetime = AS_OF, vendor: str = "vendor5"
) -> DataFrame:
    """Return the cell-level diff from a dry run that applies results, repairs statuses and then deletes customers."""
    diff_tables = (*ENTITY_TABLES, "responses")
    warehouse = create_sandbox(spark, folder, *diff_tables)
    warehouse.copy_open_rows("attempts")
    dry_run_warehouse = DryRunWarehouse(warehouse)
    recording.apply_results(
        dry_run_warehouse,
        *read_tables(spark, folder, "manifest_records", "lookup_results"),
        now,
    )
    maintenance.repair_statuses(dry_run_warehouse)
    maintenance.cascade_delete(
        dry_run_warehouse, _build_customer_delete_conditions(vendor)
    )
    return dry_run_warehouse.changed_cells(diff_tables)
