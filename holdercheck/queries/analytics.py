"""Analytical queries over the check history and the customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdercheck.operators import estimates, history, linkage
from holdercheck.plans import reporting, scoring
from holdercheck.plans.promotion import ENTITY_TABLES
from holdercheck.queries.snapshot import read, read_tables, create_sandbox
from holdercheck.scratch import new_scratch_path


def verified_contact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the pairs that are currently confirmed, each with one phone and one address."""
    return reporting.export_verified_contacts(
        create_sandbox(spark, folder, *ENTITY_TABLES), new_scratch_path(spark, "export")
    )


def annotate_delivered_lists(
    spark: SparkSession, folder: str, import_id: int | None = None
) -> DataFrame:
    """Export one or all imported lists with each row's current verdict, verdict at load time and next check time."""
    warehouse = create_sandbox(
        spark, folder, "staged_rows", "imports", "customers", "units", "attempts"
    )
    return reporting.export_annotated_lists(
        warehouse, new_scratch_path(spark, "export"), import_id
    )


def pair_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse each pair's history into periods with the same verdict, showing when account holders changed."""
    return history.build_status_periods(read(spark, folder, "attempts"))


def unit_holder_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find unit numbers listed under multiple customers, with the most recently confirmed holder."""
    return history.find_holder_conflicts(
        *read_tables(spark, folder, "units", "attempts")
    )


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers linked by shared unit numbers or phones, for reviewing households and duplicates."""
    return linkage.group_linked_customers(
        *read_tables(spark, folder, "customers", "units", "phones")
    )


def approx_checked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers and pairs checked per day, per month and overall."""
    return estimates.estimate_checked_pairs(read(spark, folder, "attempts"))


def approx_intake_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct pairs per load date and cumulatively, to show whether new files still add new pairs."""
    return estimates.estimate_intake_pairs(
        *read_tables(spark, folder, "staged_rows", "imports")
    )


def approx_recheck_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the interval between consecutive checks of a pair, by month, as a measure of queue turnover."""
    return estimates.estimate_recheck_intervals(read(spark, folder, "attempts"))


def frequent_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Find placeholder tax ids and shared phone numbers that account for an unusually large share of the rows."""
    return estimates.find_frequent_identifiers(
        *read_tables(spark, folder, "staged_rows", "phones")
    )


def predict_active_pairs(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Train on the first verdicts before ``cutoff`` and predict each remaining unit's probability of being confirmed."""
    tables = create_sandbox(spark, folder, *ENTITY_TABLES).current()
    return scoring.train_model(tables, cutoff, new_scratch_path(spark, "model")).scores
