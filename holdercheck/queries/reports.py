"""Queries for the stored report tables and the dashboard."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators import file_reports, origins, reports
from holdercheck.operators.dashboard import build_dashboard
from holdercheck.operators.joins import join_summary
from holdercheck.operators.reports import DAILY_KEY, DIMENSIONS, ReportFilter
from holdercheck.plans import reporting
from holdercheck.queries.snapshot import read, read_tables, create_sandbox
from holdercheck.schemas import ANSWERED
from holdercheck.scratch import materialize
from holdercheck.sources.warehouse import Warehouse

DAILY_SOURCES = ("attempts", "responses")
FILE_SOURCES = ("imports", "staged_rows", "attempts")
REPORT_SOURCES = (*FILE_SOURCES, "responses")

# Default report filters, used unless the caller overrides them.
DASHBOARD_SELECTION = ReportFilter(
    months="2025-03", days=("2025-03-31", "2025-06-02", "2025-06-03")
)
SAVED_SELECTIONS = {
    "all": ReportFilter(),
    "vendor": ReportFilter(vendor="vendor2"),
    "companies": ReportFilter(companies=("north", "coast")),
    "combined": ReportFilter(
        months="2025-03",
        days=("2025-03-31", "2025-06-02"),
        vendor="vendor2",
        companies=("north", "coast"),
        origins=origins.HISTORICAL,
    ),
    "december": ReportFilter(months="2024-12"),
}


def _refresh_or_raise(
    warehouse: Warehouse, *table_names: str, attributed: bool = False
) -> Warehouse:
    """Rebuild the given report tables and return the warehouse, raising the first error if any rebuild fails."""
    for error in reporting.refresh_reports(warehouse, table_names, attributed).values():
        raise error
    return warehouse


def _compute_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compute_daily_counts(*read_tables(spark, folder, *DAILY_SOURCES))


def daily_status_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return ``daily_agg``, which counts finished checks by day, status and response."""
    return _refresh_or_raise(
        create_sandbox(spark, folder, *DAILY_SOURCES), "daily_agg"
    ).current()["daily_agg"]


def create_attributed_sandbox(spark: SparkSession, folder: str) -> Warehouse:
    """Create a sandbox whose ``daily_agg`` includes the company, vendor and origin dimensions."""
    return _refresh_or_raise(
        create_sandbox(spark, folder, *REPORT_SOURCES, "customers", "units"),
        "daily_agg",
        attributed=True,
    )


def attributed_daily_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return ``daily_agg`` with the company, vendor and origin dimensions needed for filtering."""
    return create_attributed_sandbox(spark, folder).current()["daily_agg"]


def vendor_filter_options(
    spark: SparkSession, folder: str, vendor: str | None = None
) -> DataFrame:
    """Return the day, month, company and origin filter options for each vendor, or only for ``vendor``."""
    return reporting.get_filter_options(
        create_attributed_sandbox(spark, folder), vendor
    )


def daily_summary_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of finished checks and the percentage active per day, with a grand total."""
    return reports.build_daily_summary(_compute_daily_counts(spark, folder))


def message_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count finished checks by response message, most frequent first."""
    return reports.compute_message_distribution(_compute_daily_counts(spark, folder))


def unmapped_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statuses that appear in reports but map to neither active nor inactive."""
    return reports.find_unmapped_statuses(_compute_daily_counts(spark, folder))


def report_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's day and month filter options, with counts for each."""
    return reports.build_filter_options(_compute_daily_counts(spark, folder))


def report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three dashboard tables, sorted and paginated deterministically."""
    return build_dashboard(
        _compute_daily_counts(spark, folder),
        file_reports.get_loaded_files(read(spark, folder, "imports")),
    ).pages()


def incremental_daily_refresh(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Build ``daily_agg`` as of ``cutoff``, merge in newer attempts, and return each row with its change type."""
    warehouse = create_sandbox(spark, folder, *DAILY_SOURCES)
    before = reporting.merge_daily(warehouse, cutoff)["daily_agg"].selectExpr(
        *DAILY_KEY, "qty AS stored"
    )
    after = reporting.merge_daily(warehouse)["daily_agg"]
    change_type_sql = "CASE WHEN stored IS NULL THEN 'inserted' WHEN qty > stored THEN 'updated' ELSE 'unchanged' END"
    comparison = join_summary(after, before, DAILY_KEY)
    return comparison.selectExpr(
        *DAILY_KEY,
        "nvl(stored, 0) AS qty_before",
        "qty",
        f"{change_type_sql} AS change",
    )


def file_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct tax ids and pairs per staged file, and reconcile its row counts with the import ledger."""
    return file_reports.count_distinct_per_import(
        *read_tables(spark, folder, "imports", "staged_rows")
    )


def allocate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return ``file_agg``, which allocates outcome totals to files in proportion to their pair counts."""
    return _refresh_or_raise(
        create_sandbox(spark, folder, *FILE_SOURCES), "file_agg"
    ).current()["file_agg"]


def coverage_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return ``coverage_agg``, which estimates the percentage of each file's pairs that was processed."""
    return _refresh_or_raise(
        create_sandbox(spark, folder, *FILE_SOURCES), "coverage_agg"
    ).current()["coverage_agg"]


def file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return results per loaded file, including its pending pair count and active and inactive percentages."""
    imports, staged_rows, attempts = read_tables(spark, folder, *FILE_SOURCES)
    file_weights = file_reports.with_totals(
        materialize(file_reports.compute_file_weights(imports, staged_rows)), attempts
    )
    return file_reports.build_file_report(file_reports.allocate_totals(file_weights))


def first_seen_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact counts of the pairs first seen in each file, broken down by their latest verdict."""
    return file_reports.count_first_seen_pairs(
        *read_tables(
            spark, folder, "imports", "staged_rows", "customers", "units", "attempts"
        )
    )


def refresh_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three report tables and return a summary of each."""
    warehouse = create_sandbox(spark, folder, *REPORT_SOURCES)
    failures = reporting.refresh_reports(warehouse)
    return reporting.describe_reports(warehouse.current(), list(failures))


def dashboard_report(
    spark: SparkSession, folder: str, selection: ReportFilter = DASHBOARD_SELECTION
) -> DataFrame:
    """Return the dashboard for ``selection``: the daily summary, message distribution and per-file results."""
    warehouse = _refresh_or_raise(
        create_sandbox(spark, folder, *REPORT_SOURCES), "daily_agg", "file_agg"
    )
    return reporting.dashboard(warehouse, selection).sections()


def latest_file_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recent source file for each tax id."""
    return origins.get_latest_files(
        *read_tables(spark, folder, "staged_rows", "imports")
    )


def attribute_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Return answered attempts enriched with their response message, company, vendor and source file."""
    attempts, responses, customers, units = read_tables(
        spark, folder, *DAILY_SOURCES, "customers", "units"
    )
    attributed_attempts = origins.attribute_attempts(
        attempts.filter(ANSWERED),
        customers,
        units,
        latest_file_per_customer(spark, folder),
    )
    return reports.with_responses(attributed_attempts, responses, "left").select(
        "id", *DAILY_KEY, *DIMENSIONS
    )


def top_origins(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the ``count`` origins with the most answered attempts."""
    attempts, customers = read_tables(spark, folder, "attempts", "customers")
    return origins.get_top_origins(
        attempts, customers, latest_file_per_customer(spark, folder), count
    )


def filtered_origin_summary(
    spark: SparkSession,
    folder: str,
    selections: Mapping[str, ReportFilter] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return a daily summary of answered attempts for each filter in ``selections``."""
    attempts, customers, units = read_tables(
        spark, folder, "attempts", "customers", "units"
    )
    attributed_attempts = origins.attribute_attempts(
        attempts.filter(ANSWERED), customers, units
    )
    daily_counts = attributed_attempts.groupBy("day", "status", *DIMENSIONS).agg(
        F.count("*").alias("qty")
    )
    return reports.summarize_selections(daily_counts, selections)
