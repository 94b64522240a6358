"""Refresh and query the stored report tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators import file_reports, history, origins, quality, reports
from holdercheck.operators.dashboard import Dashboard, build_dashboard
from holdercheck.operators.joins import union_all
from holdercheck.schemas import FINISHED, import_range
from holdercheck.scratch import materialize
from holdercheck.session import size_shuffle_partitions, estimate_task_count
from holdercheck.sources.tables import TableSnapshot, repartition_by_import
from holdercheck.sources.warehouse import ChangeSet, Warehouse

log = logging.getLogger(__name__)

# Report tables in refresh order, each mapped to its attempt count column.
REPORT_TABLES = {
    "daily_agg": "qty",
    "coverage_agg": "pairs_processed",
    "file_agg": "pairs_processed",
}

# Key in the snapshot's notes for the daily table's watermark. Jobs that rewrite the history clear it.
DAILY_WATERMARK_KEY = "daily_counted"

_ANNOTATED_ROW_SCHEMA = """staged_id bigint, import_id bigint, row_idx bigint, tax_id string, unit string, outcome string,
    partner_no string, checked_at timestamp_ntz, status_at_load string, next_checked_at timestamp_ntz"""


def refresh_reports(
    warehouse: Warehouse,
    table_names: Sequence[str] = tuple(REPORT_TABLES),
    attributed: bool = False,
) -> dict[str, Exception]:
    """Rebuild report tables from a single warehouse snapshot and return any errors by table name.

    Each table is replaced atomically in its own commit, so one failure does not stop the others. With
    ``attributed``, the daily table is also grouped by company, vendor and origin, so reports can filter on them.
    """
    tables = warehouse.current()

    @cache
    def get_file_totals() -> DataFrame:
        weights_df = materialize(
            file_reports.compute_file_weights(tables["imports"], tables["staged_rows"])
        )
        return materialize(file_reports.with_totals(weights_df, tables["attempts"]))

    builders: dict[str, Callable[[], DataFrame]] = {
        "daily_agg": lambda: _build_daily_table(tables, tables["attempts"], attributed),
        "coverage_agg": lambda: file_reports.coverage(get_file_totals()),
        "file_agg": lambda: file_reports.allocate_totals(get_file_totals()),
    }
    failures = {}
    for name in table_names:
        try:
            notes = {DAILY_WATERMARK_KEY: None} if name == "daily_agg" else {}
            with _tune_shuffle_partitions(tables, attributed and name == "daily_agg"):
                warehouse.commit(
                    warehouse.current(),
                    ChangeSet(replace={name: builders[name]()}, notes=notes),
                )
        except Exception as error:
            log.exception("could not refresh %s; it keeps its last content", name)
            failures[name] = error
    return failures


def describe_reports(
    tables: TableSnapshot, failed_tables: Sequence[str] = ()
) -> DataFrame:
    """Return each report table's row count, total attempts and refresh status (``ok``)."""
    return union_all(
        tables[name].selectExpr(
            f"{step} AS step",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"nvl(sum({count_col}), 0) AS total",
            f"{name not in failed_tables} AS ok",
        )
        for step, (name, count_col) in enumerate(REPORT_TABLES.items(), start=1)
    )


class _DailyWatermark(NamedTuple):
    """The attempts aggregated into the daily table, whether it is attributed, and the version of the imports used."""

    last_id: int
    created_before: str
    attributed: bool
    deliveries_version: int = 0

    def condition(self) -> str:
        return f"id <= {self.last_id} AND created_at < TIMESTAMP_NTZ '{self.created_before}'"

    def extends(self, previous: _DailyWatermark) -> bool:
        same_attribution = (self.attributed, self.deliveries_version) == (
            previous.attributed,
            previous.deliveries_version,
        )
        return same_attribution and self.created_before >= previous.created_before


def merge_daily(
    warehouse: Warehouse,
    created_before: datetime = datetime.max,
    attributed: bool = False,
) -> TableSnapshot:
    """Incrementally merge new attempts into the daily table, optionally only those created before a cutoff.

    Finished attempts are immutable and ids only increase, so an id watermark catches late-arriving rows and lets
    the scan skip older history. The first merge after a full refresh or a repair recomputes the table. So does an
    ``attributed`` merge after files were staged or removed, because that changes the origin of old attempts.
    """
    tables = warehouse.current()
    old_watermark = (
        _DailyWatermark(*raw_watermark)
        if (raw_watermark := tables.notes.get(DAILY_WATERMARK_KEY))
        else None
    )
    deliveries_version = (
        max(tables.changed_in.get(name, 0) for name in ("imports", "staged_rows"))
        if attributed
        else 0
    )
    new_watermark = _DailyWatermark(
        tables.last_id("attempts"),
        created_before.isoformat(),
        attributed,
        deliveries_version,
    )
    if new_watermark == old_watermark:
        return tables
    attempts_df = tables["attempts"].filter(new_watermark.condition())
    existing_dfs = []
    if old_watermark and new_watermark.extends(old_watermark):
        attempts_df = attempts_df.filter(f"NOT ({old_watermark.condition()})")
        existing_dfs = [tables["daily_agg"]]
    merged_df = reports.aggregate_daily(
        union_all([_build_daily_table(tables, attempts_df, attributed), *existing_dfs]),
        reports.DIMENSIONS,
    )
    with _tune_shuffle_partitions(tables, attributed):
        return warehouse.commit(
            tables,
            ChangeSet(
                replace={"daily_agg": merged_df},
                notes={DAILY_WATERMARK_KEY: new_watermark},
            ),
        )


def dashboard(
    warehouse: Warehouse, report_filter: reports.ReportFilter | None = None
) -> Dashboard:
    """Build the dashboard from the stored report tables, without scanning the history or the staged rows."""
    tables = warehouse.current()
    return build_dashboard(tables["daily_agg"], tables["file_agg"], report_filter)


def get_filter_options(warehouse: Warehouse, vendor: str | None = None) -> DataFrame:
    """Return the dashboard filter options for one vendor, or for each vendor, from the attributed daily table."""
    daily_df = warehouse.current()["daily_agg"].filter(
        reports.ReportFilter(vendor=vendor).condition()
    )
    return reports.build_vendor_options(
        daily_df, estimate_task_count(warehouse.spark, daily_df.count())
    )


def reconcile_filters(
    warehouse: Warehouse, report_filter: reports.ReportFilter = reports.ReportFilter()
) -> DataFrame:
    """Reconcile the attributed daily table against the attempts for the selected days, months and companies."""
    if report_filter.vendor or report_filter.origins:
        raise ValueError("only days, months and companies can be reconciled")
    tables = warehouse.current()
    source_dfs = (
        tables[name] for name in ("daily_agg", "attempts", "units", "responses")
    )
    return quality.reconcile_filters(*source_dfs, report_filter)


def export_verified_contacts(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Write the currently confirmed pairs to a new Parquet folder and return the exported rows."""
    tables = warehouse.current()
    contacts_df = history.get_verified_contacts(
        *(
            tables[name]
            for name in ("attempts", "customers", "units", "phones", "addresses")
        )
    )
    contacts_df.write.parquet(output_path)
    return warehouse.spark.read.schema(contacts_df.schema).parquet(output_path)


def export_annotated_lists(
    warehouse: Warehouse, output_path: str, import_id: int | None = None
) -> DataFrame:
    """Export the rows of one or all completed imports with their verdicts, and return the exported rows.

    The new Parquet folder is partitioned by ``import_range`` and sorted by import and original row order, which
    avoids writing a small file per import. A single-import export is also partitioned by ``import_id``.
    """
    spark = warehouse.spark
    tables = warehouse.current()
    staged_df = tables["staged_rows"]
    if import_id is not None:
        staged_df = staged_df.filter(F.col("import_id") == import_id)
    annotated_df = history.annotate_staged_rows(
        staged_df,
        *(tables[name] for name in ("imports", "customers", "units", "attempts")),
    )
    partition_cols = (
        ["import_range"] if import_id is None else ["import_range", "import_id"]
    )
    partitioned_df = repartition_by_import(annotated_df).withColumn(
        "import_range", F.expr(import_range())
    )
    partitioned_df.sortWithinPartitions(
        "import_range", "import_id", "row_idx"
    ).write.partitionBy(*partition_cols).parquet(output_path)
    return read_annotated_lists(spark, output_path)


def read_annotated_lists(
    spark: SparkSession, path: str, import_id: int | None = None
) -> DataFrame:
    """Read an export, optionally filtered to one import with partition pruning on ``import_range``."""
    df = spark.read.schema(f"{_ANNOTATED_ROW_SCHEMA}, import_range bigint").parquet(
        path
    )
    if import_id is not None:
        df = df.filter(
            f"import_range = {import_range(f'{import_id:d}')} AND import_id = {import_id:d}"
        )
    return df.select(_ANNOTATED_ROW_SCHEMA.split()[::2])


def _tune_shuffle_partitions(
    tables: TableSnapshot, attributed: bool
) -> AbstractContextManager[None]:
    """Size shuffle partitions for the daily table. Only attribution shuffles raw attempts; otherwise they are pre-aggregated."""
    return size_shuffle_partitions(
        tables.spark, tables["attempts"].count() if attributed else 0
    )


def _build_daily_table(
    tables: TableSnapshot, attempts_df: DataFrame, attributed: bool
) -> DataFrame:
    if not attributed:
        return reports.compute_daily_counts(attempts_df, tables["responses"])
    latest_files_df = origins.get_latest_files(tables["staged_rows"], tables["imports"])
    attributed_df = origins.attribute_attempts(
        attempts_df.filter(FINISHED),
        tables["customers"],
        tables["units"],
        latest_files_df,
    )
    enriched_df = reports.with_responses(
        attributed_df.withColumn("qty", F.lit(1)), tables["responses"]
    )
    return reports.aggregate_daily(enriched_df, reports.DIMENSIONS)
