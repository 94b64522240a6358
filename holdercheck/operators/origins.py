"""Attribution of answered attempts to the vendor that supplied the contact, the grid company and the source file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators.joins import join_summary
from holdercheck.operators.ordering import add_row_numbers_small, top_k_rows
from holdercheck.schemas import ANSWERED, VALID

DEFAULT_VENDOR = "vendor2"

# Origin labels for manually backfilled history and for customers with no known source file, respectively.
HISTORICAL = "historical"
OPERATIONAL = "operational"


def get_latest_files(staged: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the ``import_id``, ``row_idx`` and ``filename`` of the latest valid staged row for each tax id."""
    files = imports.selectExpr("id AS import_id", "filename")
    valid_rows = staged.filter(f"{VALID} AND tax_id IS NOT NULL").join(
        files, "import_id", "left_semi"
    )
    latest_rows = valid_rows.groupBy("tax_id").agg(
        F.expr("max_by(import_id, id) AS import_id"),
        F.expr("max_by(row_idx, id) AS row_idx"),
    )
    return latest_rows.join(files, "import_id").select(
        "tax_id", "import_id", "row_idx", "filename"
    )


def with_report_day(attempts: DataFrame) -> DataFrame:
    """Add each attempt's reporting ``day`` and a ``historical`` flag."""
    return attempts.selectExpr(
        "*", "date(updated_at) AS day", "extracted_at IS NULL AS historical"
    )


def with_company(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add the ``company`` of each ``unit_id``, null if there is none."""
    return rows.join(units.selectExpr("id AS unit_id", "company"), "unit_id", "left")


def with_source(
    rows: DataFrame, customers: DataFrame, latest_files: DataFrame | None = None
) -> DataFrame:
    """Add ``vendor`` and ``origin`` to ``with_report_day`` rows. Without ``latest_files``, no origin is a filename."""
    sources = customers.selectExpr("id AS customer_id", "tax_id", "vendor")
    if latest_files is None:
        sources = sources.selectExpr("*", "string(NULL) AS filename")
    else:
        sources = sources.join(latest_files, "tax_id", "left")
    return join_summary(
        rows, sources.select("customer_id", "vendor", "filename"), ["customer_id"]
    ).selectExpr(
        "* EXCEPT (vendor, filename)",
        f"coalesce(vendor, '{DEFAULT_VENDOR}') AS vendor",
        f"if(historical, '{HISTORICAL}', coalesce(filename, '{OPERATIONAL}')) AS origin",
    )


def attribute_attempts(
    attempts: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    latest_files: DataFrame | None = None,
) -> DataFrame:
    """Add ``day``, ``company``, ``vendor`` and ``origin`` to attempts without dropping or duplicating rows."""
    return with_source(
        with_company(with_report_day(attempts), units), customers, latest_files
    )


def get_top_origins(
    attempts: DataFrame, customers: DataFrame, latest_files: DataFrame, count: int = 10
) -> DataFrame:
    """Return the origins with the most answered attempts, pre-aggregating per customer before any join."""
    customer_counts = (
        with_report_day(attempts.filter(ANSWERED))
        .groupBy("customer_id", "historical")
        .count()
    )
    origin_counts = (
        with_source(customer_counts, customers, latest_files)
        .groupBy("origin")
        .agg(F.expr("sum(count) AS qty"))
    )
    order = [F.desc("qty"), "origin"]
    return add_row_numbers_small(
        top_k_rows(origin_counts, order, count), order, "place"
    ).select("place", "origin", "qty")
