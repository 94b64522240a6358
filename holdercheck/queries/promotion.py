"""Queries that clean staged rows and promote them into the entity tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators import entities
from holdercheck.operators.entities import (
    ADDRESS_COLUMNS,
    ARRIVAL_ORDER,
    PAIR_KEY,
    ENTITY_ID_COLUMNS,
)
from holdercheck.operators.joins import join_summary
from holdercheck.operators.queue import with_pair_key
from holdercheck.plans import end_to_end, promotion
from holdercheck.queries.snapshot import (
    AS_OF,
    created_at,
    restore_landing_folder,
    read,
    read_tables,
    create_sandbox,
)
from holdercheck.schemas import VALID, WAITING
from holdercheck.sources.tables import TableSnapshot

STAGING_TABLES = ("imports", "staged_rows")


def clean_contact_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean valid staged rows into contact records with length-limited text and a two-letter state code."""
    cleaned = entities.clean_contacts(read(spark, folder, "staged_rows").filter(VALID))
    return cleaned.select(*ARRIVAL_ORDER, *PAIR_KEY, "name", *ADDRESS_COLUMNS)


def unpivot_contact_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot valid staged rows to one row per usable phone number, classified as mobile or landline."""
    return entities.unpivot_phones(read(spark, folder, "staged_rows").filter(VALID))


def first_row_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each staged file by pair, keeping the first row and the pair's row count."""
    return entities.deduplicate_pairs_per_file(
        read(spark, folder, "staged_rows"), ["raw_name", "street"]
    )


def resolve_staged_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the customer and unit ids of each unprocessed row and report which, if either, is unknown."""
    staged, customers, units = read_tables(
        spark, folder, "staged_rows", "customers", "units"
    )
    outcome_expr = """CASE WHEN customer_id IS NULL THEN 'unknown customer'
                      WHEN unit_id IS NULL THEN 'unknown unit'
                      ELSE 'known' END"""
    resolved = entities.resolve_keys(staged.filter(WAITING), customers, units)
    return resolved.selectExpr(
        *ARRIVAL_ORDER, *PAIR_KEY, *ENTITY_ID_COLUMNS, f"{outcome_expr} AS outcome"
    )


def _run_backfill(
    spark: SparkSession,
    folder: str,
    table: str,
    parent_tables: tuple[str, ...],
    now: datetime,
) -> DataFrame:
    """Backfill a table and return the inserted rows with their lineage and stored default values."""
    warehouse = create_sandbox(spark, folder, *STAGING_TABLES, *parent_tables, table)
    inserted = promotion.backfill(warehouse, table, now)
    stored = created_at(warehouse.current()[table], now)
    return inserted.join(stored.drop(*set(inserted.columns) - {"id"}), "id")


def insert_new_customers(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert a customer for each new tax id in the unprocessed rows and return the inserted rows."""
    return _run_backfill(spark, folder, "customers", (), now).select(
        "id", "tax_id", "name", "import_id", "created_at"
    )


def insert_new_units(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert and return a unit for each new pair in the unprocessed rows, for both existing and new customers."""
    return _run_backfill(spark, folder, "units", ("customers",), now).selectExpr(
        "id",
        *PAIR_KEY,
        "customer_id AS stored_customer_id",
        "import_id",
        "enabled",
        "created_at",
    )


def enqueue_new_attempts(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Enqueue each unprocessed pair that has no open attempt, in arrival order, and return the new attempts."""
    queued = _run_backfill(spark, folder, "attempts", ("customers", "units"), now)
    return queued.select(
        "id",
        *PAIR_KEY,
        *ARRIVAL_ORDER,
        "status",
        "response_id",
        "extracted",
        "updated_at",
    )


def insert_new_phones(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert the phone numbers not yet stored for their customer and return the inserted rows."""
    phones = _run_backfill(spark, folder, "phones", ("customers",), now)
    return phones.select("id", "tax_id", "number", "kind", *ARRIVAL_ORDER, "slot")


def insert_new_addresses(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert the first address for each new (unit, postal code) key and return the inserted rows."""
    addresses = _run_backfill(spark, folder, "addresses", ("customers", "units"), now)
    return addresses.select("id", *PAIR_KEY, "postal_key", *ADDRESS_COLUMNS)


def mark_rows_processed(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Mark rows awaiting promotion as processed and report each import's marked, unmarked and ``rows_ok`` counts."""
    warehouse = create_sandbox(spark, folder, *STAGING_TABLES)
    before = warehouse.current()
    after = promotion.mark_processed(warehouse, now)
    report = after["imports"].selectExpr("id AS import_id", "rows_ok")
    for snapshot, count_col in (
        (before, "unstamped_before"),
        (after, "rows_unstamped"),
    ):
        unprocessed_by_import = (
            snapshot["staged_rows"].filter("processed_at IS NULL").groupBy("import_id")
        )
        report = report.join(
            unprocessed_by_import.agg(F.count("*").alias(count_col)),
            "import_id",
            "left",
        ).fillna(0, [count_col])
    return report.selectExpr(
        "import_id",
        "unstamped_before - rows_unstamped AS rows_stamped",
        "rows_unstamped",
        "rows_ok",
    )


def promote_staged_rows(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Promote all valid unprocessed rows and report the inserted row counts per import."""
    return promotion.promote(
        create_sandbox(spark, folder, *STAGING_TABLES, *promotion.ENTITY_TABLES), now
    ).by_import()


def get_newly_queued_attempts(before: TableSnapshot, after: TableSnapshot) -> DataFrame:
    """Return the attempts enqueued by promotion, with their pair key, source row and new customer/unit flags."""
    queued = after.open_rows("attempts").join(
        after["attempt_sources"].withColumnRenamed("attempt_id", "id"), "id"
    )
    return with_pair_key(queued, after["customers"], after["units"]).selectExpr(
        *ENTITY_ID_COLUMNS,
        *PAIR_KEY,
        *ARRIVAL_ORDER,
        f"customer_id > {before.last_id('customers')} AS new_customer",
        f"unit_id > {before.last_id('units')} AS new_unit",
    )


def ingest_contacts_end_to_end(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Stage and promote the files in the landing folder and return the newly queued attempts."""
    warehouse = create_sandbox(spark, folder, *STAGING_TABLES, *promotion.ENTITY_TABLES)
    before = warehouse.current()
    end_to_end.ingest(warehouse, restore_landing_folder(spark, folder), now)
    after = warehouse.current()

    queued = get_newly_queued_attempts(before, after).join(
        after["imports"].selectExpr("id AS import_id", "filename"), "import_id"
    )
    queued = queued.join(
        after["customers"].selectExpr("id AS customer_id", "name"), "customer_id"
    )
    for table, join_key, count_col in (
        ("addresses", "unit_id", "address_rows"),
        ("phones", "customer_id", "phone_rows"),
    ):
        queued = join_summary(
            queued,
            after[table].groupBy(join_key).agg(F.count("*").alias(count_col)),
            [join_key],
        ).fillna(0, [count_col])
    return queued.select(
        *PAIR_KEY,
        "filename",
        "row_idx",
        "new_customer",
        "name",
        "phone_rows",
        "address_rows",
    )
