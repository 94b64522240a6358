"""External access to the warehouse: Spark SQL views and imports from a relational database."""

from __future__ import annotations

from datetime import datetime

from holdercheck.functions.identifiers import pad_tax_id
from holdercheck.operators import queue
from holdercheck.plans.reporting import DAILY_WATERMARK_KEY
from holdercheck.schemas import SCHEMAS, conform_to_schema
from holdercheck.sources.database import Database
from holdercheck.sources.tables import TableSnapshot
from holdercheck.sources.warehouse import ChangeSet, Warehouse


def register_views(tables: TableSnapshot) -> None:
    """Register a temporary view for every table, plus the derived ``pending_pairs`` and ``active_holders`` views."""
    entity_tables = tables["customers"], tables["units"]
    views = {
        **{name: tables[name] for name in SCHEMAS},
        "pending_pairs": queue.get_latest_pending(
            tables.open_rows("attempts"), *entity_tables
        ),
        "active_holders": queue.active_holders(tables["attempts"], *entity_tables),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def import_from_database(
    warehouse: Warehouse, database: Database, table: str, query: str, now: datetime
) -> TableSnapshot:
    """Append the rows of a database query whose ``id`` is not already in the table.

    The query's column names must match the table schema. Omitted columns get their default values.
    """
    tables = warehouse.current()
    source_rows = database.read_query(warehouse.spark, query, split_by="id")
    if table == "customers":
        source_rows = source_rows.withColumn("tax_id", pad_tax_id("tax_id"))
    new_rows = conform_to_schema(source_rows, table, now).join(
        tables[table], "id", "left_anti"
    )
    return warehouse.commit(
        tables, ChangeSet(append={table: new_rows}, notes={DAILY_WATERMARK_KEY: None})
    )
