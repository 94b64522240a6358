"""Maintenance jobs: seed the response catalogue, repair statuses and delete rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.answers import RESPONSE_CATALOG
from holdercheck.operators import maintenance
from holdercheck.operators.joins import broadcast_if_small, union_all
from holdercheck.plans.reporting import DAILY_WATERMARK_KEY
from holdercheck.schemas import (
    FOREIGN_KEYS,
    OPEN,
    columns,
    conform_to_schema,
    partition_columns,
)
from holdercheck.scratch import materialize, materialize_with_count
from holdercheck.sources.tables import (
    TableSnapshot,
    rebalance_by_partition,
    repartition_by_import,
)
from holdercheck.sources.warehouse import ChangeSet, Warehouse

# Predicates for obsolete rows: disabled units, responses with deprecated statuses and incomplete imports.
OBSOLETE_ROW_CONDITIONS = {
    "units": "NOT enabled",
    "responses": "status NOT IN ('active', 'inactive', 'pending')",
    "imports": "status <> 'completed'",
}


def seed_catalog(
    warehouse: Warehouse, responses: Sequence[tuple[int, str, str]] = RESPONSE_CATALOG
) -> DataFrame:
    """Upsert the standard responses into the catalogue, creating it if absent, and return it with a ``change`` column."""
    tables = warehouse.current()
    response_rows = F.inline(
        F.array(*(F.struct(*map(F.lit, response)) for response in responses))
    ).alias(*columns("responses"))
    incoming = conform_to_schema(
        warehouse.spark.range(1, numPartitions=1).select(response_rows), "responses"
    )
    merged = maintenance.upsert(tables["responses"], incoming)
    warehouse.commit(
        tables,
        ChangeSet(replace={"responses": merged}, notes={DAILY_WATERMARK_KEY: None}),
    )
    return merged


class _RowEdits:
    """Collect row-level updates and deletes across tables, rewriting only the affected partitions."""

    def __init__(self, tables: TableSnapshot, is_changed: str, is_kept: str = "true"):
        self._tables = tables
        self._is_changed = is_changed
        self._is_kept = is_kept
        self._found: dict[str, DataFrame] = {}
        self.changes = ChangeSet(notes={DAILY_WATERMARK_KEY: None})

    def add(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to a table and return the changed rows. An unpartitioned table counts as one partition.

        The changed rows are materialized during the first scan, so the table is only read again to rewrite it.
        """

        def find_changed_rows(df: DataFrame) -> DataFrame:
            transformed = transform(df.withColumn("_before", F.struct(*columns(table))))
            self._found[table] = materialize(transformed.filter(self._is_changed))
            return self._found[table]

        if partition_columns(table):
            affected_partitions = self._tables.partitions_with(table, find_changed_rows)
            if affected_partitions.chosen:
                self.changes.drop[table], self.changes.append[table] = (
                    affected_partitions,
                    transform(affected_partitions.rows).filter(self._is_kept),
                )
        elif not find_changed_rows(self._tables[table]).isEmpty():
            self.changes.replace[table] = transform(self._tables[table]).filter(
                self._is_kept
            )
        changed_rows = self._found[table]
        self.changes.edited[table] = changed_rows.select(
            "_before.*"
        ), conform_to_schema(changed_rows.filter(self._is_kept), table)
        return changed_rows

    def commit(self, warehouse: Warehouse) -> None:
        """Commit all edits atomically. If there are none, no version is created and the reports need no recompute."""
        if self.changes.drop or self.changes.replace:
            warehouse.commit(self._tables, self.changes)


def repair_statuses(warehouse: Warehouse) -> DataFrame:
    """Normalise legacy statuses, requeue attempts that left the queue without a response, and return the changes.

    Only partitions containing an invalid row are rewritten, so nothing is written if all rows are valid.
    """
    edits = _RowEdits(warehouse.current(), "status IS DISTINCT FROM old_status")
    repaired = {
        "attempts": edits.add("attempts", maintenance.repair_attempts),
        "responses": edits.add("responses", maintenance.correct_statuses),
    }
    edits.commit(warehouse)
    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name", "id", "old_status", "status AS new_status"
        )
        for table, df in repaired.items()
    )


def cascade_delete(
    warehouse: Warehouse, conditions: Mapping[str, Column | str]
) -> DataFrame:
    """Delete the rows that match each table's condition, and cascade to dependent rows.

    Returns ``table_name``, ``id`` and ``action`` for every affected row, and rewrites only the affected tables and
    partitions. Pre-existing dangling foreign keys are left unchanged. Deleted rows remain in earlier warehouse
    versions until their folders expire.
    """
    edits = _RowEdits(
        warehouse.current(), "action IS NOT NULL", "action IS DISTINCT FROM 'deleted'"
    )
    affected: dict[str, DataFrame] = {}
    deleted_ids: dict[str, DataFrame] = {}
    for table in maintenance.DELETE_ORDER:
        affected_parents = {
            parent for child, _, parent in FOREIGN_KEYS if child == table
        } & deleted_ids.keys()
        if table not in conditions and not affected_parents:
            continue
        condition = conditions.get(table, "false")
        condition = F.expr(condition) if isinstance(condition, str) else condition
        mark_rows = partial(
            maintenance.mark_deletes,
            table,
            condition=condition,
            deleted_ids=deleted_ids,
        )
        affected[table] = edits.add(table, mark_rows)
        if any(parent == table for _, _, parent in FOREIGN_KEYS):
            ids, count = materialize_with_count(
                affected[table].filter("action = 'deleted'").select("id")
            )
            deleted_ids[table] = broadcast_if_small(ids, count)

    retained_rows = edits.changes.append
    if "staged_rows" in retained_rows:
        retained_rows["staged_rows"] = repartition_by_import(
            retained_rows["staged_rows"]
        )
    if "attempts" in retained_rows:
        # Rebalance open attempts, which the joins may have spread over all tasks. History is one partition and needs no shuffle.
        open_attempts, history = (
            retained_rows["attempts"].filter(f"({OPEN}) {predicate}")
            for predicate in ("IS TRUE", "IS NOT TRUE")
        )
        retained_rows["attempts"] = history.union(
            rebalance_by_partition(open_attempts, "attempts")
        )
    edits.commit(warehouse)
    return union_all(
        df.selectExpr(f"'{table}' AS table_name", "id", "action")
        for table, df in affected.items()
    )
