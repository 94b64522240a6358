"""Dry-run support: preview the changes a job would make without writing to any table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators import diff
from holdercheck.operators.joins import union_all
from holdercheck.schemas import SCHEMAS, columns, conform_to_schema, empty_table
from holdercheck.scratch import materialize, new_scratch_path
from holdercheck.sources.tables import TablePart, TableSnapshot
from holdercheck.sources.warehouse import ChangeSet, Warehouse

TABLES_WITH_IDS = tuple(table for table in SCHEMAS if "id" in columns(table))


class DryRunWarehouse(Warehouse):
    """Drop-in warehouse for dry runs. Jobs run unmodified and see each other's commits, but no table is written.

    Most commits remain lazy DataFrames, so use this for a few jobs rather than a long loop. Exported files go to the
    shared scratch folder. Overwritten partitions are materialized there too, so the next job does not recompute them.
    Calls to a lookup service are still made.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark, new_scratch_path(warehouse.spark, "rehearsal")
        )
        self._tables = warehouse.current()
        self._removed: dict[str, list[DataFrame]] = defaultdict(list)
        self._added: dict[str, list[DataFrame]] = defaultdict(list)

    def current(self) -> TableSnapshot:
        return self._tables

    def commit(self, base: TableSnapshot, changes: ChangeSet) -> TableSnapshot:
        overwritten = (
            changes.drop.keys() & changes.append.keys()
        ) - changes.edited.keys()
        materialized = {
            table: materialize(conform_to_schema(changes.append[table], table))
            for table in overwritten
        }
        tables = super().commit(
            base, replace(changes, append=changes.append | materialized)
        )
        for table in changes.replace | changes.drop | changes.append:
            if table in changes.edited:
                removed_df, added_df = changes.edited[table]
            else:
                removed_df = _get_removed_rows(base, changes, table)
                added_df = tables.since(base.version)[table]
            self._removed[table].append(removed_df)
            self._added[table].append(added_df)
        return tables

    def changed_cells(self, tables: Sequence[str] = TABLES_WITH_IDS) -> DataFrame:
        """Return ``table_name``, ``id`` and the ``diff.changed_cells`` columns across all dry-run commits."""
        diffs = {
            table: diff.changed_cells(*self._touched(table), ["id"]) for table in tables
        }
        return union_all(
            df.select(F.lit(table).alias("table_name"), "*")
            for table, df in diffs.items()
        )

    def summary(self, tables: Sequence[str] = TABLES_WITH_IDS) -> DataFrame:
        """Count the rows that would be ``inserted``, ``updated`` and ``deleted`` per ``table_name``."""
        counts = {
            table: diff.count_changes(*self._touched(table), ["id"]) for table in tables
        }
        return union_all(
            df.select(F.lit(table).alias("table_name"), "*")
            for table, df in counts.items()
        )

    def _touched(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added by the commits. Only these need to be diffed.

        A row added by one commit and removed by a later one appears on both sides and cancels out in the diff.
        """
        empty_dfs = [empty_table(self.spark, table)]
        return union_all(self._removed[table] or empty_dfs), union_all(
            self._added[table] or empty_dfs
        )

    def _write(self, table: str, df: DataFrame, version: int) -> TablePart:
        return TablePart(df, version)

    def _publish(self, tables: TableSnapshot) -> TableSnapshot:
        self._tables = tables
        return tables


def _get_removed_rows(base: TableSnapshot, changes: ChangeSet, table: str) -> DataFrame:
    if table in changes.replace:
        return base[table]
    return (
        changes.drop[table].rows
        if table in changes.drop
        else empty_table(base.spark, table)
    )
