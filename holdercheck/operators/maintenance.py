"""Repairs, upserts and cascading deletes, each a pure function that returns the updated table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.operators.joins import add_membership_flag
from holdercheck.schemas import FOREIGN_KEYS

STATUS_CORRECTIONS = {"exclude": "excluded"}

# Deleting a customer or import also deletes its child rows (ON DELETE CASCADE). Deleting a unit or response
# only nulls the foreign keys that reference it (ON DELETE SET NULL).
PARENT_TABLES = ("customers", "imports")

# The tables a delete can affect, in topological order: each comes after the tables it references.
DELETE_ORDER = (
    "customers",
    "responses",
    "imports",
    "units",
    "attempts",
    "phones",
    "addresses",
    "staged_rows",
)


def correct_statuses(
    rows: DataFrame, spellings: Mapping[str, str] = STATUS_CORRECTIONS
) -> DataFrame:
    """Correct misspelled statuses, keeping the original value as ``old_status``."""
    return rows.selectExpr("*", "status AS old_status").replace(
        dict(spellings), subset=["status"]
    )


def repair_attempts(
    attempts: DataFrame, spellings: Mapping[str, str] = STATUS_CORRECTIONS
) -> DataFrame:
    """Apply ``correct_statuses`` and reset attempts without a response to pending."""
    corrected = correct_statuses(attempts, spellings)
    return corrected.withColumn(
        "status", F.expr("if(response_id IS NULL, 'pending', status)")
    )


def upsert(existing: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Merge rows by key, preferring incoming rows; ``change`` is 'inserted', 'updated' or 'unchanged'."""
    value_cols = [name for name in existing.columns if name != key]
    joined = existing.select(key, F.struct(*value_cols).alias("old")).join(
        incoming.select(key, F.struct(*value_cols).alias("new")), key, "full"
    )
    change = "CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END"
    return joined.selectExpr(
        key,
        *(f"coalesce(new, old).{name} AS {name}" for name in value_cols),
        f"{change} AS change",
    )


def mark_deletes(
    table: str, rows: DataFrame, condition: Column, deleted_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``action`` column describing how a delete affects each row, null for unaffected rows.

    A row is 'deleted' if it matches ``condition`` or if its parent customer or import is in ``deleted_ids``, the
    ids deleted from other tables. Foreign keys that reference a deleted unit or response are set to null.
    """
    foreign_keys = [
        (column, parent)
        for child, column, parent in FOREIGN_KEYS
        if child == table and parent in deleted_ids
    ]
    columns, set_null_flags = rows.columns, {}
    for column, parent in foreign_keys:
        rows = add_membership_flag(
            rows, deleted_ids[parent].toDF(column), f"lost_{column}"
        )
        if parent in PARENT_TABLES:
            condition |= F.col(f"lost_{column}")
        else:
            set_null_flags[column] = F.col(f"lost_{column}")

    action = F.when(condition, "deleted")
    if len(set_null_flags) > 1:
        action = action.when(F.least(*set_null_flags.values()), "both nulled")
    for column, is_orphaned in set_null_flags.items():
        action = action.when(is_orphaned, f"{column.removesuffix('_id')} nulled")
    updated_keys = {
        column: F.when(~is_orphaned, F.col(column))
        for column, is_orphaned in set_null_flags.items()
    }
    return rows.withColumns({"action": action, **updated_keys}).select(
        *columns, "action"
    )
