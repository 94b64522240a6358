"""Diff two versions of a table on caller-supplied key columns.

Unchanged rows cancel out in a single aggregation, so only changed rows are paired and there is no join for hot or
null keys to skew. Comparisons are null-safe, and a column missing from one version is treated as null in that version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, TimestampNTZType, TimestampType

from holdercheck.functions.dates import second_key

CHANGE_TYPES = ("inserted", "updated", "deleted")


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed ``key``, with the ``change`` type and the ``old`` and ``new`` rows as structs.

    The query fails if multiple changed rows in one version share a key, because they cannot be paired.
    """
    empty_df = before.select("*").unionByName(after, allowMissingColumns=True).limit(0)
    aligned = (
        empty_df.unionByName(df, allowMissingColumns=True) for df in (before, after)
    )
    old, new = (
        df.selectExpr("struct(*) AS row", f"{sign} AS gain")
        for df, sign in zip(aligned, (-1, 1))
    )
    changed = (
        old.union(new)
        .groupBy("row")
        .agg(F.expr("sum(gain) AS gain"))
        .filter("gain <> 0")
    )
    paired = changed.groupBy(
        F.struct(*(F.col("row")[name].alias(name) for name in keys)).alias("key")
    ).agg(
        F.expr("any_value(if(gain < 0, row, NULL), true) AS old"),
        F.expr("any_value(if(gain > 0, row, NULL), true) AS new"),
        F.expr(
            "greatest(sum(greatest(gain, 0)), sum(greatest(-gain, 0))) > 1 AS is_ambiguous"
        ),
    )
    change_expr = """CASE WHEN is_ambiguous THEN raise_error('several changed rows have the key ' || to_json(key))
                     WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"""
    return paired.selectExpr("key", f"{change_expr} AS change", "old", "new")


def _cast_to_string(struct_name: str, field: StructField) -> Column:
    value = F.col(struct_name)[field.name]
    if isinstance(field.dataType, TimestampNTZType | TimestampType):
        return second_key(value)
    return (
        F.hex(value) if isinstance(field.dataType, BinaryType) else value.cast("string")
    )


def changed_cells(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys, ``column_name``, row-level ``change``, ``old_value`` and ``new_value`` of each changed cell.

    A missing row is treated as all nulls. Values are compared exactly and output as strings, with timestamps
    formatted to second precision.
    """
    row_diffs = diff_rows(before, after, keys)
    cell_diffs = [
        F.when(
            ~F.col("old")[field.name].eqNullSafe(F.col("new")[field.name]),
            F.struct(
                F.lit(field.name).alias("column_name"),
                "change",
                _cast_to_string("old", field).alias("old_value"),
                _cast_to_string("new", field).alias("new_value"),
            ),
        )
        for field in row_diffs.schema["old"].dataType
    ]
    return row_diffs.select("key.*", F.inline(F.array_compact(F.array(*cell_diffs))))


def count_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row with the ``inserted``, ``updated`` and ``deleted`` row counts."""
    count_exprs = (
        f"count_if(change = '{change_type}') AS {change_type}"
        for change_type in CHANGE_TYPES
    )
    return diff_rows(before, after, keys).selectExpr(*count_exprs)
