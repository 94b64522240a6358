"""Order-dependent operations that avoid sorting a whole table or a whole group in a single task.

A plain window sends all rows of a group to one task, and the data is skewed: one file, batch or pair can hold
a third of a table. The window functions here therefore operate on *slices*: contiguous ranges of a group,
identified by ``SLICE_COLUMN``. Each slice is windowed independently and then adjusted by a single value carried
over from neighboring slices. A null slice means the group is small enough not to be split.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.operators.joins import broadcast_if_small
from holdercheck.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)

SLICE_COLUMN = "_slice"
SLICE_ROWS = 65_536

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id above them.
_ROW_INDEX_BITS = 33

# Expected number of sampled rows for a group that is just large enough to be sliced.
_SAMPLED_PER_HOT_GROUP = 100


def first_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key. Spark drops each task's other rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count so that it scales with cluster size rather than data volume.

    Intended for top-k and sketches, where every task sends a fixed-size result to a single final task.
    """
    return rows.coalesce(max(1000, rows.sparkSession.sparkContext.defaultParallelism))


def top_k_rows(rows: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order`` without a full sort."""
    return limit_partitions(rows).orderBy(*order).limit(count)


def add_row_numbers_small(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add row numbers in a single partition. Only for bounded inputs, such as a top-k or one row per day."""
    return rows.withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("bigint") + (start - 1)
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` to an input of any size. ``order`` must not have ties.

    Rows are range-sorted across the cluster and materialized with their index within the partition, so
    recomputation cannot change the numbers. Only one count per partition is collected, to compute offsets.
    """
    indexed = rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    partition_id = F.shiftright(name, _ROW_INDEX_BITS).cast("int")
    indexed, stats = materialize_with_aggregates(
        indexed, last_partition=F.max(partition_id)
    )
    partition_sizes = (
        dict(indexed.groupBy(partition_id).count().collect())
        if stats["last_partition"]
        else {}
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(stats["last_partition"] or 0)
        ),
        initial=start,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return indexed.withColumn(
        name, offset + F.col(name).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    )


def slice_by_position(rows: DataFrame, position_col: str) -> DataFrame:
    """Slice groups by an integer sort column that is unique within each group, such as a line number."""
    return rows.withColumn(SLICE_COLUMN, F.expr(f"{position_col} DIV {SLICE_ROWS}"))


def slice_hot_groups(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Detect skewed groups by sampling and slice them by range-partitioning their rows.

    Sampling only affects how the work is distributed: results are the same whichever groups it selects.
    """
    fraction = min(1.0, _SAMPLED_PER_HOT_GROUP / SLICE_ROWS)
    sample_counts = (
        rows.select(*group_cols).sample(fraction, seed=0).groupBy(*group_cols).count()
    )
    hot_keys, num_hot_keys = materialize_with_count(
        sample_counts.filter(F.col("count") > SLICE_ROWS * fraction).drop("count")
    )
    unsliced = rows.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
    if num_hot_keys == 0:
        return unsliced
    hot_keys = broadcast_if_small(hot_keys, num_hot_keys)
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_rows = rows.join(hot_keys, list(group_cols), "left_semi").repartitionByRange(
        num_slices, *group_cols, *order
    )
    sliced = materialize(hot_rows.withColumn(SLICE_COLUMN, F.spark_partition_id()))
    return unsliced.join(hot_keys, list(group_cols), "left_anti").unionByName(sliced)


def _over_clause(
    partition: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition)}" if partition else ""
    return f"OVER ({partition_by} ORDER BY {', '.join(order)} {frame})"


def _apply_sliced_window(
    rows: DataFrame,
    group_cols: Sequence[str],
    local: str,
    summary: str,
    carry: str,
    result: str,
) -> DataFrame:
    """Add one window column to sliced rows, defined by four SQL expressions.

    ``local`` is a window within a slice. ``summary`` aggregates a slice, and ``carry`` is a window over the
    small set of slice summaries. ``result`` combines ``_local`` and ``_carry``.
    """
    slice_key = [*group_cols, SLICE_COLUMN]
    summaries = (
        rows.filter(f"{SLICE_COLUMN} IS NOT NULL")
        .groupBy(*slice_key)
        .agg(F.expr(f"{summary} AS _summary"))
    )
    carry_values = summaries.selectExpr(*slice_key, f"{carry} AS _carry").filter(
        "_carry IS NOT NULL"
    )
    joined = rows.selectExpr("*", f"{local} AS _local").join(
        carry_values, slice_key, "left"
    )
    return joined.selectExpr("* EXCEPT (_local, _carry)", result)


def add_exclusive_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_sql: str,
    name: str,
) -> DataFrame:
    """Add the sum of ``value_sql`` over the preceding rows of each group, 0 for the first. Requires sliced rows."""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return _apply_sliced_window(
        rows,
        group_cols,
        local=f"sum({value_sql}) {_over_clause([*group_cols, SLICE_COLUMN], order, preceding_frame)}",
        summary=f"sum({value_sql})",
        carry=f"sum(_summary) {_over_clause(group_cols, [SLICE_COLUMN], preceding_frame)}",
        result=f"nvl(_local, 0) + nvl(_carry, 0) AS {name}",
    )


def add_adjacent_value(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add the previous (or ``following``) non-null value of ``column`` in each group. Requires sliced rows."""
    offset_fn, boundary_fn = ("lead", "min_by") if following else ("lag", "max_by")
    return _apply_sliced_window(
        rows,
        group_cols,
        local=f"{offset_fn}({column}) IGNORE NULLS {_over_clause([*group_cols, SLICE_COLUMN], order)}",
        summary=f"{boundary_fn}({column}, struct({', '.join(order)})) FILTER (WHERE {column} IS NOT NULL)",
        carry=f"{offset_fn}(_summary) IGNORE NULLS {_over_clause(group_cols, [SLICE_COLUMN])}",
        result=f"nvl(_local, _carry) AS {name}",
    )


def renumber_positions(
    rows: DataFrame, group_col: str, position_col: str, name: str
) -> DataFrame:
    """Number each group's rows from 0, ordered by ``position_col``, an integer column that may have gaps."""
    return add_exclusive_prefix_sum(
        slice_by_position(rows, position_col), [group_col], [position_col], "1", name
    ).drop(SLICE_COLUMN)
