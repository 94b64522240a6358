"""Row numbers in file order, which Spark's text and CSV readers do not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.operators.joins import broadcast_if_small
from holdercheck.scratch import materialize, materialize_with_count
from holdercheck.sources.filesystem import FILE_PATH

# Columns required by ``add_group_row_numbers``. They identify a file split, which one task reads sequentially.
FILE_SPLIT_COLUMNS = (f"{FILE_PATH} AS file_path", "_metadata.file_block_start")

# Sort by directory, then by path length, so that part-9 comes before part-10.
FILE_SPLIT_ORDER = (
    "regexp_replace(file_path, '[^/]+$', '')",
    "length(file_path)",
    "file_path",
    "file_block_start",
)


def add_group_row_numbers(
    df: DataFrame,
    row_number_col: str,
    group_col: str,
    group_expr: Column,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Add ``group_col``, derived from ``file_path``, and a zero-based row number within each group.

    Rows are numbered within their split and offset by the row counts of the preceding splits, which avoids
    sorting the rows or sending a whole file through one task. The scan is materialized first so that later
    steps see the same rows in the same order, even if an executor is lost or a file is replaced.
    """
    split_key = ["file_path", "file_block_start"]
    rows_df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS _place"))
    group_window = Window.partitionBy(group_col).orderBy(
        *order_by, *map(F.expr, FILE_SPLIT_ORDER)
    )
    offsets_df = (
        rows_df.groupBy(*split_key)
        .agg(F.expr("count(*) AS size"), F.expr("max(_place) AS last_place"))
        .withColumn(group_col, group_expr)
        .withColumn("rows_so_far", F.sum("size").over(group_window))
        .selectExpr(*split_key, group_col, "rows_so_far - 1 - last_place AS _shift")
    )
    joined_df = rows_df.join(
        broadcast_if_small(*materialize_with_count(offsets_df)), split_key
    )
    return joined_df.selectExpr(
        group_col, f"_place + _shift AS {row_number_col}", *df.drop(*split_key).columns
    )
