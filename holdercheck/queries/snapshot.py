"""Helpers for reading a snapshot and running batch and streaming jobs against it in a sandbox."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.schemas import SCHEMAS
from holdercheck.scratch import new_scratch_path
from holdercheck.sources.contact_files import write_lines
from holdercheck.sources.warehouse import Warehouse

# Default run timestamp for jobs on a snapshot.
AS_OF = datetime(2025, 7, 1)

NUM_INCREMENTS = 3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from the snapshot."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read the given tables from the snapshot."""
    return [read(spark, folder, table) for table in tables]


def create_sandbox(spark: SparkSession, folder: str, *tables: str) -> Warehouse:
    """Create a warehouse in the shared scratch folder, initialized with the given snapshot tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.attach({table: f"{folder}/{table}.parquet" for table in tables})
    return warehouse


def created_at(df: DataFrame, now: datetime) -> DataFrame:
    """Return the rows a job may have inserted at ``now``. Predicate pushdown lets the scan skip older rows."""
    return df.filter(F.col("created_at") == timestamp_ntz_literal(now))


def restore_landing_folder(spark: SparkSession, folder: str) -> str:
    """Recreate the original landing folder from the snapshot's ``contact_lines`` and return its path."""
    landing_path = new_scratch_path(spark, "landing")
    write_lines(read(spark, folder, "contact_lines"), landing_path)
    return landing_path


def split_into_increments(
    df: DataFrame, split_expr: str, count: int = NUM_INCREMENTS
) -> list[DataFrame]:
    """Split ``df`` into ``count`` consecutive ranges of ``split_expr``, a numeric SQL expression that must be non-null."""
    split_key = F.expr(split_expr).cast("double")
    quantiles = df.agg(
        F.percentile_approx(
            split_key, [index / count for index in range(1, count)], 100
        )
    ).first()[0]
    bounds = [-math.inf, *(quantiles or [0.0] * (count - 1)), math.inf]
    return [
        df.filter((split_key > lower) & (split_key <= upper))
        for lower, upper in pairwise(bounds)
    ]


def split_into_periods(
    timestamps: DataFrame, count: int = NUM_INCREMENTS
) -> list[tuple[datetime, datetime]]:
    """Return consecutive periods covering all time that split the single-column ``timestamps`` roughly evenly."""
    epoch = datetime(1970, 1, 1)
    epoch_seconds = (F.col(timestamps.columns[0]) - timestamp_ntz_literal(epoch)).cast(
        "bigint"
    )
    quantiles = timestamps.agg(
        F.percentile_approx(
            epoch_seconds, [index / count for index in range(1, count)], 100
        )
    ).first()[0]
    return list(
        pairwise(
            [
                datetime.min,
                *(epoch + timedelta(seconds=quantile) for quantile in quantiles or ()),
                datetime.max,
            ]
        )
    )


def filter_by_period(
    df: DataFrame, time_col: str, period: tuple[datetime, datetime]
) -> DataFrame:
    """Return the rows whose ``time_col`` falls within ``period`` (start inclusive, end exclusive)."""
    return df.filter(
        (F.col(time_col) >= timestamp_ntz_literal(period[0]))
        & (F.col(time_col) < timestamp_ntz_literal(period[1]))
    )


def replay_in_increments(
    df: DataFrame, split_expr: str, start_query: Callable[[str, str], StreamingQuery]
) -> None:
    """Append ``df`` to an inbox in increments, running ``start_query(inbox, checkpoint)`` to completion after each."""
    root = new_scratch_path(df.sparkSession, "stream")
    for increment in split_into_increments(df, split_expr):
        increment.write.mode("append").parquet(f"{root}/inbox")
        start_query(f"{root}/inbox", f"{root}/checkpoint").awaitTermination()
