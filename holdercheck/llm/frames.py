"""DataFrame and Column helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from holdercheck.scratch import new_scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII strings use the much faster built-in ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def split_text_lines() -> Column:
    """Split the ``text`` column into lines. A null or empty text gives one empty line."""
    return F.split(text_or_empty(), "\n")


def hash128_columns(value: Column) -> list[Column]:
    """Return a 128-bit hash as the columns ``high`` and ``low``. A 64-bit hash would collide at a trillion lines."""
    return [F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")]


def document_key_columns() -> dict[str, Column]:
    """Return the join key for per-document results. The text hash distinguishes rows that wrongly share an id."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its name in the mapping, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    temp_name = _temp_column_name()
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_and_derive_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Mapping[str, Column],
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive`` builds from the matched row (a struct, null if unmatched).

    ``lookup_df`` must have at most one row per key. The join is null-safe, and the inputs' column names cannot collide.
    """
    temp_name = _temp_column_name()
    # Compute the join key before the shuffle so Spark can prune the text column when nothing else reads it.
    left_keys = {
        f"{temp_name}_{key_name}": value for key_name, value in join_key.items()
    }
    join_conditions = [
        F.col(left_name).eqNullSafe(F.col(temp_name)[key_name])
        for left_name, key_name in zip(left_keys, join_key)
    ]
    joined_df = df.withColumns(left_keys).join(
        lookup_df.select(F.struct("*").alias(temp_name)), join_conditions, "left"
    )
    return joined_df.withColumns(derive(F.col(temp_name))).drop(temp_name, *left_keys)


def apply_preserving_columns(
    docs_df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that may drop rows or modify ``text``, returning exactly the input columns with the rest unchanged."""
    temp_name = _temp_column_name()
    result_df = operator(
        docs_df.select(
            "doc_id", "text", F.struct(F.expr("* EXCEPT (text)")).alias(temp_name)
        )
    )
    return result_df.select(
        [
            column if column == "text" else F.col(temp_name)[column].alias(column)
            for column in docs_df.columns
        ]
    )


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet in the shared scratch directory and reading it back.

    For narrow rows, Parquet takes a fraction of the space of a Spark checkpoint and gives later joins size statistics.
    Upstream shuffle files are not needed after the write, so Spark removes them immediately instead of waiting for GC.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Checkpoint ``df`` and compute ``aggregates`` in the same pass. Null aggregates are returned as 0."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(aggregate.alias(f"_{i}") for i, aggregate in enumerate(aggregates)),
    )
    return checkpoint_to_parquet(observed_df, label), *(
        observation.get[f"_{i}"] or 0 for i in range(len(aggregates))
    )


def checkpoint_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows in the same pass."""
    return checkpoint_with_metrics(df, label, F.count("*"))


def checkpoint_bucketed(df: DataFrame, label: str, bucket_column: str) -> DataFrame:
    """Checkpoint ``df`` as a bucketed table, so that a join on ``bucket_column`` shuffles only the other side.

    Each task writes one file per bucket it has rows for. Spark only reads bucketing metadata from the catalog, so the
    path is temporarily registered as an external table.
    """
    spark = df.sparkSession
    table_name = f"holdercheck{_temp_column_name()}"
    n_buckets = min(
        2 * get_shuffle_partitions(df),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(n_buckets, bucket_column).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, label), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
