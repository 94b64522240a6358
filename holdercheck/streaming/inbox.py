"""Shared helpers for streaming jobs that watch a directory and pass each micro-batch to batch code."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping
from threading import Lock
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdercheck.schemas import SCHEMAS
from holdercheck.scratch import materialize_with_aggregates
from holdercheck.session import override_settings
from holdercheck.sources.filesystem import NO_MAX_FILE_AGE_OPTIONS

SWEEP_INTERVAL_SECONDS = 300

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_QUERY_START_LOCK = Lock()


class MicroBatch(NamedTuple):
    """The materialized ``rows`` of a micro-batch and their count.

    ``is_repeated`` marks a replayed batch. It was planned before the stream last stopped, so it excludes newer data.
    """

    rows: DataFrame
    size: int
    is_repeated: bool


class SweepSchedule:
    """Schedules sweeps for files that Spark's file source misses: at startup, then every ``SWEEP_INTERVAL_SECONDS``.

    All other triggers list the directory only once, through the file source.
    """

    def __init__(self) -> None:
        self._last = -math.inf

    def is_due(self) -> bool:
        """Return whether a sweep is due and, if so, reset the timer."""
        if due := time.monotonic() - self._last >= SWEEP_INTERVAL_SECONDS:
            self._last = time.monotonic()
        return due


def read_inbox(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**NO_MAX_FILE_AGE_OPTIONS)
        .parquet(folder)
    )


def in_memory_state_config(num_partitions: int) -> dict[str, Any]:
    """Return Spark settings for streaming state that fits in memory.

    Every state partition is checkpointed on every micro-batch, so the session's shuffle partition count, sized for
    whole tables, is usually far too high. The count is fixed when the query first starts.
    """
    return {"spark.sql.shuffle.partitions": num_partitions}


def disk_state_config(
    spark: SparkSession, num_partitions: int | None = None
) -> dict[str, Any]:
    """Return Spark settings for state that grows with the data: RocksDB on disk, with changelog checkpointing."""
    return in_memory_state_config(
        num_partitions or spark.sparkContext.defaultParallelism
    ) | {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
    state: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``batch_handler``.

    ``every`` is the trigger interval, such as '5 minutes'. Without it the query stops once it has caught up,
    which suits a scheduler. After a failure Spark replays the last micro-batch, so ``batch_handler`` must be
    idempotent. The ``state`` settings are applied to the session during startup, when the query copies them.
    """
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, override_settings(stream_df.sparkSession, state or {}):
        return writer.start()


def start_with_heartbeat(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], object],
    checkpoint: str,
    every: str | None,
    **options: Any,
) -> StreamingQuery:
    """Like ``start``, but every trigger produces a micro-batch, even an empty one, so inactivity can be detected."""
    heartbeat_df = stream_df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    # In a stream, current_timestamp() is the time the micro-batch was planned, even when it is replayed.
    heartbeat_df = heartbeat_df.select(
        F.unix_millis(F.current_timestamp()).alias("_planned")
    )
    start_time_ms = time.time_ns() // 1_000_000

    def process_batch(batch_df: DataFrame, _: int) -> None:
        materialized_df, metrics = materialize_with_aggregates(
            batch_df, size=F.count_if(F.isnull("_planned")), planned=F.max("_planned")
        )
        is_replayed = (
            metrics["planned"] is not None and metrics["planned"] < start_time_ms
        )
        batch_handler(
            MicroBatch(
                materialized_df.filter("_planned IS NULL").drop("_planned"),
                metrics["size"],
                is_replayed,
            )
        )

    return start(
        stream_df.unionByName(heartbeat_df, allowMissingColumns=True),
        process_batch,
        checkpoint,
        every,
        **options,
    )
