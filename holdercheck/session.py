"""Spark session setup for the CLI, and tuning helpers. The library itself works with any session."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Placeholder identifiers cause heavy join key skew; split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running loops and streams would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One cycle generates more classes than the default codegen cache holds, so a loop would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Rendering full adaptive plans and capturing each column's call site takes longer than running a small job.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Roughly the number of narrow rows that fit the shuffle size below. Sorting or grouping them takes a few hundred MB.
ROWS_PER_TASK = 500_000
_SHUFFLE_BYTES_PER_TASK = "8m"

_LISTING_TASKS_PER_CORE = 2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName("holdercheck").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and averages at most ``ROWS_PER_TASK`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def size_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily size shuffle partitions for the given number of narrow rows, keeping the task size bounded.

    AQE coalesces partitions by compressed size, which is a fraction of the in-memory size of such rows.
    Unlike an explicit repartition, these settings still allow it to split a skewed join key.
    """
    num_tasks = estimate_task_count(spark, rows)
    if num_tasks == spark.sparkContext.defaultParallelism:
        return nullcontext()
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = int(
        spark.conf.get(initial_partitions_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return override_settings(
        spark,
        {
            initial_partitions_key: max(current_partitions, num_tasks),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_TASK,
        },
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to a few tasks per core. By default Spark launches one task per path."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return override_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks run on this machine and can therefore access its local filesystem."""
    return spark.sparkContext.master.startswith("local")
