"""Release freed memory to the operating system when a task's Python code finishes.

Allocators retain freed memory for reuse, about 100 MB after these operators' array processing. An executor keeps
several idle Python workers per core, so the retained memory would count against its limit in every later stage.
"""

from __future__ import annotations

import ctypes
import inspect
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def limit_arrow_batch_size(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Limit the Arrow batches sent to Python workers to about ``size`` for jobs run within this context.

    Each batch is buffered twice off-heap in the JVM and again in Python, and holds up to 64 MB by default.
    """
    previous_size = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, size)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_size)


def release_unused() -> None:
    """Release unused memory from the Arrow pool and, if ``malloc_trim`` is available, from NumPy and the tokenizers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(function: Callable) -> Callable:
    """Wrap ``function`` to release unused memory after it returns or, for a generator, after it is exhausted."""

    @wraps(function)
    def function_wrapper(*args):
        result = function(*args)
        release_unused()
        return result

    @wraps(function)
    def generator_wrapper(*args):
        yield from function(*args)
        release_unused()

    wrapper = (
        generator_wrapper if inspect.isgeneratorfunction(function) else function_wrapper
    )
    # Preserve the signature: Spark uses the parameter count to decide which arguments to pass.
    wrapper.__signature__ = inspect.signature(function)
    return wrapper
