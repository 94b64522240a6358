"""Prefilter large tables by the keys of a loaded or claimed batch, without shuffling those tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators.joins import BROADCAST_ROWS, prefilter_by_keys
from holdercheck.schemas import IDS_PER_RANGE
from holdercheck.scratch import new_scratch_path
from holdercheck.session import override_settings

# At this many keys, a Bloom filter takes 63 MB and has a false positive rate of 1%.
MAX_BLOOM_FILTER_KEYS = 50_000_000
_BITS_PER_KEY = 10

_MAX_BYTES_PER_KEY = 1000

# Building a Bloom filter shuffles the keys twice, so it only pays off above this many stored rows per key.
_STORED_PER_KEY = 2

# Maximum number of intervals in an id predicate, since Parquet evaluates it against every row group.
_MAX_ID_SPANS = 64


def collect_id_ranges(column: str) -> Column:
    """Return an aggregate that collects the indices of the ``IDS_PER_RANGE``-sized id ranges present in ``column``."""
    return F.expr(
        f"collect_set({column} DIV {IDS_PER_RANGE} - int({column} % {IDS_PER_RANGE} < 0))"
    )


def filter_by_id_ranges(stored: DataFrame, ranges: Iterable[int]) -> DataFrame:
    """Return a superset of the rows whose ``id`` is in ``ranges``, as produced by ``collect_id_ranges``.

    If there are too many intervals, only the widest gaps between them are excluded. Entities are written
    in id order, so predicate pushdown skips the row groups in those gaps.
    """
    ranges = sorted(ranges)
    gaps = [
        (previous, current)
        for previous, current in pairwise(ranges)
        if current > previous + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_ID_SPANS - 1]
    bounds = sorted(
        [*ranges[:1], *(bound for gap in widest_gaps for bound in gap), *ranges[-1:]]
    )
    predicates = [
        f"(id >= {max(first * IDS_PER_RANGE, -(2**63))} AND id <= {min((last + 1) * IDS_PER_RANGE, 2**63) - 1})"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return stored.filter(" OR ".join(predicates) or "false")


@contextmanager
def key_prefilter(
    spark: SparkSession, count: int
) -> Iterator[Callable[[DataFrame, DataFrame], DataFrame]]:
    """Yield a ``prefilter(stored, keys)`` function that drops rows matching none of up to ``count`` single-column keys.

    Small key sets are broadcast. For larger ones, Spark builds a runtime Bloom filter and applies it directly above
    the scan, which requires the queries to run inside this context. Above ``MAX_BLOOM_FILTER_KEYS``, or if the table is
    barely larger than the batch, nothing is dropped. Callers must still join, and get the same result in all cases.
    """
    if not BROADCAST_ROWS < count <= MAX_BLOOM_FILTER_KEYS:
        yield partial(prefilter_by_keys, count=count)
        return
    # By default, Spark only builds Bloom filters from join sides that are small enough to broadcast anyway.
    settings = {
        "enabled": "true",
        "creationSideThreshold": _MAX_BYTES_PER_KEY * count,
        "applicationSideScanSizeThreshold": 0,
        **dict.fromkeys(("expectedNumItems", "maxNumItems"), count),
        **dict.fromkeys(("numBits", "maxNumBits"), _BITS_PER_KEY * count),
    }
    with override_settings(
        spark,
        {
            f"spark.sql.optimizer.runtime.bloomFilter.{k}": v
            for k, v in settings.items()
        },
    ):
        yield partial(_apply_bloom_filter, count=count)


def _apply_bloom_filter(stored: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Semi join ``stored`` to ``keys`` in a way that triggers a runtime Bloom filter, unless the table is too small.

    Spark only builds the filter from a scan of known size with a selective predicate, so the keys are written to
    Parquet and read back with a range predicate.
    """
    if stored.count() <= _STORED_PER_KEY * count:
        return stored
    spark, (key,), bounds = keys.sparkSession, keys.columns, Observation()
    path = new_scratch_path(spark, "keys")
    keys.distinct().observe(
        bounds, F.min(key).alias("low"), F.max(key).alias("high")
    ).write.parquet(path)
    key_scan = spark.read.schema(keys.schema).parquet(path)
    return stored.join(
        key_scan.filter(F.col(key).between(bounds.get["low"], bounds.get["high"])),
        key,
        "left_semi",
    )
