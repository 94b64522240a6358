"""Aggregate counts by 64-bit key across many arrays, and give each array the totals from all the other arrays.

There is about one key per word in the corpus, so keys are shuffled in packed form: one row per array and bucket, where
a bucket is a key range. Result rows identify keys by position in that row, which is smaller than repeating the keys.
Rows are sliced from contiguous buffers, so Python overhead stays constant even with many buckets and few keys per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdercheck.llm.batches import (
    byte_sizes,
    iter_key_groups,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from holdercheck.llm.memory import with_memory_release

COUNTS_SCHEMA = "array bigint, bucket bigint, keys binary, counts binary"
_EXTERNAL_COUNTS_SCHEMA = "array bigint, bucket bigint, places binary, counts binary"


def _pack_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one element of a binary array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_values(packed: pa.Array, dtype: str) -> np.ndarray:
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(packed)], packed), b""
    )[0]
    return np.frombuffer(concatenated.as_buffer(), dtype)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition unsigned keys into ``n_buckets`` equal-width buckets and return each key's bucket index."""
    return ((keys >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def pack_counts(
    array_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack an array's distinct, sorted keys and their counts into rows matching ``COUNTS_SCHEMA``."""
    buckets = assign_buckets(keys, n_buckets)
    starts = np.flatnonzero(run_start_mask(buckets))
    packed = (
        _pack_slices(values, np.append(starts, len(keys)))
        for values in (keys.astype("<u8"), counts.astype("<u4"))
    )
    columns = [np.full(len(starts), array_id), buckets[starts], *packed]
    return pa.record_batch(columns, ["array", "bucket", "keys", "counts"])


def _sum_external_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in chain.from_iterable(iter_key_groups(batches, "bucket")):
        local_counts = _unpack_values(rows["counts"], "<u4")
        offsets = sizes_to_offsets(byte_sizes(rows["keys"]) // 8)
        _, key_indices = np.unique(
            _unpack_values(rows["keys"], "<u8"), return_inverse=True
        )
        external_counts = (
            np.bincount(key_indices, local_counts)[key_indices] - local_counts
        ).astype("<i8")
        is_shared = external_counts > 0
        shared_offsets = sizes_to_offsets(is_shared)[offsets]
        columns = [
            rows["array"],
            rows["bucket"],
            _pack_slices(is_shared, offsets),
            _pack_slices(external_counts[is_shared], shared_offsets),
        ]
        yield pa.record_batch(columns, ["array", "bucket", "places", "counts"]).filter(
            np.diff(shared_offsets) > 0
        )


def compute_external_counts(counts: DataFrame) -> DataFrame:
    """For each row that shares keys with other arrays, return a mask of those keys (``places``) and the others' ``counts``."""
    return (
        counts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(with_memory_release(_sum_external_counts), _EXTERNAL_COUNTS_SCHEMA)
    )


def lookup_external_counts(
    keys: np.ndarray, external_rows: pa.StructArray | None, n_buckets: int
) -> np.ndarray:
    """Return the other arrays' total count for each key. ``keys`` must include all of this array's keys and may repeat."""
    if external_rows is None:
        return np.zeros(len(keys), np.int64)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    buckets, shared_masks, packed_counts = external_rows.flatten()
    offsets = sizes_to_offsets(byte_sizes(shared_masks))
    counts = np.zeros(len(unique_keys), np.int64)
    shifts = (
        np.searchsorted(assign_buckets(unique_keys, n_buckets), buckets.to_numpy())
        - offsets[:-1]
    )
    shared_indices = np.flatnonzero(_unpack_values(shared_masks, "?"))
    counts[
        shared_indices + shifts[offsets_to_parent_indices(offsets)[shared_indices]]
    ] = _unpack_values(packed_counts, "<i8")
    return counts[key_indices]
