"""Array helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdercheck.llm.memory import with_memory_release

# Intermediate arrays can take tens of bytes per byte of text, so batches are processed in chunks.
CHUNK_BYTES = 2 << 20


def iter_chunk_slices(
    sizes: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total about ``chunk_size``. A row is never split."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, treating null as an empty string."""

    @with_memory_release
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in iter_chunk_slices(byte_sizes(texts), chunk_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive rows by the integer column ``key``, yielding lists with one batch per complete group."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(rows[key].to_numpy())).tolist()
        pending = [rows[starts[-1] :]]
        if len(starts) > 1:
            yield [rows[start:end] for start, end in pairwise(starts)]
    if pending:
        yield pending


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words, so per-word work runs once per distinct word."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, sizes_to_offsets(word_counts)
    )
