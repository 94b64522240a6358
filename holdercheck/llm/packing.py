"""Pack a corpus into training sequences in document order, using minimum-cost cut points.

Documents are range-partitioned by id, which is the only shuffle. Each task streams through its documents and
uses dynamic programming to pick the cuts that minimise padding plus a penalty for every cut inside a document.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdercheck.llm.batches import (
    byte_sizes,
    iter_chunk_slices,
    sizes_to_offsets,
    run_start_mask,
)
from holdercheck.llm.memory import with_memory_release
from holdercheck.llm.tokens import (
    TOKEN_ID,
    encode_by_word,
    encode_full_texts,
    select_word_encoder,
)

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# A sequence id stores its index within the partition in this many low bits, and the partition id in the high bits.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties for cutting inside a document, measured in padding tokens.

    A sentence longer than ``forced_cut_every`` tokens may be cut at that interval. A task plans ``horizon``
    tokens at a time and carries its last, incomplete sequence over to be replanned with the following tokens.
    """

    length: int = 4096
    sentence_penalty: int = 32
    forced_penalty: int = 256
    forced_cut_every: int = 128
    horizon: int = 2_000_000


class _PendingDocument(NamedTuple):
    """A tokenized document whose first ``done`` token ids are already packed."""

    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray
    done: int = 0


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return cuts from the first position to the last, at most ``length`` apart, that minimise padding plus penalties.

    Total padding is ``length`` per sequence minus the token count, which is constant. The cost of cutting at a
    position is therefore the minimum cost in the preceding ``length`` tokens, plus ``length`` and the position's
    penalty. A monotonic queue keeps that sliding-window minimum at its front. Ties go to the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _plan_cuts(
    documents: Sequence[_PendingDocument],
    doc_offsets: np.ndarray,
    config: PackingConfig,
) -> np.ndarray:
    """Return the optimal cut positions for the documents concatenated at ``doc_offsets``."""
    sentence_ends = [
        offset - doc.done + doc.sentence_ends[doc.sentence_ends > doc.done]
        for doc, offset in zip(documents, doc_offsets)
    ]
    boundaries = np.sort(np.concatenate([doc_offsets, *sentence_ends]))
    boundaries = boundaries[run_start_mask(boundaries)]
    step = min(config.forced_cut_every, config.length)
    forced_cuts = [
        np.arange(boundaries[gap] + step, boundaries[gap + 1], step)
        for gap in np.flatnonzero(np.diff(boundaries) > step)
    ]
    positions = np.sort(np.concatenate([boundaries, *forced_cuts]))
    penalties = np.full(len(positions), config.forced_penalty)
    penalties[np.searchsorted(positions, boundaries)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.length)
    )


def _build_piece_batch(
    documents: Sequence[_PendingDocument],
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Build one row per piece (the part of a document within one sequence), up to the last cut."""
    piece_offsets = np.union1d(cuts, doc_offsets[doc_offsets < cuts[-1]])
    doc_indices, sequence_indices = (
        np.searchsorted(bounds, piece_offsets[:-1], side="right") - 1
        for bounds in (doc_offsets, cuts)
    )
    token_ids = np.concatenate(
        [document.ids[document.done :] for document in documents]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in documents], pa.int64()
            ).take(doc_indices),
            "start": piece_offsets[:-1]
            - doc_offsets[doc_indices]
            + np.array([document.done for document in documents])[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": pa.array(
                [
                    piece.tobytes()
                    for piece in np.split(token_ids, piece_offsets[1:])[:-1]
                ],
                pa.binary(),
            ),
            "doc_tokens": np.array([len(document.ids) for document in documents])[
                doc_indices
            ],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_offsets[:-1] - cuts[sequence_indices],
        }
    )


def _pack_stream(
    documents: Iterable[_PendingDocument], config: PackingConfig, first_sequence_id: int
) -> Iterator[pa.RecordBatch]:
    def compute_offsets(buffer: Sequence[_PendingDocument]) -> np.ndarray:
        return sizes_to_offsets(
            [len(document.ids) - document.done for document in buffer]
        )

    buffer, n_tokens = [], 0
    for document in documents:
        buffer.append(document)
        n_tokens += len(document.ids)
        if n_tokens > max(config.horizon, config.length):
            doc_offsets = compute_offsets(buffer)
            cuts = _plan_cuts(buffer, doc_offsets, config)[:-1]
            yield _build_piece_batch(buffer, doc_offsets, cuts, first_sequence_id)
            first_sequence_id = first_sequence_id + len(cuts) - 1
            n_tokens = n_tokens - cuts[-1]
            index = np.searchsorted(doc_offsets, cuts[-1], side="right") - 1
            buffer = [
                buffer[index]._replace(
                    done=buffer[index].done + cuts[-1] - doc_offsets[index]
                ),
                *buffer[index + 1 :],
            ]
    if buffer:
        doc_offsets = compute_offsets(buffer)
        yield _build_piece_batch(
            buffer,
            doc_offsets,
            _plan_cuts(buffer, doc_offsets, config),
            first_sequence_id,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    A piece has ``doc_id``, its ``start`` within the ``doc_tokens`` tokens of its document, ``length``, ``ids`` as
    little-endian 32-bit integers, and its ``offset`` in the sequence ``sequence_id``. Every document ends with
    ``eos_id``, so a null or empty document is one token. Every row is packed, even if its id is duplicated or null,
    and other columns are ignored. Sequence ids increase with document ids but are not consecutive. Spark resamples
    the range partition boundaries for each action, so write the result once and read it back.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = select_word_encoder(tokenizer)
    # Workers reuse a broadcast variable across tasks, so the cache of encoded words persists with it.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_PendingDocument]:
        worker_tokenizer, cache = tokenizer_broadcast.value
        eos = np.array([eos_id], TOKEN_ID)
        for batch in batches:
            for chunk in iter_chunk_slices(byte_sizes(batch["text"])):
                texts = batch["text"][chunk].fill_null("")
                encoded = (
                    encode_by_word(worker_tokenizer, word_encoder, texts, cache)
                    if word_encoder
                    else encode_full_texts(worker_tokenizer, texts)
                )
                for doc_id, (token_ids, sentence_ends) in zip(
                    batch["doc_id"][chunk].to_pylist(), encoded
                ):
                    yield _PendingDocument(
                        doc_id,
                        np.concatenate([token_ids, eos]),
                        sentence_ends[sentence_ends < len(token_ids)],
                    )

    @with_memory_release
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_stream(
            tokenize_batches(batches),
            config,
            TaskContext.get().partitionId() << _ROW_INDEX_BITS,
        )

    partitioned = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange("doc_id")
    return partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def padded_length(n_tokens: Column, length: int) -> Column:
    """Return the length after padding: ``n_tokens`` if it is a power of two, otherwise the full ``length``."""
    return F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(length)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = PackingConfig.length
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, padded ``ids`` and piece ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_pad_tokens = (padded_length(F.col("n_tokens"), length) - F.col("n_tokens")).cast(
        "int"
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array([pad_id], TOKEN_ID).tobytes().hex()), n_pad_tokens)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
