"""Rank a corpus for many queries by BM25, scanning its text with an Aho-Corasick automaton instead of indexing it.

Query terms are padded with spaces so that the automaton matches whole terms only, and each match maps to the
queries that contain the term. The first pass counts documents, terms and document frequencies. The second scores
each document against all queries at once, with each task keeping only its top-k documents per query. Corpus text
and postings are never shuffled or stored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.llm.batches import byte_sizes, iter_chunk_slices, sizes_to_offsets
from holdercheck.llm.frames import ascii_lower, checkpoint_to_parquet
from holdercheck.llm.memory import with_memory_release
from holdercheck.operators.joins import union_all

# Memory budget per Python worker for the queries of one scan, and the size estimates used to enforce it.
QUERY_BYTES = 256 << 20
_BYTES_PER_NODE = 56
_BYTES_PER_POSTING = 24
_BYTES_PER_HIT = 48

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = b"".join(
    bytes([byte]).lower() if re.match(_TERM_PATTERN, chr(byte)) else b" "
    for byte in range(256)
)

# Chunk sizes: bytes of text per automaton call, and score contributions per accumulation step.
_WINDOW_BYTES = 1 << 20
_SCORE_CHUNK_SIZE = 1 << 19

# Each query's per-task top-k results are merged in this many hash buckets before the final merge.
_MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores and ties are exact. ``k1`` is given in tenths and ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def length_factors(
        self, lengths: np.ndarray, n_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return ``1 - b + b * length / average length`` in percent. The intermediate product can exceed 64 bits."""
        scaled_lengths = [
            self.b_percent * length * n_docs // total_terms
            for length in lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturated(self, frequencies: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, ``tf / (tf + k1 * length factor)``, in millionths."""
        return 10**9 * frequencies // (1000 * frequencies + self.k1_tenths * factors)


class _QueryIndex(NamedTuple):
    """Inverted index of the queries. Term id ``t`` occurs in the queries ``holders[offsets[t]:offsets[t + 1]]``."""

    automaton: ahocorasick.Automaton
    holders: np.ndarray
    offsets: np.ndarray
    item_ids: pa.Array


class _TermMatches(NamedTuple):
    """Query term matches in a chunk of texts.

    ``lengths`` is the number of terms in each text. ``owners``, ``terms`` and ``frequencies`` are parallel arrays
    of text index, query term id and term frequency.
    """

    lengths: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


class _CorpusStats(NamedTuple):
    """The number of documents with any terms, the total term count, and each query term's IDF in thousandths."""

    documents: int
    terms: int
    weights: np.ndarray


def _build_query_index(postings: pa.Table) -> _QueryIndex:
    terms = postings["term"].combine_chunks().dictionary_encode()
    items = (
        postings["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(terms.dictionary.cast(pa.binary()).to_pylist()):
        automaton.add_word(f" {term.decode('latin-1')} ", term_id)
    automaton.make_automaton()
    term_ids = terms.indices.to_numpy()
    query_indices = items.indices.to_numpy()[np.argsort(term_ids)]
    return _QueryIndex(
        automaton,
        query_indices,
        sizes_to_offsets(np.bincount(term_ids)),
        items.dictionary,
    )


def _iter_windows(stream: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, window)`` pairs that cover the stream. Each window starts and ends with a space."""
    start, last = 0, len(stream) - 1
    while start < last:
        end = stream.index(b" ", min(start + _WINDOW_BYTES, last))
        yield start, stream[start : end + 1]
        start = end


def _match_terms(texts: pa.Array, automaton: ahocorasick.Automaton) -> _TermMatches:
    stream = b" ".join([b"", *texts.cast(pa.binary()).to_pylist(), b""]).translate(
        _NORMALISATION_TABLE
    )
    text_offsets = sizes_to_offsets(byte_sizes(texts) + 1)
    n_terms = len(automaton)
    lengths = np.zeros(len(texts), np.int64)
    window_counts = []
    for start, window in _iter_windows(stream):
        is_space = np.frombuffer(window, np.uint8) == ord(" ")
        lengths += np.diff(
            np.searchsorted(
                start + np.flatnonzero(is_space[:-1] & ~is_space[1:]), text_offsets
            )
        )
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(window.decode("latin-1"))), np.int64
        )
        text_indices = np.searchsorted(text_offsets, start + matches[::2]) - 1
        window_counts.append(
            np.unique(text_indices * n_terms + matches[1::2], return_counts=True)
        )
    keys, counts = map(np.concatenate, zip(*window_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return _TermMatches(
        lengths,
        *np.divmod(keys, n_terms),
        np.bincount(inverse, counts).astype(np.int64),
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch], query_index: _QueryIndex
) -> Iterator[tuple[pa.RecordBatch, _TermMatches]]:
    """Yield chunks of rows with their term matches, sized so that a text-by-query score matrix fits in memory."""
    for batch in batches:
        for chunk in iter_chunk_slices(
            byte_sizes(batch["text"]) + len(query_index.item_ids), _WINDOW_BYTES
        ):
            if len(rows := batch[chunk]):
                yield rows, _match_terms(
                    rows["text"].fill_null(""), query_index.automaton
                )


def _compute_corpus_stats(
    docs: DataFrame, index_broadcast: Broadcast[tuple], n_terms: int
) -> _CorpusStats:
    """Compute the corpus statistics for BM25 (first pass).

    Counter ``t`` is the document frequency of term ``t``. The last two counters are the document and term totals.
    """

    @with_memory_release
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_terms + 2, np.int64)
        for _, matches in _scan_batches(batches, _QueryIndex(*index_broadcast.value)):
            np.add.at(counters, matches.terms, 1)
            counters[n_terms:] += (
                np.count_nonzero(matches.lengths),
                matches.lengths.sum(),
            )
        yield pa.record_batch(
            {"counter": np.flatnonzero(counters), "n": counters[counters > 0]}
        )

    sums = (
        docs.select("text")
        .mapInArrow(count_partition, "counter bigint, n bigint")
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    counters = np.zeros(n_terms + 2, np.int64)
    counters[sums[0].to_numpy()] = sums[1].to_numpy()
    *doc_freqs, n_docs, total_terms = counters.tolist()
    idf_weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in doc_freqs
    ]
    return _CorpusStats(n_docs, max(total_terms, 1), np.array(idf_weights, np.int64))


def _compute_scores(
    matches: _TermMatches, query_index: _QueryIndex, stats: _CorpusStats, bm25: Bm25
) -> np.ndarray:
    """Return the BM25 score matrix, with one row per text and one column per query."""
    factors = bm25.length_factors(matches.lengths, stats.documents, stats.terms)
    term_scores = stats.weights[matches.terms] * bm25.saturated(
        matches.frequencies, factors[matches.owners]
    )
    posting_starts = query_index.offsets[matches.terms]
    n_queries = len(query_index.item_ids)
    posting_counts = query_index.offsets[matches.terms + 1] - posting_starts
    scores = np.zeros(len(factors) * n_queries, np.int64)
    for chunk in iter_chunk_slices(posting_counts, _SCORE_CHUNK_SIZE):
        repeats = posting_counts[chunk]
        offsets = sizes_to_offsets(posting_counts[chunk])
        queries = query_index.holders[
            np.arange(offsets[-1])
            + np.repeat(posting_starts[chunk] - offsets[:-1], repeats)
        ]
        np.add.at(
            scores,
            np.repeat(matches.owners[chunk] * n_queries, repeats) + queries,
            np.repeat(term_scores[chunk], repeats),
        )
    return scores.reshape(-1, n_queries)


class _TopKCollector:
    """Track the running top-k documents per query. Scores below the k-th best are discarded without sorting."""

    def __init__(self, n_queries: int, top_k: int):
        self._top = top_k
        self._to_reach = np.ones(n_queries, np.int64)
        self._held = [np.zeros((3, 0), np.int64)]
        self._unsorted = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        text_indices, query_indices = np.nonzero(scores >= self._to_reach)
        self._held.append(
            np.stack(
                [
                    query_indices,
                    doc_ids[text_indices],
                    scores[text_indices, query_indices],
                ]
            )
        )
        self._unsorted += len(query_indices)
        if self._unsorted > self._top * len(self._to_reach):
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune the buffer to the top k per query and return three rows: query indices, document ids and scores."""
        query_indices, doc_ids, scores = hits = np.hstack(self._held)
        query_indices, doc_ids, scores = hits = hits[
            :, np.lexsort((doc_ids, -scores, query_indices))
        ]
        ranks = np.arange(1, len(query_indices) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        self._to_reach[query_indices[ranks == self._top]] = scores[ranks == self._top]
        self._held, self._unsorted = [hits[:, ranks <= self._top]], 0
        return self._held[0]


def _select_top_k(hits: DataFrame, top_k: int, *partition_cols: Column) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item_id", *partition_cols).orderBy(
            F.desc("score"), "doc_id"
        )
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= top_k
    )


def _rank_documents(
    docs: DataFrame, postings: DataFrame, top_k: int, bm25: Bm25
) -> DataFrame:
    """Return the top-k documents for a block of queries. ``postings`` must fit in memory."""
    sc = docs.sparkSession.sparkContext
    driver_index = _build_query_index(postings.toArrow())
    # Broadcast plain tuples: a pickled NamedTuple references its class, which executors may not be able to import.
    index_broadcast = sc.broadcast(tuple(driver_index))
    stats_broadcast = sc.broadcast(
        tuple(_compute_corpus_stats(docs, index_broadcast, len(driver_index.automaton)))
    )

    @with_memory_release
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_index = _QueryIndex(*index_broadcast.value)
        stats = _CorpusStats(*stats_broadcast.value)
        collector = _TopKCollector(len(query_index.item_ids), top_k)
        for rows, matches in _scan_batches(batches, query_index):
            collector.offer(
                rows["doc_id"].to_numpy(),
                _compute_scores(matches, query_index, stats, bm25),
            )
        query_indices, doc_ids, scores = collector.settle()
        yield pa.record_batch(
            {
                "item_id": query_index.item_ids.take(query_indices),
                "doc_id": doc_ids,
                "score": scores,
            }
        )

    output_schema = f"item_id {postings.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"
    hits = docs.dropna().mapInArrow(score_partition, output_schema)
    return _select_top_k(
        _select_top_k(
            hits, top_k, F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_PARTITIONS))
        ),
        top_k,
    )


def _blocks(postings: DataFrame, top_k: int, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the postings by query into blocks that fit ``max_bytes``. A single-query block may exceed it."""
    node_bytes_expr = f"{_BYTES_PER_NODE} * (octet_length(term) + 1)"
    n_blocks = 1
    while True:
        bucketed = postings.withColumn(
            "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
        )
        term_sizes = (
            bucketed.select("block", "term")
            .distinct()
            .selectExpr("block", f"{node_bytes_expr} AS bytes", "0 AS items")
        )
        query_sizes = bucketed.groupBy("block", "item_id").count()
        query_sizes = query_sizes.selectExpr(
            "block", f"{_BYTES_PER_POSTING} * count + {_BYTES_PER_HIT * top_k}", "1"
        )
        block_sizes = (
            term_sizes.union(query_sizes)
            .groupBy("block")
            .sum("bytes", "items")
            .collect()
        )
        largest_size = max(
            (size for _, size, n_queries in block_sizes if n_queries > 1), default=0
        )
        if largest_size <= max_bytes:
            return [
                bucketed.filter(F.col("block") == block).drop("block")
                for block, _, _ in block_sizes
            ]
        n_blocks = math.ceil(n_blocks * max(1.25, largest_size / max_bytes))


def search(
    docs: DataFrame,
    items: DataFrame,
    top_k: int = 50,
    bm25: Bm25 = Bm25(),
    query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """Return the ``top_k`` documents for each item's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ASCII case and punctuation are ignored, and each item's terms are deduplicated. Only positive scores are ranked.
    Ranks start at 1, and ties are broken by ``doc_id``. If the items exceed ``query_bytes``, they are processed in
    blocks, which does not change the result.

    Null and empty texts have no terms in either input, and an empty input produces no rows. Long texts are scanned
    in windows and never truncated. Items with the same id, including a null id, are merged into one query. ``docs``
    is not deduplicated, and documents with a null id count towards the corpus statistics but are not ranked. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    terms = F.array_distinct(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_TERM_PATTERN), 0)
    )
    postings = checkpoint_to_parquet(
        items.select("item_id", F.explode(terms).alias("term")).distinct(),
        "query-terms",
    )
    empty_result = postings.limit(0).selectExpr(
        "item_id", "0 AS rank", "0L AS doc_id", "0L AS score"
    )
    return union_all(
        [
            empty_result,
            *(
                _rank_documents(docs, block, top_k, bm25)
                for block in _blocks(postings, top_k, query_bytes)
            ),
        ]
    )
