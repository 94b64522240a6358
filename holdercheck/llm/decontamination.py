"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton, in a single scan with no shuffle.

The automaton reads one symbol per normalised word. Each item is split into half-window patterns, so every window fully
contains at least one pattern and the automaton needs one state per benchmark word rather than per word of every window.
Different words can map to the same symbol, so the windows around each match are verified against the exact words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.batches import (
    TokenizedTexts,
    splitmix64,
    offsets_to_parent_indices,
    split_words,
    chunked_text_udf,
)
from holdercheck.llm.frames import (
    document_key_columns,
    evaluate_once,
    alias_columns,
    checkpoint_to_parquet,
    expand_struct,
    join_and_derive_columns,
)
from holdercheck.operators.joins import union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Maximum number of benchmark words per broadcast automaton. Each takes about 70 bytes in every Python worker.
MAX_AUTOMATON_WORDS = 4_000_000

_MATCH_BATCH_SIZE = 20_000

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALISATION_TABLE = b"".join(
    bytes([byte]).lower() if re.match(_WORD_PATTERN, chr(byte)) else b" "
    for byte in range(256)
)

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hit_spans", pa.list_(_SPAN_TYPE)),
        ("items", pa.list_(pa.string())),
    ]
)
_SCAN_RESULT_DDL = """
    n_words bigint,
    hit_spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>,
    items array<string>
"""


def _normalise_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    normalised = [
        raw.translate(_NORMALISATION_TABLE)
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    return split_words(pa.array(normalised, pa.string()))


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word id as one character. Out-of-vocabulary words (id -1) get a character that no pattern contains."""
    return (
        np.where(word_ids < 0, 0, word_ids % 63 + 1)
        .astype(np.uint8)
        .tobytes()
        .decode("ascii")
    )


def _iter_window_columns(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the word ids of all windows, one position at a time, padding short windows with -2."""
    return (
        np.where(offset < lengths, word_ids.take(starts + offset, mode="clip"), -2)
        for offset in range(window)
    )


def _hash_windows(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for column in _iter_window_columns(word_ids, starts, lengths, window):
        hashes = splitmix64(hashes + (column + 3).astype(np.uint64))
    return hashes


class _BenchmarkIndex(NamedTuple):
    """The automaton, the items' tokenized ``words``, and their window ``starts`` sorted by the window ``hashes``."""

    automaton: ahocorasick.Automaton
    words: TokenizedTexts
    item_ids: pa.Array
    hashes: np.ndarray
    starts: np.ndarray
    window: int

    def confirmed(
        self, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that equal a benchmark window, as three rows: starts, ends and indices into ``hashes``."""
        hash_indices = np.searchsorted(
            self.hashes[:-1], _hash_windows(word_ids, starts, lengths, self.window)
        )
        benchmark_starts = self.starts[hash_indices]
        item_end_indices = np.searchsorted(
            self.words.offsets, benchmark_starts, side="right"
        )
        is_match = lengths == np.minimum(
            self.words.offsets[item_end_indices] - benchmark_starts, self.window
        )
        for actual, expected in zip(
            _iter_window_columns(word_ids, starts, lengths, self.window),
            _iter_window_columns(
                self.words.codes, benchmark_starts, lengths, self.window
            ),
        ):
            is_match &= actual == expected
        return np.stack([starts, starts + lengths, hash_indices])[:, is_match]

    def holders(self, hash_indices: np.ndarray) -> list[str]:
        """Return the sorted ids of the items that contain any of the windows at ``hash_indices``."""
        hash_indices = np.unique(hash_indices)
        ends = np.searchsorted(self.hashes, self.hashes[hash_indices], side="right")
        starts = np.concatenate(
            [self.starts[first:end] for first, end in zip(hash_indices, ends)]
        )
        item_indices = np.unique(
            np.searchsorted(self.words.offsets, starts, side="right") - 1
        )
        return sorted(set(self.item_ids.take(item_indices).to_pylist()))


def _pattern_length(window: int) -> int:
    return (window + 1) // 2


def _build_benchmark_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words = _normalise_and_tokenize(items["text"].combine_chunks())
    symbols = _encode_word_ids(words.codes)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for first, end in pairwise(words.offsets.tolist()):
        length = _pattern_length(window) if end - first >= window else end - first
        for start in range(first, end - length + 1, length):
            automaton.add_word(symbols[start : start + length])
    automaton.make_automaton()

    item_indices = offsets_to_parent_indices(words.offsets)
    lengths = np.minimum(np.diff(words.offsets), window)[item_indices]
    starts = np.flatnonzero(
        np.arange(len(item_indices)) + lengths <= words.offsets[1:][item_indices]
    )
    hashes = _hash_windows(words.codes, starts, lengths[starts], window)
    order = np.argsort(hashes)
    return _BenchmarkIndex(
        automaton,
        words,
        items["item_id"].combine_chunks(),
        hashes[order],
        starts[order],
        window,
    )


def _find_matching_windows(words: TokenizedTexts, index: _BenchmarkIndex) -> np.ndarray:
    """Return all verified window matches in the texts, sorted by start, in the format of ``_BenchmarkIndex.confirmed``."""
    word_ids = (
        pc.index_in(words.vocabulary, index.words.vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    matches = (
        index.automaton.iter(_encode_word_ids(word_ids))
        if len(index.hashes)
        else iter(())
    )
    window = index.window
    pattern_length = _pattern_length(index.window)
    verified = [np.zeros((3, 0), np.int64)]
    while len(
        match_batch := np.fromiter(
            chain.from_iterable(islice(matches, _MATCH_BATCH_SIZE)), np.int64
        )
    ):
        lengths = match_batch[1::2]
        starts = match_batch[::2] + 1 - lengths
        window_starts = np.unique(
            starts[lengths == pattern_length, None]
            - np.arange(window - pattern_length + 1)
        )
        starts = np.concatenate([starts, window_starts])
        lengths = np.concatenate([lengths, np.full(len(window_starts), window)])
        in_one_text = (
            starts + lengths
            <= words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        )
        verified.append(
            index.confirmed(word_ids, starts[in_one_text], lengths[in_one_text])
        )
    verified = np.hstack(verified)
    return verified[:, np.argsort(verified[0])]


def _windows_to_spans(
    text: str, windows: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges, which must be sorted by start, and add their offsets in ``text``."""
    merged = []
    for first, end in windows:
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    boundary_indices = {i for first, end in merged for i in (first, end - 1)}
    char_spans = {
        i: word.span()
        for i, word in enumerate(re.finditer(_WORD_PATTERN, text))
        if i in boundary_indices
    }
    return [
        (first, end, char_spans[first][0], char_spans[end - 1][1])
        for first, end in merged
    ]


def _scan_for_matches(items_df: DataFrame, window: int) -> Column:
    """Return a column of the items' matches in ``text``. The caller must ensure the items are small enough to broadcast."""
    driver_index = _build_benchmark_index(items_df.toArrow(), window)
    # Broadcast plain tuples, because classes are pickled by reference and may not be importable on executors.
    broadcast_index = items_df.sparkSession.sparkContext.broadcast(
        (driver_index.automaton, tuple(driver_index.words), *driver_index[2:])
    )

    def scan(texts: pa.Array) -> pa.Array:
        automaton, item_words, *rest = broadcast_index.value
        index = _BenchmarkIndex(automaton, TokenizedTexts(*item_words), *rest)
        words = _normalise_and_tokenize(texts)
        windows = _find_matching_windows(words, index)
        results = [(n_words, [], []) for n_words in np.diff(words.offsets).tolist()]
        window_offsets = np.searchsorted(windows[0], words.offsets)
        for i in np.flatnonzero(np.diff(window_offsets)).tolist():
            text_windows = windows[:, window_offsets[i] : window_offsets[i + 1]]
            spans = _windows_to_spans(
                texts[i].as_py(), zip(*(text_windows[:2] - words.offsets[i]).tolist())
            )
            results[i] = results[i][0], spans, index.holders(text_windows[2])
        return pa.array(results, _SCAN_RESULT_TYPE)

    return chunked_text_udf(scan, _SCAN_RESULT_DDL)("text")


def _split_benchmark(
    benchmark_df: DataFrame, columns: Sequence[str], automaton_words: int
) -> Iterator[DataFrame]:
    """Hash-partition the texts that contain words into one or more blocks of up to about ``automaton_words`` words."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    n_words = F.regexp_count("text", F.lit(_WORD_PATTERN))
    items_df = (
        benchmark_df.select(item_id, F.explode(F.array(*columns)).alias("text"))
        .filter(n_words > 0)
        .distinct()
    )
    n_blocks = max(
        1, math.ceil((items_df.agg(F.sum(n_words)).first()[0] or 0) / automaton_words)
    )
    return (
        items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        for block_id in range(n_blocks)
    )


def _merge_spans(ordered: Column) -> Column:
    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_span = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended_span = extended_span.withField(
            "end", F.greatest(last["end"], span["end"])
        )
        with_last_extended = F.array_append(
            F.slice(merged, 1, F.size(merged) - 1), extended_span
        )
        return F.when(
            span["first_word"] <= last["end_word"], with_last_extended
        ).otherwise(F.array_append(merged, span))

    return F.aggregate(ordered, F.slice(ordered, 1, 0), merge_span)


def _scan_remaining_blocks(
    scanned_df: DataFrame, docs_df: DataFrame, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Scan the documents once per remaining block, checkpoint only the hits, and merge them into ``scanned_df``."""
    join_key = document_key_columns()
    scan_dfs = (
        docs_df.select(
            *alias_columns(join_key), _scan_for_matches(block, window).alias("scan")
        )
        for block in blocks
    )
    hits_df = union_all(
        checkpoint_to_parquet(
            scan_df.filter("size(scan.items) > 0").distinct(), "benchmark-hits"
        )
        for scan_df in scan_dfs
    )
    hits_df = hits_df.groupBy(*join_key).agg(
        *(
            F.flatten(F.collect_list(f"scan.{name}")).alias(name)
            for name in _SCAN_RESULT_TYPE.names[1:]
        )
    )

    def concat_and_sort(hits: Column, name: str) -> Column:
        return F.sort_array(F.coalesce(F.concat(name, hits[name]), name))

    return join_and_derive_columns(
        scanned_df,
        hits_df,
        join_key,
        lambda hits: {
            "hit_spans": evaluate_once(
                concat_and_sort(hits, "hit_spans"), _merge_spans
            ),
            "items": F.array_distinct(concat_and_sort(hits, "items")),
        },
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add the columns ``n_words``, ``hit_spans``, ``items`` (sorted ids of matched items), ``n_hit`` and ``contaminated``.

    ``benchmark_df`` has an ``item_id`` and the text ``columns``, such as question and answer. A hit is a match of any
    ``window`` consecutive words of a benchmark text, or of the whole text if it is shorter, ignoring ASCII case and
    punctuation. Each span has word offsets and code point offsets into the original text, both end-exclusive. A
    document is contaminated if it has hits and they cover at least ``min_hit_percent`` of its words.

    Null and empty texts have no words, in either input. Items that share an id are treated as one item, and a null id
    is reported as an empty string. Texts are never truncated, duplicate rows get the same result, and an empty
    benchmark produces no hits. A benchmark larger than ``automaton_words`` is split into blocks and gives the same
    result with one scan per block.
    """
    first_block, *remaining_blocks = _split_benchmark(
        benchmark_df, columns, automaton_words
    )
    scanned_df = expand_struct(docs_df, _scan_for_matches(first_block, window))
    if remaining_blocks:
        scanned_df = _scan_remaining_blocks(
            scanned_df, docs_df, remaining_blocks, window
        )
    scanned_df = scanned_df.withColumn(
        "n_hit",
        F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end_word - s.first_word)"),
    )
    n_hit = F.col("n_hit")
    return scanned_df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )
