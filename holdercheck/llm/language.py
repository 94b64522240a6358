"""Identify languages with bit-sliced Bloom filters over character n-grams.

All languages share the same hash functions, and each filter slot holds one bit per language, so the bitwise AND
of an n-gram's slots gives the set of languages that contain it. A text's hits are counted per language and
corrected for expected false positives, and the highest-scoring language is predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.llm.batches import (
    byte_sizes,
    iter_chunk_slices,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    chunked_text_udf,
)
from holdercheck.llm.frames import expand_struct
from holdercheck.llm.memory import with_memory_release
from holdercheck.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (3, 5)
MIN_SCORE = 0.2

# Model size limits: training documents sampled per language, and number of languages.
SAMPLE_DOCUMENTS = 2_000
MAX_LANGUAGES = 256

# Labelled texts may quote other languages, so an n-gram is added to a language's filter only if its rate there
# is at least this fraction of its highest rate in any language.
_MIN_RELATIVE_RATE = 0.25

# The filter is sized for the language with the most n-grams, which keeps the false positive rate below 2%.
_SLOTS_PER_NGRAM = 10
_FEWEST_SLOTS = 1 << 19
_PROBES = 3

_SPACE = ord(" ")
_CHUNK_BYTES = 1 << 17
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language, ordered from most to least common language.

    Bit ``i % 8`` of ``slots[i // 8]`` holds the filter for ``languages[i]``.
    """

    languages: Sequence[str]
    slots: np.ndarray
    orders: Sequence[int] = NGRAM_ORDERS

    def false_positive_rates(self) -> np.ndarray:
        """Return the expected false positive rate of each language's filter."""
        fill_ratios = [
            ((self.slots[index // 8] >> index % 8) & 1).mean()
            for index in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _PROBES


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int], letters: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ``(n-gram hashes, text indices)`` for texts normalised to lowercase letters and single spaces."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in padded])
    code_points = letters[np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    text_indices = offsets_to_parent_indices(offsets)[keep_mask]
    for start in range(0, len(code_points), _CHUNK_BYTES):
        chunk = slice(start, start + _CHUNK_BYTES + max(orders) - 1)
        rolling_hashes = np.zeros(len(code_points[chunk]) + 1, np.uint64)
        for order in range(1, max(orders) + 1):
            rolling_hashes = (
                rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
                + code_points[chunk][order - 1 :]
            )
            if order in orders:
                ngram_text_indices = text_indices[chunk][order - 1 :]
                valid_mask = (
                    text_indices[chunk][: len(rolling_hashes)] == ngram_text_indices
                )
                valid_mask[_CHUNK_BYTES:] = False
                yield splitmix64(rolling_hashes[valid_mask]), ngram_text_indices[
                    valid_mask
                ]


def _bloom_slot_indices(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Compute the slot indices of each hash by double hashing. ``n_slots`` must be a power of two."""
    base = hashes.view(np.int64)
    step = base >> 32 | 1
    return [(base + probe * step) & (n_slots - 1) for probe in range(_PROBES)]


def _count_ngrams(sample: DataFrame, orders: Sequence[int]) -> DataFrame:
    @with_memory_release
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _build_letter_table()
        for batch in batches:
            for language in np.unique(batch["language"]):
                texts = batch["text"].filter(batch["language"].to_numpy() == language)
                for chunk in iter_chunk_slices(byte_sizes(texts), 8 * _CHUNK_BYTES):
                    for hashes, _ in _iter_ngram_hashes(texts[chunk], orders, letters):
                        ngrams, counts = np.unique(
                            hashes.view(np.int64), return_counts=True
                        )
                        yield pa.record_batch(
                            {
                                "language": np.full(len(ngrams), language),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    partial_counts = sample.mapInArrow(
        count_partition, "language bigint, gram bigint, n bigint"
    )
    return materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )


def fit_bloom_filters(
    labelled: DataFrame,
    label: str = "lang",
    sample_documents: int = SAMPLE_DOCUMENTS,
    orders: Sequence[int] = NGRAM_ORDERS,
) -> LanguageBloomFilters:
    """Fit Bloom filters sized to hold all characteristic n-grams of each language, from ``text`` and ``label``.

    About ``sample_documents`` distinct texts per language are sampled by hash. Rows with a null label or text are
    dropped; if no rows remain, the model has no languages.
    """
    labelled = labelled.select(
        F.col(label).cast("string").alias("label"), "text"
    ).dropna()
    label_counts = labelled.groupBy("label").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    label_counts = label_counts.orderBy(F.desc("texts"), "label").take(
        MAX_LANGUAGES + 1
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {label} has more than {MAX_LANGUAGES} languages")
    languages = [row["label"] for row in label_counts]
    if not languages:
        return LanguageBloomFilters(
            languages, np.zeros((0, _FEWEST_SLOTS), np.uint8), orders
        )

    indexed = labelled.select(
        (F.array_position(F.lit(languages), F.col("label")) - 1).alias("language"),
        "text",
    )
    texts_in_language = F.get(
        F.lit([row["texts"] for row in label_counts]), F.col("language").cast("int")
    )
    sample = indexed.filter(
        F.pmod(F.xxhash64("text"), texts_in_language) < sample_documents
    ).distinct()
    counts = _count_ngrams(sample, orders)
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    rates = counts.join(totals, "language").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    rates = rates.withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    members = rates.filter(
        F.col("rate") >= _MIN_RELATIVE_RATE * F.col("highest")
    ).select("language", "gram")
    return LanguageBloomFilters(
        languages, _build_bloom_slots(materialize(members), len(languages)), orders
    )


def _build_bloom_slots(members: DataFrame, n_languages: int) -> np.ndarray:
    """Build each language's filter on the executors, so the driver collects only bitmaps and never n-grams."""
    max_ngrams = members.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    n_slots = max(_FEWEST_SLOTS, 1 << (_SLOTS_PER_NGRAM * max_ngrams).bit_length())

    def build_bitmap(group: pa.Table) -> pa.Table:
        bitmap = np.zeros(n_slots, bool)
        bitmap[
            np.concatenate(_bloom_slot_indices(group["gram"].to_numpy(), n_slots))
        ] = True
        return pa.table(
            {"language": group["language"][:1], "bits": [np.packbits(bitmap).tobytes()]}
        )

    slots = np.zeros((-(-n_languages // 8), n_slots), np.uint8)
    for language, bits in (
        members.groupBy("language")
        .applyInArrow(build_bitmap, "language bigint, bits binary")
        .collect()
    ):
        slots[language // 8] |= (
            np.unpackbits(np.frombuffer(bits, np.uint8)) << language % 8
        )
    return slots


def _compute_hit_rates(
    texts: pa.Array, slots: np.ndarray, orders: Sequence[int], letters: np.ndarray
) -> np.ndarray:
    """Return, for each text and language, the fraction of the text's n-grams that match the language's filter."""
    hits = np.zeros((len(texts), len(slots), 8))
    totals = np.zeros(len(texts))
    for hashes, text_indices in _iter_ngram_hashes(texts, orders, letters):
        probes = _bloom_slot_indices(hashes, slots.shape[1])
        totals += np.bincount(text_indices, minlength=len(texts))
        for index, plane in enumerate(slots):
            masks = np.bitwise_and.reduce([plane[probe] for probe in probes])
            mask_counts = np.bincount(
                text_indices * 256 + masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, index] += mask_counts @ _BYTE_TO_BITS
    return hits.reshape(len(texts), -1) / np.maximum(totals, 1)[:, None]


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's n-gram hit rate corrected for false positives.

    Ties go to the more common language. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Long texts are scored in chunks and never truncated. Only ``text`` is read,
    so duplicate rows get the same result, and no shuffle is needed.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    languages = list(filters.languages)
    orders = filters.orders
    fp_rates = filters.false_positive_rates()
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (filters.slots, _build_letter_table())
    )

    def predict(texts: pa.Array) -> pa.Array:
        slots, letters = model_broadcast.value
        scores = (
            _compute_hit_rates(texts, slots, orders, letters)[:, : len(languages)]
            - fp_rates
        ) / (1 - fp_rates)
        scores = scores.clip(0, 1)
        predictions = pa.array(languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores.max(axis=1))], ["lang_pred", "score"]
        )

    scored_docs = expand_struct(
        docs,
        chunked_text_udf(predict, "lang_pred string, score double", _CHUNK_BYTES)(
            "text"
        ),
    )
    return scored_docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("score")).otherwise(0.0),
        }
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Identify languages and keep the documents that score at least ``min_score``.

    If the model has no languages, every document that contains a letter is kept.
    """
    meets_threshold = (
        (F.col("score") >= min_score) if filters.languages else F.lit(True)
    )
    return identify_language(docs, filters).filter(_has_letter() & meets_threshold)
