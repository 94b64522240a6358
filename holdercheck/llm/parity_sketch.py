"""Build shingle sets and their parity sketches, one chunk of texts at a time.

A sketch is an array of cells, and every shingle is XORed into the cell selected by its hash. Shingles shared by two
sets cancel, so the number of differing cells is a lower bound on the size of the sets' symmetric difference.
With one bit per cell, that bound is a Hamming distance. With a 64-bit word per cell, a cell is selective enough to be
a join key: if two sets differ by at most ``d`` shingles, any ``d + 1`` cells of one include a cell of the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdercheck.llm.batches import (
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
)

# Number of 64-bit words in a bit sketch, which has one bit per cell.
BIT_SKETCH_WORDS = 8

# Band ``b`` has ``2 ** b`` cells. A cell signature stores its band in these low bits.
BAND_MASK = 31
_MIN_BAND = 6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if their ``words``-word shingles have at least ``percent`` Jaccard similarity."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        # Below two thirds, similar sets may differ in nearly as many cells as they fill, so every pair is a candidate.
        if not 67 <= self.percent <= 100:
            raise ValueError("the similarity must be from 67 to 100 percent")

    def band_limits(self) -> np.ndarray:
        """Return each band's maximum set size, at which a set differs from a similar set in at most half the cells."""
        return (self.percent << np.arange(BAND_MASK + 1)) // max(
            2 * (100 - self.percent), 1
        )

    def band_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band in which sets of each size are compared with sets of equal or larger size."""
        return np.maximum(np.searchsorted(self.band_limits(), sizes), _MIN_BAND)


class ShingleSets(NamedTuple):
    """Text ``i`` has the sorted, distinct shingle hashes ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per text."""
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


class CellSketches(NamedTuple):
    """The non-empty cells of each text's sketch, with each cell's text index in ``owners``.

    A text can drop any ``spare`` of its cells and still share a cell with every similar text in its band.
    """

    signatures: np.ndarray
    owners: np.ndarray
    bands: np.ndarray
    spare: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each ``shingle_size``-word n-gram, lower-casing A to Z. A shorter text with any words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]

    word_counts = np.diff(words.offsets)
    pad_counts = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], pad_counts), 0)
    hashes = word_hashes
    for shift in range(1, shingle_size):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
    hashes = splitmix64(hashes)

    bounds = pairwise(sizes_to_offsets(word_counts + pad_counts).tolist())
    sorted_hashes = [
        np.sort(hashes[start : max(start, end - shingle_size + 1)])
        for start, end in bounds
    ]
    distinct_hashes = [values[run_start_mask(values)] for values in sorted_hashes]
    return ShingleSets(
        np.concatenate([hashes[:0], *distinct_hashes]),
        sizes_to_offsets([len(values) for values in distinct_hashes]),
    )


def build_bit_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Return ``BIT_SKETCH_WORDS`` words per text, where each bit is the parity of the shingle count in its cell."""
    n_bits = 64 * BIT_SKETCH_WORDS
    n_texts = len(shingle_sets.offsets) - 1
    cell_indices = shingle_sets.hashes.view(np.int64) & (n_bits - 1)
    counts = np.bincount(
        offsets_to_parent_indices(shingle_sets.offsets) * n_bits + cell_indices,
        minlength=n_texts * n_bits,
    )
    return np.packbits(counts & 1).view(np.int64).reshape(n_texts, BIT_SKETCH_WORDS)


def _build_cells(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    bands: np.ndarray,
    max_difference: np.ndarray,
) -> CellSketches:
    shingle_bands = bands.astype(np.uint64)[text_indices]
    cell_indices = hashes >> (64 - shingle_bands)
    cell_starts = np.flatnonzero(
        run_start_mask(cell_indices) | run_start_mask(text_indices)
    )
    parities = np.bitwise_xor.reduceat(hashes, cell_starts)
    signatures = (
        splitmix64(parities + cell_indices[cell_starts] * _HASH_MULTIPLIER)
        & ~np.uint64(BAND_MASK)
        | shingle_bands[cell_starts]
    ).view(np.int64)
    n_filled = np.bincount(text_indices[cell_starts], minlength=len(bands))
    # Two similar texts that both fill too few cells may agree only in empty ones, so they also join on the band number.
    sparse_texts = np.flatnonzero((n_filled > 0) & (n_filled <= max_difference))
    return CellSketches(
        np.concatenate([signatures, bands[sparse_texts]]),
        np.concatenate([text_indices[cell_starts], sparse_texts]),
        bands,
        np.maximum(n_filled - max_difference - 1, 0),
    )


def build_cell_sketches(
    shingle_sets: ShingleSets, similarity: SimilarityConfig
) -> tuple[CellSketches, CellSketches]:
    """Build each text's cells in its own band, and in the band below if a similar text could be that small."""
    sizes = np.diff(shingle_sets.offsets)
    text_indices = offsets_to_parent_indices(shingle_sets.offsets)
    percent = similarity.percent
    bands = similarity.band_of(sizes)
    lower_band_mask = (similarity.band_of(-(-sizes * percent // 100)) < bands)[
        text_indices
    ]
    lower_band_max_difference = (
        (sizes + similarity.band_limits()[bands - 1])
        * (100 - percent)
        // (100 + percent)
    )
    return (
        _build_cells(
            shingle_sets.hashes, text_indices, bands, sizes * (100 - percent) // percent
        ),
        _build_cells(
            shingle_sets.hashes[lower_band_mask],
            text_indices[lower_band_mask],
            bands - 1,
            lower_band_max_difference,
        ),
    )
