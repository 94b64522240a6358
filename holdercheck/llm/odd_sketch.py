"""Compute MinHash signatures, LSH band keys and odd sketches of shingle sets, one chunk of texts at a time.

An odd sketch is a bitmap in which every MinHash sample flips one bit (Mitzenmacher, Pagh and Pham, "Efficient
estimation for high similarities using odd sketches", 2014). Samples shared by two sets cancel when their sketches
are XORed, so all the bits measure the few that differ: 64 bytes are nearly as accurate as 384 full samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from holdercheck.llm.batches import (
    splitmix64,
    offsets_to_parent_indices,
    run_start_mask,
)
from holdercheck.llm.parity_sketch import ShingleSets

SKETCH_BITS = 512

# Number of shingles permuted at a time, small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts match if their ``words``-word shingles have at least ``percent`` Jaccard similarity.

    Two texts are candidates if all ``rows`` samples agree in any of the ``bands``. ``sketch_risk`` is the probability
    that the sketch filter rejects a pair exactly at the threshold. The false negative rates of both the bands and the
    sketch filter fall quickly above the threshold.
    """

    words: int = 5
    percent: int = 85
    bands: int = 48
    rows: int = 8
    sketch_risk: float = 1e-7

    @property
    def samples(self) -> int:
        return self.bands * self.rows

    def band_risk(self) -> float:
        """Return the probability that a pair at the threshold shares no band: one in four million by default."""
        return (1 - (self.percent / 100) ** self.rows) ** self.bands

    def most_differing_bits(self) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``sketch_risk``.

        Each sample differs with probability ``1 - similarity`` and then flips two random bits, so the distribution
        of the distance between the sketches can be computed one sample at a time.
        """
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
        similarity = self.percent / 100

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            pmf = similarity * pmf + (1 - similarity) * flip_random_bit(
                flip_random_bit(pmf)
            )
        tail_probabilities = np.cumsum(pmf[::-1])[::-1]
        return int(np.count_nonzero(tail_probabilities > self.sketch_risk)) - 1

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from sketch Hamming distances. Unrelated texts differ in half their bits."""
        unsaturated_fraction = np.maximum(
            1 - 2 * distances / SKETCH_BITS, np.finfo(float).tiny
        )
        return np.maximum(
            1 + SKETCH_BITS / (4 * self.samples) * np.log(unsaturated_fraction), 0
        )


def compute_minhash_signatures(shingle_sets: ShingleSets, count: int) -> np.ndarray:
    """Return each text's minimum shingle under each of ``count`` permutations, hashed with the permutation id.

    Shingles are already random hashes, so multiplying by an odd constant is a good enough permutation.
    """
    permutation_ids = np.arange(1, count + 1, dtype=np.uint64)
    multipliers = splitmix64(permutation_ids).astype(np.uint32) | 1
    hashes = shingle_sets.hashes.astype(np.uint32) | 1
    text_indices = offsets_to_parent_indices(shingle_sets.offsets)
    min_hashes = np.full(
        (len(shingle_sets.offsets) - 1, count), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(hashes), _BLOCK_SIZE):
        block, block_text_indices = (
            hashes[start : start + _BLOCK_SIZE],
            text_indices[start : start + _BLOCK_SIZE],
        )
        run_starts, permuted = np.flatnonzero(
            run_start_mask(block_text_indices)
        ), np.empty_like(block)
        block_mins = [
            np.minimum.reduceat(
                np.multiply(block, multiplier, out=permuted), run_starts
            )
            for multiplier in multipliers
        ]
        min_hashes[block_text_indices[run_starts]] = np.minimum(
            min_hashes[block_text_indices[run_starts]], np.transpose(block_mins)
        )
    return splitmix64(permutation_ids << 32 | min_hashes)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one key per text and band. Keys differ across bands because each sample includes its permutation id."""
    return signatures.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return each text's odd sketch as 64-bit words."""
    bit_indices = (signatures % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(signatures), -1)


def hamming_distances(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each sketch and ``other``."""
    return np.bitwise_count(sketches ^ other).sum(axis=-1, dtype=np.int64)
