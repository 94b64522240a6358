"""Find similarity edges within MinHash candidate groups, in bounded-size tiles and without materializing pairs.

A group's members are either ``probes`` or non-probes. Each kind is hash-partitioned into tiles, and every probe tile is
paired with every other tile to form a *cell*. Cells are processed in two passes. The first uses only odd sketches to
find members that are close to a member of another component. Only those are joined to their texts, and the second pass
verifies their edges on the full shingle sets. It returns a spanning forest, so a cell of near-duplicates costs one
comparison per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.batches import (
    iter_key_groups,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from holdercheck.llm.frames import get_shuffle_partitions
from holdercheck.llm.memory import with_memory_release
from holdercheck.llm.odd_sketch import MinHashConfig, hamming_distances
from holdercheck.llm.parity_sketch import ShingleSets, build_shingle_sets
from holdercheck.operators.joins import join_summary

# Target number of shingles per tile, at 70 bytes of task memory each. Each member also adds a fixed overhead.
TILE_SHINGLES = 500_000
MEMBER_WEIGHT_EXPR = "n_shingles + 250"


class PairwiseSetDifferences:
    """Compute exact symmetric difference sizes between shingle sets.

    Each set is stored as a delta against the shingles that most sets contain, which is small for near-duplicates.
    Delta entries unique to one set are only counted, not stored.
    """

    def __init__(self, shingle_sets: ShingleSets):
        n_sets = len(shingle_sets.offsets) - 1
        _, codes, frequencies = np.unique(
            shingle_sets.hashes, return_inverse=True, return_counts=True
        )
        majority = (
            np.arange(n_sets)[:, None] * len(frequencies)
            + np.flatnonzero(2 * frequencies > n_sets)
        ).ravel()
        deltas = np.setxor1d(
            offsets_to_parent_indices(shingle_sets.offsets) * len(frequencies) + codes,
            majority,
            assume_unique=True,
        )
        set_indices, codes = np.divmod(deltas, len(frequencies))
        self._departures = np.bincount(set_indices, minlength=n_sets)
        is_shared = np.minimum(frequencies, n_sets - frequencies)[codes] > 1
        self._owners = set_indices[is_shared]
        self._codes = codes[is_shared]
        self._offsets = sizes_to_offsets(np.bincount(self._owners, minlength=n_sets))
        self._marked = np.zeros(len(frequencies), bool)

    def from_set(self, index: int) -> np.ndarray:
        """Return the size of the symmetric difference between the set at ``index`` and every set."""
        delta_codes = self._codes[self._offsets[index] : self._offsets[index + 1]]
        self._marked[delta_codes] = True
        overlap_counts = np.bincount(
            self._owners[self._marked[self._codes]], minlength=len(self._departures)
        )
        self._marked[delta_codes] = False
        overlap_counts[index] = self._departures[index]
        return self._departures + self._departures[index] - 2 * overlap_counts


def _decode_sketches(cell: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint64).reshape(
        len(cell), -1
    )


def _filter_by_sketch_distance(
    cell: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    sketches = _decode_sketches(cell)
    components = cell["component"].to_numpy()
    has_neighbor = np.zeros(len(cell), bool)
    for index, sketch in enumerate(sketches):
        if not has_neighbor[index]:
            is_neighbor = (hamming_distances(sketches, sketch) <= max_distance) & (
                components != components[index]
            )
            has_neighbor |= is_neighbor
            has_neighbor[index] = is_neighbor.any()
    return cell.filter(has_neighbor)


def _find_spanning_edges(
    cell: pa.RecordBatch, max_distance: int, config: MinHashConfig
) -> pa.RecordBatch:
    sketches = _decode_sketches(cell)
    components = cell["component"].to_numpy().copy()
    doc_ids = cell["doc_id"].to_numpy()
    shingle_sets = build_shingle_sets(cell["text"], config.words)
    sizes = np.diff(shingle_sets.offsets)
    differences = PairwiseSetDifferences(shingle_sets)
    edges = []
    for index, sketch in enumerate(sketches[:-1]):
        candidates = index + np.flatnonzero(components[index:] != components[index])
        candidates = candidates[
            hamming_distances(sketches[candidates], sketch) <= max_distance
        ]
        if len(candidates):
            thresholds = (100 - config.percent) * (sizes[candidates] + sizes[index])
            candidates = candidates[
                (100 + config.percent) * differences.from_set(index)[candidates]
                <= thresholds
            ]
        if len(candidates):
            matched_components, first_indices = np.unique(
                components[candidates], return_index=True
            )
            edges += [
                (doc_ids[index], other_id)
                for other_id in doc_ids[candidates[first_indices]]
            ]
            components[np.isin(components, matched_components)] = components[index]
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _map_cells(
    members: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each cell. Most cells have two members, so they share batches to amortize per-batch overhead."""

    @with_memory_release
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_batches in iter_key_groups(batches, "cell"):
            yield pa.concat_batches([func(cell) for cell in cell_batches])

    partitioned_df = members.repartition(get_shuffle_partitions(members), "cell")
    return partitioned_df.sortWithinPartitions("cell").mapInArrow(
        process_partition, schema
    )


def cells(groups: DataFrame, seed: int) -> DataFrame:
    """Return one row per member and ``cell`` it belongs to. Changing ``seed`` changes the tile assignment."""

    def count_tiles(condition: str) -> Column:
        tiles_by_weight = (
            f"ceil(sum(if({condition}, {MEMBER_WEIGHT_EXPR}, 0)) / {TILE_SHINGLES})"
        )
        return F.expr(f"greatest(1, least(count_if({condition}), {tiles_by_weight}))")

    tile_counts_df = groups.groupBy("group").agg(
        count_tiles("probes").alias("probing"),
        count_tiles("NOT probes").alias("probed"),
    )
    hash_expr = f"xxhash64(doc_id, text_hash, {seed})"
    tiled_df = join_summary(groups, tile_counts_df, ["group"], "inner").withColumn(
        "tile",
        F.expr(
            f"if(probes, pmod({hash_expr}, probing), probing + pmod({hash_expr}, probed))"
        ),
    )
    partner_tiles = F.expr(
        "array_remove(sequence(0L, probing + if(probes, probed, 0) - 1), tile)"
    )
    cell_id = F.xxhash64(
        "group", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    paired_df = tiled_df.withColumn("partner", F.explode(partner_tiles))
    return paired_df.select(
        cell_id.alias("cell"), "doc_id", "text_hash", "component", "sketch"
    )


def find_similarity_edges(
    groups: DataFrame, texts_df: DataFrame, config: MinHashConfig, seed: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each probe to the similar members of its group, and similar members of a tile."""
    members = cells(groups, seed)
    max_distance = config.most_differing_bits()
    schema = (
        "cell bigint, doc_id bigint, text_hash bigint, component bigint, sketch binary"
    )
    candidates_df = _map_cells(
        members, lambda cell: _filter_by_sketch_distance(cell, max_distance), schema
    )
    with_text_df = candidates_df.join(texts_df.hint("merge"), ["doc_id", "text_hash"])
    return _map_cells(
        with_text_df,
        lambda cell: _find_spanning_edges(cell, max_distance, config),
        "a bigint, b bigint",
    )
