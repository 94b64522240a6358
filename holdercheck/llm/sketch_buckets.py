"""Build candidate buckets by joining documents on their parity sketches, so that any two similar ones share a bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.llm.batches import (
    byte_sizes,
    iter_chunk_slices,
    splitmix64,
    run_start_mask,
    chunked_text_udf,
)
from holdercheck.llm.frames import (
    document_key_columns,
    alias_columns,
    get_shuffle_partitions,
    checkpoint_to_parquet,
    checkpoint_with_count,
    expand_struct,
)
from holdercheck.llm.memory import with_memory_release
from holdercheck.llm.parity_sketch import (
    BAND_MASK,
    SimilarityConfig,
    build_bit_sketches,
    build_cell_sketches,
    build_shingle_sets,
)
from holdercheck.operators.joins import broadcast_if_small

# Number of cells a task sorts at a time, before and after the shuffle respectively. Each takes about 60 bytes.
CELLS_PER_BATCH = 400_000
CELLS_PER_GROUP = 250_000

# A cell that occurs in at least this many documents of one batch is a hot key, and is salted to avoid skew.
_COMMON_CELL_THRESHOLD = 4


def profile_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles``, shingle set ``digest``, bit sketch, and ``spare`` cell count per band."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.words)
        own_band_cells, lower_band_cells = build_cell_sketches(shingle_sets, similarity)
        columns = {
            "n_shingles": np.diff(shingle_sets.offsets),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets.each()],
                pa.binary(),
            ),
            "bits": pa.array(
                list(build_bit_sketches(shingle_sets)), pa.list_(pa.int64())
            ),
            "own_band": own_band_cells.bands,
            "spare": own_band_cells.spare,
            "spare_below": lower_band_cells.spare,
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_shingles bigint, digest binary, bits array<bigint>, own_band bigint, spare bigint, spare_below bigint"
    return expand_struct(
        docs.select(*alias_columns(document_key_columns()), "text"),
        chunked_text_udf(compute_profiles, schema)("text"),
    ).drop("text")


def _sum_by_signature(
    signatures: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each entry, the total weight of its signature and whether it is the signature's first occurrence."""
    order = np.argsort(signatures)
    starts = np.flatnonzero(run_start_mask(signatures[order]))
    totals = np.empty(len(order), np.int64)
    is_first = np.zeros(len(order), bool)
    totals[order] = np.repeat(
        np.add.reduceat(weights[order], starts), np.diff(starts, append=len(order))
    )
    is_first[np.minimum.reduceat(order, starts)] = True
    return totals, is_first


def _iter_cell_batches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of cell signatures and their document ids, about ``CELLS_PER_BATCH`` cells at a time."""
    buffer = []
    for batch in batches:
        for chunk in iter_chunk_slices(byte_sizes(batch["text"])):
            doc_ids, shingle_sets = batch["doc_id"][
                chunk
            ].to_numpy(), build_shingle_sets(batch["text"][chunk], similarity.words)
            buffer += [
                np.stack([cells.signatures, doc_ids[cells.owners]])
                for cells in build_cell_sketches(shingle_sets, similarity)
            ]
            if sum(cells.shape[1] for cells in buffer) >= CELLS_PER_BATCH:
                cell_batch, buffer = np.hstack(buffer), []
                yield cell_batch
    if buffer:
        yield np.hstack(buffer)


def _find_shared_cells(
    docs: DataFrame, similarity: SimilarityConfig, n_groups: int
) -> DataFrame:
    """Return ``doc_id``, ``signature`` and document frequency (``holders``) for each cell in more than one document.

    Nearly all cells are unique and are filtered out here, so they are shuffled as arrays instead of rows. For a hot
    cell, one occurrence per batch goes to the cell's own group, weighted by the batch's count. The rest are salted
    across all groups with zero weight, so even a cell found in a third of the corpus causes no skew. Salted rows are
    returned with null ``holders``, and one row of that cell, flagged as ``witness``, carries the total.
    """

    @with_memory_release
    def partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, doc_ids in _iter_cell_batches(batches, similarity):
            counts, is_first = _sum_by_signature(
                signatures, np.ones(len(doc_ids), np.int32)
            )
            weights = np.where(
                counts < _COMMON_CELL_THRESHOLD, 1, counts * is_first
            ).astype(np.int32)
            group_ids = (
                splitmix64(
                    np.where(weights, signatures, signatures + doc_ids).view(np.uint64)
                )
                % n_groups
            )
            order = np.argsort(
                group_ids.astype(np.min_scalar_type(n_groups)), kind="stable"
            )
            starts = np.flatnonzero(run_start_mask(group_ids[order]))
            offsets = np.append(starts, len(order)).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (signatures, doc_ids, weights)
            ]
            yield pa.record_batch(
                [group_ids[order[starts]].view(np.int64), *list_arrays],
                ["group", "cells", "ids", "weights"],
            )

    @with_memory_release
    def filter_shared_cells(group: pa.Table) -> pa.Table:
        signatures, doc_ids, weights = (
            pc.list_flatten(group[name]).to_numpy()
            for name in ("cells", "ids", "weights")
        )
        doc_counts = _sum_by_signature(signatures, weights)[0]
        is_witness = weights > 1
        is_witness[is_witness] = _sum_by_signature(
            signatures[is_witness], weights[is_witness]
        )[1]
        is_salted = weights == 0
        columns = {
            "doc_id": doc_ids,
            "signature": signatures,
            "holders": pa.array(doc_counts, mask=is_salted),
            "witness": is_witness,
        }
        return pa.table(columns).filter((doc_counts > 1) | is_salted)

    # Sort so that a retried task partitions cells identically. Otherwise a cell could be lost to a finished group.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    partitioned_cells = sorted_docs.mapInArrow(
        partition_cells,
        "group bigint, cells array<bigint>, ids array<bigint>, weights array<int>",
    )
    schema = "doc_id bigint, signature bigint, holders bigint, witness boolean"
    return partitioned_cells.groupBy("group").applyInArrow(filter_shared_cells, schema)


def _select_rarest_cells(shared_cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop each sketch's ``spare`` most frequent cells, and sum the document frequencies of the rest as ``reach``.

    This is prefix filtering: all documents rank cells in the same order, so two similar ones both keep their rarest
    shared cell. Any document with enough unique text drops its boilerplate cells.
    """
    hot_cell_counts = shared_cells.filter("witness").selectExpr(
        "signature", "holders AS witnessed"
    )
    cells = shared_cells.join(
        broadcast_if_small(*checkpoint_with_count(hot_cell_counts, "common-cells")),
        "signature",
        "left",
    ).selectExpr(
        "doc_id",
        f"signature & {BAND_MASK} AS band",
        "signature AS bucket",
        "nvl(holders, witnessed) AS holders",
    )
    spare_counts = profiles.selectExpr(
        "doc_id",
        "stack(2, own_band, spare, own_band - 1, spare_below) AS (band, spare)",
    )
    spare_counts = spare_counts.groupBy("doc_id", "band").agg(
        F.min("spare").alias("spare")
    )
    sketch_window = Window.partitionBy("doc_id", "band")
    ranked = cells.withColumn(
        "rank", F.dense_rank().over(sketch_window.orderBy(F.desc("holders"), "bucket"))
    )
    rarest_cells = ranked.join(spare_counts, ["doc_id", "band"]).filter("rank > spare")
    return rarest_cells.select(
        "bucket", "doc_id", F.sum("holders").over(sketch_window).alias("reach")
    )


def build_candidate_buckets(
    docs: DataFrame,
    profiles: DataFrame,
    total_shingles: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and the bucket's ``hub``, the member with the highest total cell frequency.

    Near duplicates share many cells, so buckets with identical members are deduplicated.
    """
    n_groups = max(2 * get_shuffle_partitions(docs), total_shingles // CELLS_PER_GROUP)
    shared_cells = checkpoint_to_parquet(
        _find_shared_cells(docs, similarity, n_groups), "shared-cells"
    )
    members = checkpoint_to_parquet(
        _select_rarest_cells(shared_cells, profiles), "rarest-cells"
    )
    membership_hashes = {
        f"sum_{seed}": F.sum(F.xxhash64(F.lit(seed), "doc_id").cast("decimal(28)"))
        for seed in (0, 1)
    }
    hub = F.max_by("doc_id", "reach").alias("hub")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), hub, *alias_columns(membership_hashes))
        .filter("size > 1")
    )
    distinct_buckets = buckets.groupBy(*membership_hashes).agg(
        F.min("bucket").alias("bucket"), F.min("hub").alias("hub")
    )
    return members.drop("reach").join(
        broadcast_if_small(
            *checkpoint_with_count(distinct_buckets.drop(*membership_hashes), "hubs")
        ),
        "bucket",
    )
