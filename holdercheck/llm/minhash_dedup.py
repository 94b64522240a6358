"""Cluster near-duplicate documents with MinHash LSH, filtering candidates by odd sketch and verifying on full sets.

Documents with identical shingle sets are deduplicated first. Documents that share a band key share a *bucket*, whose
minimum id is its *hub*. Near-duplicates share dozens of buckets, so buckets are merged into groups before any text is
shuffled.

The first pass compares documents only within the group of their minimum hub, which resolves most buckets. In buckets
that still span several components, the outliers (``strays``: members outside the largest component) are then compared
with all members. While a group is ``crowded``, with more outliers than fit in one tile, cheaper passes run first for
as long as they halve the outlier count. A million near-duplicates, or a million pages built from one template,
therefore cost a few comparisons each, and no bucket is ever truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.llm import candidate_tiles
from holdercheck.llm.batches import byte_sizes, iter_chunk_slices, chunked_text_udf
from holdercheck.llm.frames import (
    document_key_columns,
    alias_columns,
    checkpoint_to_parquet,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from holdercheck.llm.memory import with_memory_release
from holdercheck.llm.odd_sketch import (
    MinHashConfig,
    compute_band_keys,
    compute_minhash_signatures,
    compute_odd_sketches,
)
from holdercheck.llm.parity_sketch import build_shingle_sets
from holdercheck.operators.joins import broadcast_if_small, join_summary
from holdercheck.operators.linkage import connected_components

_KEY_COLUMNS = ["doc_id", "text_hash"]


def signatures(docs: DataFrame, config: MinHashConfig = MinHashConfig()) -> DataFrame:
    """Return each row's key, ``n_shingles``, shingle set ``digest``, odd ``sketch`` and LSH band keys (``bands``)."""

    def compute_chunk_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(chunk["text"].fill_null(""), config.words)
        minhashes = compute_minhash_signatures(shingle_sets, config.samples)
        band_offsets = np.arange(len(chunk) + 1, dtype=np.int32) * config.bands
        return pa.record_batch(
            {
                **{name: chunk[name] for name in _KEY_COLUMNS},
                "n_shingles": np.diff(shingle_sets.offsets),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets.each()],
                    pa.binary(),
                ),
                "sketch": pa.array(
                    [sketch.tobytes() for sketch in compute_odd_sketches(minhashes)],
                    pa.binary(),
                ),
                "bands": pa.ListArray.from_arrays(
                    band_offsets, compute_band_keys(minhashes, config.bands).ravel()
                ),
            }
        )

    @with_memory_release
    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from (
                compute_chunk_signatures(batch[chunk])
                for chunk in iter_chunk_slices(
                    byte_sizes(batch["text"]) + config.samples
                )
            )

    output_schema = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"
    return docs.select(*alias_columns(document_key_columns()), "text").mapInArrow(
        compute_partition_signatures, output_schema
    )


def _find_bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``hub`` for each band key shared by multiple documents."""
    band_keys = unique_docs.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = band_keys.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode and could trigger a broadcast.
    return join_summary(
        band_keys,
        buckets.filter("hub < last").drop("last").hint("merge"),
        ["bucket"],
        "inner",
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _group_by_min_hub(members: DataFrame) -> DataFrame:
    """Assign each document to the ``group`` of its minimum hub, and flag the hub as the group's probe (``probes``)."""
    assignments = (
        members.groupBy("doc_id")
        .agg(F.min("hub").alias("group"))
        .filter("group < doc_id")
    )
    groups = assignments.union(
        assignments.selectExpr("group AS doc_id", "group").distinct()
    )
    return groups.selectExpr("*", "doc_id AS component", "doc_id = group AS probes")


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets. Buckets with the same minimum component form one ``group``."""
    component_ranges = members.groupBy("bucket").agg(
        F.min("component").alias("group"), F.max("component").alias("last")
    )
    unresolved = join_summary(
        members, component_ranges.filter("group < last"), ["bucket"], "inner"
    )
    return unresolved.select("group", "doc_id", "component").distinct()


def _flag_outliers(groups: DataFrame, seed: int) -> DataFrame:
    """Add the flags ``strays`` (outlier) and ``crowded`` (oversized group), and ``drawn``, an id sampled per group."""
    component_stats = groups.groupBy("group", "component").agg(
        F.expr(f"sum({candidate_tiles.MEMBER_WEIGHT_EXPR}) AS weight"),
        F.expr(f"min(struct(xxhash64(doc_id, {seed}), doc_id)) AS drawn"),
    )
    group_stats = component_stats.groupBy("group").agg(
        F.expr("max(struct(weight, component)).component AS largest"),
        F.expr(
            f"sum(weight) - max(weight) > {candidate_tiles.TILE_SHINGLES} AS crowded"
        ),
        F.expr("min(drawn).doc_id AS drawn"),
    )
    return join_summary(groups, group_stats, ["group"], "inner").withColumn(
        "strays", F.expr("component <> largest")
    )


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Drop members that have too many unique shingles to match any other member of their group.

    Two sets differ by at least the shingles that no other member has. A member's ``excess`` measures how far those
    exceed its share of the allowed difference, so two members can match only if their excesses sum to at most zero.
    """

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(chunk, config.words)
        return pa.ListArray.from_arrays(
            shingle_sets.offsets.astype(np.int32), shingle_sets.hashes.view(np.int64)
        )

    hashed = members.join(texts.hint("merge"), _KEY_COLUMNS).withColumn(
        "hashes", chunked_text_udf(hash_shingles, "array<bigint>")("text")
    )
    shingles = hashed.select("group", "text_hash", F.explode("hashes").alias("shingle"))
    shingle_counts = shingles.groupBy("group", "shingle").agg(
        F.min("text_hash").alias("text_hash"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("group", "text_hash")
        .count()
        .hint("merge")
    )
    excess = F.expr(
        f"{100 + config.percent} * nvl(count, 0) - {100 - config.percent} * n_shingles"
    )
    scored = checkpoint_to_parquet(
        members.join(unique_counts, ["group", "text_hash"], "left").withColumn(
            "excess", excess
        ),
        "rated-members",
    )
    min_excess = scored.groupBy("group").agg(F.min("excess").alias("least"))
    return (
        join_summary(scored, min_excess, ["group"], "inner")
        .filter("excess + least <= 0")
        .select(members.columns)
    )


def _find_components(
    members: DataFrame, texts: DataFrame, config: MinHashConfig
) -> tuple[DataFrame, int]:
    """Return ``node`` and ``component`` for all edges within buckets, and an upper bound on the node count."""
    sketches = texts.drop("text")
    texts = texts.select(*_KEY_COLUMNS, "text")
    groups = checkpoint_to_parquet(
        _group_by_min_hub(members).join(sketches, "doc_id"), "groups"
    )
    edges = members.limit(0).selectExpr("hub AS a", "doc_id AS b")
    n_edges = 0
    prev_n_outliers, is_final_pass = math.inf, False
    for iteration in count():
        new_edges, n_new_edges = checkpoint_with_count(
            candidate_tiles.find_similarity_edges(groups, texts, config, iteration),
            "links",
        )
        if n_new_edges or iteration == 0:
            edges = edges.union(new_edges)
            n_edges = n_edges + n_new_edges
            components = broadcast_if_small(
                connected_components(edges, n_edges), 2 * n_edges
            )
        if is_final_pass:
            break
        groups, n_unresolved = checkpoint_with_count(
            _find_unresolved_groups(_with_component_labels(members, components)),
            "unsettled-groups",
        )
        if not n_unresolved:
            break
        groups = _flag_outliers(groups.join(sketches, "doc_id"), iteration)
        groups, n_outliers = checkpoint_with_metrics(
            groups, "groups", F.expr("count_if(crowded AND strays)")
        )
        is_final_pass = not 0 < n_outliers <= prev_n_outliers / 2
        prev_n_outliers = n_outliers
        if not is_final_pass:
            groups = groups.filter("crowded").withColumn(
                "probes", F.expr("doc_id = drawn")
            )
            continue
        if n_outliers:
            matchable = _prune_unmatchable_members(
                groups.filter("crowded"), texts, config
            )
            groups = checkpoint_to_parquet(
                groups.filter("NOT crowded").union(matchable), "groups"
            )
        groups = groups.withColumnRenamed("strays", "probes")
    return components, 2 * n_edges


def assign_minhash_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Words are split on ASCII whitespace and only A to Z are lower-cased. A text shorter than one shingle counts as a
    single shingle; a text that is null or has no words has no shingles and matches nothing. Texts are never truncated
    and need about ten bytes of memory per character. There are no false positives, and ``config`` determines the very
    small false negative rate.

    Every input row is returned, and empty input gives empty output. Rows that share an id are treated as one document
    with the union of their edges. A row with a null id has no edges and a null component, and is kept. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    doc_signatures = checkpoint_to_parquet(signatures(docs, config), "signatures")
    eligible = doc_signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_doc = F.min(F.struct(*_KEY_COLUMNS, "n_shingles", "sketch", "bands")).alias(
        "first"
    )
    unique_docs = eligible.groupBy("digest").agg(
        first_doc, F.max("doc_id").alias("last_id")
    )
    unique_docs = checkpoint_to_parquet(
        unique_docs.select("digest", "first.*", "last_id"), "originals"
    )

    members = checkpoint_to_parquet(_find_bucket_members(unique_docs), "bucket-members")
    candidates = unique_docs.join(members.select("doc_id").distinct(), "doc_id").select(
        *_KEY_COLUMNS, "n_shingles", "sketch"
    )
    candidates = broadcast_if_small(*checkpoint_with_count(candidates, "suspects"))
    texts = (
        docs.select(*alias_columns(document_key_columns()), "text")
        .join(candidates, _KEY_COLUMNS)
        .distinct()
    )
    near_edges, n_near_edges = _find_components(
        members, checkpoint_to_parquet(texts, "suspect-texts"), config
    )

    duplicated_digests = unique_docs.filter("doc_id < last_id").selectExpr(
        "digest", "doc_id AS a"
    )
    exact_edges = join_summary(
        eligible.selectExpr("digest", "doc_id AS b"),
        duplicated_digests,
        ["digest"],
        "inner",
    )
    exact_edges, n_exact_edges = checkpoint_with_count(
        exact_edges.filter("a < b").select("a", "b"), "copies"
    )
    n_edges = n_exact_edges + n_near_edges
    components = connected_components(exact_edges.union(near_edges), n_edges)
    min_ids = components.groupBy("component").agg(
        F.min(F.least("node", "component")).alias("smallest")
    )
    relabelled = join_summary(components, min_ids, ["component"], "inner").select(
        "node", "smallest"
    )
    return _with_component_labels(
        doc_signatures, broadcast_if_small(relabelled, 2 * n_edges)
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_minhash_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``assign_minhash_groups`` marks as ``kept``, with all their columns."""
    duplicates, n_duplicates = checkpoint_with_count(
        assign_minhash_groups(docs, config).filter("NOT kept").select("doc_id"),
        "near-duplicates",
    )
    return docs.join(
        broadcast_if_small(duplicates, n_duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
