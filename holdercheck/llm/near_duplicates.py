"""Cluster near-duplicate documents with an exact Jaccard similarity join over their word shingles.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by their parity sketches, which
produces no false negatives. Candidate pairs from a bucket are filtered by bit sketch and then verified on their texts.
Only pairs that could still merge two components are generated, so a million near-duplicates, or a million pages built
from one template, cost about a million comparisons. Buckets that still hold many unrelated documents are split by
shared passages, and the remaining pairs are compared in tiles of bounded size.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.llm.batches import byte_sizes, iter_chunk_slices, chunked_text_udf
from holdercheck.llm.frames import (
    document_key_columns,
    alias_columns,
    checkpoint_to_parquet,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from holdercheck.llm.memory import with_memory_release, limit_arrow_batch_size
from holdercheck.llm.parity_sketch import (
    BIT_SKETCH_WORDS,
    SimilarityConfig,
    build_shingle_sets,
)
from holdercheck.llm.passage_buckets import bucket_by_passages
from holdercheck.llm.sketch_buckets import build_candidate_buckets, profile_documents
from holdercheck.operators.joins import (
    broadcast_if_small,
    join_summary,
    prefilter_by_keys,
)
from holdercheck.operators.linkage import connected_components

# At or below this many unresolved pairs per bucket member, comparing them all is cheaper than another hub pass.
_FEW_PAIRS_PER_MEMBER = 8
# Above this many, splitting the buckets is always tried before an exhaustive comparison.
_MANY_PAIRS_PER_MEMBER = 500

# The first pass compares a document with at most this many hubs. Later passes cover all unresolved buckets.
_MAX_INITIAL_HUBS = 4

# Approximate number of bucket members per comparison tile.
TILE_MEMBERS = 1000

_SKETCH_COLUMNS = ("doc_id", "n_shingles", "bits")
_MEMBER_STRUCT_EXPR = "struct(doc_id, component, n_shingles, bits)"


class _UnresolvedBuckets(NamedTuple):
    """The ``members`` of buckets that span multiple components, with pair counts.

    ``pairs`` counts cross-component member pairs, ``all_pairs`` all member pairs, and ``group_pairs`` component pairs.
    """

    members: DataFrame
    n_members: int
    pairs: float
    all_pairs: float
    group_pairs: float

    @property
    def is_crowded(self) -> bool:
        return self.pairs > _FEW_PAIRS_PER_MEMBER * self.n_members

    @property
    def repays_splitting(self) -> bool:
        """Whether splitting is worth its cost. For large components with few outliers, comparing sketches is faster."""
        return (
            max(
                self.group_pairs / _FEW_PAIRS_PER_MEMBER,
                self.pairs / _MANY_PAIRS_PER_MEMBER,
            )
            > self.n_members
        )


def _plausible(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct id pairs ``a`` and ``b`` that pass the set size and bit sketch filters."""
    a = F.col("a")
    b = F.col("b")
    percent = similarity.percent
    popcounts = (
        F.bit_count(a["bits"][word].bitwiseXOR(b["bits"][word]))
        for word in range(BIT_SKETCH_WORDS)
    )
    min_difference = F.greatest(
        reduce(add, popcounts), F.abs(a["n_shingles"] - b["n_shingles"])
    )
    within_threshold = (100 + percent) * min_difference <= (100 - percent) * (
        a["n_shingles"] + b["n_shingles"]
    )
    return (
        pairs.filter(within_threshold)
        .selectExpr("a.doc_id AS a", "b.doc_id AS b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs ``a`` and ``b`` whose texts meet the Jaccard similarity threshold."""

    @with_memory_release
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = []
        for chunk in iter_chunk_slices(byte_sizes(left) + byte_sizes(right)):
            encoded = pa.concat_arrays([left[chunk], right[chunk]]).dictionary_encode()
            shingle_sets = build_shingle_sets(
                encoded.dictionary, similarity.words
            ).each()
            for i, j in zip(*np.split(encoded.indices.to_numpy(), 2)):
                n_common = len(
                    np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
                )
                matches.append(
                    100 * n_common
                    >= similarity.percent
                    * (len(shingle_sets[i]) + len(shingle_sets[j]) - n_common)
                    > 0
                )
        return pa.array(matches, pa.bool_())

    # Join the hub side last, when the rows are large enough for AQE to detect the skew and split the partitions.
    text_pairs = pairs.join(texts.toDF("b", "text_b"), "b").join(
        texts.toDF("a", "text_a"), "a"
    )
    return text_pairs.filter(
        F.arrow_udf(is_similar, "boolean").asNondeterministic()("text_a", "text_b")
    ).select("a", "b")


def _build_hub_pairs(spokes: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each spoke ``b`` with the hub ``a`` of its bucket, if they are in different components."""
    hubs = members.filter("doc_id = hub").selectExpr(
        "bucket", f"{_MEMBER_STRUCT_EXPR} AS a"
    )
    return (
        spokes.selectExpr("bucket", f"{_MEMBER_STRUCT_EXPR} AS b")
        .join(hubs, "bucket")
        .filter("a.component <> b.component")
    )


def _select_top_hub_spokes(members: DataFrame) -> DataFrame:
    """Select each document's top hubs by number of shared buckets, keeping one bucket per hub."""
    spokes = members.filter("doc_id <> hub").groupBy(
        "hub", "component", *_SKETCH_COLUMNS
    )
    spokes = spokes.agg(F.min("bucket").alias("bucket"), F.count("*").alias("shared"))
    hub_rank = F.dense_rank().over(
        Window.partitionBy("doc_id").orderBy(F.desc("shared"), "hub")
    )
    return spokes.withColumn("place", hub_rank).filter(
        F.col("place") <= _MAX_INITIAL_HUBS
    )


def _build_tiled_pairs(members: DataFrame) -> DataFrame:
    """Pair each member ``a`` outside its bucket's largest component with members ``b`` of other components, once each.

    Both sides are hashed into tiles and the join key includes one tile of each, which spreads a large bucket across
    many tasks.
    """

    def assign_tiles(
        rows: DataFrame, alias: str, size_col: str, other_size_col: str
    ) -> DataFrame:
        return rows.selectExpr(
            "bucket",
            f"{_MEMBER_STRUCT_EXPR} AS {alias}",
            f"component = largest AS {alias}_in_largest",
            f"pmod(xxhash64(doc_id), ceil({size_col} / {TILE_MEMBERS})) AS tile_of_{size_col}",
            f"explode(sequence(0L, ceil({other_size_col} / {TILE_MEMBERS}) - 1)) AS tile_of_{other_size_col}",
        )

    outliers = assign_tiles(
        members.filter("component <> largest"), "a", "strays", "size"
    )
    joined = assign_tiles(members, "b", "size", "strays").join(
        outliers.hint("merge"), ["bucket", "tile_of_strays", "tile_of_size"]
    )
    return joined.filter("b_in_largest OR a.component < b.component")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _summarize_unresolved_buckets(members: DataFrame, iteration: int) -> DataFrame:
    """Compute statistics for each bucket that spans multiple components.

    These include its ``size``, cross-component ``pairs``, ``largest`` component, minimum shingle count (``fewest``)
    and number of members outside the largest component (``strays``). In the first iteration the ``hub`` is the member
    with the fewest shingles, which is the closest to a bare template; after that it is a pseudo-random member.
    """
    hub_sort_key = f"xxhash64(doc_id, {iteration})" if iteration else "n_shingles"
    component_stats = members.groupBy("bucket", "component").agg(
        F.expr("double(count(*)) AS size"),
        F.expr("min(n_shingles) AS fewest"),
        F.expr(f"min(struct({hub_sort_key}, doc_id)) AS drawn"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("sum(size) AS size"),
        F.expr("(sum(size) * sum(size) - sum(size * size)) / 2 AS pairs"),
        F.expr("max_by(component, size) AS largest"),
        F.expr("sum(size) - max(size) AS strays"),
        F.expr("min(fewest) AS fewest"),
        F.expr("min(drawn).doc_id AS hub"),
        F.expr("count(*) AS groups"),
    )
    return bucket_stats.filter("groups > 1")


def _find_unresolved_members(members: DataFrame, iteration: int) -> _UnresolvedBuckets:
    """Return the members of unresolved buckets, joined with the statistics from ``_summarize_unresolved_buckets``."""
    members = members.select("bucket", "component", *_SKETCH_COLUMNS)
    metric_exprs = (
        "count(*)",
        "sum(size)",
        "sum(pairs)",
        "sum(size / 2 * (size - 1))",
        "sum(groups / 2 * (groups - 1))",
    )
    buckets, n_buckets, *metrics = checkpoint_with_metrics(
        _summarize_unresolved_buckets(members, iteration),
        "open-buckets",
        *map(F.expr, metric_exprs),
    )
    members = members.join(
        broadcast_if_small(buckets.drop("pairs", "groups"), n_buckets), "bucket"
    )
    return _UnresolvedBuckets(
        checkpoint_to_parquet(members, "open-members") if n_buckets else members,
        *metrics,
    )


def _explode_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``shingle`` of each distinct member text, with the minimum ``fewest`` across its buckets."""

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(chunk, similarity.words)
        return pa.ListArray.from_arrays(
            shingle_sets.offsets.astype(np.int32), shingle_sets.hashes.view(np.int64)
        )

    doc_stats = members.groupBy("doc_id", "component").agg(
        F.min("fewest").alias("fewest")
    )
    docs = texts.join(
        broadcast_if_small(*checkpoint_with_count(doc_stats, "open-documents")),
        "doc_id",
    ).distinct()
    docs = docs.withColumn(
        "hashes", chunked_text_udf(hash_shingles, "array<bigint>")("text")
    )
    docs = docs.selectExpr(
        "* EXCEPT (text)",
        "xxhash64(doc_id, text) AS text_id",
        "bigint(size(hashes)) AS n_shingles",
    )
    return checkpoint_to_parquet(
        docs.withColumn("shingle", F.explode("hashes")).drop("hashes"), "open-shingles"
    )


def _prune_unmatchable_members(
    unresolved: _UnresolvedBuckets, shingles: DataFrame, similarity: SimilarityConfig
) -> _UnresolvedBuckets:
    """Keep only members that share enough shingles with other components to match the smallest set in their bucket."""
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(component) < max(component) AS crosses"))
        .filter("crosses")
    )
    shared_shingles = broadcast_if_small(
        *checkpoint_with_count(shared_shingles, "crossing-shingles")
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi").groupBy("doc_id").count()
    )
    has_min_overlap = f"{100 + similarity.percent} * count >= {similarity.percent} * (n_shingles + fewest)"
    members, n_members = checkpoint_with_count(
        unresolved.members.join(shared_counts, "doc_id").filter(has_min_overlap),
        "viable-members",
    )
    return unresolved._replace(members=members, n_members=n_members)


def _split_buckets(
    unresolved: _UnresolvedBuckets,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    iteration: int,
) -> _UnresolvedBuckets:
    """Re-bucket documents by passage, falling back to ``_prune_unmatchable_members`` unless that yields fewer pairs."""
    sketches = unresolved.members.select("component", *_SKETCH_COLUMNS).distinct()
    members = checkpoint_to_parquet(
        bucket_by_passages(shingles, similarity.percent).join(sketches, "doc_id"),
        "members",
    )
    rebucketed = _find_unresolved_members(members, iteration)
    return (
        rebucketed
        if rebucketed.pairs < unresolved.pairs
        else _prune_unmatchable_members(unresolved, shingles, similarity)
    )


def _find_components(
    members: DataFrame,
    edges: DataFrame,
    n_edges: int,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> tuple[DataFrame, int]:
    """Return the connected components of ``edges`` plus all edges within buckets, and an upper bound on the node count.

    Each pass compares members with their bucket's hub. Members that can have no further matches are then pruned or,
    if the pass resolved little, the buckets are split. This repeats for as long as it halves the number of
    cross-component pairs. The remaining pairs are then compared exhaustively.
    """
    members = members.withColumn("component", F.col("doc_id"))
    unresolved_texts = texts
    pairs = _build_hub_pairs(_select_top_hub_spokes(members), members)
    prev_n_pairs = math.inf
    is_exhaustive = False
    for iteration in count():
        new_edges, n_new_edges = checkpoint_with_count(
            _verify_pairs(_plausible(pairs, similarity), unresolved_texts, similarity),
            "links",
        )
        if n_new_edges or iteration == 0:
            edges = edges.union(new_edges)
            n_edges = n_edges + n_new_edges
            components = connected_components(edges, n_edges)
        if is_exhaustive:
            break
        labels = broadcast_if_small(components, 2 * n_edges)
        unresolved = _find_unresolved_members(
            _with_component_labels(members.select("bucket", *_SKETCH_COLUMNS), labels),
            iteration,
        )
        if (
            unresolved.repays_splitting
            and unresolved.pairs > min(prev_n_pairs, unresolved.all_pairs) / 2
        ):
            unresolved = _split_buckets(
                unresolved,
                _explode_shingles(unresolved.members, unresolved_texts, similarity),
                similarity,
                iteration,
            )
        elif unresolved.is_crowded and unresolved.pairs <= prev_n_pairs / 2:
            unresolved = _prune_unmatchable_members(
                unresolved,
                _explode_shingles(unresolved.members, unresolved_texts, similarity),
                similarity,
            )
        if not unresolved.n_members:
            break
        is_exhaustive = not unresolved.is_crowded or unresolved.pairs > prev_n_pairs / 2
        members = unresolved.members
        prev_n_pairs = unresolved.pairs
        pairs = (
            _build_tiled_pairs(members)
            if is_exhaustive
            else _build_hub_pairs(members, members)
        )
        unresolved_texts = prefilter_by_keys(
            texts, members.select("doc_id"), unresolved.n_members
        )
    return components, 2 * n_edges


def _relabel_by_min_id(components: DataFrame, max_nodes: int) -> DataFrame:
    min_ids = components.groupBy("component").agg(
        F.min(F.least("node", "component")).alias("smallest")
    )
    relabelled = join_summary(
        components, broadcast_if_small(min_ids, max_nodes), ["component"], "inner"
    )
    return broadcast_if_small(relabelled.select("node", "smallest"), max_nodes)


def _assign_component_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    key_columns = document_key_columns()
    profiles, total_shingles = checkpoint_with_metrics(
        profile_documents(docs, similarity), "profiles", F.sum("n_shingles")
    )
    eligible = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    id_ranges = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    id_ranges = broadcast_if_small(
        *checkpoint_with_count(id_ranges.filter("first_id < last_id"), "copied")
    )
    exact_duplicates = eligible.join(id_ranges, "digest").filter("doc_id > first_id")
    exact_duplicates, n_exact_duplicates = checkpoint_with_count(
        exact_duplicates.select(*key_columns, "first_id"), "copies"
    )

    unique_docs = docs.dropna().select(*alias_columns(key_columns), "text")
    unique_docs = unique_docs.join(
        broadcast_if_small(exact_duplicates, n_exact_duplicates),
        list(key_columns),
        "left_anti",
    ).select("doc_id", "text")
    members = build_candidate_buckets(
        unique_docs, eligible, total_shingles, similarity
    ).join(eligible.select(*_SKETCH_COLUMNS), "doc_id")
    members = checkpoint_to_parquet(members, "members")
    candidate_ids = broadcast_if_small(
        *checkpoint_with_count(members.select("doc_id").distinct(), "suspects")
    )
    texts = checkpoint_to_parquet(
        unique_docs.join(candidate_ids, "doc_id", "left_semi"), "texts"
    )

    exact_edges = exact_duplicates.selectExpr("first_id AS a", "doc_id AS b")
    components = _relabel_by_min_id(
        *_find_components(members, exact_edges, n_exact_duplicates, texts, similarity)
    )
    labelled = _with_component_labels(
        profiles.select(*key_columns, "n_shingles"), components
    )
    return labelled.withColumnRenamed("component", "component_id")


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id``, the minimum id in the connected component.

    Words are split on ASCII whitespace and only A to Z are lower-cased. A text shorter than one shingle counts as a
    single shingle; a text that is null or has no words has no shingles and matches nothing. Rows that share an id are
    treated as one document with the union of their edges. A row with a null id has no edges and a null component.
    Texts are never truncated, and empty input gives empty output.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return _assign_component_ids(docs, similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each duplicate group, and all rows with a null id."""
    duplicates = (
        find_duplicate_groups(docs, similarity)
        .filter("doc_id > component_id")
        .select("doc_id")
    )
    duplicates, n_duplicates = checkpoint_with_count(duplicates, "near-duplicates")
    return docs.join(
        broadcast_if_small(duplicates, n_duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
