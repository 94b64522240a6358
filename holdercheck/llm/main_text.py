"""Extract the main text of web pages by removing boilerplate shared with other pages on the same host.

Pages are parsed map-side and stored in page arrays of bounded size. Within each array, the token streams are
concatenated and a suffix array finds long substrings shared by distinct pages of a host. Page counts from all other
arrays are merged in by substring hash, so every page is compared with its entire host. Blocks covered by repeated
substrings are dropped and runs of unique blocks are kept. Markup resolves the cases that repetition cannot: user comments
are unique but not article text, a copied article is repeated but not boilerplate, and a single-page host has no repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.articles import extract_article_text
from holdercheck.llm.batches import (
    byte_sizes,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    split_words,
)
from holdercheck.llm.frames import (
    get_shuffle_partitions,
    checkpoint_to_parquet,
    checkpoint_bucketed,
)
from holdercheck.llm.html_blocks import Block, parse_blocks
from holdercheck.llm.memory import with_memory_release
from holdercheck.llm.shared_counts import (
    COUNTS_SCHEMA,
    compute_external_counts,
    assign_buckets,
    lookup_external_counts,
    pack_counts,
)
from holdercheck.llm.suffix_array import flag_repeated_tokens
from holdercheck.llm.urls import url_host
from holdercheck.operators.joins import join_summary, union_all

# A page array has one row per distinct page: its host, the ids and URLs of its source rows, and one list per block field.
_BLOCK_FIELD_TYPES = [
    pa.string(),
    pa.string(),
    pa.int32(),
    pa.int8(),
    pa.int32(),
    pa.int32(),
    pa.bool_(),
]
_LIST_FIELDS = [
    ("page_ids", pa.int64()),
    ("urls", pa.string()),
    *zip(Block._fields, _BLOCK_FIELD_TYPES),
]
_PAGES_SCHEMA = pa.schema(
    [("host", pa.int64()), *((name, pa.list_(dtype)) for name, dtype in _LIST_FIELDS)]
)
_PAGE_ARRAY_SCHEMA = pa.schema(
    [("pages", pa.binary()), ("digests", pa.list_(pa.binary())), ("chars", pa.int64())]
)
_OUTPUT_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("text", pa.string()),
        ("n_repeated", pa.int64()),
    ]
)

# Character budget per suffix array or hash bucket. Working arrays take about 25 bytes per character.
_MAX_ARRAY_CHARS = 8_000_000

# The hashes are larger than the text, so they are shuffled one shard at a time.
_NUM_BUCKET_SHARDS = 4

# Array ids come from ``monotonically_increasing_id``, so their upper bits identify the partition that wrote them.
_PARTITION_ID_EXPR = "shiftright({}, 33)"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A block is *repeated* if at least ``min_cover`` of its words are covered by substrings of ``min_tokens`` tokens
    (words and block starts) that also occur on another page of the same host. It is *template* if those substrings
    occur on at least ``template_share`` of the host's pages and on at least ``template_pages`` pages.
    ``pages_per_array`` bounds the number of pages a task holds in memory and does not affect results.
    """

    min_tokens: int = 8
    min_cover: float = 0.8
    template_share: float = 0.8
    template_pages: int = 8
    pages_per_array: int = 200


class _SubstringKeys(NamedTuple):
    """Hash ``keys`` for each (host, substring) occurrence, in order, and their page indices in ``pages``.

    One host-only key per page is appended, so that pages per host are counted the same way as pages per substring.
    """

    keys: np.ndarray
    pages: np.ndarray


class _HashedTokens(NamedTuple):
    """Token ``hashes`` for each block's path and words, with the start offsets of ``blocks`` and ``pages``.

    Hashes are salted with the page's entry in ``hosts``, so the same word is a different token on each host.
    """

    hashes: np.ndarray
    blocks: np.ndarray
    pages: np.ndarray
    hosts: np.ndarray


def _hash_byte_ranges(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash the bytes between consecutive bounds. Bytes are read in 8-byte chunks, and most tokens fit in one."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, sizes = bounds[:-1], np.diff(bounds)
    hashes = uint64_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")

    long_indices = np.flatnonzero(sizes > 8)
    offsets = sizes_to_offsets((sizes[long_indices] - 1) // 8)
    parent_indices = offsets_to_parent_indices(offsets)
    byte_offsets = 8 * (np.arange(offsets[-1]) - offsets[parent_indices] + 1)
    tail_chunks = uint64_view[
        starts[long_indices][parent_indices] + byte_offsets
    ] & _BYTE_PREFIX_MASKS.take(
        sizes[long_indices][parent_indices] - byte_offsets, mode="clip"
    )
    hashes[long_indices] += np.add.reduceat(
        splitmix64(tail_chunks + byte_offsets.view(np.uint64) * _HASH_BASE),
        offsets[:-1],
    )
    return splitmix64(hashes)


def _page_block_offsets(page_array: pa.RecordBatch) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(page_array["text"]).to_numpy())


def _hash_page_tokens(page_array: pa.RecordBatch) -> _HashedTokens:
    """Hash tokens directly from the Arrow buffer, which is several times cheaper than splitting the text into words."""
    lines = pc.binary_join_element_wise(
        page_array["path"].flatten(), page_array["text"].flatten(), "", " "
    )
    line_offsets = sizes_to_offsets(byte_sizes(lines))
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8, line_offsets[-1])
    bounds = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
    block_offsets = np.searchsorted(bounds, line_offsets)
    hosts = page_array["host"].to_numpy().view(np.uint64)
    page_offsets = block_offsets[_page_block_offsets(page_array)]
    return _HashedTokens(
        _hash_byte_ranges(data, bounds) + np.repeat(hosts, np.diff(page_offsets)),
        block_offsets,
        page_offsets,
        hosts,
    )


def _build_substring_keys(tokens: _HashedTokens, length: int) -> _SubstringKeys:
    hashes = tokens.hashes.copy()
    page_indices = offsets_to_parent_indices(tokens.pages)
    for shift in range(1, length):
        hashes *= _HASH_BASE
        hashes[:-shift] += tokens.hashes[shift:]
    fits_in_page = (
        np.arange(length, len(page_indices) + length) <= tokens.pages[1:][page_indices]
    )
    return _SubstringKeys(
        np.append(splitmix64(hashes[fits_in_page]), tokens.hosts),
        np.append(page_indices[fits_in_page], np.arange(len(tokens.hosts))),
    )


def _flag_repeated_blocks(
    page_array: pa.RecordBatch,
    is_counted: np.ndarray,
    packed_counts: pa.StructArray | None,
    n_buckets: int,
    config: BoilerplateConfig,
) -> list[list[bool]]:
    """Return the repeated and template flags for every block in the array. A sentinel token terminates each page."""
    tokens = _hash_page_tokens(page_array)
    encoded = pa.array(tokens.hashes).dictionary_encode()
    codes = np.insert(
        encoded.indices.to_numpy(),
        tokens.pages[1:],
        len(encoded.dictionary) + np.arange(len(page_array)),
    )
    offsets = sizes_to_offsets(np.diff(tokens.pages) + 1)
    page_indices = offsets_to_parent_indices(offsets)
    sentinels_before = offsets_to_parent_indices(_page_block_offsets(page_array))
    substring_starts = np.flatnonzero(
        np.arange(len(codes)) + config.min_tokens < offsets[1:][page_indices]
    )

    external_counts = lookup_external_counts(
        _build_substring_keys(tokens, config.min_tokens).keys, packed_counts, n_buckets
    )
    external_substring_counts = np.zeros(len(codes), np.int64)
    external_substring_counts[substring_starts], external_host_counts = np.split(
        external_counts, [len(substring_starts)]
    )
    _, host_indices = np.unique(tokens.hosts, return_inverse=True)
    host_page_counts = (
        np.bincount(host_indices, is_counted)[host_indices] + external_host_counts
    )
    min_supports = [
        2,
        np.maximum(config.template_pages, config.template_share * host_page_counts)[
            page_indices
        ],
    ]
    coverage_masks = flag_repeated_tokens(
        codes,
        page_indices,
        config.min_tokens,
        min_supports,
        is_counted,
        external_substring_counts,
    )
    block_starts = tokens.blocks[:-1] + sentinels_before + 1
    block_ends = tokens.blocks[1:] + sentinels_before
    min_covered_words = config.min_cover * (block_ends - block_starts)
    return [
        (
            prefix_sums[block_ends] - prefix_sums[block_starts] >= min_covered_words
        ).tolist()
        for prefix_sums in map(sizes_to_offsets, coverage_masks)
    ]


def _extract_articles(
    page_array: pa.RecordBatch, is_repeated: list[bool], is_template: list[bool]
) -> pa.RecordBatch:
    """Return the article text and repeated block count for each source row of the array's pages."""
    fields = (
        page_array[name].flatten().to_numpy(zero_copy_only=False).tolist()
        for name in Block._fields
    )
    blocks = list(map(Block, *fields))
    page_slices = [
        slice(*span) for span in pairwise(_page_block_offsets(page_array).tolist())
    ]
    texts = pa.array(
        [
            extract_article_text(
                blocks[page_slice], is_repeated[page_slice], is_template[page_slice]
            )
            for page_slice in page_slices
        ],
        pa.string(),
    )
    repeated_counts = pa.array(
        [sum(is_repeated[page_slice]) for page_slice in page_slices]
    )
    page_indices = pc.list_parent_indices(page_array["urls"])
    id_columns = page_array["page_ids"].flatten(), page_array["urls"].flatten()
    return pa.record_batch(
        [*id_columns, texts.take(page_indices), repeated_counts.take(page_indices)],
        _OUTPUT_SCHEMA,
    )


def _serialize_pages(
    pages_by_digest: dict[bytes, dict], n_chars: int
) -> pa.RecordBatch:
    """Serialize distinct pages into a single row, compressed so that it is as small in a shuffle as on disk."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, _PAGES_SCHEMA, options=options) as writer:
        writer.write_batch(
            pa.RecordBatch.from_pylist(list(pages_by_digest.values()), _PAGES_SCHEMA)
        )
    return pa.record_batch(
        [[sink.getvalue().to_pybytes()], [list(pages_by_digest)], [n_chars]],
        _PAGE_ARRAY_SCHEMA,
    )


def _deserialize_pages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, pa.RecordBatch, np.ndarray]]:
    """Yield each array's row, its distinct pages, and a mask of the pages counted in this array rather than another."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        duplicate_digests, options = set(
            row["copies"].as_py() or ()
        ), pa.ipc.IpcReadOptions(use_threads=False)
        page_array = pa.ipc.open_stream(
            row["pages"].as_buffer(), options=options
        ).read_next_batch()
        yield row, page_array, np.array(
            [digest not in duplicate_digests for digest in row["digests"].as_py()]
        )


def _join_array_results(arrays_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join per-``array`` results onto the checkpointed page arrays without shuffling the arrays.

    The arrays are bucketed by ``task``, and Spark only uses that bucketing if ``task`` is the sole equi-join key.
    """
    join_condition = F.expr(
        f"task = {_PARTITION_ID_EXPR.format('found_for')} AND array BETWEEN found_for AND found_for"
    )
    results_df = results_df.withColumnRenamed("array", "found_for").hint("shuffle_hash")
    return arrays_df.join(results_df, join_condition, "left").drop("found_for")


def _checkpoint_page_arrays(
    pages_df: DataFrame, pages_per_array: int
) -> tuple[DataFrame, int]:
    """Parse pages into checkpointed arrays, and return one row per array along with the total character count.

    The ``copies`` column lists the digests of pages that also appear in an earlier array.
    """

    @with_memory_release
    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages_by_digest, n_rows, n_chars = {}, 0, 0
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            texts, *markup = list(zip(*parse_blocks(row["html"] or ""))) or [()] * len(
                Block._fields
            )
            digest = xxhash.xxh3_128_digest(
                "\n".join([repr((row["host"], markup)), *texts]).encode()
            )
            if digest not in pages_by_digest:
                fields = dict(zip(Block._fields, [texts, *markup]))
                pages_by_digest[digest] = {
                    "host": row["host"],
                    "page_ids": [],
                    "urls": [],
                    **fields,
                }
                n_chars += sum(map(len, texts))
            pages_by_digest[digest]["page_ids"].append(row["page_id"])
            pages_by_digest[digest]["urls"].append(row["url"])
            n_rows += 1
            if n_rows >= pages_per_array or n_chars > _MAX_ARRAY_CHARS:
                yield _serialize_pages(pages_by_digest, n_chars)
                pages_by_digest, n_rows, n_chars = {}, 0, 0
        if pages_by_digest:
            yield _serialize_pages(pages_by_digest, n_chars)

    host_hash = F.xxhash64(url_host(F.col("url"))).alias("host")
    pages_df = pages_df.select(
        F.col("page_id").cast("bigint"), "url", "html", host_hash
    )
    parsed_df = pages_df.mapInArrow(
        parse_pages, "pages binary, digests array<binary>, chars bigint"
    )
    indexed_df = parsed_df.withColumn("array", F.monotonically_increasing_id())
    arrays_df = checkpoint_bucketed(
        indexed_df.withColumn("task", F.expr(_PARTITION_ID_EXPR.format("array"))),
        "arrays",
        "task",
    )

    digests_df = arrays_df.select("array", F.explode("digests").alias("digest"))
    first_arrays_df = (
        digests_df.groupBy("digest")
        .agg(F.min("array").alias("first"), F.count("*").alias("arrays"))
        .filter("arrays > 1")
    )
    duplicates_df = join_summary(
        digests_df, first_arrays_df, ["digest"], "inner"
    ).filter(F.col("array") != F.col("first"))
    duplicates_by_array_df = checkpoint_to_parquet(
        duplicates_df.groupBy("array").agg(F.collect_list("digest").alias("copies")),
        "copied-pages",
    )
    return (
        _join_array_results(arrays_df, duplicates_by_array_df),
        arrays_df.agg(F.sum("chars")).first()[0] or 0,
    )


def _count_pages_per_key(
    arrays_df: DataFrame, length: int, n_buckets: int, shard: int
) -> DataFrame:
    """Count each array's pages per key for one shard of the buckets, excluding pages counted in another array."""

    @with_memory_release
    def count_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, page_array, is_counted in _deserialize_pages(batches):
            keys, page_indices = _build_substring_keys(
                _hash_page_tokens(page_array), length
            )
            selected_indices = np.flatnonzero(
                assign_buckets(keys, n_buckets) % _NUM_BUCKET_SHARDS == shard
            )
            keys, codes = np.unique(keys[selected_indices], return_inverse=True)
            key_page_pairs = np.sort(
                codes * len(page_array) + page_indices[selected_indices]
            )
            codes, page_indices = np.divmod(
                key_page_pairs[run_start_mask(key_page_pairs)], len(page_array)
            )
            yield pack_counts(
                row["array"].as_py(),
                keys,
                np.bincount(codes, is_counted[page_indices]),
                n_buckets,
            )

    return arrays_df.mapInArrow(count_pages, COUNTS_SCHEMA)


def extract_main_text(
    pages_df: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` extracted from ``html``, and the repeated block count ``n_repeated``.

    Blocks are separated by a blank line, and a page with null html or no article gets an empty text. There is one
    output row per input row, including duplicates, so empty input gives empty output. Pages with identical blocks count
    as one, and pages without a host are grouped as a single host. If runs of blocks tie on weight, the first is chosen as
    the article. Pages are never truncated and take tens of bytes of memory per character. Other columns are ignored.
    """
    arrays_df, total_chars = _checkpoint_page_arrays(pages_df, config.pages_per_array)
    n_buckets = max(
        _NUM_BUCKET_SHARDS * get_shuffle_partitions(pages_df),
        total_chars // _MAX_ARRAY_CHARS,
    )

    @with_memory_release
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, page_array, is_counted in _deserialize_pages(batches):
            is_repeated, is_template = _flag_repeated_blocks(
                page_array, is_counted, row["answers"].values, n_buckets, config
            )
            yield _extract_articles(page_array, is_repeated, is_template)

    external_counts_df = union_all(
        checkpoint_to_parquet(
            compute_external_counts(
                _count_pages_per_key(arrays_df, config.min_tokens, n_buckets, shard)
            ),
            "shared-substrings",
        )
        for shard in range(_NUM_BUCKET_SHARDS)
    )
    counts_by_array_df = external_counts_df.groupBy("array").agg(
        F.collect_list(F.struct("bucket", "places", "counts")).alias("answers")
    )
    output_schema = "page_id bigint, url string, text string, n_repeated bigint"
    return _join_array_results(arrays_df, counts_by_array_df).mapInArrow(
        extract_partition, output_schema
    )
