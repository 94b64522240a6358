"""Run the corpus operators on a snapshot: a folder with ``documents``, ``pages``, ``embeddings`` and ``benchmark``.

Each query reports on every row. Where an operator returns texts, spans or ids, the query returns their digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.llm.clustering import cluster_vectors
from holdercheck.llm.decontamination import find_contamination
from holdercheck.llm.frames import text_or_empty
from holdercheck.llm.language import fit_bloom_filters, identify_language
from holdercheck.llm.lexical_search import search
from holdercheck.llm.licenses import scan_licenses
from holdercheck.llm.line_dedup import drop_repeated_lines
from holdercheck.llm.main_text import extract_main_text
from holdercheck.llm.minhash_dedup import assign_minhash_groups
from holdercheck.llm.near_duplicates import find_duplicate_groups
from holdercheck.llm.packing import pack_documents
from holdercheck.llm.personal_data import PATTERNS, find_personal_data
from holdercheck.llm.quality import evaluate_quality
from holdercheck.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
EMBEDDING_DIMENSIONS = 64

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table of the snapshot."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(read(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


def compute_piece_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``, and add each piece's CRC-32."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece within the packed 4096-token sequences."""
    return compute_piece_checksums(read(spark, folder, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after its source's boilerplate is removed."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read(spark, folder, "documents"))
    return evaluated.select(
        "doc_id",
        *stat_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    return identify_language(
        docs, fit_bloom_filters(docs.filter("NOT held_out"))
    ).select("doc_id", "held_out", "lang_pred", "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_repeated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    classified = classify_urls(read(spark, folder, "pages"), URL_RULES)
    terms = F.array_join(F.concat("strict_terms", "soft_terms"), ",")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms.alias("terms")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items that they match."""
    contamination = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        _sha256(format_spans(filter_by_kind(*PATTERNS))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's smallest document id."""
    return find_duplicate_groups(read(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license that each document is a copy of, if any, and a comma-separated list of those it declares."""
    scanned = scan_licenses(read(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "text_license", F.array_join("licenses", ",").alias("licenses")
    )


def close_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 85% shingle similarity, and flag the one to keep from each group."""
    return assign_minhash_groups(read(spark, folder, "documents"))


def best_matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster after three k-means iterations (k=16), with inertias and the centroid's digest."""
    clustering = cluster_vectors(
        read(spark, folder, "embeddings"), EMBEDDING_DIMENSIONS
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": F.get(
                F.lit(clustering.inertias).cast("array<bigint>"), "cluster"
            ),
            "inertia": F.lit(sum(clustering.inertias)).cast("bigint"),
            "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
        }
    )
