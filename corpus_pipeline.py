"""Turn a snapshot's documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the snapshot directory. All but the last return
documents with the same columns. The first stage drops null texts and texts without letters, near-duplicate removal
keeps or drops rows with the same id together, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.llm.decontamination import find_contamination
from holdercheck.llm.frames import apply_preserving_columns, checkpoint_to_parquet
from holdercheck.llm.language import fit_bloom_filters, keep_known_languages
from holdercheck.llm.line_dedup import drop_repeated_lines
from holdercheck.llm.near_duplicates import drop_near_duplicates
from holdercheck.llm.queries import compute_piece_checksums, read


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Null texts, empty texts and texts without letters are dropped. Long texts are scored in full, duplicate rows are
    kept or dropped together, and a tie between languages keeps the document. If no row has a label, every text that
    contains a letter is kept.
    """
    bloom_filters = fit_bloom_filters(docs)
    return apply_preserving_columns(
        docs, lambda df: keep_known_languages(df, bloom_filters)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, then drop documents that are left empty.

    Null and blank texts are dropped. Every line of a long text is checked. Among identical texts, all rows with the
    smallest id are kept.
    """
    deduplicated_df = apply_preserving_columns(docs, drop_repeated_lines).filter(
        F.col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates.

    Null and empty texts never match another text and are kept, as are rows without an id. Long texts are compared in
    full. Ties are broken by the smallest id, and all rows with that id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap too much with the snapshot's benchmark.

    Null and empty texts are kept, and nothing is dropped if the benchmark is empty. Long texts are scanned in full,
    and duplicate rows are kept or dropped together. A text exactly at the threshold is dropped.
    """
    benchmark_df = read(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into pieces and pack them into training sequences.

    A null or empty text yields only the end-of-document token, and a long text is split into as many pieces as needed.
    Duplicate rows are all packed.
    """
    return compute_piece_checksums(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, checkpointing each stage's output to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
