"""Remove lines that an earlier document already has, with native expressions only.

Only hashes are sorted. They are range-partitioned, ordered by document and position within each hash, and
streamed past their first occurrence. The outcome is one compressed keep bitmap per changed document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdercheck.llm.bitmaps import build_keep_bitmaps, filter_lines_by_bitmap
from holdercheck.llm.frames import (
    WHITE_SPACE,
    ascii_lower,
    document_key_columns,
    alias_columns,
    get_shuffle_partitions,
    checkpoint_with_count,
    split_text_lines,
    hash128_columns,
    join_and_derive_columns,
)
from holdercheck.operators.joins import broadcast_if_small
from holdercheck.scratch import materialize_with_count

MIN_CHARS = 10

_HASH_COLUMNS = ["high", "low"]

# How often a line that would fill half a partition is expected in the sample that finds such lines.
_SAMPLES_PER_HOT_LINE = 40


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    key = document_key_columns()
    lines = docs.select(*alias_columns(key), "text").select(
        *key, F.posexplode(split_text_lines()).alias("pos", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    return lines.withColumn("line", ascii_lower(F.col("line"))).select(
        *key, "pos", *hash128_columns(F.col("line"))
    )


def _find_hot_line_first_docs(lines: DataFrame, count: int) -> DataFrame:
    """The first document of each line that is too frequent for one partition.

    The sample only decides which lines are spread out. Their first documents are found over all rows.
    """
    fraction = min(
        1.0, 2 * _SAMPLES_PER_HOT_LINE * get_shuffle_partitions(lines) / max(count, 1)
    )
    sampled = lines.sample(fraction, seed=0).groupBy(*_HASH_COLUMNS).count()
    hot, hot_count = materialize_with_count(
        sampled.filter(F.col("count") >= _SAMPLES_PER_HOT_LINE).drop("count")
    )
    occurrences = lines.join(
        broadcast_if_small(hot, hot_count), _HASH_COLUMNS, "left_semi"
    )
    owners = occurrences.groupBy(*_HASH_COLUMNS).agg(
        F.min(F.struct("doc_id")).alias("hot_owner")
    )
    return broadcast_if_small(owners, hot_count)


def build_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``text_hash``, the bitmap ``keep`` and ``n_dropped`` for each document that loses lines.

    Lines are equal if they are after stripping ASCII white space and lower-casing A to Z. A line of at
    least ``min_chars`` code points stays only in the document with the smallest id, however often it is
    there. Rows that share an id count as one document, and null is the smallest id.
    """
    lines, count = checkpoint_with_count(_hash_lines(docs, min_chars), "line-hashes")
    lines = lines.join(_find_hot_line_first_docs(lines, count), _HASH_COLUMNS, "left")
    # Ranges may end between the documents of a hot line, but never within any other line.
    lines = lines.withColumn("slice", F.when(F.isnotnull("hot_owner"), F.col("doc_id")))
    stream = (
        Window.partitionBy(*_HASH_COLUMNS, "slice")
        .orderBy("doc_id", "pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    owner = F.coalesce("hot_owner", F.first(F.struct("doc_id")).over(stream))["doc_id"]
    judged = lines.repartitionByRange(*_HASH_COLUMNS, "slice").withColumn(
        "owner", owner
    )
    return build_keep_bitmaps(
        judged.filter("NOT doc_id <=> owner"), list(document_key_columns())
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Cut ``text`` down to its kept lines, and add ``n_lines``, counted before, and ``n_dropped``.

    A null or empty text counts as one line and stays as it is.
    """
    return join_and_derive_columns(
        docs,
        bitmaps,
        document_key_columns(),
        lambda found: {
            "text": filter_lines_by_bitmap(F.col("text"), found["keep"]),
            "n_lines": F.size(split_text_lines()).cast("bigint"),
            "n_dropped": F.coalesce(found["n_dropped"], F.lit(0)),
        },
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Find the repeated lines of a corpus and remove them from it."""
    return apply_bitmaps(docs, build_line_bitmaps(docs, min_chars))
