"""Quality rules in native expressions: statistics of each text, and lines that its host repeats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.bitmaps import build_keep_bitmaps, filter_lines_by_bitmap
from holdercheck.llm.frames import (
    WHITE_SPACE,
    document_key_columns,
    evaluate_once,
    alias_columns,
    checkpoint_to_parquet,
    split_text_lines,
    text_or_empty,
    hash128_columns,
    expand_struct,
    join_and_derive_columns,
)
from holdercheck.operators.joins import join_summary

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """When a text fails on its own, when a line is boilerplate, and when a document is depleted.

    A line is boilerplate on a host if more than ``max_line_documents`` of its documents have it, or more
    than ``max_line_percent`` of them and at least ``min_line_documents``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 100
    max_line_percent: int = 1
    min_line_documents: int = 5
    max_removed_percent: int = 50


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting the windows puts equal ones side by side."""

    def window(start: Column) -> Column:
        hashed = F.xxhash64(*(words[start + step] for step in range(WINDOW_WORDS)))
        return F.struct(hashed.alias("hash"), start.alias("at"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, index: Column) -> Column:
            return this["hash"].isin(
                F.get(ordered, index - 1)["hash"], F.get(ordered, index + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["at"])

    def covered(starts: Column) -> Column:
        widths = F.transform(
            starts,
            lambda at, index: F.least(
                F.get(starts, index + 1) - at, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        evaluate_once(evaluate_once(windows, repeated_starts), covered),
    ).otherwise(0)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts, all 0 for a null or empty text. Words are separated by ASCII white space.

    They are ``n_words``, the code points in them as ``word_chars``, ``n_symbols``, the non-blank lines that
    equal an earlier one as ``n_dup_lines``, and the words in repeated three-word windows as ``n_repeat_words``.
    """
    filled_lines = F.filter(
        split_text_lines(), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )

    def counts(words: Column) -> Column:
        columns = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                filled_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in columns.items())
        )

    return expand_struct(docs, evaluate_once(_split_words(text_or_empty()), counts))


def _find_boilerplate_lines(
    docs: DataFrame, key: dict[str, Column], limits: QualityThresholds
) -> DataFrame:
    """Each occurrence of a line that is boilerplate on its host, with its ``pos`` and number of ``words``."""
    keyed = docs.select(*alias_columns(key), "text")
    lines = keyed.select(*key, F.posexplode(split_text_lines()).alias("pos", "line"))
    lines = lines.withColumn(
        "line", _split_words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    )
    lines = lines.select(
        *key, "pos", F.size("line").alias("words"), *hash128_columns(F.col("line"))
    )
    lines = checkpoint_to_parquet(lines, "host-lines").filter("words > 0")

    line = ["host", "high", "low"]
    holders = (
        lines.select(*line, "doc_id")
        .distinct()
        .groupBy(*line)
        .agg(F.count("*").alias("holders"))
    )
    holders = holders.filter(
        F.col("holders")
        >= min(limits.min_line_documents, limits.max_line_documents + 1)
    )
    hosts = (
        keyed.select("host", "doc_id")
        .distinct()
        .groupBy("host")
        .agg(F.count("*").alias("documents"))
    )
    frequent = join_summary(holders, hosts, ["host"], "inner").filter(
        (F.col("holders") > limits.max_line_documents)
        | (100 * F.col("holders") > limits.max_line_percent * F.col("documents"))
    )
    return join_summary(
        lines,
        checkpoint_to_parquet(frequent.select(*line), "boilerplate"),
        line,
        "left_semi",
    )


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and judge what is left.

    Lines are compared without regard to case, spacing or the value of numbers. Besides the statistics of
    the original text, this adds ``base_failed`` for texts that are too short or repetitive, which null and
    empty ones are, ``n_removed_lines``, ``n_removed_words``, and ``kept`` for documents that neither fail
    nor lose too many words. Null is a host like any other, and rows that share an id count once.
    """
    key = {**document_key_columns(), "host": F.xxhash64(host)}
    bitmaps = build_keep_bitmaps(
        _find_boilerplate_lines(docs, key, limits), list(key), totals=["words"]
    )
    n_words = F.col("n_words")
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )

    def verdict(found: Column) -> dict[str, Column]:
        removed = F.coalesce(found["words"], F.lit(0))
        return {
            "text": filter_lines_by_bitmap(F.col("text"), found["keep"]),
            "base_failed": failed,
            "n_removed_lines": F.coalesce(found["n_dropped"], F.lit(0)),
            "n_removed_words": removed,
            "kept": ~failed & (100 * removed <= limits.max_removed_percent * n_words),
        }

    return join_and_derive_columns(add_text_statistics(docs), bitmaps, key, verdict)
