"""Compressed bitmaps that say which lines of a document to keep, built and read by native expressions.

A bitmap is run-length coded by 64-bit words. Each entry stands for ``skip`` words of ones followed by the
word ``bits``. Every bit after the last entry is one, and a null bitmap keeps everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.llm.frames import evaluate_once


def build_keep_bitmaps(
    dropped: DataFrame, key: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """One row per key with the bitmap ``keep`` that clears each ``pos``, ``n_dropped`` and the sums of ``totals``."""
    sums = [F.sum(name).alias(name) for name in totals]
    words = (
        dropped.repartition(*key)
        .groupBy(*key, F.shiftright("pos", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, pos & 63)) AS cleared"), *sums)
    )

    def run_lengths(ordered: Column) -> Column:
        def entry(this: Column, index: Column) -> Column:
            previous = F.coalesce(F.get(ordered, index - 1)["word"], F.lit(-1))
            return F.struct(
                (this["word"] - previous - 1).alias("skip"),
                F.bitwise_not(this["cleared"]).alias("bits"),
            )

        return F.transform(ordered, entry)

    return words.groupBy(*key).agg(
        evaluate_once(
            F.sort_array(F.collect_list(F.struct("word", "cleared"))), run_lengths
        ).alias("keep"),
        F.sum(F.bit_count("cleared")).alias("n_dropped"),
        *sums,
    )


def filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """The lines of a text that its bitmap keeps. Without a bitmap the text is returned as it is."""
    ones = F.lit(-1).cast("bigint")
    runs = F.transform(
        bitmap,
        lambda run: F.array_append(F.array_repeat(ones, run["skip"]), run["bits"]),
    )

    def kept_lines(words: Column) -> Column:
        def is_kept(_: Column, pos: Column) -> Column:
            return (
                F.getbit(F.coalesce(F.get(words, F.shiftright(pos, 6)), ones), pos % 64)
                == 1
            )

        return F.filter(F.split(text, "\n"), is_kept)

    return F.when(bitmap.isNull(), text).otherwise(
        F.array_join(evaluate_once(F.flatten(runs), kept_lines), "\n")
    )
