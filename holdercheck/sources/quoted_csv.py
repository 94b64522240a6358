"""Splittable reader for CSV files with multiline quoted values and per-file headers.

Spark's CSV reader assigns such a file to a single task, because a split cannot know whether it starts inside quotes.
Here the text source splits the files as usual, and each split counts its records for both starting states. A window
over the small set of splits then propagates the quote state from one split to the next and selects the right count.
Only the lines of multiline records need to be grouped and concatenated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.delimited import has_unclosed_quote, split_fields
from holdercheck.functions.text import BYTE_ORDER_MARK, WHITE_SPACE
from holdercheck.operators.joins import broadcast_if_small
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources.file_order import FILE_SPLIT_ORDER

# These options make the text source preserve carriage returns.
TEXT_OPTIONS = {"lineSep": "\n"}

MISSING_COLUMN = "missing column"
UNCLOSED_QUOTE = "unclosed quote"

_SPLIT_KEY = ["file_path", "file_block_start"]
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class ParsedCsv(NamedTuple):
    """The ``rows`` of the valid files, and all ``files`` with their ``row_count`` and ``damage`` (null if valid).

    ``complaint`` is the error message for one malformed file, or ``None`` if all files are valid.
    """

    rows: DataFrame
    files: DataFrame
    complaint: str | None


def _add_quote_states(transitions_df: DataFrame, window: str) -> DataFrame:
    """Add ``before_0`` and ``before_1``: whether a row starts inside quotes if its window starts outside or inside.

    Each row is a state transition that ends in ``after_0`` or ``after_1``, depending on its starting state. It either
    preserves, flips or sets the state, so a sequence ends in the last state set, adjusted by the parity of later flips.
    """
    over_preceding = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    transitions_df = transitions_df.selectExpr(
        "*", f"count_if(after_0 > after_1) {over_preceding} AS flips"
    )
    transitions_df = transitions_df.selectExpr(
        "*",
        f"last(if(after_0 = after_1, int(after_0) - flips, NULL), true) {over_preceding} AS was_set",
    )
    state_exprs = (
        f"pmod(nvl(was_set, {state}) + flips, 2) = 1 AS before_{state}"
        for state in (0, 1)
    )
    return transitions_df.selectExpr("* EXCEPT (flips, was_set)", *state_exprs)


def _lines(text: DataFrame) -> DataFrame:
    """Return each ``line`` with its terminator and its split's running record count for both starting states."""
    terminated_value = F.concat("value", F.lit("\n"))
    line = F.col("line")
    cr_split_lines = F.regexp_extract_all(
        terminated_value, F.lit("[^\r\n]*+(?:\r\n?|\n)"), 0
    )
    line_array = F.when(F.col("value").contains("\r"), cr_split_lines).otherwise(
        F.array(terminated_value)
    )
    lines_df = text.withColumn("line", F.explode(line_array)).drop("value")
    lines_df = lines_df.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "blank": F.btrim(line, F.lit(" \t\r\n")) == "",
            "after_0": has_unclosed_quote(line),
            "after_1": ~line.contains('"')
            | has_unclosed_quote(F.concat(F.lit('"'), line)),
        }
    )
    split_window = f"PARTITION BY {', '.join(_SPLIT_KEY)} ORDER BY place"
    count_exprs = (
        f"count_if(NOT (before_{state} OR blank)) OVER ({split_window}) AS begun_{state}"
        for state in (0, 1)
    )
    return _add_quote_states(lines_df, split_window).selectExpr("*", *count_exprs)


def _summarize_splits(
    lines_df: DataFrame,
    group_col: str,
    metadata_cols: Sequence[str],
    first_by: Sequence[str],
) -> DataFrame:
    """Return each split's starting quote state (``within``), record offsets, and file ``header`` and row count."""
    splits_df = lines_df.groupBy(*_SPLIT_KEY, *metadata_cols).agg(
        *(
            F.expr(
                f"max_by(if(before_{state}, after_1, after_0), place) AS after_{state}"
            )
            for state in (0, 1)
        ),
        *(F.expr(f"max(begun_{state}) AS begun_{state}") for state in (0, 1)),
        F.expr(
            "any_value(if(begun_0 = 1 AND NOT (before_0 OR blank), line, NULL), true) AS first_line"
        ),
    )
    file_window = f"PARTITION BY {group_col}, file_path ORDER BY file_block_start"
    group_window = (
        f"PARTITION BY {group_col} ORDER BY {', '.join([*first_by, *FILE_SPLIT_ORDER])}"
    )
    record_count = "if(before_0, begun_1, begun_0)"
    splits_df = _add_quote_states(
        splits_df.repartition(group_col), file_window
    ).selectExpr(
        *_SPLIT_KEY,
        *metadata_cols,
        "before_0 AS within",
        f"{record_count} AS begun",
        f"nvl(sum({record_count}) OVER ({file_window} {_PRECEDING_ROWS_FRAME}), 0) AS earlier_in_file",
        f"greatest(sum({record_count}) OVER ({file_window} {_ALL_ROWS_FRAME}) - 1, 0) AS row_count",
        f"nvl(first(first_line, true) OVER ({file_window} {_ALL_ROWS_FRAME}), '') AS header",
        f"last(if(before_0, after_1, after_0)) OVER ({file_window} {_ALL_ROWS_FRAME}) AS unclosed",
    )
    header_count = "int(earlier_in_file = 0 AND begun > 0)"
    return splits_df.selectExpr(
        "*",
        f"nvl(sum(begun - {header_count}) OVER ({group_window} {_PRECEDING_ROWS_FRAME}), 0) - {header_count} AS earlier",
    )


def _assemble_records(
    lines_df: DataFrame, splits_df: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return each data record as one ``line``, with its ``row_idx`` and its file's column positions (``places``)."""
    record_number = "if(within, begun_1, begun_0)"
    is_continuation = "if(within, before_1, before_0)"
    data_lines_df = lines_df.join(splits_df, _SPLIT_KEY).filter(
        f"earlier_in_file + {record_number} > 1 AND ({is_continuation} OR NOT blank)"
    )
    data_lines_df = data_lines_df.selectExpr(
        "*",
        f"earlier + {record_number} - 1 AS row_idx",
        f"{is_continuation} OR after_0 AS is_partial",
    )
    record_key = ["file_path", *metadata_cols, "row_idx", "places"]
    concat_lines = F.expr(
        "array_join(sort_array(collect_list(struct(file_block_start, place, line))).line, '') AS line"
    )
    single_line_df = data_lines_df.filter("NOT is_partial").select(*record_key, "line")
    return single_line_df.union(
        data_lines_df.filter("is_partial").groupBy(*record_key).agg(concat_lines)
    )


def _fields(line: str) -> Column:
    return split_fields(F.rtrim(line, F.lit("\r\n")))


def parse_csv(
    text: DataFrame,
    columns: Mapping[str, str],
    required: Sequence[str],
    group_col: str,
    first_by: Sequence[str] = (),
) -> ParsedCsv:
    """Parse ``text``, which holds lines in scan order: ``value``, ``FILE_SPLIT_COLUMNS`` and file metadata columns.

    ``columns`` maps upper-case headers to output names. Header order, case and padding are ignored, and missing values
    become empty strings. A file is malformed if it lacks a ``required`` header or has an unclosed quote.

    Rows keep the metadata columns and get a zero-based ``row_idx`` across all files that share the metadata column
    ``group_col``. Files are ordered by the SQL expressions in ``first_by``, then by path.
    """
    metadata_cols = [
        name for name in text.columns if name not in (*_SPLIT_KEY, "value")
    ]
    # Materialize so that line order is stable even if an executor is lost or a file is replaced.
    lines_df = materialize(_lines(text))

    trim_chars = F.lit(f'{WHITE_SPACE}{BYTE_ORDER_MARK}"')
    header_names = F.transform(
        _fields("header"), lambda name: F.upper(F.btrim(name, trim_chars))
    )
    missing_headers = F.array_join(F.array_except(F.lit(list(required)), "names"), ", ")
    is_unclosed = F.col("unclosed") | has_unclosed_quote(F.col("header"))
    splits_df = _summarize_splits(
        lines_df, group_col, metadata_cols, first_by
    ).withColumn("names", header_names)
    splits_df = splits_df.withColumns(
        {
            "places": F.transform(
                F.lit(list(columns)),
                lambda name: F.array_position("names", name).cast("int") - 1,
            ),
            "missing": F.nullif(missing_headers, F.lit("")),
            "damage": F.when(missing_headers != "", MISSING_COLUMN).when(
                is_unclosed, UNCLOSED_QUOTE
            ),
        }
    )
    error_message = F.expr(
        "min(damage || nvl(' ' || missing, '') || ' in ' || file_path)"
    )
    splits_df, metrics = materialize_with_aggregates(
        splits_df.drop("header", "names"), count=F.count("*"), complaint=error_message
    )

    valid_splits_df = splits_df.filter("damage IS NULL").select(
        *_SPLIT_KEY, "within", "earlier_in_file", "earlier", "places"
    )
    records_df = _assemble_records(
        lines_df, broadcast_if_small(valid_splits_df, metrics["count"]), metadata_cols
    ).withColumn("fields", _fields("line"))
    value_exprs = (
        f"nvl(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(columns.values())
    )
    return ParsedCsv(
        records_df.selectExpr("file_path", *metadata_cols, "row_idx", *value_exprs),
        splits_df.filter("file_block_start = 0").select(
            "file_path", *metadata_cols, "row_count", "damage"
        ),
        metrics["complaint"],
    )
