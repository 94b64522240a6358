"""Parse semicolon-delimited lines.

``from_csv`` needs a fixed number of columns and silently drops extra empty fields. Input files vary in column
count, and lines with more fields than their header must be detected, so lines are split into arrays instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# A quote is only special at the start of a field, and an unclosed quote extends to the end of the line.
# Possessive quantifiers keep matching time linear in the line length.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'{SEPARATOR}((?:"{_QUOTED_TEXT_PATTERN}"?)?+[^{SEPARATOR}]*+)'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{SEPARATOR}]*+{SEPARATOR})*+"{_QUOTED_TEXT_PATTERN}\z'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines have no quotes and use a plain split as a fast path."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, SEPARATOR)
    )


def count_fields(line: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without building the array."""
    separators = F.regexp_replace(
        F.concat(F.lit(SEPARATOR), line), _FIELD_PATTERN, SEPARATOR
    )
    unquoted_count = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit(SEPARATOR))) + 1
    )
    return F.when(line.contains('"'), F.length(separators)).otherwise(unquoted_count)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line's last field opens a quote without closing it."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
