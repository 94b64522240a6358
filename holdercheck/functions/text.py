"""Clean and normalize free text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's ``trim`` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or all whitespace. Unlike ``strip``, this only scans leading whitespace."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Strip the text and replace each run of whitespace with a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def clean_text(text: Column | str, max_length: int = 255) -> Column:
    """Strip the text and truncate it to ``max_length`` characters; null if it is blank."""
    return F.substring(strip_to_null(text), 1, max_length)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_state(text: Column | str) -> Column:
    """Return the first two ASCII letters in uppercase; null if there are fewer. Names are truncated, not mapped."""
    return F.upper(
        F.regexp_substr(F.regexp_replace(text, "[^A-Za-z]+", ""), F.lit("^.."))
    )


def relative_filename(path: Column | str, roots: Sequence[str]) -> Column:
    """Normalize the path to forward slashes and remove the first matching prefix in ``roots``."""
    prefixes = "|".join(
        re.escape(root.replace("\\", "/").rstrip("/") + "/") for root in roots
    )
    return F.regexp_replace(F.translate(path, "\\", "/"), f"^(?:{prefixes})", "")
