"""Normalize the two identifiers of a pair: the customer's tax id and the consumer unit number.

Both often pass through spreadsheets, which drop leading zeros and append ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdercheck.functions.text import extract_digits, strip

TAX_ID_WIDTH = 11
UNIT_WIDTH = 10


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer value."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def pad_tax_id(tax_id: Column | str) -> Column:
    """Restore the leading zeros of a tax id without cleaning it."""
    return zero_pad(tax_id, TAX_ID_WIDTH)


def _digits_before_dot(text: Column | str) -> Column:
    return extract_digits(F.substring_index(text, ".", 1))


def normalize_tax_id(raw: Column | str, strict: bool = False) -> Column:
    """Normalize a raw value to an 11-digit tax id, or return null if it has more digits.

    Lenient mode, which staging uses, stops at the first dot and turns text without digits into
    zeros. Strict mode only drops a trailing ``.0``, so it accepts ``123.456.789-01``, and it
    returns null for text without digits. Check digits are not validated.
    """
    digits = (
        extract_digits(F.regexp_replace(strip(raw), r"\.0\z", ""))
        if strict
        else _digits_before_dot(raw)
    )
    # Reference ``digits`` only once: in a filter, Spark would re-evaluate each occurrence.
    length_pattern = F.lit(
        f"^0{{{TAX_ID_WIDTH}}}[0-9]{{{1 if strict else 0},{TAX_ID_WIDTH}}}$"
    )
    return F.substring(
        F.regexp_substr(F.concat(F.lit("0" * TAX_ID_WIDTH), digits), length_pattern),
        -TAX_ID_WIDTH,
        TAX_ID_WIDTH,
    )


def normalize_unit(raw: Column | str) -> Column:
    """Zero-pad the digits before the first dot to ten; null if there are none. Longer numbers are not truncated."""
    return zero_pad(F.nullif(_digits_before_dot(raw), F.lit("")), UNIT_WIDTH)


def normalize_join_key(raw: Column | str, width: int) -> Column:
    """Zero-pad all digits of an identifier for joining results to claims. Null or empty input returns null."""
    return zero_pad(extract_digits(F.nullif(raw, F.lit(""))), width)


def pair_join_keys() -> dict[str, Column]:
    """Return the ``tax_key`` and ``unit_key`` join keys, derived from the ``tax_id`` and ``unit`` columns."""
    return {
        "tax_key": normalize_join_key("tax_id", TAX_ID_WIDTH),
        "unit_key": normalize_join_key("unit", UNIT_WIDTH),
    }
