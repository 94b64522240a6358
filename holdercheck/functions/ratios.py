"""Ratios and percentages whose rounding does not depend on the magnitude of the counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prorate(amount: Column, part: Column, total: Column) -> Column:
    """Compute ``amount * part / total`` with exact half-up rounding; null if ``total`` is 0.

    The product of two row counts can overflow a 64-bit integer and exceed the precision of a double, so the
    arithmetic uses decimals with scale 0.
    """
    twice_product = amount.cast("decimal(38,0)") * part * 2
    return F.call_function("div", twice_product + total, F.nullifzero(total) * 2)


def percentage(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` with exact half-up rounding to two decimal places; null if ``total`` is 0."""
    return (prorate(F.lit(10_000), part, total).cast("decimal(19,0)") / 100).cast(
        "decimal(12,2)"
    )


def format_percentage(
    part: Column | str, total: Column | str, placeholder: str = "-"
) -> Column:
    """Format a percentage such as ``50.0%``, rounded half to even; return ``placeholder`` if ``total`` is 0."""
    percent = F.rint(F.try_divide(part, total) * 100 * 10) / 10
    return F.coalesce(
        F.concat(percent.cast("decimal(20,1)").cast("string"), F.lit("%")),
        F.lit(placeholder),
    )


def parse_counter(value: Column) -> Column:
    """Cast a stored counter of any type to an integer, truncating fractions and defaulting to 0 if unparseable."""
    return F.coalesce(
        value.try_cast("bigint"), value.try_cast("double").try_cast("bigint"), F.lit(0)
    )
