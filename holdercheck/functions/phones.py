"""Parse phone numbers, which contact lists store in seven slots of area code and number columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdercheck.functions.text import extract_digits
from holdercheck.schemas import PHONE_SLOTS

MIN_DIGITS = 8
MAX_DIGITS = 13


def extract_slot_digits() -> Column:
    """Return an array of each slot's concatenated area code and number digits, treating null as empty."""
    return F.array(*map(_concat_slot_digits, PHONE_SLOTS))


def _concat_slot_digits(slot: int) -> Column:
    """Concatenate a slot's area code and number digits. Most slots are null and skip the regex."""
    columns_sql = f"area_{slot}, phone_{slot}"
    return F.when(F.expr(f"coalesce({columns_sql}) IS NULL"), "").otherwise(
        extract_digits(F.expr(f"concat_ws('', {columns_sql})"))
    )


def extract_phone_candidates() -> Column:
    """Return the values from ``extract_slot_digits`` that are long enough to be a phone number."""
    return F.filter(
        extract_slot_digits(), lambda digits: F.length(digits) >= MIN_DIGITS
    )


def parse_phone_number(digits: Column) -> Column:
    """Parse a slot's digits as an integer; null unless there are 8 to 13 digits and not all are zero."""
    return F.nullifzero(
        F.when(F.octet_length(digits).between(MIN_DIGITS, MAX_DIGITS), digits).cast(
            "bigint"
        )
    )


def classify_phone_type(number: Column | str) -> Column:
    """Return 'mobile' if the ninth digit from the right is 9, as in every mobile number, otherwise 'landline'."""
    return F.when(F.pmod(number, 1_000_000_000) >= 900_000_000, "mobile").otherwise(
        "landline"
    )
