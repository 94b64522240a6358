"""Formatting helpers for ``TIMESTAMP_NTZ`` values.

``date_format`` first converts to the session time zone, which shifts timestamps that fall into a daylight-saving
gap. These functions slice the ISO string instead, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for the given datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def _iso_prefix(time: Column | str, length: int) -> Column:
    return F.substring(F.call_function("string", time), 1, length)


def second_key(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return _iso_prefix(time, 19)


def day_key(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return _iso_prefix(time, 10)


def month_key(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return _iso_prefix(time, 7)


def month_label(time: Column | str) -> Column:
    """Format a timestamp as ``MM/yyyy``."""
    return F.regexp_replace(month_key(time), r"(\d+)-(\d+)", "$2/$1")


def archive_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return F.translate(second_key(time), " -:", "_")
