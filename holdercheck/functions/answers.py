"""Parse and classify lookup answers. An answer consists of a partner number, a flag and an error message."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdercheck.functions.text import strip

CONFIRMED_FLAG = "S"
REFUSED_FLAG = "N"

ACTIVE = 1
INACTIVE = 2
OTHER_HOLDER = 3
AWAITING = 4

# Seed rows for the response catalog: (id, message, status).
RESPONSE_CATALOG = (
    (ACTIVE, "Installation active", "active"),
    (INACTIVE, "Installation inactive", "inactive"),
    (OTHER_HOLDER, "Not the current holder", "inactive"),
    (AWAITING, "Awaiting processing", "pending"),
)

# Lowercase substrings of the portal's refusal messages, each paired with its response id.
REFUSAL_RULES = (
    ("não pertencem ao atual titular", OTHER_HOLDER),
    ("nao pertencem ao atual titular", OTHER_HOLDER),
    ("instalação inativa", INACTIVE),
    ("instalacao inativa", INACTIVE),
)

# The portal reports a closed account as an empty partner cell with this state; we record this error for it.
INACTIVE_STATE = "inativo"
INACTIVE_ERROR = "Instalação inativa"


def response_id(
    flag: Column | str,
    error: Column | str,
    rules: Sequence[tuple[str, int]] = REFUSAL_RULES,
) -> Column:
    """Map an answer to its response catalog id.

    A refusal takes the id of the first rule whose text occurs in the error message, and defaults to
    ``INACTIVE`` if no rule matches. A missing or unknown flag means that the pair is still pending.
    """
    normalized_flag = F.upper(strip(flag))
    error_lower = F.lower(error)
    refusal_id = F.coalesce(
        *(F.when(error_lower.contains(text), id_) for text, id_ in rules),
        F.lit(INACTIVE),
    )
    return (
        F.when(normalized_flag == CONFIRMED_FLAG, ACTIVE)
        .when(normalized_flag == REFUSED_FLAG, refusal_id)
        .otherwise(AWAITING)
        .cast("bigint")
    )


def attempt_status(flag: Column | str) -> Column:
    """Map an answer's flag to the status stored in the attempt history."""
    normalized_flag = F.upper(strip(flag))
    return (
        F.when(normalized_flag == CONFIRMED_FLAG, "active")
        .when(normalized_flag == REFUSED_FLAG, "inactive")
        .otherwise("pending")
    )


def parse_response_cells(partner: Column, state: Column) -> dict[str, Column]:
    """Parse result table cells into ``partner_no``, ``flag`` and ``error``; all are null without a partner cell."""
    is_confirmed = partner.rlike(r"\A[0-9]+\z")
    is_closed = (partner == "") & F.lower(state).contains(INACTIVE_STATE)
    return {
        "partner_no": F.when(is_confirmed, partner).when(~is_confirmed, ""),
        "flag": F.when(is_confirmed, CONFIRMED_FLAG).when(~is_confirmed, REFUSED_FLAG),
        "error": F.when(is_confirmed, "")
        .when(is_closed, INACTIVE_ERROR)
        .otherwise(partner),
    }
