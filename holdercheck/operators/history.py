"""Queries over each pair's check history. A check is an attempt that ended in a verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators.entities import ADDRESS_COLUMNS, PAIR_KEY, ENTITY_ID_COLUMNS
from holdercheck.operators.intake import get_completed_imports
from holdercheck.operators.joins import broadcast_if_small, join_summary, union_all
from holdercheck.operators.ordering import (
    first_per_key,
    add_adjacent_value,
    slice_hot_groups,
    add_exclusive_prefix_sum,
)
from holdercheck.schemas import IS_CHECK, HAS_PAIR, VALID
from holdercheck.scratch import materialize, materialize_with_count

TIME_ORDER = ("updated_at", "id")


def select_checks(attempts: DataFrame, *columns: str) -> DataFrame:
    """Select each check's entity ids, timestamp and id, plus the SQL expressions in ``columns``."""
    return attempts.filter(IS_CHECK).selectExpr(
        *ENTITY_ID_COLUMNS, *TIME_ORDER, *columns
    )


def get_latest_checks(
    attempts: DataFrame, *columns: str, per: tuple[str, ...] = ENTITY_ID_COLUMNS
) -> DataFrame:
    """Return the latest check for each ``per`` key (the pair by default), with its status and ``columns``."""
    return first_per_key(
        select_checks(attempts, "status", *columns),
        per,
        [F.desc(name) for name in TIME_ORDER],
    )


def pair_status(attempts: DataFrame) -> DataFrame:
    """Return each pair's latest verdict and its total and active check counts."""
    checks = select_checks(
        attempts,
        "status",
        "partner_no",
        "1L AS checks",
        "bigint(status = 'active') AS active_checks",
    )
    return merge_pair_status(
        checks.withColumnsRenamed({"id": "attempt_id", "updated_at": "checked_at"})
    )


def merge_pair_status(statuses: DataFrame) -> DataFrame:
    """Merge ``pair_status`` rows that cover disjoint sets of checks. Row order does not matter."""
    merged = statuses.groupBy(*ENTITY_ID_COLUMNS).agg(
        F.expr("max(struct(checked_at, attempt_id, status, partner_no)) AS latest"),
        F.expr("sum(checks) AS checks"),
        F.expr("sum(active_checks) AS active_checks"),
    )
    latest_columns = (
        f"latest.{name}"
        for name in ("attempt_id", "status", "partner_no", "checked_at")
    )
    return merged.select(*ENTITY_ID_COLUMNS, *latest_columns, "checks", "active_checks")


def build_status_periods(attempts: DataFrame) -> DataFrame:
    """Collapse each pair's consecutive equal verdicts into SCD Type 2 periods, each valid until the next starts."""
    checks = slice_hot_groups(
        select_checks(attempts, "status = 'active' AS active"),
        ENTITY_ID_COLUMNS,
        TIME_ORDER,
    )
    checks = add_adjacent_value(
        checks, ENTITY_ID_COLUMNS, TIME_ORDER, "active", "was_active"
    )
    checks = checks.withColumn(
        "flips", F.expr("int(coalesce(active <> was_active, false))")
    )
    checks = add_exclusive_prefix_sum(
        checks, ENTITY_ID_COLUMNS, TIME_ORDER, "flips", "earlier_flips"
    )
    checks = add_adjacent_value(
        checks, ENTITY_ID_COLUMNS, TIME_ORDER, "updated_at", "next_at", following=True
    )
    periods = checks.groupBy(
        *ENTITY_ID_COLUMNS, F.expr("earlier_flips + flips + 1 AS period_no"), "active"
    ).agg(
        F.expr("min(updated_at) AS valid_from"),
        F.expr("max(updated_at) AS last_checked"),
        F.expr("if(count(next_at) = count(*), max(next_at), NULL) AS valid_to"),
        F.expr("count(*) AS checks"),
    )
    labeled = periods.withColumn("active", F.expr("if(active, 'active', 'inactive')"))
    return labeled.withColumnRenamed("active", "status")


def compute_recheck_gaps(attempts: DataFrame) -> DataFrame:
    """Return each recheck's ``updated_at`` and the ``gap`` in seconds since the pair's previous check."""
    checks = slice_hot_groups(select_checks(attempts), ENTITY_ID_COLUMNS, TIME_ORDER)
    checks = add_adjacent_value(
        checks, ENTITY_ID_COLUMNS, TIME_ORDER, "updated_at", "previous_at"
    )
    return checks.filter("previous_at IS NOT NULL").selectExpr(
        "updated_at", "bigint(updated_at - previous_at) AS gap"
    )


def get_verdicts_as_of(as_of_times: DataFrame, pair_checks: DataFrame) -> DataFrame:
    """Look up the as-of status (``status_then``) and next check time (``next_at``) for each distinct pair and ``at``.

    This as-of join unions both inputs into one sorted timeline per pair, so a pair with n timestamps and m checks
    produces n + m rows rather than n * m. A check exactly at ``at`` counts as earlier.
    """
    order = ("at", "is_asked", "id")
    checks = pair_checks.selectExpr(
        *PAIR_KEY, "updated_at AS at", "false AS is_asked", "id", "status", "updated_at"
    )
    timeline = union_all(
        [
            checks,
            as_of_times.selectExpr(*PAIR_KEY, "at", "true AS is_asked", "0L AS id"),
        ]
    )
    timeline = add_adjacent_value(
        slice_hot_groups(timeline, PAIR_KEY, order),
        PAIR_KEY,
        order,
        "status",
        "status_then",
    )
    timeline = add_adjacent_value(
        timeline, PAIR_KEY, order, "updated_at", "next_at", following=True
    )
    return timeline.filter("is_asked").select(*PAIR_KEY, "at", "status_then", "next_at")


def annotate_staged_rows(
    staged: DataFrame,
    imports: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Enrich rows of completed imports with their pair's latest verdict, verdict at load time and next check time.

    The ``outcome`` is the latest verdict, 'unchecked' if there is none, or 'unusable' for a row without a valid pair.
    """
    rows = staged.join(get_completed_imports(imports, "created_at AS at"), "import_id")
    rows = rows.withColumn("usable", F.expr(f"({VALID} AND {HAS_PAIR}) IS TRUE"))
    load_times, count = materialize_with_count(
        rows.filter("usable").select(*PAIR_KEY, "at").distinct()
    )
    pairs = broadcast_if_small(load_times.select(*PAIR_KEY).distinct(), count)
    pairs = pairs.join(customers.selectExpr("id AS customer_id", "tax_id"), "tax_id")
    pairs = pairs.join(
        units.selectExpr("id AS unit_id", "customer_id", "unit"),
        ["customer_id", "unit"],
    )
    pairs = broadcast_if_small(*materialize_with_count(pairs))
    pair_checks = materialize(
        join_summary(
            select_checks(attempts, "status", "partner_no"),
            pairs,
            ENTITY_ID_COLUMNS,
            "inner",
        )
    )

    latest = first_per_key(pair_checks, PAIR_KEY, [F.desc(name) for name in TIME_ORDER])
    verdicts = join_summary(
        get_verdicts_as_of(load_times, pair_checks),
        latest.drop("id"),
        PAIR_KEY,
        "inner",
    )
    return join_summary(
        rows, verdicts.withColumn("usable", F.lit(True)), [*PAIR_KEY, "at", "usable"]
    ).selectExpr(
        "id AS staged_id",
        "import_id",
        "row_idx",
        *PAIR_KEY,
        "if(usable, nvl(status, 'unchecked'), 'unusable') AS outcome",
        "partner_no",
        "updated_at AS checked_at",
        "status_then AS status_at_load",
        "next_at AS next_checked_at",
    )


def find_holder_conflicts(units: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find unit numbers listed under multiple customers, with claimant counts and the latest confirmed holder."""
    verdicts = get_latest_checks(attempts, per=("unit_id",)).drop("customer_id")
    claimants = units.selectExpr("id AS unit_id", "unit", "customer_id").join(
        verdicts, "unit_id", "left"
    )
    unit_stats = claimants.groupBy("unit").agg(
        F.expr("count(*) AS claimants"),
        F.expr("count_if(status = 'active') AS confirmed"),
        F.expr("count_if(status IS NULL) AS unchecked"),
        F.expr(
            "max(struct(updated_at, id, customer_id)) FILTER (WHERE status = 'active') AS holder"
        ),
    )
    return unit_stats.filter("claimants > 1").selectExpr(
        "* EXCEPT (holder)",
        "holder.customer_id AS holder_id",
        "holder.updated_at AS confirmed_at",
    )


def get_verified_contacts(
    attempts: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    phones: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    """Return the pairs whose latest check is active, with their latest address and phone, preferring mobile."""
    confirmed = get_latest_checks(attempts, "partner_no").filter("status = 'active'")
    preferred_phones = first_per_key(
        phones.filter("number IS NOT NULL"),
        ["customer_id"],
        [F.expr("kind <=> 'mobile'").desc(), F.desc("id")],
    )
    customer_info = customers.selectExpr("id AS customer_id", "tax_id", "name").join(
        preferred_phones.selectExpr("customer_id", "number AS phone"),
        "customer_id",
        "left",
    )
    unit_info = units.selectExpr("id AS unit_id", "unit").join(
        first_per_key(addresses, ["unit_id"], [F.desc("id")]).select(
            "unit_id", *ADDRESS_COLUMNS
        ),
        "unit_id",
        "left",
    )
    contacts = join_summary(
        join_summary(confirmed, customer_info, ["customer_id"], "inner"),
        unit_info,
        ["unit_id"],
        "inner",
    )
    return contacts.selectExpr(
        *ENTITY_ID_COLUMNS,
        "tax_id",
        "unit",
        "name",
        "partner_no",
        "updated_at AS verified_at",
        "phone",
        *ADDRESS_COLUMNS,
    )
