"""Data quality checks for tables and reports. Parquet enforces no constraints, so violations are counted instead."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import day_key, month_key
from holdercheck.functions.text import strip
from holdercheck.operators import origins, reports
from holdercheck.operators.joins import add_membership_flag, union_all
from holdercheck.schemas import ANSWERED, FOREIGN_KEYS

UNIQUE_KEYS = {
    "customers": ("tax_id",),
    "units": ("customer_id", "unit"),
    "phones": ("customer_id", "number"),
    "addresses": ("unit_id", "postal_code"),
    "imports": ("filename",),
}
NOT_NULL_COLUMNS = (
    "customers.tax_id",
    "units.unit",
    "attempts.customer_id",
    "attempts.status",
)
ACCEPTED_VALUES = {
    "attempts.status": ("pending", "processing", "active", "inactive"),
    "imports.status": ("pending", "processing", "completed", "failed"),
    "staged_rows.verdict": ("new", "valid", "invalid", "skipped"),
}
COLUMN_MAX_LENGTHS = {
    "customers.tax_id": 11,
    "customers.name": 255,
    "units.unit": 10,
    "staged_rows.unit": 10,
    "staged_rows.raw_name": 255,
    "attempts.partner_no": 20,
}
AUDITED_TABLES = (
    "customers",
    "units",
    "phones",
    "addresses",
    "attempts",
    "responses",
    "imports",
    "staged_rows",
)


def _run_row_checks(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Run the row-level checks in a single scan per table."""
    checks = [
        *(("not_null", target, f"{target} IS NULL") for target in NOT_NULL_COLUMNS),
        *(
            ("domain", target, f"{target} NOT IN {values}")
            for target, values in ACCEPTED_VALUES.items()
        ),
        *(
            ("width", target, f"length({target}) > {max_length}")
            for target, max_length in COLUMN_MAX_LENGTHS.items()
        ),
    ]
    exprs_by_table = defaultdict(list)
    for kind, target, violation_sql in checks:
        check_expr = f"struct('{kind}' AS kind, '{target}' AS target, count_if({violation_sql}) AS violations)"
        exprs_by_table[target.partition(".")[0]].append(check_expr)
    return [
        tables[table]
        .alias(table)
        .selectExpr(f"array({', '.join(exprs)}) AS checks")
        .select(F.inline("checks"))
        for table, exprs in exprs_by_table.items()
    ]


def _count_violations(
    key_counts: DataFrame, kind: str, target: str, count_sql: str
) -> DataFrame:
    return key_counts.selectExpr(
        f"'{kind}' AS kind",
        f"'{target}' AS target",
        f"nvl(sum({count_sql}), 0) AS violations",
    )


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint on the ``AUDITED_TABLES``, with the number of rows that violate it."""
    results = _run_row_checks(tables)
    for table, key in UNIQUE_KEYS.items():
        key_counts = tables[table].dropna(subset=key).groupBy(*key).count()
        results.append(
            _count_violations(
                key_counts, "unique", f"{table}.{'+'.join(key)}", "count - 1"
            )
        )
    for table, column, parent in FOREIGN_KEYS:
        key_counts = (
            tables[table]
            .filter(f"{column} IS NOT NULL")
            .groupBy(F.expr(f"{column} AS id"))
            .count()
        )
        orphaned_keys = key_counts.join(tables[parent], "id", "left_anti")
        results.append(
            _count_violations(orphaned_keys, "foreign", f"{table}.{column}", "count")
        )
    return union_all(results)


def check_reports(
    daily: DataFrame, summary: DataFrame, messages: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count violations of the dashboard's invariants in the reports built from ``daily``."""
    is_total = f"day = '{reports.TOTAL_LABEL}'"
    total_mismatch = " OR ".join(
        f"sum(if({is_total}, -{metric}, {metric})) <> 0"
        for metric in ("total", "active", "inactive")
    )
    rules = {
        "empty_message": (messages, "sum(if(message = '', qty, 0))"),
        "day_sum": (
            summary,
            f"count_if(NOT {is_total} AND active + inactive <> total)",
        ),
        "unmapped_status": (reports.find_unmapped_statuses(daily), "count(*)"),
        "total_row": (summary, f"bigint(any({is_total}) AND ({total_mismatch}))"),
        "missing_response": (
            attempts.filter("status <> 'pending' AND response_id IS NULL"),
            "count(*)",
        ),
    }
    return union_all(
        rows.selectExpr(f"'{name}' AS check_name", f"nvl({count_sql}, 0) AS violations")
        for name, (rows, count_sql) in rules.items()
    )


def reconcile_daily_counts(
    daily: DataFrame, attempts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Reconcile the daily table with a recount of answered attempts, overall and by status, day, month and message."""
    recount = (
        attempts.filter(ANSWERED)
        .groupBy(F.expr("date(updated_at) AS day"), "status", "response_id")
        .count()
    )
    base_counts = reports.with_responses(recount, responses, "left")
    combined = daily.selectExpr(
        "day", "status", "message", "qty AS report_qty", "0L AS base_qty"
    ).union(base_counts.selectExpr("day", "status", "message", "0L", "count"))
    levels = {
        "overall": F.lit("all"),
        "status": F.col("status"),
        "day": day_key("day"),
        "month": month_key("day"),
        "message": F.coalesce(strip("message"), F.lit("(none)")),
    }
    by_level = F.explode(
        F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    ).alias("level", "value")
    # Ensure the overall row is reported even when both inputs are empty.
    zero_row = daily.sparkSession.sql("SELECT 'overall', 'all', 0L, 0L")
    return (
        combined.select(by_level, "report_qty", "base_qty")
        .union(zero_row)
        .groupBy("level", "value")
        .agg(
            F.expr("sum(report_qty) AS report_qty"),
            F.expr("sum(base_qty) AS base_qty"),
            F.expr("sum(report_qty - base_qty) AS difference"),
        )
    )


def reconcile_filters(
    daily: DataFrame,
    attempts: DataFrame,
    units: DataFrame,
    responses: DataFrame,
    report_filter: reports.ReportFilter,
) -> DataFrame:
    """Reconcile the daily table with a recount by day, by company, and by both.

    A row is ``ok`` if ``left_out`` fully explains the difference. That column counts what the report excludes:
    claimed attempts and attempts with an unknown response.
    """
    answered = origins.with_company(
        origins.with_report_day(attempts.filter(ANSWERED)), units
    )
    base_counts = answered.groupBy("day", "company", "status", "response_id").count()
    base_counts = add_membership_flag(
        base_counts, responses.selectExpr("id AS response_id"), "known"
    )
    combined = daily.selectExpr(
        "day", "company", "qty AS report_qty", "0L AS base_qty", "0L AS left_out"
    ).union(
        base_counts.selectExpr(
            "day",
            "company",
            "0L",
            "count",
            "if(status = 'processing' OR NOT known, count, 0)",
        )
    )
    grouping_sets = [["day"], ["company"], ["day", "company"]]
    totals = (
        combined.filter(report_filter.condition())
        .groupingSets(grouping_sets, "day", "company")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'both' WHEN 1 THEN 'day' ELSE 'company' END AS kind"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("report_qty", "base_qty", "left_out")
            ),
        )
    )
    return totals.filter("kind = 'day' OR company IS NOT NULL").selectExpr(
        "kind",
        "day",
        "company",
        "report_qty",
        "base_qty",
        "report_qty - base_qty AS difference",
        "left_out",
        "report_qty + left_out = base_qty AS ok",
    )
