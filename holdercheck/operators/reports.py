"""The daily aggregate table and the dashboard reports built on it.

The daily table has only a few rows per day, regardless of how long the history is. Everything else here is
derived from it, so no report rescans the attempts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import day_key, month_key, month_label
from holdercheck.functions.ratios import format_percentage
from holdercheck.functions.text import strip
from holdercheck.operators.ordering import add_row_numbers_small
from holdercheck.schemas import FINISHED

DAILY_KEY = ("day", "status", "message", "response_status")
DIMENSIONS = ("company", "vendor", "origin")
TOTAL_LABEL = "Total"


@dataclass(frozen=True)
class ReportFilter:
    """A dashboard filter. Each field accepts one or more values, and an empty field applies no restriction.

    ``days`` (``yyyy-MM-dd``) and ``months`` (``yyyy-MM``) are combined with OR, the other fields with AND.
    """

    days: str | Sequence[str] = ()
    months: str | Sequence[str] = ()
    vendor: str | Sequence[str] = ()
    companies: str | Sequence[str] = ()
    origins: str | Sequence[str] = ()

    def condition(self) -> Column:
        """Build the predicate on ``day`` and the ``DIMENSIONS``. Months become date ranges to allow pushdown."""
        day = F.col("day")
        date_predicates = [
            day == date.fromisoformat(iso_date)
            for iso_date in _to_string_list(self.days)
        ]
        for month in _to_string_list(self.months):
            month_start = date.fromisoformat(f"{month}-01")
            date_predicates.append(
                (day >= month_start)
                & (day < (month_start + timedelta(days=31)).replace(day=1))
            )
        dimension_values = {
            "vendor": self.vendor,
            "company": self.companies,
            "origin": self.origins,
        }
        dimension_predicates = [
            F.col(name).isin(_to_string_list(values))
            for name, values in dimension_values.items()
            if values
        ]
        return reduce(
            and_,
            dimension_predicates,
            reduce(or_, date_predicates) if date_predicates else F.lit(True),
        )


def _to_string_list(values: str | Sequence[str] | None) -> list[str]:
    return (
        [values]
        if isinstance(values, str) and values
        else [str(value) for value in values or ()]
    )


def count_finished(attempts: DataFrame) -> DataFrame:
    """Count finished attempts as ``qty`` by ``day``, ``status`` and ``response_id``. Supports streaming input."""
    grouped = attempts.filter(FINISHED).groupBy(
        F.expr("date(updated_at) AS day"), "status", "response_id"
    )
    return grouped.agg(F.expr("count(*) AS qty"))


def with_responses(
    rows: DataFrame, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``message`` and ``response_status`` from the response catalog, joining on ``response_id``."""
    catalog = responses.selectExpr(
        "id AS response_id", "message", "status AS response_status"
    )
    return rows.join(catalog, "response_id", how)


def aggregate_daily(counts: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``qty`` to the daily table's schema. Any ``DIMENSIONS`` not in ``dimensions`` are null."""
    aggregated = counts.groupBy(*DAILY_KEY, *dimensions).agg(F.expr("sum(qty) AS qty"))
    dimension_exprs = (
        name if name in dimensions else f"string(NULL) AS {name}" for name in DIMENSIONS
    )
    return aggregated.selectExpr(*DAILY_KEY, *dimension_exprs, "qty")


def compute_daily_counts(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the daily table: counts of finished attempts with a known response, by day, status and response."""
    return aggregate_daily(with_responses(count_finished(attempts), responses))


def with_percentages(
    rows: DataFrame, active: str, inactive: str, total: str
) -> DataFrame:
    """Add the formatted percentages ``pct_active`` and ``pct_inactive``."""
    return rows.withColumns(
        {
            "pct_active": format_percentage(active, total),
            "pct_inactive": format_percentage(inactive, total),
        }
    )


def _status_sums(
    active: Sequence[str] = ("active",), inactive: Sequence[str] = ("inactive",)
) -> list[Column]:
    return [
        F.expr("sum(qty) AS total"),
        *(
            F.sum(
                F.when(F.col("status").isin(*statuses), F.col("qty")).otherwise(0)
            ).alias(name)
            for name, statuses in (("active", active), ("inactive", inactive))
        ),
    ]


def build_daily_summary(
    daily: DataFrame,
    active: Sequence[str] = ("active",),
    inactive: Sequence[str] = ("inactive",),
) -> DataFrame:
    """Summarize finished attempts per day with active and inactive percentages, plus a total row for multiple days."""
    day_rollup = daily.selectExpr("*", "string(day) AS label").rollup("label")
    totals = day_rollup.agg(
        *_status_sums(active, inactive), F.expr("min(day) < max(day) AS several_days")
    )
    summary = with_percentages(
        totals.filter("label IS NOT NULL OR several_days"),
        "active",
        "inactive",
        "total",
    )
    return summary.selectExpr(
        f"coalesce(label, '{TOTAL_LABEL}') AS day",
        "total",
        "active",
        "pct_active",
        "inactive",
        "pct_inactive",
    )


def summarize_selections(
    counts: DataFrame, selections: Mapping[str, ReportFilter]
) -> DataFrame:
    """Sum total, active and inactive ``qty`` per named selection and day, in a single pass over ``counts``."""
    matching_names = F.array(
        *(
            F.when(report_filter.condition(), name)
            for name, report_filter in selections.items()
        )
    )
    selected = counts.withColumn("selection", F.explode(matching_names)).filter(
        "selection IS NOT NULL"
    )
    return selected.groupBy("selection", "day").agg(*_status_sums())


def compute_message_distribution(daily: DataFrame) -> DataFrame:
    """Count finished attempts per trimmed message, with the rank in ``place``. Pending responses are excluded."""
    answered = daily.filter("message IS NOT NULL AND response_status <> 'pending'")
    message_counts = answered.groupBy(strip("message").alias("message")).agg(
        F.expr("sum(qty) AS qty")
    )
    return add_row_numbers_small(message_counts, [F.desc("qty"), "message"], "place")


def find_unmapped_statuses(
    daily: DataFrame, mapped_statuses: Sequence[str] = ("active", "inactive")
) -> DataFrame:
    """Return the statuses that count toward the totals but as neither active nor inactive."""
    return (
        daily.filter(~F.col("status").isin(*mapped_statuses))
        .groupBy("status")
        .agg(
            F.expr("sum(qty) AS qty"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
        )
    )


def build_filter_options(daily: DataFrame) -> DataFrame:
    """Build the day, month and 'all' filter options, each with counts of the data it selects."""
    metrics = [
        F.expr(sql)
        for sql in (
            "count(*) AS days",
            "nvl(sum(n), 0) AS agg_rows",
            "nvl(sum(qty), 0) AS qty",
        )
    ]
    day_totals = daily.groupBy("day").agg(
        F.expr("count(*) AS n"), F.expr("sum(qty) AS qty")
    )
    stacked_options = F.stack(
        F.lit(2),
        F.lit("day"),
        day_key("day"),
        day_key("day"),
        F.lit("month"),
        month_key("day"),
        month_label("day"),
    )
    by_period = day_totals.select(
        "*", stacked_options.alias("kind", "value", "label")
    ).groupBy("kind", "value", "label")
    grand_total = day_totals.agg(*metrics).selectExpr(
        "'all' AS kind", "'all' AS value", "'all' AS label", "*"
    )
    return by_period.agg(*metrics).union(grand_total)


def build_vendor_options(
    daily: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build each vendor's day, month, company, origin and 'all' filter options, with counts of the data they select.

    When broken down by origin, the daily table grows with the number of files. Each origin's rows are therefore
    sorted, across ``num_partitions`` partitions, and its first row for each day, month and company is flagged.
    Summing the flags gives the distinct counts, so only the aggregates by origin and by day and company are
    replicated for the options that select them.
    """
    first_row_flags = {
        "new_day": _flag_first_per_origin("day", "day"),
        "new_month": _flag_first_per_origin("trunc(day, 'month')", "day"),
        "new_origin": _flag_first_per_origin("origin", "day"),
        "new_company": _flag_first_per_origin("company", "company"),
    }
    flagged = (
        daily.repartition(num_partitions, "vendor", "origin")
        if num_partitions
        else daily
    ).withColumns(first_row_flags)
    grouping_sets = [["vendor", "day", "company"], ["vendor", "origin"]]
    totals = flagged.groupingSets(
        grouping_sets, "vendor", "day", "company", "origin"
    ).agg(
        F.expr("if(grouping(origin) = 1, 'all', NULL) AS everything"),
        F.expr("count(*) AS agg_rows"),
        *(F.sum(name).alias(name) for name in ("qty", *first_row_flags)),
    )
    cols_by_kind = {
        "day": (day_key("day"), day_key("day"), "new_day"),
        "month": (month_key("day"), month_label("day"), "new_month"),
        "company": ("company", "company", "new_company"),
        "origin": ("origin", "origin", "new_origin"),
        "all": ("everything", "everything", "new_origin"),
    }
    stacked_options = F.stack(
        F.lit(len(cols_by_kind)),
        *(col for kind, cols in cols_by_kind.items() for col in (F.lit(kind), *cols)),
    )
    options = totals.select(
        "*", stacked_options.alias("kind", "value", "label", "origins")
    ).filter("value IS NOT NULL")
    return options.groupBy("vendor", "kind", "value", "label").agg(
        F.expr("nvl(sum(agg_rows), 0) AS agg_rows"),
        F.expr("sum(qty) AS qty"),
        F.expr(
            "count(DISTINCT day) + nvl(sum(if(kind = 'origin', new_day, NULL)), 0) AS days"
        ),
        F.expr(
            "count(DISTINCT company) + nvl(sum(if(kind = 'origin', new_company, NULL)), 0) AS companies"
        ),
        F.expr("nvl(sum(origins), 0) AS origins"),
    )


def _flag_first_per_origin(value_sql: str, order: str) -> Column:
    """Flag one row per vendor, origin and ``value_sql`` with 1, except nulls. ``order`` must keep equal values adjacent."""
    previous = f"lag({value_sql}) OVER (PARTITION BY vendor, origin ORDER BY {order} NULLS FIRST)"
    return F.expr(
        f"int(origin IS NOT NULL AND {value_sql} IS DISTINCT FROM {previous})"
    )
