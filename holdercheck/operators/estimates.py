"""Approximate statistics from mergeable sketches, for metrics that need a full shuffle to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import day_key, month_key
from holdercheck.operators.history import compute_recheck_gaps
from holdercheck.operators.intake import get_completed_imports
from holdercheck.operators.ordering import limit_partitions
from holdercheck.schemas import FINISHED, HAS_PAIR, VALID

# HyperLogLog with 2^15 registers has a standard error of 0.6%.
HLL_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_checked_pairs(attempts: DataFrame) -> DataFrame:
    """Count finished attempts and estimate distinct customers and pairs per day, per month and overall.

    The history is scanned once to build daily sketches, which are merged for the monthly and overall estimates.
    """
    daily_sketches = (
        attempts.filter(FINISHED)
        .groupBy(F.expr("date(updated_at) AS day"))
        .agg(
            F.expr("count(*) AS checks"),
            F.expr(f"hll_sketch_agg(customer_id, {HLL_BITS}) AS customers"),
            F.expr(
                f"hll_sketch_agg(if(unit_id IS NULL, NULL, xxhash64(customer_id, unit_id)), {HLL_BITS}) AS pairs"
            ),
        )
    )
    periods = daily_sketches.withColumn(
        "period", F.explode(F.array(day_key("day"), month_key("day"), F.lit("all")))
    )
    return periods.groupBy("period").agg(
        F.expr("sum(checks) AS checks"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
        F.expr("hll_sketch_estimate(hll_union_agg(pairs)) AS pairs"),
    )


def estimate_intake_pairs(staged: DataFrame, imports: DataFrame) -> DataFrame:
    """Count valid rows and estimate daily and cumulative distinct pairs for each load date."""
    load_dates = get_completed_imports(imports, "date(created_at) AS loaded_on")
    daily_sketches = (
        staged.filter(f"{VALID} AND {HAS_PAIR}")
        .selectExpr("import_id", "xxhash64(tax_id, unit) AS pair")
        .join(load_dates, "import_id")
        .groupBy("loaded_on")
        .agg(
            F.expr("count(*) AS valid_rows"),
            F.expr(f"hll_sketch_agg(pair, {HLL_BITS}) AS sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one sketch per day.
    return daily_sketches.selectExpr(
        "loaded_on",
        "valid_rows",
        "hll_sketch_estimate(sketch) AS pairs",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY loaded_on)) AS pairs_to_date",
    )


def estimate_recheck_intervals(attempts: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of the seconds between consecutive checks of a pair."""
    monthly = (
        compute_recheck_gaps(attempts)
        .groupBy(F.expr("trunc(date(updated_at), 'month') AS first_day"))
        .agg(
            F.expr("count(*) AS gaps"),
            F.percentile_approx("gap", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
        )
    )
    labeled = monthly.withColumn("month", month_key("first_day"))
    return labeled.selectExpr(
        "month", "gaps", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def find_frequent_values(values: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Return each ``value`` whose estimated relative frequency within its ``kind`` is at least ``min_support``.

    Each task keeps one frequent-items sketch per kind, so the values are never shuffled. A sketch that
    tracks ``m`` items overestimates by at most ``3.5 / m`` of the total: here a tenth of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(35 / min_support)
    by_kind = (
        limit_partitions(values.filter("value IS NOT NULL"))
        .groupBy("kind")
        .agg(
            F.expr(f"approx_top_k(value, {top_k}, {max_tracked}) AS top"),
            F.expr("count(*) AS total"),
        )
    )
    return by_kind.selectExpr(
        "kind", "inline(top) AS (value, estimate)", "total"
    ).filter(f"estimate >= total * {min_support}")


def find_frequent_identifiers(staged: DataFrame, phones: DataFrame) -> DataFrame:
    """Find tax ids and phone numbers so frequent that they are probably placeholders or switchboard numbers."""
    tax_ids = staged.filter(VALID).selectExpr("'tax_id' AS kind", "tax_id AS value")
    return find_frequent_values(
        tax_ids.union(phones.selectExpr("'phone' AS kind", "string(number) AS value"))
    )
