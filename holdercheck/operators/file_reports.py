"""Per-file reports.

The check history does not record which file a check was made for. The stored tables therefore prorate the overall
counts across files by pair count; ``count_first_seen_pairs`` gives exact counts at a higher cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.ratios import parse_counter, percentage, prorate
from holdercheck.operators.entities import PAIR_KEY, ENTITY_ID_COLUMNS, resolve_keys
from holdercheck.operators.history import get_latest_checks
from holdercheck.operators.intake import get_completed_imports
from holdercheck.operators.joins import join_summary
from holdercheck.operators.reports import with_percentages
from holdercheck.schemas import FINISHED, HAS_PAIR, VALID, conform_to_schema


def get_loaded_files(imports: DataFrame) -> DataFrame:
    """Return the completed imports with the columns used in reports."""
    return get_completed_imports(
        imports,
        "filename",
        "date(created_at) AS loaded_on",
        "nvl(rows_ok, 0) AS rows_ok",
    )


def count_distinct_per_import(imports: DataFrame, staged: DataFrame) -> DataFrame:
    """Count each import's rows by verdict and its distinct tax ids and pairs, and reconcile with the ledger."""
    counts = staged.groupBy("import_id").agg(
        F.expr("count(*) AS staged"),
        F.expr(f"count_if({VALID}) AS valid"),
        F.expr("count_if(verdict = 'invalid') AS invalid"),
        F.expr(f"count(DISTINCT tax_id) FILTER (WHERE {VALID}) AS tax_ids"),
        F.expr(f"count(DISTINCT tax_id, unit) FILTER (WHERE {VALID}) AS pairs"),
    )
    ledger = imports.selectExpr("id AS import_id", "total_rows", "rows_failed")
    return (
        ledger.join(counts, "import_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (total_rows, rows_failed)",
            "total_rows = staged AND rows_failed = invalid AS ledger_agrees",
        )
    )


def compute_file_weights(imports: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the loaded files with their counts of distinct valid ``tax_ids`` and ``pairs``."""
    pairs = (
        staged.filter(f"{VALID} AND tax_id IS NOT NULL")
        .select("import_id", *PAIR_KEY)
        .distinct()
    )
    tax_ids = pairs.groupBy("import_id", "tax_id").agg(F.expr("count(unit) AS pairs"))
    counts = tax_ids.groupBy("import_id").agg(
        F.expr("count(*) AS tax_ids"), F.expr("sum(pairs) AS pairs")
    )
    return get_loaded_files(imports).join(counts, "import_id", "left").fillna(0)


def with_totals(weights: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add ``all_pairs`` and the ``overall`` counts to each file using scalar subqueries."""
    verdict_aggs = "count_if(status = 'active') AS active, count_if(status = 'inactive') AS inactive"
    overall = attempts.filter(FINISHED).selectExpr(
        f"struct(count(*) AS processed, {verdict_aggs})"
    )
    return weights.withColumns(
        {
            "all_pairs": weights.selectExpr("sum(pairs)").scalar(),
            "overall": overall.scalar(),
        }
    )


def _allocated_count(outcome: str) -> Column:
    return F.zeroifnull(
        prorate(F.col(f"overall.{outcome}"), F.col("pairs"), F.col("all_pairs"))
    )


def allocate_totals(files: DataFrame) -> DataFrame:
    """Build ``file_agg`` from ``with_totals`` output. Counts are rounded per file and may not sum to the totals."""
    untracked_columns = (
        "customers_active",
        "customers_inactive",
        "new_processed",
        "new_active",
        "new_inactive",
    )
    counts = {
        **{
            f"pairs_{outcome}": _allocated_count(outcome)
            for outcome in ("processed", "active", "inactive")
        },
        **dict.fromkeys(("customers_processed", "customers_new"), F.col("tax_ids")),
        **dict.fromkeys(untracked_columns, F.lit(0)),
    }
    return conform_to_schema(files.withColumns(counts), "file_agg")


def coverage(files: DataFrame) -> DataFrame:
    """Build ``coverage_agg`` from ``with_totals`` output. Rechecks can push coverage above 100%."""
    pct_coverage = F.when(
        F.col("pairs") > 0, percentage(F.col("overall.processed"), F.col("all_pairs"))
    ).otherwise(0)
    counts = {
        "pairs_processed": _allocated_count("processed"),
        "pct_coverage": pct_coverage,
    }
    return conform_to_schema(files.withColumns(counts), "coverage_agg")


def build_file_report(file_agg: DataFrame) -> DataFrame:
    """Format the ``file_agg`` table for display. Missing or unparseable counters default to 0."""
    counters = ("rows_ok", "pairs", "pairs_processed", "pairs_active", "pairs_inactive")
    available = set(file_agg.columns)
    counts = file_agg.withColumns(
        {
            name: parse_counter(F.col(name) if name in available else F.lit(0))
            for name in counters
        }
    )
    return with_percentages(
        counts, "pairs_active", "pairs_inactive", "pairs_processed"
    ).selectExpr(
        "import_id",
        "filename",
        "string(loaded_on) AS loaded_on",
        "rows_ok",
        "pairs",
        "pairs_processed",
        "greatest(pairs - pairs_processed, 0) AS pairs_pending",
        "pairs_active",
        "pct_active",
        "pairs_inactive",
        "pct_inactive",
    )


def count_first_seen_pairs(
    imports: DataFrame,
    staged: DataFrame,
    customers: DataFrame,
    units: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Count the pairs first seen in each loaded file, broken down by their latest verdict."""
    files = get_completed_imports(imports, "filename")
    valid_rows = staged.filter(f"{VALID} AND {HAS_PAIR}").join(
        files, "import_id", "left_semi"
    )
    pairs = resolve_keys(
        valid_rows.groupBy(*PAIR_KEY).agg(F.expr("min(import_id) AS import_id")),
        customers,
        units,
    )
    counts = (
        join_summary(pairs, get_latest_checks(attempts), ENTITY_ID_COLUMNS)
        .groupBy("import_id")
        .agg(
            F.expr("count(*) AS new_pairs"),
            F.expr("count_if(status = 'active') AS active"),
            F.expr("count_if(status = 'inactive') AS inactive"),
            F.expr("count_if(status IS NULL) AS pending"),
        )
    )
    return files.join(counts, "import_id", "left").fillna(0)
