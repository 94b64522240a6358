"""Match lookup results to their batch manifests. ``RESULT_KEY`` uniquely identifies a result."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions import answers
from holdercheck.functions.dates import archive_timestamp
from holdercheck.functions.identifiers import pair_join_keys
from holdercheck.functions.ratios import percentage
from holdercheck.functions.text import strip_to_null
from holdercheck.operators.joins import join_summary, union_all
from holdercheck.operators.ordering import first_per_key

RESULT_KEY = ("batch_id", "line_no")
MATCH_KEY = ("batch_id", "tax_key", "unit_key")
UNMATCHED_OUTCOMES = ("no manifest", "missing id", "unknown pair")

_CLAIM_COLUMNS = ("attempt_id", "pos", "claimed_at")


def deduplicate_results(results: DataFrame, *columns: str) -> DataFrame:
    """Select the result key and ``columns``, and deduplicate. Rows with the same key are exact duplicates."""
    return results.select(*RESULT_KEY, *columns).distinct()


def classify_answers(
    results: DataFrame, rules: Sequence[tuple[str, int]] = answers.REFUSAL_RULES
) -> DataFrame:
    """Derive ``response_id`` and ``status`` from each answer, and clean its partner number."""
    return results.withColumns(
        {
            "response_id": answers.response_id("flag", "error", rules),
            "status": answers.attempt_status("flag"),
            "partner_no": strip_to_null("partner_no"),
        }
    )


def get_last_claims(records: DataFrame) -> DataFrame:
    """Return ``attempt_id``, ``pos`` and ``claimed_at`` of the last record per batch and pair, which gets the answer."""
    keyed_records = records.filter("tax_id <> '' AND unit <> ''").withColumns(
        pair_join_keys()
    )
    return keyed_records.groupBy(*MATCH_KEY).agg(
        *(F.max_by(name, "pos").alias(name) for name in _CLAIM_COLUMNS)
    )


def match(results: DataFrame, records: DataFrame) -> DataFrame:
    """Add each result's pair join keys and the ``attempt_id`` and ``pos`` of its claim, or null if unmatched."""
    return join_summary(
        results.withColumns(pair_join_keys()), get_last_claims(records), MATCH_KEY
    )


def match_by_position(results: DataFrame, records: DataFrame) -> DataFrame:
    """Like ``match``, but join on line number. The results must be in the same order as their batch."""
    claims = records.selectExpr("batch_id", "pos AS line_no", *_CLAIM_COLUMNS)
    return results.withColumns(pair_join_keys()).join(claims, list(RESULT_KEY), "left")


def classify_unmatched(matched: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows for which ``match`` found no claim, with an ``outcome`` from ``UNMATCHED_OUTCOMES``."""
    manifest_batches = (
        records.select("batch_id").distinct().withColumn("has_manifest", F.lit(True))
    )
    outcome_sql = """CASE WHEN has_manifest IS NULL THEN 'no manifest'
                      WHEN tax_key IS NULL OR unit_key IS NULL THEN 'missing id'
                      ELSE 'unknown pair' END"""
    unmatched = join_summary(
        matched.filter("attempt_id IS NULL"), manifest_batches, ["batch_id"]
    )
    return unmatched.withColumn("outcome", F.expr(outcome_sql)).drop("has_manifest")


def classify_matched(
    matched: DataFrame,
    attempts: DataFrame,
    precedence: Sequence[str] = RESULT_KEY,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return the rows for which ``match`` found a claim, with their ``outcome``.

    For an attempt in 'processing' status, the first result ordered by the SQL expressions in ``precedence`` is marked
    'applies' and the rest 'repeat'; both get the attempt's ``customer_id`` and ``unit_id``. Results for any other
    attempt are marked 'not claimed'. A result never applies if its ``batch_id`` and ``attempt_id`` are in ``settled``,
    meaning that an earlier result already resolved the claim.
    """
    answered = matched.filter("attempt_id IS NOT NULL").withColumn(
        "turn", F.expr(f"struct({', '.join(precedence)})")
    )
    eligible = (
        answered
        if settled is None
        else answered.join(settled, ["batch_id", "attempt_id"], "left_anti")
    )
    claims = attempts.filter("status = 'processing'").selectExpr(
        "id AS attempt_id", "customer_id", "unit_id"
    )
    first_results = eligible.groupBy("attempt_id").agg(
        F.min("turn").alias("first_turn")
    )
    outcome_sql = "CASE WHEN first_turn IS NULL THEN 'not claimed' WHEN first_turn = turn THEN 'applies' ELSE 'repeat' END"
    joined = join_summary(
        answered, first_results.join(claims, "attempt_id"), ["attempt_id"]
    )
    return joined.withColumn("outcome", F.expr(outcome_sql)).drop("turn", "first_turn")


def with_outcomes(
    results: DataFrame, records: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to already deduplicated results, using ``classify_matched`` and ``classify_unmatched``."""
    matched = match(results, records)
    return union_all(
        [classify_matched(matched, attempts), classify_unmatched(matched, records)]
    )


def find_unanswered(
    records: DataFrame, results: DataFrame, on_time_sql: str
) -> DataFrame:
    """Return the records whose pair has no result satisfying ``on_time_sql``.

    ``on_time_sql`` is a predicate on ``claimed_at`` and ``received_at``. A batch can be heavily skewed towards one
    pair, so both sides are deduplicated by pair and timestamp before the join.
    """
    keyed_records = records.withColumns(pair_join_keys())
    claim_key = [*MATCH_KEY, "claimed_at"]
    claims = keyed_records.select(*claim_key).distinct().alias("claim")
    result_times = (
        results.withColumns(pair_join_keys())
        .select(*MATCH_KEY, "received_at")
        .distinct()
        .alias("result")
    )
    join_condition = " AND ".join(f"claim.{name} = result.{name}" for name in MATCH_KEY)
    answered = claims.join(
        result_times, F.expr(f"{join_condition} AND {on_time_sql}"), "left_semi"
    )
    return join_summary(keyed_records, answered, claim_key, "left_anti")


def select_boundary_results(
    records: DataFrame, results: DataFrame, lifetime: timedelta
) -> DataFrame:
    """Return, per batch and pair, the result timestamps needed to check that claims were answered within ``lifetime``.

    Timestamps are bucketed into slots of length ``lifetime``. A claim was answered on time if the last result in its
    slot or the first result in the next slot was on time, so two timestamps per slot suffice for any number of results.
    This is a single aggregation, and both inputs may be streams. A record does not affect the aggregated values, but
    causes its slot to be emitted in an update.
    """

    def slot_sql(time_column: str) -> str:
        return f"bigint({time_column} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV {lifetime.total_seconds():.0f}"

    current_slot_row = f"{slot_sql('received_at')}, received_at, NULL"
    previous_slot_row = f"{slot_sql('received_at')} - 1, NULL, received_at"
    events = [
        results.withColumns(pair_join_keys()).selectExpr(
            *MATCH_KEY,
            f"stack(2, {current_slot_row}, {previous_slot_row}) AS (slot, within, after)",
        ),
        records.withColumns(pair_join_keys()).selectExpr(
            *MATCH_KEY, f"{slot_sql('claimed_at')} AS slot"
        ),
    ]
    events_by_slot = (
        union_all(events).dropna(subset=MATCH_KEY).groupBy(*MATCH_KEY, "slot")
    )
    boundary_times = events_by_slot.agg(
        F.expr("array_compact(array(max(within), min(after))) AS times")
    )
    return boundary_times.selectExpr(
        "batch_id",
        "tax_key AS tax_id",
        "unit_key AS unit",
        "explode(times) AS received_at",
    )


def get_latest_answers(results: DataFrame) -> DataFrame:
    """Return the most recently received conclusive answer for each pair, with normalised identifiers."""
    conclusive = results.withColumns(pair_join_keys()).filter(
        answers.attempt_status("flag") != "pending"
    )
    newest_first = [F.desc(name) for name in ("received_at", *RESULT_KEY)]
    latest = first_per_key(
        conclusive.dropna(subset=["tax_key", "unit_key"]),
        ["tax_key", "unit_key"],
        newest_first,
    )
    return latest.selectExpr(
        "tax_key AS tax_id", "unit_key AS unit", "partner_no", "flag", "error"
    )


def compute_batch_progress(records: DataFrame, results: DataFrame) -> DataFrame:
    """Return each batch's record and result counts, percent complete, and matched and unmatched result counts."""
    record_counts = records.groupBy("batch_id").agg(F.expr("count(*) AS total"))
    matched = match(deduplicate_results(results, "tax_id", "unit"), records)
    result_counts = matched.groupBy("batch_id").agg(
        F.expr("count(*) AS done"), F.expr("count(attempt_id) AS matched")
    )
    counts = record_counts.join(result_counts, "batch_id", "full").fillna(
        0, ["total", "done", "matched"]
    )
    percent = percentage(F.col("done"), F.col("total")).alias("percent")
    return counts.select(
        "batch_id",
        "total",
        "done",
        percent,
        "matched",
        F.expr("done - matched AS unmatched"),
    )


def get_batch_timestamps(records: DataFrame, results: DataFrame) -> DataFrame:
    """Return ``batch_ts``, the archive timestamp of the latest result, for each batch with a manifest and results."""
    timestamps = results.groupBy("batch_id").agg(
        archive_timestamp(F.max("received_at")).alias("batch_ts")
    )
    return timestamps.join(
        records.select("batch_id").distinct(), "batch_id", "left_semi"
    )
