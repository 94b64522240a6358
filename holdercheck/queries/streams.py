"""Streaming jobs replayed over a snapshot. Each stream is stopped and restarted between increments."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.functions.identifiers import pair_join_keys
from holdercheck.operators.entities import ENTITY_ID_COLUMNS
from holdercheck.operators.joins import add_membership_flag, join_summary
from holdercheck.operators.ordering import renumber_positions
from holdercheck.operators.results import MATCH_KEY, RESULT_KEY
from holdercheck.plans.exchange import ARRIVAL_TIME_SQL
from holdercheck.plans.promotion import ENTITY_TABLES
from holdercheck.queries.intake import newly_staged
from holdercheck.queries.promotion import get_newly_queued_attempts
from holdercheck.queries.snapshot import (
    AS_OF,
    created_at,
    filter_by_period,
    split_into_increments,
    split_into_periods,
    read,
    read_tables,
    replay_in_increments,
    create_sandbox,
)
from holdercheck.scratch import materialize, new_scratch_path
from holdercheck.sources.batch_files import Exchange, write_manifests, write_results
from holdercheck.sources.contact_files import write_lines
from holdercheck.sources.tables import TableSnapshot
from holdercheck.streaming import exchange, intake, reports, results


def stream_stage_files(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Stage landing files as they arrive in arbitrary order, and return the staged rows."""
    warehouse = create_sandbox(spark, folder, "imports")
    landing_path = new_scratch_path(spark, "landing")
    checkpoint_path = new_scratch_path(spark, "stream")
    for increment in split_into_increments(
        read(spark, folder, "contact_lines"), "xxhash64(filename)"
    ):
        write_lines(increment, landing_path)
        intake.stage_arriving_files(
            warehouse, landing_path, checkpoint_path, clock=lambda: now
        ).awaitTermination()
    return newly_staged(warehouse.current()).select(
        "filename", "row_idx", "tax_id", "unit", "verdict", "reason"
    )


def stream_promote_rows(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Promote staged rows as their imports arrive, and return the newly queued attempts."""
    warehouse = create_sandbox(spark, folder, "imports", *ENTITY_TABLES)
    before = warehouse.current()
    start_query = partial(intake.promote_arriving_rows, warehouse, clock=lambda: now)
    replay_in_increments(read(spark, folder, "staged_rows"), "import_id", start_query)
    return get_newly_queued_attempts(before, warehouse.current()).drop(
        *ENTITY_ID_COLUMNS
    )


def stream_apply_results(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Apply lookup results as they arrive, and return each answered claim with the attempt row appended for it."""
    warehouse = create_sandbox(spark, folder, "attempts", "manifest_records")
    start_query = partial(results.apply_arriving_results, warehouse, clock=lambda: now)
    replay_in_increments(read(spark, folder, "lookup_results"), "batch_id", start_query)
    tables = warehouse.current()
    new_attempts = created_at(tables["attempts"], now).withColumnRenamed(
        "id", "result_id"
    )
    applied_results = tables["result_log"].join(new_attempts, "result_id")
    return applied_results.select(
        "attempt_id", *RESULT_KEY, "response_id", "status", "partner_no"
    )


def stream_claim_timeouts(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Replay claims and results in event-time order up to ``now``, and return the claims that timed out."""
    warehouse = create_sandbox(spark, folder)
    root = new_scratch_path(spark, "stream")
    claims, lookup_results = read_tables(
        spark, folder, "manifest_records", "lookup_results"
    )
    stream_paths = f"{root}/claims", f"{root}/results", f"{root}/checkpoint"
    for period in split_into_periods(claims.select("claimed_at"), count=2):
        filter_by_period(claims, "claimed_at", period).write.mode("append").parquet(
            stream_paths[0]
        )
        filter_by_period(lookup_results, "received_at", period).write.mode(
            "append"
        ).parquet(stream_paths[1])
        results.alert_on_timeouts(
            warehouse, *stream_paths, clock=partial(min, period[1], now)
        ).awaitTermination()
    return warehouse.current()["claim_alerts"]


def stream_exchange_folder(
    spark: SparkSession, folder: str, now: datetime = AS_OF
) -> DataFrame:
    """Write manifests and hourly result files to a watched folder, and return the outcome of every claim."""

    def with_file_timestamp(
        df: DataFrame, file_key: list[str], time_col: str, agg_func: str
    ) -> DataFrame:
        file_timestamps = df.groupBy(*file_key).agg(
            F.expr(f"{agg_func}({time_col}) AS {time_col}")
        )
        return materialize(join_summary(df.drop(time_col), file_timestamps, file_key))

    manifest_records, lookup_results = read_tables(
        spark, folder, "manifest_records", "lookup_results"
    )
    manifest_records = with_file_timestamp(
        manifest_records, ["batch_id"], "claimed_at", "min"
    )
    lookup_results = lookup_results.distinct().selectExpr(
        "*", "left(string(received_at), 13) AS hour"
    )
    lookup_results = with_file_timestamp(
        lookup_results, ["batch_id", "hour"], "received_at", "max"
    )
    warehouse = create_sandbox(spark, folder, "attempts")
    root = new_scratch_path(spark, "stream")
    before = warehouse.current()
    for index, period in enumerate(
        split_into_periods(lookup_results.select("received_at"))
    ):
        exchange_paths = Exchange(f"{root}/exchange/{index}")
        clock = partial(min, period[1], now)
        write_manifests(
            filter_by_period(manifest_records, "claimed_at", period),
            exchange_paths.manifests,
        )
        write_results(
            filter_by_period(lookup_results, "received_at", period),
            exchange_paths.results,
            dated=True,
        )
        exchange.watch_exchange(
            warehouse, f"{root}/exchange", f"{root}/checkpoint", clock=clock
        ).awaitTermination()
    return _get_claim_outcomes(
        manifest_records, warehouse.current().since(before.version)
    )


def _get_claim_outcomes(
    manifest_records: DataFrame, tables: TableSnapshot
) -> DataFrame:
    """Return each manifest record's first response time, timeout flag and applied result.

    Positions are renumbered before joining because manifest files number their records without gaps.
    """
    position_key_exprs = ["batch_id", "pos AS place"]
    archived_results = (
        tables["archived_results"]
        .withColumns(pair_join_keys())
        .dropna(subset=MATCH_KEY)
    )
    first_received = archived_results.groupBy(*MATCH_KEY).agg(
        F.min("received_at").alias("received_at")
    )
    applied_results = tables["result_log"].join(
        tables["attempts"].withColumnRenamed("id", "result_id"), "result_id"
    )
    result_cols = ["response_id", "status", "partner_no"]

    outcomes = renumber_positions(
        manifest_records.drop("status"), "batch_id", "pos", "place"
    ).withColumns(pair_join_keys())
    outcomes = add_membership_flag(
        join_summary(outcomes, first_received, MATCH_KEY),
        tables["claim_alerts"].selectExpr(*position_key_exprs),
        "timed_out",
    )
    answered_at_expr = f"nvl2(received_at, {ARRIVAL_TIME_SQL}, NULL) AS answered_at"
    return outcomes.join(
        applied_results.selectExpr(*position_key_exprs, *result_cols),
        ["batch_id", "place"],
        "left",
    ).selectExpr(
        "batch_id", "pos", "attempt_id", answered_at_expr, "timed_out", *result_cols
    )


def stream_daily_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Update ``daily_agg`` incrementally as attempts arrive in arbitrary order, and return the final table."""
    warehouse = create_sandbox(spark, folder, "responses")
    replay_in_increments(
        read(spark, folder, "attempts"),
        "xxhash64(id)",
        partial(reports.maintain_daily_agg, warehouse),
    )
    return warehouse.current()["daily_agg"].drop("company", "vendor", "origin")


def stream_current_pair_status(spark: SparkSession, folder: str) -> DataFrame:
    """Track each pair's latest verdict as checks arrive in arbitrary order, and return the final ``pair_status``."""
    warehouse = create_sandbox(spark, folder)
    replay_in_increments(
        read(spark, folder, "attempts"),
        "xxhash64(id)",
        partial(reports.maintain_pair_status, warehouse),
    )
    return warehouse.current()["pair_status"]
