"""Report tables maintained incrementally from a stream of attempts, instead of by scheduled full refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdercheck.operators import history, reports
from holdercheck.operators.entities import ENTITY_ID_COLUMNS
from holdercheck.operators.joins import broadcast_if_small
from holdercheck.plans.reporting import DAILY_WATERMARK_KEY
from holdercheck.scratch import materialize, materialize_with_count
from holdercheck.sources.tables import rebalance_by_partition
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from holdercheck.streaming.inbox import (
    disk_state_config,
    read_inbox,
    in_memory_state_config,
    start,
)

_DAILY_STATE_PARTITIONS = 4


def maintain_daily_agg(
    warehouse: Warehouse, inbox: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_agg`` as a running count over all attempts received so far.

    There is no watermark, because checks must be counted no matter how late they arrive. The state stays small
    without one: a single counter per day, status and response.
    """

    def overwrite_daily_agg(counts_df: DataFrame, _: int) -> None:
        tables = warehouse.current()
        # Materialize first: state is only saved if every partition is read, and the optimizer may skip some in a join.
        daily_df = reports.aggregate_daily(
            reports.with_responses(materialize(counts_df), tables["responses"])
        )
        warehouse.commit(
            tables,
            ChangeSet(
                replace={"daily_agg": daily_df}, notes={DAILY_WATERMARK_KEY: None}
            ),
        )

    counts_df = reports.count_finished(read_inbox(warehouse.spark, inbox, "attempts"))
    return start(
        counts_df,
        overwrite_daily_agg,
        checkpoint,
        every,
        mode="complete",
        state=in_memory_state_config(_DAILY_STATE_PARTITIONS),
    )


def maintain_pair_status(
    warehouse: Warehouse,
    inbox: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each pair's latest verdict and check counts in ``pair_status``, regardless of arrival order.

    The streaming aggregation emits a complete row for each pair updated in a micro-batch, so the upsert is
    idempotent. Only the partitions containing those pairs are rewritten. A new checkpoint reprocesses the inbox from
    the beginning and therefore rebuilds the table.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables, (updates_df, update_count) = (
            warehouse.current(),
            materialize_with_count(batch_df),
        )
        if batch_id == 0:
            warehouse.commit(
                tables,
                ChangeSet(
                    replace={
                        "pair_status": rebalance_by_partition(updates_df, "pair_status")
                    }
                ),
            )
        elif update_count:
            keys_df = broadcast_if_small(
                updates_df.select(*ENTITY_ID_COLUMNS), update_count
            )
            affected_partitions = tables.partitions_with(
                "pair_status", lambda df: df.join(keys_df, keys_df.columns, "left_semi")
            )
            merged_df = affected_partitions.rows.join(
                keys_df, keys_df.columns, "left_anti"
            ).unionByName(updates_df)
            warehouse.commit(
                tables, ChangeSet().overwrite(affected_partitions, merged_df)
            )

    status_df = history.pair_status(read_inbox(warehouse.spark, inbox, "attempts"))
    return start(
        status_df,
        upsert_batch,
        checkpoint,
        every,
        "update",
        disk_state_config(warehouse.spark, state_partitions),
    )
