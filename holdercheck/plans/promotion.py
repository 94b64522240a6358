"""Promotion: deduplicate unprocessed staged rows and merge them into the entity tables and the work queue."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.functions.dates import timestamp_ntz_literal
from holdercheck.operators import entities
from holdercheck.operators.entities import PAIR_KEY
from holdercheck.operators.joins import (
    broadcast_if_small,
    add_membership_flag,
    join_summary,
    union_all,
)
from holdercheck.operators.key_filters import key_prefilter
from holdercheck.operators.ordering import add_row_numbers
from holdercheck.parallel import run_concurrently
from holdercheck.schemas import HAS_PAIR, conform_to_schema, empty_table
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources.tables import TableSnapshot, rebalance_by_partition
from holdercheck.sources.warehouse import ChangeSet, Warehouse

log = logging.getLogger(__name__)

ENTITY_TABLES = ("customers", "units", "attempts", "phones", "addresses")


@dataclass(frozen=True)
class PromotionResult:
    """The staged rows consumed by a run, the subset it kept, and the rows inserted into each entity table."""

    consumed: DataFrame
    kept: DataFrame
    added: dict[str, DataFrame]

    def by_import(self) -> DataFrame:
        """Return per-import counts: ``processed``, ``errors`` (rows without a pair) and ``new_<table>``."""
        metric_dfs = {
            "processed": self.kept,
            "errors": self.consumed.filter(f"NOT ({HAS_PAIR})"),
            **{f"new_{table}": df for table, df in self.added.items()},
        }
        tagged_df = union_all(
            df.selectExpr("import_id", f"'{name}' AS tag")
            for name, df in metric_dfs.items()
        )
        return tagged_df.groupBy("import_id").agg(
            *(F.expr(f"count_if(tag = '{name}') AS {name}") for name in metric_dfs)
        )

    def totals(self) -> dict[str, int]:
        """Sum the ``by_import`` counts over the whole run."""
        counts_df = self.by_import().drop("import_id")
        return (
            counts_df.selectExpr(
                *(f"nvl(sum({name}), 0) AS {name}" for name in counts_df.columns)
            )
            .first()
            .asDict()
        )


def promote(
    warehouse: Warehouse,
    now: datetime,
    import_id: int | None = None,
    dry_run: bool = False,
) -> PromotionResult:
    """Promote the unprocessed rows of one or all completed imports. Existing entities are never updated.

    The five entity tables, ``processed_at`` on the consumed rows and the ``imports`` table are committed
    atomically, so a restart neither loses nor duplicates rows.
    """
    tables = warehouse.current()
    backlog = _find_backlog(tables, import_id)
    if backlog.rows == 0:
        empty_df = empty_table(warehouse.spark, "staged_rows")
        return PromotionResult(
            empty_df, empty_df, dict.fromkeys(ENTITY_TABLES, empty_df)
        )
    result = _find_new_rows(tables, backlog, ENTITY_TABLES)
    if not dry_run:
        steps = [
            partial(_prepare_processed_updates, tables, backlog, now),
            partial(_build_insert_rows, result.added, now),
        ]
        changes, inserts = run_concurrently(warehouse.spark, steps)
        changes.append |= inserts
        warehouse.commit(tables, changes)
        log.info("promoted %d staged rows", backlog.rows)
    return result


def backfill(warehouse: Warehouse, table: str, now: datetime) -> DataFrame:
    """Backfill one entity table from the unprocessed staged rows, along with the customers and units it references.

    The staged rows stay unprocessed, and a later promotion inserts only what is still missing. Returns the new rows.
    """
    tables = warehouse.current()
    target_tables = {
        table,
        "customers",
        *(["units"] if table in ("attempts", "addresses") else []),
    }
    added = _find_new_rows(tables, _find_backlog(tables), target_tables).added
    warehouse.commit(tables, ChangeSet(append=_build_insert_rows(added, now)))
    return added[table]


def mark_processed(warehouse: Warehouse, now: datetime) -> TableSnapshot:
    """Mark the backlog as processed without inserting any entities, e.g. after backfilling every table."""
    tables = warehouse.current()
    backlog = _find_backlog(tables)
    return (
        warehouse.commit(tables, _prepare_processed_updates(tables, backlog, now))
        if backlog.rows
        else tables
    )


class _Backlog(NamedTuple):
    """Completed imports with unprocessed rows: their ids, the min and max id, and the unprocessed row count."""

    import_ids: DataFrame
    first: int | None
    last: int | None
    rows: int


def _find_backlog(tables: TableSnapshot, import_id: int | None = None) -> _Backlog:
    promotable_df = entities.get_promotable_imports(
        tables.open_rows("staged_rows"), tables["imports"]
    )
    if import_id is not None:
        promotable_df = promotable_df.filter(F.col("import_id") == import_id)
    imports_df, stats = materialize_with_aggregates(
        promotable_df,
        imports=F.count("*"),
        first=F.min("import_id"),
        last=F.max("import_id"),
        rows=F.expr("nvl(sum(count), 0)"),
    )
    return _Backlog(
        broadcast_if_small(imports_df.select("import_id"), stats.pop("imports")),
        **stats,
    )


def _find_new_rows(
    tables: TableSnapshot, backlog: _Backlog, target_tables: Collection[str]
) -> PromotionResult:
    with key_prefilter(tables.spark, backlog.rows) as prefilter:
        return _find_new_entity_rows(tables, backlog, target_tables, prefilter)


def _find_new_entity_rows(
    tables: TableSnapshot,
    backlog: _Backlog,
    target_tables: Collection[str],
    prefilter: Callable[[DataFrame, DataFrame], DataFrame],
) -> PromotionResult:
    """Find each target table's new rows. The five queries use only existing ids, so they can run concurrently."""

    def filter_by_key(
        existing_df: DataFrame, incoming_df: DataFrame, key: str
    ) -> DataFrame:
        return prefilter(existing_df, incoming_df.select(key))

    staged_df = join_summary(
        tables.open_rows("staged_rows"), backlog.import_ids, ["import_id"], "left_semi"
    )
    customers_df = filter_by_key(tables["customers"], staged_df, "tax_id")
    units_df = filter_by_key(tables["units"], staged_df, "unit")
    pairs_df = materialize(
        entities.prepare_incoming_pairs(staged_df, customers_df, units_df)
    )
    new_row_queries = {
        "customers": lambda: entities.find_new_customers(pairs_df),
        "units": lambda: entities.find_new_units(pairs_df),
        "attempts": lambda: entities.find_unqueued_pairs(
            pairs_df, filter_by_key(tables.open_rows("attempts"), pairs_df, "unit_id")
        ),
        "phones": lambda: entities.find_new_phones(
            pairs_df, filter_by_key(tables["phones"], pairs_df, "customer_id")
        ),
        "addresses": lambda: entities.find_new_addresses(
            pairs_df, filter_by_key(tables["addresses"], pairs_df, "unit_id")
        ),
    }

    def build_rows_with_ids(table: str) -> tuple[str, DataFrame]:
        new_df = new_row_queries[table]()
        return table, add_row_numbers(
            new_df,
            entities.get_arrival_order(new_df),
            "id",
            start=tables.last_id(table) + 1,
        )

    table_names = [table for table in ENTITY_TABLES if table in target_tables]
    tables.find_last_ids(table_names)
    added = run_concurrently(
        tables.spark, [partial(build_rows_with_ids, table) for table in table_names]
    )
    return PromotionResult(staged_df, pairs_df, dict(added))


def _build_insert_rows(
    added: dict[str, DataFrame], now: datetime
) -> dict[str, DataFrame]:
    """Conform the new rows to their table schemas, filling missing foreign keys from the new customers and units.

    A new customer's units are also new, so rows that have a unit get both ids from a single join.
    """
    resolved = dict(added)
    customers_df = added["customers"].selectExpr("tax_id", "id AS customer_id")
    for table in {"units", "phones"} & set(added):
        resolved[table] = _fill_parent_ids(added[table], customers_df, ["tax_id"])
    if unit_child_tables := {"attempts", "addresses"} & set(added):
        resolved["units"] = materialize(
            resolved["units"].select("id", *PAIR_KEY, "customer_id")
        )
        for table in unit_child_tables:
            resolved[table] = _fill_parent_ids(
                added[table],
                resolved["units"].withColumnRenamed("id", "unit_id"),
                PAIR_KEY,
            )
    inserts = {
        table: conform_to_schema(df, table, now) for table, df in resolved.items()
    }
    if "attempts" in added:
        inserts["attempts"] = rebalance_by_partition(
            inserts["attempts"], "attempts"
        ).sortWithinPartitions("id")
        inserts["attempt_sources"] = added["attempts"].withColumnRenamed(
            "id", "attempt_id"
        )
    return inserts


def _fill_parent_ids(
    df: DataFrame, parents_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Fill null foreign keys from ``parents_df``, which holds the ``join_keys`` and the id columns to fill."""
    aliases = {
        name: f"new_{name}" for name in parents_df.columns if name not in join_keys
    }
    joined_df = df.join(parents_df.withColumnsRenamed(aliases), list(join_keys), "left")
    return joined_df.withColumns(
        {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def _prepare_processed_updates(
    tables: TableSnapshot, backlog: _Backlog, now: datetime
) -> ChangeSet:
    """Set ``processed_at`` on the backlog's rows, and ``rows_ok`` on its imports to their distinct pair count."""

    def filter_to_backlog(df: DataFrame) -> DataFrame:
        return join_summary(
            df.filter(F.col("import_id").between(*id_range)),
            backlog.import_ids,
            ["import_id"],
            "semi",
        )

    def set_processed_at(staged_df: DataFrame) -> DataFrame:
        # Rows of other imports in the same partitions stay unprocessed.
        flagged_df = add_membership_flag(staged_df, backlog.import_ids, "is_consumed")
        return flagged_df.withColumn(
            "processed_at", F.when(F.col("is_consumed"), timestamp_ntz_literal(now))
        )

    id_range = backlog.first, backlog.last
    staged_partitions = tables.partitions_with(
        "staged_rows", filter_to_backlog, "waiting"
    )
    changes = ChangeSet(
        drop={"staged_rows": staged_partitions},
        append={"staged_rows": tables.rewritten(staged_partitions, set_processed_at)},
    )
    # The count includes previously promoted rows of the same imports.
    pair_counts_df = entities.count_distinct_pairs(
        filter_to_backlog(tables["staged_rows"])
    )
    import_partitions = tables.partitions_with(
        "imports", lambda df: df.filter(F.col("id").between(*id_range))
    )
    imports_df = import_partitions.rows.join(
        pair_counts_df.withColumnRenamed("import_id", "id"), "id", "left"
    )
    return changes.overwrite(
        import_partitions,
        imports_df.withColumn("rows_ok", F.coalesce("pairs", "rows_ok")),
    )
