"""Atomic multi-table commits.

A job must not overwrite its own input, and most jobs change tables that must stay consistent. So a job writes plain
Parquet to new directories, then publishes one small JSON file that lists the current ones. Readers see all of its
changes or none, and a job that fails midway changes nothing. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck.operators.joins import union_all
from holdercheck.parallel import run_concurrently
from holdercheck.schemas import (
    OPEN_ROW_CONDITIONS,
    SCHEMAS,
    conform_to_schema,
    partition_columns,
)
from holdercheck.scratch import new_scratch_path
from holdercheck.sources.filesystem import Folder
from holdercheck.sources.tables import (
    TablePart,
    PartitionSelection,
    TableSnapshot,
    rebalance_by_partition,
)


@dataclass
class ChangeSet:
    """A job's pending changes, keyed by table name. Jobs record their progress in ``notes``.

    A job that rewrites many rows to update a few may put those rows in ``edited`` as a (before, after) pair.
    A preview then diffs only those rows of the table.
    """

    append: dict[str, DataFrame] = field(default_factory=dict)
    replace: dict[str, DataFrame] = field(default_factory=dict)
    drop: dict[str, PartitionSelection] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    edited: dict[str, tuple[DataFrame, DataFrame]] = field(default_factory=dict)

    def overwrite(self, selection: PartitionSelection, df: DataFrame) -> ChangeSet:
        """Replace the selected partitions with ``df``, whose rows may belong to any partition."""
        self.drop[selection.table], self.append[selection.table] = (
            selection,
            rebalance_by_partition(df, selection.table),
        )
        return self


class Warehouse:
    """Versioned tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._versions = Folder(spark, self.root / "versions")
        self._latest = int(
            (self._versions.last_match("*.json") or "0").removesuffix(".json")
        )
        self._open_copies: dict[tuple[str, int], str] = {}

    def current(self) -> TableSnapshot:
        """Return the latest snapshot."""
        while self._versions.has(_version_filename(self._latest + 1)):
            self._latest += 1
        if self._latest == 0:
            return TableSnapshot(self.spark)
        metadata = json.loads(self._versions.read_text(_version_filename(self._latest)))
        for table, parts in metadata["parts"].items():
            resolved_parts = (
                TablePart(path if ":/" in path else self.root / path, *rest)
                for path, *rest in parts
            )
            parts[:] = (
                part._replace(open_copy=self._open_copies.get((table, part.version)))
                for part in resolved_parts
            )
        return TableSnapshot(self.spark, **metadata)

    def attach(self, paths: Mapping[str, str]) -> TableSnapshot:
        """Register existing Parquet data in tables without copying it. The data is never modified."""
        base = self.current()
        new_parts = {
            table: TablePart(Folder(self.spark, path).path, base.version + 1)
            for table, path in paths.items()
        }
        return self._publish(_build_next_snapshot(base, ChangeSet(), new_parts))

    def copy_open_rows(self, table: str) -> None:
        """Cache a table's open rows for a job that reads them repeatedly. No table is modified.

        Attached data mixes open rows with the full history. They are copied to the scratch directory once, and
        snapshots subsequently returned by ``current`` read them from there.
        """
        for part in self.current().parts.get(table, []):
            cache_key = table, part.version
            if (
                isinstance(part.source, str)
                and part.partitions is None
                and cache_key not in self._open_copies
            ):
                scratch_path = new_scratch_path(self.spark, f"open-{table}")
                attached_df = self.spark.read.schema(SCHEMAS[table]).parquet(
                    part.source
                )
                attached_df.filter(OPEN_ROW_CONDITIONS[table]).write.parquet(
                    scratch_path
                )
                self._open_copies[cache_key] = scratch_path

    def commit(self, base: TableSnapshot, changes: ChangeSet) -> TableSnapshot:
        """Write changes computed from ``base`` and publish them atomically.

        If another job has committed since ``base``, this raises ``FileExistsError`` and changes nothing.
        """
        dfs_to_write = {
            table: union_all(
                conform_to_schema(dfs[table], table)
                for dfs in (changes.replace, changes.append)
                if table in dfs
            )
            for table in changes.replace | changes.append
        }
        new_parts = run_concurrently(
            self.spark,
            [
                partial(self._write, *item, base.version + 1)
                for item in dfs_to_write.items()
            ],
        )
        return self._publish(
            _build_next_snapshot(base, changes, dict(zip(dfs_to_write, new_parts)))
        )

    def _write(self, table: str, df: DataFrame, version: int) -> TablePart:
        folder = Folder(
            self.spark, self.root / f"{table}/commit={version}-{uuid.uuid4().hex[:12]}"
        )
        if not (layout := partition_columns(table)):
            df.write.parquet(folder.path)
            return TablePart(folder.path, version)
        output_df = df.withColumns(
            {name: F.expr(expr) for name, expr in layout.items()}
        )
        output_df.write.partitionBy(*layout).parquet(folder.path)
        return TablePart(
            folder.path,
            version,
            folder.matching("/".join(f"{name}=*" for name in layout)),
        )

    def _publish(self, snapshot: TableSnapshot) -> TableSnapshot:
        """Write the version file. Managed paths are relative to the root so the warehouse can be moved or restored."""
        metadata = {
            name: value for name, value in vars(snapshot).items() if name != "spark"
        }
        metadata["parts"] = {
            table: [
                (path.removeprefix(self.root / ""), *rest)
                for path, *rest, _open_copy in parts
            ]
            for table, parts in snapshot.parts.items()
        }
        self._versions.write_text(
            _version_filename(snapshot.version), json.dumps(metadata)
        )
        return snapshot


def _version_filename(version: int) -> str:
    return f"{version:010d}.json"


def _drop_partitions(part: TablePart, names: set[str]) -> TablePart:
    """Return the part without the named partitions. Names that match no directory are filtered out at read time."""
    remaining = part.partitions and [
        name for name in part.partitions if names.isdisjoint([name, *name.split("/")])
    ]
    return part._replace(
        partitions=remaining,
        dropped=[*part.dropped, *sorted(names.difference(part.partitions or ()))],
    )


def _build_next_snapshot(
    base: TableSnapshot, changes: ChangeSet, new_parts: Mapping[str, TablePart]
) -> TableSnapshot:
    parts = base.parts | dict.fromkeys(changes.replace, [])
    for table, selection in changes.drop.items():
        parts[table] = [
            _drop_partitions(part, selection.names.get(part.version, set()))
            for part in parts.get(table, [])
        ]
    for table, part in new_parts.items():
        parts[table] = [*parts.get(table, []), part]
    parts = {
        table: [part for part in table_parts if part.partitions != []]
        for table, table_parts in parts.items()
    }
    changed_in = base.changed_in | dict.fromkeys(
        [*changes.drop, *new_parts], base.version + 1
    )
    return TableSnapshot(
        base.spark,
        base.version + 1,
        parts,
        changed_in,
        base.notes | changes.notes,
        dict(base.id_marks),
    )
