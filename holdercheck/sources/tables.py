"""Read tables in full or by partition. ``schemas.partition_columns`` defines the partition layout."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdercheck import schemas
from holdercheck.operators.joins import union_all
from holdercheck.schemas import (
    OPEN_ROW_CONDITIONS,
    OPEN_PHASES,
    PARTITION_TYPES,
    SCHEMAS,
    partition_columns,
)

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The (table, column) pairs for each kind of id that appears outside its own table. New customer and unit ids
# must also exceed dangling foreign keys, or they would inherit the child rows of a deleted record.
_ID_COLUMNS = {
    "batches": [("manifest_records", "batch_id"), ("result_log", "batch_id")],
    "answered batches": [("archived_results", "batch_id"), ("result_log", "batch_id")],
    **{
        kind: [
            (kind, "id"),
            *(
                (table, key)
                for table, key, parent in schemas.FOREIGN_KEYS
                if parent == kind
            ),
        ]
        for kind in ("customers", "units")
    },
}


class TablePart(NamedTuple):
    """The data that one version added to a table: a Parquet directory or, in a preview, an unwritten DataFrame.

    A partitioned directory lists its live ``partitions``. For other sources, a row's partition is derived from its
    values. Rows that match a ``dropped`` partition name are excluded. An attached directory may have an ``open_copy``,
    a scratch directory with only the rows matching ``OPEN_ROW_CONDITIONS``, which is not recorded in any version.
    """

    source: str | DataFrame
    version: int
    partitions: Sequence[str] | None = None
    dropped: Sequence[str] = ()
    open_copy: str | None = None


class PartitionSelection(NamedTuple):
    """Selected partitions: their ``names`` by version, all their ``rows``, and the matching row count (``chosen``)."""

    table: str
    names: dict[int, set[str]]
    rows: DataFrame
    chosen: int


@dataclass
class TableSnapshot:
    """A snapshot of all tables at one version. It remains readable after later commits."""

    spark: SparkSession
    version: int = 0
    parts: dict[str, list[TablePart]] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    id_marks: dict[str, tuple[int, int]] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.parts

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table's rows, or an empty DataFrame if it was never written."""
        return self._read(table)

    def open_rows(self, table: str, *phases: str) -> DataFrame:
        """Return the table's open rows, optionally limited to ``phases``, without listing historical partitions."""
        return self._read(table, phases or OPEN_PHASES[table])

    def partitions_with(
        self,
        table: str,
        filter_rows: Callable[[DataFrame], DataFrame],
        *phases: str,
        by: str | None = None,
    ) -> PartitionSelection:
        """Select the partitions containing a row that passes ``filter_rows``, optionally limited to open ``phases``.

        With ``by``, rows that share an id in that column form a logical partition, regardless of their directory.
        Dropping one rewrites no data but adds a filter to every later scan, so use this for only a few ids.
        """
        tagged_df = self._read(
            table, phases, partition=_partition_name_expr([by]) if by else "_partition"
        )
        names_by_version = defaultdict(set)
        counts = (
            filter_rows(tagged_df).groupBy("_version", "_partition").count().collect()
        )
        for version, name, _ in counts:
            names_by_version[version].add(name)
        return PartitionSelection(
            table,
            dict(names_by_version),
            _filter_to_partitions(tagged_df, names_by_version),
            sum(count for _, _, count in counts),
        )

    def within(self, table: str, names_by_version: dict[int, set[str]]) -> DataFrame:
        """Return the rows of the partitions selected by ``partitions_with``."""
        scans = self._scans(table, ("",))
        return union_all(
            df.filter(_versioned_partition_predicate(names_by_version)).select(
                *schemas.columns(table)
            )
            for df in scans
        )

    def rewritten(
        self, selection: PartitionSelection, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the selected rows, ready to write, after a ``transform`` that keeps each partition's rows together.

        Only attached rows go through ``rebalance_by_partition``. The rest are rewritten without a shuffle.
        """
        table = selection.table
        names_by_version = selection.names
        transformed_dfs = []
        pruned_parts = self.pruned(
            table, set().union(*names_by_version.values())
        ).parts[table]
        for is_attached in (False, True):
            if parts := [
                part
                for part in pruned_parts
                if part.version in names_by_version
                and (part.partitions is None) == is_attached
            ]:
                df = transform(
                    TableSnapshot(self.spark, self.version, {table: parts}).within(
                        table, names_by_version
                    )
                )
                transformed_dfs.append(
                    rebalance_by_partition(df, table) if is_attached else df
                )
        return union_all(transformed_dfs or [transform(selection.rows)])

    def partition_names(self, table: str) -> list[str]:
        """Return a table's partition directory names. A name repeats if several versions wrote that partition."""
        return [
            name for part in self.parts.get(table, []) for name in part.partitions or ()
        ]

    def pruned(self, table: str, names: Container[str]) -> TableSnapshot:
        """Return a snapshot pruned to the named partitions. Attached data is not pruned, so callers must still filter."""
        parts = [
            part._replace(
                partitions=part.partitions
                and [name for name in part.partitions if name in names]
            )
            for part in self.parts.get(table, [])
        ]
        return TableSnapshot(self.spark, self.version, self.parts | {table: parts})

    def since(self, version: int) -> TableSnapshot:
        """Return a snapshot of only the rows written after ``version``."""
        newer_parts = {
            table: [part for part in parts if part.version > version]
            for table, parts in self.parts.items()
        }
        return TableSnapshot(
            self.spark,
            self.version,
            {table: parts for table, parts in newer_parts.items() if parts},
        )

    def last_id(self, kind: str) -> int:
        """Return the highest id ever used in a table, or among 'batches' or 'answered batches'; 0 if there is none.

        This high-water mark is persisted with the next commit, so later calls scan only newer rows.
        """
        max_id, version = self.id_marks.get(kind, (0, 0))
        delta = self.since(version)
        id_columns = _ID_COLUMNS.get(kind, [(kind, "id")])
        if id_dfs := [
            delta[table].select(F.col(column).alias("id"))
            for table, column in id_columns
            if table in delta
        ]:
            max_id = max(max_id, union_all(id_dfs).agg(F.max("id")).first()[0] or 0)
        self.id_marks[kind] = (max_id, self.version)
        return max_id

    def find_last_ids(self, kinds: Sequence[str]) -> None:
        """Precompute ``last_id`` for several kinds, sharing one scan among the kinds stored in the same table."""
        high_water_marks = {kind: self.id_marks.get(kind, (0, 0)) for kind in kinds}
        columns_by_scan = defaultdict(list)
        for kind, (_, version) in high_water_marks.items():
            for table, column in _ID_COLUMNS.get(kind, [(kind, "id")]):
                if table in self.since(version):
                    columns_by_scan[table, version].append(F.col(column).alias(kind))
        if columns_by_scan:
            ids_df = union_all(
                self.since(version)[table].select(columns)
                for (table, version), columns in columns_by_scan.items()
            )
            for kind, max_id in zip(
                ids_df.columns, ids_df.agg(*map(F.max, ids_df.columns)).first()
            ):
                self.id_marks[kind] = (
                    max(high_water_marks[kind][0], max_id or 0),
                    self.version,
                )

    def _read(
        self, table: str, phases: Sequence[str] = (), partition: str = ""
    ) -> DataFrame:
        """Read all rows or only ``phases``. If ``partition`` SQL is given, add it as ``_partition`` with ``_version``."""
        parts = self.parts.get(table, [])
        layout = partition_columns(table)
        if not (
            layout
            and (
                phases
                or partition
                or any(part.partitions or part.dropped for part in parts)
            )
        ):
            return self._plain(table, [part.source for part in parts])
        metadata_exprs = ["_version", f"{partition} AS _partition"] if partition else []
        phase_filter = (
            f"{OPEN_ROW_CONDITIONS[table]} AND phase IN ({_to_sql_literals(phases)})"
            if phases
            else "true"
        )
        scans = self._scans(
            table, tuple(f"phase={phase}/" for phase in phases) or ("",)
        )
        return union_all(
            df.filter(phase_filter).selectExpr(*schemas.columns(table), *metadata_exprs)
            for df in scans
        )

    def _plain(self, table: str, sources: Sequence[str | DataFrame]) -> DataFrame:
        dfs = [source for source in sources if isinstance(source, DataFrame)]
        if paths := [source for source in sources if isinstance(source, str)]:
            dfs.append(self.spark.read.schema(SCHEMAS[table]).parquet(*paths))
        return union_all(dfs or [schemas.empty_table(self.spark, table)])

    def _scans(self, table: str, prefixes: tuple[str, ...]) -> Iterator[DataFrame]:
        """Yield at least one DataFrame of rows with their partition columns, ``_version`` and ``_partition`` name.

        Directories are read with the partition columns they were written with, so older layouts remain readable.
        """
        parts = self.parts.get(table, [])
        paths_by_layout = defaultdict(list)
        partitioned_parts = [part for part in parts if part.partitions]
        for part in partitioned_parts:
            for name in part.partitions:
                if name.startswith(prefixes):
                    paths_by_layout[_parse_partition_columns(name)].append(
                        f"{part.source}/{name}"
                    )
        for partition_cols, paths in paths_by_layout.items():
            partition_ddl = "".join(
                f", {name} {PARTITION_TYPES[name]}"
                for name in partition_cols
                if name in PARTITION_TYPES
            )
            reader = self.spark.read.schema(
                f"{SCHEMAS[table]}{partition_ddl}, commit string"
            )
            df = reader.option("basePath", paths[0].rpartition("/commit=")[0]).parquet(
                *paths
            )
            df = df.selectExpr(
                "*",
                *_derived_partition_exprs(table, partition_cols),
                "int(substring_index(commit, '-', 1)) AS _version",
            )
            yield _exclude_dropped_partitions(df, table, partitioned_parts).withColumn(
                "_partition", F.expr(_partition_name_expr(partition_cols))
            )
        unpartitioned_parts = [part for part in parts if part.partitions is None]
        for part in unpartitioned_parts or (
            []
            if paths_by_layout
            else [TablePart(schemas.empty_table(self.spark, table), 0)]
        ):
            source = part.open_copy if part.open_copy and all(prefixes) else part.source
            df = self._plain(table, [source]).selectExpr(
                "*", *_derived_partition_exprs(table), f"{part.version} AS _version"
            )
            name = _partition_name_expr(partition_columns(table))
            yield _exclude_dropped_partitions(df, table, [part]).withColumn(
                "_partition", F.expr(name)
            )


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def _parse_partition_columns(partition_name: str) -> tuple[str, ...]:
    return tuple(segment.partition("=")[0] for segment in partition_name.split("/"))


def _derived_partition_exprs(
    table: str, existing_cols: Container[str] = ()
) -> list[str]:
    """Return SQL for the partition columns that are in neither the table schema nor ``existing_cols``."""
    layout = partition_columns(table).items()
    return [
        f"{expr} AS {name}"
        for name, expr in layout
        if name in PARTITION_TYPES and name not in existing_cols
    ]


def _partition_name_expr(columns: Iterable[str]) -> str:
    segments = (
        f"'{name}=' || nvl(string({name}), '{_NULL_PARTITION}')" for name in columns
    )
    return f"concat_ws('/', {', '.join(segments)})"


def _versioned_partition_predicate(
    names_by_version: Mapping[int, Iterable[str]],
) -> str:
    """Build a SQL predicate that matches rows in one of the partitions listed for their ``_version``."""
    names_by_layout = defaultdict(list)
    for version, names in names_by_version.items():
        for name in names:
            names_by_layout[_parse_partition_columns(name)].append(
                f"_version={version}/{name}"
            )
    return (
        " OR ".join(
            _partition_predicate(("_version", *columns), set(names))
            for columns, names in names_by_layout.items()
        )
        or "false"
    )


def _partition_predicate(columns: Sequence[str], names: set[str]) -> str:
    """Build a null-safe SQL predicate that matches rows whose values in ``columns`` form one of the partition names.

    Building the name for every row is slow, so each column is tested first. Those tests are sufficient when the names
    cover every combination of their values.
    """
    values_by_column = {
        column: {parse_partition_value(name, column) for name in names}
        for column in columns
    }
    conditions = []
    for column, values in values_by_column.items():
        literals = ", ".join(
            f"{PARTITION_TYPES.get(column, 'bigint')}('{value}')"
            for value in sorted(values)
            if value
        )
        conditions.append(
            f"nvl({column} IN ({literals}), {'' in values})"
            if literals
            else f"{column} IS NULL"
        )
    if len(names) < math.prod(map(len, values_by_column.values())):
        conditions.append(
            f"{_partition_name_expr(columns)} IN ({_to_sql_literals(sorted(names))})"
        )
    return " AND ".join(conditions)


def _exclude_dropped_partitions(
    df: DataFrame, table: str, parts: Sequence[TablePart]
) -> DataFrame:
    """Filter out rows in dropped partitions. Closed rows, the bulk of a table, skip the check where possible."""
    dropped_by_version = {part.version: part.dropped for part in parts if part.dropped}
    if not dropped_by_version:
        return df
    is_live = f"NOT ({_versioned_partition_predicate(dropped_by_version)})"
    open_prefixes = tuple(f"phase={phase}/" for phase in OPEN_PHASES.get(table, ()))
    only_open_dropped = all(
        name.startswith(open_prefixes)
        for names in dropped_by_version.values()
        for name in names
    )
    return df.filter(f"phase = 'closed' OR {is_live}" if only_open_dropped else is_live)


def _filter_to_partitions(
    tagged_df: DataFrame, names_by_version: dict[int, set[str]]
) -> DataFrame:
    literals = _to_sql_literals(
        f"{version}/{name}"
        for version, names in names_by_version.items()
        for name in names
    )
    filtered_df = tagged_df.filter(
        f"_version || '/' || _partition IN ({literals})" if literals else "false"
    )
    return filtered_df.drop("_version", "_partition")


def get_partition_names(df: DataFrame, table: str) -> set[str]:
    """Return the distinct partition names derived from the rows' values."""
    tagged_df = df.withColumns(
        {name: F.expr(expr) for name, expr in partition_columns(table).items()}
    )
    return {
        name
        for (name,) in tagged_df.selectExpr(
            _partition_name_expr(partition_columns(table))
        )
        .distinct()
        .collect()
    }


def parse_partition_value(partition_name: str, column: str) -> str:
    """Extract a column's value from a partition name, returning '' for null."""
    value = dict(segment.split("=") for segment in partition_name.split("/"))[column]
    return "" if value == _NULL_PARTITION else value


def rebalance_by_partition(df: DataFrame, table: str) -> DataFrame:
    """Co-locate each table partition's rows to minimize output files. Oversized partitions are split."""
    hashed_df = df.selectExpr(
        "*", f"xxhash64({', '.join(partition_columns(table).values())}) AS _partition"
    )
    return hashed_df.hint("rebalance", "_partition").drop("_partition")


def repartition_by_import(staged_df: DataFrame) -> DataFrame:
    """Range-partition by import and row index so that each task writes to few table partitions."""
    return staged_df.repartitionByRange("import_id", "row_idx")
