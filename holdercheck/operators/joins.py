"""Join and union helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 MB for the narrow key sets that ``broadcast_if_small`` is used on.
BROADCAST_ROWS = 500_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``count``, an upper bound on its rows, is within the threshold.

    Spark cannot estimate the size of a derived join side until it has already shuffled the other side. Above
    ``BROADCAST_ROWS``, the join shuffles as usual.
    """
    return F.broadcast(keys) if count <= BROADCAST_ROWS else keys


def prefilter_by_keys(stored: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Prefilter ``stored`` with a broadcast semi join on ``keys`` if their ``count`` is within the threshold.

    Joining a small incremental batch then scans the large table once instead of shuffling it.
    """
    return (
        stored.join(F.broadcast(keys), keys.columns, "left_semi")
        if count <= BROADCAST_ROWS
        else stored
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a derived table that has one row per join key, using null-safe equality.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A summary is already partitioned by its key, and rows are often
    grouped by it next, so a plain join would process a hot key in one task. A null-safe comparison hashes
    differently from both, which lets Spark apply its skew join optimization.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def add_membership_flag(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column that is true if the row's key is in ``members``, which must be distinct."""
    joined = rows.join(members.withColumn(flag, F.lit(True)), members.columns, "left")
    return joined.withColumn(flag, F.isnotnull(flag))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
