"""Record linkage: group customers who share unit numbers or phones, directly or transitively."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators.joins import broadcast_if_small, join_summary
from holdercheck.scratch import materialize, materialize_with_count

PLACEHOLDER_TAX_ID = "00000000000"

# Maximum number of edges a task holds in memory at once, about 100 MB including working arrays.
LOCAL_LINKS = 1_000_000


def _contract_partition_edges(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs centered on the lowest node of each local component.

    This preserves connectivity however the edges are partitioned. Range partitioning puts customers
    who were loaded together in one task, where a long chain collapses without a shuffle.
    """
    max_buffered_edges = LOCAL_LINKS

    def to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        nodes, node_indices = np.unique(
            np.concatenate([table["a"], table["b"]]), return_inverse=True
        )
        a, b = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        is_leaf = root != np.arange(len(nodes))
        return pa.record_batch({"a": nodes[root[is_leaf]], "b": nodes[is_leaf]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_buffered_edges:
                yield to_star_edges(buffer)
                buffer = []
        if buffer:
            yield to_star_edges(buffer)

    return edges.mapInArrow(contract_partition, "a bigint, b bigint")


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = rows.join(mapping.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).drop(
        "merged_into"
    )


def connected_components(edges: DataFrame, max_edges: float = math.inf) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``. An unlisted node is its own component.

    Each iteration merges every node into one of its neighbours and relabels the edges, until they fit in one task.
    ``max_edges`` is an upper bound on the edge count that lets small graphs skip the iterations. Iterations alternate
    between picking the lowest id, which collapses a star in one step, and the lowest hash, which shrinks any graph by
    a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). A node's
    neighbours are only ever aggregated, never collected.
    """
    mappings, edge_count = [], max_edges
    for iteration in count():
        if edge_count > LOCAL_LINKS:
            edges, edge_count = materialize_with_count(
                _contract_partition_edges(
                    edges.filter("a <> b").repartitionByRange("a", "b")
                )
            )
        if edge_count <= LOCAL_LINKS:
            break
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        sort_key = f"xxhash64(other, {iteration})" if iteration % 2 else "other"
        mapping = materialize(
            neighbours.groupBy("node").agg(
                F.expr(f"min_by(other, {sort_key}) AS component")
            )
        )
        mappings.append(mapping)
        mapping = broadcast_if_small(mapping, 2 * edge_count)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    components = materialize(
        _contract_partition_edges(edges.coalesce(1)).selectExpr(
            "b AS node", "a AS component"
        )
    )
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components)
        ).select("node", "component")
    return components


def group_linked_customers(
    customers: DataFrame, units: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return each non-placeholder customer with their ``group_id`` (the group's lowest id) and ``group_size``.

    Customers who share a value are each linked to the one with the lowest id rather than pairwise, so an
    office phone shared by a million customers adds only a million edges.
    """
    customer_ids = customers.filter(F.col("tax_id") != PLACEHOLDER_TAX_ID).selectExpr(
        "id AS customer_id"
    )
    match_keys = units.selectExpr(
        "customer_id", "unit", "bigint(NULL) AS number"
    ).union(
        phones.filter("number IS NOT NULL").selectExpr(
            "customer_id", "string(NULL)", "number"
        )
    )
    match_keys = materialize(match_keys.join(customer_ids, "customer_id", "left_semi"))
    id_bounds = match_keys.groupBy("unit", "number").agg(
        F.expr("min(customer_id) AS a"), F.expr("max(customer_id) AS last")
    )
    edges = join_summary(
        match_keys, id_bounds.filter("a < last"), ["unit", "number"], "inner"
    )

    components = connected_components(
        edges.selectExpr("a", "customer_id AS b").distinct()
    )
    members = _relabel_nodes(
        customer_ids.selectExpr("customer_id", "customer_id AS component"),
        "component",
        components,
    )
    groups = members.groupBy("component").agg(
        F.expr("min(customer_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return join_summary(members, groups, ["component"]).drop("component")
