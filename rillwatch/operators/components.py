"""Connected components by contraction (after Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the member of its closed neighborhood with the lowest hash.
This shrinks any graph by a constant factor, including long chains, using only aggregations and
joins. Once the remaining edges fit in a single task, union-find computes the final components.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from rillwatch.operators.ordering import slice_rows
from rillwatch.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges ``(a, b)`` between distinct bigint nodes.

    Component labels are arbitrary. Two nodes share a label if and only if they are connected.
    """
    max_edges_per_task = slice_rows(edges.sparkSession)
    edges = materialize(edges.select("a", "b"))
    merge_maps = []
    for iteration in count():
        if edges.count() <= max_edges_per_task:
            break
        merge_maps.append(materialize(_merge_targets(edges, iteration)))
        edges = materialize(_contract_edges(edges, merge_maps[-1]))

    labels = edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    for merge_map in reversed(merge_maps):
        joined = merge_map.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "target").alias("component"))
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = explode(array("a", "b"))
    closed_neighborhoods = edges.withColumn("node", endpoints).withColumn(
        "near", endpoints
    )
    priority = xxhash64(lit(seed), "near")
    return closed_neighborhoods.groupBy("node").agg(
        min_by("near", priority).alias("target")
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    return (
        edges.join(merge_map.toDF("a", "from"), "a")
        .join(merge_map.toDF("b", "to"), "b")
        .filter(col("from") != col("to"))
        .select(least("from", "to").alias("a"), greatest("from", "to").alias("b"))
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    columns = {
        "node": list(parents),
        "component": [find_root(node) for node in parents],
    }
    yield pa.record_batch(
        {name: pa.array(nodes, pa.int64()) for name, nodes in columns.items()}
    )
