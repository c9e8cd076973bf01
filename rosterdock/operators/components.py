"""Connected components for graphs of any diameter and node degree.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each iteration merges every node into its neighbor with the lowest random priority, which shrinks the graph by a
constant factor, so the iteration count is logarithmic in the component size. Each task first contracts the edges
in its own partition locally, which usually leaves little work for the distributed step.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.operators.groups import join_lookup
from rosterdock.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BATCH = 500_000


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-priority node reachable through these edges alone."""
    endpoints = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    by_priority = np.argsort(priority)
    a, b = np.split(np.argsort(by_priority)[codes], 2)

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    roots = by_priority[parent]
    return pa.record_batch(
        {
            "node": nodes.take(by_priority),
            "root": nodes.take(roots),
            "priority": priority[roots],
        }
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield _find_local_roots(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_roots(pa.Table.from_batches(buffer))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    lookup_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_leader")
    )
    return (
        join_lookup(df, lookup_df, [column], "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``a``-``b`` edges with its ``component``, identified by an arbitrary member node."""
    node_type = edges.schema["a"].dataType.simpleString()
    label_stack = []
    for iteration in count():
        prioritized_edges = edges.withColumns(
            {
                f"{endpoint}_priority": F.xxhash64(F.lit(iteration), endpoint)
                for endpoint in "ab"
            }
        )
        local_roots = materialize(
            prioritized_edges.mapInArrow(
                _contract_edges, f"node {node_type}, root {node_type}, priority long"
            )
        )
        labels = local_roots.groupBy("node").agg(
            F.min_by("root", F.struct("priority", "root")).alias("component")
        )
        label_stack.append(labels)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(local_roots.filter("node <> root"), "node", labels),
            "root",
            labels,
        )
        edges = materialize(
            contracted_edges.filter("node <> root")
            .select(
                F.least("node", "root").alias("a"),
                F.greatest("node", "root").alias("b"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    components = label_stack.pop()
    while label_stack:
        components = _relabel_nodes(label_stack.pop(), "component", components)
    return components
