"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local edges. Nodes shared by several
tasks produce edges between the merged nodes for the next iteration. Roots are chosen by hash, so a
constant fraction of the nodes is eliminated each time and even long chains converge quickly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgermatch.operators.joins import lookup
from ledgermatch.sources.scratch import materialize

# Number of edges a task buffers in memory before merging them.
EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the root node of its ``component``."""
    edges = materialize(edges.toDF("node", "neighbour"))
    parent_mappings = []
    for seed in count():
        roots = materialize(_find_local_roots(edges, seed))
        parents = roots.groupBy("node").agg(
            expr(f"min(struct(xxhash64({seed}, root), root)).root AS component")
        )
        parent_mappings.append(parents)
        root_edges = lookup(roots, parents, "node", "inner").selectExpr(
            "root AS node", "component AS neighbour"
        )
        edges = materialize(
            lookup(root_edges, parents, "node", "inner")
            .selectExpr("component AS node", "neighbour")
            .filter("node != neighbour")
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        relabelled = lookup(parents, labels.toDF("component", "label"), "component")
        labels = materialize(
            relabelled.selectExpr("node", "nvl(label, component) AS component")
        )
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's task-local ``root``. Every task that processes a node emits a row for it."""
    max_edges = EDGES_IN_MEMORY

    def union_find(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        endpoints = pa.concat_arrays(table["node"].chunks + table["neighbour"].chunks)
        encoded = endpoints.dictionary_encode()
        nodes = encoded.dictionary
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate([table["node_hash"], table["neighbour_hash"]])
        hash_order = np.argsort(hashes)
        left, right = np.split(np.argsort(hash_order)[codes], 2)

        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            lower, higher = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes.take(hash_order), "root": nodes.take(hash_order[root])}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield union_find(buffer)
                buffer = []
        if buffer:
            yield union_find(buffer)

    # Rebalancing co-locates most nodes' edges in one task, but splits those of high-degree nodes.
    clustered = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    ).hint("rebalance", "node")
    hashed = clustered.sortWithinPartitions("node").selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash"
            for endpoint in clustered.columns
        ),
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return hashed.mapInArrow(merge_partition, f"node {node_type}, root {node_type}")
