"""Distributed connected components for graphs of any size, fastest when most edges link nearby node IDs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, collect_set, explode, size

from sightmill.operators.arrow import portable
from sightmill.operators.relational import (
    checkpoint_rows,
    checkpoint_and_count,
    null_safe_join,
)

EDGES_PER_CHUNK = 2_000_000


def find_component_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``num_nodes`` - 1 to the smallest node in their component, given a 2 x n edge array."""
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _compute_batch_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.stack([edges["low"], edges["high"]]), return_inverse=True
    )
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[find_component_roots(len(nodes), endpoints.reshape(2, -1))],
        }
    )


def _compute_local_roots(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Compute the local ``root`` of each ``node`` in every edge chunk that contains it, without a shuffle."""

    @portable
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                num_edges += len(chunk[-1])
                if num_edges >= chunk_edges:
                    yield _compute_batch_roots(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield _compute_batch_roots(chunk)

    return edges.select("low", "high").mapInArrow(
        process_partition, "node bigint, root bigint"
    )


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` of the (``low``, ``high``) edges with the smallest node in its component as ``root``.

    Edges are range-partitioned into chunks of about ``chunk_edges``, and each chunk is solved independently. Nodes
    shared between chunks link the local components into a much smaller graph, which is solved recursively. A chain
    of nearby IDs shrinks by a factor of the chunk size per pass, regardless of the session's partition count. No
    task holds more than a few chunks of edges, regardless of component size.
    """
    return _solve(*checkpoint_and_count(edges), chunk_edges)


def _solve(edges: DataFrame, count: int, chunk_edges: int) -> DataFrame:
    if count <= chunk_edges:
        return _compute_local_roots(edges.coalesce(1), chunk_edges)
    partitioned_df = edges.repartitionByRange(
        math.ceil(count / chunk_edges), "high", "low"
    ).sortWithinPartitions("high", "low")
    # Range boundaries are sampled, so allow headroom to solve a slightly oversized partition as one chunk.
    grouped_by_node = checkpoint_rows(
        _compute_local_roots(partitioned_df, 2 * chunk_edges)
    ).groupBy("node")
    shared_nodes_df = grouped_by_node.agg(collect_set("root").alias("roots")).where(
        size("roots") > 1
    )
    root_edges_df, root_edge_count = checkpoint_and_count(
        shared_nodes_df.select(
            array_min("roots").alias("low"), explode("roots").alias("high")
        )
        .where("low < high")
        .distinct()
    )
    local_roots_df = grouped_by_node.agg(F.min("root").alias("root"))
    if not root_edge_count:
        return local_roots_df
    merged_roots_df = _solve(root_edges_df, root_edge_count, chunk_edges).toDF(
        "root", "merged_root"
    )
    return null_safe_join(local_roots_df, merged_roots_df, ["root"], "left").select(
        "node", coalesce("merged_root", "root").alias("root")
    )
