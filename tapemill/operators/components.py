"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill.functions import to_named_columns
from tapemill.session import materialize

# A task contracts about this many edges at a time, which bounds its memory.
MAX_EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, edges_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label every node in a (node, neighbor) edge list with a representative of its `component`.

    In each iteration, tasks first contract the local components of their edges into star graphs.
    Every node then merges into the lowest-hash node among itself and its neighbors. Rehashing each
    iteration shrinks even a long chain by a constant factor, so the iteration count is logarithmic.
    The edges are read twice, so they should be stored or materialized.
    """
    edges = edges.select("node", "neighbor")
    mappings = []
    node_type = edges.schema["node"].dataType.simpleString()
    while (edge_count := edges.count()) or not mappings:
        ranks = to_named_columns(
            node_rank=f"xxhash64(node, {len(mappings)})",
            neighbor_rank=f"xxhash64(neighbor, {len(mappings)})",
        )
        star_edges = (
            edges.select("*", *ranks)
            .coalesce(edge_count // edges_at_once + 1)
            .mapInArrow(
                lambda batches: map(
                    _contract_to_stars, _coalesce_batches(batches, edges_at_once)
                ),
                f"node {node_type}, neighbor {node_type}",
            )
        )
        mapping = materialize(
            star_edges.select("*", *ranks)
            .groupBy("node")
            .agg(*to_named_columns(component="min_by(neighbor, neighbor_rank)"))
        )
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping, "node")
            .join(mapping.toDF("neighbor", "other"), "neighbor")
            .where("component != other")
            .selectExpr("component AS node", "other AS neighbor")
            .distinct()
        )
    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        labels = prev_mapping.join(
            labels.toDF("component", "root"), "component", "left"
        ).selectExpr("node", "coalesce(root, component) AS component")
    return labels


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (`left`, `right`) pair and return the smallest index in each node's component."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        root = root.copy()
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link each node to the lowest-ranked node of its connected component within the batch."""
    endpoints = pa.concat_arrays([edges["node"], edges["neighbor"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate(
        [edges["node_rank"], edges["neighbor_rank"]]
    )
    nodes = endpoints.dictionary.take(rank_order := np.argsort(ranks))
    root = union_components(
        np.arange(len(nodes)), *np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "neighbor": nodes.take(root)})
