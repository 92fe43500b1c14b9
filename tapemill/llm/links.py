"""Build duplicate clusters from verified pairs without materializing the pairs.

Each task that verifies pairs keeps only a link count per node and a spanning forest. For a thousand
near duplicates it therefore emits a thousand rows instead of half a million pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns
from tapemill.llm.balance import salted_join
from tapemill.operators.components import connected_components, union_components
from tapemill.session import materialize

LINK_COUNT_SCHEMA = "node BIGINT, links BIGINT, neighbor BIGINT"

_COUNTERS_PER_BATCH = 64


class LinkCounter:
    """Tracks link counts and components for `nodes`, each representing `copies` identical items."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._root = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the nodes at these indices pairwise. Add each pair only once across all counters."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._root = union_components(self._root, left, right)

    def columns(self) -> np.ndarray:
        """Return the linked nodes as a matrix with one row per `LINK_COUNT_SCHEMA` column."""
        return np.stack([self._nodes, self._links, self._nodes[self._root]])[
            :, self._links > 0
        ]


def to_link_count_batches(counters: Iterable[LinkCounter]) -> Iterator[pa.RecordBatch]:
    for matrices in batched(map(LinkCounter.columns, counters), _COUNTERS_PER_BATCH):
        yield pa.record_batch(list(np.hstack(matrices)), ["node", "links", "neighbor"])


def assign_duplicate_clusters(
    members: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return (id, n_links, class_id) per member; class_id is its connected component's minimum id.

    members: (id, digest), where identical items share a digest.
    nodes: (digest, node, copies), the minimum id and the member count for each digest.
    link_counts: `LINK_COUNT_SCHEMA` rows for the links between distinct nodes.
    """
    link_counts = materialize(link_counts)
    components = connected_components(link_counts.where("node != neighbor"))
    degrees = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(components.join(degrees, "node"))
    clusters = linked_nodes.groupBy("component").agg(
        *to_named_columns(least="min(node)", size="count(*)")
    )
    linked_nodes = salted_join(
        linked_nodes, materialize(clusters), "component", "size", by="node"
    )
    assignments = nodes.join(linked_nodes, "node", "left").select(
        "digest",
        "copies",
        *to_named_columns(
            n_links="copies - 1 + coalesce(links, 0)", class_id="coalesce(least, node)"
        ),
    )
    resolved = salted_join(
        members, materialize(assignments), "digest", "copies", by="id"
    )
    return resolved.select("id", "n_links", "class_id")
