"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Compute each text's digest and band hashes in one pass. Identical texts collapse into one node.
2. Shuffle the band hashes without the text. A bucket with multiple nodes is identified by its
   minimum node id, the leader, and buckets with the same leader form a group. Near-duplicates share
   most buckets and so have few leaders: their texts are shuffled a few times, not once per band.
3. Split each group into blocks of bounded size; each pair of blocks is a tile. A task verifies a
   tile's candidate pairs against their full n-gram sets. Each pair is assigned to the group of its
   first matching band, so it is counted exactly once.
4. Merge link counts and spanning forests into clusters, without materializing the pairs.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.llm.arrays import bounded, build_list_array
from tapemill.llm.balance import salted_join, get_shuffle_partitions
from tapemill.llm.columns import PassthroughColumns, sanitize_text
from tapemill.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_duplicate_clusters,
    to_link_count_batches,
)
from tapemill.llm.shingles import Banding, overlaps, hash_shingles, build_shingle_sets
from tapemill.operators.joins import join_lookup
from tapemill.session import materialize

# Target number of n-grams per block. Each text adds a fixed overhead to its n-gram count, which
# also bounds the number of texts per block.
BLOCK_SHINGLES = 2**19
_SHINGLES_PER_TEXT = 2**9

_TILE_KEY = ("leader", "low_block", "high_block")


class _TileMember(NamedTuple):
    """A node in a tile. `leaders` holds each band's bucket leader, or the node's id if unshared."""

    tile: tuple[int, int, int]
    block: int
    node: int
    copies: int
    leaders: list[int]
    shingles: np.ndarray


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    seed: int = 0,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning one row (doc_id, class_id, n_links, kept) per document.

    Two documents are linked if their sets of `n`-word n-grams have a Jaccard similarity of at least
    `threshold`. There are no false positives. Pairs at the threshold are found with probability
    `recall`, and more similar pairs with higher probability. Bucket sizes are not capped. `n_links`
    counts directly linked documents, including exact duplicates. `class_id` is the minimum id in
    the connected component, and `kept` marks the document with that id.

    Words are split on ASCII whitespace and compared without normalization. A text with fewer than
    `n` words is a single n-gram, so null, empty and blank texts are duplicates of each other. Long
    texts are not truncated. Rows that share an id are reduced to the text with the smallest hash.
    Rows with a null id are dropped. Empty input returns an empty result. Other columns are ignored.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    texts = derive(texts.where("id IS NOT NULL"), text_hash="xxhash64(text)")

    signatures = _compute_signatures(texts, n, banding, seed)
    node_aggs = to_named_columns(
        node="min(id)", copies="count(*)", size="first(size)", buckets="first(buckets)"
    )
    nodes = materialize(signatures.groupBy("digest").agg(*node_aggs))

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_iter_tile_members(batches, n), key=lambda member: member.tile)
        return to_link_count_batches(
            _verify_candidate_pairs(list(members), threshold) for _, members in tiles
        )

    tiles = _partition_into_tiles(
        texts, _find_candidates(nodes, banding.bands), block_shingles
    )
    clusters = assign_duplicate_clusters(
        signatures.select("id", "digest"),
        nodes,
        tiles.mapInArrow(verify_tiles, LINK_COUNT_SCHEMA),
    )
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that `jaccard_join` marked as duplicates, preserving all columns.

    Rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    duplicates = materialize(clusters.where("NOT kept").select("doc_id", "kept"))
    passthrough = PassthroughColumns(docs, doc_id=F.col("doc_id").cast("long"))
    return passthrough.unload(
        join_lookup(passthrough.rows, duplicates, ["doc_id"], "left_anti")
    )


def _compute_signatures(
    texts: DataFrame, n: int, banding: Banding, seed: int
) -> DataFrame:
    """Materialize one row (id, digest, size, buckets) per id; `size` is the n-gram count."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            shingles, offsets = hash_shingles(batch["text"], n)
            buckets = banding.buckets(shingles, offsets, seed).ravel()
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "digest": digests,
                    "size": np.diff(offsets),
                    "buckets": build_list_array(
                        np.arange(len(batch) + 1) * banding.bands, buckets
                    ),
                }
            )

    schema = (
        "id BIGINT, text_hash BIGINT, digest BINARY, size BIGINT, buckets ARRAY<BIGINT>"
    )
    signature_agg = F.min_by(F.struct("digest", "size", "buckets"), "text_hash").alias(
        "signature"
    )
    by_id = texts.mapInArrow(hash_batches, schema).groupBy("id").agg(signature_agg)
    return materialize(by_id.select("id", "signature.*"))


def _find_candidates(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Materialize (node, copies, size, leaders) for nodes that share at least one bucket."""
    entries = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        *to_named_columns(leader="min(node)", members="count(*)")
    )
    collisions = join_lookup(
        entries, materialize(buckets.where("members > 1")), ["bucket"]
    )
    by_band_sql = "map_from_entries(collect_list(struct(band, leader)))"
    leaders_sql = f"transform(sequence(0, {num_bands - 1}), band -> coalesce(by_band[band], node))"
    return materialize(
        collisions.groupBy("node")
        .agg(*to_named_columns(by_band=by_band_sql))
        .join(nodes, "node")
        .select("node", "copies", "size", *to_named_columns(leaders=leaders_sql))
    )


def _partition_into_tiles(
    texts: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Return one row per candidate and tile, with its text, partitioned and sorted by tile."""
    memberships = derive(candidates, leader="explode(array_distinct(leaders))")
    num_blocks_sql = f"ceil(sum(size + {_SHINGLES_PER_TEXT}) / {block_shingles})"
    groups = memberships.groupBy("leader").agg(
        *to_named_columns(
            members="count(*)", blocks=f"least({num_blocks_sql}, count(*))"
        )
    )
    groups = materialize(groups.where("members > 1"))
    group_members = salted_join(memberships, groups, "leader", "members", by="node")

    candidate_texts = join_lookup(
        texts, candidates.selectExpr("node AS id"), ["id"], "left_semi"
    )
    candidate_texts = candidate_texts.groupBy(F.col("id").alias("node")).agg(
        *to_named_columns(text="min_by(text, text_hash)")
    )
    paired = derive(
        group_members.join(candidate_texts.hint("merge"), "node"),
        block="pmod(xxhash64(node, leader), blocks)",
        other="explode(sequence(0, blocks - 1))",
    )
    return (
        derive(
            paired, low_block="least(block, other)", high_block="greatest(block, other)"
        )
        .select(*_TILE_KEY, "block", "node", "copies", "leaders", "text")
        .repartition(get_shuffle_partitions(texts.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[_TileMember]:
    for batch in bounded(batches):
        tiles = zip(*(batch[name].to_pylist() for name in _TILE_KEY))
        member_columns = (
            batch[name].to_pylist() for name in ("block", "node", "copies", "leaders")
        )
        yield from map(
            _TileMember, tiles, *member_columns, build_shingle_sets(batch["text"], n)
        )


def _verify_candidate_pairs(
    members: list[_TileMember], threshold: float
) -> LinkCounter:
    tiles, blocks, nodes, copies, leaders, shingle_sets = zip(*members)
    link_counter = LinkCounter(np.array(nodes), np.array(copies))
    left, right = _get_tile_pairs(tiles[0], np.array(blocks), np.array(leaders))
    if len(left):
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = overlaps(shingle_sets)[left, right]
        is_match = (
            intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
            >= threshold
        )
        link_counter.add(left[is_match], right[is_match])
    return link_counter


def _get_tile_pairs(
    tile: tuple[int, int, int], blocks: np.ndarray, leaders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs across the tile's blocks whose first shared bucket belongs to its leader."""
    leader, low_block, high_block = tile
    order_key = np.arange(len(blocks)) if low_block == high_block else blocks
    unassigned = order_key[:, None] < order_key
    in_tile = np.zeros_like(unassigned)
    for band_leaders in np.ascontiguousarray(leaders.T):
        collisions = unassigned & (band_leaders[:, None] == band_leaders)
        in_tile |= collisions & (band_leaders == leader)
        unassigned ^= collisions
    return np.nonzero(in_tile)
