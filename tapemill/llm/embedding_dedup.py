"""Find near-duplicate vectors with an exact epsilon grid order join.

Unit vectors with a cosine similarity of at least `t` are at most `epsilon = sqrt(2 - 2t)` apart,
and projection never increases that distance. Vectors are therefore projected onto their leading
principal axes and sorted by cell in a grid of width epsilon. Intervals of that sequence are joined
recursively, pruning pairs whose bounding boxes are more than epsilon apart. Spark runs the
recursion down to block pairs, and a task continues it within each pair.

Pruning depends on the data: if vectors are spread evenly over many dimensions, no bounding boxes
are far enough apart and every block pair is compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.llm.arrays import (
    bounded,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tapemill.llm.balance import add_prefix_sums, get_shuffle_partitions
from tapemill.llm.links import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    assign_duplicate_clusters,
    to_link_count_batches,
)
from tapemill.session import materialize

# Spark splits an interval of blocks into this many parts at each level of the recursion.
_FANOUT = 16

# Two intervals of at most this many vectors are compared in one matrix product.
LEAF_ROWS = 512

# Maximum number of dimensions used for PCA, which bounds the size of the covariance matrix.
MAX_AXIS_WIDTH = 1024

# Added to the squared pruning distance so that rounding errors cannot drop a matching pair.
_FLOAT_TOLERANCE = 1e-9

_BLOCK_PAIR_KEY = ("low_block", "high_block")


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    grid_axes: int = 8,
    block_rows: int = 8192,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows, returning (vec_id, n_links, component_id, kept) per vector.

    A pair is linked if and only if its double-precision cosine similarity is at least `threshold`;
    identical vectors are always linked. `n_links` counts direct links, `component_id` is the
    minimum id in the connected component, and `kept` marks the vector with that id. A task holds
    two blocks of at most `block_rows` distinct vectors, regardless of how many are similar.

    Vectors that are null, empty or zero, or have a null or non-finite element, are invalid and have
    no links. Vectors of different dimensions are never linked. Rows that share an id are reduced to
    the valid vector with the smallest digest. Rows with a null id are dropped. Empty input returns
    an empty result. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    prepared = materialize(_prepare_vectors(vectors))
    valid = prepared.where("digest IS NOT NULL")
    node_aggs = to_named_columns(
        node="min(id)", copies="count(*)", vector="first(vector)"
    )
    nodes = materialize(valid.groupBy("digest").agg(*node_aggs))

    link_counts = _compute_link_counts(
        nodes.drop("digest"), threshold, grid_axes, block_rows
    )
    clusters = assign_duplicate_clusters(
        valid.select("id", "digest"), nodes.drop("vector"), link_counts
    )
    singletons = prepared.where("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS class_id"
    )
    return clusters.unionByName(singletons).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id = class_id AS kept"
    )


def compute_principal_axes(
    vectors: DataFrame, num_dims: int, num_axes: int
) -> np.ndarray:
    """Return the top principal axes, as columns, of unit vectors resized to `num_dims`."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_dims + 1, num_dims + 1))
        for batch in bounded(batches, sizes=_get_vector_dimensions):
            augmented = np.column_stack(
                [_to_unit_vectors(batch["vector"], num_dims), np.ones(len(batch))]
            )
            sums += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(sums))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": sums.ravel()[flat_indices]}
        )

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "cell BIGINT, moment DOUBLE"
    )
    flat_indices, totals = (
        partial_moments.groupBy("cell").sum("moment").toArrow().columns
    )
    sums = np.zeros((num_dims + 1, num_dims + 1))
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    means = sums[-1, :-1] / sums[-1, -1]
    covariance = sums[:-1, :-1] / sums[-1, -1] - np.outer(means, means)
    return (
        np.linalg.eigh(covariance, UPLO="L").eigenvectors[:, ::-1][:, :num_axes].copy()
    )


def find_candidate_block_pairs(
    boxes: DataFrame, num_blocks: int, axes: int, reach: float
) -> DataFrame:
    """Return the (low_block, high_block) pairs whose `boxes` are within squared distance `reach`.

    The recursion starts with the whole sequence paired with itself. Each level splits both
    intervals of the remaining pairs and prunes subinterval pairs that are too far apart.
    """
    levels = [boxes]
    while _FANOUT ** len(levels) < num_blocks:
        by_parent = levels[-1].groupBy(*to_named_columns(block=f"block DIV {_FANOUT}"))
        levels.append(
            materialize(by_parent.agg(*_bounding_box_aggregates("least", "most", axes)))
        )
    squared_distance_sql = " + ".join(
        f"pow(greatest(0, low_least[{a}] - high_most[{a}], high_least[{a}] - low_most[{a}]), 2)"
        for a in range(axes)
    )
    pairs = boxes.sparkSession.range(1).selectExpr(
        "id AS low_block", "id AS high_block"
    )
    for level in reversed(levels):
        for side in ("low", "high"):
            first_child = F.col(f"{side}_block") * _FANOUT
            children = F.explode(F.sequence(first_child, first_child + _FANOUT - 1))
            side_boxes = level.toDF(f"{side}_block", f"{side}_least", f"{side}_most")
            pairs = pairs.withColumn(f"{side}_block", children).join(
                side_boxes, f"{side}_block"
            )
        pairs = pairs.where("low_block <= high_block").where(
            F.expr(squared_distance_sql) <= reach
        )
        pairs = pairs.select(*_BLOCK_PAIR_KEY)
    return pairs


@dataclass(frozen=True)
class _Interval:
    """A contiguous range of a task's vectors, with the bounding box of their projected points."""

    rows: slice
    least: np.ndarray
    most: np.ndarray
    halves: tuple["_Interval", ...]

    @classmethod
    def of(cls, points: np.ndarray, start: int, stop: int) -> "_Interval":
        middle = (start + stop) // 2
        interval_points = points[start:stop]
        bounds = (
            [(start, middle), (middle, stop)]
            if len(interval_points) > LEAF_ROWS
            else []
        )
        halves = tuple(cls.of(points, *half) for half in bounds)
        return cls(
            slice(start, stop),
            interval_points.min(axis=0),
            interval_points.max(axis=0),
            halves,
        )

    def close_leaves(
        self, other: "_Interval", reach: float
    ) -> Iterator[tuple[slice, slice]]:
        """Yield each pair of leaf intervals within squared distance `reach` exactly once.

        `other` must be this interval or a later one.
        """
        gaps = np.maximum(self.least - other.most, other.least - self.most).clip(min=0)
        if gaps @ gaps > reach or other.rows.stop <= self.rows.start:
            return
        if not self.halves and not other.halves:
            yield self.rows, other.rows
            return
        for half in self.halves or [self]:
            for other_half in other.halves or [other]:
                yield from half.close_leaves(other_half, reach)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row (id, digest, vector) per id; invalid vectors have a null digest."""
    vector = F.col("embedding")
    if dict(vectors.dtypes)["embedding"] != "array<float>":
        vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("low", "high"))
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(
            is_valid, F.struct(digest.alias("digest"), vector.alias("vector"))
        ).alias("content"),
    )
    by_id = (
        rows.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("content").alias("content"))
    )
    return by_id.select("id", "content.*")


def _compute_link_counts(
    nodes: DataFrame, threshold: float, grid_axes: int, block_rows: int
) -> DataFrame:
    spark = nodes.sparkSession
    num_nodes, max_dims = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_nodes:
        return spark.createDataFrame([], LINK_COUNT_SCHEMA)
    reach = 2 - 2 * threshold + _FLOAT_TOLERANCE
    axes = compute_principal_axes(nodes, min(max_dims, MAX_AXIS_WIDTH), grid_axes)
    num_partitions = get_shuffle_partitions(spark)

    # Smaller blocks increase replication, so shrink them only enough to keep every task busy.
    block_rows = min(
        block_rows,
        max(math.ceil(num_nodes / math.sqrt(2 * num_partitions)), 2 * LEAF_ROWS),
    )
    ordered = _assign_grid_blocks(nodes, axes, math.sqrt(reach), block_rows)
    boxes = materialize(
        ordered.groupBy("block").agg(
            *_bounding_box_aggregates("point", "point", axes.shape[1])
        )
    )
    pairs = find_candidate_block_pairs(
        boxes, math.ceil(num_nodes / block_rows), axes.shape[1], reach
    )

    def join_blocks(table: pa.Table) -> pa.Table:
        link_counter = _find_block_links(
            table.sort_by("rank").combine_chunks().to_batches()[0], threshold, reach
        )
        return pa.Table.from_batches(to_link_count_batches([link_counter]))

    return (
        derive(pairs, block="explode(array_distinct(array(low_block, high_block)))")
        .join(ordered.hint("merge"), "block")
        .repartition(num_partitions, *_BLOCK_PAIR_KEY)
        .groupBy(*_BLOCK_PAIR_KEY)
        .applyInArrow(join_blocks, LINK_COUNT_SCHEMA)
    )


def _assign_grid_blocks(
    nodes: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Materialize the nodes with their projected `point`, `rank` in grid order, and `block`."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, sizes=_get_vector_dimensions):
            points = _to_unit_vectors(batch["vector"], len(axes)) @ axes
            offsets = np.arange(len(batch) + 1) * points.shape[1]
            yield batch.append_column(
                "point", build_list_array(offsets, points.ravel())
            )

    projected = nodes.mapInArrow(
        project, f"{nodes.schema.toDDL()}, point ARRAY<DOUBLE>"
    )
    cell = F.transform("point", lambda value: F.floor(value / epsilon))
    with_cells = materialize(projected.withColumn("cell", cell))
    ranked = add_prefix_sums(with_cells, ["cell", "point", "node"], rank=F.lit(1)).rows
    return materialize(derive(ranked.drop("cell"), block=f"rank DIV {block_rows}"))


def _bounding_box_aggregates(min_col: str, max_col: str, axes: int) -> list[Column]:
    return [
        F.array(*(F.min(F.col(min_col)[axis]) for axis in range(axes))).alias("least"),
        F.array(*(F.max(F.col(max_col)[axis]) for axis in range(axes))).alias("most"),
    ]


def _find_block_links(
    rows: pa.RecordBatch, threshold: float, reach: float
) -> LinkCounter:
    """Find links between two blocks, or within a single block. `rows` must be in grid order."""
    link_counter = LinkCounter(rows["node"].to_numpy(), rows["copies"].to_numpy())
    points = rows["point"].flatten().to_numpy().reshape(len(rows), -1)
    lengths = _get_vector_dimensions(rows)
    blocks = rows["block"].to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        low_stop = np.searchsorted(blocks[indices], blocks[0], side="right")
        high_start = np.searchsorted(blocks[indices], blocks[-1])
        if low_stop == 0 or high_start == len(indices):
            continue
        low = _Interval.of(points[indices], 0, low_stop)
        high = _Interval.of(points[indices], high_start, len(indices))
        values, norms = _rescale_vectors(rows["vector"].take(indices))
        vectors_f64 = values.reshape(-1, length)
        unit_vectors_f32 = (vectors_f64 / norms[:, None]).astype(np.float32)

        # Prefilter in float32, lowering the threshold by its error bound to avoid false negatives.
        prefilter_threshold = threshold - (length + 4) * np.finfo(np.float32).eps
        for left_leaf, right_leaf in low.close_leaves(high, reach):
            is_candidate = (
                unit_vectors_f32[left_leaf] @ unit_vectors_f32[right_leaf].T
                >= prefilter_threshold
            )
            if left_leaf == right_leaf:
                is_candidate = np.triu(is_candidate, 1)
            left = left_leaf.start + np.flatnonzero(is_candidate.any(axis=1))
            right = right_leaf.start + np.flatnonzero(is_candidate.any(axis=0))
            cosines = (
                vectors_f64[left]
                @ vectors_f64[right].T
                / np.outer(norms[left], norms[right])
            )
            left_matches, right_matches = np.nonzero(
                (cosines >= threshold) & (left[:, None] < right)
            )
            link_counter.add(indices[left[left_matches]], indices[right[right_matches]])
    return link_counter


def _get_vector_dimensions(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].value_lengths().to_numpy()


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and vector norms, losslessly rescaled so squares cannot overflow."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))
    values = np.ldexp(values, -np.repeat(exponents, lengths))
    return values, np.sqrt(np.add.reduceat(values * values, starts))


def _to_unit_vectors(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Return the unit vectors as a matrix, truncated or zero-padded to `num_dims` columns."""
    lengths = vectors.value_lengths().to_numpy()
    values, norms = _rescale_vectors(vectors)
    value_indices = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.minimum(lengths, num_dims)
    )
    matrix = np.zeros((len(vectors), num_dims))
    matrix[np.arange(num_dims) < lengths[:, None]] = values[value_indices]
    return matrix / norms[:, None]
