"""Range partitioning for series that are too large for one task.

A bounded sample is used only to choose the split points. No rows are dropped, and results do not
depend on which split points are chosen.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions import array_literal, derive

log = logging.getLogger(__name__)

# A series is split if it exceeds the average row count per core, clamped to these bounds.
TASK_ROWS_SETTING = "spark.tapemill.taskRows"
MIN_TASK_ROWS = 25_000
MAX_TASK_ROWS = 20_000_000

# Slices are hash partitioned, so several small ones per task balance better than one large one.
SLICES_PER_TASK = 4

# The sample is capped at this many narrow rows. With many slices, each gets fewer samples.
MAX_SAMPLE_ROWS = 2**22
SAMPLES_PER_SLICE = 32
MIN_SAMPLES_PER_SLICE = 4


@dataclass(frozen=True)
class Cuts:
    """Split points that partition each oversized series into slices of similar size.

    A series is the rows that share `keys`, sorted ascending by `order`. A split point may fall
    between any two distinct rows, so even one high-volume millisecond can span several slices.

    task_rows: approximate maximum row count of an unsplit series.
    marks: the sorted, distinct sampled rows of the oversized series.
    points: the indices into `marks` at which a new slice starts.
    heavy_copies: whether the duplicates of a single row are enough to fill a slice.
    lendable: SQL predicate for the rows that windows in other slices may need.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    task_rows: int
    marks: pa.Table | None = None
    points: tuple[int, ...] = ()
    heavy_copies: bool = False
    lendable: str = "true"

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        usable: str = "true",
        lendable: str = "true",
        max_task_rows: int = MAX_TASK_ROWS,
        total: int | None = None,
    ) -> "Cuts":
        """Compute split points by sampling the key and order columns of rows matching `usable`.

        Sampling is skipped if `rows` fits in one task. Pass `total` if the row count is already
        known, to avoid counting again.
        """
        keys = tuple(keys)
        order = tuple(order)
        total = rows.count() if total is None else total
        target_rows = compute_rows_per_task(rows.sparkSession, total, max_task_rows)
        slice_rows, samples_per_slice = plan_slices(total, target_rows)
        task_rows = max(target_rows, SLICES_PER_TASK * slice_rows)
        if total <= task_rows:
            return cls(keys, order, task_rows)
        sample = rows.sample(samples_per_slice / slice_rows, seed=0).where(usable)
        sample = sample.selectExpr(
            *_series_position_exprs(rows, keys, order), f"{lendable} AS lendable"
        )
        sampled_rows = _find_oversized_series(
            sample.toArrow(), longer_than=samples_per_slice * SLICES_PER_TASK
        )
        counts = sampled_rows["count_all"].to_numpy()
        points = np.flatnonzero(
            np.diff(np.cumsum(counts) // samples_per_slice, prepend=0)
        )
        has_duplicate_skew = bool((counts >= samples_per_slice).any())
        return cls(
            keys,
            order,
            task_rows,
            sampled_rows,
            tuple(points),
            has_duplicate_skew,
            lendable,
        )

    @property
    def is_cut(self) -> str:
        """SQL predicate that matches rows belonging to a split series."""
        if not self.points:
            return "false"
        hashes = ", ".join(
            f"{value}L" for value in self.marks["series"].unique().to_pylist()
        )
        return f"{_series_hash(self.keys)} IN ({hashes})"

    def assign(self, rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        """Add a `slice` column: 0 for unsplit series, and an ascending positive id otherwise.

        Each slice also gets overlap rows, flagged `borrowed`: copies of at least `before` preceding
        and `after` following rows that match `lendable`. Sampled rows are actual input rows, so an
        overlap spanning that many of them is always wide enough and needs no extra scan to compute.
        """
        if not self.points:
            return derive(rows, slice="0L", borrowed="false")
        points = np.array(self.points)
        slice_starts = {
            "earliest": self._moved(points, after),
            "own": points,
            "latest": self._moved(points, -before),
        }
        bounds = np.unique(list(slice_starts.values()))
        bounds = bounds[(bounds >= 0) & (bounds < self.marks.num_rows)]

        # Target slice ids: one entry for unsplit series, then one per interval between bounds.
        slice_ids = {
            name: [0, *(1 + np.searchsorted(starts, [-1, *bounds], side="right"))]
            for name, starts in slice_starts.items()
        }
        slices_type = "STRUCT<earliest: BIGINT, own: BIGINT, latest: BIGINT>"
        lookup = array_literal(pa.table(slice_ids).to_pylist(), slices_type)
        with_slices = self._locate(rows, bounds).withColumn(
            "slices", F.get(lookup, F.expr("stretch + int(point IS NOT NULL)"))
        )
        overlap_slices = "sequence(slices.earliest, slices.latest)"
        replicated = derive(
            with_slices,
            slice=f"explode(if({self.lendable}, {overlap_slices}, array(slices.own)))",
        )
        return replicated.selectExpr(
            *rows.columns, "slice", "slice != slices.own AS borrowed"
        )

    def _moved(self, points: np.ndarray, offset: int) -> np.ndarray:
        """Shift each split point by `offset` sampled rows that match `lendable`.

        A point gets an out-of-range index if there are too few such rows.
        """
        if offset == 0:
            return points
        eligible_indices = np.flatnonzero(self.marks["lendable"].to_numpy())
        padded_indices = np.concatenate([[-1], eligible_indices, [self.marks.num_rows]])
        return padded_indices.take(
            np.searchsorted(padded_indices, points) + offset, mode="clip"
        )

    def _locate(self, rows: DataFrame, bounds: np.ndarray) -> DataFrame:
        """Add `stretch`, the number of sampled rows at `bounds` that are <= the row's `point`.

        Each level of the binary search is one lookup in an array literal, so it needs no join and
        stays in generated code.
        """
        sort_key = (
            f"struct({', '.join(_series_position_exprs(rows, self.keys, self.order))})"
        )
        rows = derive(rows, point=f"if({self.is_cut}, {sort_key}, NULL)", stretch="0")
        sort_key_type = rows.schema["point"].dataType.simpleString()
        boundary_keys = (
            self.marks.select(["series", *self.order]).take(bounds).to_pylist()
        )
        for height in reversed(range(len(boundary_keys).bit_length())):
            pivots = array_literal(
                boundary_keys[2**height - 1 :: 2 ** (height + 1)], sort_key_type
            )
            branch_bit = F.when(
                F.get(pivots, "stretch") <= F.col("point"), 1
            ).otherwise(0)
            rows = rows.withColumn("stretch", F.shiftleft("stretch", 1) + branch_bit)
        return rows


def compute_rows_per_task(spark: SparkSession, total: int, most: int) -> int:
    """Return the row count above which a group must be split, given `total` input rows."""
    rows_per_core = total // spark.sparkContext.defaultParallelism
    default = min(max(rows_per_core, MIN_TASK_ROWS), most)
    return int(spark.conf.get(TASK_ROWS_SETTING, str(default)))


def plan_slices(total: int, task_rows: int) -> tuple[int, int]:
    """Return the rows per slice and samples per slice for `total` input rows.

    If even the minimum sample would exceed MAX_SAMPLE_ROWS, log a warning and use larger slices
    than `task_rows` implies. With the default limit, this takes five trillion rows.
    """
    target_rows = max(task_rows // SLICES_PER_TASK, 1)
    slice_rows = max(
        target_rows, math.ceil(total * MIN_SAMPLES_PER_SLICE / MAX_SAMPLE_ROWS)
    )
    if slice_rows > target_rows:
        log.warning(
            "%d rows are cut into slices of %d instead of %d",
            total,
            slice_rows,
            target_rows,
        )
    sample_budget = MAX_SAMPLE_ROWS * slice_rows // max(total, 1)
    return slice_rows, min(SAMPLES_PER_SLICE, slice_rows, sample_budget)


def _find_oversized_series(sample: pa.Table, longer_than: int) -> pa.Table:
    """Return sorted distinct rows and their counts for series with over `longer_than` samples."""
    _, series_ids, counts = np.unique(
        sample["series"], return_inverse=True, return_counts=True
    )
    oversized = sample.filter(counts[series_ids] > longer_than)
    distinct = oversized.group_by(sample.column_names).aggregate([([], "count_all")])
    sort_keys = [(name, "ascending") for name in sample.column_names]
    return distinct.sort_by(sort_keys, null_placement="at_start")


def _series_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _series_position_exprs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    """Return SQL for a row's series hash and sort keys, in types that round-trip through JSON."""
    dtypes = dict(rows.dtypes)
    order_exprs = [
        f"unix_micros({c}) AS {c}" if dtypes[c] == "timestamp" else c for c in order
    ]
    return [f"{_series_hash(keys)} AS series", *order_exprs]
