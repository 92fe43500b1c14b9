"""Window functions over ordered series of any length.

A standard window partitioned by `symbol` processes a symbol's entire history in one task. This
module splits long series into slices and makes each slice its own window partition. Each slice
receives the overlap rows or running totals it needs from other slices, so results match those of
a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.operators.cuts import MAX_TASK_ROWS, Cuts


class RunningAggregate(NamedTuple):
    """A running aggregate of `value`, with SQL templates for its window, slice and merge stages."""

    value: str
    over_window: str
    over_slice: str
    combined: str
    counts_copies: bool = False


def running_sum(value: str) -> RunningAggregate:
    merge_template = "coalesce({earlier} + {own}, {earlier}, {own})"
    return RunningAggregate(
        value, "sum({value})", "sum({value})", merge_template, counts_copies=True
    )


def running_max(value: str) -> RunningAggregate:
    return RunningAggregate(
        value, "max({value})", "max({value})", "greatest({earlier}, {own})"
    )


def running_last(value: str) -> RunningAggregate:
    """Return a running aggregate for the last non-null value."""
    slice_template = "max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", slice_template, "coalesce({own}, {earlier})"
    )


@dataclass(frozen=True)
class Slices:
    """Rows labelled with their `slice`. Window functions over them share one shuffle and sort."""

    labelled: DataFrame
    cuts: Cuts
    has_copies: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.with_lags()

    @property
    def keys(self) -> list[str]:
        return ["slice", *self.cuts.keys]

    def where(self, condition: str) -> "Slices":
        return replace(self, labelled=self.labelled.where(condition))

    def derive(self, **expressions: str) -> "Slices":
        return replace(self, labelled=derive(self.labelled, **expressions))

    def with_lags(self, **columns: str) -> DataFrame:
        """Return the rows with a per-slice lag column for each `name=source_column` argument.

        The first row in a run of duplicates has the correct lag, so one window also deduplicates.
        """
        over_clause = _build_over_clause(self.keys, self.cuts.order)
        lags = {
            name: f"lag({column}) {over_clause}" for name, column in columns.items()
        }
        if not self.has_copies:
            return derive(self.labelled, **lags)
        is_duplicate = " AND ".join(
            f"lag({column}) {over_clause} <=> {column}" for column in self.cuts.order
        )
        return (
            derive(self.labelled, **lags, is_copy=is_duplicate)
            .where("NOT is_copy")
            .drop("is_copy")
        )

    def running(self, inclusive: bool = True, **measures: RunningAggregate) -> "Slices":
        """Add cumulative aggregates over each series, including the current row if `inclusive`."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {_format_frame_bound(0 if inclusive else -1)}"
        over_clause = _build_over_clause(self.keys, self.cuts.order, frame)
        window_exprs = {
            n: f"{m.over_window.format(value=m.value)} {over_clause}"
            for n, m in measures.items()
        }
        df = derive(self.rows, **window_exprs)
        if self.cuts.points:
            # Safe to broadcast: one row per slice of a split series, at most two per split point.
            joined = df.join(F.broadcast(self._earlier(measures)), self.keys, "left")
            merge_exprs = {
                name: measure.combined.format(earlier=f"earlier_{name}", own=name)
                for name, measure in measures.items()
            }
            df = derive(joined, **merge_exprs).select(df.columns)
        return Slices(df, self.cuts)

    def _earlier(self, measures: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice, aggregate each measure over all preceding slices."""
        sort_key = f"struct({', '.join(self.cuts.order)})"
        slice_exprs = {
            n: m.over_slice.format(value=m.value, order=sort_key)
            for n, m in measures.items()
        }
        over_clause = _build_over_clause(
            self.cuts.keys,
            ["slice"],
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        )
        prefix_exprs = {
            f"earlier_{name}": f"{measure.over_window.format(value=name)} {over_clause}"
            for name, measure in measures.items()
        }
        df = (
            self.rows
            if any(m.counts_copies for m in measures.values())
            else self.labelled
        )
        slice_totals = (
            df.where(self.cuts.is_cut)
            .groupBy(self.keys)
            .agg(*to_named_columns(**slice_exprs))
        )
        return slice_totals.select(*self.keys, *to_named_columns(**prefix_exprs))


@dataclass(frozen=True)
class Series:
    """Rows grouped by key and ordered within each group, with their computed split points."""

    source: DataFrame
    cuts: Cuts
    has_copies: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_filter: str = "true",
        lendable: str = "true",
        max_task_rows: int = MAX_TASK_ROWS,
        total: int | None = None,
    ) -> "Series":
        """Build a series from rows matching `row_filter`. `df` is rescanned and must not change.

        If windows read only some neighbouring rows, the `lendable` predicate selects them. Pass the
        row count of `df` as `total`, if known, to save a scan.
        """
        cuts = Cuts.measure(
            df, keys, order_by, row_filter, lendable, max_task_rows, total
        )
        return cls(df.where(row_filter), cuts)

    def over(self, start: int | None = None, end: int = 0) -> str:
        """Return the OVER clause for `rolling`, with an optional frame of row offsets."""
        frame = (
            ""
            if start is None
            else f"ROWS BETWEEN {_format_frame_bound(start)} AND {_format_frame_bound(end)}"
        )
        return _build_over_clause(["slice", *self.cuts.keys], self.cuts.order, frame)

    def over_history(self) -> str:
        """Return the OVER clause for a slice up to the current row, including overlap rows."""
        return _build_over_clause(
            ["slice", *self.cuts.keys], self.cuts.order, "ROWS UNBOUNDED PRECEDING"
        )

    def derive(self, **expressions: str) -> "Series":
        return replace(self, source=derive(self.source, **expressions))

    def distinct(self) -> "Series":
        """Deduplicate rows on the key and ordering columns.

        Deduplication is normally deferred to reuse the next window's sort. If one row has enough
        duplicates to fill a slice, they are dropped by aggregation before the shuffle instead.
        """
        if self.cuts.heavy_copies:
            dedup_columns = [*self.cuts.keys, *self.cuts.order]
            return replace(self, source=self.source.dropDuplicates(dedup_columns))
        return replace(self, has_copies=True)

    def sliced(self) -> Slices:
        return Slices(
            self.cuts.assign(self.source).drop("borrowed"), self.cuts, self.has_copies
        )

    def rolling(self, before: int = 0, after: int = 0, **expressions: str) -> Slices:
        """Add window expressions that read up to `before` preceding and `after` following rows."""
        return self._trimmed(derive(self._padded(before, after).rows, **expressions))

    def previous(self, **columns: str) -> Slices:
        """Add a lag column for each `name=source_column` argument."""
        return self._trimmed(self._padded(before=1).with_lags(**columns))

    def running(self, inclusive: bool = True, **measures: RunningAggregate) -> Slices:
        """See `Slices.running`. The keys must not be null."""
        return self.sliced().running(inclusive, **measures)

    def _padded(self, before: int = 0, after: int = 0) -> Slices:
        return Slices(
            self.cuts.assign(self.source, before, after), self.cuts, self.has_copies
        )

    def _trimmed(self, padded: DataFrame) -> Slices:
        return Slices(padded.where("NOT borrowed").drop("borrowed"), self.cuts)


def build_tick_series(
    ticks: DataFrame,
    row_filter: str,
    keys: Sequence[str] = ("symbol",),
    max_task_rows: int = MAX_TASK_ROWS,
) -> Series:
    """Build a deduplicated series of each symbol's matching trades in event-time order."""
    order_by = ["event_time", "seq"]
    row_filter = f"symbol IS NOT NULL AND {row_filter}"
    return Series.of(
        ticks, keys, order_by, row_filter, max_task_rows=max_task_rows
    ).distinct()


def build_bar_series(
    bars: DataFrame,
    row_filter: str,
    keys: Sequence[str] = ("symbol",),
    max_task_rows: int = MAX_TASK_ROWS,
) -> Series:
    """Build a series of each symbol's matching bars in timestamp order."""
    return Series.of(bars, keys, ["timestamp"], row_filter, max_task_rows=max_task_rows)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str, total: int | None = None
) -> DataFrame:
    """Add a 1-based row number in ascending `order_by` order, without a single-partition sort.

    The rows are counted first unless `total` is provided.
    """
    series = Series.of(df, [], order_by, total=total)
    return series.running(**{output_column: running_sum("1L")}).rows.drop("slice")


def _build_over_clause(
    keys: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)} {frame})"


def _format_frame_bound(offset: int) -> str:
    return (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        if offset
        else "CURRENT ROW"
    )
