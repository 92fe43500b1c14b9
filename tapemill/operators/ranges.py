"""Tick aggregates over many overlapping time ranges, without a range join against raw ticks."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    to_micros,
    floor_to_multiple,
)
from tapemill.operators.bars import bar_ohlc_aggregates
from tapemill.operators.cuts import (
    MAX_TASK_ROWS,
    SLICES_PER_TASK,
    compute_rows_per_task,
)
from tapemill.operators.joins import join_lookup
from tapemill.operators.slots import TimeBuckets
from tapemill.session import materialize, run_concurrently

# Widths of the pre-aggregated time buckets; each evenly divides the next.
_BUCKET_WIDTHS_MICROS = [
    to_micros(width) for width in (MICROSECOND, SECOND, MINUTE, HOUR, DAY)
]

# Sentinel beyond any valid timestamp. Day-aligned so that an unbounded end never splits a bucket.
_UNBOUNDED_MICROS = 50_000_000 * to_micros(DAY)

_TICK_AGGREGATES = {
    "volume": "sum(volume)",
    "tick_count": "count(*)",
    "last_time": "max(event_time)",
}


def summarize_ranges(
    ranges: DataFrame, ticks: DataFrame, *id_columns: str
) -> DataFrame:
    """Compute tick count, OHLC, volume and last_time for each row of `ranges`.

    A range covers one symbol from range_from to range_to, inclusive; null means unbounded. Ticks
    are pre-aggregated into microsecond, second, minute, hour and day buckets. Each range is
    decomposed into the widest buckets that fit, so its cost does not grow with its tick count.
    """
    bounds = ranges.select(
        *id_columns,
        "symbol",
        *to_named_columns(
            first=f"coalesce(unix_micros(range_from), {-_UNBOUNDED_MICROS})",
            stop=f"coalesce(unix_micros(range_to) + 1, {_UNBOUNDED_MICROS})",
        ),
    )
    parent_cases = " ".join(
        f"WHEN {width} THEN {floor_to_multiple('start', parent_width)}"
        for width, parent_width in pairwise(_BUCKET_WIDTHS_MICROS)
    )
    salt_counts, fine_buckets = run_concurrently(
        ranges.sparkSession,
        lambda: _get_symbol_salt_counts(bounds),
        lambda: _aggregate_fine_buckets(ticks, bounds),
    )
    # A symbol's few hour and day buckets are hot join keys, so replicate them across its salts.
    num_salts = f"if(width >= {to_micros(HOUR)}, coalesce(salts, 1), 1)"
    buckets = derive(
        _aggregate_coarse_buckets(
            join_lookup(ticks, salt_counts, ["symbol"])
        ).unionByName(fine_buckets, allowMissingColumns=True),
        parent=f"CASE width {parent_cases} ELSE 0 END",
        salt=f"explode(sequence(0, {num_salts} - 1))",
    )
    segments = derive(
        _pieces(join_lookup(bounds, salt_counts, ["symbol"], "left")),
        salt=f"pmod(xxhash64({', '.join(id_columns)}), {num_salts})",
    )
    join_condition = F.expr("""
        piece.parent = cell.parent AND piece.width = cell.width AND piece.symbol = cell.symbol
        AND piece.salt = cell.salt
        AND cell.start >= piece.first AND cell.start + cell.width <= piece.stop""")
    joined = segments.alias("piece").join(buckets.alias("cell"), join_condition, "left")
    return joined.groupBy(*id_columns).agg(
        *to_named_columns(tick_count="coalesce(sum(tick_count), 0)"),
        *to_named_columns(
            **bar_ohlc_aggregates("start"),
            volume="sum(volume)",
            last_time="max(last_time)",
        ),
    )


def _get_symbol_salt_counts(bounds: DataFrame) -> DataFrame:
    """Return each requested symbol with a `salts` count proportional to its number of ranges."""
    ranges_per_salt = (
        compute_rows_per_task(bounds.sparkSession, bounds.count(), MAX_TASK_ROWS)
        // SLICES_PER_TASK
        + 1
    )
    return materialize(
        bounds.groupBy("symbol").agg(
            *to_named_columns(salts=f"ceil(count(*) / {ranges_per_salt})")
        )
    )


def _aggregate_coarse_buckets(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into minute, hour and day buckets."""
    widths = ", ".join(f"{to_micros(width)}L" for width in (MINUTE, HOUR, DAY))
    minute_buckets = TimeBuckets(MINUTE)
    bucket_start = floor_to_multiple("unix_micros(timestamp)", "width")
    minute_bars = (
        minute_buckets.assign(ticks)
        .groupBy("symbol", "salts", "timestamp")
        .agg(*to_named_columns(**minute_buckets.prices(), **_TICK_AGGREGATES))
    )
    return (
        derive(minute_bars, width=f"explode(array({widths}))")
        .groupBy("symbol", "salts", "width", *to_named_columns(start=bucket_start))
        .agg(
            *to_named_columns(**bar_ohlc_aggregates("timestamp"), volume="sum(volume)"),
            *to_named_columns(tick_count="sum(tick_count)", last_time="max(last_time)"),
        )
    )


def _aggregate_fine_buckets(ticks: DataFrame, bounds: DataFrame) -> DataFrame:
    """Aggregate by second in range-boundary minutes, and by microsecond in boundary seconds."""
    second_of_minute = f"int(pmod(moment, {to_micros(MINUTE)}) div {to_micros(SECOND)})"
    minute_start = floor_to_multiple("moment", to_micros(MINUTE))
    boundary_minutes = materialize(
        derive(bounds, moment="explode(array(first, stop))")
        .groupBy("symbol", *to_named_columns(minute=minute_start))
        .agg(
            *to_named_columns(
                split_seconds=f"bit_or(shiftleft(1L, {second_of_minute}))"
            )
        )
    )
    ticks_with_micros = derive(ticks, moment="unix_micros(event_time)")
    boundary_ticks = join_lookup(
        derive(ticks_with_micros, minute=minute_start),
        boundary_minutes,
        ["symbol", "minute"],
    )
    second_buckets = TimeBuckets(SECOND)
    second_width = f"{to_micros(SECOND)}L"
    widths = f"if(bit_get(split_seconds, {second_of_minute}) = 1, array({second_width}, 1L), array({second_width}))"
    return (
        derive(second_buckets.assign(boundary_ticks), width=f"explode({widths})")
        .groupBy(
            "symbol",
            "width",
            *to_named_columns(start=floor_to_multiple("moment", "width")),
        )
        .agg(*to_named_columns(**second_buckets.prices(), **_TICK_AGGREGATES))
    )


def _pieces(bounds: DataFrame) -> DataFrame:
    """Return the parent buckets each range [first, stop) partly covers, at most two per width."""
    width_pairs = pairwise([*_BUCKET_WIDTHS_MICROS, 0])
    widths = ", ".join(
        f"struct({width}L AS width, {parent_width}L AS span)"
        for width, parent_width in width_pairs
    )
    boundary_parents = f"array_distinct(array({floor_to_multiple('first', 'span')}, {floor_to_multiple('stop', 'span')}))"
    segments = bounds.selectExpr("*", f"inline(array({widths}))")
    segments = derive(
        segments, parent=f"explode(if(span = 0, array(0L), {boundary_parents}))"
    )
    overlap = "least(stop, parent + span) - greatest(first, parent)"
    return segments.where(f"span = 0 OR {overlap} BETWEEN width AND span - 1")
