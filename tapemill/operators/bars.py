"""Time bar operators: tick aggregation, resampling, gap filling and changelog revisions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.market import is_finite, finite_or_null, is_positive
from tapemill.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    floor_to_multiple,
    time_bucket_start,
    utc_date,
)
from tapemill.operators.series import Series, running_sum
from tapemill.operators.slots import TimeBuckets
from tapemill.schemas import BAR_KEY, MEASURES

IS_PRICED_TICK = f"symbol IS NOT NULL AND {is_finite('price')}"
HAS_BAR_KEY = "timestamp IS NOT NULL AND symbol IS NOT NULL"


def tick_ohlc_aggregates(order: str) -> dict[str, str]:
    """Return OHLC aggregate expressions for ticks ordered by `order`."""
    return {
        "open": f"min_by(price, {order})",
        "high": "max(price)",
        "low": "min(price)",
        "close": f"max_by(price, {order})",
    }


def bar_ohlc_aggregates(order: str) -> dict[str, str]:
    """Return OHLC aggregate expressions for rolling up bars ordered by `order`."""
    return {
        "open": f"min_by(open, {order})",
        "high": "max(high)",
        "low": "min(low)",
        "close": f"max_by(close, {order})",
    }


def build_bars(
    ticks: DataFrame, width: timedelta = MINUTE, order: str = "trade_time"
) -> DataFrame:
    """Aggregate ticks with a finite price into one bar per symbol and time bucket.

    Bars are timestamped with the bucket start. `order` determines the opening and closing ticks:
    'trade_time' or 'arrival'.
    """
    buckets = TimeBuckets(width)
    ohlc_by_order = {
        "trade_time": buckets.prices(),
        "arrival": tick_ohlc_aggregates("seq"),
    }
    if order not in ohlc_by_order:
        raise ValueError(f"order must be one of {sorted(ohlc_by_order)}, not {order!r}")
    return (
        buckets.assign(ticks.where(IS_PRICED_TICK))
        .groupBy(*BAR_KEY)
        .agg(
            *to_named_columns(
                **ohlc_by_order[order], volume="sum(volume)", tick_count="count(*)"
            )
        )
    )


def build_archive_bars(ticks: DataFrame) -> DataFrame:
    """Build hourly bars that count every tick, including those without a symbol or a finite price.

    `first_rank` and `last_rank` record the sort order of the opening and closing ticks, so that
    partial bars for the same hour can be merged.
    """
    buckets = TimeBuckets(HOUR)
    return (
        buckets.assign(
            derive(ticks, price=finite_or_null("price")), ranked="price IS NOT NULL"
        )
        .groupBy("symbol", *to_named_columns(hour_start="timestamp"))
        .agg(
            *to_named_columns(
                tick_count="count(*)", **buckets.prices(), volume="sum(volume)"
            ),
            *to_named_columns(**buckets.end_ranks()),
        )
    )


def resample_bars(
    bars: DataFrame, widths_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Resample bars whose measures are all finite to every given width in a single shuffle."""
    widths = ", ".join(str(int(width)) for width in widths_minutes)
    bucket_start = floor_to_multiple(
        "unix_micros(timestamp)", f"width_minutes * {to_micros(MINUTE)}L"
    )
    exploded = derive(
        bars.where(is_finite(*MEASURES)), width_minutes=f"explode(array({widths}))"
    )
    return (
        derive(
            exploded,
            bar_time="timestamp",
            timestamp=f"timestamp_micros({bucket_start})",
        )
        .groupBy("width_minutes", *BAR_KEY)
        .agg(
            *to_named_columns(
                **bar_ohlc_aggregates("bar_time"),
                volume="sum(volume)",
                bar_count="count(*)",
            )
        )
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Fill in missing minutes between each symbol's first and last bar of each UTC date.

    Added bars forward-fill the previous close and have zero volume. Only minute-aligned bars are
    used, so a window partition holds at most 1,440 rows.
    """
    aligned_bars = bars.where(
        f"{is_finite('close')} AND timestamp = {time_bucket_start('timestamp', MINUTE)}"
    )
    window = f"OVER (PARTITION BY symbol, {utc_date('timestamp')} ORDER BY timestamp)"
    gap = micros_between("timestamp", f"lead(timestamp) {window}")
    spans = derive(aligned_bars, minutes=f"coalesce({gap} div {to_micros(MINUTE)}, 1)")
    return derive(spans, step="explode(sequence(0L, minutes - 1))").select(
        *to_named_columns(
            timestamp=f"timestamp_micros(unix_micros(timestamp) + step * {to_micros(MINUTE)})",
            symbol="symbol",
            open="if(step = 0, open, close)",
            high="if(step = 0, high, close)",
            low="if(step = 0, low, close)",
            close="close",
            volume="if(step = 0, volume, 0)",
            filled="step > 0",
        )
    )


def compute_bar_returns(bars: DataFrame) -> DataFrame:
    """Compute the open-to-close log return of each bar with a positive open and close."""
    valid_bars = bars.where(is_positive("open", "close"))
    return valid_bars.selectExpr(
        "symbol", "timestamp", "ln(close / open) AS bar_return"
    )


def get_latest_versions(updates: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the update with the highest update_id for each bar key, preserving null values."""
    latest_exprs = {
        measure: f"max_by({measure}, update_id)"
        for measure in (*MEASURES, *extra_columns)
    }
    return (
        updates.where(HAS_BAR_KEY)
        .groupBy(*BAR_KEY)
        .agg(*to_named_columns(**latest_exprs))
    )


def build_revision_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per bar version, with its validity range in update ids."""
    series = Series.of(updates, BAR_KEY, ["update_id"], HAS_BAR_KEY)
    bar_struct = f"struct({', '.join(MEASURES)})"
    with_changes = series.rolling(
        before=1,
        after=1,
        changed=f"NOT lag({bar_struct}) {series.over()} <=> {bar_struct}",
        next_id=f"lead(update_id) {series.over()}",
    )
    versioned = with_changes.running(version_number=running_sum("int(changed)")).rows
    return versioned.groupBy(*BAR_KEY, "version_number").agg(
        *to_named_columns(
            **{measure: f"min_by({measure}, update_id)" for measure in MEASURES}
        ),
        *to_named_columns(
            valid_from_id="min(update_id)", valid_to_id="max_by(next_id, update_id)"
        ),
    )
