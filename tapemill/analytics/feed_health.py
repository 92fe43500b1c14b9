"""Feed and topic health metrics: schema drift, coverage, offset gaps, latency and late data."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    instant,
    to_micros,
    shift_timestamp,
    time_bucket_start,
)
from tapemill.operators.frames import count_frame_fields
from tapemill.operators.joins import join_lookup
from tapemill.operators.series import Series, running_max, running_sum
from tapemill.session import materialize


def detect_schema_drift(frames: DataFrame) -> DataFrame:
    """Report counts and first/last seen times for each field and JSON type in the feed."""
    return (
        count_frame_fields(frames)
        .groupBy("scope", "field_name", "json_type")
        .agg(
            *to_named_columns(occurrences="sum(occurrences)", frame_count="count(*)"),
            *to_named_columns(
                first_seen="min(received_at)", last_seen="max(received_at)"
            ),
        )
    )


def filter_subscribed_ticks(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return ticks for symbols that at least one connection subscribed to."""
    symbols = materialize(subscriptions.select("symbol").distinct())
    return join_lookup(ticks, symbols, ["symbol"], "left_semi").select(ticks.columns)


def compute_subscription_coverage(
    subscriptions: DataFrame,
    ticks: DataFrame,
    now: datetime,
    stale_after: timedelta = MINUTE,
) -> DataFrame:
    """Classify each subscribed or traded symbol as 'unsubscribed', 'silent', 'live' or 'stale'."""
    connection_counts = subscriptions.groupBy("symbol").agg(
        *to_named_columns(connections="count(DISTINCT connection_id)")
    )
    tick_stats = ticks.groupBy("symbol").agg(
        *to_named_columns(tick_count="count(*)", last_time="max(event_time)")
    )
    status_expr = f"""
        CASE WHEN connections IS NULL THEN 'unsubscribed'
             WHEN tick_count IS NULL THEN 'silent'
             WHEN last_time > {instant(now - stale_after)} THEN 'live'
             ELSE 'stale' END"""
    coverage = connection_counts.join(tick_stats, "symbol", "full").where(
        "symbol IS NOT NULL"
    )
    return derive(coverage, status=status_expr).fillna(0, ["connections", "tick_count"])


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    series = Series.of(records.drop("payload"), ["partition_id"], ["record_offset"])
    lagged = series.previous(
        previous_offset="record_offset", before_time="appended_at"
    ).rows
    return lagged.where("record_offset > previous_offset + 1").selectExpr(
        "partition_id",
        "previous_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - previous_offset - 1 AS missing_count",
        "before_time",
        "appended_at AS after_time",
    )


def compute_ingest_latency(
    trades: DataFrame, late_threshold_ms: int = 60_000
) -> DataFrame:
    """Compute exact percentiles of trade-to-topic latency per partition and hour.

    Percentiles come from a cumulative histogram of latencies, so no group is ever collected.
    """
    keys = ["partition_id", "hour_start"]
    latencies = derive(
        trades,
        hour_start=time_bucket_start("appended_at", HOUR),
        latency="unix_millis(appended_at) - unix_millis(event_time)",
    )
    histogram = materialize(
        latencies.groupBy(*keys, "latency").agg(*to_named_columns(trades="count(*)"))
    )
    totals = histogram.groupBy(keys).agg(*to_named_columns(trade_count="sum(trades)"))
    cumulative_counts = (
        Series.of(histogram, keys, ["latency"])
        .running(reached=running_sum("trades"))
        .rows
    )
    return (
        join_lookup(cumulative_counts, materialize(totals), keys)
        .groupBy(*keys, "trade_count")
        .agg(
            *to_named_columns(
                p50_ms="min(latency) FILTER (WHERE 100 * reached >= 50 * trade_count)",
                p99_ms="min(latency) FILTER (WHERE 100 * reached >= 99 * trade_count)",
                max_ms="max(latency)",
                late_count=f"sum(if(latency > {int(late_threshold_ms)}, trades, 0))",
                ahead_count="sum(if(latency < 0, trades, 0))",
            )
        )
    )


def estimate_watermark_drops(
    ticks: DataFrame, delays_seconds: Sequence[int] = (0, 10, 60, 300, 3600)
) -> DataFrame:
    """Count dropped ticks and affected bars per delay, assuming the watermark updates each tick."""
    arrivals = Series.of(
        ticks.select("seq", "symbol", "event_time"), [], ["seq"]
    ).distinct()
    with_max_event_time = arrivals.running(
        inclusive=False, front=running_max("event_time")
    ).rows
    with_window_end = derive(
        with_max_event_time,
        minute_end=shift_timestamp(time_bucket_start("event_time", MINUTE), MINUTE),
    )
    drop_conditions = {
        f"lost_{i}": f"unix_micros(front) - unix_micros(minute_end) >= {to_micros(delay * SECOND)}"
        for i, delay in enumerate(delays_seconds)
    }
    # Ticks that are never dropped only need counting, so they share a null key, not one per bar.
    bar_key = (
        f"if({' OR '.join(drop_conditions.values())}, struct(symbol, minute_end), NULL)"
    )
    bar_counts = with_window_end.groupBy(*to_named_columns(bar=bar_key)).agg(
        *to_named_columns(
            ticks="count(*)",
            **{
                name: f"count_if({condition})"
                for name, condition in drop_conditions.items()
            },
        )
    )
    metric_structs = ", ".join(
        f"""struct({int(delay)} AS delay_seconds, coalesce(sum(ticks), 0) AS tick_count,
                   coalesce(sum({name}), 0) AS lost_ticks, count_if({name} > 0) AS affected_bars)"""
        for name, delay in zip(drop_conditions, delays_seconds)
    )
    return bar_counts.agg(
        *to_named_columns(costs=f"array({metric_structs})")
    ).selectExpr("inline(costs)")


def summarize_condition_codes(decoded: DataFrame) -> DataFrame:
    """Aggregate trade count and volume by symbol and condition code (null if a trade has none)."""
    trade_codes = decoded.selectExpr("inline(envelope.data)").selectExpr(
        "s AS symbol", "v", "posexplode_outer(array_distinct(c)) AS (n, code)"
    )
    counts = materialize(
        trade_codes.groupBy("symbol", "code").agg(
            *to_named_columns(
                trade_count="count(*)",
                volume="sum(v)",
                firsts="count_if(coalesce(n, 0) = 0)",
            )
        )
    )
    totals = counts.groupBy("symbol").agg(*to_named_columns(all_trades="sum(firsts)"))
    return join_lookup(counts, materialize(totals), ["symbol"]).selectExpr(
        "symbol",
        "code",
        "trade_count",
        "volume",
        "trade_count / all_trades AS trade_share",
    )
