"""Lookup and as-of joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns
from tapemill.operators.cuts import Cuts
from tapemill.operators.series import Series

BROADCAST_BYTES_SETTING = "spark.tapemill.broadcastBytes"
BROADCAST_BYTES = 64 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with a stored or materialized `lookup` that has a flat schema and one row per key.

    The lookup is broadcast if its estimated size is within the limit. Otherwise only its rows for
    a bounded number of hot keys are broadcast, and the remaining keys use a sort-merge join.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    is_hot_key = F.expr(Cuts.measure(df, on).is_cut)
    hot_joined = df.where(is_hot_key).join(
        F.broadcast(lookup.where(is_hot_key)), list(on), how
    )
    return hot_joined.unionByName(
        df.where(~is_hot_key).join(lookup.hint("merge"), list(on), how)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast limit.

    `df` should have a flat schema and be stored or materialized.
    """
    limit = int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))
    return _estimate_size_bytes(df) <= limit


def last_tick_at(
    probes: DataFrame, ticks: DataFrame, time: str, probe_id: str
) -> DataFrame:
    """Add `tick`, the symbol's last tick at or before each probe's `time`, with no lookback limit.

    `tick` is a struct of event_time, seq and price, or null. `probe_id` breaks ties between probes
    with the same symbol and time.
    """
    return _as_of_join(probes, ticks, time, probe_id, forward=False)


def next_tick_after(
    probes: DataFrame, ticks: DataFrame, time: str, probe_id: str
) -> DataFrame:
    """Like `last_tick_at`, but match the first tick strictly after each probe's `time`."""
    return _as_of_join(probes, ticks, time, probe_id, forward=True)


def _as_of_join(
    probes: DataFrame, ticks: DataFrame, time: str, probe_id: str, forward: bool
) -> DataFrame:
    """Union both sides into one series per symbol and forward-fill the latest tick.

    A forward join reverses the sort order and puts probes before ticks with the same timestamp.
    """
    sign, bitwise_not, probe_priority = ("-", "~", "-1") if forward else ("", "", "1")
    tick_side = ticks.where("symbol IS NOT NULL").select(
        "symbol",
        *to_named_columns(
            moment=f"{sign}unix_micros(event_time)", turn="0", tie=f"{bitwise_not}seq"
        ),
        "price",
    )
    probe_side = probes.select(
        "symbol",
        *to_named_columns(
            moment=f"{sign}unix_micros({time})", turn=probe_priority, tie=probe_id
        ),
        F.struct(*(column for column in probes.columns if column != "symbol")).alias(
            "probe"
        ),
    )
    combined = tick_side.unionByName(probe_side, allowMissingColumns=True)
    tick_struct = f"struct(timestamp_micros({sign}moment) AS event_time, {bitwise_not}tie AS seq, price)"
    series = Series.of(
        combined, ["symbol"], ["moment", "turn", "tie"], lendable="turn = 0"
    )
    if series.cuts.heavy_copies:
        series = series.distinct()
    latest_tick = (
        f"last(if(turn = 0, {tick_struct}, NULL), true) {series.over_history()}"
    )
    filled = series.rolling(before=1, tick=latest_tick).rows
    return filled.where("turn != 0").select("symbol", "probe.*", "tick")


def _estimate_size_bytes(df: DataFrame) -> int:
    varlen_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    size_exprs = [
        f"{16 * len(df.columns)}L",
        *(f"coalesce(octet_length({c}), 0)" for c in varlen_columns),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
