"""Outage recovery: backfill the live tick and bar tables from landed frames."""

import logging

from pyspark.sql import DataFrame

from tapemill.functions import derive, to_named_columns
from tapemill.functions.times import MINUTE, time_bucket_start
from tapemill.operators.bars import build_bars
from tapemill.operators.frames import (
    get_accepted_frames,
    validate_frames,
    get_rejected_frames,
)
from tapemill.operators.joins import join_lookup
from tapemill.operators.series import Series, add_global_row_number, running_sum
from tapemill.operators.trades import explode_trades
from tapemill.schemas import BAR_KEY, TICK_COLUMNS
from tapemill.session import cached, materialize
from tapemill.sources.table import BatchId, make_upsert_merge
from tapemill.warehouse import NEXT_SEQ_KEY, Warehouse

log = logging.getLogger(__name__)

_DEDUP_COLUMNS = ["symbol", "price", "event_time", "volume"]
_WRITER_ID = "recovery"
_MINUTE_START = time_bucket_start("event_time", MINUTE)


def backfill_from_frames(warehouse: Warehouse, frames: DataFrame) -> int:
    """Append missing trades from `frames`, rebuild bars, and return the number of ticks appended.

    Bars are rebuilt for all trades in the frames, including those already stored, so reruns are
    idempotent and complete an interrupted run. Recovered ticks continue the stored sequence
    numbers, so the tick job must be stopped during the backfill.
    """
    with cached(validate_frames(frames)) as validated:
        quarantine = warehouse.frame_quarantine(_WRITER_ID)
        quarantine.merge(
            get_rejected_frames(validated), make_upsert_merge(["frame_id"])
        )
        accepted = get_accepted_frames(validated, warehouse.settings.symbols)
        trades = materialize(explode_trades(accepted, "frame_id"))
    partition_counts = warehouse.ticks.partition_counts(trades)
    missing_trades = materialize(
        find_missing_trades(
            trades, warehouse.ticks.read(partition_counts), partition_counts.total()
        )
    )
    if missing_count := missing_trades.count():
        _append_ticks(warehouse, missing_trades, missing_count)

    affected_keys = trades.select(
        "symbol", *to_named_columns(timestamp=_MINUTE_START)
    ).distinct()
    bars = build_bars(warehouse.ticks.read(partition_counts), order="arrival").drop(
        "tick_count"
    )
    upsert_counts = warehouse.upsert_bars(
        bars.join(affected_keys, list(BAR_KEY), "left_semi")
    )
    log.info(
        "recovered %d ticks and rebuilt %d bars", missing_count, upsert_counts.total()
    )
    return missing_count


def find_missing_trades(
    trades: DataFrame, stored_ticks: DataFrame, total: int | None = None
) -> DataFrame:
    """Return the trades that are not yet stored.

    Ticks have no unique key, so if n stored ticks share the same values, the first n matching
    trades are skipped. `total` is the row count of `trades`, if known.
    """
    stored_counts = stored_ticks.groupBy(_DEDUP_COLUMNS).agg(
        *to_named_columns(stored="sum(coalesce(copies, 1))")
    )
    series = Series.of(trades, _DEDUP_COLUMNS, ["frame_id", "trade_index"], total=total)
    numbered_trades = series.running(turn=running_sum("1L")).rows
    joined = join_lookup(
        numbered_trades, materialize(stored_counts), _DEDUP_COLUMNS, "left"
    )
    return joined.where("turn > coalesce(stored, 0)").select(trades.columns)


def add_tick_counts(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add `tick_count`, the number of stored ticks for each bar's symbol and minute."""
    counts = ticks.groupBy(*to_named_columns(timestamp=_MINUTE_START), "symbol").agg(
        *to_named_columns(tick_count="count(*)")
    )
    return bars.join(counts, list(BAR_KEY), "left").fillna(0, ["tick_count"])


def _append_ticks(warehouse: Warehouse, trades: DataFrame, trade_count: int) -> None:
    first_seq = warehouse.next_seq()
    ranked = add_global_row_number(
        trades, ["frame_id", "trade_index"], "rank", trade_count
    )
    ticks = derive(ranked, seq=f"rank + {first_seq - 1}L").select(*TICK_COLUMNS)
    if database := warehouse.database:
        last_committed_seq, _ = database.ticks_taken(_WRITER_ID)
        pending_ticks = (
            ticks
            if last_committed_seq is None
            else ticks.where(f"seq > {last_committed_seq}")
        )
        database.append_ticks(
            pending_ticks, BatchId(_WRITER_ID, first_seq + trade_count - 1)
        )
    warehouse.ticks.append(ticks, **{NEXT_SEQ_KEY: first_seq + trade_count})
