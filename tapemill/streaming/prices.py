"""Live price monitors: the quote board, sliding volatility, band alerts and limit moves.

Late trades are never dropped, so a watermark cannot be used to evict window state. Monitors whose
results grow over time therefore store them in their output table and merge in each batch's results.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapemill.functions import derive, double, to_named_columns
from tapemill.functions.market import BAND_THRESHOLD, band, is_positive
from tapemill.functions.times import (
    MINUTE,
    SECOND,
    shift_timestamp,
    time_bucket_start,
    utc_date,
)
from tapemill.operators.bars import IS_PRICED_TICK
from tapemill.operators.joins import join_lookup
from tapemill.operators.series import Series
from tapemill.operators.trades import ARRIVAL_ORDER_SQL, extract_record_trades
from tapemill.session import repartition_if_small, run_concurrently
from tapemill.sources.dated import DatePartitionedTable
from tapemill.sources.table import BatchId, MergeOnReadSpec, PartitionLayout, Table
from tapemill.streaming.ingest import decode
from tapemill.streaming.runtime import OutOfOrderError, start
from tapemill.warehouse import Warehouse

_WINDOW_MERGE_SPEC = MergeOnReadSpec(
    keys=("symbol", "window_start"),
    measures={
        "tick_count": "sum(tick_count)",
        "low": "min(low)",
        "high": "max(high)",
        "volatility": "max(high) - min(low)",
    },
)


def quote_board(warehouse: Warehouse) -> Table:
    schema = (
        "symbol STRING, event_time TIMESTAMP, price DOUBLE, high DOUBLE, low DOUBLE, "
        "trade_count BIGINT"
    )
    return warehouse.table("quote_board", schema)


def start_quote_board(
    warehouse: Warehouse, records_df: DataFrame
) -> list[StreamingQuery]:
    """Maintain each symbol's latest trade by event time. Late trades never replace newer ones."""
    table = quote_board(warehouse)
    quotes_df = (
        extract_record_trades(decode(warehouse, records_df))
        .groupBy("symbol")
        .agg(
            *to_named_columns(
                event_time="max(event_time)",
                price=f"max_by(price, struct(event_time, {ARRIVAL_ORDER_SQL}))",
                high="max(price)",
                low="min(price)",
                trade_count="count(*)",
            )
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(batch_df, ["symbol"], batch_id)

    return [start(warehouse, "quote_board", quotes_df, process_batch, stateful=True)]


def get_volatility_windows_table(warehouse: Warehouse) -> DatePartitionedTable:
    schema = (
        "symbol STRING, window_start TIMESTAMP, tick_count BIGINT, low DOUBLE, high DOUBLE, "
        "volatility DOUBLE"
    )
    return warehouse.dated_table(
        "volatility_windows", schema, "window_start", _WINDOW_MERGE_SPEC
    )


def start_sliding_volatility(
    warehouse: Warehouse,
    ticks_df: DataFrame,
    window_duration: timedelta = MINUTE,
    slide: timedelta = 15 * SECOND,
) -> list[StreamingQuery]:
    """Track each symbol's price range over windows of `window_duration` starting every `slide`."""
    if window_duration % slide:
        raise ValueError("the window width must be a multiple of the step")
    table = get_volatility_windows_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Pre-aggregate ticks per slide interval so that only aggregates are exploded into windows.
        buckets_df = batch_df.groupBy(
            "symbol",
            *to_named_columns(step_start=time_bucket_start("event_time", slide)),
        ).agg(
            *to_named_columns(
                tick_count="count(*)", low="min(price)", high="max(price)"
            )
        )
        window_starts = ", ".join(
            shift_timestamp("step_start", -i * slide)
            for i in range(window_duration // slide)
        )
        windows_df = derive(buckets_df, window_start=f"explode(array({window_starts}))")
        partial_agg_df = windows_df.groupBy(*_WINDOW_MERGE_SPEC.keys).agg(
            *to_named_columns(**_WINDOW_MERGE_SPEC.measures)
        )
        table.revise(partial_agg_df, batch_id)

    return [
        start(
            warehouse,
            "sliding_volatility",
            ticks_df.where(IS_PRICED_TICK),
            process_batch,
        )
    ]


def get_band_alerts_table(warehouse: Warehouse) -> DatePartitionedTable:
    schema = (
        "seq BIGINT, symbol STRING, event_time TIMESTAMP, price DOUBLE, previous_price DOUBLE, "
        "band STRING"
    )
    return warehouse.dated_table("band_alerts", schema, "event_time")


def start_band_alerts(
    warehouse: Warehouse, ticks_df: DataFrame, threshold: float = BAND_THRESHOLD
) -> list[StreamingQuery]:
    """Emit an alert whenever a price crosses the threshold. Batches must arrive in `seq` order.

    Per-key streaming state would route all of a symbol's ticks through one task. Instead, each
    batch is split into slices, and only each symbol's last tick is carried over to the next batch.
    A bitmap of `seq` values distinguishes replayed duplicates, which are skipped, from
    out-of-order ticks, which fail the job.
    """
    alerts_table = get_band_alerts_table(warehouse)
    last_ticks_table = warehouse.table(
        "state/last_ticks", "symbol STRING, seq BIGINT, price DOUBLE"
    )
    seen_table = warehouse.table(
        "state/seen_ticks",
        "word BIGINT, bits BIGINT",
        PartitionLayout("span", "word >> 24", ("word",)),
    )
    merge_latest = _make_aggregate_merge(
        ["symbol"], seq="max(seq)", price="max_by(price, seq)"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        last_ticks_df = last_ticks_table.read()
        if (last_seq := last_ticks_df.selectExpr("max(seq)").first()[0]) is not None:
            _require_already_seen(batch_df.where(f"seq <= {last_seq}"), seen_table)
            batch_df = batch_df.where(f"seq > {last_seq}")
        # The carried-over tick sorts first in its symbol's series, so it emits no alert itself.
        combined_df = batch_df.unionByName(last_ticks_df, allowMissingColumns=True)
        series = Series.of(combined_df, ["symbol"], ["seq"]).distinct()
        lagged_df = derive(
            series.previous(previous_price="price").rows, band=band("price", threshold)
        )
        crossings_df = lagged_df.where(f"band != {band('previous_price', threshold)}")
        run_concurrently(
            warehouse.spark,
            lambda: alerts_table.append(crossings_df.drop("slice"), batch_id),
            lambda: seen_table.append(_seq_bits(batch_df), batch_id),
        )
        last_ticks_table.overwrite(merge_latest(last_ticks_df, batch_df), batch_id)

    priced_ticks_df = ticks_df.where(IS_PRICED_TICK).select(
        "seq", "symbol", "event_time", "price"
    )
    return [start(warehouse, "band_alerts", priced_ticks_df, process_batch)]


def get_limit_moves_table(warehouse: Warehouse) -> Table:
    schema = (
        "symbol STRING, trade_date DATE, side STRING, reference_close DOUBLE, "
        "first_time TIMESTAMP, extreme_price DOUBLE, trade_count BIGINT"
    )
    return warehouse.table("limit_moves", schema, PartitionLayout("date", "trade_date"))


def start_limit_moves(
    warehouse: Warehouse,
    records_df: DataFrame,
    bars_df: DataFrame | None = None,
    upper_ratio: float = 1.05,
    lower_ratio: float = 0.95,
) -> list[StreamingQuery]:
    """Report trades that reach a price limit relative to their symbol's last stored close.

    A trade is reported if its price is at least `upper_ratio` or at most `lower_ratio` times that
    close. Reference closes are snapshotted from `bars_df` (default: the bar table) on the first
    run and are never refreshed.
    """
    table = get_limit_moves_table(warehouse)
    closes_table = warehouse.table(
        "state/reference_closes", "symbol STRING, reference_close DOUBLE"
    )
    valid_bars_df = (warehouse.bars.read() if bars_df is None else bars_df).where(
        is_positive("close")
    )
    latest_closes_df = valid_bars_df.groupBy("symbol").agg(
        *to_named_columns(reference_close="max_by(close, timestamp)")
    )
    closes_table.append(latest_closes_df, BatchId("start", 0))
    side_expr = f"""
        CASE WHEN price / reference_close >= {double(upper_ratio)} THEN 'up'
             WHEN price / reference_close <= {double(lower_ratio)} THEN 'down' END"""
    keys = ["symbol", "trade_date", "side", "reference_close"]
    measures = {
        "first_time": "min(first_time)",
        "extreme_price": "if(side = 'up', max(extreme_price), min(extreme_price))",
        "trade_count": "sum(trade_count)",
    }

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        trades_df = extract_record_trades(
            decode(warehouse, repartition_if_small(batch_df))
        ).where(is_positive("price"))
        moves_df = derive(
            join_lookup(trades_df, closes_table.read(), ["symbol"]),
            trade_date=utc_date("event_time"),
            side=side_expr,
            first_time="event_time",
            extreme_price="price",
            trade_count="1L",
        )
        summary_df = (
            moves_df.where("side IS NOT NULL")
            .groupBy(keys)
            .agg(*to_named_columns(**measures))
        )
        table.merge(summary_df, _make_aggregate_merge(keys, **measures), batch_id)

    return [start(warehouse, "limit_moves", records_df, process_batch)]


def _seq_bits(ticks_df: DataFrame) -> DataFrame:
    """Encode the ticks' `seq` values as a bitmap of 64-bit words."""
    bits_expr = "bit_or(shiftleft(1L, int(seq & 63)))"
    return ticks_df.groupBy(*to_named_columns(word="seq >> 6")).agg(
        *to_named_columns(bits=bits_expr)
    )


def _require_already_seen(ticks_df: DataFrame, seen_table: Table) -> None:
    bitmap_df = _seq_bits(ticks_df)
    if not (partitions := seen_table.partition_counts(bitmap_df)):
        return
    seen_df = seen_table.read(partitions).join(bitmap_df.select("word"), "word")
    seen_df = seen_df.groupBy("word").agg(*to_named_columns(seen="bit_or(bits)"))
    unseen_count_expr = "coalesce(sum(bit_count(bits & ~coalesce(seen, 0))), 0)"
    if (
        unseen_count := bitmap_df.join(seen_df, "word", "left")
        .selectExpr(unseen_count_expr)
        .first()[0]
    ):
        raise OutOfOrderError(
            f"{unseen_count} ticks came after ticks with a greater seq"
        )


def _make_aggregate_merge(
    keys: Sequence[str], **measures: str
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that unions existing and batch aggregates and re-aggregates them."""

    def merge_aggregates(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(changes_df, allowMissingColumns=True)
        return combined_df.groupBy(*keys).agg(*to_named_columns(**measures))

    return merge_aggregates
