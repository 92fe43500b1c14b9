"""End-of-day job: write clean ticks, quarantined ticks and daily candles with audit counts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tapemill.analytics.audits import bad_prints
from tapemill.functions import derive, to_named_columns
from tapemill.functions.market import TRADE_TIME_ORDER, finite_or_null, is_positive
from tapemill.functions.times import utc_date
from tapemill.operators.bars import tick_ohlc_aggregates
from tapemill.operators.cuts import MIN_TASK_ROWS
from tapemill.schemas import MEASURE_COLUMNS_DDL, TICK_SCHEMA, TICK_COLUMNS
from tapemill.session import cached, materialize, run_concurrently
from tapemill.sources.table import PartitionLayout, Table
from tapemill.warehouse import Warehouse

log = logging.getLogger(__name__)

_DAY_KEY = ("symbol", "trade_date")
_CANDLE_SCHEMA = (
    "symbol STRING, trade_date DATE, copy_count BIGINT, unusable_count BIGINT, "
    f"bad_print_count BIGINT, clean_count BIGINT, {MEASURE_COLUMNS_DDL}"
)


class EndOfDayTables:
    """The three output tables of the end-of-day job."""

    def __init__(self, warehouse: Warehouse):
        self.clean_ticks = warehouse.dated_table(
            "clean_ticks", TICK_SCHEMA, "event_time"
        )
        self.quarantine = warehouse.dated_table(
            "quarantine/closing", f"{TICK_SCHEMA}, reason STRING", "event_time"
        )
        self.candles = warehouse.table(
            "daily_candles",
            _CANDLE_SCHEMA,
            PartitionLayout("date", "trade_date", ("symbol",)),
        )

    def close(self, ticks: DataFrame, dates: Sequence[str] = ()) -> None:
        """Overwrite the partitions for every date in `ticks`, plus `dates` even if they are empty.

        `ticks` must contain complete days. Candles are written last, so they mark a date as done.
        """
        validated_df = deduplicate_and_validate_ticks(ticks)
        counts = self.candles.partition_counts(validated_df)
        dates = sorted({*dates, *counts})
        # Every date is spread evenly across tasks, so shuffle only to avoid writing small files.
        small_files = (
            counts.total()
            < MIN_TASK_ROWS * len(counts) * validated_df.rdd.getNumPartitions()
        )

        def overwrite_partitions(
            table: Table, df: DataFrame, shuffle: bool = True
        ) -> None:
            if shuffle:
                table.rewrite(dates, lambda _: df)
            else:
                table.replace_unshuffled(dates, df)

        clean_df = validated_df.where("reason IS NULL").select(*TICK_COLUMNS)
        rejected_df = validated_df.where("reason IS NOT NULL").select(
            *TICK_COLUMNS, "reason"
        )
        run_concurrently(
            ticks.sparkSession,
            partial(
                overwrite_partitions, self.clean_ticks, clean_df, shuffle=small_files
            ),
            partial(overwrite_partitions, self.quarantine, rejected_df),
        )
        overwrite_partitions(self.candles, daily_candles(validated_df))


def deduplicate_and_validate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate trades and add `trade_date`, a `copies` count and a `reason` (null if clean).

    A trade is 'unusable' without a symbol or a finite positive price. It is a 'bad_print' if it is
    far from the median of the usable trades around it on its date. The result is materialized.
    """
    dated_df = derive(ticks.select(*TICK_COLUMNS), trade_date=utc_date("event_time"))
    trades = dated_df.groupBy(dated_df.columns).agg(
        *to_named_columns(copies="count(*)")
    )
    outliers = bad_prints(dated_df, keys=_DAY_KEY, usable=is_positive("price"))
    is_usable = f"symbol IS NOT NULL AND {is_positive('price')}"
    reason = f"if({is_usable}, if(bad_seq IS NULL, NULL, 'bad_print'), 'unusable')"
    with cached(outliers.selectExpr("seq AS bad_seq")) as outlier_seqs:
        # Populate the cache so the planner knows its size; otherwise the join shuffles all trades.
        log.info("found %d bad prints", outlier_seqs.count())
        flagged_df = trades.join(
            outlier_seqs, trades.seq == outlier_seqs.bad_seq, "left"
        )
        return materialize(derive(flagged_df, reason=reason).drop("bad_seq"))


def daily_candles(validated_df: DataFrame) -> DataFrame:
    """Aggregate clean ticks into a candle per symbol and date, with row counts by outcome."""
    measures = tick_ohlc_aggregates("place") | {
        "volume": f"sum({finite_or_null('volume')})"
    }
    clean_aggs = {
        name: f"{expr} FILTER (WHERE reason IS NULL)" for name, expr in measures.items()
    }
    counts = to_named_columns(
        copy_count="sum(copies - 1)",
        unusable_count="count_if(reason = 'unusable')",
        bad_print_count="count_if(reason = 'bad_print')",
        clean_count="count_if(reason IS NULL)",
    )
    grouped = derive(validated_df, place=TRADE_TIME_ORDER).groupBy(*_DAY_KEY)
    return grouped.agg(*counts, *to_named_columns(**clean_aggs))
