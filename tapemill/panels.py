"""Serving tables for the dashboard, updated on refresh and queried by symbol."""

from datetime import datetime

from pyspark.sql import DataFrame

from tapemill.analytics.dashboard import candles, panel_summary
from tapemill.schemas import BAR_SCHEMA, column_types
from tapemill.session import run_concurrently
from tapemill.sources.dated import SymbolBucketedTable
from tapemill.warehouse import Warehouse

_TICK_SERIES_SCHEMA = "symbol STRING, event_time TIMESTAMP, price DOUBLE, volume DOUBLE"
_SUMMARY_SCHEMA = (
    "symbol STRING, last_price DOUBLE, band STRING, volatility DOUBLE, tick_count BIGINT, "
    "candle_count BIGINT, up_candles BIGINT"
)


class Panels:
    """A warehouse's dashboard tables: the summary and the price, volume and candle series."""

    def __init__(self, warehouse: Warehouse):
        def make_series_table(
            name: str, schema: str, time_column: str, monthly: bool = False
        ) -> SymbolBucketedTable:
            path = warehouse.path(f"dashboard/{name}")
            num_buckets = warehouse.settings.symbol_buckets
            return SymbolBucketedTable(
                warehouse.spark, path, schema, time_column, num_buckets, monthly
            )

        self._ticks = make_series_table("ticks", _TICK_SERIES_SCHEMA, "event_time")
        self._candles = make_series_table(
            "candles", f"{BAR_SCHEMA}, direction STRING", "timestamp", monthly=True
        )
        self._summary = warehouse.table("dashboard/summary", _SUMMARY_SCHEMA)

    def refresh(
        self, ticks: DataFrame, bars: DataFrame, now: datetime | None = None
    ) -> None:
        """Refresh the series and summary tables as of `now` (default: the current time).

        In the series tables, only changed time partitions and symbol buckets are rewritten.
        """
        tick_series = ticks.where("symbol IS NOT NULL").select(
            *column_types(_TICK_SERIES_SCHEMA)
        )
        run_concurrently(
            ticks.sparkSession,
            lambda: self._ticks.mirror(tick_series),
            lambda: self._candles.mirror(candles(bars)),
            lambda: self._summary.overwrite(panel_summary(ticks, bars, now)),
        )

    def summary(self) -> DataFrame:
        return self._summary.read()

    def prices(self, symbol: str) -> DataFrame:
        return self._ticks.of_symbol(symbol).select("event_time", "price")

    def volumes(self, symbol: str) -> DataFrame:
        return self._ticks.of_symbol(symbol).select("event_time", "volume")

    def candles(self, symbol: str) -> DataFrame:
        return self._candles.of_symbol(symbol)
