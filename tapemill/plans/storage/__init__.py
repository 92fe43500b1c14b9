"""Table loading, correction and retention plans, each run on its own stored copy of the inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill import outages
from tapemill.closing import EndOfDayTables
from tapemill.functions import derive
from tapemill.functions.times import utc_date
from tapemill.schemas import TICK_COLUMNS
from tapemill.session import materialize
from tapemill.sources.database import Database, session_database
from tapemill.sources.inputs import Inputs
from tapemill.warehouse import Warehouse

VISIBLE_FROM = datetime(2025, 6, 12, 14, 42, tzinfo=UTC)
VISIBLE_TO = datetime(2025, 6, 12, 15, 56, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 6, 11, tzinfo=UTC)


def stored_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = VISIBLE_FROM,
    end: datetime = VISIBLE_TO,
) -> DataFrame:
    """Read the ticks in a time range, pruning date partitions outside it."""
    return (
        _create_warehouse_with_ticks(spark, data_dir)
        .ticks.between(start, end)
        .select(*TICK_COLUMNS)
    )


def end_of_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clean ticks and daily candles, and reconcile row counts with the stored ticks."""
    warehouse = Warehouse.scratch(spark, data_dir)
    eod_tables = EndOfDayTables(warehouse)
    eod_tables.close(warehouse.inputs.read("tick_data"))
    return eod_tables.candles.read()


def outage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed frames into the tick table, and return the bars with their tick counts."""
    warehouse = _create_warehouse_with_ticks(spark, data_dir)
    warehouse.bars.append(warehouse.inputs.read("ohlcv_data"))
    outages.backfill_from_frames(warehouse, warehouse.inputs.messages("feed_frames"))
    return outages.add_tick_counts(warehouse.bars.read(), warehouse.ticks.read())


def _create_warehouse_with_ticks(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.ticks.append(warehouse.inputs.read("tick_data"))
    return warehouse


def _create_warehouse_with_bars(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.bars.append(warehouse.inputs.read("ohlcv_data"))
    return warehouse
