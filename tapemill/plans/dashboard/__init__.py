"""Plans that build the dashboard panels from stored ticks and bars."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from tapemill.functions.times import MINUTE
from tapemill.panels import Panels
from tapemill.plans.storage import VISIBLE_FROM, VISIBLE_TO
from tapemill.session import materialize
from tapemill.sources.database import session_database
from tapemill.sources.inputs import Inputs
from tapemill.warehouse import Warehouse

# Default as-of time and symbol for the plans.
NOW = datetime(2025, 6, 12, 16, tzinfo=UTC)
SELECTED_SYMBOL = "VELMARA:ZORUSD"


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write every symbol's series and return the panel summary for each selectable symbol."""
    warehouse = Warehouse.scratch(spark, data_dir)
    panels = Panels(warehouse)
    panels.refresh(
        warehouse.inputs.read("tick_data"), warehouse.inputs.read("ohlcv_data"), now
    )
    return panels.summary()
