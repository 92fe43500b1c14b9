"""The core ingestion pipeline and its stages, run over a stored backlog."""

from pyspark.sql import DataFrame, SparkSession
from tapemill.operators.frames import validate_frames, get_rejected_frames
from tapemill.operators.trades import RECORD_POSITION, TRADE_COLUMNS
from tapemill.session import materialize
from tapemill.sources.database import session_database
from tapemill.sources.dump import read_dump, write_dump
from tapemill.streaming import follow
from tapemill.warehouse import Warehouse


def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the whole topic as JSON Lines, reporting corrupt records without failing."""
    warehouse = Warehouse.scratch(spark, data_dir)
    dump_dir = warehouse.path("topic_dump")
    write_dump(warehouse.inputs.messages("topic_records"), dump_dir, warehouse.wire)
    return read_dump(spark, dump_dir).drop("error", "appended_at")


def frame_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each feed frame is accepted, skipped or rejected, and quarantine rejected frames."""
    warehouse = Warehouse.scratch(spark, data_dir)
    validated = materialize(
        validate_frames(warehouse.inputs.messages("feed_frames")).drop("envelope")
    )
    warehouse.frame_quarantine("validation").append(get_rejected_frames(validated))
    return validated.select("frame_id", "outcome", "trade_count", "bad_trades")
