"""Explicit schemas for the input datasets and stored tables. Schema inference is never used."""

from functools import cache

from pyspark.sql.types import StructType

MEASURES = ("open", "high", "low", "close", "volume")
MEASURE_COLUMNS_DDL = ", ".join(f"{measure} DOUBLE" for measure in MEASURES)
BAR_KEY = ("timestamp", "symbol")

# `seq` is a trade's arrival sequence number. Rows with the same `seq` are duplicates.
TICK_SCHEMA = (
    "seq BIGINT, symbol STRING, price DOUBLE, event_time TIMESTAMP, volume DOUBLE"
)
BAR_SCHEMA = f"timestamp TIMESTAMP, symbol STRING, {MEASURE_COLUMNS_DDL}"
FRAME_SCHEMA = "frame_id BIGINT, received_at TIMESTAMP, frame_text STRING"
RECORD_SCHEMA = (
    "partition_id BIGINT, record_offset BIGINT, appended_at TIMESTAMP, payload BINARY"
)

# The tick table also records a live trade's topic position and, after replays are deduplicated,
# how many times a trade had been stored. These columns are null otherwise.
TICK_COLUMNS = ("seq", "symbol", "price", "event_time", "volume")
STORED_TICK_SCHEMA = f"{TICK_SCHEMA}, partition_id BIGINT, record_offset BIGINT, trade_index INT, copies BIGINT"

# Wire format of a trade: symbol, price, Unix milliseconds, volume and condition codes.
ENVELOPE_TYPE = (
    "STRUCT<type: STRING, "
    "data: ARRAY<STRUCT<s: STRING, p: DOUBLE, t: BIGINT, v: DOUBLE, c: ARRAY<STRING>>>>"
)
TRADE_SCHEMA = (
    "trade_index INT, symbol STRING, price DOUBLE, event_time TIMESTAMP, volume DOUBLE"
)

# The warehouse's two live tables, mapped to the timestamp columns used for date partitioning.
TABLE_TIME_COLUMNS = {"tick_data": "event_time", "ohlcv_data": "timestamp"}

DATASET_SCHEMAS = {
    "tick_data": TICK_SCHEMA,
    "ohlcv_data": BAR_SCHEMA,
    "feed_frames": FRAME_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "bar_updates": f"update_id BIGINT, batch_id BIGINT, {BAR_SCHEMA}",
    "subscriptions": "connection_id BIGINT, symbol STRING",
    "panel_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, symbol STRING, "
        "range_from TIMESTAMP, range_to TIMESTAMP"
    ),
}


@cache
def column_types(schema: str) -> dict[str, str]:
    """Map a DDL schema's column names to their types, in `DataFrame.dtypes` format."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
