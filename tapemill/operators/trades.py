"""Decode topic records and flatten envelopes to one row per trade, in batch or streaming jobs."""

from pyspark.sql import DataFrame

from tapemill.functions import to_named_columns
from tapemill.functions.avro import AvroCodec

RECORD_POSITION = ("partition_id", "record_offset")
TRADE_COLUMNS = ("trade_index", "symbol", "price", "event_time", "volume")

# Arrival order of topic records and of the trades within them.
RECORD_ORDER = ("appended_at", *RECORD_POSITION)
ARRIVAL_ORDER_SQL = ", ".join([*RECORD_ORDER, "trade_index"])

# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999
_HAS_VALID_TIMESTAMP = f"trade.t BETWEEN 0 AND {_MAX_EPOCH_MILLIS}"


def decode_records(records: DataFrame, codec: AvroCodec | None = None) -> DataFrame:
    """Decode each payload into `envelope` or `error`. Only corrupt records retain the raw payload."""
    decoded = records.withColumn("decoded", (codec or AvroCodec()).decode("payload"))
    return decoded.selectExpr(
        *RECORD_POSITION,
        "appended_at",
        "if(decoded.error IS NOT NULL, payload, NULL) AS payload",
        "decoded.*",
    )


def get_corrupt_records(decoded: DataFrame) -> DataFrame:
    return decoded.where("error IS NOT NULL").drop("envelope")


def explode_trades(envelopes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per trade with `passthrough_columns`, dropping trades outside 1970 to 9999."""
    trades = envelopes.selectExpr(
        *passthrough_columns, "posexplode(envelope.data) AS (trade_index, trade)"
    )
    return trades.where(_HAS_VALID_TIMESTAMP).select(
        *passthrough_columns,
        "trade_index",
        *to_named_columns(
            symbol="trade.s",
            price="trade.p",
            event_time="timestamp_millis(trade.t)",
            volume="trade.v",
        ),
    )


def extract_record_trades(decoded: DataFrame) -> DataFrame:
    """Extract trades from decoded records, with each record's partition, offset and append time."""
    return explode_trades(decoded, *RECORD_POSITION, "appended_at")


def count_trades_and_errors(decoded: DataFrame) -> tuple[int, int]:
    """Return the row counts of `extract_record_trades` and `get_corrupt_records` in one pass."""
    trade_count_expr = (
        f"array_size(filter(envelope.data, trade -> {_HAS_VALID_TIMESTAMP}))"
    )
    return tuple(
        decoded.selectExpr(
            f"coalesce(sum({trade_count_expr}), 0)", "count(error)"
        ).first()
    )
