"""Human-readable topic dumps in JSON Lines format, one line per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapemill.functions import to_named_columns
from tapemill.functions.avro import AvroCodec
from tapemill.operators.trades import decode_records

# The envelope is the last field on each line, so it can be extracted as text without parsing.
_ENVELOPE_KEY_MARKER = ',"envelope":'


def write_dump(records: DataFrame, path: str, codec: AvroCodec | None = None) -> None:
    """Write into a new folder: envelopes under `status=decoded`, errors under `status=broken`."""
    # JSON has no NaN or infinity literals. Write them unquoted, which Python and Spark both accept.
    envelope_json = F.regexp_replace(
        F.to_json("envelope", {"ignoreNullFields": "false"}),
        '("[pv]":)"(NaN|-?Infinity)"',
        "$1$2",
    )
    summary_expr = """
        to_json(struct(partition_id, record_offset, error, envelope.type AS message_type,
                       array_size(envelope.data) AS trade_count, appended_at),
                map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSX'))"""
    decoded = decode_records(records, codec).withColumn("text", envelope_json)
    lines = decoded.select(
        *to_named_columns(
            status="if(error IS NULL, 'decoded', 'broken')",
            line=f"concat(rtrim('}}', {summary_expr}), '{_ENVELOPE_KEY_MARKER}', coalesce(text, 'null'), '}}')",
        )
    )
    lines.write.partitionBy("status").text(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as one row per record, with its envelope JSON or decoding error."""
    summary_schema = (
        "partition_id BIGINT, record_offset BIGINT, error STRING, message_type STRING, "
        "trade_count BIGINT, appended_at STRING"
    )
    parsed_df = spark.read.text(path, recursiveFileLookup=True).select(
        *to_named_columns(
            summary=f"from_json(substring_index(value, '{_ENVELOPE_KEY_MARKER}', 1) || '}}', '{summary_schema}')",
            rest=f"substring_index(value, '{_ENVELOPE_KEY_MARKER}', -1)",
        )
    )
    return parsed_df.selectExpr(
        "summary.partition_id",
        "summary.record_offset",
        "summary.error IS NULL AS decoded",
        "summary.message_type",
        "summary.trade_count",
        "if(summary.error IS NULL, left(rest, length(rest) - 1), NULL) AS envelope_json",
        "summary.error",
        "timestamp(summary.appended_at) AS appended_at",
    )
