"""Serialize and deserialize envelope columns as raw Avro datums, using a schema file."""

import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.pandas.types import from_arrow_type

from tapemill.functions.datums import read_datums, write_datums

ENVELOPE_SCHEMA_FILE = str(Path(__file__).parent.parent / "envelope.avsc")


class AvroCodec:
    """Encodes and decodes topic messages in Arrow batches, reporting why a message is malformed."""

    def __init__(self, schema_file: str = ENVELOPE_SCHEMA_FILE):
        self.schema_text = Path(schema_file).read_text(encoding="utf-8")

    def encode(self, envelope: Column | str) -> Column:
        """Encode each envelope as an Avro datum. Fields are matched to the schema by name."""
        schema = json.loads(self.schema_text)

        @F.arrow_udf("binary")
        def encode_avro(envelopes: pa.Array) -> pa.Array:
            return write_datums(schema, envelopes)

        return encode_avro(envelope)

    def decode(self, payload: Column | str) -> Column:
        """Decode a payload's leading datum into a struct with an `envelope` or an `error`."""
        schema = json.loads(self.schema_text)

        @F.arrow_udf(from_arrow_type(read_datums(schema, []).type))
        def decode_avro(payloads: pa.Array) -> pa.Array:
            return read_datums(schema, payloads)

        # Mark as nondeterministic so the optimizer does not copy the UDF into downstream filters.
        return decode_avro.asNondeterministic()(payload)


class SparkAvroCodec(AvroCodec):
    """JVM-native codec that requires the spark-avro package and reports no error details."""

    def encode(self, envelope: Column | str) -> Column:
        return to_avro(envelope, self.schema_text)

    def decode(self, payload: Column | str) -> Column:
        envelope = from_avro(payload, self.schema_text, {"mode": "PERMISSIVE"})
        error = F.when(envelope["type"].isNull(), "undecodable")
        return F.struct(envelope.alias("envelope"), error.alias("error"))


def has_spark_avro(spark: SparkSession) -> bool:
    loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    return (
        loader.getResource("org/apache/spark/sql/avro/AvroDataToCatalyst.class")
        is not None
    )
