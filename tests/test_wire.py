"""Tests for the Avro wire format. All messages, including the corrupt ones, are synthetic."""

import cProfile
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tapemill.functions.avro import ENVELOPE_SCHEMA_FILE, AvroCodec
from tests.support import wire

SCHEMA = json.loads(Path(ENVELOPE_SCHEMA_FILE).read_text(encoding="utf-8"))

TYPE_HEX = "0a7472616465"
TRADE_HEX = "0241 000000000000f83f d00f 0000000000000040"
TRADE_FIELDS = {"s": "A", "p": 1.5, "t": 1000, "v": 2.0}

texts = st.text(max_size=5) | st.text(min_size=64, max_size=70)
trades = st.fixed_dictionaries(
    {
        "s": texts,
        "p": st.floats(allow_nan=False),
        "t": st.integers(-(2**63), 2**63 - 1),
        "v": st.floats(allow_nan=False),
        "c": st.none() | st.lists(texts, max_size=3),
    }
)
envelopes = st.fixed_dictionaries({"type": texts, "data": st.lists(trades, max_size=4)})


def test_codec_uses_field_order_from_schema_file(spark, tmp_path):
    reordered_schema_path = tmp_path / "reordered.avsc"
    reordered_schema_path.write_text(
        json.dumps(SCHEMA | {"fields": SCHEMA["fields"][::-1]})
    )
    codec = AvroCodec(str(reordered_schema_path))
    payloads_df = spark.createDataFrame(
        [(bytes.fromhex(f"00 {TYPE_HEX}"),)], "payload BINARY"
    )
    decoded_df = payloads_df.withColumn("envelope", codec.decode("payload")["envelope"])
    row = decoded_df.withColumn("again", codec.encode("envelope")).first()
    assert (row.envelope.type, row.envelope.data, row.again) == (
        "trade",
        [],
        row.payload,
    )
