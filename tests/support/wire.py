"""Reference codecs for the JSON and Avro message formats, independent of the library's own."""

import json
import struct
from collections.abc import Callable, Iterator
from io import BytesIO

import pyarrow as pa

MAX_EPOCH_MILLIS = 253_402_300_799_999

# Each trade's position in the topic and its zero-based sequence number in arrival order.
ARRIVAL_RANKS_SQL = """
    SELECT partition_id, record_offset, trade_index, row_number() OVER arrival - 1 AS seq
    FROM topic_trades WHERE event_time IS NOT NULL
    WINDOW arrival AS (ORDER BY appended_at, partition_id, record_offset, trade_index)"""


def classify_frame(text: str) -> tuple[str, int | None, int | None]:
    """Return a frame's validation status, trade count and invalid trade count."""
    try:
        frame = json.loads(text, parse_constant=int)  # int() rejects NaN and Infinity.
    except ValueError:
        frame = None
    match frame:
        case {"type": str(), "data": list(data)}:
            invalid_count = sum(not _is_valid_trade(element) for element in data)
            return (
                "bad_trade" if invalid_count else "accepted",
                len(data),
                invalid_count,
            )
        case {"data": _}:
            return "bad_envelope", None, None
        case dict():
            return "no_data", None, None
    return "not_object", None, None


def parse(text: str) -> dict | None:
    """Parse a JSON frame into an envelope, or return None if the frame is rejected."""
    if classify_frame(text)[0] != "accepted":
        return None
    frame = json.loads(text)
    data = [
        {
            "s": t["s"],
            "p": float(t["p"]),
            "t": t["t"],
            "v": float(t["v"]),
            "c": t.get("c"),
        }
        for t in frame["data"]
    ]
    return {"type": frame["type"], "data": data}


def encode(envelope: dict, sized_blocks: bool = False) -> bytes:
    """Serialize an envelope as an Avro datum.

    With `sized_blocks`, write each array item as its own block with a negative count and byte size.
    """

    def encode_array(items: list[bytes]) -> bytes:
        if sized_blocks:
            return b"".join(long(-1) + long(len(item)) + item for item in items) + long(
                0
            )
        return (long(len(items)) + b"".join(items) if items else b"") + long(0)

    def encode_trade(s: str, p: float, t: int, v: float, c: list[str] | None) -> bytes:
        codes = (
            long(0)
            if c is None
            else long(1) + encode_array([_encode_string(code) for code in c])
        )
        return (
            _encode_string(s)
            + struct.pack("<d", p)
            + long(t)
            + struct.pack("<d", v)
            + codes
        )

    return _encode_string(envelope["type"]) + encode_array(
        [encode_trade(**fields) for fields in envelope["data"]]
    )


def long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    groups = [
        zigzag >> shift & 127 for shift in range(0, max(zigzag.bit_length(), 1), 7)
    ]
    return bytes([*(group + 128 for group in groups[:-1]), groups[-1]])


def decode(payload: bytes | None) -> dict | None:
    """Decode an Avro envelope, ignoring trailing bytes. Return None if the payload is invalid."""
    try:
        return _AvroReader(payload or b"").envelope()
    except ValueError:
        return None


def trades(messages: list[tuple], deserialize: Callable[..., dict | None]) -> pa.Table:
    """Explode (partition, offset, timestamp, payload) messages into one row per trade.

    `event_time` is null when the trade's timestamp is out of range.
    """
    timestamp_type = pa.timestamp("us", "UTC")
    columns = {
        "partition_id": pa.int64(),
        "record_offset": pa.int64(),
        "appended_at": timestamp_type,
        "trade_index": pa.int32(),
        "symbol": pa.string(),
        "price": pa.float64(),
        "event_time": timestamp_type,
        "volume": pa.float64(),
        "codes": pa.list_(pa.string()),
    }
    rows = []
    for *metadata, payload in messages:
        for index, trade in enumerate((deserialize(payload) or {"data": []})["data"]):
            event_time_us = (
                trade["t"] * 1000 if 0 <= trade["t"] <= MAX_EPOCH_MILLIS else None
            )
            values = (
                *metadata,
                index,
                trade["s"],
                trade["p"],
                event_time_us,
                trade["v"],
                trade["c"],
            )
            rows.append(dict(zip(columns, values)))
    return pa.Table.from_pylist(rows, pa.schema(columns))


def _is_valid_trade(element: object) -> bool:
    match element:
        case {
            "s": str(),
            "p": int() | float() as p,
            "t": int(t),
            "v": int() | float() as v,
        }:
            codes = element.get("c")
            is_string_list = isinstance(codes, list) and all(
                isinstance(code, str) for code in codes
            )
            has_no_bools = not any(isinstance(number, bool) for number in (p, t, v))
            return (
                (codes is None or is_string_list)
                and has_no_bools
                and -(2**63) <= t < 2**63
            )
    return False


def _encode_string(value: str) -> bytes:
    return long(len(value.encode())) + value.encode()


class _AvroReader(BytesIO):
    def envelope(self) -> dict:
        return {"type": self.text(), "data": [self.trade() for _ in self.items()]}

    def trade(self) -> dict:
        fields = {
            "s": self.text(),
            "p": self.double(),
            "t": self.long(),
            "v": self.double(),
        }
        union_index = self.long()
        if union_index not in (0, 1):
            raise ValueError("unknown union branch")
        return fields | {
            "c": [self.text() for _ in self.items()] if union_index else None
        }

    def items(self) -> Iterator[int]:
        while count := self.long():
            if count < 0:
                self.long()
            yield from range(abs(count))

    def text(self) -> str:
        return self.take(self.long()).decode()

    def double(self) -> float:
        return struct.unpack("<d", self.take(8))[0]

    def long(self) -> int:
        varint_bytes = [self.take(1)[0]]
        while varint_bytes[-1] >= 128:
            varint_bytes.append(self.take(1)[0])
        zigzag = sum(byte % 128 * 128**index for index, byte in enumerate(varint_bytes))
        if zigzag >= 2**64 or len(varint_bytes) > 10:
            raise ValueError("integer beyond 64 bits")
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def take(self, size: int) -> bytes:
        if size < 0 or len(data := self.read(size)) < size:
            raise ValueError("bad length")
        return data
