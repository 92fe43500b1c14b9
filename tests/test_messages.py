"""Test queries over feed frames and topic records against reference parsers for both formats."""

import json
from collections import Counter, defaultdict

from tapemill.operators.frames import FAST_PATH_FRAME_PATTERN, validate_frames
from tapemill.plans import ingest, quality, trades
from tapemill.schemas import FRAME_SCHEMA
from tests.support import wire
from tests.support.compare import assert_rows_equal, records

FRAMES_SQL = "SELECT frame_id, frame_text FROM feed_frames"
JSON_TYPES = dict(
    zip('ntf"[{', ["null", "boolean", "boolean", "string", "array", "object"])
)


def test_frame_validation(data):
    expected = [
        (frame_id, *wire.classify_frame(text))
        for frame_id, text in data.rows(FRAMES_SQL)
    ]
    assert_rows_equal(data.run(ingest.frame_validation), expected)


def test_jvm_fast_path_accepts_any_key_order_and_whitespace(spark):
    trades = ['{"s": "V:A", "p": 80.5, "t": 1750084052977, "v": 3, "c": null}']
    trades += [
        '{ "v":1, "t":2,\t"s":"\\u00e9\\n", "p":3 }',
        '{"s":"A","p":1,"v":1,"c":[]}',
    ]
    pattern = spark._jvm.java.util.regex.Pattern.compile(FAST_PATH_FRAME_PATTERN)
    frames = [f'{{"type": "trade", "data": [{trade}]}}' for trade in trades]
    assert [pattern.matcher(frame).find() for frame in frames] == [True, True, False]


def test_frame_validation_handles_deeply_nested_json(spark):
    inner_values = ['"]"', "oops", "["]
    frames = [
        f'{{"type":"t","data":[],"x":{"[" * 50_000}{value}{"]" * 50_000}}}'
        for value in inner_values
    ]
    validated = validate_frames(
        spark.createDataFrame([(0, None, text) for text in frames], FRAME_SCHEMA)
    )
    assert [row.outcome for row in validated.collect()] == [
        "accepted",
        "not_object",
        "not_object",
    ]


def test_feed_schema_drift(data):
    occurrences_by_field = defaultdict(list)
    for frame_id, time, text in data.rows("FROM feed_frames"):
        frame = {} if wire.classify_frame(text)[0] == "not_object" else json.loads(text)
        elements = frame["data"] if isinstance(frame.get("data"), list) else []
        objects = [("frame", frame)] + [
            ("trade", e) for e in elements if isinstance(e, dict)
        ]
        for scope, fields in objects:
            for key, value in fields.items():
                json_type = JSON_TYPES.get(json.dumps(value)[0], "number")
                occurrences_by_field[scope, key, json_type].append((time, frame_id))
    expected = [
        (
            *field,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for field, occurrences in occurrences_by_field.items()
    ]
    assert_rows_equal(data.run(quality.feed_schema_drift), expected)


def test_topic_dump(data):
    payloads = data.rows(
        "SELECT partition_id, record_offset, payload FROM topic_records"
    )
    envelopes = {
        (partition, offset): wire.decode(payload)
        for partition, offset, payload in payloads
    }
    dump = data.run(ingest.topic_dump)
    assert_rows_equal(
        dump.drop("envelope_json"),
        [
            (
                (*key, True, envelope["type"], len(envelope["data"]))
                if envelope
                else (*key, False, None, None)
            )
            for key, envelope in envelopes.items()
        ],
    )
    for row in records(dump):
        dumped = row["envelope_json"] and json.loads(row["envelope_json"])
        envelope = envelopes[row["partition_id"], row["record_offset"]]
        assert json.dumps(dumped) == json.dumps(envelope)


def test_approx_heavy_symbols(data):
    exact_counts = Counter(
        data.rows("SELECT appended_at::DATE, symbol FROM topic_trades")
    )
    daily_totals = Counter(date for date, _ in exact_counts.elements())
    rows = data.run(trades.approx_heavy_symbols).collect()
    reported = {(row.topic_date, row.symbol) for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.02 * daily_totals[key[0]]
    }
    for date, symbol, estimate, day_trades in rows:
        assert day_trades == daily_totals[date]
        assert exact_counts[date, symbol] >= 0.015 * day_trades
        assert abs(estimate - exact_counts[date, symbol]) <= 0.005 * day_trades
