"""Generate small edge-case datasets. All content, including corrupt messages, is synthetic.

The data is skewed: one symbol accounts for about half of the rows, many rows share one millisecond,
and one trade is duplicated many times. It also includes nulls, NaN, infinities, ties, late and
outlier timestamps, and near-identical symbols.
"""

import json
from datetime import UTC, datetime, timedelta
from math import exp, inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapemill.functions.times import EPOCH, MINUTE, SECOND
from tapemill.plans.dashboard import NOW, SELECTED_SYMBOL
from tapemill.schemas import DATASET_SCHEMAS
from tests.support import wire

MILLISECOND = timedelta(milliseconds=1)

SYMBOLS = [
    SELECTED_SYMBOL,
    f"{SELECTED_SYMBOL} ",
    SELECTED_SYMBOL.lower(),
    "VELMARA:CAFÉ",
    "VELMARA:CAFÉ",
    "VELMARA:A:B",
    "O'KAY \"X\\:ZORUSD",
    ":ZORUSD",
    ":Ａ",
    ":\U0001d400",
    "PLAIN",
    "",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -1.5]

_TRADE_JSON_FIELDS = '"s":"A","p":1,"t":1749743999000,"v":1'
EDGE_CASE_FRAMES = [
    "",
    "{oops",
    "null",
    '["data"]',
    '{"type":"ping"}',
    '{"type":"ping"} trailing',
    "{'type':'trade','data':[]}",
    '{"Data":[],"type":"trade"}',
    '{"data":[],"type":"trade"}',
    '{"data":[],"type":"trade"}\n',
    '{"data":null,"type":"trade"}',
    '{"data":{},"type":"trade"}',
    '{"data":[],"type":7}',
    '{"data":[]}',
    '{"data":[null,1,[]],"type":"trade"}',
    '{"data":1,"d\\u0061ta":[],"type":"other","":{"deep":1}}',
    *(
        f'{{"data":[{{{_TRADE_JSON_FIELDS}}},{{{_TRADE_JSON_FIELDS},{field}}}],"type":"trade"}}'
        for field in (
            '"s":7',
            '"s":null',
            '"s":"\\ud835\\udc00\\n"',
            '"p":"1.5"',
            '"p":true',
            '"p":NaN',
            '"p":01',
            '"p":1E+2',
            '"v":123456789012345678901234567890',
            '"t":5.0',
            '"t":1e3',
            '"t":-1',
            '"t":9223372036854775807',
            '"t":9223372036854775808',
            '"c":"1"',
            '"c":[null]',
            '"c":["1","1",""]',
            '"extra":[1]',
        )
    ),
]


def write_edge_case_datasets(output_dir: Path) -> None:
    rng = Random(7)
    ticks = _ticks(rng)
    bars = _generate_bars(rng)
    datasets = {
        "tick_data": ticks,
        "ohlcv_data": bars,
        "feed_frames": _generate_frames(rng),
        "topic_records": _generate_records(rng),
        "bar_updates": _generate_updates(rng, bars),
        "subscriptions": [
            (n % 3, s) for n, s in enumerate([*SYMBOLS[:7] * 2, None, "SILENT"] * 2)
        ],
        "panel_requests": _generate_requests(rng, ticks),
    }
    for name, rows in datasets.items():
        write_dataset(output_dir, name, rng.sample(rows, len(rows)))


def write_dataset(output_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(DATASET_SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{name}.parquet")


def _choose_symbol(rng: Random) -> str:
    return SELECTED_SYMBOL if rng.random() < 0.45 else rng.choice(SYMBOLS)


def _maybe_inject_edge_case(
    rng: Random, value: object, edge_cases: list, probability: float = 0.03
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_timestamps(rng: Random, count: int) -> list[datetime]:
    """Return sorted timestamps near two midnights and up to just after `NOW`, often on whole seconds."""
    window_ends = [datetime(2025, 6, day, 0, 4, tzinfo=UTC) for day in (10, 11)] + [
        NOW + MINUTE
    ]
    steps = rng.choices([MILLISECOND, SECOND, 15 * SECOND], k=count)
    return sorted(
        rng.choice(window_ends) - rng.randrange(9 * MINUTE // s) * s for s in steps
    )


def _ticks(rng: Random) -> list[tuple]:
    prices = dict.fromkeys(SYMBOLS, 80.0)
    timestamps = _generate_timestamps(rng, 900) + [NOW - 30 * SECOND] * 200
    ticks = []
    for index, ts in enumerate(timestamps):
        symbol = _choose_symbol(rng)
        prices[symbol] = round(
            prices[symbol] + rng.choice([-0.2, -0.1, 0, 0, 0, 0.1, 0.2]), 2
        )
        price = _maybe_inject_edge_case(
            rng, prices[symbol], [*EDGE_CASE_NUMBERS, 800.0], 0.05
        )
        volume = _maybe_inject_edge_case(
            rng, rng.choice([0.25, 1.0, 3.5, 125.0, 900.0]), EDGE_CASE_NUMBERS
        )
        ts = _maybe_inject_edge_case(
            rng, ts, [ts - MINUTE, ts - 6 * MINUTE, EPOCH + 1749 * SECOND]
        )
        ticks.append(
            (
                2**40 + 3 * index,
                _maybe_inject_edge_case(rng, symbol, [None]),
                price,
                ts,
                volume,
            )
        )
    gap_boundaries = [
        NOW - 16 * MINUTE - MILLISECOND,
        *(NOW - n * MINUTE for n in (11, 6, 1)),
    ]
    ticks += [
        (-n, "SPARSE:ZORUSD", 80.0, ts, None) for n, ts in enumerate(gap_boundaries, 1)
    ]
    ticks.append((1, "UNPRICED", None, NOW, 1.0))
    duplicate_tick = (2, SELECTED_SYMBOL, 80.0, NOW - 2 * MINUTE, 125.0)
    return ticks + rng.sample(ticks, 40) + [duplicate_tick] * 20


def _generate_bars(rng: Random) -> list[tuple]:
    window_starts = [datetime(2025, 6, day, 23, 30, tzinfo=UTC) for day in (4, 6, 10)]
    minutes = [start + n * MINUTE for start in window_starts for n in range(70)]
    closes = dict.fromkeys(SYMBOLS, 80.0)
    bars = []
    for minute_index, minute in enumerate(minutes):
        market_return = rng.gauss(0, 0.004 if minute_index // 20 % 2 else 0.001)
        for symbol_index, symbol in enumerate(SYMBOLS):
            if symbol_index and rng.random() < 0.3:
                continue
            open_price = closes[symbol]
            log_return = market_return * [1, 0.8, -0.7][symbol_index % 3] + rng.gauss(
                0, 0.0015
            )
            closes[symbol] = close_price = round(open_price * exp(log_return), 2)
            high = max(open_price, close_price) + rng.choice([0, 0.01, 0.1])
            low = min(open_price, close_price) - rng.choice([0, 0.01, 0.1])
            ohlcv = (open_price, high, low, close_price, float(rng.randrange(50)))
            ts = _maybe_inject_edge_case(rng, minute, [minute + SECOND], 0.01)
            bars.append(
                (
                    ts,
                    symbol,
                    *(
                        _maybe_inject_edge_case(rng, v, EDGE_CASE_NUMBERS, 0.01)
                        for v in ohlcv
                    ),
                )
            )
        bars.append((minute, "VELMARA:FLAT", 0.1, 0.1, 0.1, 0.1, 0.0))
        bars.append((minute, "VELMARA:STEADY", 1.0, 1.3, 0.9, 1.1, 1.0))
    bars.append((NOW - MINUTE, "SPARSE:ZORUSD", 80.0, 80.0, 80.0, 80.0, None))
    return bars


def _generate_updates(rng: Random, bars: list[tuple]) -> list[tuple]:
    keys = [bar[:2] for bar in rng.sample(bars, 40)] + [
        (NOW, symbol) for symbol in SYMBOLS
    ]
    keys += [(None, "PLAIN"), (NOW, None), (None, None), *[(NOW, SELECTED_SYMBOL)] * 50]
    versions = [bar[2:] for bar in bars[:3]] + [(1.0, nan, None, 1.0, 2.0), (None,) * 5]
    updates = [
        (7 * n, n // 9, *rng.choice(keys), *rng.choice(versions)) for n in range(400)
    ]
    return [*updates, (9999, 0, *bars[-1][:2], *versions[-1])]


def _generate_requests(rng: Random, ticks: list[tuple]) -> list[tuple]:
    timestamps = [tick[3] for tick in ticks]
    time_offsets = [
        0 * SECOND,
        MINUTE,
        -MINUTE,
        90 * MINUTE,
        timedelta(microseconds=-1500),
    ]

    def sample_timestamp() -> datetime:
        return rng.choice(timestamps) + rng.choice(time_offsets)

    requests = []
    for request_id in range(150):
        symbol = _maybe_inject_edge_case(
            rng, _choose_symbol(rng), [None, "UNKNOWN", "UNPRICED"], 0.1
        )
        bounds = [
            _maybe_inject_edge_case(rng, sample_timestamp(), [None], 0.2)
            for _ in range(2)
        ]
        requests.append((request_id, sample_timestamp(), symbol, *bounds))
    return requests


def _generate_envelope(
    rng: Random, ts: datetime, edge_case_numbers: list[float]
) -> dict:
    ts_ms = (ts - EPOCH) // MILLISECOND
    edge_case_times = [
        ts_ms - 70_000,
        ts_ms - 400_000,
        ts_ms + 90_000,
        ts_ms // 1000,
        0,
        -1,
        2**62,
    ]
    data = [
        {
            "c": rng.choice([None, None, [], ["1"], ["12", "", "12"]]),
            "p": _maybe_inject_edge_case(
                rng, round(rng.gauss(80, 4), 1), edge_case_numbers
            ),
            "s": _choose_symbol(rng),
            "t": _maybe_inject_edge_case(
                rng, ts_ms - rng.choice([0, 40, 900]), edge_case_times, 0.2
            ),
            "v": _maybe_inject_edge_case(
                rng, rng.choice([0.5, 2, 1e-7]), edge_case_numbers
            ),
        }
        for _ in range(_maybe_inject_edge_case(rng, rng.randrange(5), [70], 0.01))
    ]
    return {
        "data": data,
        "type": _maybe_inject_edge_case(rng, "trade", ["", "x" * 100]),
    }


def _generate_frames(rng: Random) -> list[tuple]:
    frames = []
    for ts in _generate_timestamps(rng, 300):
        separators = _maybe_inject_edge_case(rng, (",", ":"), [(", ", " : ")], 0.1)
        envelope = _generate_envelope(rng, ts, [0, -1.5])
        ensure_ascii = rng.random() < 0.2
        frames.append(
            (ts, json.dumps(envelope, separators=separators, ensure_ascii=ensure_ascii))
        )
    frames += [(NOW, text) for text in EDGE_CASE_FRAMES] + frames[-3:]
    return [(5 * index, *frame) for index, frame in enumerate(frames)]


def _generate_records(rng: Random) -> list[tuple]:
    records = []
    for ts in _generate_timestamps(rng, 300):
        payload = wire.encode(
            _generate_envelope(rng, ts, EDGE_CASE_NUMBERS[1:]), rng.random() < 0.1
        )
        corrupt_payloads = [
            None,
            b"",
            payload[:-1],
            b"\x01" + payload,
            b"\x02\xff\x00",
            payload + b"more",
        ]
        records.append(
            (ts, _maybe_inject_edge_case(rng, payload, corrupt_payloads, 0.1))
        )
    for ts, payload in rng.sample(records, 30):
        for _ in range(3):
            ts += rng.choice([0 * SECOND, 40 * SECOND, MINUTE, MINUTE + MILLISECOND])
            records.append((ts, payload))
    offsets, topic_records = [2**33, 0], []
    for record in sorted(records, key=lambda record: record[0]):
        partition = int(rng.random() < 0.3)
        offsets[partition] += _maybe_inject_edge_case(rng, 1, [2, 50])
        topic_records.append((partition, offsets[partition], *record))
    return topic_records
